"""Check-document facts on a small change log built here.

All check rows below are made up for the test: a replayed change, a row the
capture cut short, the not-modified marker, truncated JSON, quoted numbers,
a child that vanishes from a later version and a deleted check.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from possum.plans.checks import CheckDocument
from possum.sources.changelog import schema_of

MARK = "__value_not_modified__"
T0 = dt.datetime(2026, 1, 5, 18, 0, tzinfo=dt.timezone.utc)


def _item(item_id, status="Sent", qty=1, gross="10.00", mods=(), taxes=()):
    return {"id": item_id, "status": status, "quantity": qty, "reportQuantity": None,
            "basePrice": gross, "appliedAmount": gross, "gross": gross, "discount": 0, "tax": "0.60",
            "menuItem": {"menuItemId": 70000 + item_id, "name": f"Dish {item_id}", "price": gross},
            "modifiers": list(mods), "taxes": list(taxes), "discounts": []}


def _row(check_id, seq, version, items, payments="[]", change="u", truncated=False,
         fiscal="2026-01-05", status="Closed"):
    info = {"fiscalDate": fiscal, "revenueCenterId": "301", "partySize": "2",
            "discounts": [], "surcharges": []}
    balance = {"gross": "20.00", "net": 20, "tax": 1.2, "discount": 0, "tip": 0, "total": 21.2,
               "paid": 21.2, "unpaid": 0}
    return {"id": check_id, "number": "7", "status": status, "location_id": 3007,
            "employee_id": 1, "order_type_id": 41, "is_training": False, "fiscal_date_int": 20260105,
            "opened_at": T0, "closed_at": T0 + dt.timedelta(hours=1), "created_at": T0,
            "updated_at": T0 + dt.timedelta(minutes=seq), "info": json.dumps(info),
            "balance": json.dumps(balance), "items": items if isinstance(items, str) else json.dumps(items),
            "payments": payments, "activities": "[]", "gift_cards": "[]",
            "last_change_type": change, "last_commit_timestamp": 1767636000000 + seq * 1000,
            "sequence_number": seq, "src_version": version, "filename": f"f{seq}",
            "load_timestamp": dt.datetime(2026, 1, 5, 20), "truncated": truncated}


@pytest.fixture(scope="module")
def doc(spark, tmp_path_factory):
    pay = json.dumps([{"id": 90, "paymentType": "CC", "paymentStatus": "Success", "total": "21.20",
                       "tip": 0, "amountAppliedToCheck": "21.20", "change": 0,
                       "ccData": {"cardBrand": "  visa  "}, "refunds": []}])
    rows = [
        _row(1, 1, 1, [_item(11, qty="2", gross="10.50"), _item(12, mods=[{"name": "Aioli", "price": "0.50"}])],
             payments=pay),
        _row(1, 2, 2, [_item(11, qty="2", gross="10.50", status="Added")], payments=MARK, fiscal="2026-01-06"),
        _row(1, 2, 2, [_item(11, qty="2", gross="10.50", status="Added")], payments=MARK, fiscal="2026-01-06"),
        _row(1, 3, 3, MARK, payments=MARK),
        _row(1, 4, 4, '[{"id": 11, "status": "Vo', truncated=True),
        _row(2, 5, 1, '[{"id": 21, "status": "Se'),
        _row(3, 6, 1, [_item(31)], status="Opened"),
        _row(3, 7, 2, [_item(31)], change="d", status="Voided"),
    ]
    root = tmp_path_factory.mktemp("pos")
    spark.createDataFrame(rows, schema_of("check_changes")).write.parquet(str(root / "check_changes.parquet"))
    return CheckDocument(spark, str(root))


def test_checks_current_image_versions_and_fiscal_date(doc):
    checks = {r.check_id: r for r in doc.checks.collect()}
    assert set(checks) == {1, 2, 3}
    assert checks[1].versions == 3
    assert checks[1].fiscal_date == dt.date(2026, 1, 6)
    assert checks[1].revenue_center_id == 301 and checks[1].party_size == 2
    assert checks[1].gross == Decimal("20.00")
    assert checks[3].status == "Opened"


def test_vanished_item_stays_current_and_markers_list_nothing(doc):
    items = {r.item_id: r for r in doc.items.collect()}
    assert set(items) == {11, 12, 31}
    assert items[11].status == "Added" and items[11].sequence_number == 2
    assert items[12].sequence_number == 1
    assert items[11].quantity == Decimal("2.0000") and items[11].gross == Decimal("10.50")
    assert items[11].report_quantity == Decimal("1.0000")
    assert items[12].has_modifiers and not items[11].has_modifiers


def test_payment_survives_not_modified_versions(doc):
    pays = doc.payments.collect()
    assert len(pays) == 1
    assert pays[0].sequence_number == 1 and pays[0].card_brand == "Visa"
    assert pays[0].total == Decimal("21.20")


def test_modifier_keyed_by_position(doc):
    mods = doc.modifiers.collect()
    assert [(m.item_id, m.modifier_index, m.price) for m in mods] == [(12, 0, Decimal("0.50"))]
