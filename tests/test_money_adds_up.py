"""Summaries worked out by hand: no amount is lost on its way from a check to a report."""

from __future__ import annotations

import json

import pytest

from made_logs import write_logs
from possum.plans import feeds

UNIT = 1_000_000  # millionths


def _check(number, status="Closed", items=None, payments=(), discounts=(), **balance):
    """A made-up check of shift 1, whose items are given as a list or as the text that arrived."""
    return {"id": number, "location_id": 7, "status": status, "day_part_id": 3, "opened_at": "2026-01-01 18:00", "closed_at": "2026-01-01 19:00",
            "info": json.dumps({"fiscalDate": "2026-01-01", "shiftId": 1, "revenueCenterId": 5, "discounts": list(discounts)}),
            "balance": json.dumps(balance), "items": items if isinstance(items, str) else json.dumps(items or []),
            "payments": json.dumps(list(payments))}


def _item(number, menu, gross, quantity=1, status="Added", off=0):
    return {"id": number, "status": status, "quantity": quantity, "basePrice": gross / quantity, "gross": gross, "discountItem": off,
            "appliedAmount": gross - off, "menuItem": {"menuItemId": menu, "price": gross / quantity}}


def _payment(number, total, kind="CC", method=62, status="Success", **more):
    return {"id": number, "paymentType": kind, "paymentMethodId": method, "paymentStatus": status, "paidAt": "2026-01-01T19:00:00Z",
            "total": total, "amountAppliedToCheck": total, "tip": 0, "change": 0, **more}


@pytest.fixture(scope="module")
def logs(spark, tmp_path_factory):
    off = {"id": 1, "status": "Enabled", "appliedValue": 3, "application": "Check"}
    first = _check(1, items=[_item(1, 11, 10, off=1), _item(2, 12, 5)], gross=15, discountItem=1)
    later = _check(1, items="__value_not_modified__", discounts=[off], payments=[_payment(1, 11, refunds=[{"refundAmount": 2}])],
                   gross=15, discount=4, discountItem=1, net=11, paid=11)
    checks = [first, later,
              _check(2, "Voided", items='[{"id": 3, "sta', gross=20),  # its items were cut off
              _check(3, items=None, discounts=[off], gross=7, discount=3, net=4, paid=4, payments=[_payment(2, 4, "Cash", 61)]),
              _check(4, items=[_item(4, 11, 6), _item(5, 12, 8, 2, "Voided")], gross=6, net=6, tax=1, paid=6, payments=[_payment(3, 6, "Other", 90)]),
              _check(5, items=[_item(6, 11, 9)], gross=9, net=9, paid=9, payments=[_payment(4, 9, "Cash", 61), _payment(5, 50, "Cash", 61, "Voided")])]
    event = lambda number, kind, amount: {"id": number, "cash_bank_id": 1, "event_type": kind, "amount": amount * UNIT}
    moved = lambda number, kind, amount, **more: {"id": number, "shift_id": 1, "location_id": 7, "payment_method_id": 61, "reason_type": kind, "reason_name": kind,
                                                  "status": "Success", "is_void": False, "amount": amount * UNIT, **more}
    starts = [(1, 3, 1, 17 * 60), (2, 3, 2, 17 * 60 + 30), (3, 4, 1, 22 * 60)]
    return write_logs(
        spark, str(tmp_path_factory.mktemp("logs")), check_changes=checks,
        menu_item_changes=[{"id": 11, "name": "Soup", "report_category_name": "Food"}, {"id": 12, "name": "Tea", "report_category_name": "Drinks"}],
        payment_method_changes=[{"id": 90, "name": " Event Deposit Applied "}, {"id": 61, "name": "Cash"}],
        shift_changes=[{"id": n, "location_id": 7, "employee_id": n, "fiscal_date": 20454} for n in (1, 2)],
        payinout_changes=[moved(1, "PayIn", 5), moved(2, "PayOut", 2), moved(3, "PayOut", 70, is_void=True)],
        cash_bank_changes=[{"id": 1, "shift_id": 1, "status": "Closed", "open_amount": 100 * UNIT, "close_amount": 120 * UNIT}],
        cash_bank_event_changes=[event(1, "BankOpened", 100), event(2, "Deposit", 10), event(3, "Withdrawal", 20), event(4, "BankClosed", 120)],
        daypart_schedule_changes=[{"id": i, "daypart_id": d, "daypart_name": " Dinner", "location_id": 7, "day_of_week": w, "start_time": m * 60_000} for i, d, w, m in starts])


def test_daypart_starts_come_from_the_schedule(spark, logs):
    rows = feeds.feed_dayparts(spark, logs).collect()
    assert sorted((r.check_id, r.day_of_week, r.daypart_start) for r in rows) == [(c, d, s) for c in (1, 3, 4, 5) for d, s in ((1, "17:00"), (2, "17:30"))]
    assert {(r.daypart_name, r.revenue_center_id) for r in rows} == {("Dinner", 5)}
