"""Reports for a range read only the checks in it, with the rows that a full run has."""

from __future__ import annotations

import pytest

from possum.plans import feeds, reports
from possum.plans.checks import CheckDocument

RANGE = {"start": "2026-01-10", "end": "2026-01-20", "locations": [3007, 3001, 3002]}


@pytest.mark.parametrize("report", [reports.product_mix, reports.modifier_sales, reports.tax_detail, reports.discount_detail,
                                    reports.fee_detail, reports.void_detail, feeds.share_modifiers, feeds.share_voids,
                                    reports.tender_detail, reports.refund_detail,
                                     feeds.share_gratuities, feeds.ledger_tenders,
                                    feeds.workforce_sales_feed])
def test_range_has_the_rows_of_a_full_run(spark, small, monkeypatch, report):
    narrow = sorted(map(str, report(spark, small, **RANGE).collect()))
    full = CheckDocument.__init__

    def without_scope(self, spark, root, deletes="ignore", **scope):
        full(self, spark, root, deletes)

    monkeypatch.setattr(CheckDocument, "__init__", without_scope)
    assert narrow == sorted(map(str, report(spark, small, **RANGE).collect()))


def test_rows_hold_only_checks_in_scope(spark, small):
    some = CheckDocument(spark, small, **RANGE)
    assert 0 < some.rows.count() < CheckDocument(spark, small).rows.count()
    assert {r.location_id for r in some.checks.select("location_id").collect()} <= set(RANGE["locations"])


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_finding_the_checks_of_a_range_shuffles_no_texts(spark, small):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as with more checks than Spark broadcasts
    try:
        assert "SortMergeJoin" not in _plan(CheckDocument(spark, small, **RANGE).versions)
    finally:
        spark.conf.set(threshold, before)


def test_parsed_versions_give_the_same_facts_without_parsing(spark, small, tmp_path):
    parsed = CheckDocument(spark, small, **RANGE).parse_once(str(tmp_path / "versions"), "activities_j")
    for fact in ("checks", "items", "payments", "refunds", "surcharges"):
        found, wanted = getattr(parsed, fact), getattr(CheckDocument(spark, small, **RANGE), fact)
        assert "from_json" not in _plan(parsed.versions) and sorted(map(str, found.collect())) == sorted(map(str, wanted.collect()))
