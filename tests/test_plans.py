"""Shape of the physical plans: no cartesian products, no Python UDFs, and
change-log scans that read only the columns a job needs."""

from __future__ import annotations

import pytest

from possum.plans import checks, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reports.product_mix, reports.tax_detail,
                                 checks.item_versions])
def test_no_cartesian_product_or_python(spark, small, job):
    plan = _plan(job(spark, small))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan


def test_single_fact_scan_is_pruned(spark, small):
    plan = _plan(checks.CheckDocument(spark, small).checks)
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scans, plan
    for line in scans:
        assert "items" not in line.split("ReadSchema")[-1]
        assert "activities" not in line.split("ReadSchema")[-1]



def test_session_sizing_grows_with_input_and_is_bounded():
    from possum.session import settings_for_input
    assert settings_for_input(10 << 20)["spark.sql.shuffle.partitions"] == "200"
    assert settings_for_input(100 << 40)["spark.sql.shuffle.partitions"] == "102400"
    assert settings_for_input(500 << 30)["spark.sql.shuffle.partitions"] == "500"
