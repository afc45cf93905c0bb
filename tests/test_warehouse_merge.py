"""A warehouse refreshed in steps equals one that is built at once."""

from __future__ import annotations

from pyspark.sql import functions as F

from possum.plans.warehouse_merge import ChangeLog, LandedLog, Warehouse, merge_changes


def test_steps_equal_one_build(spark, small, tmp_path):
    cutoff = "2026-02-15 00:00"
    run = lambda name: str(tmp_path / name)
    first, _ = merge_changes(spark, LandedLog(spark, small, end=cutoff), run("1"), Warehouse(spark), 3)
    second, counts = merge_changes(spark, LandedLog(spark, small, start=cutoff), run("2"), Warehouse(spark, run("1")), 3)
    third, nothing = merge_changes(spark, LandedLog(spark, small, start=cutoff), run("3"), Warehouse(spark, run("2")), 3)
    whole, _ = merge_changes(spark, ChangeLog(spark, small), run("all"), Warehouse(spark), 3)
    assert not (tmp_path / "1" / "_new").exists()  # rows go to their part at once, not by way of a second copy
    assert counts["checks"][0] > 0 and counts["items"][0] > 0 and not any(sum(c) for c in nothing.values())
    assert {name: parts for name, (_, parts) in third.tables.items()} == {name: parts for name, (_, parts) in second.tables.items()}
    for name in ("checks", "items", "refunds", "shifts", "menu_items", "overtime_rules"):
        a, b = (w.read(name).drop("inserted_at", "load_timestamp") for w in (second, whole))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
        assert a.count() == a.select("version_key").distinct().count()
        kept = first.read(name).select("version_key", "inserted_at")
        assert kept.exceptAll(second.read(name).select("version_key", "inserted_at")).count() == 0
        assert a.where("is_current").groupBy(F.col("id") if "id" in a.columns and name != "overtime_rules" else F.col("version_key")).count().where("count > 1").count() == 0
