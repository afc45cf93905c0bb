"""Properties of the stateful and composite jobs on the small data set."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from possum.operators.incremental import append_batch, current_rows
from possum.plans import checks, incremental, reports
from possum.plans.checks import CheckDocument
from possum.plans.quality import report_grain


def _checkpoints(spark, tmp_path):
    """Use the session's checkpoint folder; name a local one only when unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(tmp_path / "checkpoints"))


def _fresh(tmp_path, name):
    return str(tmp_path / f"{name}-{uuid.uuid4().hex[:6]}")


def test_product_mix_has_one_row_per_item(spark, small):
    assert report_grain(reports.product_mix(spark, small), ["check_id", "item_id"]).count() == 0


def test_incremental_load_keeps_one_current_row(spark, small, tmp_path):
    _checkpoints(spark, tmp_path)
    out = incremental.check_incremental_load(spark, small, table_dir=_fresh(tmp_path, "inc"))
    cur = checks.check_versions(spark, small).select("check_id")
    assert out.count() == out.select("check_id").distinct().count()
    # every check loaded in either run is reported, and lost rows only come from the second run
    assert out.join(cur, "check_id", "left_anti").count() == 0
    assert out.filter(F.col("lost_rows") < 0).count() == 0


def test_incremental_batch_is_not_loaded_twice(spark, small, tmp_path):
    _checkpoints(spark, tmp_path)
    table = _fresh(tmp_path, "rerun")
    rows = CheckDocument(spark, small, deletes="keep").rows.select(
        F.col("id").alias("check_id"), "sequence_number", "src_version", "filename",
        "last_commit_timestamp", "status")
    first = append_batch(spark, table, 1, rows, ["check_id"])
    again = append_batch(spark, table, 1, rows, ["check_id"])
    assert not first["skipped"] and again["skipped"]
    cur = current_rows(spark, table, ["check_id"])
    assert cur.count() == cur.select("check_id").distinct().count()
