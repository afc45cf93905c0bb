"""High-water-mark incremental load of a versioned table, append-only.

A table folder holds three append-only datasets, each partitioned by batch:

  rows/      loaded version rows, stamped with the mark range of their batch
  closures/  (version, valid_to) of rows a later batch superseded
  marks/     one row per committed batch: batch, range_start, range_end

A batch appends rows whose sequence number is above the last committed mark,
then closes superseded current rows of the keys it touched, then commits its
mark.  Rows and closures of a batch overwrite only that batch's partition, so
a batch that failed before committing is simply run again without loading
anything twice.  The current image of a key is its one row not closed.
Rows at or below the mark are never loaded (late rows are lost), as the
source warehouse's loaders behave.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from possum.operators.versioning import valid_from
from possum.sources.changelog import VERSION_ORDER

VERSION_ID = ["sequence_number", "src_version", "filename", "last_commit_timestamp"]


def read_if_there(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def committed_marks(spark: SparkSession, table: str) -> DataFrame | None:
    return read_if_there(spark, f"{table}/marks")


def high_water_mark(spark: SparkSession, table: str) -> int:
    marks = committed_marks(spark, table)
    if marks is None:
        return 0
    value = marks.agg(F.max("range_end")).first()[0]
    return int(value or 0)


def _write_batch(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch").parquet(path))


def current_rows(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """Loaded rows of committed batches that no later batch closed."""
    marks = committed_marks(spark, table)
    rows = spark.read.parquet(f"{table}/rows").join(marks.select("batch"), "batch", "left_semi")
    closures = read_if_there(spark, f"{table}/closures")
    if closures is not None:
        closures = closures.join(marks.select("batch"), "batch", "left_semi")
        rows = rows.join(closures.select(*keys, *VERSION_ID), [*keys, *VERSION_ID], "left_anti")
    return rows


def append_batch(spark: SparkSession, table: str, batch: int, changes: DataFrame,
                 keys: Sequence[str]) -> dict:
    """Load one batch of change rows into `table`; a committed batch is skipped."""
    marks = committed_marks(spark, table)
    if marks is not None and marks.filter(F.col("batch") == batch).limit(1).count() > 0:
        return {"batch": batch, "skipped": True}
    mark = high_water_mark(spark, table)
    new = changes.filter(F.col("sequence_number") > F.lit(mark)).dropDuplicates(
        [*keys, "sequence_number", "src_version"])
    new = new.checkpoint()
    top = new.agg(F.max("sequence_number")).first()[0]
    end = int(top) if top is not None else mark
    stamped = new.withColumns({"range_start": F.lit(mark).cast("bigint"),
                               "range_end": F.lit(end).cast("bigint"),
                               "batch": F.lit(batch)})
    _write_batch(stamped, f"{table}/rows")
    # Close superseded rows: among the keys touched, every open row but the newest.
    open_rows = current_rows(spark, table, keys) if marks is not None else None
    touched = stamped.select(*keys).distinct()
    candidates = stamped.select(*keys, *VERSION_ID)
    if open_rows is not None:
        candidates = candidates.unionByName(
            open_rows.join(touched, list(keys), "left_semi").select(*keys, *VERSION_ID))
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in VERSION_ORDER])
    ranked = candidates.withColumn("_n", F.row_number().over(w)).withColumn("valid_from", valid_from())
    nxt = F.lag("valid_from").over(w)
    closed = (ranked.withColumn("valid_to", nxt - F.expr("INTERVAL 1 MICROSECOND"))
              .filter(F.col("_n") > 1).drop("_n", "valid_from").withColumn("batch", F.lit(batch)))
    _write_batch(closed, f"{table}/closures")
    commit = spark.createDataFrame([(batch, mark, end)], "batch int, range_start bigint, range_end bigint")
    _write_batch(commit, f"{table}/marks")
    return {"batch": batch, "skipped": False, "range_start": mark, "range_end": end}
