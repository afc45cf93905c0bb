"""Incremental load of the checks table past a high-water mark."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.operators.incremental import append_batch, current_rows, high_water_mark
from possum.operators.ranks import exact_percentile
from possum.sources.changelog import ChangeLog
from possum.sources.sinks import new_run_dir


def _ensure_checkpoint_dir(spark: SparkSession, base: str) -> None:
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{base}/_checkpoints")


def check_incremental_load(spark: SparkSession, root: str, cutoff=None,
                           table_dir: str | None = None) -> DataFrame:
    """Two loads of the checks table split at a load-time cutoff (default the
    median load time): the first loads rows landed before it, the second
    appends rows landed after it whose sequence number is above the first
    load's mark.  The default cutoff is the median load time of all stored
    change rows.  Returns, per check, the versions loaded, its current row
    and the rows the mark made it lose."""
    log = ChangeLog(spark, root)
    rows = log.read("check_changes", deletes="keep").withColumnRenamed("id", "check_id")
    if cutoff is None:
        stored = log.raw("check_changes")
        micros = exact_percentile(stored, F.unix_micros(F.col("load_timestamp").cast("timestamp")), 0.5)
        # The median may fall between two microseconds; the ceiling keeps
        # "load_timestamp < median" exact on microsecond timestamps.
        cutoff = spark.range(1).select(
            F.timestamp_micros(F.lit(math.ceil(micros))).cast("timestamp_ntz")).first()[0]
    table = table_dir or new_run_dir(spark, "checks_incremental")
    _ensure_checkpoint_dir(spark, table)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    narrow = rows.select("check_id", "sequence_number", "src_version", "filename",
                         "last_commit_timestamp", "status", "load_timestamp", "last_change_type")
    append_batch(spark, table, 1, narrow.filter(F.col("load_timestamp") < cut), ["check_id"])
    mark = high_water_mark(spark, table)
    append_batch(spark, table, 2, narrow.filter(F.col("load_timestamp") >= cut), ["check_id"])
    loaded = spark.read.parquet(f"{table}/rows")
    versions = loaded.groupBy("check_id").agg(
        F.count_distinct("sequence_number", "src_version").alias("versions_loaded"))
    cur = current_rows(spark, table, ["check_id"]).select(
        "check_id", F.col("sequence_number").alias("current_sequence_number"),
        F.col("status").alias("current_status"))
    late = narrow.filter((F.col("load_timestamp") >= cut) & (F.col("sequence_number") <= F.lit(mark)))
    lost = late.groupBy("check_id").agg(F.count_distinct("sequence_number", "src_version").alias("lost_rows"))
    return (versions.join(cur, "check_id", "left").join(lost, "check_id", "left")
            .select("check_id", "versions_loaded", "current_sequence_number", "current_status",
                    F.coalesce("lost_rows", F.lit(0)).cast("bigint").alias("lost_rows")))
