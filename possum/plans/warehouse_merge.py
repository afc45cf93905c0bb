"""Brings a stored warehouse up to date with newly landed changes.

A table is stored in parts by a hash of its natural key, so a key's whole history lies in
one part.  New rows take their place in the histories of the parts that they touch, which are
written again in the new run's folder.  An index written last names every
part's folder, so readers see all of a run or nothing, and untouched parts stay where they are.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from possum.operators.quality import unknown_member
from possum.operators.versioning import scd2
from possum.plans.warehouse import DIMENSION_TABLES, warehouse_sources
from possum.sources.changelog import VERSION_ORDER, ChangeLog
from possum.sources.sinks import new_run_dir

PARTS = 8  # a larger warehouse takes more, so that few keys share a part
INDEX = "_complete"
UNKNOWN = -1  # the part of a dimension's unknown member
CHANGE_TABLES = ("checks", "shifts", "breaks", "card_transactions", "gift_card_transactions", "pay_in_outs", *DIMENSION_TABLES.values())


class LandedLog(ChangeLog):
    """The rows of the change logs that landed from `start` on and before `end`."""

    def __init__(self, spark: SparkSession, root: str, start: str | None = None, end: str | None = None):
        super().__init__(spark, root)
        self.start, self.end = start, end

    def read(self, table: str, deletes: str = "keep", only_usable: bool = True) -> DataFrame:
        rows, landed = super().read(table, deletes, only_usable), F.col("load_timestamp")
        if self.start:
            rows = rows.where(landed >= F.lit(self.start).cast("timestamp_ntz"))
        if self.end:
            rows = rows.where(landed < F.lit(self.end).cast("timestamp_ntz"))
        return rows


class Warehouse:
    """The tables of one run: for each its schema, and the folder of each part."""

    def __init__(self, spark: SparkSession, run: str | None = None):
        self.spark, self.tables = spark, {}
        for r in spark.read.parquet(f"{run}/{INDEX}").collect() if run else ():
            self.tables[r.name] = (T.StructType.fromJson(json.loads(r.fields)), dict(r.parts))

    def read(self, name: str, parts: list[int] | None = None) -> DataFrame:
        schema, folders = self.tables[name]
        paths = [path for part, path in folders.items() if parts is None or part in parts]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def publish(self, run: str) -> None:
        rows = [(name, schema.json(), parts) for name, (schema, parts) in self.tables.items()]
        self.spark.createDataFrame(rows, "name string, fields string, parts map<int, string>").coalesce(1).write.parquet(f"{run}/{INDEX}")


def _unknown_member(schema: T.StructType, spark: SparkSession, now: dt.datetime) -> DataFrame:
    member = unknown_member(spark.createDataFrame([], schema), "id")
    return member.withColumns({"version_key": F.lit("-1"), "inserted_at": F.lit(now).cast("timestamp_ntz")}).select(schema.names)


def merge_changes(spark: SparkSession, log: ChangeLog, run: str, before: Warehouse, parts: int = PARTS) -> tuple[Warehouse, dict[str, tuple[int, int, int]]]:
    """Adds the rows of `log` to the warehouse `before` and publishes the result as `run`.

    Returns it with, for each table, the versions that were new, the keys that they belong to, and how
    many of them have a sequence number that the table had reached before.  A version's key is a hash of its
    natural key and place in the version order, the same in every build; it keeps the insert time
    of the run that first stored it.  Rows that are stored already change nothing.
    """
    after, counts, now = Warehouse(spark), {}, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    for name, (rows, keys) in warehouse_sources(spark, log.root, f"{run}/_versions", log).items():
        identity = F.sha2(F.to_json(F.struct(*keys, *VERSION_ORDER), {"ignoreNullFields": "false"}), 256)
        rows = rows.withColumns({"version_key": identity, "inserted_at": F.lit(now).cast("timestamp_ntz")})
        columns, (_, folders) = rows.columns, before.tables.get(name, (None, {}))
        part, reached = F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int").alias("part"), None
        merged = rows.select("*", part, F.lit(True).alias("is_new"))
        if folders:
            reached = before.read(name).agg(F.max("sequence_number")).first()[0]
            met = [r.part for r in merged.select("part").distinct().collect()]
            merged = merged.unionByName(before.read(name, met).select(*columns, part, F.lit(False).alias("is_new")))
        # One shuffle and one sort put each history together, drop copies (a stored row stays), number it and deal it to its part.
        place, history = F.struct(*VERSION_ORDER), Window.partitionBy("part", *keys).orderBy(*VERSION_ORDER, "is_new")
        merged = merged.withColumn("copy", F.lag(place).over(history).eqNullSafe(place)).where("not copy").drop("copy")
        versions = scd2(merged, ["part", *keys])
        so_far = Window.partitionBy("part", *keys).orderBy(*VERSION_ORDER).rowsBetween(Window.unboundedPreceding, 0)
        late = F.col("is_new") & (F.col("sequence_number") <= F.lit(reached)) if reached is not None else F.lit(False)
        seen = Observation()
        versions.withColumn("new_before", F.count_if("is_new").over(so_far)).observe(
            seen, F.count_if("is_new").alias("new"), F.count_if(F.expr("is_new and new_before = 1")).alias("keys"), F.count_if(late).alias("late"),
            F.collect_set(F.when(F.col("is_new"), F.col("part"))).alias("touched"),
        ).drop("is_new", "new_before").write.partitionBy("part").parquet(f"{run}/{name}")
        found, versions = seen.get, versions.drop("part", "is_new")
        counts[name] = found["new"], found["keys"], found["late"]
        folders = {**folders, **{part: f"{run}/{name}/part={part}" for part in found["touched"]}}
        if name in DIMENSION_TABLES.values() and UNKNOWN not in folders:
            folders[UNKNOWN] = f"{run}/{name}_unknown"
            _unknown_member(versions.schema, spark, now).write.parquet(folders[UNKNOWN])
        after.tables[name] = (versions.schema, folders)
        if name in DIMENSION_TABLES.values() and (found := after.read(name).where("id = -1").count()) != 1:
            raise RuntimeError(f"{name} has {found} unknown members, not one; run {run} is not published")
    after.publish(run)
    return after, counts


def warehouse_incremental_refresh(spark: SparkSession, root: str, cutoff: str = "2026-02-15 00:00", out_dir: str | None = None) -> DataFrame:
    """Stores what had landed by `cutoff`, merges the rest into it, and returns for each change log its
    versions, and of these the new ones, the keys they touch and those that came late."""
    base = out_dir or new_run_dir(spark, "warehouse_merge")
    first, _ = merge_changes(spark, LandedLog(spark, root, end=cutoff), f"{base}/1", Warehouse(spark))
    final, counts = merge_changes(spark, LandedLog(spark, root, start=cutoff), f"{base}/2", first)
    known = F.count_if(F.col("version_key") != "-1")
    rows = [(name, final.read(name).agg(known).first()[0], *counts[name]) for name in CHANGE_TABLES]
    return spark.createDataFrame(rows, "table_name string, versions bigint, new_versions bigint, touched_keys bigint, late_versions bigint")
