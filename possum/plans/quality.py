"""Data-quality checks over the change logs and the versioned facts.

Each check returns a DataFrame of findings (empty when the data passes).
`daily_quality_run` gathers them into one findings log.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from possum.functions.values import MONEY, NOT_MODIFIED, money
from possum.operators import quality as Q
from possum.operators.versioning import OPEN_END, dedupe, latest, valid_from
from possum.plans.checks import SOLD_ITEM, CheckDocument
from possum.plans.dims import Dimensions
from possum.plans.flat import DIMENSIONS, current_dimension, dimension_history, shifts_current
from possum.plans.reports import not_training, product_mix_rows
from possum.plans.scope import as_date
from possum.sources import documents as J
from possum.sources.changelog import TABLES, VERSION_ORDER, ChangeLog

ORDER = list(VERSION_ORDER)


# ---- version ranges ----------------------------------------------------------------

def ranked_versions(df: DataFrame, key: str) -> DataFrame:
    """Versions numbered the way most source loaders number them: rows that
    tie on the version order share a rank, so a replayed row is current twice."""
    w = Window.partitionBy(key).orderBy(*ORDER)
    r = df.withColumn("_rank", F.rank().over(w)).withColumn("valid_from", valid_from())
    starts = r.groupBy(key, "_rank").agg(F.min("valid_from").alias("_start"))
    nxt = starts.withColumn("_next", F.lead("_start").over(Window.partitionBy(key).orderBy("_rank")))
    r = r.join(nxt.select(key, "_rank", "_next"), [key, "_rank"], "left")
    top = F.max("_rank").over(Window.partitionBy(key))
    end = F.coalesce(F.col("_next") - F.expr("INTERVAL 1 MICROSECOND"), F.lit(OPEN_END).cast("timestamp_ntz"))
    return r.withColumn("valid_to", end).withColumn("is_current", F.col("_rank") == top)


def scd2_validation(spark: SparkSession, root: str) -> DataFrame:
    """Version-range faults of a shift table built with tie-sharing ranks
    over every usable row (replays kept); one row per faulty version."""
    rows = ChangeLog(spark, root).read("shift_changes", deletes="keep")
    built = ranked_versions(rows.withColumnRenamed("id", "shift_id"), "shift_id")
    flagged = Q.validate_ranges(built, "shift_id", [*ORDER, "load_timestamp", "filename"])
    return flagged.filter(Q.any_flag()).select("shift_id", "row_number", *Q.FLAG_COLUMNS)


def validate_history(history: DataFrame, key: str = "natural_key") -> DataFrame:
    """Faulty rows of a table written with possum.operators.versioning.scd2."""
    flagged = Q.validate_ranges(history, key, ["version_number"])
    return flagged.filter(Q.any_flag())


# ---- foreign keys, unknown members, duplicates -----------------------------------------

NULL_FK_COLUMNS = {
    "check_changes": ["employee_id", "day_part_id", "order_type_id", "status_reason_id"],
    "shift_changes": ["employee_id"],
    "card_txn_changes": ["check_id"],
    "employee_changes": ["job_position_id"],
    "menu_item_changes": ["report_category_id"],
    "giftcard_txn_changes": ["pos_check_id"],
}


def null_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """NULL count per foreign-key column among current rows (orphans not sought)."""
    log = ChangeLog(spark, root)
    parts = []
    for table, cols in NULL_FK_COLUMNS.items():
        cur = latest(log.read(table, deletes="keep").select("id", *ORDER, *cols), ["id"])
        parts.append(Q.null_counts(cur, table, cols))
    return reduce(DataFrame.unionByName, parts)


UNKNOWN_DIMENSIONS = ["organization", "location", "job_position", "menu_item", "employee"]


def unknown_member_rows(spark: SparkSession, root: str) -> DataFrame:
    """The -1 member of each dimension, added once when the source has none."""
    log = ChangeLog(spark, root)
    parts = []
    for entity in UNKNOWN_DIMENSIONS:
        hist = dimension_history(log, entity).drop("natural_key")
        with_member = Q.unknown_member(hist, "id")
        label = "name" if "name" in hist.columns else "first_name"
        parts.append(with_member.filter(F.col("id") == -1).select(
            F.lit(entity).alias("dimension"), F.col("id").cast("bigint").alias("natural_key"),
            F.col(label).alias("name"), "is_current", "valid_from"))
    return reduce(DataFrame.unionByName, parts)


def _identity_cols(table: str) -> list:
    job = F.col("job_position_id") if table == "overtime_rule_changes" else F.lit(None).cast("bigint")
    return [F.col("id"), F.col("sequence_number"), F.col("src_version"), job.alias("job_position_id")]


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of fully identical rows in every change log, with copy count."""
    log = ChangeLog(spark, root)
    parts = []
    for table in TABLES:
        g = Q.duplicate_groups(log.raw(table))
        parts.append(g.select(F.lit(table).alias("table_name"), *_identity_cols(table), "copies",
                              F.col("load_timestamp").alias("latest_load")))
    return reduce(DataFrame.unionByName, parts)


def duplicate_rows(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    """Every stored copy of a repeated row, newest load first; with a limit,
    the first `limit` rows per table in that order."""
    groups = duplicate_groups(spark, root)
    copies = groups.select("table_name", "id", "sequence_number", "src_version", "job_position_id",
                           F.col("latest_load").alias("load_timestamp"), "copies",
                           F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("_c")
                           ).drop("_c")
    order = [F.col("load_timestamp").desc(), "table_name", "id", "sequence_number", "src_version",
             "job_position_id"]
    if limit is None:
        return copies.orderBy(*order)
    per_table = [copies.filter(F.col("table_name") == t).orderBy(*order).limit(int(limit))
                 for t in TABLES]
    return reduce(DataFrame.unionByName, per_table)


def duplicate_removal(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite every change log with one copy of each distinct row; report
    rows before and after.  Tables are written under out_dir."""
    from possum.sources.sinks import new_run_dir
    log = ChangeLog(spark, root)
    out = out_dir or new_run_dir(spark, "deduplicated")
    results = []
    for table in TABLES:
        raw = log.raw(table)
        raw.distinct().write.mode("overwrite").parquet(f"{out}/{table}.parquet")
        before = raw.count()
        after = spark.read.parquet(f"{out}/{table}.parquet").count()
        results.append((table, before, after, before - after))
    return spark.createDataFrame(results, "table_name string, rows_before bigint, rows_after bigint, removed bigint")


# ---- reconciliations -------------------------------------------------------------------

def _array_sum(arr, pred, value):
    zero = F.lit(0).cast(MONEY)
    return F.aggregate(F.filter(arr, pred), zero, lambda acc, x: (acc + F.coalesce(value(x), zero)).cast(MONEY))


def reconcile_rows(doc: CheckDocument) -> DataFrame:
    """Current closed checks with header discounts and tax against the sums of
    their arrays.  When the current items text is the not-modified marker the
    latest usable items text is used; an unusable current items text drops
    the check."""
    sold = lambda i: i["status"].isin(*SOLD_ITEM)
    v = doc._base("status", "location_id", "is_training", F.col("info_j").alias("_i"),
                  F.col("balance_j").alias("_b"), F.col("items_j").alias("_items"),
                  F.col("items_not_modified").alias("_marker"))
    v = v.select(
        "check_id", *ORDER, "status", "location_id", "is_training", "_marker",
        (F.col("_i").isNotNull() & F.col("_b").isNotNull()).alias("_header_ok"),
        F.col("_items").isNotNull().alias("_items_ok"),
        money(F.col("_b.discountCheck")).alias("header_check"),
        money(F.col("_b.discountItem")).alias("header_item"),
        money(F.col("_b.tax")).alias("header_tax"),
        _array_sum(F.col("_i.discounts"), lambda d: d["status"] == "Enabled",
                   lambda d: money(d["appliedValue"])).alias("array_check"),
        _array_sum(F.col("_items"), sold, lambda i: money(i["discount"])).alias("array_item"),
        _array_sum(F.col("_items"), sold, lambda i: money(i["tax"])).alias("item_tax"))
    cur = latest(v, ["check_id"])
    last_items = latest(v.filter("_items_ok").select("check_id", *ORDER, "array_item", "item_tax"),
                        ["check_id"]).select("check_id", F.col("array_item").alias("_li"),
                                             F.col("item_tax").alias("_lt"))
    cur = cur.filter((F.col("status") == "Closed") & not_training() & F.col("_header_ok")
                     & (F.col("_items_ok") | F.col("_marker")))
    cur = cur.join(last_items, "check_id", "left")
    from_marker = F.col("_marker")
    cur = cur.select("check_id", "location_id", "header_check", "array_check", "header_item",
                     F.when(from_marker, F.col("_li")).otherwise(F.col("array_item")).alias("array_item"),
                     "header_tax",
                     F.when(from_marker, F.col("_lt")).otherwise(F.col("item_tax")).alias("item_tax"))
    return cur.join(doc.check_fiscal, "check_id", "left")


def discount_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Closed checks whose header check or item discount differs from the sum
    of their arrays by more than 0.001."""
    r = reconcile_rows(CheckDocument(spark, root))
    z = F.lit(0).cast(MONEY)
    r = r.select("check_id", "location_id", "fiscal_date",
                 *[F.coalesce(c, z).cast(MONEY).alias(c) for c in
                   ("header_check", "array_check", "header_item", "array_item")])
    bad = (F.abs(F.col("header_check") - F.col("array_check")) > 0.001) | \
          (F.abs(F.col("header_item") - F.col("array_item")) > 0.001)
    return r.filter(bad)


def tax_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Closed checks whose header tax differs from the tax of their open items."""
    r = reconcile_rows(CheckDocument(spark, root))
    z = F.lit(0).cast(MONEY)
    r = r.select("check_id", "location_id", "fiscal_date",
                 F.coalesce("header_tax", z).cast(MONEY).alias("header_tax"),
                 F.coalesce("item_tax", z).cast(MONEY).alias("item_tax"))
    return r.filter(F.col("header_tax") != F.col("item_tax")).withColumn(
        "difference", (F.col("header_tax") - F.col("item_tax")).cast(MONEY))


# ---- freshness, grain, JSON profile, late rows -----------------------------------------------

def freshness_check(spark: SparkSession, root: str, as_of="2026-04-01") -> DataFrame:
    """Whether the newest current fiscal date of checks and shifts is as_of - 1."""
    doc = CheckDocument(spark, root)
    expected = as_date(as_of) - dt.timedelta(days=1)
    checks = doc.checks.agg(F.max("fiscal_date").alias("newest_fiscal_date")).withColumn(
        "table_name", F.lit("checks"))
    shifts = shifts_current(doc.log).agg(F.max("fiscal_date").alias("newest_fiscal_date")).withColumn(
        "table_name", F.lit("shifts"))
    both = checks.unionByName(shifts)
    return both.select("table_name", "newest_fiscal_date", F.lit(expected).alias("expected"),
                       F.coalesce(F.col("newest_fiscal_date") == F.lit(expected), F.lit(False)).alias("passed"))


def report_grain(report: DataFrame, keys) -> DataFrame:
    """Keys that occur more than once in a report (join fan-out)."""
    return report.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).filter("occurrences > 1")


def report_grain_check(spark: SparkSession, root: str) -> DataFrame:
    """Fan-out check of the product-mix report on (check_id, item_id)."""
    return report_grain(product_mix_rows(spark, root), ["check_id", "item_id"])


def _json_type(v):
    s = F.schema_of_variant(v)
    return (F.when(s.startswith("OBJECT"), "object").when(s.startswith("ARRAY"), "array")
            .when(s == "STRING", "string").when(s == "BOOLEAN", "boolean")
            .when(s == "VOID", "null").otherwise("number"))


def json_type_profile(spark: SparkSession, root: str) -> DataFrame:
    """JSON types found under each key of the check document columns: top-level
    keys of info and balance, element keys of items and payments."""
    rows = dedupe(ChangeLog(spark, root).read("check_changes", deletes="keep"))
    parts = []
    for col, shape in (("info", "object"), ("balance", "object"), ("items", "array"), ("payments", "array")):
        text = F.col(col)
        parsed = (F.from_json(text, "map<string,variant>") if shape == "object"
                  else F.from_json(text, "array<map<string,variant>>"))
        base = rows.select(text.alias("_t"), parsed.alias("_p"))
        bad = base.filter(F.col("_p").isNull()).select(
            F.lit("").alias("json_key"),
            F.when(F.col("_t") == F.lit(NOT_MODIFIED), "unchanged").otherwise("invalid").alias("json_type"))
        good = base.filter(F.col("_p").isNotNull())
        if shape == "array":
            good = good.select(F.explode("_p").alias("_p"))
        kv = good.select(F.explode("_p")).select(F.col("key").alias("json_key"),
                                                 _json_type(F.col("value")).alias("json_type"))
        parts.append(kv.unionByName(bad).groupBy("json_key", "json_type").agg(
            F.count(F.lit(1)).alias("occurrences")).withColumn("column_name", F.lit(col)))
    return reduce(DataFrame.unionByName, parts).select("column_name", "json_key", "json_type", "occurrences")


def late_row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows that would be lost by a daily incremental append: at or below the
    high-water mark of the loads of earlier days."""
    log = ChangeLog(spark, root)
    parts = []
    for table in ("check_changes", "shift_changes", "card_txn_changes"):
        rows = log.read(table, deletes="keep").select(
            "id", "sequence_number", F.to_date("load_timestamp").alias("load_date"))
        daily = rows.groupBy("load_date").agg(F.max("sequence_number").alias("_day_max"))
        w = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
        marks = daily.select("load_date", F.coalesce(F.max("_day_max").over(w), F.lit(0)).alias("_mark"))
        lost = rows.join(marks, "load_date").filter(F.col("sequence_number") <= F.col("_mark"))
        parts.append(lost.groupBy("load_date").agg(
            F.count(F.lit(1)).alias("lost_rows"), F.count_distinct("id").alias("distinct_keys"))
            .withColumn("table_name", F.lit(table)))
    return reduce(DataFrame.unionByName, parts).select("table_name", "load_date", "lost_rows", "distinct_keys")


# ---- snapshot comparison -----------------------------------------------------------------

def snapshot_diff(new: DataFrame, old: DataFrame, keys, content) -> DataFrame:
    """Mark each key of `new` as new, changed or unchanged by a content hash
    (NULLs hash alike); keys only in `old` are not reported."""
    digest = lambda df: df.select(*keys, F.sha2(F.to_json(F.struct(*content), {"ignoreNullFields": "false"}), 256)
                                  .alias("_h"))
    n, o = digest(new), digest(old).withColumnRenamed("_h", "_old")
    j = n.join(o, list(keys), "left")
    state = (F.when(F.col("_old").isNull(), "new").when(F.col("_h") != F.col("_old"), "changed")
             .otherwise("unchanged"))
    return j.select(*keys, state.alias("state"))


def snapshot_sync(spark: SparkSession, root: str, cutoff="2025-07-01") -> DataFrame:
    """Menu items as of the cutoff load against now: new, changed or unchanged."""
    log = ChangeLog(spark, root)
    rows = log.read("menu_item_changes", deletes="keep")
    content = [F.upper(F.trim("name")).alias("name"), "price", "report_category_id", "is_active"]
    cols = ["id", *ORDER, "name", "price", "report_category_id", "is_active"]
    old = latest(rows.filter(F.col("load_timestamp") < F.lit(cutoff).cast("timestamp_ntz")).select(*cols), ["id"])
    new = latest(rows.select(*cols), ["id"])
    return snapshot_diff(new, old, ["id"], content)
