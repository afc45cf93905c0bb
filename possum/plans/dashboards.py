"""Dashboards: sales and labor measures with overlapping period flags, and
live views read straight from the raw change rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.functions.calendar import week_start
from possum.functions.values import MONEY, local_time, seconds_between
from possum.operators.versioning import latest
from possum.plans.checks import SOLD_ITEM, CheckDocument
from possum.plans.dims import Dimensions
from possum.plans.labor import DEFAULT_AS_OF, _instant, payroll_offsets
from possum.plans.reports import not_training
from possum.plans.scope import as_date, in_scope, parse_locations
from possum.sources import documents as J
from possum.functions.values import as_date as text_date, money, try_cast

FLAGS = ["in_range", "is_today", "is_yesterday", "is_this_week", "is_last_week",
         "is_this_month", "is_last_month", "is_last_year"]


def period_flags(day_col: str, today: dt.date, offset_col: str, start=None, end=None) -> list[Column]:
    """Overlapping period flags of a fiscal date relative to `today`.

    Weeks are payroll weeks (start = day - ((weekday - offset) mod 7)); last
    week is the seven days before this week's start, wrapping across years.
    """
    d, t = F.col(day_col), F.lit(today)
    this_week = week_start(t, offset_col)
    month = F.trunc(t, "month")
    last_month = F.add_months(month, -1)
    return [
        in_scope(d, F.lit(0), start, end, None).alias("in_range"),
        (d == t).alias("is_today"),
        (d == F.date_sub(t, 1)).alias("is_yesterday"),
        ((d >= this_week) & (d <= t)).alias("is_this_week"),
        ((d >= F.date_sub(this_week, 7)) & (d < this_week)).alias("is_last_week"),
        ((d >= month) & (d <= t)).alias("is_this_month"),
        ((d >= last_month) & (d < month)).alias("is_last_month"),
        (F.year(d) == F.lit(today.year - 1)).alias("is_last_year"),
    ]


def _today(as_of) -> dt.date:
    return _instant(as_of).date()


def _dashboard_rows(doc: CheckDocument, dims: Dimensions, locations=None) -> DataFrame:
    """Check rows and item rows with local hour, daypart, order type, menu item."""
    checks = doc.checks.filter(not_training() & F.col("status").isin("Closed", "Voided", "MergeVoided"))
    locs = parse_locations(locations)
    if locs is not None:
        checks = checks.filter(F.col("location_id").isin(locs))
    checks = checks.join(payroll_offsets(dims), "location_id", "left")
    voided = F.col("status").isin("Voided", "MergeVoided")
    hour = F.hour(local_time(F.coalesce("closed_at", "opened_at"), "tz_name"))
    base = ["location_id", "fiscal_date", "payroll_offset", "day_part_id", "order_type_id"]
    c = checks.select(
        *base, hour.alias("local_hour"), F.lit("check").alias("row_type"),
        F.lit(None).cast("bigint").alias("menu_item_id"),
        F.when(~voided, F.lit(1)).otherwise(0).alias("checks"),
        F.when(~voided, F.col("party_size")).otherwise(0).alias("guests"),
        F.when(~voided, F.col("surcharge")).alias("fees"),
        F.when(~voided, F.col("gratuities")).alias("gratuity"),
        F.when(~voided, (seconds_between("opened_at", "closed_at") / 60)).alias("table_minutes"),
        F.when(~voided, F.col("discount_check")).alias("check_discounts"),
        F.when(voided, F.col("gross")).alias("voids"),
        F.lit(None).cast("decimal(18,4)").alias("item_count"),
        F.lit(None).cast(MONEY).alias("net"), F.lit(None).cast(MONEY).alias("gross"),
        F.lit(None).cast(MONEY).alias("item_discounts"))
    items = doc.items.drop("fiscal_date").join(checks.select("check_id", *base, "closed_at", "opened_at", "tz_name",
                                         F.col("status").alias("check_status")), "check_id")
    sold = F.col("status").isin(*SOLD_ITEM) & (F.col("check_status") == "Closed")
    item_void = (F.col("status") == "Voided") & (F.col("check_status") == "Closed")
    i = items.filter(sold | item_void).select(
        *base, hour.alias("local_hour"), F.lit("item").alias("row_type"), "menu_item_id",
        F.lit(0).alias("checks"), F.lit(0).alias("guests"), F.lit(None).cast(MONEY).alias("fees"),
        F.lit(None).cast(MONEY).alias("gratuity"), F.lit(None).cast("double").alias("table_minutes"),
        F.lit(None).cast(MONEY).alias("check_discounts"),
        F.when(item_void, F.col("gross")).alias("voids"),
        F.when(sold, F.col("quantity")).alias("item_count"),
        F.when(sold, F.col("applied_amount")).alias("net"),
        F.when(sold, F.col("gross")).alias("gross"),
        F.when(sold, F.col("discount")).alias("item_discounts"))
    return c.unionByName(i)


MEASURES = ["checks", "guests", "fees", "gratuity", "table_minutes", "check_discounts", "voids",
            "item_count", "net", "gross", "item_discounts"]


def _measure_aggs():
    return [F.sum(m).alias(m) for m in MEASURES]


def sales_dashboard(spark: SparkSession, root: str, start=None, end=None, locations=None,
                    as_of=None) -> DataFrame:
    """Check and item measures by local hour, daypart, order type and menu
    item, with overlapping period flags relative to as_of."""
    doc, dims = CheckDocument(spark, root, locations=locations), Dimensions(spark, root)
    today = _today(as_of)
    rows = _dashboard_rows(doc, dims, locations)
    rows = rows.select("*", *period_flags("fiscal_date", today, "payroll_offset", start, end))
    keys = ["row_type", "location_id", "fiscal_date", "local_hour", "day_part_id",
            "order_type_id", "menu_item_id", *FLAGS]
    return rows.groupBy(*keys).agg(*_measure_aggs())


def manager_sales(spark: SparkSession, root: str, start=None, end=None, locations=None,
                  as_of=None) -> DataFrame:
    """Sales measures by location, order type, menu item, category and
    period flags, from last year's end to today; rows with no flag dropped.
    As in the labor figures beside it, "today" is the last full day before as_of."""
    today = _today(as_of) - dt.timedelta(days=1)
    since = dt.date(today.year - 1, 12, 31)
    doc, dims = CheckDocument(spark, root, start=since, end=today, locations=locations), Dimensions(spark, root)
    rows = _dashboard_rows(doc, dims, locations).filter(in_scope("fiscal_date", "location_id", since, today))
    rows = rows.join(dims.menu_items.select("menu_item_id", "report_category_name"),
                     "menu_item_id", "left")
    flags = period_flags("fiscal_date", today, "payroll_offset", start, end)
    rows = rows.select("*", *flags)
    rows = rows.filter(F.greatest(*[F.col(f) for f in FLAGS if f != "in_range"]))
    keys = ["row_type", "location_id", "order_type_id", "menu_item_id",
            F.coalesce(F.trim("report_category_name"), F.lit("None")).alias("category"),
            *[f for f in FLAGS if f != "in_range"]]
    return rows.groupBy(*keys).agg(*_measure_aggs())


def live_sales(spark: SparkSession, root: str, day=None, locations=None) -> DataFrame:
    """Today's check items straight from the raw check rows: the latest row
    of each check with a usable items text, open checks excluded, voided
    checks counted, void amount = item gross."""
    doc = CheckDocument(spark, root, deletes="keep")
    rows = doc._base("status", "location_id", "is_training",
                     text_date(F.col("info_j.fiscalDate")).alias("info_day"),
                     F.col("items_j").alias("_items"))
    if day is None:
        day = rows.agg(F.max("info_day").alias("d")).first()["d"]
    rows = rows.filter(F.col("_items").isNotNull())
    cur = latest(rows, ["check_id"])
    cur = cur.filter((F.col("info_day") == F.lit(as_date(day))) & (F.col("status") != "Opened")
                     & not_training())
    locs = parse_locations(locations)
    if locs is not None:
        cur = cur.filter(F.col("location_id").isin(locs))
    e = cur.select("check_id", "location_id", F.col("status").alias("check_status"),
                   F.explode("_items").alias("_it"))
    it = F.col("_it")
    gross, disc = money(it["gross"]), money(it["discount"])
    void = (it["status"] == "Voided") | F.col("check_status").isin("Voided", "MergeVoided")
    from possum.functions.values import as_long
    return e.select(
        "check_id", as_long(it["id"]).alias("item_id"), "location_id", "check_status",
        it["status"].alias("item_status"), try_cast(it["quantity"], "decimal(18,4)").alias("quantity"),
        gross.alias("gross"), disc.alias("item_discount"), (gross - disc).cast(MONEY).alias("net"),
        F.when(void, gross).otherwise(F.lit(0).cast(MONEY)).cast(MONEY).alias("void_amount"))
