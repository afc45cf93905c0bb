"""Partner and ledger feeds: reshaped report rows for accounting, analytics,
scheduling and data-share partners.  The file exports that write them live
in possum.plans.exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from possum.functions.values import MONEY, UNITS6, clean_text, from_millionths, local_time
from possum.operators.versioning import dedupe, latest
from possum.plans.cash import current_rows
from possum.plans.checks import SOLD_ITEM, CheckDocument
from possum.plans.dims import Dimensions
from possum.plans.flat import shifts_current
from possum.plans.reports import (
    not_training, closed_checks, discount_detail_rows, fee_detail_rows, modifier_sales_rows,
    product_mix_rows, sold_items, tax_detail_rows, tender_detail_rows, void_detail_rows)
from possum.plans.scope import as_date, in_scope, parse_locations
from possum.sources import documents as J
from possum.sources.changelog import ChangeLog
from possum.sources.sinks import new_run_dir, write_csv
from possum.functions.values import as_bool, as_long, money, try_cast


def _org_of(dims: Dimensions) -> DataFrame:
    return dims.locations.select("location_id", "organization_id")


# ---- analytics-partner feed ----------------------------------------------------

def feed_check_headers_rows(doc: CheckDocument, dims: Dimensions, start=None, end=None,
                            locations=None) -> DataFrame:
    c = closed_checks(doc, start, end, locations).join(
        dims.locations.select("location_id", "tz_name"), "location_id", "left")
    return c.select("check_id", "location_id", "fiscal_date", "number", "revenue_center_id",
                    "employee_id", local_time("opened_at", "tz_name").alias("opened_local"),
                    local_time("closed_at", "tz_name").alias("closed_local"),
                    F.col("party_size").alias("covers"), "net", "tax", "total")


def feed_check_headers(spark: SparkSession, root: str, start=None, end=None, locations=None) -> DataFrame:
    """Closed check headers with local open and close times and covers."""
    return feed_check_headers_rows(CheckDocument(spark, root, start=start, end=end, locations=locations), Dimensions(spark, root),
                                   start, end, locations)


def feed_check_details_rows(doc: CheckDocument, dims: Dimensions, start=None, end=None,
                            locations=None) -> DataFrame:
    c = closed_checks(doc, start, end, locations).select(
        "check_id", "location_id", F.col("employee_id").alias("server_id"))
    emp = dims.employees.select(F.col("employee_id").alias("server_id"),
                                F.col("employee_job_position_id").alias("_job"))
    i = doc.items.join(c, "check_id").join(emp, "server_id", "left")
    return i.select("check_id", "item_id", "location_id", "fiscal_date", "menu_item_id",
                    F.col("status").alias("item_status"), "server_id",
                    F.coalesce("_job", F.lit(-1).cast("bigint")).alias("job_position_id"),
                    "quantity", "applied_amount")


def feed_check_details(spark: SparkSession, root: str, start=None, end=None, locations=None) -> DataFrame:
    """Item lines of closed checks, whatever the item status, with server and job."""
    return feed_check_details_rows(CheckDocument(spark, root, start=start, end=end, locations=locations), Dimensions(spark, root),
                                   start, end, locations)


def feed_check_transfers_rows(doc: CheckDocument, start=None, end=None, locations=None) -> DataFrame:
    """Moves between revenue centers, read from each check's version history.

    For every center other than the first version's, the first version in
    that center is a transfer from the center of the version just before.
    """
    h = dedupe(doc.headers.filter(F.col("info_valid")).select(
        "check_id", "sequence_number", "src_version", "last_commit_timestamp", "filename",
        "revenue_center_id", "updated_at"), ["check_id", "sequence_number", "src_version"])
    order = ["last_commit_timestamp", "sequence_number", "src_version", "filename"]
    w = Window.partitionBy("check_id").orderBy(*order)
    first_rc = F.first("revenue_center_id").over(w.rowsBetween(Window.unboundedPreceding,
                                                               Window.unboundedFollowing))
    h = h.select("*", F.lag("revenue_center_id").over(w).alias("_prev"), first_rc.alias("_first"))
    moves = h.filter(~F.col("revenue_center_id").eqNullSafe(F.col("_first")))
    firsts = moves.groupBy("check_id", "revenue_center_id").agg(
        F.min(F.struct(*order, "_prev", "updated_at")).alias("_m"))
    c = closed_checks(doc, start, end, locations).select("check_id", "location_id", "fiscal_date")
    return firsts.join(c, "check_id").select(
        "check_id", F.col("revenue_center_id").alias("to_revenue_center_id"),
        F.col("_m._prev").alias("from_revenue_center_id"),
        F.col("_m.updated_at").alias("transferred_at"), "location_id", "fiscal_date")


def feed_check_transfers(spark: SparkSession, root: str, start=None, end=None, locations=None) -> DataFrame:
    """Checks moved between revenue centers, from the check's version history."""
    return feed_check_transfers_rows(CheckDocument(spark, root, start=start, end=end, locations=locations), start, end, locations)


def feed_menu_items_rows(doc: CheckDocument, dims: Dimensions, start=None, end=None,
                         locations=None, per_day: bool = False) -> DataFrame:
    c = closed_checks(doc, start, end, locations).select("check_id", "location_id",
                                                          F.col("fiscal_date").alias("_day"))
    i = doc.items.join(c, "check_id")
    keys = ["location_id", "_day", "menu_item_id"] if per_day else ["menu_item_id"]
    seen = i.groupBy(*keys).agg(F.min(F.struct("check_id", "item_id", "menu_item_name")).alias("_s"))
    menu = dims.menu_items.select("menu_item_id", "menu_name", "cogs_category_name",
                                  "report_category_name", F.lit(True).alias("_known"))
    out = seen.join(menu, "menu_item_id", "left")
    known = F.col("_known").isNotNull()
    return out.select(
        *[k for k in keys if k != "menu_item_id"], "menu_item_id",
        F.coalesce("menu_name", F.trim(F.col("_s.menu_item_name"))).alias("name"),
        F.when(known, F.col("cogs_category_name")).otherwise(F.lit("None")).alias("major_category"),
        F.when(known, F.col("report_category_name")).otherwise(F.lit("None")).alias("minor_category"))


def feed_menu_items(spark: SparkSession, root: str, start=None, end=None, locations=None) -> DataFrame:
    """Distinct menu items sold on closed checks, with major and minor category."""
    return feed_menu_items_rows(CheckDocument(spark, root, start=start, end=end, locations=locations), Dimensions(spark, root),
                                start, end, locations)


def feed_dayparts_rows(doc: CheckDocument, start=None, end=None, locations=None) -> DataFrame:
    """Start times of each closed check's daypart, a row for each weekday (0 = Sunday) on which
    its location's current schedule starts that daypart.  A location has few entries."""
    schedule = current_rows(doc.log, "daypart_schedule_changes").select(
        "location_id", F.col("daypart_id").alias("day_part_id"), F.trim("daypart_name").alias("daypart_name"), "day_of_week",
        F.format_string("%02d:%02d", F.expr("start_time div 3600000"), F.expr("start_time div 60000 % 60")).alias("daypart_start"))
    checks = closed_checks(doc, start, end, locations).select(
        "check_id", "location_id", "fiscal_date", "revenue_center_id", "revenue_center_name", "day_part_id")
    return checks.join(schedule, ["location_id", "day_part_id"]).select(*checks.columns, "daypart_name", "day_of_week", "daypart_start")


def feed_dayparts(spark: SparkSession, root: str, start=None, end=None, locations=None) -> DataFrame:
    """Daypart start times per revenue center, one row per closed check and schedule row."""
    return feed_dayparts_rows(CheckDocument(spark, root, start=start, end=end, locations=locations), start, end, locations)


# ---- accounting-ledger feed -------------------------------------------------------

def ledger_sales(spark: SparkSession, root: str, start=None, end=None, locations=None,
                 doc: CheckDocument | None = None) -> DataFrame:
    """Sold items of fully paid checks, numbered within the check; gross and
    tax net of inclusive tax."""
    doc = doc or CheckDocument(spark, root, start=start, end=end, locations=locations)
    i = sold_items(doc, start, end, locations).filter(F.col("check_unpaid") == 0)
    w = Window.partitionBy("check_id").orderBy("item_id")
    inc = F.coalesce("inclusive_tax", F.lit(0))
    return i.select("check_id", "item_id", F.row_number().over(w).alias("line_number"),
                    "location_id", "fiscal_date", "menu_item_id", "quantity",
                    (F.col("gross") - inc).cast(MONEY).alias("gross"), "discount",
                    (F.col("tax") - inc).cast(MONEY).alias("tax"))


def ledger_payments(spark: SparkSession, root: str, start=None, end=None, locations=None,
                    doc: CheckDocument | None = None) -> DataFrame:
    """Successful payments with base amount (pre-tip) and tip."""
    t = tender_detail_rows(doc or CheckDocument(spark, root, start=start, end=end, locations=locations), start, end, locations)
    return t.select("check_id", "payment_id", "location_id", "fiscal_date", "payment_method_id",
                    F.col("pre_tip").alias("base_amount"), "tip")


def ledger_discounts(spark: SparkSession, root: str, start=None, end=None, locations=None,
                     doc: CheckDocument | None = None) -> DataFrame:
    """Check-level discounts on closed checks as comps; promo amount zero."""
    doc = doc or CheckDocument(spark, root, start=start, end=end, locations=locations)
    c = closed_checks(doc, start, end, locations).select("check_id", "location_id", "fiscal_date")
    d = doc.check_discounts.filter(F.col("status") != "Disabled").join(c, "check_id")
    return d.select("check_id", "discount_id", "location_id", "fiscal_date",
                    "standard_discount_id", F.upper(F.trim("reason")).alias("reason"),
                    F.col("applied_value").alias("comp_amount"),
                    F.lit(0).cast(MONEY).alias("promo_amount"))


def ledger_surcharges_rows(doc: CheckDocument, start=None, end=None, locations=None) -> DataFrame:
    c = doc.checks.filter(in_scope("fiscal_date", "location_id", start, end, locations)).select(
        "check_id", "number")
    s = doc.surcharges.join(c, "check_id")
    return s.select("check_id", "surcharge_line_id",
                    F.concat(F.col("number"), F.lit("."), F.col("check_id").cast("string")).alias("check_key"),
                    F.coalesce("applied_value", F.lit(0).cast(MONEY)).alias("amount"), "surcharge_id")


def ledger_surcharges(spark: SparkSession, root: str, start=None, end=None, locations=None,
                      out_dir: str | None = None) -> DataFrame:
    """Every current check surcharge with its amount, keyed 'number.check_id'.  Writes the
    feed as CSV files with headers and returns the written rows."""
    rows = ledger_surcharges_rows(CheckDocument(spark, root, start=start, end=end, locations=locations), start, end, locations)
    out = out_dir or new_run_dir(spark, "ledger_surcharges")
    write_csv(rows, out)
    return spark.read.schema(rows.schema).option("header", True).csv(out)


def ledger_taxes(spark: SparkSession, root: str, start=None, end=None, locations=None,
                 doc: CheckDocument | None = None) -> DataFrame:
    """Positive item and fee taxes with their rate id."""
    t = tax_detail_rows(doc or CheckDocument(spark, root, start=start, end=end, locations=locations), start, end, locations).filter(F.col("tax") > 0)
    return t.select("source", "check_id", "line_id", "tax_index", "location_id", "fiscal_date",
                    "tax_rate_id", "is_included", "tax")


def _scoped_checks(doc, start, end, locations):
    return doc.checks.filter(in_scope("fiscal_date", "location_id", start, end, locations)).select(
        "check_id", F.col("updated_at").alias("_upd"))


def _tax_rates(doc: CheckDocument, start=None, end=None, locations=None) -> DataFrame:
    """Each tax rate's name and percent where it was last used on a check in scope."""
    c = _scoped_checks(doc, start, end, locations)
    cols = ["tax_rate_id", "tax_rate_name", "percent", "check_id"]
    t = doc.item_taxes.select(*cols).unionByName(doc.fee_taxes.select(*cols)).join(c, "check_id")
    r = t.groupBy("tax_rate_id").agg(F.max(F.struct("_upd", "check_id", "tax_rate_name", "percent")).alias("_r"))
    return r.filter(F.col("tax_rate_id").isNotNull() & (F.col("tax_rate_id") != -1)).select(
        "tax_rate_id", F.col("_r.tax_rate_name").alias("tax_rate_name"), F.col("_r.percent").alias("percent"))


def tax_rate_names(doc: CheckDocument) -> DataFrame:
    """id, name of every tax rate."""
    return _tax_rates(doc).select(F.col("tax_rate_id").alias("id"), F.col("tax_rate_name").alias("name"))


def ledger_tax_rates(spark: SparkSession, root: str, start=None, end=None, locations=None,
                     doc: CheckDocument | None = None) -> DataFrame:
    """Distinct tax rates used on checks in scope, plus the unknown member."""
    r = _tax_rates(doc or CheckDocument(spark, root, start=start, end=end, locations=locations), start, end, locations)
    unknown = r.sparkSession.createDataFrame([(-1, "None", None)], r.schema)
    return r.unionByName(unknown)


def ledger_tenders(spark: SparkSession, root: str, start=None, end=None, locations=None,
                   doc: CheckDocument | None = None) -> DataFrame:
    """Distinct payment methods used on checks in scope, plus the unknown member."""
    doc = doc or CheckDocument(spark, root, start=start, end=end, locations=locations)
    c = _scoped_checks(doc, start, end, locations)
    p = doc.payments.join(c, "check_id").groupBy("payment_method_id", "payment_type").count()
    w = Window.partitionBy("payment_method_id").orderBy(F.col("count").desc(), F.col("payment_type").asc())
    r = (p.filter(F.col("payment_method_id").isNotNull() & (F.col("payment_method_id") != -1))
         .withColumn("_n", F.row_number().over(w)).filter("_n = 1")
         .select("payment_method_id", "payment_type"))
    unknown = r.sparkSession.createDataFrame([(-1, "None")], r.schema)
    return r.unionByName(unknown)


def _ledger_text(col):
    return F.coalesce(F.regexp_replace(col, ",", "'"), F.lit("None"))


def ledger_menu_items_rows(dims: Dimensions, with_report_category: bool) -> DataFrame:
    m = dims.menu_items.filter(F.col("report_category_id").isNotNull())
    cols = [_ledger_text(F.col("menu_item_name_id").cast("string")).alias("item_number"),
            _ledger_text(F.trim("menu_name_raw")).alias("item_name"),
            _ledger_text(F.col("cogs_category_name")).alias("category")]
    if with_report_category:
        cols.append(_ledger_text(F.col("report_category_name")).alias("report_category"))
    return m.select(*cols).distinct()


def ledger_menu_items(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Distinct menu items with their COGS category, commas made apostrophes.  Writes the
    feed as CSV with a header and returns its rows."""
    rows = ledger_menu_items_rows(Dimensions(spark, root), False)
    write_csv(rows, out_dir or new_run_dir(spark, "ledger_menu_items"))
    return rows


def poll_menu_items(spark: SparkSession, root: str) -> DataFrame:
    """As the ledger menu items, plus the report category."""
    return ledger_menu_items_rows(Dimensions(spark, root), True)


def _shifts_near(spark, root, start, end, locations) -> DataFrame:
    """Current, unarchived shifts in the range widened by ten days each side."""
    s = shifts_current(ChangeLog(spark, root)).filter(~F.coalesce(F.col("archived"), F.lit(False)))
    lo = None if start is None else as_date(start) - dt.timedelta(days=10)
    hi = None if end is None else as_date(end) + dt.timedelta(days=10)
    return s.filter(in_scope("fiscal_date", "location_id", lo, hi, locations))


def ledger_employees(spark: SparkSession, root: str, start=None, end=None, locations=None) -> DataFrame:
    """Employees with a shift in the range widened by ten days each side."""
    dims = Dimensions(spark, root)
    s = _shifts_near(spark, root, start, end, locations).select("employee_id")
    e = dims.employees.join(s, "employee_id", "left_semi")
    return e.select("employee_id", F.trim("first_name").alias("first_name"),
                    F.trim("last_name").alias("last_name"),
                    F.col("employee_location_id").alias("location_id"),
                    F.col("employee_job_position_id").alias("job_position_id"), "is_active")


def ledger_jobs(spark: SparkSession, root: str, start=None, end=None, locations=None) -> DataFrame:
    """Non-training job positions used by a shift in the widened range."""
    dims = Dimensions(spark, root)
    s = _shifts_near(spark, root, start, end, locations).select("job_position_id")
    j = dims.job_positions.filter(~F.coalesce(F.col("is_training"), F.lit(False)))
    j = j.join(s, "job_position_id", "left_semi")
    return j.select("job_position_id", F.col("job_name").alias("name"), "category_name",
                    "pay_rate_basis", from_millionths("default_rate").alias("default_rate"))


# ---- scheduling partner ------------------------------------------------------------

def workforce_sales_feed(spark: SparkSession, root: str, start=None, end=None,
                         locations=None) -> DataFrame:
    """Net sales, covers and checks per location, fiscal day and order type
    for closed, fully paid checks (a check whose current row is a delete counts)."""
    doc = CheckDocument(spark, root, deletes="keep", start=start, end=end, locations=locations)
    c = doc.checks.filter((F.col("status") == "Closed") & not_training() & (F.col("unpaid") == 0)
                          & in_scope("fiscal_date", "location_id", start, end, locations))
    return c.groupBy("location_id", "fiscal_date", "order_type_id").agg(
        F.coalesce(F.sum("net"), F.lit(0)).cast(MONEY).alias("net_sales"),
        F.coalesce(F.sum("party_size"), F.lit(0)).cast("bigint").alias("covers"),
        F.count(F.lit(1)).alias("checks"))


# ---- data-share partner ---------------------------------------------------------------

def share_checks_rows(doc, dims, start=None, end=None, locations=None) -> DataFrame:
    c = closed_checks(doc, start, end, locations).join(_org_of(dims), "location_id", "left")
    c = c.join(dims.employee_name("employee_id", "_name"), "employee_id", "left")
    return c.select("check_id", "organization_id", "location_id", "fiscal_date", "number",
                    "employee_id", F.coalesce("_name", F.lit("None")).alias("server_name"),
                    "net", "tax", "total", "tip", F.col("gratuities").alias("gratuity"))


def share_checks(spark: SparkSession, root: str, start=None, end=None, locations=None) -> DataFrame:
    """Closed checks with organization, server, totals, tips and gratuities."""
    return share_checks_rows(CheckDocument(spark, root, start=start, end=end, locations=locations), Dimensions(spark, root), start, end, locations)


def share_items(spark: SparkSession, root: str, start=None, end=None, locations=None) -> DataFrame:
    """Product-mix rows with organization, check number, price and tax."""
    dims = Dimensions(spark, root)
    p = product_mix_rows(spark, root, start, end, locations, dims=dims)
    org = dims.locations.select("location_id", "organization_id").join(
        dims.organizations.select("organization_id", "organization_name"), "organization_id", "left")
    p = p.join(org, "location_id", "left")
    return p.select("check_id", "item_id", "organization_id", "organization_name", "location_id",
                    F.col("fiscal_date").alias("business_day"), "check_number", "menu_item_id",
                    F.col("menu_item_name").alias("item_name"),
                    F.col("report_category").alias("item_category"),
                    F.col("base_price").alias("item_price"), "quantity",
                    F.col("tax").alias("item_tax"), "net")


def share_modifiers(spark: SparkSession, root: str, start=None, end=None, locations=None) -> DataFrame:
    """Modifier sales with the parent item and organization."""
    dims = Dimensions(spark, root)
    m = modifier_sales_rows(CheckDocument(spark, root, start=start, end=end, locations=locations), start, end, locations)
    m = m.join(_org_of(dims), "location_id", "left")
    return m.select("check_id", "item_id", "modifier_index", "organization_id", "location_id",
                    "fiscal_date", F.col("menu_item_id").alias("parent_menu_item_id"),
                    "modifier_name", "quantity", "sales")


def share_discounts(spark: SparkSession, root: str, start=None, end=None, locations=None,
                    doc: CheckDocument | None = None) -> DataFrame:
    """Discount rows split into cash discount (reason CASHDISCOUNT) and other."""
    d = discount_detail_rows(spark, root, start, end, locations, doc=doc)
    cash = F.when(F.upper(F.trim("reason")) == "CASHDISCOUNT", F.col("applied_value")).otherwise(
        F.lit(0).cast(MONEY))
    return d.select("level", "check_id", "item_id", "discount_id", "location_id", "fiscal_date",
                    "reason", cash.cast(MONEY).alias("cash_discount"),
                    (F.col("applied_value") - cash).cast(MONEY).alias("other_discount"))


def share_fees(spark: SparkSession, root: str, start=None, end=None, locations=None) -> DataFrame:
    """Non-gratuity fees with organization."""
    dims = Dimensions(spark, root)
    f = fee_detail_rows(CheckDocument(spark, root, start=start, end=end, locations=locations), start, end, locations).join(
        _org_of(dims), "location_id", "left")
    return f.select("check_id", "surcharge_line_id", "organization_id", "location_id",
                    "fiscal_date", "surcharge_id", "applied_value")


def share_gratuities_rows(doc: CheckDocument, start=None, end=None, locations=None) -> DataFrame:
    """Enabled gratuities from each closed check's own current version."""
    c = closed_checks(doc, start, end, locations).select(
        "check_id", "sequence_number", "src_version", "filename", "last_commit_timestamp",
        "location_id", "fiscal_date", "employee_id")
    v = doc.versions.select("check_id", "sequence_number", "src_version", "filename",
                            "last_commit_timestamp", F.col("info_j").alias("_i")).filter(F.col("_i").isNotNull())
    v = v.join(c, ["check_id", "sequence_number", "src_version", "filename", "last_commit_timestamp"])
    s = v.select("check_id", "location_id", "fiscal_date", "employee_id",
                 F.explode("_i.surcharges").alias("_s"))
    s = s.filter(F.coalesce(as_bool(F.col("_s.isGratuity")), F.lit(False)) & (F.col("_s.status") == "Enabled"))
    return s.select("check_id", as_long(F.col("_s.id")).alias("surcharge_line_id"), "location_id",
                    "fiscal_date", "employee_id",
                    try_cast(F.col("_s.value"), "decimal(18,4)").alias("value"),
                    money(F.col("_s.appliedValue")).alias("applied_value")).dropDuplicates(
        ["check_id", "surcharge_line_id"])


def share_gratuities(spark: SparkSession, root: str, start=None, end=None, locations=None) -> DataFrame:
    """Enabled gratuities taken from the closed check's own current version."""
    return share_gratuities_rows(CheckDocument(spark, root, start=start, end=end, locations=locations), start, end, locations)


def share_payments_rows(doc, dims, start=None, end=None, locations=None) -> DataFrame:
    t = tender_detail_rows(doc, start, end, locations).join(_org_of(dims), "location_id", "left")
    name = F.when(F.col("card_brand") != "None", F.col("card_brand")).otherwise(F.col("payment_type"))
    return t.select("check_id", "payment_id", "organization_id", "location_id", "fiscal_date",
                    F.col("payment_type").alias("tender_type"), name.alias("tender_name"),
                    "amount", "tip")


def share_payments(spark: SparkSession, root: str, start=None, end=None, locations=None) -> DataFrame:
    """Successful payments with tender type, name and amount."""
    return share_payments_rows(CheckDocument(spark, root, start=start, end=end, locations=locations), Dimensions(spark, root), start, end, locations)


def share_voids(spark: SparkSession, root: str, start=None, end=None, locations=None) -> DataFrame:
    """Void events with organization."""
    dims = Dimensions(spark, root)
    v = void_detail_rows(CheckDocument(spark, root, start=start, end=end, locations=locations), start, end, locations).join(
        _org_of(dims), "location_id", "left")
    return v.select("check_id", "activity_index", "organization_id", "location_id", "fiscal_date",
                    "level", "item_id", "voided_by", "reason",
                    F.coalesce("amount", F.lit(0).cast(MONEY)).alias("amount"))


def share_item_sales_rows(spark, root, start=None, end=None, locations=None, doc=None, dims=None) -> DataFrame:
    doc = doc or CheckDocument(spark, root, start=start, end=end, locations=locations)
    dims = dims or Dimensions(spark, root)
    i = sold_items(doc, start, end, locations).join(
        dims.menu_items.select("menu_item_id", "report_category_id"), "menu_item_id", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0).cast(MONEY)).cast(MONEY)
    return i.select("check_id", "item_id", "location_id", "fiscal_date",
                    F.date_format("fiscal_date", "yyyy-MM").alias("fiscal_month"), "menu_item_id",
                    F.coalesce("report_category_id", F.lit(-1).cast("bigint")).alias("report_category_id"),
                    F.coalesce("quantity", F.lit(0).cast("decimal(18,4)")).alias("quantity"),
                    z("gross").alias("gross"), z("discount").alias("discount"),
                    z("applied_amount").alias("net"), z("tax").alias("tax"))


def share_item_sales(spark: SparkSession, root: str, start=None, end=None, locations=None) -> DataFrame:
    """Sold items with category ids and zero-filled amounts; net = applied amount."""
    return share_item_sales_rows(spark, root, start, end, locations)

