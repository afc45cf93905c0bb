"""Detail reports over the versioned facts.

Every report takes an inclusive fiscal-date range and a location list (None
means all), applies them to the current check before joining, and returns
one row per business key.  A *sold item* is a current item with status Added
or Sent on a current, Closed, non-training check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.functions.values import MONEY, UNITS6, clean_text, local_time, seconds_between
from possum.plans.allocations import surcharge_shares
from possum.plans.checks import SOLD_ITEM, CheckDocument
from possum.plans.dims import Dimensions
from possum.plans.flat import (
    card_transactions_current, gift_card_transactions_current, pay_in_outs_current,
    shifts_current)
from possum.plans.scope import as_date, in_scope, parse_locations
from possum.sources.changelog import ChangeLog

def not_training():
    """Rows of non-training checks (a NULL flag counts as not training)."""
    return ~F.coalesce(F.col("is_training"), F.lit(False))
REDEMPTIONS = ("Adjust", "NoNSFSale", "VoidSale")
RELOADS = ("Reload", "VoidReload")
ISSUES = ("Issue", "VoidIssue")


def closed_checks(doc: CheckDocument, start=None, end=None, locations=None) -> DataFrame:
    """Current Closed, non-training checks with fiscal date and location in scope."""
    return doc.checks.filter((F.col("status") == "Closed") & not_training()
                             & in_scope("fiscal_date", "location_id", start, end, locations))


def sold_items(doc: CheckDocument, start=None, end=None, locations=None) -> DataFrame:
    """Current Added/Sent items of closed checks in scope, with check columns."""
    checks = closed_checks(doc, start, end, locations).select(
        "check_id", "location_id", F.col("number").alias("check_number"),
        F.col("unpaid").alias("check_unpaid"), F.col("employee_id").alias("check_employee_id"))
    items = doc.items.filter(F.col("status").isin(*SOLD_ITEM))
    return items.join(checks, "check_id")


def _tax_basis(doc: CheckDocument) -> DataFrame:
    """Per item: max over its taxes of gross (when the tax matches gross x rate
    within 0.009) else the applied amount."""
    items = doc.items.select("check_id", "item_id", "gross", "applied_amount")
    taxes = doc.item_taxes.select("check_id", "item_id", "tax", "percent")
    t = taxes.join(items, ["check_id", "item_id"])
    matches = F.abs(F.col("tax") - F.col("gross") * F.col("percent") / 100) < F.lit(0.009)
    basis = F.when(matches, F.col("gross")).otherwise(F.col("applied_amount"))
    return t.groupBy("check_id", "item_id").agg(F.max(basis).cast(MONEY).alias("item_tax_basis"))


def _item_fees(doc: CheckDocument) -> DataFrame:
    shares = surcharge_shares(doc).filter(~F.coalesce(F.col("is_gratuity"), F.lit(False)))
    return shares.groupBy("check_id", "item_id").agg(F.sum("allocated").alias("fees"))


def product_mix_rows(spark: SparkSession, root: str, start=None, end=None,
                     locations=None, doc: CheckDocument | None = None,
                     dims: Dimensions | None = None) -> DataFrame:
    doc = doc or CheckDocument(spark, root, start=start, end=end, locations=locations)
    dims = dims or Dimensions(spark, root)
    items = sold_items(doc, start, end, locations)
    menu = dims.menu_items.select("menu_item_id", "menu_name", "report_category_name",
                                  "cogs_category_name", F.col("report_category_id").alias("_rcid"))
    out = (items.join(menu, "menu_item_id", "left")
           .join(_item_fees(doc), ["check_id", "item_id"], "left")
           .join(_tax_basis(doc), ["check_id", "item_id"], "left"))
    return out.select(
        "check_id", "item_id", "location_id", "fiscal_date", "menu_item_id",
        clean_text("menu_name").alias("menu_item_name"),
        clean_text("report_category_name").alias("report_category"),
        clean_text("cogs_category_name").alias("cogs_category"),
        "quantity", "gross", F.col("discount").alias("item_discount"),
        (F.col("gross") - F.col("discount")).cast(MONEY).alias("net"),
        F.coalesce("fees", F.lit(0)).cast(MONEY).alias("fees"),
        F.col("item_tax_basis").alias("tax_basis"),
        "check_number", "base_price", "tax", "applied_amount", "_rcid")


def product_mix(spark: SparkSession, root: str, start=None, end=None, locations=None) -> DataFrame:
    """Product mix: one row per sold item with menu names, COGS category,
    item discounts, non-gratuity fees and tax basis."""
    return product_mix_rows(spark, root, start, end, locations).drop(
        "check_number", "base_price", "tax", "applied_amount", "_rcid")


def modifier_sales_rows(doc: CheckDocument, start=None, end=None, locations=None) -> DataFrame:
    items = sold_items(doc, start, end, locations).select(
        "check_id", "item_id", "location_id", "fiscal_date", "menu_item_id",
        F.col("quantity").alias("item_quantity"))
    m = doc.modifiers.join(items, ["check_id", "item_id"])
    return m.select(
        "check_id", "item_id", F.col("modifier_index").cast("int"), "location_id", "fiscal_date",
        "menu_item_id", "group_name", F.col("name").alias("modifier_name"),
        F.col("type").alias("modifier_type"), F.col("item_quantity").alias("quantity"), "price",
        (F.col("item_quantity") * F.col("price")).cast(MONEY).alias("sales"))


def modifier_sales(spark: SparkSession, root: str, start=None, end=None, locations=None) -> DataFrame:
    """Modifier report: one row per modifier of a sold item; sales = quantity x price."""
    return modifier_sales_rows(CheckDocument(spark, root, start=start, end=end, locations=locations), start, end, locations)


def tax_detail_rows(doc: CheckDocument, start=None, end=None, locations=None) -> DataFrame:
    items = sold_items(doc, start, end, locations).select(
        "check_id", "item_id", "location_id", "fiscal_date", "gross", "applied_amount",
        "check_unpaid")
    basis = _tax_basis(doc)
    first = F.col("tax_index") == 0
    zero = F.lit(0).cast(MONEY)
    item_rows = (doc.item_taxes.drop("fiscal_date", "tax_basis").join(items, ["check_id", "item_id"])
                 .join(basis, ["check_id", "item_id"], "left")
                 .select(F.lit("item").alias("source"), "check_id",
                         F.col("item_id").alias("line_id"), F.col("tax_index").cast("int"),
                         "location_id", "fiscal_date", "tax_rate_id", "tax_rate_name", "percent",
                         "is_included", "tax",
                         F.when(first, F.col("gross")).otherwise(zero).alias("gross"),
                         F.when(first, F.col("applied_amount")).otherwise(zero).alias("applied_amount"),
                         F.col("item_tax_basis").alias("tax_basis"), "check_unpaid"))
    checks = closed_checks(doc, start, end, locations).select(
        "check_id", "location_id", "fiscal_date", F.col("unpaid").alias("check_unpaid"))
    fee_rows = (doc.fee_taxes.filter(F.col("tax") > 0).join(checks, "check_id")
                .select(F.lit("fee").alias("source"), "check_id",
                        F.col("surcharge_line_id").alias("line_id"),
                        F.col("tax_index").cast("int"), "location_id", "fiscal_date",
                        "tax_rate_id", "tax_rate_name", "percent", "is_included", "tax",
                        zero.alias("gross"), zero.alias("applied_amount"),
                        F.col("basis").alias("tax_basis"), "check_unpaid"))
    return item_rows.unionByName(fee_rows)


def tax_detail(spark: SparkSession, root: str, start=None, end=None, locations=None) -> DataFrame:
    """Tax report: taxes of sold items plus fee taxes of closed checks; item
    gross and applied amount appear on tax index 0 only, so they sum once."""
    return tax_detail_rows(CheckDocument(spark, root, start=start, end=end, locations=locations), start, end, locations).drop("check_unpaid")


def discount_detail_rows(spark, root, start=None, end=None, locations=None,
                         doc: CheckDocument | None = None, dims: Dimensions | None = None) -> DataFrame:
    doc = doc or CheckDocument(spark, root, start=start, end=end, locations=locations)
    dims = dims or Dimensions(spark, root)
    items = sold_items(doc, start, end, locations).select(
        "check_id", "item_id", "location_id", "fiscal_date")
    item_level = doc.item_discounts.join(items, ["check_id", "item_id"]).select(
        F.lit("item").alias("level"), "check_id", "item_id", "discount_id", "location_id",
        "fiscal_date", "reason", "applied_value", "status", "added_by_employee_id",
        "approved_by_employee_id", "added_at")
    checks = closed_checks(doc, start, end, locations).select("check_id", "location_id", "fiscal_date")
    check_level = doc.check_discounts.join(checks, "check_id").select(
        F.lit("check").alias("level"), "check_id", F.lit(-1).cast("bigint").alias("item_id"),
        "discount_id", "location_id", "fiscal_date", "reason", "applied_value", "status",
        "added_by_employee_id", "approved_by_employee_id", "added_at")
    rows = item_level.unionByName(check_level).filter(
        (F.col("status") != "Disabled") & (F.col("applied_value") > 0))
    tz = dims.locations.select("location_id", "tz_name")
    rows = (rows.join(tz, "location_id", "left")
            .join(dims.employee_name("added_by_employee_id", "_added"), "added_by_employee_id", "left")
            .join(dims.employee_name("approved_by_employee_id", "_approved"),
                  "approved_by_employee_id", "left"))
    return rows.select(
        "level", "check_id", "item_id", "discount_id", "location_id", "fiscal_date",
        F.upper(F.trim("reason")).alias("reason"), "applied_value", "added_by_employee_id",
        F.coalesce("_added", F.lit("None")).alias("added_by_name"),
        F.coalesce("_approved", F.lit("None")).alias("approved_by_name"),
        local_time("added_at", "tz_name").alias("added_at_local"))


def discount_detail(spark: SparkSession, root: str, start=None, end=None, locations=None) -> DataFrame:
    """Discount report: item discounts on sold items and check discounts on
    closed checks, with who added and approved them, in local time."""
    return discount_detail_rows(spark, root, start, end, locations)


def fee_detail_rows(doc: CheckDocument, start=None, end=None, locations=None) -> DataFrame:
    checks = closed_checks(doc, start, end, locations).select("check_id", "location_id", "fiscal_date")
    fees = doc.surcharges.filter(~F.coalesce(F.col("is_gratuity"), F.lit(False))
                                 & (F.col("status") != "Disabled"))
    return fees.join(checks, "check_id").select(
        "check_id", "surcharge_line_id", "location_id", "fiscal_date", "surcharge_id", "type",
        "value", "applied_value")


def fee_detail(spark: SparkSession, root: str, start=None, end=None, locations=None) -> DataFrame:
    """Fee report: surcharges on closed checks that are neither gratuities nor disabled."""
    return fee_detail_rows(CheckDocument(spark, root, start=start, end=end, locations=locations), start, end, locations)


def tender_detail_rows(doc: CheckDocument, start=None, end=None, locations=None) -> DataFrame:
    checks = doc.checks.filter(not_training()).select("check_id", "location_id")
    pays = doc.payments.filter(F.col("payment_status") == "Success").join(checks, "check_id")
    pays = pays.filter(in_scope("fiscal_date", "location_id", start, end, locations))
    amount = F.when(F.col("payment_type") == "Cash", F.col("amount_applied")).otherwise(F.col("total"))
    return pays.select(
        "check_id", "payment_id", "location_id", "fiscal_date", "payment_type",
        "payment_method_id", "card_brand", amount.cast(MONEY).alias("amount"), "tip",
        (amount - F.col("tip")).cast(MONEY).alias("pre_tip"))


def tender_detail(spark: SparkSession, root: str, start=None, end=None, locations=None) -> DataFrame:
    """Tender report: successful payments, scoped by the payment's fiscal date."""
    return tender_detail_rows(CheckDocument(spark, root, start=start, end=end, locations=locations), start, end, locations)


def refund_detail_rows(doc: CheckDocument, start=None, end=None, locations=None) -> DataFrame:
    checks = closed_checks(doc, start, end, locations).select("check_id", "location_id", "fiscal_date")
    pays = doc.payments.filter(F.col("payment_status") == "Success").select(
        "check_id", "payment_id", "payment_type", "card_brand",
        F.col("total").alias("payment_amount"), "tip")
    r = doc.refunds.join(pays, ["check_id", "payment_id"]).join(checks, "check_id")
    return r.select(
        "payment_id", F.col("refund_index").cast("int"), "check_id", "location_id",
        "fiscal_date", "payment_type", "card_brand", "payment_amount", "tip", "refund_amount",
        "refunded_at", "refunded_by")


def refund_detail(spark: SparkSession, root: str, start=None, end=None, locations=None) -> DataFrame:
    """Refund report: refunds of successful payments on closed checks."""
    return refund_detail_rows(CheckDocument(spark, root, start=start, end=end, locations=locations), start, end, locations)


def valued_items(doc: CheckDocument) -> DataFrame:
    """Current items with void_unit: (menu price if > 0 else base price) + current modifier prices."""
    mods = doc.modifiers.groupBy("check_id", "item_id").agg(F.sum("price").alias("_mods"))
    unit = F.when(F.col("menu_price") > 0, F.col("menu_price")).otherwise(F.col("base_price"))
    return (doc.items.join(mods, ["check_id", "item_id"], "left")
            .withColumn("void_unit", unit + F.coalesce("_mods", F.lit(0))).drop("_mods"))


def void_detail_rows(doc: CheckDocument, start=None, end=None, locations=None) -> DataFrame:
    checks = doc.checks.filter(not_training() & in_scope("fiscal_date", "location_id", start, end, locations)) \
        .select("check_id", "location_id", "fiscal_date", "opened_at",
                F.col("status").alias("check_status"), F.col("gross").alias("check_gross"))
    acts = doc.activities.filter(F.col("is_void")).join(checks, "check_id")
    value = valued_items(doc).select("check_id", "item_id", "quantity", "status_reason", "void_unit")
    acts = acts.join(value, ["check_id", "item_id"], "left")
    item_amount = F.when(F.col("check_status") != "MergeVoided",
                         F.col("void_unit") * F.col("quantity"))
    amount = F.when(F.col("level") == "item", item_amount).otherwise(F.col("check_gross"))
    minutes = (seconds_between("opened_at", "performed_at") / 60).cast("bigint")
    return acts.select(
        "check_id", F.col("activity_index").cast("int"), "location_id", "fiscal_date", "level",
        "item_id", F.col("performed_by").alias("voided_by"), "approved_by",
        F.coalesce("status_reason", "info").alias("reason"),
        F.floor(F.try_divide(F.unix_micros("performed_at") - F.unix_micros("opened_at"),
                             F.lit(60000000))).cast("bigint").alias("minutes_open"),
        amount.cast(MONEY).alias("amount"))


def void_detail(spark: SparkSession, root: str, start=None, end=None, locations=None) -> DataFrame:
    """Void report: one row per void event with voider, approver, reason,
    minutes since opening and voided amount."""
    return void_detail_rows(CheckDocument(spark, root, start=start, end=end, locations=locations), start, end, locations)


def tips_and_gratuities(spark: SparkSession, root: str, start=None, end=None,
                        locations=None) -> DataFrame:
    """Tip and gratuity per closed check closed strictly inside (start, end)."""
    doc = CheckDocument(spark, root)
    c = doc.checks.filter((F.col("status") == "Closed") & not_training())
    if start is not None:
        c = c.filter(F.col("closed_at") > F.lit(start).cast("timestamp"))
    if end is not None:
        c = c.filter(F.col("closed_at") < F.lit(end).cast("timestamp"))
    locs = parse_locations(locations)
    if locs is not None:
        c = c.filter(F.col("location_id").isin(locs))
    return c.select("check_id", "location_id", "employee_id", "closed_at", "tip",
                    F.col("gratuities").alias("gratuity"))


def card_batch_detail(spark: SparkSession, root: str, start=None, end=None,
                      locations=None) -> DataFrame:
    """Card commands by outcome and brand per location and fiscal day."""
    t = card_transactions_current(ChangeLog(spark, root))
    t = t.filter(F.col("command").isin("Capture", "Refund", "Void", "GoodFaith", "StoreAndForward")
                 & F.col("status").isin("Success", "Declined")
                 & in_scope("fiscal_date", "location_id", start, end, locations))
    brand = F.coalesce(F.upper(F.trim("card_type")), F.lit("NONE"))
    return (t.withColumn("card_type", brand)
            .groupBy("location_id", "fiscal_date", "command", "status", "card_type")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum("total").cast(UNITS6).alias("total"),
                 F.sum("tip").cast(UNITS6).alias("tip")))


def pay_in_out_detail_rows(log: ChangeLog, start=None, end=None, locations=None) -> DataFrame:
    p = pay_in_outs_current(log).filter((F.col("status") == "Success") & ~F.col("is_void"))
    s = shifts_current(log).select("shift_id", "fiscal_date", F.col("employee_id"))
    r = p.join(s, "shift_id").filter(in_scope("fiscal_date", "location_id", start, end, locations))
    return r.select("id", "location_id", "fiscal_date", "shift_id", "employee_id", "reason_id",
                    "reason_name", "reason_type", "payment_method_id", "amount",
                    F.lit(0).cast(UNITS6).alias("void_amount"), "notes")


def pay_in_out_detail(spark: SparkSession, root: str, start=None, end=None,
                      locations=None) -> DataFrame:
    """Pay-in/pay-out report: successful, unvoided rows by the shift's fiscal day."""
    return pay_in_out_detail_rows(ChangeLog(spark, root), start, end, locations)


def pay_in_out_summary(spark: SparkSession, root: str, start=None, end=None,
                       locations=None) -> DataFrame:
    """Signed pay-in/out totals per location and type, split cash / non-cash."""
    d = pay_in_out_detail_rows(ChangeLog(spark, root), start, end, locations)
    signed = F.when(F.col("reason_type") == "PayOut", -F.col("amount")).otherwise(F.col("amount"))
    return (d.withColumn("is_cash", F.coalesce(F.col("payment_method_id") == 61, F.lit(False)))
            .groupBy("location_id", "reason_type", "is_cash")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(signed).cast(UNITS6).alias("total")))


# ---- gift cards ---------------------------------------------------------------

def default_as_of(df: DataFrame, ts_col: str):
    """The day after the newest date in a column: one distributed aggregate."""
    newest = df.agg(F.max(F.to_date(ts_col)).alias("d")).first()["d"]
    return None if newest is None else newest + dt.timedelta(days=1)


def _movement():
    return F.when(F.col("opening_balance").isNull(), F.col("signed_amount")) \
        .otherwise(F.col("closing_balance") - F.col("opening_balance"))


def gift_card_aging(spark: SparkSession, root: str, locations=None, as_of=None) -> DataFrame:
    """Cards with a positive balance for the locations' merchants: age and
    issued, reloaded and redeemed totals."""
    t = gift_card_transactions_current(ChangeLog(spark, root))
    if as_of is None:
        as_of = default_as_of(t, "created_at")
    t = t.withColumn("as_of", F.lit(as_date(as_of)))
    t = t.filter(F.col("created_at") < F.col("as_of").cast("timestamp"))
    locs = parse_locations(locations)
    if locs is not None:
        merchants = t.filter(F.col("location_id").isin(locs)).select("merchant_id").distinct()
        t = t.join(merchants, "merchant_id", "left_semi")
    t = t.withColumn("movement", _movement())
    last = F.max(F.struct("created_at", "transaction_id", "closing_balance", "account", "merchant_id"))
    redeem = F.col("command").isin(*REDEMPTIONS)
    zero = F.lit(0).cast("decimal(18,4)")
    g = t.groupBy("giftcard_id").agg(
        last.alias("_last"), F.min("created_at").alias("first_at"), F.first("as_of").alias("as_of"),
        F.coalesce(F.sum(F.when(F.col("command").isin(*ISSUES), F.col("movement"))), zero).alias("issued"),
        F.coalesce(F.sum(F.when(F.col("command").isin(*RELOADS), F.col("movement"))), zero).alias("reloaded"),
        F.coalesce(-F.sum(F.when(redeem, F.col("movement"))), zero).alias("redeemed"),
        F.max(F.when(redeem, F.col("created_at"))).alias("last_redeemed_at"))
    g = g.filter(F.col("_last.closing_balance") > 0)
    return g.select(
        "giftcard_id", F.col("_last.account").alias("account"),
        F.col("_last.merchant_id").alias("merchant_id"), "first_at",
        F.datediff("as_of", F.to_date("first_at")).cast("int").alias("age_days"),
        F.col("issued").cast("decimal(18,4)"), F.col("reloaded").cast("decimal(18,4)"),
        F.col("redeemed").cast("decimal(18,4)"),
        F.col("_last.closing_balance").cast("decimal(18,4)").alias("balance"), "last_redeemed_at")


def gift_card_issuance(spark: SparkSession, root: str, start=None, end=None,
                       locations=None) -> DataFrame:
    """Gift cards issued in range, with the issuing check when there is one."""
    t = gift_card_transactions_current(ChangeLog(spark, root))
    t = t.filter((F.col("command") == "Issue")
                 & in_scope(F.to_date("created_at"), "location_id", start, end, locations))
    return t.select("transaction_id", "giftcard_id", "account", "location_id", "created_at",
                    "amount", "pos_check_id", F.col("pos_check_id").isNull().alias("imported"))


def gift_card_liability(spark: SparkSession, root: str, start=None, end=None,
                        locations=None) -> DataFrame:
    """One row per reload or redemption with issuing and spending location and
    opening, closing and current balance."""
    t = gift_card_transactions_current(ChangeLog(spark, root))
    per_card = t.groupBy("giftcard_id").agg(
        F.min(F.when(F.col("command") == "Issue",
                     F.struct("created_at", "transaction_id", "location_id"))).alias("_issue"),
        F.max(F.struct("created_at", "transaction_id", "closing_balance")).alias("_last"))
    per_card = per_card.filter(F.col("_issue").isNotNull()).select(
        "giftcard_id", F.col("_issue.location_id").alias("issuing_location_id"),
        F.col("_last.closing_balance").alias("current_balance"))
    moves = t.filter(F.col("command").isin(*RELOADS, *REDEMPTIONS)
                     & in_scope(F.to_date("created_at"), "location_id", start, end, locations))
    r = moves.join(per_card, "giftcard_id")
    return r.select("transaction_id", "giftcard_id", "command", "issuing_location_id",
                    F.col("location_id").alias("spending_location_id"),
                    _movement().cast("decimal(18,4)").alias("movement"), "opening_balance",
                    "closing_balance", "current_balance")


def gift_card_movements(spark: SparkSession, root: str, start=None, end=None,
                        locations=None) -> DataFrame:
    """Reload and redemption amounts per gift-card transaction on closed checks."""
    doc = CheckDocument(spark, root, start=start, end=end, locations=locations)
    checks = closed_checks(doc, start, end, locations).select(
        F.col("check_id").alias("pos_check_id"), "location_id", "fiscal_date")
    t = gift_card_transactions_current(doc.log).drop("location_id").join(checks, "pos_check_id")
    mv = _movement()
    zero = F.lit(0).cast("decimal(18,4)")
    return t.select(
        "transaction_id", F.col("pos_check_id").alias("check_id"), "location_id", "fiscal_date",
        "command",
        F.when(F.col("command").isin(*RELOADS), mv).otherwise(zero).cast("decimal(18,4)").alias("reload"),
        F.when(F.col("command").isin(*REDEMPTIONS), -mv).otherwise(zero).cast("decimal(18,4)").alias("redemption"))
