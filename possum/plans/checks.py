"""Facts flattened from the check document.

A check change row carries the whole check as JSON texts: header (`info`),
totals (`balance`), `items`, `payments`, `activities` and `gift_cards`.  Each
child element is its own versioned entity: its versions are the check versions
that list it, and its current image is the one from the last such version (a
child that disappears from later versions stays current, as the source
warehouse keeps it).  The `__value_not_modified__` marker and truncated JSON
parse to NULL, so such versions list no children of that kind.

`CheckDocument` builds each fact once per instance, so a job that uses several
of them shares one logical subtree per fact and Spark can reuse its exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.functions.values import (
    NOT_MODIFIED, AMOUNT4, as_bool, as_date, as_long, as_ts, money, try_cast)
from possum.operators.versioning import latest, version_count
from possum.plans.scope import in_scope
from possum.sources import documents as J
from possum.sources.changelog import VERSION_ORDER, ChangeLog
from possum.sources.sinks import new_run_dir

ORDER = list(VERSION_ORDER)
SOLD_ITEM = ("Added", "Sent")
OPEN_ITEM = ("Added", "Sent", "IndefiniteHold")
SLOTS = 1 << 20

BALANCE_FIELDS = {
    "gross": "gross", "net": "net", "tax": "tax", "inclusive_tax": "inclusiveTax",
    "discount": "discount", "discount_check": "discountCheck",
    "discount_item": "discountItem", "surcharge": "surcharge", "fees": "fees",
    "gratuities": "gratuities", "giftcards": "giftcards", "tip": "tip", "total": "total",
    "paid": "paid", "unpaid": "unpaid"}

CHECK_COLUMNS = ["number", "uuid", "status", "status_reason_id", "location_id", "employee_id",
                 "day_part_id", "order_type_id", "is_training", "fiscal_date_int",
                 "opened_at", "closed_at", "created_at", "updated_at", "last_change_type"]


def _discount_fields(d: Column, upper_reason: bool) -> list[Column]:
    reason = F.upper(d["reason"]) if upper_reason else d["reason"]
    return [
        as_long(d["id"]).alias("discount_id"),
        as_long(d["standardDiscountId"]).alias("standard_discount_id"),
        d["type"].alias("type"),
        try_cast(d["value"], AMOUNT4).alias("value"),
        money(d["appliedValue"]).alias("applied_value"),
        d["status"].alias("status"),
        d["application"].alias("application"),
        reason.alias("reason"),
        d["receiptName"].alias("receipt_name"),
        F.coalesce(as_long(d["adddedByEmployeeId"]), as_long(d["addedByEmployeeId"]))
        .alias("added_by_employee_id"),
        as_long(d["approvedByEmployeeId"]).alias("approved_by_employee_id"),
        as_ts(d["addedAt"]).alias("added_at"),
    ]


class CheckDocument:
    """Versioned facts of the check document under one change-log root."""

    def __init__(self, spark: SparkSession, root: str, deletes: str = "ignore",
                 start=None, end=None, locations=None):
        """With a range of fiscal dates or a list of locations, only the checks
        that can be in scope are read: a narrow pass over id, location and
        header finds them, and the other JSON columns are parsed for them and the
        few that share a hash with one.  Reports still apply their own filters."""
        self.spark = spark
        self.log = ChangeLog(spark, root)
        self.deletes = deletes
        self.scope = (start, end, locations)

    # ---- version rows -------------------------------------------------
    @cached_property
    def _wanted(self) -> DataFrame | None:
        """id of the checks that can be in scope; None without a scope."""
        start, end, locations = self.scope
        if start is None and end is None and locations is None:
            return None
        rows = self.log.read("check_changes", deletes=self.deletes)
        day = as_date(J.parse_object("info", J.INFO)["fiscalDate"])
        here = F.max(in_scope(F.lit(None), "location_id", locations=locations))
        # Any version's date may count, as payments keep the date of theirs.
        then = F.max(in_scope(day, None, start, end))
        return rows.where("id is not null").groupBy("id").agg(here.alias("here"), then.alias("then")).filter("here and then").select("id")

    @cached_property
    def rows(self) -> DataFrame:
        """Usable check change rows in scope; delete rows dropped by default.  The wanted ids are
        met by a hash of at most SLOTS values, so they can be sent to all tasks and no text is shuffled."""
        rows = self.log.read("check_changes", deletes=self.deletes)
        if self._wanted is None:
            return rows
        slot = F.pmod(F.xxhash64("id"), F.lit(SLOTS))
        wanted = self._wanted.select(slot.alias("slot")).distinct()
        return rows.where("id is not null").withColumn("slot", slot).join(F.broadcast(wanted), "slot", "left_semi").drop("slot")

    def parse_once(self, folder: str, *without: str) -> CheckDocument:
        """Writes the parsed versions to `folder`, all but the named columns that the job's facts
        don't use; all facts are then built from these."""
        parsed = self.versions.drop(*without)
        # Written and read a few times only, so a quick format counts for more than a small one.
        parsed.write.option("compression", "lz4").option("parquet.enable.dictionary", "false").parquet(folder)
        self.versions = self.spark.read.schema(parsed.schema).parquet(folder)
        return self

    def keep(self, folder: str, *facts: str) -> CheckDocument:
        """Writes the named facts to `folder`, from which they are then read."""
        for name in facts:
            rows = getattr(self, name)
            rows.write.parquet(f"{folder}/{name}")
            setattr(self, name, self.spark.read.schema(rows.schema).parquet(f"{folder}/{name}"))
            if name == "checks":
                self.check_fiscal = self.checks.select("check_id", "fiscal_date")
        return self

    @cached_property
    def versions(self) -> DataFrame:
        """One row per usable check version with its JSON texts parsed; columns
        that a job doesn't use are neither read nor parsed."""
        return self.rows.select(
            F.col("id").alias("check_id"), *ORDER, *CHECK_COLUMNS,
            J.parse_object("info", J.INFO).alias("info_j"),
            J.parse_object("balance", J.BALANCE).alias("balance_j"),
            J.parse_array("items", J.ITEMS).alias("items_j"),
            (F.col("items") == F.lit(NOT_MODIFIED)).alias("items_not_modified"),
            J.parse_array("payments", J.PAYMENTS).alias("payments_j"),
            J.parse_array("activities", J.ACTIVITIES).alias("activities_j"),
            J.parse_array("gift_cards", J.GIFT_CARDS).alias("gift_cards_j"))

    def _base(self, *cols) -> DataFrame:
        return self.versions.select("check_id", *ORDER, *cols)

    @cached_property
    def headers(self) -> DataFrame:
        """One row per check version with typed header and balance fields."""
        df = self._base(*CHECK_COLUMNS, F.col("info_j").alias("_i"), F.col("balance_j").alias("_b"))
        return df.select(
            "check_id", *ORDER, *CHECK_COLUMNS,
            (F.col("_i").isNotNull()).alias("info_valid"),
            as_date(F.col("_i.fiscalDate")).alias("info_fiscal_date"),
            as_long(F.col("_i.orgId")).alias("org_id"),
            as_long(F.col("_i.shiftId")).alias("shift_id"),
            as_long(F.col("_i.revenueCenterId")).alias("revenue_center_id"),
            F.col("_i.revenueCenterName").alias("revenue_center_name"),
            F.col("_i.tableName").alias("table_name"),
            as_long(F.col("_i.partySize")).alias("party_size"),
            (F.col("_b").isNotNull()).alias("balance_valid"),
            *[money(F.col("_b")[src]).alias(dst) for dst, src in BALANCE_FIELDS.items()],
        )

    @cached_property
    def check_fiscal(self) -> DataFrame:
        """The check's fiscal date: the latest info.fiscalDate over its versions."""
        return (self.headers.groupBy("check_id")
                .agg(F.max("info_fiscal_date").alias("fiscal_date")))

    @cached_property
    def checks(self) -> DataFrame:
        """Current image per check, with the check's fiscal date and version count."""
        cur = latest(self.headers, ["check_id"],
                     extra=[F.max("info_fiscal_date").alias("fiscal_date"),
                            version_count().alias("versions")])
        return cur

    # ---- items and their children --------------------------------------
    @cached_property
    def item_rows(self) -> DataFrame:
        """One row per item listed by each check version (replays included)."""
        df = self._base(F.col("items_j").alias("_items")).filter(F.col("_items").isNotNull())
        df = df.select("check_id", *ORDER, F.posexplode("_items").alias("item_index", "_it"))
        it = F.col("_it")
        return df.select(
            "check_id", *ORDER, "item_index",
            as_long(it["id"]).alias("item_id"),
            as_long(it["menuItem"]["menuItemId"]).alias("menu_item_id"),
            as_long(it["menuItem"]["menuItemNameId"]).alias("menu_item_name_id"),
            it["menuItem"]["name"].alias("menu_item_name"),
            money(it["menuItem"]["price"]).alias("menu_price"),
            it["status"].alias("status"),
            as_long(it["statusReasonId"]).alias("status_reason_id"),
            it["statusReason"].alias("status_reason"),
            try_cast(it["quantity"], AMOUNT4).alias("quantity"),
            try_cast(it["reportQuantity"], AMOUNT4).alias("report_quantity"),
            money(it["basePrice"]).alias("base_price"),
            money(it["appliedAmount"]).alias("applied_amount"),
            money(it["gross"]).alias("gross"),
            money(it["net"]).alias("net"),
            money(it["tax"]).alias("tax"),
            money(it["inclusiveTax"]).alias("inclusive_tax"),
            money(it["discount"]).alias("discount"),
            money(it["discountCheck"]).alias("discount_check"),
            money(it["discountItem"]).alias("discount_item"),
            money(it["total"]).alias("total"),
            F.coalesce(F.size(it["modifiers"]) > 0, F.lit(False)).alias("has_modifiers"),
        )

    @cached_property
    def version_items(self) -> DataFrame:
        """Items of each distinct check version (replayed copies counted once)."""
        return self.item_rows.dropDuplicates(
            ["check_id", "sequence_number", "src_version", "filename", "item_id"])

    @cached_property
    def items(self) -> DataFrame:
        """Current image per (check_id, item_id) with the check's fiscal date."""
        cur = latest(self.item_rows.drop("item_index"), ["check_id", "item_id"])
        cur = cur.withColumn("report_quantity",
                             F.coalesce("report_quantity", F.lit(1).cast(AMOUNT4)))
        return cur.join(self.check_fiscal, "check_id", "left")

    def _item_children(self, array: str) -> DataFrame:
        df = self._base(F.col("items_j").alias("_items")).filter(F.col("_items").isNotNull())
        df = df.select("check_id", *ORDER, F.explode("_items").alias("_it"))
        df = df.select("check_id", *ORDER, as_long(F.col("_it.id")).alias("item_id"),
                       F.posexplode(F.col("_it")[array]).alias("child_index", "_c"))
        return df

    @cached_property
    def modifiers_rows(self) -> DataFrame:
        """Every version of each key (one row per check version listing it)."""
        df = self._item_children("modifiers")
        c = F.col("_c")
        df = df.select("check_id", "item_id", F.col("child_index").alias("modifier_index"), *ORDER,
                       as_long(c["groupId"]).alias("group_id"), c["groupName"].alias("group_name"),
                       c["name"].alias("name"), c["type"].alias("type"),
                       money(c["price"]).alias("price"))
        return df

    @cached_property
    def modifiers(self) -> DataFrame:
        """Current image per (check_id, item_id, modifier_index)."""
        return latest(self.modifiers_rows, ["check_id", "item_id", "modifier_index"])

    @cached_property
    def item_taxes_rows(self) -> DataFrame:
        """Every version of each key (one row per check version listing it)."""
        df = self._item_children("taxes")
        c = F.col("_c")
        df = df.select("check_id", "item_id", F.col("child_index").alias("tax_index"), *ORDER,
                       as_long(c["taxRateId"]).alias("tax_rate_id"),
                       c["taxRateName"].alias("tax_rate_name"),
                       try_cast(c["percent"], AMOUNT4).alias("percent"),
                       money(c["taxBasis"]).alias("tax_basis"), money(c["tax"]).alias("tax"),
                       as_bool(c["isTaxIncluded"]).alias("is_included"))
        return df

    @cached_property
    def item_taxes(self) -> DataFrame:
        """Current image per (check_id, item_id, tax_index) with the check's fiscal date."""
        cur = latest(self.item_taxes_rows, ["check_id", "item_id", "tax_index"])
        return cur.join(self.check_fiscal, "check_id", "left")

    @cached_property
    def item_discounts_rows(self) -> DataFrame:
        """Every version of each key (one row per check version listing it)."""
        df = self._base(F.col("items_j").alias("_items"),
                        money(F.col("balance_j.discount")).alias("_disc"))
        df = df.filter(F.col("_items").isNotNull() & (F.col("_disc") > 0))
        df = df.select("check_id", *ORDER, F.explode("_items").alias("_it"))
        df = df.select("check_id", *ORDER, as_long(F.col("_it.id")).alias("item_id"),
                       F.explode(F.col("_it.discounts")).alias("_d"))
        df = df.select("check_id", "item_id", *ORDER, *_discount_fields(F.col("_d"), False))
        return df

    # ---- info arrays -----------------------------------------------------

    @cached_property
    def item_discounts(self) -> DataFrame:
        """Current image per (check_id, item_id, discount_id), from versions whose
        header discount is positive."""
        return latest(self.item_discounts_rows, ["check_id", "item_id", "discount_id"])

    @cached_property
    def _info_rows(self) -> DataFrame:
        return self._base(F.col("info_j").alias("_i"),
                          money(F.col("balance_j.discount")).alias("_disc")).filter(
            F.col("_i").isNotNull())

    @cached_property
    def check_discounts_rows(self) -> DataFrame:
        """Every version of each key (one row per check version listing it)."""
        df = self._info_rows.filter(F.col("_disc") > 0)
        df = df.select("check_id", *ORDER, F.explode(F.col("_i.discounts")).alias("_d"))
        df = df.select("check_id", *ORDER, *_discount_fields(F.col("_d"), True))
        return df

    @cached_property
    def check_discounts(self) -> DataFrame:
        """Current image per (check_id, discount_id) of check-level discounts."""
        return latest(self.check_discounts_rows, ["check_id", "discount_id"])

    @cached_property
    def _surcharge_rows(self) -> DataFrame:
        df = self._info_rows.select("check_id", *ORDER,
                                    F.explode(F.col("_i.surcharges")).alias("_s"))
        return df.withColumn("surcharge_line_id", as_long(F.col("_s.id")))

    @cached_property
    def surcharges_rows(self) -> DataFrame:
        """Every version of each key (one row per check version listing it)."""
        s = F.col("_s")
        df = self._surcharge_rows.select(
            "check_id", "surcharge_line_id", *ORDER,
            as_long(s["surchargeId"]).alias("surcharge_id"), s["type"].alias("type"),
            s["status"].alias("status"), as_bool(s["isGratuity"]).alias("is_gratuity"),
            as_bool(s["isTaxable"]).alias("is_taxable"),
            as_bool(s["isAutoApplied"]).alias("is_auto_applied"),
            try_cast(s["quantity"], AMOUNT4).alias("quantity"),
            try_cast(s["value"], AMOUNT4).alias("value"),
            money(s["appliedValue"]).alias("applied_value"),
            F.coalesce(as_bool(s["printOnReceip"]), as_bool(s["printOnReceipt"]))
            .alias("print_on_receipt"))
        return df

    @cached_property
    def surcharges(self) -> DataFrame:
        """Current image per (check_id, surcharge_line_id): fees and gratuities."""
        return latest(self.surcharges_rows, ["check_id", "surcharge_line_id"])

    @cached_property
    def fee_taxes_rows(self) -> DataFrame:
        """Every version of each key (one row per check version listing it)."""
        df = self._surcharge_rows.select(
            "check_id", "surcharge_line_id", *ORDER,
            F.posexplode(F.col("_s.taxes")).alias("tax_index", "_t"))
        t = F.col("_t")
        df = df.select("check_id", "surcharge_line_id", "tax_index", *ORDER,
                       as_long(t["taxRateId"]).alias("tax_rate_id"),
                       t["taxRateName"].alias("tax_rate_name"),
                       as_bool(t["isTaxIncluded"]).alias("is_included"),
                       try_cast(t["percent"], AMOUNT4).alias("percent"),
                       money(t["basis"]).alias("basis"),
                       money(t["appliedValue"]).alias("applied_value"),
                       F.coalesce(money(t["tax"]), F.lit(0).cast("decimal(18,2)")).alias("tax"))
        return df

    # ---- payments ----------------------------------------------------------

    @cached_property
    def fee_taxes(self) -> DataFrame:
        """Current image per (check_id, surcharge_line_id, tax_index)."""
        return latest(self.fee_taxes_rows, ["check_id", "surcharge_line_id", "tax_index"])

    @cached_property
    def _payment_rows(self) -> DataFrame:
        df = self._base(F.col("payments_j").alias("_p"),
                        as_date(F.col("info_j.fiscalDate")).alias("version_fiscal_date"))
        df = df.filter(F.col("_p").isNotNull())
        df = df.select("check_id", *ORDER, "version_fiscal_date", F.explode("_p").alias("_pay"))
        return df.withColumn("payment_id", as_long(F.col("_pay.id")))

    @cached_property
    def payments_rows(self) -> DataFrame:
        """Every version of each key (one row per check version listing it)."""
        p = F.col("_pay")
        brand = F.trim(p["ccData"]["cardBrand"])
        df = self._payment_rows.select(
            "check_id", "payment_id", *ORDER,
            as_long(p["employeeId"]).alias("employee_id"),
            as_long(p["paymentMethodId"]).alias("payment_method_id"),
            p["paymentType"].alias("payment_type"), p["paymentStatus"].alias("payment_status"),
            as_ts(p["paidAt"]).alias("paid_at"),
            money(p["tip"]).alias("tip"), money(p["amountAppliedToCheck"]).alias("amount_applied"),
            money(p["change"]).alias("change"), money(p["total"]).alias("total"),
            F.when(brand.isNull() | (brand == ""), F.lit("None"))
             .otherwise(F.initcap(brand)).alias("card_brand"),
            as_long(p["ccData"]["transactionID"]).alias("transaction_id"),
            p["ccData"]["batchNumber"].alias("batch_number"),
            F.col("version_fiscal_date").alias("fiscal_date"))
        return df

    @cached_property
    def payments(self) -> DataFrame:
        """Current image per (check_id, payment_id)."""
        return latest(self.payments_rows, ["check_id", "payment_id"])

    @cached_property
    def refunds_rows(self) -> DataFrame:
        """Every version of each key (one row per check version listing it)."""
        df = self._payment_rows.select(
            "payment_id", "check_id", *ORDER,
            F.posexplode(F.col("_pay.refunds")).alias("refund_index", "_r"))
        r = F.col("_r")
        df = df.select("payment_id", "refund_index", *ORDER, "check_id",
                       as_long(r["ccTransactionId"]).alias("cc_transaction_id"),
                       money(r["refundAmount"]).alias("refund_amount"),
                       as_ts(r["refundedAt"]).alias("refunded_at"),
                       F.substring_index(r["sessionMoniker"], "@", 1).alias("refunded_by"))
        return df

    @cached_property
    def refunds(self) -> DataFrame:
        """Current image per (payment_id, refund_index).  The key has no check id: of two checks
        that happen to use the same one, the later counts, as far as both are in scope."""
        rows = self.refunds_rows
        if self._wanted is not None:
            rows = rows.join(self._wanted.withColumnRenamed("id", "check_id"), "check_id", "left_semi")
        return latest(rows, ["payment_id", "refund_index"])

    # ---- gift cards and activities ------------------------------------------
    @cached_property
    def gift_card_sales_rows(self) -> DataFrame:
        """Every version of each key (one row per check version listing it)."""
        df = self._base(F.col("gift_cards_j").alias("_g")).filter(F.col("_g").isNotNull())
        df = df.select("check_id", *ORDER, F.explode("_g").alias("_c"))
        c = F.col("_c")
        df = df.select("check_id", as_long(c["id"]).alias("card_line_id"), *ORDER,
                       c["account"].alias("account"), c["merchantId"].alias("merchant_id"),
                       as_bool(c["isReload"]).alias("is_reload"), c["status"].alias("status"),
                       money(c["amount"]).alias("amount"))
        return df

    @cached_property
    def gift_card_sales(self) -> DataFrame:
        """Current image per (check_id, card_line_id) with the check's fiscal date."""
        cur = latest(self.gift_card_sales_rows, ["check_id", "card_line_id"])
        return cur.join(self.check_fiscal, "check_id", "left")

    @cached_property
    def activities_rows(self) -> DataFrame:
        """Every version of each key (one row per check version listing it)."""
        df = self._base(F.col("activities_j").alias("_a")).filter(F.col("_a").isNotNull())
        item_void = lambda a: (F.lower(a["type"]).contains("void") & a["type"].startswith("Item"))
        df = df.select("check_id", *ORDER, "_a", F.posexplode("_a").alias("activity_index", "_e"))
        e = F.col("_e")
        item_id = as_long(e["updatedUuid"])
        voided = F.exists("_a", lambda a: item_void(a) & (as_long(a["updatedUuid"]) == item_id))
        df = df.select(
            "check_id", "activity_index", *ORDER,
            e["type"].alias("type"), as_ts(e["performedAt"]).alias("performed_at"),
            F.lower(e["type"]).contains("void").alias("is_void"),
            F.lower(e["type"]).contains("discount").alias("is_discount"),
            F.when(e["type"].startswith("Item"), F.lit("item")).otherwise(F.lit("check")).alias("level"),
            item_id.alias("item_id"),
            as_long(e["actor"]["performedByEmployeeId"]).alias("performed_by"),
            as_long(e["actor"]["approvedByEmployeeId"]).alias("approved_by"),
            e["info"].alias("info"),
            F.coalesce(voided, F.lit(False)).alias("item_voided"))
        return df

    @cached_property
    def activities(self) -> DataFrame:
        """Current image per (check_id, activity_index) of the audit trail."""
        return latest(self.activities_rows, ["check_id", "activity_index"])


# ---- contract projections -----------------------------------------------------

def check_versions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Current image per check: header keys, balance amounts and fiscal date.  Writes the
    versioned checks table and returns its rows."""
    c = CheckDocument(spark, root).checks
    rows = c.select("check_id", "location_id", "status", "employee_id", "order_type_id",
                    "is_training", "revenue_center_id", "party_size", "fiscal_date",
                    "gross", "net", "tax", "discount", "tip", "total", "paid", "unpaid",
                    F.col("versions").cast("bigint"))
    out = out_dir or new_run_dir(spark, "check_versions")
    rows.write.parquet(out)
    return spark.read.schema(rows.schema).parquet(out)


def item_versions(spark: SparkSession, root: str) -> DataFrame:
    """Current image per check item with menu keys, status, quantity and amounts."""
    i = CheckDocument(spark, root).items
    return i.select("check_id", "item_id", "menu_item_id", "status", "quantity",
                    "report_quantity", "base_price", "applied_amount", "gross", "discount",
                    "tax", "has_modifiers", "fiscal_date")


def item_modifier_versions(spark: SparkSession, root: str) -> DataFrame:
    """Current modifiers of check items, keyed by item and array position."""
    m = CheckDocument(spark, root).modifiers
    return m.select("check_id", "item_id", F.col("modifier_index").cast("int"), "group_id",
                    "group_name", "name", "type", "price")


def item_tax_versions(spark: SparkSession, root: str) -> DataFrame:
    """Current taxes of check items, keyed by item and array position."""
    t = CheckDocument(spark, root).item_taxes
    return t.select("check_id", "item_id", F.col("tax_index").cast("int"), "tax_rate_id",
                    "tax_rate_name", "percent", "tax_basis", "tax", "is_included", "fiscal_date")


def item_discount_versions(spark: SparkSession, root: str) -> DataFrame:
    """Current item-level discounts from versions with a positive header discount."""
    d = CheckDocument(spark, root).item_discounts
    return d.select("check_id", "item_id", "discount_id", "standard_discount_id", "type",
                    "value", "applied_value", "status", "reason", "added_by_employee_id",
                    "added_at")


def check_discount_versions(spark: SparkSession, root: str) -> DataFrame:
    """Current check-level discounts with adder, approver and upper-cased reason."""
    d = CheckDocument(spark, root).check_discounts
    return d.select("check_id", "discount_id", "standard_discount_id", "type", "value",
                    "applied_value", "status", "reason", "added_by_employee_id",
                    "approved_by_employee_id")


def surcharge_versions(spark: SparkSession, root: str) -> DataFrame:
    """Current fees and gratuities per check surcharge line."""
    s = CheckDocument(spark, root).surcharges
    return s.select("check_id", "surcharge_line_id", "surcharge_id", "type", "status",
                    "is_gratuity", "is_taxable", "value", "applied_value", "print_on_receipt")


def fee_tax_versions(spark: SparkSession, root: str) -> DataFrame:
    """Current taxes charged on surcharges, keyed by surcharge line and position."""
    t = CheckDocument(spark, root).fee_taxes
    return t.select("check_id", "surcharge_line_id", F.col("tax_index").cast("int"),
                    "tax_rate_id", "tax_rate_name", "is_included", "percent", "basis", "tax")


def payment_versions(spark: SparkSession, root: str) -> DataFrame:
    """Current check payments with normalised card brand."""
    p = CheckDocument(spark, root).payments
    return p.select("check_id", "payment_id", "payment_method_id", "payment_type",
                    "payment_status", "tip", "amount_applied", "change", "total", "card_brand",
                    "transaction_id", "batch_number", "fiscal_date")


def refund_versions(spark: SparkSession, root: str) -> DataFrame:
    """Current refunds recorded under payments."""
    r = CheckDocument(spark, root).refunds
    return r.select("payment_id", F.col("refund_index").cast("int"), "check_id",
                    "cc_transaction_id", "refund_amount", "refunded_at", "refunded_by")


def gift_card_sale_versions(spark: SparkSession, root: str) -> DataFrame:
    """Current gift cards sold or reloaded on checks."""
    g = CheckDocument(spark, root).gift_card_sales
    return g.select("check_id", "card_line_id", "account", "merchant_id", "is_reload",
                    "status", "amount", "fiscal_date")


def activity_versions(spark: SparkSession, root: str) -> DataFrame:
    """Current audit-trail events per check and position."""
    a = CheckDocument(spark, root).activities
    return a.select("check_id", F.col("activity_index").cast("int"), "type", "performed_at",
                    "is_void", "is_discount", "level", "item_id", "performed_by",
                    "approved_by", "item_voided")
