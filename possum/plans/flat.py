"""Flat facts and reference dimensions conformed from their change logs.

Each is a projection of the landing row followed by versioning: the current
image per natural key comes from `latest` (one partially aggregated shuffle),
and history tables use `scd2`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.functions.values import (
    UNITS6, from_millionths, seconds_between, try_cast)
from possum.operators.ordered import previous_value
from possum.operators.versioning import dedupe, latest, scd2, version_count
from possum.sources import documents as J
from possum.sources.changelog import ChangeLog

GIFT_CARD_DEBITS = ("NoNSFSale", "Adjust", "VoidReload", "VoidIssue")


def _range_bound(text_col: str, part: int):
    """One end of a '[start,end)' range written in UTC text; empty gives NULL."""
    inner = F.regexp_replace(F.col(text_col), r"^[\[(]|[\])]$", "")
    value = F.trim(F.split_part(inner, F.lit(","), F.lit(part)))
    return F.when(value != "", try_cast(value, "timestamp"))


# ---- labor -----------------------------------------------------------------------

def shifts_current(log: ChangeLog) -> DataFrame:
    """Current image per shift (delete rows ignored) with derived fields."""
    df = log.read("shift_changes", deletes="ignore")
    cur = latest(df.withColumnRenamed("id", "shift_id"), ["shift_id"],
                 extra=[version_count().alias("versions")])
    return cur.select(
        "shift_id",
        F.coalesce("employee_id", F.lit(-1).cast("bigint")).alias("employee_id"),
        "location_id", "job_position_id", "clock_in", "clock_out",
        F.col("clock_out").isNotNull().alias("is_complete"),
        F.date_from_unix_date("fiscal_date").alias("fiscal_date"),
        _range_bound("time_range", 1).alias("range_start"),
        _range_bound("time_range", 2).alias("range_end"),
        from_millionths("pay_rate").alias("pay_rate"),
        seconds_between("clock_in", "clock_out").alias("shift_seconds"),
        "archived", "was_system_clockout", F.col("versions").cast("bigint"),
        "pay_rate_basis", "general_ledger", "created_at", "updated_at")


def breaks_current(log: ChangeLog) -> DataFrame:
    """Current image per break; a current delete row marks it deleted."""
    df = log.read("break_changes", deletes="keep")
    cur = latest(df.withColumnRenamed("id", "break_id"), ["break_id"])
    return cur.select(
        "break_id", "shift_id", "begin_at", "end_at",
        F.col("end_at").isNotNull().alias("is_complete"),
        seconds_between("begin_at", "end_at").alias("break_seconds"),
        "archived", (F.col("last_change_type") == "d").alias("is_deleted"))


def shift_versions(spark: SparkSession, root: str) -> DataFrame:
    """Conformed shifts: clock times, fiscal day, parsed range, rate and seconds."""
    return shifts_current(ChangeLog(spark, root)).select(
        "shift_id", "employee_id", "location_id", "job_position_id", "clock_in", "clock_out",
        "is_complete", "fiscal_date", "range_start", "range_end", "pay_rate", "shift_seconds",
        "archived", "was_system_clockout", "versions")


def shift_break_versions(spark: SparkSession, root: str) -> DataFrame:
    """Conformed shift breaks with completeness and break seconds."""
    return breaks_current(ChangeLog(spark, root))


# ---- card and gift-card transactions --------------------------------------------

def _batch_date(col: str):
    return F.try_to_timestamp(F.concat(F.lit("20"), F.substring(F.col(col), 1, 6)), F.lit("yyyyMMdd")).cast("date")


def card_transactions_current(log: ChangeLog) -> DataFrame:
    """Current card-processor transactions with the decoded nested response."""
    df = log.read("card_txn_changes", deletes="ignore")
    cur = latest(df.withColumnRenamed("id", "transaction_id"), ["transaction_id"])
    envelope = J.parse_object("payment_provider_response_body", J.RESPONSE_ENVELOPE)
    body = J.parse_object(envelope["body"], J.RESPONSE_BODY)
    cur = cur.withColumn("_body", body)
    return cur.select(
        "transaction_id",
        F.coalesce("check_id", F.lit(-1).cast("bigint")).alias("check_id"),
        "location_id", "payment_method_id", "command", "status", "card_type",
        from_millionths("total").alias("total"), from_millionths("tip").alias("tip"),
        try_cast(_batch_date("batch_number"), "date").alias("fiscal_date"),
        F.col("_body.ResponseCode").alias("response_code"),
        F.col("_body.EntryMode").alias("entry_mode"),
        F.coalesce(F.col("_body.EntryMode") != "ManualPhone", F.lit(True)).alias("card_present"),
        "batch_number", "transaction_number", "created_at")


def card_transaction_versions(spark: SparkSession, root: str) -> DataFrame:
    """Conformed card transactions, amounts in units, fiscal day from the batch id."""
    return card_transactions_current(ChangeLog(spark, root)).drop(
        "batch_number", "transaction_number", "created_at")


def card_batches(spark: SparkSession, root: str) -> DataFrame:
    """Card settlement batches per location: batch id from fiscal date and suffix."""
    t = card_transactions_current(ChangeLog(spark, root))
    six = try_cast(F.substring("batch_number", 1, 6), "bigint")
    rest = try_cast(F.expr("substring(batch_number, 7)"), "bigint")
    t = t.withColumn("batch_id", (F.lit(20000000) + six) * 10000 + rest)
    captured = F.col("status") == "Success"
    zero = F.lit(0).cast(UNITS6)
    return (t.groupBy("location_id", "batch_id").agg(
        F.min("fiscal_date").alias("fiscal_date"),
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum(F.when(captured & F.col("command").isin(
            "Capture", "GoodFaith", "StoreAndForward"), F.col("total"))), zero)
        .cast(UNITS6).alias("success_total"),
        F.coalesce(F.sum(F.when(captured & (F.col("command") == "Refund"), F.col("total"))), zero)
        .cast(UNITS6).alias("refund_total")))


def gift_card_transactions_current(log: ChangeLog) -> DataFrame:
    """Current gift-card transactions with signed amount and card balances.

    The opening balance is the closing balance of the same card's previous
    transaction (by creation time, then id).  It is found per card and
    creation day, carrying the last balance of the card's previous day across,
    so a card with very many transactions is not sorted whole in one task.
    """
    df = log.read("giftcard_txn_changes", deletes="keep")
    cur = latest(df.withColumnRenamed("id", "transaction_id"), ["transaction_id"])
    signed = F.when(F.col("command").isin(*GIFT_CARD_DEBITS), -F.col("amount")).otherwise(F.col("amount"))
    cur = previous_value(cur, ["giftcard_id"], [F.to_date("created_at")], ["created_at", "transaction_id"],
                         "balance", "opening_balance")
    return cur.select(
        "transaction_id", "giftcard_id", "account", "merchant_id",
        try_cast("pos_check_id", "bigint").alias("pos_check_id"), "location_id", "command",
        "amount", signed.cast("decimal(18,4)").alias("signed_amount"), "opening_balance",
        F.col("balance").alias("closing_balance"), "created_at")


def gift_card_transaction_versions(spark: SparkSession, root: str) -> DataFrame:
    """Conformed gift-card transactions with opening and closing balances."""
    return gift_card_transactions_current(ChangeLog(spark, root))


def pay_in_outs_current(log: ChangeLog) -> DataFrame:
    df = log.read("payinout_changes", deletes="keep")
    cur = latest(df, ["id"])
    notes = F.trim("notes")
    return cur.select(
        "id", "shift_id", "location_id", "payment_method_id",
        F.col("pay_in_out_reason_id").alias("reason_id"), "reason_name", "reason_type",
        "status", "is_void", F.when(notes != "", notes).alias("notes"),
        from_millionths("amount").alias("amount"), "created_at", "cc_transaction_id")


def pay_in_out_versions(spark: SparkSession, root: str) -> DataFrame:
    """Conformed pay-ins and pay-outs with amount in units."""
    return pay_in_outs_current(ChangeLog(spark, root)).drop("cc_transaction_id")


# ---- reference dimensions ----------------------------------------------------------

DIMENSIONS = {
    "organization": "organization_changes",
    "location": "location_changes",
    "job_position": "job_position_changes",
    "menu_item": "menu_item_changes",
    "overtime_rule": "overtime_rule_changes",
    "employee": "employee_changes",
}


def _natural_key(entity: str):
    if entity == "overtime_rule":
        return F.concat_ws(".", F.col("id").cast("string"), F.col("job_position_id").cast("string"))
    return F.col("id").cast("string")


def current_dimension(log: ChangeLog, entity: str) -> DataFrame:
    """Current version per natural key; a current delete row still counts."""
    df = log.read(DIMENSIONS[entity], deletes="keep")
    keys = ["id", "job_position_id"] if entity == "overtime_rule" else ["id"]
    cur = latest(df, keys)
    return cur.withColumn("is_deleted", F.col("last_change_type") == "d")


def dimension_history(log: ChangeLog, entity: str) -> DataFrame:
    """Every version of a dimension with validity range and flags."""
    df = log.read(DIMENSIONS[entity], deletes="keep").withColumn("natural_key", _natural_key(entity))
    df = dedupe(df, ["natural_key", "sequence_number", "src_version"])
    return scd2(df, ["natural_key"]).withColumn("entity", F.lit(entity))


def dimension_versions(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 version rows of the reference and employee dimensions."""
    log = ChangeLog(spark, root)
    parts = [dimension_history(log, e).select(
        "entity", "natural_key", "version_number", "valid_from", "valid_to",
        "is_current", "is_deleted") for e in DIMENSIONS]
    return reduce(DataFrame.unionByName, parts)
