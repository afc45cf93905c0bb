"""Landing change logs, read with declared schemas.

Each landing table holds one row image per change of a source entity, wrapped
in a CDC envelope.  Declaring the schema keeps the scan from sampling files and
makes a drifted upstream column fail loudly instead of silently changing type.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, S, B, I = T.LongType(), T.StringType(), T.BooleanType(), T.IntegerType()
TS, NTZ = T.TimestampType(), T.TimestampNTZType()
D4 = T.DecimalType(18, 4)

ENVELOPE = [
    ("last_change_type", S), ("last_commit_timestamp", L), ("sequence_number", L),
    ("src_version", L), ("filename", S), ("load_timestamp", NTZ), ("truncated", B),
]

# Version order of a change row: commit time, then sequence, source version, file.
VERSION_ORDER = ("last_commit_timestamp", "sequence_number", "src_version", "filename")

_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "organization_changes": [
        ("id", L), ("name", S), ("start_of_payroll_week", I), ("start_of_biz_week", I),
        ("default_currency", S), ("created_at", TS), ("updated_at", TS)],
    "location_changes": [
        ("id", L), ("name", S), ("organization_id", L), ("tz_name", S),
        ("fiscal_day_start", L), ("created_at", TS), ("updated_at", TS)],
    "job_position_changes": [
        ("id", L), ("name", S), ("category_name", S), ("default_rate", L),
        ("pay_rate_basis", S), ("is_training", B), ("updated_at", TS)],
    "menu_item_changes": [
        ("id", L), ("name", S), ("menu_item_name_id", L), ("report_category_id", L),
        ("report_category_name", S), ("cogs_category_name", S), ("price", L),
        ("is_active", B), ("updated_at", TS)],
    "overtime_rule_changes": [
        ("id", L), ("name", S), ("location_id", L), ("job_position_id", L), ("is_active", B),
        ("hours_per_day", I), ("hours_per_week", I), ("updated_at", TS)],
    "employee_changes": [
        ("id", L), ("organization_id", L), ("location_id", L), ("job_position_id", L),
        ("first_name", S), ("last_name", S), ("email", S), ("is_active", B),
        ("hired_at", TS), ("updated_at", TS)],
    "shift_changes": [
        ("id", L), ("employee_id", L), ("location_id", L), ("job_position_id", L),
        ("clock_in", TS), ("clock_out", TS), ("time_range", S), ("fiscal_date", I),
        ("pay_rate", L), ("pay_rate_basis", S), ("general_ledger", S),
        ("was_system_clockout", B), ("archived", B), ("created_at", TS), ("updated_at", TS)],
    "break_changes": [
        ("id", L), ("shift_id", L), ("begin_at", TS), ("end_at", TS), ("time_range", S),
        ("archived", B), ("created_at", TS), ("updated_at", TS)],
    "check_changes": [
        ("id", L), ("number", S), ("uuid", S), ("status", S), ("status_reason_id", L),
        ("location_id", L), ("employee_id", L), ("day_part_id", L), ("order_type_id", L),
        ("is_training", B), ("fiscal_date_int", L), ("opened_at", TS), ("closed_at", TS),
        ("created_at", TS), ("updated_at", TS), ("info", S), ("balance", S), ("items", S),
        ("payments", S), ("activities", S), ("gift_cards", S)],
    "card_txn_changes": [
        ("id", L), ("check_id", L), ("location_id", L), ("payment_method_id", L),
        ("transaction_number", S), ("batch_number", S), ("command", S), ("status", S),
        ("card_type", S), ("total", L), ("tip", L), ("payment_provider_response_body", S),
        ("created_at", TS), ("updated_at", TS)],
    "giftcard_txn_changes": [
        ("id", L), ("giftcard_id", L), ("account", S), ("merchant_id", S), ("pos_check_id", S),
        ("location_id", L), ("command", S), ("adjusts_id", L), ("adjusted_by_id", L),
        ("is_voided", B), ("is_adjusted", B), ("amount", D4), ("tip", D4), ("total", D4),
        ("balance", D4), ("created_at", TS), ("updated_at", TS)],
    "payinout_changes": [
        ("id", L), ("shift_id", L), ("location_id", L), ("payment_method_id", L),
        ("pay_in_out_reason_id", L), ("reason_name", S), ("reason_type", S),
        ("cc_transaction_id", L), ("status", S), ("is_void", B), ("notes", S), ("amount", L),
        ("created_at", TS), ("updated_at", TS)],
}

# The logs that the warehouse is built from and the duplicate checks cover.
TABLES = tuple(_COLUMNS)

_COLUMNS |= {
    "cash_bank_changes": [
        ("id", L), ("shift_id", L), ("status", S), ("open_amount", L), ("close_amount", L),
        ("expected_amount", L), ("created_at", TS), ("updated_at", TS)],
    "cash_bank_event_changes": [
        ("id", L), ("cash_bank_id", L), ("employee_id", L), ("event_type", S), ("notes", S),
        ("amount", L), ("created_at", TS)],
    "daypart_schedule_changes": [
        ("id", L), ("daypart_id", L), ("daypart_name", S), ("location_id", L), ("day_of_week", I),
        ("start_time", L), ("created_at", TS), ("updated_at", TS)],
    "payment_method_changes": [
        ("id", L), ("organization_id", L), ("name", S), ("type", S), ("fields", S),
        ("is_enabled", B), ("created_at", TS), ("updated_at", TS)],
}


def schema_of(table: str) -> T.StructType:
    """Declared schema of a landing table: its columns plus the CDC envelope."""
    return T.StructType([T.StructField(n, t) for n, t in _COLUMNS[table] + ENVELOPE])


def usable(df: DataFrame) -> DataFrame:
    """Drop rows the capture cut short; a NULL flag counts as not truncated."""
    return df.filter(~F.coalesce(F.col("truncated"), F.lit(False)))


def order_struct(prefix: str = "") -> Column:
    """The version order as a struct, comparable with max/min/orderBy."""
    return F.struct(*[F.col(prefix + c).alias(c) for c in VERSION_ORDER])


def read_changes(spark: SparkSession, root: str, table: str,
                 deletes: str = "keep", only_usable: bool = True) -> DataFrame:
    """Scan one change log.

    deletes: 'keep' leaves delete rows in (they repeat the last image), 'ignore'
    drops them so a deleted entity keeps its last real image.
    """
    df = spark.read.schema(schema_of(table)).parquet(os.path.join(root, f"{table}.parquet"))
    if only_usable:
        df = usable(df)
    if deletes == "ignore":
        df = df.filter(F.col("last_change_type") != F.lit("d"))
    elif deletes != "keep":
        raise ValueError(f"deletes must be 'keep' or 'ignore', not {deletes!r}")
    return df


class ChangeLog:
    """All change logs under one root folder (`<root>/<table>.parquet`)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, table: str, deletes: str = "keep", only_usable: bool = True) -> DataFrame:
        return read_changes(self.spark, self.root, table, deletes, only_usable)

    def raw(self, table: str) -> DataFrame:
        """Every stored row, truncated and repeated rows included."""
        return read_changes(self.spark, self.root, table, "keep", only_usable=False)
