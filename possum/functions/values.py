"""Typed reads of loosely typed values.

JSON leaves are declared as strings and cast here, because the POS sends the
same amount either as a number or as a quoted number; a string field accepts
both and a tolerant cast turns bad values into NULL instead of failing a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
AMOUNT4 = "decimal(18,4)"
UNITS6 = "decimal(18,6)"

# Text the capture writes in place of a large column that did not change.
NOT_MODIFIED = "__value_not_modified__"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def try_cast(col, to: str) -> Column:
    """Cast that yields NULL instead of failing on a bad value."""
    return _c(col).try_cast(to)


def money(col, scale: int = 2) -> Column:
    """Currency units from a JSON number or quoted number, rounded half up."""
    return try_cast(_c(col), f"decimal(18,{scale})")


def as_long(col) -> Column:
    """An id or count from a JSON number or quoted number ('12', 12, 12.0)."""
    c = _c(col)
    return F.coalesce(try_cast(c, "bigint"), try_cast(try_cast(c, "decimal(38,0)"), "bigint"))


def as_int(col) -> Column:
    return try_cast(as_long(col), "int")


def as_bool(col) -> Column:
    return try_cast(F.lower(F.trim(_c(col))), "boolean")


def as_ts(col) -> Column:
    """A UTC instant from ISO-8601 text such as 2026-02-23T00:10:58.000Z."""
    return try_cast(_c(col), "timestamp")


def as_date(col) -> Column:
    return try_cast(_c(col), "date")


def from_millionths(col, scale: int = 6) -> Column:
    """POS relational money is stored in millionths of a unit; exact division."""
    return (try_cast(_c(col), "decimal(24,0)") / F.lit(1000000)).cast(f"decimal(18,{scale})")


def clean_text(col) -> Column:
    """Trimmed text, or 'None' when missing (how reports print absent labels)."""
    return F.coalesce(F.trim(_c(col)), F.lit("None"))


def full_name(first, last) -> Column:
    """First and last name, each trimmed, joined by one space."""
    return F.concat_ws(" ", F.trim(_c(first)), F.trim(_c(last)))


def utc_date(col) -> Column:
    """Calendar date of a UTC instant (session time zone is UTC)."""
    return F.to_date(_c(col))


def local_time(ts, tz) -> Column:
    """Wall-clock time of a UTC instant in a per-row IANA zone, as timestamp_ntz."""
    return F.convert_timezone(F.lit("UTC"), _c(tz), try_cast(_c(ts), "timestamp_ntz"))


def seconds_between(start, end) -> Column:
    """Whole seconds from start to end (NULL when either is missing)."""
    return ((F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / F.lit(1000000)).cast("bigint")
