"""Report scope: an inclusive fiscal-date range and a list of locations."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DateLike = "str | dt.date | None"


def _date(value):
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def parse_locations(locations) -> list[int] | None:
    """Accept None (all), an iterable of ids, or the '[1,2]' text form."""
    if locations is None:
        return None
    if isinstance(locations, str):
        text = locations.strip().strip("[]")
        return [int(x) for x in text.split(",") if x.strip()]
    return [int(x) for x in locations]


def in_scope(date_col, loc_col, start=None, end=None, locations=None) -> Column:
    """Predicate for a fiscal-date range (inclusive) and location list."""
    cond = F.lit(True)
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    s, e = _date(start), _date(end)
    if s is not None:
        cond = cond & (d >= F.lit(s))
    if e is not None:
        cond = cond & (d <= F.lit(e))
    locs = parse_locations(locations)
    if locs is not None:
        loc = F.col(loc_col) if isinstance(loc_col, str) else loc_col
        cond = cond & loc.isin(locs)
    return cond


def apply_scope(df: DataFrame, date_col="fiscal_date", loc_col="location_id",
                start=None, end=None, locations=None) -> DataFrame:
    return df.filter(in_scope(date_col, loc_col, start, end, locations))


def as_date(value) -> dt.date | None:
    return _date(value)


def ids(values: Iterable) -> list[int]:
    return [int(v) for v in values]
