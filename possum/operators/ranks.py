"""Exact order statistics of a whole-number column, found without sorting it.

An exact percentile aggregate keeps every distinct value of the column in one
aggregation buffer, which ends in one task.  Here the value at a given rank
is found by narrowing a value range: each pass counts the rows per bucket of
the current range (at most BUCKETS buckets, combined map-side), and the next
pass looks only inside the bucket holding the rank.  Only bucket counts
reach the driver; passes scan one column and their number grows with the
logarithm of the value range (about five passes for microsecond timestamps).
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096


def _value_at_rank(values: DataFrame, rank: int, lo: int, hi: int) -> tuple[int, int]:
    """The value of 0-based `rank` among the non-NULL `v`, and how many rows are <= it."""
    before = 0  # rows below lo
    while True:
        width = max(1, -(-(hi - lo + 1) // BUCKETS))
        bucket = F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("bigint")
        counts = sorted((r["b"], r["n"]) for r in values.filter(F.col("v").between(lo, hi))
                        .groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("n")).collect())
        for b, n in counts:
            if before + n > rank:
                lo, hi = lo + b * width, min(hi, lo + (b + 1) * width - 1)
                break
            before += n
        if width == 1:
            return lo, before + n


def exact_percentile(df: DataFrame, value: str | Column, q: float) -> Fraction | None:
    """The exact q-quantile of a whole-number column, as Spark's `percentile`
    defines it: position q * (n - 1) in sorted order, interpolated linearly
    between the two neighbouring values.  Returns a Fraction (NULL-free
    rows; None when there are none)."""
    col = F.col(value) if isinstance(value, str) else value
    values = df.select(col.cast("bigint").alias("v")).filter(F.col("v").isNotNull())
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    if not n:
        return None
    pos = Fraction(q).limit_denominator(1 << 30) * (n - 1)
    lower_rank = math.floor(pos)
    lower, through = _value_at_rank(values, lower_rank, lo, hi)
    if pos == lower_rank:
        return Fraction(lower)
    if lower_rank + 1 < through:
        upper = lower
    else:
        upper = values.filter(F.col("v") > F.lit(lower)).agg(F.min("v")).first()[0]
    return lower + (pos - lower_rank) * (upper - lower)
