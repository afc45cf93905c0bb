"""Exact percentiles found by range narrowing equal Spark's exact percentile."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from possum.operators import ranks
from possum.operators.ranks import exact_percentile


@pytest.mark.parametrize("q", [0.0, 0.1, 0.5, 0.75, 1.0])
def test_matches_spark_percentile(spark, q, monkeypatch):
    monkeypatch.setattr(ranks, "BUCKETS", 8)  # force several narrowing passes
    rng = random.Random(3)
    # Made-up values: wide range, many repeats, NULLs and negatives.
    rows = [(None,) if i % 13 == 0 else (rng.choice([rng.randrange(-10**15, 10**15), 42, 42, 7]),)
            for i in range(501)]
    df = spark.createDataFrame(rows, "v long")
    expected = df.agg(F.percentile("v", F.lit(q))).first()[0]
    got = exact_percentile(df, "v", q)
    assert got == Fraction(expected) or abs(float(got) - expected) <= abs(expected) * 1e-15


def test_even_count_median_is_between_neighbours(spark):
    df = spark.createDataFrame([(1,), (2,), (10,), (11,)], "v long")
    assert exact_percentile(df, "v", 0.5) == Fraction(6)
    df = spark.createDataFrame([(1,), (4,)], "v long")
    assert exact_percentile(df, F.col("v"), 0.5) == Fraction(5, 2)


def test_no_values(spark):
    assert exact_percentile(spark.createDataFrame([(None,)], "v long"), "v", 0.5) is None
