"""Split ordered windows agree with the plain window over the whole key."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from possum.operators.ordered import number_rows, previous_value


def _rows():
    """Made-up rows: one hot key with most rows, a NULL key, NULL days and NULL values."""
    rng = random.Random(7)
    rows = []
    for i in range(400):
        key = rng.choice([1, 1, 1, 1, 2, 3, None])
        day = None if i % 37 == 0 else dt.date(2026, 1, 1) + dt.timedelta(days=rng.randrange(5))
        value = None if i % 11 == 0 else rng.randrange(-50, 500)
        rows.append((i, key, day, value))
    return rows


def _frame(spark):
    return spark.createDataFrame(_rows(), "id long, k long, day date, v long").repartition(4)


def test_number_rows_matches_whole_key_row_number(spark):
    df = _frame(spark)
    plain = Window.partitionBy("k").orderBy("day", "id")
    expected = {r["id"]: r["n"] for r in df.select("id", F.row_number().over(plain).alias("n")).collect()}
    got = {r["id"]: r["n"] for r in number_rows(df, ["k"], ["day"], ["id"], "n").select("id", "n").collect()}
    assert got == expected


def test_previous_value_matches_whole_key_lag(spark):
    df = _frame(spark)
    plain = Window.partitionBy("k").orderBy("day", "id")
    expected = {r["id"]: r["p"] for r in df.select("id", F.lag("v").over(plain).alias("p")).collect()}
    out = previous_value(df, ["k"], ["day"], ["day", "id"], "v", "p")
    assert out.count() == df.count()
    got = {r["id"]: r["p"] for r in out.select("id", "p").collect()}
    assert got == expected


def test_previous_value_with_derived_coarse_column(spark):
    rows = [(1, 10, dt.datetime(2026, 1, 1, 23, 0), 5), (2, 10, dt.datetime(2026, 1, 2, 1, 0), 7),
            (3, 10, dt.datetime(2026, 1, 2, 1, 0), 9), (4, 11, dt.datetime(2026, 1, 3, 0, 0), 1)]
    df = spark.createDataFrame(rows, "id long, card long, at timestamp, bal long")
    out = previous_value(df, ["card"], [F.to_date("at")], ["at", "id"], "bal", "opening")
    got = {r["id"]: r["opening"] for r in out.collect()}
    assert got == {1: None, 2: 5, 3: 7, 4: None}
