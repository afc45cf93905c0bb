"""Unit tests of the generic operators on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from possum.operators.versioning import OPEN_END, latest, scd2

ORDER_COLS = "id long, last_commit_timestamp long, sequence_number long, src_version long, filename string"


def test_latest_picks_newest_and_ignores_replays(spark):
    rows = [(1, 1000, 1, 1, "a", "v1"), (1, 2000, 2, 2, "b", "v2"), (1, 2000, 2, 2, "b", "v2"),
            (2, 500, 9, 1, "c", None)]
    df = spark.createDataFrame(rows, ORDER_COLS + ", payload string")
    out = {r.id: r.payload for r in latest(df, ["id"]).collect()}
    assert out == {1: "v2", 2: None}


def test_scd2_ranges_follow_commit_time_and_version(spark):
    # commit ms and sequence (1000, 1), (1000, 2), (2000, 3), source versions 1, 2, 1
    rows = [(1, 1000, 1, 1, "f", "i"), (1, 1000, 2, 2, "f", "u"), (1, 2000, 3, 1, "f", "u")]
    df = spark.createDataFrame(rows, ORDER_COLS + ", last_change_type string")
    out = scd2(df, ["id"]).orderBy("version_number").collect()
    assert [r.version_number for r in out] == [1, 2, 3]
    assert out[0].valid_from == dt.datetime(1970, 1, 1, 0, 0, 1, 1)
    assert out[0].valid_to == out[1].valid_from - dt.timedelta(microseconds=1)
    assert out[2].valid_to == dt.datetime.fromisoformat(OPEN_END)
    assert [r.is_current for r in out] == [False, False, True]


def test_scd2_tombstone_keeps_delete_as_current_deleted(spark):
    rows = [(1, 1000, 1, 1, "f", "i"), (1, 2000, 2, 2, "f", "d")]
    df = spark.createDataFrame(rows, ORDER_COLS + ", last_change_type string")
    out = scd2(df, ["id"]).orderBy("version_number").collect()
    assert [(r.is_current, r.is_deleted) for r in out] == [(False, False), (True, True)]
