"""Feeds that are files: what a reader of the files finds."""

from __future__ import annotations

import csv
import glob
import os

from possum.plans import checks, feeds
from possum.plans.checks import CheckDocument


def test_written_tables_hold_the_returned_rows(spark, small, tmp_path):
    found = checks.check_versions(spark, small, str(tmp_path / "checks"))
    assert found.count() == spark.read.parquet(str(tmp_path / "checks")).count() > 0
    for name, job in {"surcharges": feeds.ledger_surcharges, "menu": feeds.ledger_menu_items}.items():
        rows = job(spark, small, out_dir=str(tmp_path / name))
        written = spark.read.option("header", True).csv(str(tmp_path / name))
        assert written.columns == rows.columns and written.count() == rows.count() > 0
