"""Writes small change logs that a test makes up."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from possum.sources.changelog import _COLUMNS, schema_of


def write_logs(spark, folder: str, **tables: list[dict]) -> str:
    """Each keyword names a table and its rows, given by column; all other tables are empty."""
    for table in _COLUMNS:
        schema, rows = schema_of(table), []
        for number, row in enumerate(tables.get(table, [])):
            row = {"last_change_type": "u", "last_commit_timestamp": number, "sequence_number": number, "src_version": 1, "filename": "f",
                   "load_timestamp": "2026-01-02 00:00", **row}
            assert set(row) <= set(schema.names), set(row) - set(schema.names)
            rows.append(tuple(None if row.get(name) is None else str(row[name]) for name in schema.names))
        texts = spark.createDataFrame(rows, ", ".join(f"`{name}` string" for name in schema.names))
        texts.select([F.col(f.name).cast(f.dataType) for f in schema]).coalesce(1).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder
