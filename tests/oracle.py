"""Compare a Spark result with an independent DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb
import pandas as pd


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table in the folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and value != value:
        return None
    if isinstance(value, (decimal.Decimal, float)):
        return round(float(value), 6)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def compare(spark_df, con, sql: str, limit: int = 5) -> list[str]:
    """Differences between the two results as a multiset of rows (empty if equal)."""
    cols = spark_df.columns
    ours = rows_of(tuple(r) for r in spark_df.select(*cols).collect())
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    theirs_raw = rel.fetchall()
    problems = []
    if names != cols:
        problems.append(f"columns differ: {cols} vs {names}")
        return problems
    theirs = rows_of(theirs_raw)
    if ours != theirs:
        a, b = set(ours), set(theirs)
        only_ours = [r for r in ours if r not in b][:limit]
        only_theirs = [r for r in theirs if r not in a][:limit]
        problems.append(f"rows {len(ours)} vs {len(theirs)}; only spark: {only_ours}; only sql: {only_theirs}")
    return problems
