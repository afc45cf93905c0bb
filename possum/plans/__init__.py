"""Jobs over the POS change logs.  Each public job takes (spark, root, ...)
where root is the folder holding the change logs, and returns a DataFrame."""

import os as _os

_SQL_DIR = _os.path.join(_os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    """Independent SQL (DuckDB dialect, tables as views by name) stating what
    the job of that name returns; used to test the Spark plan."""
    with open(_os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def reference_sql_names() -> list[str]:
    return sorted(n[:-4] for n in _os.listdir(_SQL_DIR) if n.endswith(".sql"))
