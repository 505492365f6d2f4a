"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each statement reads the tables as views named after them and returns the
same columns as the Spark query; tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL, one `.sql` file per query."""
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
