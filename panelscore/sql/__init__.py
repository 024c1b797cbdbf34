"""SQL statements of what some jobs return, one ``<job>.sql`` file each.

Each statement reads the stored tables as views named after them; the tests run them in DuckDB
and compare the results with the Spark jobs of the same name.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
