"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each ``sql/<query>.sql`` file beside this module computes, over tables
registered as views under their own names, what the query of that name
returns.  Tests compare the Spark queries with them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_sql_texts() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
