"""Reference SQL (DuckDB dialect) stating what a packaged query returns at its defaults.

Each ``sql/<query>.sql`` file is an independent statement of one query, written over views
named like the shop tables. The tests run it next to the Spark query and compare results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """SQL text of the query ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
