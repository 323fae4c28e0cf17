"""Jobs: one function per query, taking a session and the folder of source tables.

Many jobs also have a reference statement in plain SQL under ``sql/<query>.sql``, written for
DuckDB over the same source tables; tests compare each job with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
