"""Helpers to compare Spark results with DuckDB results or with expected rows."""

from __future__ import annotations

import datetime
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = (
    "conso_region",
    "conso_dept",
    "prod_elec_dept",
    "prod_elec_region",
    "gas_month_dept",
    "gas_month_region",
    "biomethane_sites",
    "university_payloads",
    "landed_lines",
)


def duckdb_result(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    return value


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def _exact_part(row: tuple) -> tuple:
    return tuple(None if isinstance(v, float) else v for v in row)


def _tolerant_equal(a: Counter, e: Counter) -> bool:
    """Match rows whose non-float values are equal and whose floats agree to 1e-7."""
    pending: dict[tuple, list[tuple]] = {}
    for row, n in e.items():
        pending.setdefault(_exact_part(row), []).extend([row] * n)
    for row, n in a.items():
        candidates = pending.get(_exact_part(row), [])
        for _ in range(n):
            hit = next((i for i, c in enumerate(candidates) if _close(row, c)), None)
            if hit is None:
                return False
            candidates.pop(hit)
    return all(not rows for rows in pending.values())


def assert_same_rows(actual_rows, expected_rows, what: str = "") -> None:
    a, e = bag(actual_rows), bag(expected_rows)
    if a != e and not _tolerant_equal(a, e):
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(f"{what}: {sum((e - a).values())} rows missing, {sum((a - e).values())} unexpected\n"
                             f"missing e.g. {missing}\nunexpected e.g. {extra}")
