"""Comparing Spark results with each other and with DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("t", dt.datetime(v.year, v.month, v.day))
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if v is None:
        return ("null",)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    return ("s", v)


def normalised(rows) -> list[tuple]:
    """Rows as comparable tuples, sorted; NULLs and types made uniform."""
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> list[tuple]:
    return normalised(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return normalised(con.execute(sql).fetchall())


def assert_same_rows(actual, expected, context: str = "") -> None:
    assert len(actual) == len(expected), f"{context}: {len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"{context}: row {a} != {e}"


def duck_columns(con, sql: str) -> list[str]:
    return [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
