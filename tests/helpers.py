"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (dt.datetime, dt.date, str, bool, int)):
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(df, con, sql: str):
    """Spark frame and DuckDB query agree on columns and on the multiset of rows."""
    rows = df.collect()
    rel = con.execute(sql)
    drows = rel.fetchall()
    dcols = [d[0] for d in rel.description]
    assert df.columns == dcols
    a, b = bag(rows), bag(drows)
    assert a == b, f"only spark: {list((a - b).items())[:3]}; only duckdb: {list((b - a).items())[:3]}"
    return rows
