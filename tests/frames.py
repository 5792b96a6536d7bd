"""Comparing a Spark result with rows from SQL, independent of row order and value types."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def norm(v):
    """A comparable form of one value: dates and timestamps as ISO text, NaN as ``"NaN"``."""
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep="T")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(norm(float(x)) for x in v.toArray())
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def sorted_rows(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_key)


def _close(a, b, rtol):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=rtol)
    return a == b


def diff_rows(actual, expected, rtol: float = 1e-9) -> str | None:
    """None when equal as multisets of rows (numbers within ``rtol``), else a short description."""
    a, b = sorted_rows(actual), sorted_rows(expected)
    if len(a) != len(b):
        extra = [r for r in a if r not in b][:3]
        lack = [r for r in b if r not in a][:3]
        return f"row count {len(a)} != {len(b)}; only actual {extra}; only expected {lack}"
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(p, q, rtol) for p, q in zip(x, y)):
            return f"row {i} differs: {x} != {y}"
    return None


def duck_rows(con, sql: str, columns: list[str]):
    """Rows of ``sql`` in DuckDB with columns in the given order."""
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in cur.fetchall()]


def compare_with_sql(df, con, sql: str, rtol: float = 1e-9) -> str | None:
    """Compare a Spark DataFrame with the rows of a DuckDB query over the same tables."""
    return diff_rows(df.collect(), duck_rows(con, sql, df.columns), rtol)
