"""Comparison of a Spark result with rows from DuckDB, by value and column."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 6)
    if isinstance(value, Decimal):
        return Decimal(value).normalize()
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int, Decimal)) and isinstance(b, (float, int, Decimal)) and not isinstance(a, bool):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    return _norm(a) == _norm(b)


def assert_same_rows(spark_df, duck_rows, duck_columns, ordered=False, rel=1e-9):
    assert list(spark_df.columns) == list(duck_columns), (spark_df.columns, duck_columns)
    left = [tuple(r) for r in spark_df.collect()]
    right = [tuple(r) for r in duck_rows]
    assert len(left) == len(right), (len(left), len(right))
    if not ordered:
        left = sorted(left, key=lambda r: _key(tuple(_norm(v) for v in r)))
        right = sorted(right, key=lambda r: _key(tuple(_norm(v) for v in r)))
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b)
        for j, (x, y) in enumerate(zip(a, b)):
            assert _close(x, y, rel=rel), f"row {i} column {duck_columns[j]}: {x!r} != {y!r}\n{a}\n{b}"
