"""Comparing DataFrames with expected rows, order-insensitively."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def norm(v):
    if v is None:
        return None
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(df, expected_rows, columns=None):
    got = bag(df.collect())
    want = bag(expected_rows)
    if columns is not None:
        assert df.columns == list(columns)
    assert got == want, f"spark only: {list((got - want).items())[:5]}  expected only: {list((want - got).items())[:5]}"
