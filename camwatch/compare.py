"""Comparing a Spark result with an expected result as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timezone

import pandas as pd


def _norm(v, digits: int):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist(), digits)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if isinstance(v, datetime):
        return v.astimezone(timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, date):
        return datetime(v.year, v.month, v.day)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def row_multiset(rows, columns, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(r[c], digits) for c in columns) for r in rows)


def diff_rows(spark_rows, other_rows, columns, digits: int = 9):
    """(rows only in the first input, rows only in the second), compared as multisets."""
    a = row_multiset(spark_rows, columns, digits)
    b = row_multiset(other_rows, columns, digits)
    return a - b, b - a
