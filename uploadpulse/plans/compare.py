"""Compare a query's rows with reference rows, ignoring order and float noise."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np
import pandas as pd


def _norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return None
        return round(float(v), digits) + 0.0
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | np.integer):
        return int(v)
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp | dt.datetime):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if isinstance(v, dt.date):
        return (v - dt.date(1970, 1, 1)).days * 86_400_000_000
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, list | tuple | np.ndarray):
        items = list(v)
        if items and all(isinstance(i, tuple) and len(i) == 2 for i in items):
            return tuple(sorted((str(k), _norm(x, digits)) for k, x in items))
        return tuple(_norm(i, digits) for i in items)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, digits: int = 6) -> Counter:
    """Rows of a pandas frame as a multiset of normalized tuples."""
    out = Counter()
    for rec in pdf.itertuples(index=False, name=None):
        out[tuple(_norm(v, digits) for v in rec)] += 1
    return out


def spark_rows(df, digits: int = 6) -> Counter:
    """Rows of a Spark DataFrame as a multiset of normalized tuples."""
    out = Counter()
    for r in df.collect():
        out[tuple(_norm(v.asDict() if hasattr(v, "asDict") else v, digits) for v in r)] += 1
    return out


def differences(a: Counter, b: Counter, limit: int = 5) -> list:
    """Rows only in ``a`` and rows only in ``b`` (a few of each)."""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return [("left", r) for r in only_a] + [("right", r) for r in only_b]
