"""Comparison of a Spark result with a pandas frame of expected rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19]
    return a == b


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], rel: float = 1e-9):
    cols = list(actual.columns)
    missing = [c for c in cols if c not in expected.columns]
    assert not missing, f"expected lacks columns {missing}"
    a = {tuple(_norm(v) for v in r[: len(keys)]): r for r in rows_of(actual, keys + [c for c in cols if c not in keys])}
    e = {tuple(_norm(v) for v in r[: len(keys)]): r for r in rows_of(expected, keys + [c for c in cols if c not in keys])}
    assert len(a) == len(actual), "duplicate keys in actual"
    assert set(a) == set(e), f"key sets differ: only actual {list(set(a) - set(e))[:5]}, only expected {list(set(e) - set(a))[:5]}"
    bad = [(k, a[k], e[k]) for k in a if not _close(a[k], e[k], rel)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
