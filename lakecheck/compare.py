"""Result comparison used to check jobs against reference SQL: order-free, float-tolerant."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(value):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def _sort_key(value) -> tuple:
    if isinstance(value, float):
        return (value is None, f"{value:.6g}")
    if isinstance(value, tuple):
        return (False, str(tuple(_sort_key(v) for v in value)))
    return (value is None, str(value))


def _rows(frame: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in row) for row in frame.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple(_sort_key(v) for v in r))


def _same(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                 abs_tol: float = 1e-9) -> tuple[bool, str]:
    """Same columns and the same multiset of rows (floats within tolerance)."""
    if list(actual.columns) != list(expected.columns):
        return False, f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"
    if len(actual) != len(expected):
        return False, f"row counts differ: {len(actual)} vs {len(expected)}"
    left, right = _rows(actual), _rows(expected)
    for i, (a, b) in enumerate(zip(left, right)):
        if not all(_same(x, y, rel, abs_tol) for x, y in zip(a, b)):
            return False, f"row {i} differs:\n  {a}\n  {b}"
    return True, ""
