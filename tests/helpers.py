"""Order-insensitive comparison of result tables from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt

import pandas as pd


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(v.timestamp()))
    if isinstance(v, dt.date):
        midnight = dt.datetime(v.year, v.month, v.day, tzinfo=dt.timezone.utc)
        return ("ts", int(midnight.timestamp()))
    if hasattr(v, "item") and not hasattr(v, "__len__"):
        v = v.item()
    if isinstance(v, float):
        return round(v, 9) if not v.is_integer() else int(v)
    if isinstance(v, (list, tuple)) or (hasattr(v, "__len__") and not isinstance(v, (str, bytes))):
        return tuple(_cell(x) for x in v)
    return v


def rows_of(df: pd.DataFrame, columns) -> list:
    return sorted((tuple(_cell(v) for v in r) for r in df[list(columns)].itertuples(index=False)),
                  key=repr)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame):
    cols = list(actual.columns)
    a, e = rows_of(actual, cols), rows_of(expected, cols)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if a != e:
        seen = set(a)
        missing = [r for r in e if r not in seen][:5]
        raise AssertionError(f"first differences: {missing}")
