"""Comparison helpers: DuckDB views over a data folder and order-free row equality."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

TABLES = ("ratings", "films", "rating_lines", "film_lines", "rating_feed")


def duckdb_over(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> list[tuple]:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = (s.astype("datetime64[us]").astype("int64") // 1_000_000).astype("Int64").where(df[c].notna())
        elif pd.api.types.is_bool_dtype(s) or pd.api.types.is_integer_dtype(s):
            df[c] = s.astype("float")
    df = df.astype(object).where(df.notna(), None)
    rows = []
    for r in df.itertuples(index=False):
        row = []
        for v in r:
            if isinstance(v, (bool, np.bool_)):
                v = float(v)
            if isinstance(v, (int, np.integer)):
                v = float(v)
            if isinstance(v, float) and math.isnan(v):
                v = None
            row.append(v)
        rows.append(tuple(row))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= rel * max(1.0, abs(y))
    return x == y


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    assert list(got.columns) == list(expected.columns)
    a, b = _normalise(got), _normalise(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    if a == b:
        return
    for ra, rb in zip(a, b):
        assert all(_close(x, y, rel) for x, y in zip(ra, rb)), f"{ra} != {rb}"
