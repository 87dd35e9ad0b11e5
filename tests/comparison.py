"""Paths of the test tables, DuckDB results over them, and comparison of frames."""

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("quotes", "fetch_batches", "symbol_profiles", "watchlist_entries", "score_log", "metric_log")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.map(lambda v: isinstance(v, dt.date) and not isinstance(v, dt.datetime)).any():
            df[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif s.dtype == object:
            df[c] = s.map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
    return df


def _missing(v) -> bool:
    return v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v))


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key=None, tol: float = 1e-9, ordered: bool = False):
    """Same columns, same rows (as a bag, or in order), doubles within tol."""
    a, b = _norm(actual), _norm(expected)
    assert list(a.columns) == list(b.columns)
    assert len(a) == len(b), (len(a), len(b))
    if not ordered:
        cols = key or list(a.columns)
        a = a.sort_values(cols, na_position="first").reset_index(drop=True)
        b = b.sort_values(cols, na_position="first").reset_index(drop=True)
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c], b[c])):
            if _missing(x) and _missing(y):
                continue
            assert not (_missing(x) or _missing(y)), (c, i, x, y)
            if isinstance(x, float) or isinstance(y, float):
                assert abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y))), (c, i, x, y)
            else:
                assert x == y or str(x) == str(y), (c, i, x, y)
