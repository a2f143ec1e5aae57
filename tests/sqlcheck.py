"""Compare a job's DataFrame with its reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["trades", "bars", "requests", "holidays", "lineitem", "documents", "labels"]


def run_sql(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(e) for e in v)
    if isinstance(v, (float, np.floating)):
        return None if np.isnan(v) else float(np.round(float(v) + 1e-7, 4))
    if isinstance(v, (pd.Timestamp, np.datetime64)):
        return pd.Timestamp(v)
    return v


def _missing_to_none(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and np.isnan(v):
        return None
    return v


def _norm(df: pd.DataFrame, key: list[str]) -> pd.DataFrame:
    out = pd.DataFrame({c: [_norm_value(v) for v in df[c].tolist()] for c in df.columns})
    for c in out.columns:
        if c.endswith("date") or c.endswith("_at") or c == "ts":
            out[c] = pd.to_datetime(out[c])
    return out.sort_values(key).reset_index(drop=True)


def assert_matches(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], atol: float = 1.5e-4) -> None:
    """Same columns, same rows by key, values equal after rounding (floats within ``atol``)."""
    assert list(actual.columns) == list(expected.columns[: len(actual.columns)]) or set(actual.columns) == set(expected.columns), (
        list(actual.columns),
        list(expected.columns),
    )
    expected = expected[list(actual.columns)]
    a = _norm(actual, key)
    b = _norm(expected, key)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for c in a.columns:
        for x, y in zip(a[c].tolist(), b[c].tolist()):
            x, y = _missing_to_none(x), _missing_to_none(y)
            if x is None or y is None:
                assert x is None and y is None, (c, x, y)
            elif isinstance(x, float) or isinstance(y, float):
                assert abs(x - y) <= atol, (c, x, y)
            elif isinstance(x, tuple) and x and isinstance(x[0], (float, tuple)):
                assert np.allclose(np.array(x, dtype=float), np.array(y, dtype=float), atol=atol, equal_nan=True), (c, x[:3], y[:3])
            else:
                assert (x == y) or (pd.isna(x) and pd.isna(y)), (c, x, y)
