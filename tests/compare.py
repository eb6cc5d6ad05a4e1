"""Comparing a Spark result with a DuckDB result over the same stored tables."""

from __future__ import annotations

import decimal
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["trade_ticks", "trade_wire", "vwap_feed", "symbols", "cross_routes", "order_accounts"]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normal(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.map(lambda v: isinstance(v, decimal.Decimal)).any():
            out[c] = s.map(lambda v: None if v is None else float(v)).astype("float64")
        elif s.dtype == object and s.map(lambda v: isinstance(v, (list, np.ndarray))).any():
            out[c] = s.map(lambda v: None if v is None else tuple(v))
        elif pd.api.types.is_bool_dtype(s) or str(s.dtype) == "boolean":
            out[c] = s.astype(object)
        elif pd.api.types.is_integer_dtype(s) or str(s.dtype).startswith("Int"):
            out[c] = s.astype("float64")
        elif s.dtype == object and s.map(lambda v: isinstance(v, (bytes, bytearray))).any():
            out[c] = s.map(lambda v: None if v is None else bytes(v))
        elif s.dtype == object and s.map(lambda v: hasattr(v, "year") and not hasattr(v, "hour")).any():
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-12):
    """Same columns and the same multiset of rows; floats compared with a relative tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = _normal(actual)
    e = _normal(expected)
    float_cols = [c for c in a.columns if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(e[c])]
    keys = [c for c in a.columns if c not in float_cols]
    a = a.sort_values(keys + float_cols, na_position="first", key=_sort_key).reset_index(drop=True)
    e = e.sort_values(keys + float_cols, na_position="first", key=_sort_key).reset_index(drop=True)
    for c in keys:
        left, right = a[c].tolist(), e[c].tolist()
        bad = [(i, x, y) for i, (x, y) in enumerate(zip(left, right)) if not _same(x, y)]
        assert not bad, f"column {c}: {bad[:5]}"
    for c in float_cols:
        x = pd.to_numeric(a[c], errors="coerce").to_numpy(dtype="float64")
        y = pd.to_numeric(e[c], errors="coerce").to_numpy(dtype="float64")
        assert np.array_equal(np.isnan(x), np.isnan(y)), f"column {c}: null pattern differs"
        m = ~np.isnan(x)
        ok = np.isclose(x[m], y[m], rtol=rel, atol=abs_tol)
        assert ok.all(), f"column {c}: {list(zip(x[m][~ok][:5], y[m][~ok][:5]))}"


def _sort_key(s: pd.Series) -> pd.Series:
    if s.dtype == object:
        return s.map(lambda v: (0, "") if _missing(v) else (1, str(v)))
    return s


def _missing(v) -> bool:
    return v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and np.isnan(v))


def _same(x, y) -> bool:
    nx = _missing(x)
    ny = _missing(y)
    if nx or ny:
        return nx and ny
    return x == y
