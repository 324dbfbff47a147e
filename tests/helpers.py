"""Comparison helpers shared by the tests."""

from __future__ import annotations

import glob
import os

import duckdb
import pandas as pd


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    for p in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM '{p}'")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        col = out[c]
        if str(col.dtype).startswith("datetime"):
            ts = pd.to_datetime(col).dt.tz_localize(None)
            out[c] = ts.dt.strftime("%Y-%m-%d %H:%M:%S.%f").where(ts.notna(), None).astype(object)
        elif col.dtype == object and col.map(lambda v: hasattr(v, "isoformat")).any():
            out[c] = col.map(
                lambda v: None if v is None or v != v else pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S.%f")
            )
        elif col.dtype == object:
            out[c] = col.astype(object).where(col.notna(), None)
    return out.sort_values(list(out.columns), na_position="first").reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame) -> None:
    """Same columns and the same multiset of rows (doubles to 1e-9 relative)."""
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    pd.testing.assert_frame_equal(_norm(got), _norm(want), check_dtype=False, check_exact=False, rtol=1e-9, atol=1e-9)
