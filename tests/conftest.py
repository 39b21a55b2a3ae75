"""Shared fixtures: a local Spark session, DuckDB views of the tables, and
an order-insensitive comparison of result frames."""

from __future__ import annotations

import datetime as dt
import math
import os
import sys
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

TABLES = ["exchange_bars", "quote_downloads", "symbol_listing", "close_history", "analysis_requests", "corporate_actions"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("barcast-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="barcast-tests-"))
    yield session
    session.stop()


_DUCK: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of ``folder`` as views."""
    if folder not in _DUCK:
        con = duckdb.connect()
        con.sql("SET TimeZone = 'UTC'")
        for t in TABLES:
            path = os.path.join(folder, f"{t}.parquet")
            if os.path.exists(path):
                con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        _DUCK[folder] = con
    return _DUCK[folder]


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        col = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(col):
            out[c] = col.dt.strftime("%Y-%m-%d %H:%M:%S").where(col.notna(), None)
        elif col.dtype == object:
            out[c] = col.map(_cell)
        else:
            out[c] = col
    return out


def _cell(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return "|".join(str(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.strftime("%Y-%m-%d 00:00:00")
    return v


def _sort_key(df: pd.DataFrame) -> pd.DataFrame:
    key = pd.DataFrame(index=df.index)
    for c in df.columns:
        col = df[c]
        if pd.api.types.is_numeric_dtype(col) and not pd.api.types.is_bool_dtype(col):
            key[c] = col.astype(float).round(5).fillna(-1e300)
        else:
            key[c] = col.astype(str)
    return key


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-6, atol: float = 1e-6):
    """Same columns, same row multiset; floats equal within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a, b = _normalise(actual), _normalise(expected)
    a = a.iloc[_sort_key(a).sort_values(list(a.columns)).index].reset_index(drop=True)
    b = b.iloc[_sort_key(b).sort_values(list(b.columns)).index].reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], b[c]
        numeric = pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) and not pd.api.types.is_bool_dtype(x)
        if numeric:
            xv, yv = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            both_nan = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, rtol=rtol, atol=atol) | both_nan
            bad = np.where(~close)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} differ, first rows {a.iloc[bad[:3]].to_dict('records')} vs {b.iloc[bad[:3]].to_dict('records')}"
        else:
            xs = [None if (v is None or (isinstance(v, float) and math.isnan(v))) else str(v) for v in x]
            ys = [None if (v is None or (isinstance(v, float) and math.isnan(v))) else str(v) for v in y]
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not bad, f"column {c}: {len(bad)} differ, e.g. {xs[bad[0]]!r} vs {ys[bad[0]]!r}"
