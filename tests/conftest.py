"""Shared fixtures: one local Spark session, the test-data folder, and a
DuckDB connection with the raw tables registered as views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("purchases", "direct_sales", "street_sales", "lookup_sheet", "landing_files")


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="ventaflow-test-ckpt-")
    s = (
        SparkSession.builder.master("local[*]")
        .appName("ventaflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    df = df.astype(object).where(pd.notna(df), None)
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def _sort_key(row, float_cols):
    return tuple("" if (i in float_cols) else ("\x00" if v is None else repr(v)) for i, v in enumerate(row))


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-6):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, b = _rows(actual), _rows(expected)
    float_cols = {
        i for i, c in enumerate(actual.columns)
        if any(isinstance(r[i], float) for r in a) or any(isinstance(r[i], float) for r in b)
    }
    a.sort(key=lambda r: _sort_key(r, float_cols))
    b.sort(key=lambda r: _sort_key(r, float_cols))
    for ra, rb in zip(a, b):
        # Sums of doubles depend on their order; a value computed by
        # cancellation (a difference of large totals) carries an error
        # proportional to the largest number on its row, not to itself.
        scale = max([abs(float(v)) for v in (*ra, *rb) if isinstance(v, (int, float)) and v is not None] + [0.0])
        tol = max(abs_, 1e-12 * scale)
        for i, (x, y) in enumerate(zip(ra, rb)):
            if i in float_cols and x is not None and y is not None:
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=tol), (actual.columns[i], ra, rb)
            else:
                assert x == y, (actual.columns[i], ra, rb)
