"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("shipment_lines", "fuel_ratings", "status_updates", "extract_lines")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR; the test is skipped if it is absent."""
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables at {path}")
    return path


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("freightlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="freightlens-tests-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(path: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(path, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def same_value(a, b, rel: float = 0.0) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return a == b or (rel > 0 and abs(a - b) <= rel * max(abs(a), abs(b)))
    return a == b


def _key(row):
    return tuple((v is None, "" if v is None else (v if not isinstance(v, float) else v)) for v in row)


def assert_same_rows(actual, expected, ordered: bool, rel: float = 0.0):
    """Compare two lists of tuples, in order or as multisets."""
    actual = [tuple(r) for r in actual]
    expected = [tuple(r) for r in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e)
        assert all(same_value(x, y, rel) for x, y in zip(a, e)), f"row {i}: {a} != {e}"
