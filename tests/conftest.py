"""Shared fixtures: one local Spark session, the test-data folder, DuckDB views."""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

SOURCE_TABLES = ["raw_flight_log", "aircraft", "pilot", "airport", "flight_customer", "airport_site"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("skyledger-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="skyledger-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], columns: list[str], tol: float = 1e-6):
    """Same multiset of rows; floats equal within ``tol`` (relative above 1)."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        for c, u, v in zip(columns, x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None, f"row {i} col {c}: {u!r} != {v!r}\n{x}\n{y}"
                assert abs(u - v) <= tol * max(1.0, abs(v)), f"row {i} col {c}: {u} != {v}\n{x}\n{y}"
            else:
                assert u == v, f"row {i} col {c}: {u!r} != {v!r}\n{x}\n{y}"


def compare_with_sql(df, con, sql: str, tol: float = 1e-6) -> int:
    """Assert a Spark result equals the rows of a DuckDB query (by column name)."""
    rel = con.sql(sql)
    columns = df.columns
    assert sorted(rel.columns) == sorted(columns), f"columns differ: {rel.columns} vs {columns}"
    expected = con.sql(f"SELECT {', '.join(chr(34) + c + chr(34) for c in columns)} FROM ({sql})").fetchall()
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, columns, tol)
    return len(actual)
