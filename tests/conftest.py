"""Shared fixtures: a local Spark session, the test tables and a DuckDB connection over them."""

from __future__ import annotations

import decimal
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("authors", "books", "stores", "publishers", "customers", "reviews", "stores_inventory",
          "book_authors", "book_genres", "book_publishers", "book_reviews", "nation",
          "move_requests", "books_export", "deliveries")


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[*]")
               .appName("stockroom-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", f"{work}/checkpoints")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(test_data_root) -> str:
    return f"{test_data_root}/sf0.01"


@pytest.fixture(scope="session")
def small_dir(test_data_root) -> str:
    return f"{test_data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(test_data_root) -> str:
    """A small copy of the tables with extra NULLs, repeated rows and repeated keys."""
    folder = f"{test_data_root}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd tables beside the scale folders")
    return folder


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(data_dir):
    return duck_over(data_dir)


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.0001")))
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(df, con, sql: str) -> None:
    got = bag(df.collect())
    want = bag(con.execute(sql).fetchall())
    assert got == want, (f"spark-only: {list((got - want).items())[:3]}; "
                         f"sql-only: {list((want - got).items())[:3]}")
