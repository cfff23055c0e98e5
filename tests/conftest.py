"""Shared fixtures: one local Spark session, the test-table folders and a DuckDB runner."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from meridian.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "meridian-tests", shuffle_partitions=4, driver_memory="6g",
                            extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="meridian-test-ckpt-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


def duckdb_rows(base: str, sql: str, tables: list[str]) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchall()


def normalise(value, digits: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, dict):
        return tuple(normalise(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def same_rows(spark_rows, duck_rows, digits: int = 6) -> bool:
    a = sorted((normalise(tuple(r), digits) for r in spark_rows), key=repr)
    b = sorted((normalise(tuple(r), digits) for r in duck_rows), key=repr)
    return a == b
