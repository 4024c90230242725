"""Shared fixtures: one local session, the data folders and DuckDB views."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import SparkSession

from medalytics.session import get_spark


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {"spark.sql.shuffle.partitions": "8"}
    session = get_spark("medalytics-tests", master="local[*]", conf=conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = str(tmp_path_factory.mktemp("checkpoints"))
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


TABLES = ["result_rows", "committee_codes", "source_lines", "result_feed", "edition_hosts"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the stored tables as views under their names."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return con


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def as_multiset(values) -> list[str]:
    return sorted(repr(tuple(v)) for v in values)
