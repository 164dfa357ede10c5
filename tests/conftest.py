"""Shared fixtures: one local Spark session and DuckDB views over the
catalog tables.  The folder holding sf0.001, sf0.01 and sf0.1 comes from the
TEST_DATA_DIR environment variable."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tests.compare import CATALOG_TABLES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("seqlab-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="seqlab-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def sf_dir(request):
    """The regular sf0.01 tables and a copy with NULLs, repeated rows and
    repeated keys."""
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def duck(sf_dir):
    import duckdb

    con = duckdb.connect()
    for t in CATALOG_TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()
