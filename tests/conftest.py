from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from cobuy.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding the sf0.001, sf0.01, sf0.1 and odd export samples."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="cobuy-tests",
        shuffle_partitions=4,
        conf={"spark.sql.adaptive.coalescePartitions.enabled": "true"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark) -> str:
    """A new folder for one test, under the session's checkpoint folder."""
    root = spark.sparkContext.getCheckpointDir()
    path = tempfile.mkdtemp(prefix="t-", dir=root.removeprefix("file:"))
    return path


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def normalise(rows, digits: int = 9):
    """Rows as sorted tuples, floats rounded, lists as tuples: for multiset comparison."""

    def norm(v):
        if isinstance(v, float):
            return round(v, digits)
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        return v

    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)
