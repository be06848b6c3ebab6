"""Shared fixtures: one local Spark session and DuckDB views over the tables."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

from ledgerspark.session import build_session
from ledgerspark.sources.schemas import SOURCE_TABLES


def data_dir(name: str) -> str:
    """Folder ``name`` (sf0.001, sf0.01, odd, ...) below TEST_DATA_DIR."""
    base = os.environ["TEST_DATA_DIR"]
    return str(Path(base) / name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerspark-test-")
    session = build_session(
        "local[4]",
        app_name="ledgerspark-tests",
        shuffle_partitions=4,
        conf={"spark.checkpoint.dir": f"{scratch}/checkpoints"},
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="ledgerspark-out-")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    """Comparable form of a cell from either engine."""
    if value is None:
        return None
    if isinstance(value, Decimal):
        return format(value.normalize(), "f") if value != 0 else "0"
    if isinstance(value, float):
        if value != value:
            return "nan"
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "tolist") and not isinstance(value, str):
        return norm(value.tolist())
    return value


def rows_of_spark(df):
    return sorted((tuple(norm(v) for v in row) for row in df.collect()), key=repr)


def rows_of_duck(con, sql):
    return sorted((tuple(norm(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)
