"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB connection over it."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb
import pytest

from caudal.session import build_session

PROJECT_TABLES = ["tickets", "ticket_exports", "demand_payloads", "review_replies", "prediction_log",
                  "model_metrics", "insight_log"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="caudal-tests", conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    """Comparable form of a value from Spark or DuckDB."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).isoformat()
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False):
    a = [tuple(norm(x) for x in r) for r in spark_rows]
    b = [tuple(norm(x) for x in r) for r in duck_rows]
    if not ordered:
        a, b = sorted(map(repr, a)), sorted(map(repr, b))
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"\n{x}\n{y}"
