"""Shared fixtures: a local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from hydrolens.session import RECOMMENDED_CONF

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables (``sf0.001``, ``sf0.01``, ``odd`` ...)."""
    base = DATA_ROOT.rstrip("/")
    candidate = f"{base}/{scale}"
    if os.path.isdir(candidate):
        return candidate
    return f"{os.path.dirname(base)}/{scale}"


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[8]").appName("hydrolens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hydrolens-test-"))
    yield session


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in ("coletas", "locais", "fotos", "alteracoes", "leituras"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir(scale)}/{table}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, sql: str, scale: str):
    """The Spark result equals the DuckDB result as a multiset of rows."""
    got = normalized(tuple(r) for r in spark_df.collect())
    con = duck(scale)
    rel = con.sql(sql)
    want = normalized(rel.fetchall())
    assert len(spark_df.columns) == len(rel.columns), (spark_df.columns, rel.columns)
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, f"{len(diff)} differing rows, first: {diff[:3]}"


def plan_lines(df):
    """The physical plan as Spark prints it, one operator per line."""
    return df._jdf.queryExecution().executedPlan().toString().splitlines()
