"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("listings", "listing_lines", "day_messages", "instant_messages", "store_snapshot", "lookup_requests")


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("catalog-analytics-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="catalog-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    return session


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{sf001}/{table}.parquet'")
    return con


def normalized_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    """Rows as comparable tuples: naive UTC timestamps, NaN as None, floats rounded, sorted."""
    df = df[columns].copy()
    for column in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[column]):
            values = pd.to_datetime(df[column])
            if values.dt.tz is not None:
                values = values.dt.tz_convert("UTC").dt.tz_localize(None)
            df[column] = values
    df = df.astype(object).where(pd.notnull(df), None)
    rows = [tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in df.itertuples(index=False)]
    return sorted(rows, key=repr)


def collect_rows(sdf, columns: list[str] | None = None) -> list[tuple]:
    pdf = sdf.toPandas()
    return normalized_rows(pdf, columns or list(pdf.columns))
