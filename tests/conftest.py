"""Shared fixtures: a local Spark session, the test-table folders and a
DuckDB connection with the tables registered as views."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["titles", "title_updates", "catalog_csv", "rating_guide", "titles_next", "genre_families"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("marquee-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con


def norm_value(v, digits: int = 9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x, digits) for x in v)
    return v


def bag(rows, digits: int = 9) -> Counter:
    return Counter(tuple(norm_value(x, digits) for x in r) for r in rows)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_bag(got_rows, expected_rows, digits: int = 6, rel: float = 1e-9):
    """Multiset equality; floats compare with a relative tolerance."""
    got = sorted((tuple(norm_value(x, 15) for x in r) for r in got_rows), key=lambda r: repr(tuple(norm_value(x, digits) for x in r)))
    exp = sorted((tuple(norm_value(x, 15) for x in r) for r in expected_rows), key=lambda r: repr(tuple(norm_value(x, digits) for x in r)))
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e, rel)]
    if len(got) != len(exp) or bad:
        gb, eb = bag(got, digits), bag(exp, digits)
        only_got = list((gb - eb).items())[:5]
        only_exp = list((eb - gb).items())[:5]
        raise AssertionError(f"rows differ: {len(got)} vs {len(exp)}\nonly ours: {only_got}\nonly expected: {only_exp}")


def make_titles(spark, rows):
    """A titles DataFrame from tuples in the catalog's column order."""
    from marquee.sources.tables import CATALOG_SCHEMA

    return spark.createDataFrame(rows, CATALOG_SCHEMA)
