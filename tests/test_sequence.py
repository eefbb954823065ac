"""Chunked sequence operators equal plain per-key windows, wherever the
chunk boundaries fall."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_bag

from marquee.operators.sequence import next_in_key, prefix_max_by_key, prefix_scan_by_key, prefix_sum_by_key, sessionize, sessions_of

GAP = 30 * 60 * 1_000_000


def _events(spark, n=600, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2022, 1, 1)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randrange(20)}"
        ts = base + dt.timedelta(minutes=rnd.choice([0, 5, 29, 30, 31, 45, 90, 600]) * rnd.randrange(1, 40))
        rows.append((key, ts, i))
    return spark.createDataFrame(rows, "k string, ts timestamp, id long")


CHUNKS = [60_000_000, 3_600_000_000, 10**15]


@pytest.mark.parametrize("chunk", CHUNKS)
def test_next_in_key(spark, chunk):
    df = _events(spark)
    w = Window.partitionBy("k").orderBy("ts", "id")
    expected = df.withColumn("next_ts", F.lead("ts").over(w)).collect()
    got = next_in_key(df, "k", "ts", "id", chunk_micros=chunk).select("k", "ts", "id", "next_ts").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))


def test_a_million_changes_with_a_hot_key(spark):
    """Every row comes back once, with the next row a plain window finds."""
    rows = spark.range(1_000_000).select(
        F.when(F.col("id") % 10 == 0, F.lit(0)).otherwise(F.xxhash64("id") % 50_000).alias("k"),
        F.timestamp_seconds(1_640_000_000 + F.pmod(F.xxhash64("id", F.lit(1)), F.lit(7_776_000))).alias("ts"),
        "id",
    )
    digest = lambda df: df.agg(F.count("id"), F.sum(F.xxhash64("k", "ts", "id", "next_ts").cast("decimal(38,0)"))).first()
    plain = rows.withColumn("next_ts", F.lead("ts").over(Window.partitionBy("k").orderBy("ts", "id")))
    assert digest(next_in_key(rows, "k", "ts", "id")) == digest(plain)
    assert sessionize(rows, "k", "ts", "id", GAP).count() == 1_000_000


@pytest.mark.parametrize("chunk", CHUNKS)
def test_sessionize(spark, chunk):
    df = _events(spark)
    rows = sorted(df.collect(), key=lambda r: (r.k, r.ts, r.id))
    expected = {}
    prev_key, prev_ts, start = None, None, None
    for r in rows:
        if r.k != prev_key or (r.ts - prev_ts) > dt.timedelta(minutes=30):
            start = r.ts
        expected[r.id] = start
        prev_key, prev_ts = r.k, r.ts
    got = {r.id: r.session_start for r in sessionize(df, "k", "ts", "id", GAP, chunk_micros=chunk).collect()}
    assert got == expected


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_prefix_scans(spark, block):
    rnd = random.Random(3)
    rows = [(f"f{i % 3}", i, rnd.randrange(4), rnd.choice([None, i])) for i in range(1, 200)]
    df = spark.createDataFrame(rows, "f string, pos int, v int, m int")
    w = Window.partitionBy("f").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exp = {r.pos: (r.s, r.mx) for r in df.select("pos", F.sum("v").over(w).alias("s"), F.max("m").over(w).alias("mx")).collect()}
    a = prefix_sum_by_key(df, "f", "pos", "v", "s", block)
    b = prefix_max_by_key(a, "f", "pos", "m", "mx", block)
    got = {r.pos: (r.s, r.mx) for r in b.collect()}
    assert got == exp
    both = prefix_scan_by_key(df, "f", "pos", sums={"s": "v"}, maxes={"mx": "m"}, block=block)
    assert {r.pos: (r.s, r.mx) for r in both.collect()} == exp


@pytest.mark.parametrize("chunk", [7, 60, 10**9])
def test_sessions_are_those_of_the_rows(spark, chunk):
    rng = random.Random(5)
    rows = [(k, rng.randrange(3000), i) for i, k in enumerate(rng.choices("abc", [1, 5, 30], k=400))]
    df = spark.createDataFrame(rows, "k string, t long, id long").withColumn("ts", F.timestamp_micros("t"))
    expected = sessionize(df, "k", "ts", "id", 9).groupBy("k", "session_start").agg(F.max("ts"), F.count("id"))
    assert_same_bag(sessions_of(df, "k", "ts", 9, chunk_micros=chunk).collect(), expected.collect())
