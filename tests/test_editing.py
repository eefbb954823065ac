"""As-of versions, overlapping sessions and distinct titles against the plain
forms.  The small feeds are made up for these tests."""

import datetime as dt
import random

from conftest import assert_same_bag, bag, duck

from marquee.operators.sequence import latest_before
from marquee.plans.editing import (
    VERSION_ON_ARRIVAL_SQL, daily_title_sketches, distinct_titles_by_period, edit_session_overlap,
    interval_overlap_hourly, version_on_arrival,
)
from marquee.plans.feed import title_edit_sessions, valid_changes
from marquee.sources.tables import read_title_updates
from pyspark.sql import functions as F

UTC = dt.timezone.utc
T0 = dt.datetime(2022, 1, 1, tzinfo=UTC)


def test_version_on_arrival_equals_sql(spark, sf0001, odd):
    for tables in (sf0001, odd):
        got = version_on_arrival(read_title_updates(spark, tables))
        assert_same_bag(got.collect(), duck(tables).sql(VERSION_ON_ARRIVAL_SQL).fetchall())


def test_latest_before_across_chunks(spark):
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    versions = spark.createDataFrame([("a", at(0), 1), ("a", at(200), 2), ("a", at(200), 3)], "k string, since timestamp, v int")
    rows = spark.createDataFrame([("a", at(m), m) for m in (-1, 0, 59, 199, 200, 500)] + [("b", at(9), 9)], "k string, t timestamp, m int")
    got = latest_before(rows, versions, "k", "t", "since", F.struct("since", "v"))
    assert {(r["k"], r["m"]): r["latest"] and r["latest"]["v"] for r in got.collect()} == {
        ("a", -1): None, ("a", 0): 1, ("a", 59): 1, ("a", 199): 1, ("a", 200): 3, ("a", 500): 3, ("b", 9): None,
    }


def overlaps_by_pairs(spans):
    """Hourly figures from all pairs and all instants."""
    hour = dt.timedelta(hours=1)
    floor = lambda t: t.replace(minute=0, second=0, microsecond=0)
    out = {}
    for a, b in spans:
        h = floor(a)
        while h <= b:
            out.setdefault(h, [0, 0, 0])[0] += 1
            h += hour
    for h in out:
        instants = [h] + [a for a, _ in spans if h <= a < h + hour]
        out[h][1] = max(sum(a <= t <= b for a, b in spans) for t in instants)
    for i, (a, b) in enumerate(spans):
        for c, d in spans[:i]:
            if max(a, c) <= min(b, d):
                out[floor(max(a, c))][2] += 1
    return {(h, *v) for h, v in out.items()}


def test_overlaps_equal_all_pairs(spark):
    rng = random.Random(4)
    spans = []
    for _ in range(250):
        start = T0 + dt.timedelta(minutes=15 * rng.randrange(60))  # many at the same instant and on the hour
        spans.append((start, start + dt.timedelta(minutes=15 * rng.choice((0, 0, 1, 3, 4, 20)))))
    got = interval_overlap_hourly(spark.createDataFrame(spans, "a timestamp, b timestamp"), "a", "b")
    assert bag(got.collect()) == bag(overlaps_by_pairs([(a.replace(tzinfo=None), b.replace(tzinfo=None)) for a, b in spans]))


def test_session_overlap_adds_up(spark, sf0001):
    updates = read_title_updates(spark, sf0001)
    rows = edit_session_overlap(updates).collect()
    s = title_edit_sessions(updates).withColumn("i", F.struct("session_start", "show_id"))
    t = s.select(*[F.col(c).alias(f"_{c}") for c in s.columns])
    pairs = s.join(t, (F.col("i") < F.col("_i")) & (F.col("session_end") >= F.col("_session_start"))).count()
    assert sum(r["new_overlaps"] for r in rows) == pairs
    assert all(1 <= r["peak"] <= r["open_sessions"] for r in rows)


def test_distinct_titles_are_close(spark, sf001):
    updates = read_title_updates(spark, sf001)
    got = distinct_titles_by_period(daily_title_sketches(updates)).collect()
    days = {}
    for r in valid_changes(updates).select(F.to_date("changed_at").alias("d"), "show_id").distinct().collect():
        days.setdefault(r["d"], set()).add(r["show_id"])
    assert len(got) == len(days) * (len(days) + 1) // 2
    for r in got:
        exact = len(set().union(*(v for d, v in days.items() if r["from_day"] <= d <= r["to_day"])))
        assert abs(r["approx_titles"] - exact) <= 0.05 * exact


def test_session_overlap_reads_the_feed_once_for_each_side_of_the_running_sum(spark, sf0001):
    plan = edit_session_overlap(read_title_updates(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2
