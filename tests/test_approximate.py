"""Sketch-based results checked by rank error and relative error."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marquee.plans import catalog_queries as Q
from marquee.plans import feed
from marquee.plans.catalog_queries import load_clean
from marquee.plans.durations import _dated_filled
from marquee.sources.tables import CATALOG_COLUMNS, read_title_updates


def within_rank(values, v, p_low, p_high):
    """True when some 1-based rank held by ``v`` in sorted ``values`` lies in
    [floor(p_low * n), ceil(p_high * n)]."""
    s = sorted(values)
    n = len(s)
    lo_rank = sum(1 for x in s if x < v) + 1
    hi_rank = sum(1 for x in s if x <= v)
    return hi_rank >= lo_rank and hi_rank >= math.floor(p_low * n) and lo_rank <= math.ceil(p_high * n)


def _digits(text):
    m = re.search(r"[0-9]+", text or "")
    if not m:
        return None
    v = int(m.group(0))
    return v if v < 2**31 else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_numeric_summaries(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    clean = load_clean(spark, tables).collect()
    inputs = {
        "release_year": [r.release_year for r in clean if r.release_year is not None],
        "movie_duration_minutes": [d for r in clean if r.type == "Movie" for d in [_digits(r.duration)] if d is not None],
        "tv_seasons": [d for r in clean if r.type == "TV Show" for d in [_digits(r.duration)] if d is not None],
    }
    for run in (Q.run_release_year_stats, Q.run_movie_minutes_stats, Q.run_tv_seasons_stats):
        r = run(spark, tables).first()
        vals = inputs[r.feature]
        n = len(vals)
        mean = sum(vals) / n
        assert r["count"] == n and r["min"] == min(vals) and r["max"] == max(vals)
        assert r.mean == pytest.approx(mean, rel=1e-12)
        assert r.sd == pytest.approx(math.sqrt(sum((x - mean) ** 2 for x in vals) / (n - 1)), rel=1e-9)
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert q in vals and within_rank(vals, q, p - 0.01, p + 0.01)
        assert r.iqr == r.q3 - r.q1 and r.lower_bound == r.q1 - 1.5 * r.iqr and r.upper_bound == r.q3 + 1.5 * r.iqr
    medians = {r.feature: r.median for r in Q.run_feature_medians(spark, tables).collect()}
    for label, key in (("Release year", "release_year"), ("Movie duration (minutes)", "movie_duration_minutes"), ("TV seasons (count)", "tv_seasons")):
        assert within_rank(inputs[key], medians[label], 0.49, 0.51)


def test_duration_summary_medians(spark, sf001):
    from marquee.plans.durations import _filled_unit_numbers

    rows = _filled_unit_numbers(load_clean(spark, sf001)).collect()
    got = {r.Type: r for r in Q.run_duration_summary(spark, sf001).collect()}
    for label, t in (("Movies", "Movie"), ("TV Shows", "TV Show")):
        vals = [r.n for r in rows if r.type == t and r.n is not None]
        assert within_rank(vals, got[label].Median, 0.49, 0.51)
        from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

        mean2 = Decimal(repr(sum(vals) / len(vals))).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert got[label].Mean == int(mean2.quantize(Decimal("1"), ROUND_HALF_EVEN))


@pytest.mark.parametrize("kind", ["movie", "tv"])
def test_trend_medians(spark, sf001, kind):
    clean = load_clean(spark, sf001)
    rows = _dated_filled(clean).where(F.col("duration_num").isNotNull()).collect()
    t = "Movie" if kind == "movie" else "TV Show"
    groups = defaultdict(list)
    for r in rows:
        if r.type != t or r.listed_in is None:
            continue
        for g in re.split(r"[ \t\n\x0b\f\r]*,[ \t\n\x0b\f\r]*", r.listed_in):
            groups[(r.year_added, g)].append(r.duration_num)
    run = Q.run_movie_duration_trends if kind == "movie" else Q.run_tv_duration_trends
    med = "median_minutes" if kind == "movie" else "median_seasons"
    got = run(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        assert within_rank(groups[(r.year_added, r.genre)], r[med], 0.4999, 0.5001)


def test_arrival_lag_quantiles(spark, sf001):
    ups = read_title_updates(spark, sf001).dropDuplicates(["change_id"]).where("changed_at IS NOT NULL").collect()
    days = defaultdict(list)
    for r in ups:
        lag = (r.received_at - r.changed_at).total_seconds()
        days[r.changed_at.date()].append(lag)
    got = feed.run_arrival_lag_quantiles(spark, sf001).collect()
    assert {r.day for r in got} == set(days)
    for r in got:
        vals = days[r.day]
        assert r.messages == len(vals) and r.max_lag == pytest.approx(max(vals), abs=1e-6)
        for p, q in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert within_rank([round(v, 6) for v in vals], round(q, 6), p - 0.01, p + 0.01)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    clean = load_clean(spark, tables)
    exact = {c: clean.where(F.col(c).isNotNull()).select(c).distinct().count() for c in CATALOG_COLUMNS}
    got = {r.column: r.approx_distinct for r in Q.run_approx_distinct_profile(spark, tables).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[c] - exact[c]) <= 0.05 * exact[c] for c in exact)
    countries = Q.run_title_countries(spark, tables).where("show_id IS NOT NULL").groupBy("country").agg(
        F.count_distinct("show_id").alias("n")
    )
    exact_c = {r.country: r.n for r in countries.collect()}
    got_c = {r.country: r.approx_titles for r in Q.run_approx_distinct_titles_per_country(spark, tables).collect()}
    assert set(exact_c) <= set(got_c)
    assert all(abs(got_c[k] - v) <= 0.05 * v for k, v in exact_c.items())
