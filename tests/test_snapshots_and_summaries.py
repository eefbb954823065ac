"""Snapshot audits, country names and the summary of business questions."""

import datetime as dt
from collections import defaultdict

import pytest

from conftest import make_titles
from marquee.plans import catalog_queries, countries, dashboards, ratings, snapshots, taxonomy
from marquee.plans.feed import valid_changes
from marquee.sources.tables import CATALOG_COLUMNS, UPDATES_SCHEMA, read_title_updates


def title(show_id, name="A", country="India", kind="Movie"):
    return (show_id, kind, name, None, None, country, None, 2020, None, None, None, None)


def audit_row_by_row(diff, new, messages):
    """The audit by loops over collected rows."""
    rows, changes = defaultdict(set), defaultdict(list)
    for r in new:
        rows[r["show_id"]].add(tuple(r[c] for c in CATALOG_COLUMNS))
    for m in messages:
        changes[m["show_id"]].append(m)
    out = {}
    for d in diff:
        key, fits = d["show_id"], []
        ordered = sorted(changes[key], key=lambda m: (m["changed_at"], m["change_id"]))
        for m in ordered:
            image = {tuple(m[c] for c in CATALOG_COLUMNS)}
            if rows[key] == image if m["op_norm"] == "upsert" else not rows[key]:
                fits.append(m["change_id"])
        if not ordered:
            source = "no_message"
        elif not fits:
            source = "unexplained"
        else:
            source = "latest" if fits[-1] == ordered[-1]["change_id"] else "older"
        out[key] = (d["change"], source, fits[-1] if fits else None)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_audit_matches_loops(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    old, new = snapshots._snapshots(spark, tables)
    messages = valid_changes(read_title_updates(spark, tables)).collect()
    expected = audit_row_by_row(snapshots.catalog_snapshot_diff(old, new).collect(), new.collect(), messages)
    got = snapshots.run_snapshot_feed_audit(spark, tables).collect()
    assert len(got) == len(expected)
    assert {r.show_id: (r.change, r.source, r.change_id) for r in got} == expected


def test_feed_audit_sources(spark):
    old = make_titles(spark, [title("gone"), title("edited"), title("silent")])
    new = make_titles(spark, [title("edited", "B"), title("silent", "B"), title("new"), title("new", "C")])
    at = lambda hour: dt.datetime(2024, 1, 1, hour)
    updates = spark.createDataFrame(
        [
            (1, "delete", at(1), at(1), *title("gone")),
            (2, "upsert", at(1), at(1), *title("edited", "B")),
            (3, "upsert", at(2), at(2), *title("edited", "Z")),
            (4, "upsert", at(1), at(1), *title("new", "C")),
        ],
        UPDATES_SCHEMA,
    )
    got = {r.show_id: (r.change, r.source, r.change_id) for r in snapshots.snapshot_feed_audit(old, new, updates).collect()}
    assert got == {
        "gone": ("removed", "latest", 1),
        "edited": ("changed", "older", 2),
        "silent": ("changed", "no_message", None),
        "new": ("added", "unexplained", None),
    }


def test_country_names(spark):
    old = make_titles(spark, [title("1", country="usa,  INDIA"), title("2", country="India,"), title("3", country=None)])
    new = make_titles(spark, [title("1", country="India, U.S."), title("2", country="Peru"), title("3", country="peru ,peru")])
    names = spark.createDataFrame([("USA", "United States"), ("u.s.", "United States")], "name string, country string")
    got = {r.raw_country: (r.country, r.titles, r.titles_next) for r in taxonomy.country_normalization(old, new, names).collect()}
    assert got == {
        "usa": ("United States", 1, 0),
        "INDIA": ("India", 1, 0),
        "India": ("India", 1, 1),
        "": ("Unknown", 1, 0),
        "Unknown": ("Unknown", 1, 0),
        "U.S.": ("United States", 0, 1),
        "Peru": ("peru", 0, 1),
        "peru ": ("peru", 0, 1),
        "peru": ("peru", 0, 1),
    }


def test_no_country_token_is_lost(spark, odd):
    got = taxonomy.run_country_normalization(spark, odd).collect()
    tokens = countries.title_countries(catalog_queries.load_clean(spark, odd)).count()
    assert sum(r.titles for r in got) == tokens
    assert all(r.country for r in got)


def test_business_questions(spark, sf001):
    got = {r.metric: r.value for r in dashboards.run_business_questions_summary(spark, sf001).collect()}
    clean = catalog_queries.load_clean(spark, sf001)
    types = {r.type: r.titles for r in ratings.type_counts(clean).collect()}
    assert (got["movies"], got["tv_shows"]) == (types["Movie"], types["TV Show"])
    trend = sorted((r.year_added, r.mean_duration) for r in catalog_queries.run_yearly_duration_trend(spark, sf001).collect() if r.type == "Movie")
    assert (got["movie_minutes_first"], got["movie_minutes_last"]) == (trend[0][1], trend[-1][1])
    assert len(got) == 14 and None not in got.values()


def test_business_questions_of_an_empty_catalog(spark):
    guide = spark.createDataFrame([("TV-Y", "kids_family", 0)], "rating string, audience string, min_age int")
    got = {r.metric: r.value for r in dashboards.business_questions_summary(make_titles(spark, []), guide).collect()}
    zero = {m for m in got if m.endswith("_titles") or m.endswith("_pct") or m in ("movies", "tv_shows")}
    assert len(got) == 14 and all(got[m] == 0 if m in zero else got[m] is None for m in got)
