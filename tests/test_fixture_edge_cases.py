"""Golden values on a 13-row catalog written as CSV, read with the catalog
reader: quoted commas, doubled quotes, an embedded line break, padded
and invalid types, junk dates and durations, an exact repeat and a
reused show_id."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marquee.plans import countries, durations, genres, profiling, ratings
from marquee.plans.populations import clean_catalog, dated_titles, valid_titles
from marquee.sources.csv_io import csv_scan
from marquee.sources.tables import CATALOG_SCHEMA

# Made-up catalog rows for the test, dirty on purpose.
EDGE_CSV = '''show_id,type,title,director,cast,country,date_added,release_year,rating,duration,listed_in,description
s1,Movie,Alder,Dir A,"P1, P2",United States,"September 25, 2021",2020,TV-MA,90 min,"Dramas, Comedies",plain
s2,Movie,Birch,,P3,"United States, India"," Aug 4, 2021",2019,TV-14,90 min,Dramas,"says ""hi"", twice"
s3,Movie,Cedar,Dir A,,India,5-Mar-21,2018,TV-14,120 min,"Dramas ,Comedies,Thrillers","line one
line two"
s4,Movie,Dogwood,Dir B,P1,,7-Jan-2020,2015,R,120 min,Documentaries,ties the mode
s5,Movie,Elm,Dir B,P2,"France,",3/9/2020,2017,PG,,Dramas,imputed and an empty token
s6,Movie,Fir,Dir C,P4,United States,,1960,G,300 min,Comedies,no date
s7,Movie,Ginkgo,"   ",P4,India,someday,n/a,,unknown,Dramas,junk values
s8,TV Show,Hazel,,P5,United Kingdom,"June 1, 2021",2021,TV-MA,1 Season,"Dramas, Kids",exact duplicate
s8,TV Show,Hazel,,P5,United Kingdom,"June 1, 2021",2021,TV-MA,1 Season,"Dramas, Kids",exact duplicate
s9,TV Show,Ivy,,P6,United States,"July 2, 2021",2020,TV-Y,4 Seasons,,no genre
s10," TV Show ",Juniper,,P5,United States,"May 3, 2020",2019,TV-MA,,Kids,padded type
s1,Movie,Alder II,Dir A,P1,United States,"September 25, 2021",2020,TV-MA,100 min,Dramas,key duplicate
s11,Short,Larch,Dir C,P7,Spain,"May 3, 2020",2016,NR,12 min,Comedies,invalid type
'''


@pytest.fixture(scope="module")
def edge(spark):
    folder = tempfile.mkdtemp(prefix="edge-catalog-")
    with open(os.path.join(folder, "catalog.csv"), "w", encoding="utf-8") as fh:
        fh.write(EDGE_CSV)
    return clean_catalog(csv_scan(spark, folder, CATALOG_SCHEMA)).cache()


def test_populations(edge):
    assert edge.count() == 13
    assert valid_titles(edge).count() == 12
    assert dated_titles(edge).count() == 10


def test_csv_reader_is_permissive(edge):
    row = edge.where("show_id = 's7'").first()
    assert row.release_year is None and row.director is None
    assert edge.where("show_id = 's2'").first().description == 'says "hi", twice'
    assert edge.where("show_id = 's3'").first().description == "line one\nline two"


def test_movie_minutes_stats(edge):
    r = profiling.movie_minutes_stats(edge).first()
    assert r["count"] == 6
    assert r.mean == pytest.approx(136.6667, abs=1e-4)
    assert r.sd == pytest.approx(81.1583, abs=1e-4)
    assert (r["min"], r.q1, r.median, r.q3, r["max"]) == (90.0, 90.0, 100.0, 120.0, 300.0)
    assert (r.iqr, r.lower_bound, r.upper_bound) == (30.0, 45.0, 165.0)


def test_top_ratings_with_null_last(edge):
    rows = [tuple(r) for r in profiling.top_ratings(edge).collect()]
    assert rows[:2] == [("TV-MA", 5), ("TV-14", 2)]
    assert sorted(rows[2:], key=lambda r: (r[0] is None, r[0] or "")) == [
        ("G", 1), ("NR", 1), ("PG", 1), ("R", 1), ("TV-Y", 1), (None, 1)
    ]


def test_modes_and_tie_break(edge):
    modes = {r.type: (r.mode_duration, r.mode_count) for r in durations.duration_mode_by_type(edge).collect()}
    assert modes == {"Movie": ("120 min", 2), "TV Show": ("1 Season", 2)}
    audit = {r.type: r for r in durations.imputation_audit(edge).collect()}
    assert audit["Movie"].filled + audit["TV Show"].filled == 2
    assert audit["Movie"].total_rows == 13 and audit["Movie"].duplicate_rows == 1


def test_duration_summary(edge):
    rows = {r.Type: (r.Mean, r.Median, r.Unit) for r in durations.duration_summary(edge).collect()}
    assert rows == {"Movies": (134, 120, "minutes"), "TV Shows": (2, 1, "seasons")}


def test_data_quality_summary(edge):
    rows = [(r.column, r.null_count) for r in profiling.data_quality_summary(edge).collect()]
    assert [n for _, n in rows[:12]] == [0, 0, 0, 6, 1, 1, 1, 1, 1, 2, 1, 0]
    assert rows[12:] == [("TOTAL_ROWS", 12), ("EXACT_DUPLICATE_ROWS", 1), ("DUPLICATE_SHOW_ID", 2)]


def test_country_contribution(edge):
    rows = {r.country: r.total_titles for r in countries.country_contribution(edge).collect()}
    assert rows == {"United States": 6, "India": 3, "United Kingdom": 2, "": 1, "France": 1, "Unknown": 1}


def test_type_counts(edge):
    assert {r.type: r.titles for r in ratings.type_counts(edge).collect()} == {"Movie": 8, "TV Show": 4}


def test_yearly_genre_prevalence(edge):
    rows = [tuple(r) for r in genres.yearly_genre_prevalence(edge).orderBy("year_added", "rank").collect()]
    assert rows == [
        (2020, 1, "Documentaries", 1.0, 0.3333),
        (2020, 2, "Dramas", 1.0, 0.3333),
        (2020, 3, "Kids", 1.0, 0.3333),
        (2021, 1, "Dramas", 3.833, 0.7666),
        (2021, 2, "Kids", 1.0, 0.2),
        (2021, 3, "Comedies", 0.833, 0.1666),
        (2021, 4, "Thrillers", 0.333, 0.0666),
    ]


def test_duration_trends(edge):
    movies = {(r.year_added, r.genre): (r.titles, r.mean_minutes, r.median_minutes) for r in genres.movie_duration_trends(edge).collect()}
    assert movies == {
        (2020, "Documentaries"): (1, 120.0, 120),
        (2020, "Dramas"): (1, 120.0, 120),
        (2021, "Dramas"): (3, 100.0, 90),
        (2021, "Comedies"): (2, 105.0, 90),
        (2021, "Thrillers"): (1, 120.0, 120),
    }
    tv = {(r.year_added, r.genre): (r.titles, r.mean_seasons, r.median_seasons) for r in genres.tv_duration_trends(edge).collect()}
    assert tv == {(2020, "Kids"): (1, 1.0, 1), (2021, "Dramas"): (1, 1.0, 1), (2021, "Kids"): (1, 1.0, 1)}


def test_column_summary_counts_null_as_a_value(edge):
    rows = {r.column: r for r in profiling.column_summary(edge).collect()}
    assert len(rows) == 13
    assert rows["director"].null_count == 6 and rows["director"].distinct_count == 4
    assert rows["duration_num"].dtype == "int" and rows["type"].top_value == "Movie"
    assert rows["show_id"].top_value == "s1" and rows["show_id"].top_count == 2


def test_empty_catalog(spark):
    empty = spark.createDataFrame([], CATALOG_SCHEMA)
    summary = profiling.column_summary(empty).collect()
    assert len(summary) == 13 and all(r.null_count == 0 and r.top_value is None and r.top_count == 0 for r in summary)
    stats = profiling.release_year_stats(empty).first()
    assert stats["count"] == 0 and stats.mean is None and stats.q1 is None
    assert {r.Type: (r.Mean, r.Median) for r in durations.duration_summary(empty).collect()} == {
        "Movies": (0, 0), "TV Shows": (0, 0)
    }
    assert profiling.dataset_overview(empty).first().rows == 0
    medians = {r.feature: r.median for r in profiling.feature_medians(empty).collect()}
    assert list(medians.values()) == [None, None, None]
