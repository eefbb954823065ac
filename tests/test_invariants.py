"""Laws the reports obey regardless of the data."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_bag
from marquee.plans import countries, durations, genres, ratings
from marquee.plans.catalog_queries import load_clean
from marquee.plans.populations import clean_catalog, valid_titles
from marquee.sources.tables import read_titles


@pytest.fixture(scope="module")
def clean(spark, odd):
    return load_clean(spark, odd).cache()


def test_cleaning_is_idempotent(spark, odd, clean):
    assert_same_bag(clean_catalog(clean).collect(), clean.collect())
    assert clean.count() == read_titles(spark, odd).count()


def test_genre_weights_sum_to_one_per_row(clean):
    weights = genres.title_genre_weights(clean)
    rows_with_genres = valid_titles(clean).where("listed_in IS NOT NULL").count()
    assert weights.agg(F.sum("weight")).first()[0] == pytest.approx(rows_with_genres, rel=1e-12)


def test_imputation_keeps_rows_and_values(clean):
    valid = valid_titles(clean)
    filled = durations.impute_duration(clean)
    assert filled.count() == valid.count()
    before = Counter(tuple(r) for r in valid.where("duration IS NOT NULL").collect())
    after = Counter(tuple(r) for r in filled.collect())
    assert not (before - after)
    assert_same_bag(durations.impute_duration(filled).collect(), filled.collect())


def test_country_reports_agree(clean):
    total = {r.country: r.total_titles for r in countries.country_contribution(clean).collect()}
    by_type = Counter()
    for r in countries.country_by_type(clean).collect():
        by_type[r.country] += r.total_titles
    assert dict(by_type) == total
    long_form = Counter(r.country for r in countries.title_countries(clean).collect())
    assert dict(long_form) == total


def test_monthly_split_adds_up(clean):
    assert all(r.movies + r.tv_shows == r.titles for r in ratings.monthly_additions(clean).collect())


def test_audience_bands_cover_every_row(spark, odd, clean):
    from marquee.sources.tables import read_rating_guide

    rows = ratings.audience_share(clean, read_rating_guide(spark, odd)).collect()
    assert sum(r.titles for r in rows) == valid_titles(clean).count()
    assert sum(r.pct for r in rows) == pytest.approx(100.0, abs=0.1)
    assert "unmatched" in {r.audience for r in rows}


def test_exact_results_survive_repartitioning(clean):
    for build in (countries.country_contribution, genres.yearly_genre_prevalence, durations.yearly_duration_trend):
        assert_same_bag(build(clean.repartition(7)).collect(), build(clean.coalesce(1)).collect())


def test_genre_diversity_bounds(clean):
    rows = genres.genre_diversity(clean).collect()
    assert rows and all(0 < r.hhi <= 1 + 1e-12 and r.genres >= 1 for r in rows)
