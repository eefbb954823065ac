"""Runnable catalog queries: each reads the tables it needs from a folder
of Parquet tables and returns the report as a lazy DataFrame.

These are the entry points a scheduler or notebook calls; the report
logic itself lives in the topic modules and works on DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import countries, duplicates, durations, genres, people, profiling, ratings
from marquee.plans.populations import clean_catalog
from marquee.sources.tables import read_rating_guide, read_titles


def load_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned catalog (population ALL)."""
    return clean_catalog(read_titles(spark, tables_dir))


def run_clean_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_clean(spark, tables_dir)


def run_parse_added_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.parse_added_dates(load_clean(spark, tables_dir))


def run_dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.dataset_overview(load_clean(spark, tables_dir))


def run_column_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.column_summary(load_clean(spark, tables_dir))


def run_release_year_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.release_year_stats(load_clean(spark, tables_dir))


def run_movie_minutes_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.movie_minutes_stats(load_clean(spark, tables_dir))


def run_tv_seasons_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.tv_seasons_stats(load_clean(spark, tables_dir))


def run_feature_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.feature_medians(load_clean(spark, tables_dir))


def run_top_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.top_ratings(load_clean(spark, tables_dir))


def run_top_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.top_genres(load_clean(spark, tables_dir))


def run_data_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.data_quality_summary(load_clean(spark, tables_dir))


def run_approx_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_distinct_profile(load_clean(spark, tables_dir))


def run_duration_mode_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return durations.duration_mode_by_type(load_clean(spark, tables_dir))


def run_impute_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return durations.impute_duration(load_clean(spark, tables_dir))


def run_duration_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return durations.duration_numbers(load_clean(spark, tables_dir))


def run_duration_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return durations.duration_summary(load_clean(spark, tables_dir))


def run_imputation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return durations.imputation_audit(load_clean(spark, tables_dir))


def run_season_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return durations.season_distribution(load_clean(spark, tables_dir))


def run_yearly_duration_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return durations.yearly_duration_trend(load_clean(spark, tables_dir))


def run_movie_duration_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return durations.movie_duration_outliers(load_clean(spark, tables_dir))


def run_release_to_catalog_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return durations.release_to_catalog_lag(load_clean(spark, tables_dir))


def run_title_genre_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.title_genre_weights(load_clean(spark, tables_dir))


def run_yearly_genre_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.yearly_genre_prevalence(load_clean(spark, tables_dir))


def run_movie_duration_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.movie_duration_trends(load_clean(spark, tables_dir))


def run_tv_duration_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.tv_duration_trends(load_clean(spark, tables_dir))


def run_genre_diversity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.genre_diversity(load_clean(spark, tables_dir))


def run_genre_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.genre_share_trend(load_clean(spark, tables_dir))


def run_genre_pair_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.genre_pair_cooccurrence(load_clean(spark, tables_dir))


def run_country_genre_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.country_genre_matrix(load_clean(spark, tables_dir))


def run_title_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return countries.title_countries(load_clean(spark, tables_dir))


def run_country_contribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return countries.country_contribution(load_clean(spark, tables_dir))


def run_country_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return countries.country_by_type(load_clean(spark, tables_dir))


def run_yearly_country_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return countries.yearly_country_trend(load_clean(spark, tables_dir))


def run_top_countries_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return countries.top_countries_per_year(load_clean(spark, tables_dir))


def run_approx_distinct_titles_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return countries.approx_distinct_titles_per_country(load_clean(spark, tables_dir))


def run_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.type_counts(load_clean(spark, tables_dir))


def run_rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.rating_distribution(load_clean(spark, tables_dir))


def run_audience_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.audience_share(load_clean(spark, tables_dir), read_rating_guide(spark, tables_dir))


def run_yearly_audience_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.yearly_audience_share(load_clean(spark, tables_dir), read_rating_guide(spark, tables_dir))


def run_unmatched_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.unmatched_ratings(load_clean(spark, tables_dir), read_rating_guide(spark, tables_dir))


def run_yearly_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.yearly_type_mix(load_clean(spark, tables_dir))


def run_trailing_year_additions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.trailing_year_additions(load_clean(spark, tables_dir))


def run_monthly_additions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.monthly_additions(load_clean(spark, tables_dir))


def run_unparsed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.unparsed_dates(load_clean(spark, tables_dir))


def run_director_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.director_activity(load_clean(spark, tables_dir))


def run_cast_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.cast_appearances(load_clean(spark, tables_dir))


def run_collaboration_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.collaboration_components(load_clean(spark, tables_dir))


def run_collaboration_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.collaboration_pagerank(load_clean(spark, tables_dir))


def run_title_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicates.title_duplicate_groups(load_clean(spark, tables_dir))


def run_near_duplicate_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicates.near_duplicate_descriptions(load_clean(spark, tables_dir))


def run_rating_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.rating_normalization(load_clean(spark, tables_dir), read_rating_guide(spark, tables_dir))


def run_country_title_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return countries.country_title_counts(load_clean(spark, tables_dir))
