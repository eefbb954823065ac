"""Small tables that dashboards and summaries read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.relational import metrics_to_rows
from marquee.plans.catalog_queries import load_clean
from marquee.plans.countries import country_contribution, country_tokens
from marquee.plans.durations import season_distribution, yearly_duration_trend
from marquee.plans.genres import genre_diversity
from marquee.plans.populations import MOVIE, TV_SHOW, dated_titles, valid_titles
from marquee.plans.ratings import audience_share, type_counts, with_audience
from marquee.plans.sql_common import COUNTRY_SPLIT, DATED_TITLES_SQL
from marquee.sources.tables import read_rating_guide


def dashboard_rollup(clean: DataFrame, guide: DataFrame) -> DataFrame:
    """Distinct titles by year added, type, country and audience, with totals
    at every level; NULL marks a column that is left open.

    A title of two countries counts once where the country is open.  Repeated
    combinations are dropped before the sixteen levels multiply the rows.
    """
    rows = with_audience(dated_titles(clean), guide).select(
        F.col("year_added").cast("int"), "type", F.explode(country_tokens()).alias("country"), "audience", "show_id"
    )
    levels = rows.distinct().cube("year_added", "type", "country", "audience")
    return levels.agg(F.count_distinct("show_id").cast("long").alias("titles"))


DASHBOARD_ROLLUP_SQL = (
    f"WITH r AS (SELECT year_added, type, unnest({COUNTRY_SPLIT}) AS country, coalesce(g.audience, 'unmatched') AS audience, show_id "
    f"FROM ({DATED_TITLES_SQL}) d LEFT JOIN rating_guide g ON d.rating = g.rating) "
    "SELECT year_added, type, country, audience, CAST(count(DISTINCT show_id) AS BIGINT) AS titles FROM r "
    "GROUP BY CUBE (year_added, type, country, audience)"
)


def business_questions_summary(clean: DataFrame, guide: DataFrame) -> DataFrame:
    """Catalog balance (1), genre diversity (2), country contribution (3),
    maturity ratings (4) and duration trends (5) as rows of ``question``,
    ``metric`` and ``value``.  ``first`` and ``last`` are the earliest and the
    latest year with a figure.  Without rows to count, counts and percentages
    are 0 and other values NULL."""

    def only(value: str, where: Column) -> Column:
        return F.coalesce(F.max(F.when(where, F.col(value))), F.lit(0)).cast("double")

    def ends(value: str, name: str, where: Column | None = None) -> list[tuple[str, Column]]:
        year = F.col("year_added") if where is None else F.when(where, F.col("year_added"))
        return [(f"{name}_first", F.min_by(value, year)), (f"{name}_last", F.max_by(value, year))]

    mature = F.coalesce(F.col("rating").isin("TV-MA", "TV-14"), F.lit(False)).cast("double")
    countries = ["United States", "India", "United Kingdom"]
    parts = [
        (1, type_counts(clean), [("movies", only("titles", F.col("type") == MOVIE)), ("tv_shows", only("titles", F.col("type") == TV_SHOW))]),
        (1, season_distribution(clean), [("one_season_pct", only("pct", F.col("seasons") == 1))]),
        (2, genre_diversity(clean), ends("hhi", "genre_hhi")),
        (
            3,
            country_contribution(clean),
            [(f"{c.lower().replace(' ', '_')}_titles", only("total_titles", F.col("country") == c)) for c in countries],
        ),
        (4, valid_titles(clean), [("ma_and_14_pct", F.coalesce(F.avg(mature) * 100, F.lit(0.0)))]),
        (4, audience_share(clean, guide), [("kids_family_pct", only("pct", F.col("audience") == "kids_family"))]),
        (
            5,
            yearly_duration_trend(clean),
            ends("mean_duration", "movie_minutes", F.col("type") == MOVIE) + ends("mean_duration", "tv_seasons", F.col("type") == TV_SHOW),
        ),
    ]

    def rows(question: int, report: DataFrame, metrics: list[tuple[str, Column]]) -> DataFrame:
        one = report.agg(*[value.alias(name) for name, value in metrics])
        labelled = metrics_to_rows(one, [(name, [F.col(name)]) for name, _ in metrics], ["metric", "value"])
        return labelled.select(F.lit(question).alias("question"), "metric", "value")

    return reduce(DataFrame.unionByName, [rows(*part) for part in parts])


def run_dashboard_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard_rollup(load_clean(spark, tables_dir), read_rating_guide(spark, tables_dir))


def run_business_questions_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business_questions_summary(load_clean(spark, tables_dir), read_rating_guide(spark, tables_dir))
