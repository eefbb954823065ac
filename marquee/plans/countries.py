"""Producing-country reports.

A NULL country becomes ``Unknown``; lists split at each comma with white
space after the comma removed, empty and repeated tokens kept.  One
country (``United States``) can hold a third of all rows; every grouping
here is a count or a sketch that Spark combines map-side, so that key is
reduced inside each partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import split_after_comma
from marquee.operators.relational import count_by, top_n_per_group
from marquee.plans.populations import dated_titles, valid_titles
from marquee.plans.sql_common import COUNTRY_SPLIT, DATED_TITLES_SQL, VALID_TITLES_SQL


def country_tokens() -> Column:
    return split_after_comma(F.coalesce(F.col("country"), F.lit("Unknown")))


def title_countries(clean: DataFrame) -> DataFrame:
    """One row per VALID row and producing-country token."""
    return valid_titles(clean).select("show_id", "type", F.explode(country_tokens()).alias("country"))


TITLE_COUNTRIES_SQL = f"SELECT show_id, type, unnest({COUNTRY_SPLIT}) AS country FROM ({VALID_TITLES_SQL})"


def country_contribution(clean: DataFrame) -> DataFrame:
    """Exploded VALID rows per country token (rows, not distinct ids)."""
    return count_by(title_countries(clean), "country", "total_titles").withColumn(
        "total_titles", F.col("total_titles").cast("long")
    )


COUNTRY_CONTRIBUTION_SQL = (
    f"SELECT country, CAST(count(*) AS BIGINT) AS total_titles FROM ({TITLE_COUNTRIES_SQL}) GROUP BY country"
)


def country_by_type(clean: DataFrame) -> DataFrame:
    """Exploded VALID rows per (country token, type)."""
    return count_by(title_countries(clean), ["country", "type"], "total_titles").withColumn(
        "total_titles", F.col("total_titles").cast("long")
    )


COUNTRY_BY_TYPE_SQL = (
    f"SELECT country, type, CAST(count(*) AS BIGINT) AS total_titles FROM ({TITLE_COUNTRIES_SQL}) GROUP BY country, type"
)


def yearly_country_trend(clean: DataFrame) -> DataFrame:
    """Exploded DATED rows per (year added, country token)."""
    d = dated_titles(clean).select("year_added", F.explode(country_tokens()).alias("country"))
    return count_by(d, ["year_added", "country"], "titles").select(
        F.col("year_added").cast("int"), "country", F.col("titles").cast("long")
    )


YEARLY_COUNTRY_TREND_SQL = (
    f"SELECT year_added, country, CAST(count(*) AS BIGINT) AS titles FROM (SELECT year_added, unnest({COUNTRY_SPLIT}) AS country "
    f"FROM ({DATED_TITLES_SQL})) GROUP BY ALL"
)


def top_countries_per_year(clean: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` countries with the most titles added in each year (ties by
    country)."""
    ranked = top_n_per_group(
        yearly_country_trend(clean), "year_added", [F.col("titles").desc(), F.col("country").asc()], n
    )
    return ranked.select("year_added", F.col("rank").cast("int"), "country", "titles")


TOP_COUNTRIES_PER_YEAR_SQL = (
    f"SELECT year_added, CAST(rank AS INTEGER) AS rank, country, titles FROM (SELECT *, row_number() OVER "
    f"(PARTITION BY year_added ORDER BY titles DESC, country) AS rank FROM ({YEARLY_COUNTRY_TREND_SQL})) WHERE rank <= 5"
)


def approx_distinct_titles_per_country(clean: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct show_ids per country token (HyperLogLog sketch;
    sketches merge map-side, so a hot country costs one sketch per task)."""
    return (
        title_countries(clean)
        .groupBy("country")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("show_id", lg_k)).cast("long").alias("approx_titles"))
    )


def country_title_counts(clean: DataFrame) -> DataFrame:
    """Per producing country: distinct VALID titles and rows, each title
    counted once per country.  Tokens are stripped of ASCII white space,
    empty tokens dropped and repeats within a row collapsed; a NULL country
    is ``Unknown``.  Counts are two-level (country, show_id) then country,
    so a dominant country is reduced map-side."""
    from marquee.functions.text import name_tokens

    v = valid_titles(clean).where(F.col("show_id").isNotNull())
    tokens = name_tokens(F.coalesce(F.col("country"), F.lit("Unknown")))
    per_title = v.select(F.explode(tokens).alias("country"), "show_id").groupBy("country", "show_id").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return per_title.groupBy("country").agg(
        F.count(F.lit(1)).cast("long").alias("titles"), F.sum("_rows").cast("long").alias("rows")
    )


COUNTRY_TITLE_COUNTS_SQL = (
    f"WITH v AS (SELECT show_id, list_distinct(list_filter(list_transform(string_split(coalesce(country, 'Unknown'), ','), "
    "lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), lambda x: x <> '')) AS cs "
    f"FROM ({VALID_TITLES_SQL}) WHERE show_id IS NOT NULL), e AS (SELECT unnest(cs) AS country, show_id FROM v) "
    "SELECT country, CAST(count(DISTINCT show_id) AS BIGINT) AS titles, CAST(count(*) AS BIGINT) AS rows FROM e GROUP BY country"
)
