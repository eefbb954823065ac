"""Shared names for spellings and labels that differ: producing countries and
genre families."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.text import simple_lower, split_around_comma, strip_ascii_ws
from marquee.operators.multivalue import explode_weighted
from marquee.operators.relational import broadcast_if_small
from marquee.plans.catalog_queries import load_clean
from marquee.plans.countries import title_countries
from marquee.plans.populations import MOVIE, TV_SHOW, clean_catalog, dated_titles
from marquee.plans.sql_common import DATED_TITLES_SQL, GENRE_SPLIT
from marquee.sources.tables import read_titles, table_path

UNMATCHED = "unmatched"


def country_normalization(old: DataFrame, new: DataFrame, names: DataFrame) -> DataFrame:
    """The canonical name of every producing-country spelling in two cleaned
    snapshots, with how often each holds it.

    Spellings match if only case or outer white space differs.  The name list
    (``name``, ``country``) decides; a spelling that it lacks takes the
    commonest matching one, and a blank one is ``Unknown``.
    """
    token = strip_ascii_ws("raw_country")
    count = lambda df, *n: title_countries(df).groupBy(F.col("country").alias("raw_country")).agg(
        *[(F.count(F.lit(1)) if c else F.lit(0).cast("long")).alias(k) for k, c in zip(("titles", "titles_next"), n)]
    )
    spellings = (
        count(old, True, False)
        .unionByName(count(new, False, True))
        .groupBy("raw_country")
        .agg(F.sum("titles").alias("titles"), F.sum("titles_next").alias("titles_next"))
        .withColumn("key", simple_lower(token))
    )
    listed = names.groupBy(simple_lower(strip_ascii_ws("name")).alias("key")).agg(F.min_by("country", "name").alias("listed"))
    commonest = (
        spellings.groupBy("key", token.alias("spelling"))
        .agg(F.sum(-F.col("titles") - F.col("titles_next")).alias("n"))
        .groupBy("key")
        .agg(F.min(F.struct("n", "spelling"))["spelling"].alias("commonest"))
    )
    country = F.when(F.col("key") == "", "Unknown").otherwise(F.coalesce("listed", "commonest"))
    return spellings.join(commonest, "key").join(listed, "key", "left").select(
        "raw_country", country.alias("country"), "titles", "titles_next"
    )


def genre_taxonomy_rollup(clean: DataFrame, families: DataFrame) -> DataFrame:
    """Per year added and genre family: distinct titles, movies and TV shows,
    and the family's share of the year's genre weight.

    ``families`` maps ``genre`` to ``family``; other genres are ``unmatched``.
    A title with two genres of one family counts once.
    """
    genres = explode_weighted(
        dated_titles(clean).where(F.col("listed_in").isNotNull()),
        split_around_comma("listed_in"),
        "genre",
        keep=["year_added", "type", "show_id"],
    )
    per_title = (
        genres.join(broadcast_if_small(families.select("genre", "family")), "genre", "left")
        .groupBy("year_added", F.coalesce("family", F.lit(UNMATCHED)).alias("family"), "show_id")
        .agg(
            F.sum("weight").alias("weight"),
            F.bool_or(F.col("type") == MOVIE).alias("movie"),
            F.bool_or(F.col("type") == TV_SHOW).alias("tv_show"),
        )
    )
    known = F.col("show_id").isNotNull()
    rollup = per_title.groupBy("year_added", "family").agg(
        F.count_if(known).alias("titles"),
        F.count_if(known & F.col("movie")).alias("movies"),
        F.count_if(known & F.col("tv_show")).alias("tv_shows"),
        F.sum("weight").alias("weight"),
    )
    share = F.col("weight") / F.sum("weight").over(Window.partitionBy("year_added"))
    return rollup.select(F.col("year_added").cast("int"), "family", "titles", "movies", "tv_shows", share.alias("share"))


GENRE_TAXONOMY_ROLLUP_SQL = (
    f"WITH g AS (SELECT year_added, type, show_id, unnest({GENRE_SPLIT}) AS genre, 1.0 / len({GENRE_SPLIT}) AS weight "
    f"FROM ({DATED_TITLES_SQL}) WHERE listed_in IS NOT NULL) "
    "SELECT year_added, coalesce(family, 'unmatched') AS family, CAST(count(DISTINCT show_id) AS BIGINT) AS titles, "
    "CAST(count(DISTINCT show_id) FILTER (type = 'Movie') AS BIGINT) AS movies, "
    "CAST(count(DISTINCT show_id) FILTER (type = 'TV Show') AS BIGINT) AS tv_shows, "
    "CAST(sum(weight) AS DOUBLE) / sum(sum(weight)) OVER (PARTITION BY year_added) AS share "
    "FROM g LEFT JOIN genre_families f ON g.genre = f.genre GROUP BY year_added, coalesce(family, 'unmatched')"
)


def run_country_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    new = clean_catalog(read_titles(spark, tables_dir, "titles_next"))
    return country_normalization(load_clean(spark, tables_dir), new, spark.read.parquet(table_path(tables_dir, "country_names")))


def run_genre_taxonomy_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_taxonomy_rollup(load_clean(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "genre_families")))
