"""The catalog's balance of movies and TV shows, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.numbers import utc_day
from marquee.plans.feed import UPSERT, valid_changes
from marquee.plans.populations import MOVIE, TV_SHOW, clean_catalog
from marquee.sources.tables import read_title_updates, read_titles


def daily_catalog_balance(titles: DataFrame, updates: DataFrame) -> DataFrame:
    """Titles, movies and TV shows in the catalog at the end of each UTC day of
    the change feed, and the titles ``added`` and ``removed`` since the day before.

    A title's changes are reduced to the last of each day before they are put
    in order, so even a title with very many has at most one row a day.  The
    running totals are over days only.
    """
    movie, show = F.coalesce(F.col("type") == MOVIE, F.lit(False)), F.coalesce(F.col("type") == TV_SHOW, F.lit(False))
    before = (
        clean_catalog(titles)
        .where(F.col("show_id").isNotNull())
        .groupBy("show_id")
        .agg(F.bool_or(movie).alias("movie"), F.bool_or(show).alias("show"))
    )
    # Redelivered messages cannot alter a maximum.
    last = (
        valid_changes(updates, dedupe=False)
        .groupBy("show_id", utc_day(F.col("changed_at")).alias("day"))
        .agg(F.max(F.struct("changed_at", "change_id", "op_norm", "type")).alias("last"))
        .select("show_id", "day", "last.op_norm", "last.type")
    )
    held = F.col("op_norm") == UPSERT
    states = last.select("show_id", "day", (held & movie).alias("movie"), (held & show).alias("show")).unionByName(
        before.withColumn("day", F.lit(None).cast("date"))  # comes before every day
    )
    order = Window.partitionBy("show_id").orderBy(F.col("day").asc_nulls_first())
    was = lambda c: F.coalesce(F.lag(c).over(order), F.lit(False))
    steps = states.withColumns({"was_movie": was("movie"), "was_show": was("show")})
    now_in, was_in = F.col("movie") | F.col("show"), F.col("was_movie") | F.col("was_show")
    daily = steps.groupBy("day").agg(
        F.sum(F.col("movie").cast("int") - F.col("was_movie").cast("int")).alias("movies"),
        F.sum(F.col("show").cast("int") - F.col("was_show").cast("int")).alias("tv_shows"),
        F.count_if(now_in & ~was_in).alias("added"),
        F.count_if(was_in & ~now_in).alias("removed"),
    )
    span = last.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    calendar = span.unionByName(span.sparkSession.range(1).select(F.lit(None).cast("date").alias("day")))
    days = calendar.alias("c").join(daily.alias("d"), F.col("c.day").eqNullSafe(F.col("d.day")), "left").drop(F.col("d.day"))
    so_far = Window.orderBy(F.col("day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return days.select(
        "day",
        total(F.col("added") - F.col("removed")).alias("titles"),
        total("movies").alias("movies"),
        total("tv_shows").alias("tv_shows"),
        count("added"),
        count("removed"),
    ).where(F.col("day").isNotNull())


def run_daily_catalog_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_catalog_balance(read_titles(spark, tables_dir), read_title_updates(spark, tables_dir))
