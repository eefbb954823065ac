"""Type, rating, audience and calendar reports (the SQL-style aggregates
the catalog team runs over the curated table).

Percentages use a scalar subquery for the denominator: Spark evaluates it
once and inlines the value, so the grouped rows stay distributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.numbers import pct_of
from marquee.operators.relational import broadcast_if_small, count_by, with_pct
from marquee.plans.populations import MOVIE, TV_SHOW, dated_titles, valid_titles, with_added_dates
from marquee.plans.sql_common import CLEAN_TITLES_SQL, DATED_TITLES_SQL, VALID_TITLES_SQL, half_up_sql, parse_date_sql

UNMATCHED = "unmatched"


def _share(df: DataFrame, key, name: str = "titles") -> DataFrame:
    counts = count_by(df, key, name)
    total = counts.agg(F.sum(name)).scalar()
    return with_pct(counts, name, total).withColumn(name, F.col(name).cast("long"))


def type_counts(clean: DataFrame) -> DataFrame:
    """Rows and percentage per type over VALID."""
    return _share(valid_titles(clean), "type")


TYPE_COUNTS_SQL = (
    f"WITH v AS ({VALID_TITLES_SQL}) SELECT type, CAST(count(*) AS BIGINT) AS titles, "
    f"{half_up_sql('100.0 * count(*) / (SELECT count(*) FROM v)', 2)} AS pct FROM v GROUP BY type"
)


def rating_distribution(clean: DataFrame) -> DataFrame:
    """Rows and percentage per cleaned rating over VALID (NULL is a group)."""
    return _share(valid_titles(clean), "rating")


RATING_DISTRIBUTION_SQL = (
    f"WITH v AS ({VALID_TITLES_SQL}) SELECT rating, CAST(count(*) AS BIGINT) AS titles, "
    f"{half_up_sql('100.0 * count(*) / (SELECT count(*) FROM v)', 2)} AS pct FROM v GROUP BY rating"
)


def with_audience(rows: DataFrame, guide: DataFrame) -> DataFrame:
    """Add the ``audience`` band that the rating guide gives each rating."""
    bands = broadcast_if_small(guide.select("rating", F.col("audience").alias("_aud")))
    return rows.join(bands, "rating", "left").withColumn("audience", F.coalesce(F.col("_aud"), F.lit(UNMATCHED)))


def audience_share(clean: DataFrame, guide: DataFrame) -> DataFrame:
    """Rows and percentage per audience band of the rating guide over VALID;
    ratings the guide does not list go to ``unmatched``.  Every band is
    present, with 0 titles when no row falls in it."""
    counts = count_by(with_audience(valid_titles(clean), guide), "audience", "titles")
    all_bands = guide.select("audience").union(guide.sparkSession.range(1).select(F.lit(UNMATCHED))).distinct()
    full = all_bands.join(counts, "audience", "left").select(
        "audience", F.coalesce(F.col("titles"), F.lit(0)).cast("long").alias("titles")
    )
    total = counts.agg(F.sum("titles")).scalar()
    return with_pct(full, "titles", total)


AUDIENCE_SHARE_SQL = (
    f"WITH v AS ({VALID_TITLES_SQL}), a AS (SELECT coalesce(g.audience, 'unmatched') AS audience FROM v LEFT JOIN rating_guide g ON v.rating = g.rating), "
    "b AS (SELECT DISTINCT audience FROM rating_guide UNION SELECT 'unmatched'), c AS (SELECT audience, count(*) AS n FROM a GROUP BY ALL) "
    "SELECT b.audience, CAST(coalesce(c.n, 0) AS BIGINT) AS titles, "
    f"CASE WHEN (SELECT count(*) FROM v) = 0 THEN 0.0 ELSE {half_up_sql('100.0 * coalesce(c.n, 0) / (SELECT count(*) FROM v)', 2)} END AS pct "
    "FROM b LEFT JOIN c ON b.audience = c.audience"
)


def yearly_audience_share(clean: DataFrame, guide: DataFrame) -> DataFrame:
    """Per year added and audience band: DATED rows and their percentage of
    the year's rows."""
    d = with_audience(dated_titles(clean), guide)
    counts = count_by(d, ["year_added", "audience"], "titles")
    per_year = counts.groupBy("year_added").agg(F.sum("titles").alias("_year_total"))
    # One row per calendar year: bounded by the date domain.
    return counts.join(F.broadcast(per_year), "year_added").select(
        F.col("year_added").cast("int"),
        "audience",
        F.col("titles").cast("long"),
        pct_of(F.col("titles"), F.col("_year_total")).alias("pct"),
    )


YEARLY_AUDIENCE_SHARE_SQL = (
    f"WITH d AS ({DATED_TITLES_SQL}), a AS (SELECT year_added, coalesce(g.audience, 'unmatched') AS audience FROM d LEFT JOIN rating_guide g ON d.rating = g.rating), "
    "c AS (SELECT year_added, audience, count(*) AS n FROM a GROUP BY ALL) "
    f"SELECT year_added, audience, CAST(n AS BIGINT) AS titles, {half_up_sql('100.0 * n / sum(n) OVER (PARTITION BY year_added)', 2)} AS pct FROM c"
)


def unmatched_ratings(clean: DataFrame, guide: DataFrame) -> DataFrame:
    """VALID ratings (NULL included) that the guide does not list, with row
    counts and whether the text looks like a duration shifted into it."""
    counts = count_by(valid_titles(clean), "rating", "titles")
    known = broadcast_if_small(guide.select("rating"))
    unknown = counts.join(known, "rating", "left_anti")
    looks = F.coalesce(F.col("rating").contains("min") | F.col("rating").contains("Season"), F.lit(False))
    return unknown.select("rating", F.col("titles").cast("long"), looks.alias("looks_like_duration"))


UNMATCHED_RATINGS_SQL = (
    f"SELECT rating, CAST(count(*) AS BIGINT) AS titles, coalesce(rating LIKE '%min%' OR rating LIKE '%Season%', false) AS looks_like_duration "
    f"FROM ({VALID_TITLES_SQL}) v WHERE NOT EXISTS (SELECT 1 FROM rating_guide g WHERE g.rating = v.rating) GROUP BY rating"
)


def yearly_type_mix(clean: DataFrame) -> DataFrame:
    """Movies and TV shows added per year with the movie percentage."""
    d = dated_titles(clean)
    agg = d.groupBy("year_added").agg(
        F.count_if(F.col("type") == MOVIE).cast("long").alias("movies"),
        F.count_if(F.col("type") == TV_SHOW).cast("long").alias("tv_shows"),
    )
    return agg.select(
        F.col("year_added").cast("int"),
        "movies",
        "tv_shows",
        pct_of(F.col("movies"), F.col("movies") + F.col("tv_shows")).alias("movie_pct"),
    )


YEARLY_TYPE_MIX_SQL = (
    "SELECT year_added, CAST(count(*) FILTER (WHERE type = 'Movie') AS BIGINT) AS movies, "
    "CAST(count(*) FILTER (WHERE type = 'TV Show') AS BIGINT) AS tv_shows, "
    f"{half_up_sql('100.0 * count(*) FILTER (WHERE type = ' + chr(39) + 'Movie' + chr(39) + ') / count(*)', 2)} AS movie_pct "
    f"FROM ({DATED_TITLES_SQL}) GROUP BY year_added"
)


def monthly_additions(clean: DataFrame) -> DataFrame:
    """DATED rows per calendar month, split into movies and TV shows."""
    d = dated_titles(clean)
    return d.groupBy("year_added", "month_added").agg(
        F.count(F.lit(1)).cast("long").alias("titles"),
        F.count_if(F.col("type") == MOVIE).cast("long").alias("movies"),
        F.count_if(F.col("type") == TV_SHOW).cast("long").alias("tv_shows"),
    ).select(F.col("year_added").cast("int"), F.col("month_added").cast("int"), "titles", "movies", "tv_shows")


MONTHLY_ADDITIONS_SQL = (
    "SELECT year_added, month_added, CAST(count(*) AS BIGINT) AS titles, "
    "CAST(count(*) FILTER (WHERE type = 'Movie') AS BIGINT) AS movies, "
    "CAST(count(*) FILTER (WHERE type = 'TV Show') AS BIGINT) AS tv_shows "
    f"FROM ({DATED_TITLES_SQL}) GROUP BY ALL"
)


def trailing_year_additions(clean: DataFrame) -> DataFrame:
    """DATED rows of each calendar month, from the first to the last one, and of
    the twelve months that end with it, by type.

    The calendar is one row a month, so one task may hold it all."""
    month = F.make_date("year_added", "month_added", F.lit(1))
    counts = monthly_additions(clean).select(month.alias("month"), "titles", "movies", "tv_shows")
    span = counts.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    year = Window.orderBy("month").rowsBetween(-11, Window.currentRow)
    trailing = {"titles": "trailing_titles", "movies": "trailing_movies", "tv_shows": "trailing_tv_shows"}
    return calendar.join(counts, "month", "left").select(
        F.year("month").alias("year_added"),
        F.month("month").alias("month_added"),
        F.coalesce("titles", F.lit(0)).alias("titles"),
        *[F.coalesce(F.sum(c).over(year), F.lit(0)).alias(out) for c, out in trailing.items()],
    )


TRAILING_YEAR_ADDITIONS_SQL = (
    f"WITH m AS ({MONTHLY_ADDITIONS_SQL}), c AS (SELECT make_date(year_added, month_added, 1) AS d, * FROM m), "
    "k AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 MONTH)) AS d FROM c) "
    "SELECT CAST(year(k.d) AS INTEGER) AS year_added, CAST(month(k.d) AS INTEGER) AS month_added, "
    "CAST(coalesce(sum(titles) FILTER (WHERE c.d = k.d), 0) AS BIGINT) AS titles, CAST(sum(titles) AS BIGINT) AS trailing_titles, "
    "CAST(sum(movies) AS BIGINT) AS trailing_movies, CAST(sum(tv_shows) AS BIGINT) AS trailing_tv_shows "
    "FROM k JOIN c ON c.d <= k.d AND c.d > k.d - INTERVAL 12 MONTH GROUP BY k.d"
)


def parse_added_dates(clean: DataFrame) -> DataFrame:
    """Every ALL row's show_id and date text with the parsed date, year and
    month (NULL when no accepted layout reads the whole text)."""
    return with_added_dates(clean).select(
        "show_id", "date_added", "added_date", F.col("year_added").cast("int"), F.col("month_added").cast("int")
    )


PARSE_ADDED_DATES_SQL = (
    f"SELECT show_id, date_added, d AS added_date, CAST(year(d) AS INTEGER) AS year_added, CAST(month(d) AS INTEGER) AS month_added "
    f"FROM (SELECT show_id, date_added, {parse_date_sql('date_added')} AS d FROM ({CLEAN_TITLES_SQL}))"
)


def unparsed_dates(clean: DataFrame) -> DataFrame:
    """Distinct non-NULL VALID date texts that no accepted layout reads, with
    their row counts, for fixing at the source."""
    v = with_added_dates(valid_titles(clean)).where(F.col("date_added").isNotNull() & F.col("added_date").isNull())
    return count_by(v, "date_added", "rows").withColumn("rows", F.col("rows").cast("long"))


UNPARSED_DATES_SQL = (
    f"SELECT date_added, CAST(count(*) AS BIGINT) AS rows FROM ({VALID_TITLES_SQL}) "
    f"WHERE date_added IS NOT NULL AND {parse_date_sql('date_added')} IS NULL GROUP BY date_added"
)


def rating_key(c) -> Column:
    """Normalised rating text: ASCII white space stripped, runs of spaces or
    underscores made one hyphen, upper case (``tv-ma`` -> ``TV-MA``,
    ``TV-Y7 FV`` -> ``TV-Y7-FV``)."""
    from marquee.functions.text import strip_ascii_ws

    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(strip_ascii_ws(col), "[ _]+", "-"))


def rating_normalization(clean: DataFrame, guide: DataFrame) -> DataFrame:
    """VALID rows per cleaned rating with the rating-guide code its
    normalised text matches (NULL when none) and that code's audience
    (``unmatched`` when none)."""
    counts = count_by(valid_titles(clean), "rating", "titles")
    codes = broadcast_if_small(guide.select(F.upper(F.col("rating")).alias("_key"), F.col("rating").alias("guide_rating"), "audience"))
    keyed = counts.withColumn("_key", rating_key("rating"))
    return keyed.join(codes, "_key", "left").select(
        "rating",
        "guide_rating",
        F.coalesce(F.col("audience"), F.lit(UNMATCHED)).alias("audience"),
        F.col("titles").cast("long"),
    )


RATING_NORMALIZATION_SQL = (
    f"WITH c AS (SELECT rating, count(*) AS n FROM ({VALID_TITLES_SQL}) GROUP BY rating), "
    "k AS (SELECT rating, n, upper(regexp_replace(trim(rating, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[ _]+', '-', 'g')) AS key FROM c) "
    "SELECT k.rating, g.rating AS guide_rating, coalesce(g.audience, 'unmatched') AS audience, CAST(k.n AS BIGINT) AS titles "
    "FROM k LEFT JOIN rating_guide g ON upper(g.rating) = k.key"
)
