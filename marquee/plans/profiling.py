"""Profiling reports of the raw catalog: shape, per-column profile, numeric
summaries, medians, top ratings and top genres, and the data-quality
summary of the valid rows.

All reports of this module are single aggregations (one job each, no
driver-side loops); the per-column profile scans its input once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import split_around_comma
from marquee.operators.profile import (
    approx_distinct_profile as _approx_profile,
    column_profile,
    duplicate_counts,
    null_profile,
    numeric_summary,
)
from marquee.operators.relational import count_by, metrics_to_rows, top_k
from marquee.plans.populations import MOVIE, TV_SHOW, all_with_duration_num, valid_titles
from marquee.plans.sql_common import CLEAN_TITLES_SQL, VALID_TITLES_SQL, FIRST_INT, GENRE_SPLIT, half_up_sql
from marquee.sources.tables import CATALOG_COLUMNS

# Rank error of the quartiles in the numeric summaries (1 / accuracy).
QUANTILE_ACCURACY = 10_000


def dataset_overview(clean: DataFrame, source: str = "titles") -> DataFrame:
    """One row: source name, row count and column count (13: the catalog's
    twelve plus the derived ``duration_num``)."""
    table = all_with_duration_num(clean)
    ncols = len(table.columns)
    return table.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(source).alias("source"), F.col("rows").cast("long"), F.lit(ncols).cast("int").alias("cols")
    )


DATASET_OVERVIEW_SQL = (
    f"SELECT 'titles' AS source, CAST(count(*) AS BIGINT) AS rows, CAST(13 AS INTEGER) AS cols FROM ({CLEAN_TITLES_SQL})"
)


def column_summary(clean: DataFrame) -> DataFrame:
    """Profile of the 13 columns of ALL plus ``duration_num``."""
    return column_profile(all_with_duration_num(clean))


def _column_summary_sql() -> str:
    cols = CATALOG_COLUMNS + ["duration_num"]
    parts = []
    for i, c in enumerate(cols):
        q = f'"{c}"'
        dtype = "int" if c in ("release_year", "duration_num") else "string"
        parts.append(
            f"SELECT {i} AS pos, '{c}' AS \"column\", '{dtype}' AS dtype, CAST({q} AS VARCHAR) AS v FROM base"
        )
    stacked = " UNION ALL ".join(parts)
    return (
        f"WITH base AS (SELECT *, {FIRST_INT.format(x='duration')} AS duration_num FROM ({CLEAN_TITLES_SQL})), "
        f"s AS ({stacked}), "
        "f AS (SELECT pos, \"column\", dtype, v, count(*) AS n FROM s GROUP BY ALL), "
        "t AS (SELECT pos, \"column\", dtype, sum(n) AS rows, sum(CASE WHEN v IS NULL THEN n ELSE 0 END) AS nulls, "
        "count(*) AS d FROM f GROUP BY ALL), "
        "top AS (SELECT pos, v, n, row_number() OVER (PARTITION BY pos ORDER BY n DESC, v) AS r FROM f WHERE v IS NOT NULL) "
        "SELECT t.\"column\", t.dtype, CAST(t.nulls AS BIGINT) AS null_count, "
        f"{half_up_sql('100.0 * t.nulls / greatest(t.rows, 1)', 2)} AS null_pct, "
        "CAST(t.d AS BIGINT) AS distinct_count, top.v AS top_value, CAST(coalesce(top.n, 0) AS BIGINT) AS top_count "
        "FROM t LEFT JOIN top ON t.pos = top.pos AND top.r = 1 ORDER BY t.pos"
    )


COLUMN_SUMMARY_SQL = _column_summary_sql()


def release_year_stats(clean: DataFrame) -> DataFrame:
    """Summary of the non-NULL release years of every row."""
    return numeric_summary(clean, "release_year", "release_year", QUANTILE_ACCURACY)


def _typed_durations(clean: DataFrame, type_value: str) -> DataFrame:
    table = all_with_duration_num(clean)
    return table.where((F.col("type") == type_value) & F.col("duration_num").isNotNull())


def movie_minutes_stats(clean: DataFrame) -> DataFrame:
    """Summary of movie running times (digits of the duration, any unit)."""
    return numeric_summary(_typed_durations(clean, MOVIE), "duration_num", "movie_duration_minutes", QUANTILE_ACCURACY)


def tv_seasons_stats(clean: DataFrame) -> DataFrame:
    """Summary of TV show season counts (digits of the duration, any unit)."""
    return numeric_summary(_typed_durations(clean, TV_SHOW), "duration_num", "tv_seasons", QUANTILE_ACCURACY)


def feature_medians(clean: DataFrame) -> DataFrame:
    """Approximate medians of release year, movie minutes and TV seasons.

    All three come from one aggregation with conditional sketches, so the
    input is read once.  NULL when a feature has no values.
    """
    table = all_with_duration_num(clean)
    n = F.col("duration_num")
    agg = table.agg(
        F.percentile_approx(F.col("release_year"), 0.5, QUANTILE_ACCURACY).alias("ry"),
        F.percentile_approx(F.when(F.col("type") == MOVIE, n), 0.5, QUANTILE_ACCURACY).alias("mv"),
        F.percentile_approx(F.when(F.col("type") == TV_SHOW, n), 0.5, QUANTILE_ACCURACY).alias("tv"),
    )
    return metrics_to_rows(
        agg,
        [
            ("Release year", [F.col("ry").cast("double")]),
            ("Movie duration (minutes)", [F.col("mv").cast("double")]),
            ("TV seasons (count)", [F.col("tv").cast("double")]),
        ],
        ["feature", "median"],
    )


def top_ratings(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` commonest cleaned ratings, NULL included as a value; ties by
    rating ascending with NULL last."""
    counts = count_by(clean, "rating")
    return top_k(counts, [F.col("count").desc(), F.col("rating").asc_nulls_last()], k).select(
        "rating", F.col("count").cast("long")
    )


TOP_RATINGS_SQL = (
    f"SELECT rating, CAST(count(*) AS BIGINT) AS count FROM ({CLEAN_TITLES_SQL}) "
    "GROUP BY rating ORDER BY count DESC, rating ASC NULLS LAST LIMIT 10"
)


def top_genres(clean: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` commonest genres, each listed genre counted in full."""
    genres = clean.where(F.col("listed_in").isNotNull()).select(
        F.explode(split_around_comma("listed_in")).alias("genre")
    )
    counts = count_by(genres, "genre")
    return top_k(counts, [F.col("count").desc(), F.col("genre").asc()], k).select(
        "genre", F.col("count").cast("long")
    )


TOP_GENRES_SQL = (
    f"SELECT genre, CAST(count(*) AS BIGINT) AS count FROM (SELECT unnest({GENRE_SPLIT}) AS genre "
    f"FROM ({CLEAN_TITLES_SQL}) WHERE listed_in IS NOT NULL) GROUP BY genre ORDER BY count DESC, genre LIMIT 20"
)


def data_quality_summary(clean: DataFrame) -> DataFrame:
    """NULL counts and percentages per catalog column over VALID, then
    ``TOTAL_ROWS``, ``EXACT_DUPLICATE_ROWS`` and ``DUPLICATE_SHOW_ID`` (with
    a NULL percentage).  Duplicates are counted, never removed.

    Rows are compared by digest, so only 32 bytes of each are shuffled.
    """
    valid = valid_titles(clean).select(*CATALOG_COLUMNS)
    dups = duplicate_counts(valid, "show_id")
    no_pct = F.lit(None).cast("double")
    totals = metrics_to_rows(
        dups,
        [
            ("TOTAL_ROWS", [F.col("total_rows"), no_pct]),
            ("EXACT_DUPLICATE_ROWS", [F.col("duplicate_rows"), no_pct]),
            ("DUPLICATE_SHOW_ID", [F.col("duplicate_keys"), no_pct]),
        ],
        ["column", "null_count", "null_pct"],
    )
    return null_profile(valid, CATALOG_COLUMNS).unionByName(totals)


def _data_quality_sql() -> str:
    parts = []
    for c in CATALOG_COLUMNS:
        parts.append(
            f"SELECT '{c}' AS \"column\", CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS null_count, "
            f"CASE WHEN count(*) = 0 THEN 0.0 ELSE {half_up_sql(f'100.0 * count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*)', 2)} END AS null_pct FROM v"
        )
    parts.append("SELECT 'TOTAL_ROWS', CAST(count(*) AS BIGINT), NULL FROM v")
    parts.append("SELECT 'EXACT_DUPLICATE_ROWS', CAST((SELECT count(*) FROM v) - (SELECT count(*) FROM (SELECT DISTINCT * FROM v)) AS BIGINT), NULL")
    parts.append("SELECT 'DUPLICATE_SHOW_ID', CAST((SELECT count(*) FROM v) - (SELECT count(*) FROM (SELECT DISTINCT show_id FROM v)) AS BIGINT), NULL")
    return f"WITH v AS ({VALID_TITLES_SQL}) " + " UNION ALL ".join(parts)


DATA_QUALITY_SUMMARY_SQL = _data_quality_sql()


def approx_distinct_profile(clean: DataFrame) -> DataFrame:
    """Approximate distinct non-NULL values per catalog column (HyperLogLog
    sketches); release_year counts as its decimal text, which has the same
    distinct values."""
    return _approx_profile(clean, CATALOG_COLUMNS)
