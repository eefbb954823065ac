"""Duration reports: the type mode used to fill missing durations, the
filled catalog, duration numbers and their summaries and trends.

The mode tables are keyed by title type, which the populations restrict to
two values, so they are broadcast: the catalog itself is never shuffled on
a two-valued key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import first_int, number_with_unit
from marquee.operators.profile import duplicate_counts, iqr_fences, quantiles
from marquee.operators.relational import count_by, group_mode, impute_group_mode, metrics_to_rows, with_pct
from marquee.plans.populations import MOVIE, TV_SHOW, dated_titles, valid_titles
from marquee.plans.sql_common import (
    CLEAN_TITLES_SQL,
    DATED_TITLES_SQL,
    FIRST_INT,
    VALID_TITLES_SQL,
    half_up_sql,
)
from marquee.sources.tables import CATALOG_COLUMNS

# Rank error used for the approximate medians of the duration summary.
MEDIAN_ACCURACY = 10_000


def duration_mode_by_type(clean: DataFrame) -> DataFrame:
    """Commonest cleaned duration text per type over VALID (ties to the
    smallest text); a type with only NULL durations gets NULL and 0."""
    return group_mode(valid_titles(clean), "type", "duration", mode_col="mode_duration", count_col="mode_count")


DURATION_MODE_BY_TYPE_SQL = (
    f"WITH v AS ({VALID_TITLES_SQL}), "
    "c AS (SELECT type, duration, count(*) AS n FROM v WHERE duration IS NOT NULL GROUP BY ALL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY type ORDER BY n DESC, duration) AS rk FROM c) "
    "SELECT t.type, r.duration AS mode_duration, CAST(coalesce(r.n, 0) AS BIGINT) AS mode_count "
    "FROM (SELECT DISTINCT type FROM v) t LEFT JOIN r ON t.type = r.type AND r.rk = 1"
)


def impute_duration(clean: DataFrame) -> DataFrame:
    """VALID rows with NULL durations replaced by their type's VALID mode.

    Row count and every non-NULL value are unchanged; rerunning on the
    output changes nothing.
    """
    valid = valid_titles(clean)
    return impute_group_mode(valid, "type", "duration", bounded_keys=True).select(*CATALOG_COLUMNS)


IMPUTE_DURATION_SQL = (
    f"WITH v AS ({VALID_TITLES_SQL}), m AS ({DURATION_MODE_BY_TYPE_SQL}) "
    "SELECT v.show_id, v.type, v.title, v.director, v.\"cast\", v.country, v.date_added, v.release_year, "
    "v.rating, coalesce(v.duration, m.mode_duration) AS duration, v.listed_in, v.description "
    "FROM v LEFT JOIN m ON v.type = m.type"
)


def duration_numbers(clean: DataFrame) -> DataFrame:
    """VALID rows with the duration number when the text names minutes or
    seasons (``min`` / ``Season``, case-sensitive), else NULL."""
    return valid_titles(clean).select(
        "show_id", "type", "duration", number_with_unit(F.col("duration")).alias("duration_num")
    )


_UNIT_NUM = "CASE WHEN duration LIKE '%min%' OR duration LIKE '%Season%' THEN " + FIRST_INT.format(x="duration") + " END"

DURATION_NUMBERS_SQL = f"SELECT show_id, type, duration, {_UNIT_NUM} AS duration_num FROM ({VALID_TITLES_SQL})"


def _filled_unit_numbers(clean: DataFrame) -> DataFrame:
    filled = impute_group_mode(valid_titles(clean), "type", "duration", bounded_keys=True)
    return filled.withColumn("n", number_with_unit(F.col("duration")))


def duration_summary(clean: DataFrame) -> DataFrame:
    """Mean and median duration of movies (minutes) and TV shows (seasons)
    after mode filling.  Always two rows; 0 when a type has no numbers.

    The mean is rounded half up to 2 places and then half-to-even to a whole
    number; the median is a sketch value at 1/10,000 rank error.  The two
    labelled rows come from one conditional aggregation, so a missing type
    still yields its row.
    """
    n = F.col("n")
    agg = _filled_unit_numbers(clean).agg(
        F.avg(F.when(F.col("type") == MOVIE, n)).alias("mv_mean"),
        F.percentile_approx(F.when(F.col("type") == MOVIE, n), 0.5, MEDIAN_ACCURACY).alias("mv_med"),
        F.avg(F.when(F.col("type") == TV_SHOW, n)).alias("tv_mean"),
        F.percentile_approx(F.when(F.col("type") == TV_SHOW, n), 0.5, MEDIAN_ACCURACY).alias("tv_med"),
    )

    def whole_mean(c):
        return F.coalesce(F.bround(F.round(F.col(c), 2), 0), F.lit(0.0)).cast("long")

    def whole_median(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return metrics_to_rows(
        agg,
        [
            ("Movies", [whole_mean("mv_mean"), whole_median("mv_med"), F.lit("minutes")]),
            ("TV Shows", [whole_mean("tv_mean"), whole_median("tv_med"), F.lit("seasons")]),
        ],
        ["Type", "Mean", "Median", "Unit"],
    )


def imputation_audit(clean: DataFrame) -> DataFrame:
    """Per VALID type: the mode used, missing durations before and after
    the fill and values filled, plus total and surplus duplicate rows of
    ALL repeated on every row."""
    valid = valid_titles(clean)
    modes = group_mode(valid, "type", "duration", mode_col="mode_duration")
    missing = valid.groupBy("type").agg(F.count_if(F.col("duration").isNull()).alias("missing_before"))
    shape = duplicate_counts(clean, "show_id")
    total_rows = shape.select("total_rows").scalar()
    duplicate_rows = shape.select("duplicate_rows").scalar()
    missing_after = F.when(F.col("mode_duration").isNull(), F.col("missing_before")).otherwise(F.lit(0))
    return (
        modes.join(missing, "type")
        .select(
            "type",
            "mode_duration",
            F.col("missing_before").cast("long"),
            missing_after.cast("long").alias("missing_after"),
            (F.col("missing_before") - missing_after).cast("long").alias("filled"),
            total_rows.cast("long").alias("total_rows"),
            duplicate_rows.cast("long").alias("duplicate_rows"),
        )
    )


IMPUTATION_AUDIT_SQL = (
    f"WITH a AS ({CLEAN_TITLES_SQL}), v AS ({VALID_TITLES_SQL}), m AS ({DURATION_MODE_BY_TYPE_SQL}), "
    "mb AS (SELECT type, count(*) FILTER (WHERE duration IS NULL) AS mb FROM v GROUP BY type) "
    "SELECT m.type, m.mode_duration, CAST(mb.mb AS BIGINT) AS missing_before, "
    "CAST(CASE WHEN m.mode_duration IS NULL THEN mb.mb ELSE 0 END AS BIGINT) AS missing_after, "
    "CAST(mb.mb - CASE WHEN m.mode_duration IS NULL THEN mb.mb ELSE 0 END AS BIGINT) AS filled, "
    "CAST((SELECT count(*) FROM a) AS BIGINT) AS total_rows, "
    "CAST((SELECT count(*) FROM a) - (SELECT count(*) FROM (SELECT DISTINCT * FROM a)) AS BIGINT) AS duplicate_rows "
    "FROM m JOIN mb ON m.type = mb.type"
)


def season_distribution(clean: DataFrame) -> DataFrame:
    """TV shows per season count after mode filling, with percentages."""
    tv = _filled_unit_numbers(clean).where((F.col("type") == TV_SHOW) & F.col("n").isNotNull())
    counts = count_by(tv, F.col("n").alias("seasons"), "titles")
    total = counts.agg(F.sum("titles")).scalar()
    return with_pct(counts, "titles", total).select("seasons", F.col("titles").cast("long"), "pct")


SEASON_DISTRIBUTION_SQL = (
    f"WITH f AS ({IMPUTE_DURATION_SQL}), s AS (SELECT {_UNIT_NUM} AS seasons FROM f WHERE type = 'TV Show'), "
    "c AS (SELECT seasons, count(*) AS titles FROM s WHERE seasons IS NOT NULL GROUP BY seasons) "
    f"SELECT seasons, CAST(titles AS BIGINT) AS titles, {half_up_sql('100.0 * titles / (SELECT sum(titles) FROM c)', 2)} AS pct FROM c"
)


def _dated_filled(clean: DataFrame) -> DataFrame:
    """DATED rows with durations filled by the DATED type mode, plus the
    first digit run of the filled text (any unit)."""
    dated = dated_titles(clean)
    filled = impute_group_mode(dated, "type", "duration", out="duration_filled", bounded_keys=True)
    return filled.withColumn("duration_num", first_int(F.col("duration_filled")))


def yearly_duration_trend(clean: DataFrame) -> DataFrame:
    """Per year added and type: rows, mean duration number (1 place) and
    the exact lower median, on whole titles before genres are exploded.

    The exact median aggregates a value->count map per group, so its memory
    grows with the distinct duration numbers of a group, not its rows.
    """
    rows = _dated_filled(clean).where(F.col("duration_num").isNotNull())
    return rows.groupBy("year_added", "type").agg(
        F.count(F.lit(1)).cast("long").alias("titles"),
        F.round(F.avg("duration_num"), 1).alias("mean_duration"),
        quantiles("duration_num", [0.5], exact=True)[0].cast("int").alias("median_duration"),
    )


_DATED_FILLED_SQL = (
    f"WITH d AS ({DATED_TITLES_SQL}), "
    "dc AS (SELECT type, duration, count(*) AS n FROM d WHERE duration IS NOT NULL GROUP BY ALL), "
    "dm AS (SELECT type, duration AS mode_duration FROM (SELECT *, row_number() OVER (PARTITION BY type ORDER BY n DESC, duration) AS rk FROM dc) WHERE rk = 1), "
    "df AS (SELECT d.*, coalesce(d.duration, dm.mode_duration) AS duration_filled FROM d LEFT JOIN dm ON d.type = dm.type), "
    f"dn AS (SELECT *, {FIRST_INT.format(x='duration_filled')} AS duration_num FROM df)"
)

YEARLY_DURATION_TREND_SQL = (
    f"{_DATED_FILLED_SQL} SELECT year_added, type, CAST(count(*) AS BIGINT) AS titles, "
    f"{half_up_sql('avg(duration_num)', 1)} AS mean_duration, "
    "CAST(quantile_disc(duration_num, 0.5) AS INTEGER) AS median_duration "
    "FROM dn WHERE duration_num IS NOT NULL GROUP BY year_added, type"
)


def movie_duration_outliers(clean: DataFrame) -> DataFrame:
    """Movies whose running time lies strictly outside the Tukey fences of
    all movie running times (ALL rows of type ``Movie``, any unit).

    The quartiles are exact (smallest value with at least p*n rows at or
    below it); Spark keeps a value->count map, bounded by distinct values.
    The fences are a one-row scalar subquery, so the movie rows are scanned
    in place without a join.
    """
    movies = clean.where(F.col("type") == MOVIE).withColumn("duration_num", first_int(F.col("duration"))).where(
        F.col("duration_num").isNotNull()
    )
    q = movies.agg(quantiles("duration_num", [0.25, 0.75], exact=True).alias("q")).select(
        *iqr_fences(F.col("q")[0].cast("double"), F.col("q")[1].cast("double"))
    )
    lo = q.select("lower_bound").scalar()
    hi = q.select("upper_bound").scalar()
    return movies.select(
        "show_id", "title", "duration_num", lo.cast("double").alias("lower_bound"), hi.cast("double").alias("upper_bound")
    ).where((F.col("duration_num") < F.col("lower_bound")) | (F.col("duration_num") > F.col("upper_bound")))


MOVIE_DURATION_OUTLIERS_SQL = (
    f"WITH m AS (SELECT show_id, title, {FIRST_INT.format(x='duration')} AS duration_num FROM ({CLEAN_TITLES_SQL}) WHERE type = 'Movie'), "
    "mm AS (SELECT * FROM m WHERE duration_num IS NOT NULL), "
    "c AS (SELECT duration_num AS v, count(*) AS n FROM mm GROUP BY 1), "
    "cc AS (SELECT v, sum(n) OVER (ORDER BY v) AS cum, sum(n) OVER () AS tot FROM c), "
    "q AS (SELECT (SELECT min(v) FROM cc WHERE cum >= 0.25 * tot) AS q1, (SELECT min(v) FROM cc WHERE cum >= 0.75 * tot) AS q3), "
    "b AS (SELECT CAST(q1 - 1.5 * (q3 - q1) AS DOUBLE) AS lo, CAST(q3 + 1.5 * (q3 - q1) AS DOUBLE) AS hi FROM q) "
    "SELECT mm.show_id, mm.title, mm.duration_num, b.lo AS lower_bound, b.hi AS upper_bound FROM mm, b "
    "WHERE mm.duration_num < b.lo OR mm.duration_num > b.hi"
)


def release_to_catalog_lag(clean: DataFrame) -> DataFrame:
    """Years from release to catalog per type over DATED rows with a release
    year (absurd years kept)."""
    d = dated_titles(clean).where(F.col("release_year").isNotNull())
    lag = F.col("year_added") - F.col("release_year")
    return d.groupBy("type").agg(
        F.count(F.lit(1)).cast("long").alias("titles"),
        F.avg(lag).cast("double").alias("mean_lag"),
        F.min(lag).cast("int").alias("min_lag"),
        F.max(lag).cast("int").alias("max_lag"),
        F.count_if(lag < 0).cast("long").alias("negative_lag"),
    )


RELEASE_TO_CATALOG_LAG_SQL = (
    f"SELECT type, CAST(count(*) AS BIGINT) AS titles, avg(year_added - release_year) AS mean_lag, "
    "CAST(min(year_added - release_year) AS INTEGER) AS min_lag, CAST(max(year_added - release_year) AS INTEGER) AS max_lag, "
    f"CAST(count(*) FILTER (WHERE year_added - release_year < 0) AS BIGINT) AS negative_lag FROM ({DATED_TITLES_SQL}) "
    "WHERE release_year IS NOT NULL GROUP BY type"
)
