"""Genre reports: equal-share genre weights, yearly prevalence and its
trend, per-genre duration trends, diversity and co-occurrence.

A title listing k genres gives each of them weight 1/k.  Yearly
aggregates are small (years x genres), so the ranking windows run on
aggregated rows; the per-title work is explode + partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import split_after_comma, split_around_comma
from marquee.operators.multivalue import explode_list, explode_weighted, unordered_pairs
from marquee.operators.relational import count_by, entities_by, top_n_per_group
from marquee.plans.durations import _DATED_FILLED_SQL, _dated_filled
from marquee.plans.populations import MOVIE, TV_SHOW, dated_titles, valid_titles
from marquee.plans.sql_common import COUNTRY_SPLIT, DATED_TITLES_SQL, GENRE_SPLIT, VALID_TITLES_SQL, half_up_sql

# Accuracy of the per-group medians in the duration trends (rank error 1e-5).
TREND_MEDIAN_ACCURACY = 100_000


def title_genre_weights(clean: DataFrame) -> DataFrame:
    """Long form of VALID title genres: one row per listed genre with weight
    1/k; a row's weights sum to 1."""
    v = valid_titles(clean).where(F.col("listed_in").isNotNull())
    return explode_weighted(v, split_around_comma("listed_in"), "genre", keep=["show_id"])


TITLE_GENRE_WEIGHTS_SQL = (
    f"SELECT show_id, unnest({GENRE_SPLIT}) AS genre, 1.0 / len({GENRE_SPLIT}) AS weight "
    f"FROM ({VALID_TITLES_SQL}) WHERE listed_in IS NOT NULL"
)


def genre_shares(dated: DataFrame) -> DataFrame:
    """Per (year_added, genre): rounded weight sum and its share of the
    year's distinct show_ids (NULL counted once; titles without genres
    count).  Rounding precedes division, so shares need not sum to 1."""
    weights = explode_weighted(
        dated.where(F.col("listed_in").isNotNull()), split_around_comma("listed_in"), "genre", keep=["year_added"]
    )
    per_genre = weights.groupBy("year_added", "genre").agg(F.round(F.sum("weight"), 3).alias("approx_title_count"))
    per_year = entities_by(dated, "year_added", "show_id", "titles_in_year", null_is_value=True)
    # One row per calendar year: bounded by the date domain, safe to broadcast.
    return per_genre.join(F.broadcast(per_year), "year_added").withColumn(
        "share", F.round(F.col("approx_title_count") / F.col("titles_in_year"), 4)
    )


def yearly_genre_prevalence(clean: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` genres per year added by equal-share weight (ties by genre),
    with each genre's share of the year's distinct titles."""
    shares = genre_shares(dated_titles(clean))
    ranked = top_n_per_group(
        shares, "year_added", [F.col("approx_title_count").desc(), F.col("genre").asc()], n
    )
    return ranked.select(
        F.col("year_added").cast("int"), F.col("rank").cast("int"), "genre", "approx_title_count", "share"
    )


_GENRE_SHARES_SQL = (
    f"WITH d AS ({DATED_TITLES_SQL}), "
    f"w AS (SELECT year_added, unnest({GENRE_SPLIT}) AS genre, 1.0 / len({GENRE_SPLIT}) AS weight FROM d WHERE listed_in IS NOT NULL), "
    f"g AS (SELECT year_added, genre, {half_up_sql('sum(weight)', 3)} AS approx_title_count FROM w GROUP BY ALL), "
    "y AS (SELECT year_added, count(DISTINCT show_id) + max(CASE WHEN show_id IS NULL THEN 1 ELSE 0 END) AS titles_in_year FROM d GROUP BY ALL), "
    f"s AS (SELECT g.year_added, g.genre, g.approx_title_count, {half_up_sql('g.approx_title_count / y.titles_in_year', 4)} AS share "
    "FROM g JOIN y ON g.year_added = y.year_added)"
)

YEARLY_GENRE_PREVALENCE_SQL = (
    f"{_GENRE_SHARES_SQL} SELECT year_added, CAST(rank AS INTEGER) AS rank, genre, approx_title_count, share FROM ("
    "SELECT *, row_number() OVER (PARTITION BY year_added ORDER BY approx_title_count DESC, genre) AS rank FROM s) "
    "WHERE rank <= 10"
)


def _duration_trend(clean: DataFrame, type_value: str, mean_col: str, median_col: str) -> DataFrame:
    rows = _dated_filled(clean).where((F.col("type") == type_value) & F.col("duration_num").isNotNull())
    exploded = explode_list(
        rows.where(F.col("listed_in").isNotNull()),
        split_around_comma("listed_in"),
        "genre",
        keep=["year_added", "show_id", "duration_num"],
    )
    # Distinct titles are counted apart: in one aggregation with the median,
    # Spark would keep a quantile sketch for every single title.
    titles = entities_by(exploded, ["year_added", "genre"], "show_id", "titles")
    lengths = exploded.groupBy("year_added", "genre").agg(
        F.round(F.avg("duration_num"), 1).alias(mean_col),
        F.percentile_approx("duration_num", 0.5, TREND_MEDIAN_ACCURACY).cast("int").alias(median_col),
    )
    return lengths.join(titles, ["year_added", "genre"]).select(
        F.col("year_added").cast("int"), "genre", F.col("titles").cast("long"), mean_col, median_col
    )


def movie_duration_trends(clean: DataFrame) -> DataFrame:
    """Per year added and genre: distinct movies, mean minutes (1 place) and
    approximate median minutes, after DATED-mode imputation."""
    return _duration_trend(clean, MOVIE, "mean_minutes", "median_minutes")


def tv_duration_trends(clean: DataFrame) -> DataFrame:
    """Per year added and genre: distinct TV shows, mean seasons (1 place)
    and approximate median seasons, after DATED-mode imputation."""
    return _duration_trend(clean, TV_SHOW, "mean_seasons", "median_seasons")


def genre_diversity(clean: DataFrame) -> DataFrame:
    """Per year added: distinct genres and the Herfindahl index of genre
    weight (sum of squared weight fractions; 1 means a single genre)."""
    d = dated_titles(clean).where(F.col("listed_in").isNotNull())
    w = explode_weighted(d, split_around_comma("listed_in"), "genre", keep=["year_added"])
    per_genre = w.groupBy("year_added", "genre").agg(F.sum("weight").alias("wg"))
    return per_genre.groupBy("year_added").agg(
        F.count(F.lit(1)).cast("long").alias("genres"),
        (F.sum(F.col("wg") * F.col("wg")) / (F.sum("wg") * F.sum("wg"))).alias("hhi"),
    ).select(F.col("year_added").cast("int"), "genres", "hhi")


GENRE_DIVERSITY_SQL = (
    f"WITH d AS ({DATED_TITLES_SQL}), "
    f"w AS (SELECT year_added, unnest({GENRE_SPLIT}) AS genre, 1.0 / len({GENRE_SPLIT}) AS weight FROM d WHERE listed_in IS NOT NULL), "
    "g AS (SELECT year_added, genre, sum(weight) AS wg FROM w GROUP BY ALL) "
    "SELECT year_added, CAST(count(*) AS BIGINT) AS genres, sum(wg * wg) / (sum(wg) * sum(wg)) AS hhi FROM g GROUP BY year_added"
)


def genre_share_trend(clean: DataFrame) -> DataFrame:
    """Every genre's yearly share next to its share in the previous calendar
    year, with the change (NULL when the previous year lacks the genre)."""
    s = genre_shares(dated_titles(clean)).select("year_added", "genre", "share")
    prev = s.select((F.col("year_added") + 1).alias("year_added"), "genre", F.col("share").alias("prev_share"))
    return s.join(prev, ["year_added", "genre"], "left").select(
        F.col("year_added").cast("int"),
        "genre",
        "share",
        "prev_share",
        F.round(F.col("share") - F.col("prev_share"), 4).alias("change"),
    )


GENRE_SHARE_TREND_SQL = (
    f"{_GENRE_SHARES_SQL} SELECT a.year_added, a.genre, a.share, b.share AS prev_share, "
    f"{half_up_sql('a.share - b.share', 4)} AS change FROM s a LEFT JOIN s b ON b.year_added = a.year_added - 1 AND b.genre = a.genre"
)


def genre_pair_cooccurrence(clean: DataFrame) -> DataFrame:
    """How many VALID rows list each unordered pair of distinct non-empty
    genres together (``genre_a < genre_b``)."""
    v = valid_titles(clean).where(F.col("listed_in").isNotNull())
    tokens = F.filter(split_around_comma("listed_in"), lambda g: g != F.lit(""))
    pairs = v.select(F.explode(unordered_pairs(tokens, "genre_a", "genre_b")).alias("p")).select("p.*")
    return count_by(pairs, ["genre_a", "genre_b"], "titles").withColumn("titles", F.col("titles").cast("long"))


GENRE_PAIR_COOCCURRENCE_SQL = (
    f"WITH v AS (SELECT row_number() OVER () AS rid, {GENRE_SPLIT} AS g FROM ({VALID_TITLES_SQL}) WHERE listed_in IS NOT NULL), "
    "t AS (SELECT DISTINCT rid, unnest(g) AS genre FROM v), t2 AS (SELECT * FROM t WHERE genre <> '') "
    "SELECT a.genre AS genre_a, b.genre AS genre_b, CAST(count(*) AS BIGINT) AS titles FROM t2 a JOIN t2 b ON a.rid = b.rid AND a.genre < b.genre "
    "GROUP BY ALL"
)


def country_genre_matrix(clean: DataFrame) -> DataFrame:
    """Rows per (country token, genre token) over VALID, every combination
    of a row's tokens counted once per occurrence."""
    v = valid_titles(clean).where(F.col("listed_in").isNotNull())
    c = v.select(
        F.explode(split_after_comma(F.coalesce(F.col("country"), F.lit("Unknown")))).alias("country"),
        split_around_comma("listed_in").alias("genres"),
    )
    cg = c.select("country", F.explode("genres").alias("genre"))
    return count_by(cg, ["country", "genre"], "titles").withColumn("titles", F.col("titles").cast("long"))


COUNTRY_GENRE_MATRIX_SQL = (
    f"WITH v AS (SELECT {COUNTRY_SPLIT} AS cs, {GENRE_SPLIT} AS gs FROM ({VALID_TITLES_SQL}) WHERE listed_in IS NOT NULL), "
    "c AS (SELECT unnest(cs) AS country, gs FROM v), cg AS (SELECT country, unnest(gs) AS genre FROM c) "
    "SELECT country, genre, CAST(count(*) AS BIGINT) AS titles FROM cg GROUP BY ALL"
)


MOVIE_DURATION_TRENDS_SQL_BASE = (
    f"{_DATED_FILLED_SQL}, e AS (SELECT year_added, show_id, duration_num, unnest({GENRE_SPLIT}) AS genre FROM dn "
    "WHERE type = '{t}' AND duration_num IS NOT NULL AND listed_in IS NOT NULL) "
    "SELECT year_added, genre, CAST(count(DISTINCT show_id) AS BIGINT) AS titles, "
    f"{half_up_sql('avg(duration_num)', 1)} AS {{m}}, CAST(quantile_disc(duration_num, 0.5) AS INTEGER) AS {{md}} FROM e GROUP BY ALL"
)

MOVIE_DURATION_TRENDS_SQL = (
    MOVIE_DURATION_TRENDS_SQL_BASE.replace("'{t}'", "'Movie'").replace("{m}", "mean_minutes").replace("{md}", "median_minutes")
)
TV_DURATION_TRENDS_SQL = (
    MOVIE_DURATION_TRENDS_SQL_BASE.replace("'{t}'", "'TV Show'").replace("{m}", "mean_seasons").replace("{md}", "median_seasons")
)
