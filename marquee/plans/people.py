"""People reports: director and cast activity, and the collaboration graph.

Names come from the comma-separated ``director`` and ``cast`` fields, are
stripped of ASCII white space, and count once per row.  Per-person counts
aggregate in two levels - (person, show_id) first, then person - so a
prolific director is reduced map-side instead of collecting all their
rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import name_tokens
from marquee.operators.graph import connected_components, pagerank
from marquee.operators.multivalue import unordered_pairs
from marquee.plans.populations import MOVIE, TV_SHOW, valid_titles, with_added_dates
from marquee.plans.sql_common import VALID_TITLES_SQL as _VALID, parse_date_sql as _parse


def _person_titles(rows: DataFrame, field: str, out: str, extra_aggs=()) -> DataFrame:
    """One row per (person, show_id) with flags for the types seen and any
    extra per-title aggregates; the first level of the two-level counts."""
    extra_cols = list(dict.fromkeys(c for c, _ in extra_aggs))
    people = rows.select(F.explode(name_tokens(F.col(field))).alias(out), "show_id", "type", *extra_cols)
    per_title = people.groupBy(out, "show_id").agg(
        F.max((F.col("type") == MOVIE).cast("int")).alias("_m"),
        F.max((F.col("type") == TV_SHOW).cast("int")).alias("_t"),
        *[agg(F.col(c)).alias(f"_{c}_{agg.__name__}") for c, agg in extra_aggs],
    )
    return per_title


def _has_id():
    return F.col("show_id").isNotNull()


def director_activity(clean: DataFrame) -> DataFrame:
    """Per director: distinct titles, movies and TV shows, and the first and
    last year added (NULL when no date parses)."""
    rows = with_added_dates(valid_titles(clean))
    per_title = _person_titles(rows, "director", "director", [("year_added", F.min), ("year_added", F.max)])
    is_id = _has_id()
    return per_title.groupBy("director").agg(
        F.count_if(is_id).cast("long").alias("titles"),
        F.count_if(is_id & (F.col("_m") == 1)).cast("long").alias("movies"),
        F.count_if(is_id & (F.col("_t") == 1)).cast("long").alias("tv_shows"),
        F.min("_year_added_min").cast("int").alias("first_year_added"),
        F.max("_year_added_max").cast("int").alias("last_year_added"),
    )


def cast_appearances(clean: DataFrame) -> DataFrame:
    """Per cast member: distinct titles, movies and TV shows."""
    per_title = _person_titles(valid_titles(clean), "cast", "person")
    is_id = _has_id()
    return per_title.groupBy("person").agg(
        F.count_if(is_id).cast("long").alias("titles"),
        F.count_if(is_id & (F.col("_m") == 1)).cast("long").alias("movies"),
        F.count_if(is_id & (F.col("_t") == 1)).cast("long").alias("tv_shows"),
    )


def _credits(clean: DataFrame) -> DataFrame:
    """Per VALID row, the distinct people credited (director and cast)."""
    v = valid_titles(clean)
    people = F.array_distinct(
        F.concat(
            F.coalesce(name_tokens(F.col("director")), F.array().cast("array<string>")),
            F.coalesce(name_tokens(F.col("cast")), F.array().cast("array<string>")),
        )
    )
    return v.select(people.alias("people")).where(F.size("people") > 0)


def collaboration_nodes(clean: DataFrame) -> DataFrame:
    return _credits(clean).select(F.explode("people").alias("id")).distinct()


def collaboration_components(clean: DataFrame) -> DataFrame:
    """Connected groups of people who worked on the same rows: each person
    with the smallest name of their component and its size.

    Each row links its people to the row's smallest name (a star), which
    has the same components as linking every pair but only k-1 edges for k
    people.
    """
    credits = _credits(clean)
    hub = F.array_min("people")
    edges = credits.select(F.explode("people").alias("src"), hub.alias("dst")).where(F.col("src") != F.col("dst"))
    nodes = credits.select(F.explode("people").alias("id"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("size"))
    return comp.join(sizes, "component").select(F.col("id").alias("person"), "component", "size")


def collaboration_pagerank(clean: DataFrame, tol: float = 1e-6, max_iter: int = 500) -> DataFrame:
    """PageRank (damping 0.85) of the undirected collaboration graph, where
    two people are linked once however many rows they share; people without
    links spread their rank evenly over everyone.

    Iteration stops when no rank moves by more than ``tol`` relative to
    itself in one step; with damping 0.85 the distance to the fixed point is
    then within about 0.85/0.15 of that, well inside 1e-4 relative."""
    credits = _credits(clean)
    pairs = credits.select(F.explode(unordered_pairs(F.col("people"), "src", "dst")).alias("p")).select("p.*").distinct()
    nodes = credits.select(F.explode("people").alias("id")).distinct()
    ranks = pagerank(nodes, pairs, damping=0.85, tol=tol, max_iter=max_iter)
    return ranks.select(F.col("id").alias("person"), "rank")


# --- DuckDB reference SQL over the registered view ``titles``.

_ASCII_WS_CHARS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _names_sql(field: str) -> str:
    return (
        f"list_distinct(list_filter(list_transform(string_split(\"{field}\", ','), lambda x: trim(x, {_ASCII_WS_CHARS})), lambda x: x <> ''))"
    )


DIRECTOR_ACTIVITY_SQL = (
    f"WITH v AS (SELECT *, {_parse('date_added')} AS d FROM ({_VALID})), "
    f"e AS (SELECT unnest({_names_sql('director')}) AS director, show_id, type, CAST(year(d) AS INTEGER) AS y FROM v WHERE director IS NOT NULL) "
    "SELECT director, CAST(count(DISTINCT show_id) AS BIGINT) AS titles, "
    "CAST(count(DISTINCT CASE WHEN type = 'Movie' THEN show_id END) AS BIGINT) AS movies, "
    "CAST(count(DISTINCT CASE WHEN type = 'TV Show' THEN show_id END) AS BIGINT) AS tv_shows, "
    "min(y) AS first_year_added, max(y) AS last_year_added FROM e GROUP BY director"
)

CAST_APPEARANCES_SQL = (
    f"WITH e AS (SELECT unnest({_names_sql('cast')}) AS person, show_id, type FROM ({_VALID}) WHERE \"cast\" IS NOT NULL) "
    "SELECT person, CAST(count(DISTINCT show_id) AS BIGINT) AS titles, "
    "CAST(count(DISTINCT CASE WHEN type = 'Movie' THEN show_id END) AS BIGINT) AS movies, "
    "CAST(count(DISTINCT CASE WHEN type = 'TV Show' THEN show_id END) AS BIGINT) AS tv_shows FROM e GROUP BY person"
)
