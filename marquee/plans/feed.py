"""The catalog change feed: validation, merge into the snapshot, point-in-
time reconstruction, per-title history and feed analytics.

A message is valid when its op, trimmed of spaces and lower-cased, is
``upsert`` or ``delete``, its ``changed_at`` is set and its show_id,
trimmed of spaces, is not empty.  Messages sharing a change_id are copies
of one message.  A title's deciding change is its valid change with the
latest ``changed_at``, ties to the larger change_id; arrival order never
matters.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.numbers import hours_between, seconds_between, utc_day, utc_hour_start
from marquee.functions.text import blank_to_null
from marquee.operators.changes import drop_redelivered, latest_per_key
from marquee.operators.relational import top_k
from marquee.operators.sequence import next_in_key, sessions_of
from marquee.plans.genres import yearly_genre_prevalence
from marquee.plans.populations import clean_catalog
from marquee.sources.tables import CATALOG_COLUMNS, read_title_updates, read_titles
from marquee.sources.workspace import job_dir

VALID_OPS = ("upsert", "delete")
UPSERT, DELETE = VALID_OPS
LATE_AFTER_HOURS = 24
SESSION_GAP_MINUTES = 30
AS_OF_INSTANT = dt.datetime(2022, 2, 15, 0, 0, 0, tzinfo=dt.timezone.utc)
MERGED_COLUMNS = CATALOG_COLUMNS + ["last_change_id", "last_changed_at"]


def normalized_op() -> Column:
    return F.lower(F.trim(F.col("op")))


def annotate(updates: DataFrame) -> DataFrame:
    """Clean the title image as the snapshot is cleaned, normalise the op
    into ``op_norm`` and flag validity with the first failing check."""
    cleaned = updates.select(
        "change_id",
        "op",
        "changed_at",
        "received_at",
        *[blank_to_null(c).alias(c) if c != "release_year" else F.col(c) for c in CATALOG_COLUMNS],
    )
    op = normalized_op()
    reason = (
        F.when(op.isNull() | ~op.isin(*VALID_OPS), F.lit("bad_op"))
        .when(F.col("changed_at").isNull(), F.lit("no_changed_at"))
        .when(F.col("show_id").isNull(), F.lit("no_show_id"))
    )
    return cleaned.withColumn("op_norm", op).withColumn("reason", reason)


def valid_changes(updates: DataFrame, dedupe: bool = True) -> DataFrame:
    """Valid, cleaned messages; one per change_id when ``dedupe``.  The
    raw ``changed_at IS NOT NULL`` part of validity is applied first, where
    the scan can use it."""
    a = annotate(updates.where(F.col("changed_at").isNotNull())).where(F.col("reason").isNull())
    return drop_redelivered(a, "change_id") if dedupe else a


def change_feed_validation(updates: DataFrame) -> DataFrame:
    """One row per invalid change_id with the first failing check, for
    quarantine: show_id trimmed (NULL if empty), op as delivered."""
    a = annotate(updates).where(F.col("reason").isNotNull())
    return drop_redelivered(a, "change_id").select("change_id", "show_id", "op", "reason")


def deciding_changes(valid: DataFrame) -> DataFrame:
    """Per show_id, the latest valid change with its image (duplicates and
    arrival order cannot change it, so no de-duplication is needed)."""
    payload = ["op_norm"] + CATALOG_COLUMNS
    latest = latest_per_key(valid, "show_id", "changed_at", "change_id", payload)
    return latest.select(
        F.col("show_id"),
        F.col("latest.changed_at").alias("changed_at"),
        F.col("latest.change_id").alias("change_id"),
        F.col("latest.op_norm").alias("op_norm"),
        *[F.col(f"latest.{c}").alias(c) for c in CATALOG_COLUMNS if c != "show_id"],
    )


def merge_changes(snapshot_clean: DataFrame, valid: DataFrame) -> DataFrame:
    """Apply the deciding change of every title to the cleaned snapshot.

    Titles with a deciding upsert get that image (one row); titles with a
    deciding delete disappear; titles without valid changes keep all their
    snapshot rows with NULL change columns.  The snapshot is anti-joined on
    the changed keys (a shuffle on show_id, which is unique-ish in the
    snapshot and one row per key on the change side).
    """
    decided = deciding_changes(valid)
    upserts = decided.where(F.col("op_norm") == UPSERT).select(
        *CATALOG_COLUMNS,
        F.col("change_id").alias("last_change_id"),
        F.col("changed_at").alias("last_changed_at"),
    )
    untouched = snapshot_clean.join(decided.select("show_id"), "show_id", "left_anti").select(
        *CATALOG_COLUMNS,
        F.lit(None).cast("long").alias("last_change_id"),
        F.lit(None).cast("timestamp").alias("last_changed_at"),
    )
    return untouched.unionByName(upserts)


def catalog_change_merge(titles: DataFrame, updates: DataFrame) -> DataFrame:
    """The current catalog: the snapshot with the change feed applied.

    Redelivered messages need no step of their own: the deciding change is a
    maximum, which copies cannot alter."""
    return merge_changes(clean_catalog(titles), valid_changes(updates, dedupe=False))


def catalog_as_of(titles: DataFrame, updates: DataFrame, instant: dt.datetime = AS_OF_INSTANT) -> DataFrame:
    """The catalog as it stood at ``instant``: only valid changes made at or
    before it are applied, whenever they arrived."""
    # Filtering the raw feed (copies are identical) lets the instant reach
    # the Parquet scan as a pushed filter.
    valid = valid_changes(updates.where(F.col("changed_at") <= F.lit(instant)), dedupe=False)
    return merge_changes(clean_catalog(titles), valid)


def current_catalog_genre_prevalence(titles: DataFrame, updates: DataFrame) -> DataFrame:
    """Yearly top-ten genre prevalence of the current (merged) catalog."""
    merged = catalog_change_merge(titles, updates).select(*CATALOG_COLUMNS)
    return yearly_genre_prevalence(merged)


def title_history(updates: DataFrame) -> DataFrame:
    """Versioned history: one row per valid change with its validity
    interval [valid_from, valid_to) and whether it is the current version.

    The next change of a title is found chunk by chunk over spans of
    time, so a title with a large share of all
    changes is still spread over many tasks.
    """
    v = valid_changes(updates)
    nxt = next_in_key(v, "show_id", "changed_at", "change_id", out="valid_to")
    is_delete = F.col("op_norm") == DELETE
    return nxt.select(
        "show_id",
        "change_id",
        F.col("op_norm").alias("op"),
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *[F.when(~is_delete, F.col(c)).alias(c) for c in ("title", "type", "rating", "duration")],
    )


def title_edit_sessions(updates: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Editing sessions per title over the valid changes of the feed."""
    return edit_sessions(valid_changes(updates).select("show_id", "change_id", "changed_at"), gap_minutes)


def edit_sessions(changes: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Runs of changes of a title in which each follows the previous by at most
    ``gap_minutes``."""
    return sessions_of(changes, "show_id", "changed_at", gap_minutes * 60 * 1_000_000)


def late_changes(updates: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Messages (one per change_id, any op) that arrived more than
    ``hours`` after they were made, with the delay in hours."""
    delay = hours_between(F.col("received_at"), F.col("changed_at"))
    late = updates.where(F.col("changed_at").isNotNull() & (delay > F.lit(float(hours))))
    # Copies of a message are identical, so filtering before de-duplication
    # gives the same rows and shuffles only the late ones.
    d = drop_redelivered(late, "change_id")
    return d.select(
        "change_id",
        blank_to_null("show_id").alias("show_id"),
        "changed_at",
        "received_at",
        delay.alias("delay_hours"),
    )


def change_volume_hourly(updates: DataFrame) -> DataFrame:
    """Per UTC hour of ``changed_at``: upserts, deletes and distinct titles
    touched, over the valid changes (late arrivals included)."""
    v = valid_changes(updates).withColumn("window_start", utc_hour_start(F.col("changed_at")))
    return v.groupBy("window_start").agg(
        F.count_if(F.col("op_norm") == UPSERT).cast("long").alias("upserts"),
        F.count_if(F.col("op_norm") == DELETE).cast("long").alias("deletes"),
        F.count_distinct("show_id").cast("long").alias("titles"),
    )


def most_edited_titles(updates: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` titles with the most valid changes (ties by show_id)."""
    v = valid_changes(updates)
    per = v.groupBy("show_id").agg(
        F.count(F.lit(1)).cast("long").alias("changes"),
        F.count_if(F.col("op_norm") == DELETE).cast("long").alias("deletes"),
        F.min("changed_at").alias("first_change"),
        F.max("changed_at").alias("last_change"),
    )
    top = top_k(per, [F.col("changes").desc(), F.col("show_id").asc()], k)
    # ``top`` holds at most k rows, so a window over it is a single tiny task.
    from pyspark.sql import Window

    w = Window.orderBy(F.col("changes").desc(), F.col("show_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "show_id", "changes", "deletes", "first_change", "last_change")


def _snapshot_ids(titles: DataFrame) -> DataFrame:
    return titles.select(F.trim(F.col("show_id")).alias("show_id")).where(F.col("show_id") != "").distinct()


def title_activity(valid: DataFrame) -> DataFrame:
    """Per show_id: first upsert ``(changed_at, change_id)``, number of
    upserts and the deciding change ``(changed_at, change_id, op_norm)``."""
    return valid.groupBy("show_id").agg(
        F.min(F.when(F.col("op_norm") == UPSERT, F.struct("changed_at", "change_id"))).alias("first"),
        F.count_if(F.col("op_norm") == UPSERT).cast("long").alias("upserts"),
        F.max(F.struct("changed_at", "change_id", "op_norm")).alias("last"),
    )


def new_titles(activity: DataFrame, titles: DataFrame) -> DataFrame:
    """Titles with at least one upsert that the snapshot does not hold."""
    fresh = activity.where(F.col("upserts") > 0).join(_snapshot_ids(titles), "show_id", "left_anti")
    return fresh.select(
        "show_id",
        F.col("first.changed_at").alias("first_seen"),
        F.col("first.change_id").alias("first_change_id"),
        "upserts",
        (F.col("last.op_norm") == DELETE).alias("deleted"),
    )


def new_titles_from_feed(titles: DataFrame, updates: DataFrame) -> DataFrame:
    """Titles the feed introduces that the snapshot does not hold: first
    appearance, its change_id, number of upserts and whether the title is
    deleted by its deciding change."""
    return new_titles(title_activity(valid_changes(updates)), titles)


def removed_titles(titles: DataFrame, updates: DataFrame) -> DataFrame:
    """Titles whose deciding change is a delete, and whether the snapshot
    held them."""
    decided = deciding_changes(valid_changes(updates, dedupe=False)).where(F.col("op_norm") == DELETE)
    ids = _snapshot_ids(titles).withColumn("_in", F.lit(True))
    return decided.join(ids, "show_id", "left").select(
        "show_id",
        F.col("changed_at").alias("deleted_at"),
        "change_id",
        F.coalesce(F.col("_in"), F.lit(False)).alias("in_snapshot"),
    )


def arrival_lag_quantiles(updates: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of change: messages, approximate p50/p95/p99 and the exact
    maximum of the arrival delay in seconds (one message per change_id, any
    op)."""
    d = drop_redelivered(updates.where(F.col("changed_at").isNotNull()), "change_id")
    lag = seconds_between(F.col("received_at"), F.col("changed_at"))
    agg = d.select(utc_day(F.col("changed_at")).alias("day"), lag.alias("lag")).groupBy("day").agg(
        F.count(F.lit(1)).cast("long").alias("messages"),
        F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy).alias("q"),
        F.max("lag").alias("max_lag"),
    )
    return agg.select(
        "day", "messages", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"), "max_lag"
    )


def merge_job(spark: SparkSession, titles: DataFrame, updates: DataFrame, out_dir: str) -> DataFrame:
    """Write the quarantine of invalid messages and the merged catalog table
    into ``out_dir/quarantine`` and ``out_dir/current_catalog`` (each
    replaced on rerun) and return the merged table as read back.  Reruns on
    the same inputs give the same table."""
    quarantine = os.path.join(out_dir, "quarantine")
    merged = os.path.join(out_dir, "current_catalog")
    change_feed_validation(updates).write.mode("overwrite").parquet(quarantine)
    catalog_change_merge(titles, updates).write.mode("overwrite").parquet(merged)
    return spark.read.parquet(merged)


def run_catalog_change_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "catalog_change_merge", tables_dir)
    return merge_job(spark, read_titles(spark, tables_dir), read_title_updates(spark, tables_dir), out)


def run_change_feed_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change_feed_validation(read_title_updates(spark, tables_dir))


def run_catalog_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_as_of(read_titles(spark, tables_dir), read_title_updates(spark, tables_dir))


def run_current_catalog_genre_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_catalog_genre_prevalence(read_titles(spark, tables_dir), read_title_updates(spark, tables_dir))


def run_title_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_history(read_title_updates(spark, tables_dir))


def run_title_edit_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Editing sessions from the change log that a stream over the feed file
    keeps."""
    from marquee.streaming.feed_monitors import edit_sessions_table, run_change_log_stream
    from marquee.sources.tables import table_path

    out = job_dir(spark, "title_edit_sessions", tables_dir)
    run_change_log_stream(spark, stream_source(table_path(tables_dir, "title_updates")), out)
    return edit_sessions_table(spark, out)


def run_late_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_changes(read_title_updates(spark, tables_dir))


def run_change_volume_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change_volume_hourly(read_title_updates(spark, tables_dir))


def run_most_edited_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return most_edited_titles(read_title_updates(spark, tables_dir))


def run_new_titles_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_titles_from_feed(read_titles(spark, tables_dir), read_title_updates(spark, tables_dir))


def run_removed_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return removed_titles(read_titles(spark, tables_dir), read_title_updates(spark, tables_dir))


def run_arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrival_lag_quantiles(read_title_updates(spark, tables_dir))


# --- DuckDB reference SQL over the registered views ``titles`` and
# ``title_updates`` (copies of a message are identical rows).

_FEED_STRINGS = ["show_id", "type", "title", "director", "cast", "country", "date_added", "rating", "duration", "listed_in", "description"]

ANNOTATED_UPDATES_SQL = (
    "SELECT change_id, op, changed_at, received_at, "
    + ", ".join(
        f"nullif(trim(\"{c}\", ' '), '') AS \"{c}\"" if c in _FEED_STRINGS else c for c in CATALOG_COLUMNS
    )
    + ", lower(trim(op, ' ')) AS op_norm, CASE WHEN lower(trim(op, ' ')) IS NULL OR lower(trim(op, ' ')) NOT IN ('upsert', 'delete') "
    "THEN 'bad_op' WHEN changed_at IS NULL THEN 'no_changed_at' WHEN nullif(trim(show_id, ' '), '') IS NULL THEN 'no_show_id' END AS reason "
    "FROM (SELECT DISTINCT * FROM title_updates)"
)
VALID_UPDATES_SQL = f"SELECT * FROM ({ANNOTATED_UPDATES_SQL}) WHERE reason IS NULL"

CHANGE_FEED_VALIDATION_SQL = f"SELECT change_id, show_id, op, reason FROM ({ANNOTATED_UPDATES_SQL}) WHERE reason IS NOT NULL"

_CLEAN_SNAPSHOT = (
    "SELECT " + ", ".join(f"nullif(trim(\"{c}\", ' '), '') AS \"{c}\"" if c in _FEED_STRINGS else c for c in CATALOG_COLUMNS) + " FROM titles"
)
_COLS = ", ".join(f'"{c}"' for c in CATALOG_COLUMNS)


def _merge_sql(valid_filter: str) -> str:
    return (
        f"WITH v AS (SELECT * FROM ({VALID_UPDATES_SQL}) WHERE {valid_filter}), "
        "d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY changed_at DESC, change_id DESC) AS rk FROM v) WHERE rk = 1), "
        f"s AS ({_CLEAN_SNAPSHOT}) "
        f"SELECT {_COLS}, CAST(NULL AS BIGINT) AS last_change_id, CAST(NULL AS TIMESTAMPTZ) AS last_changed_at FROM s "
        "WHERE show_id IS NULL OR show_id NOT IN (SELECT show_id FROM d) "
        f"UNION ALL SELECT {_COLS}, change_id AS last_change_id, changed_at AS last_changed_at FROM d WHERE op_norm = 'upsert'"
    )


CATALOG_CHANGE_MERGE_SQL = _merge_sql("true")
CATALOG_AS_OF_SQL = _merge_sql("changed_at <= TIMESTAMPTZ '2022-02-15 00:00:00+00'")

LATE_CHANGES_SQL = (
    "SELECT change_id, nullif(trim(show_id, ' '), '') AS show_id, changed_at, received_at, "
    "(epoch_us(received_at) - epoch_us(changed_at)) / 3600e6 AS delay_hours FROM (SELECT DISTINCT * FROM title_updates) "
    "WHERE changed_at IS NOT NULL AND epoch_us(received_at) - epoch_us(changed_at) > 24 * 3600e6"
)

CHANGE_VOLUME_HOURLY_SQL = (
    "SELECT make_timestamptz(CAST(floor(epoch_us(changed_at) / 3600e6) * 3600e6 AS BIGINT)) AS window_start, "
    "CAST(count(*) FILTER (WHERE op_norm = 'upsert') AS BIGINT) AS upserts, CAST(count(*) FILTER (WHERE op_norm = 'delete') AS BIGINT) AS deletes, "
    f"CAST(count(DISTINCT show_id) AS BIGINT) AS titles FROM ({VALID_UPDATES_SQL}) GROUP BY 1"
)

MOST_EDITED_TITLES_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY changes DESC, show_id) AS INTEGER) AS rank, * FROM ("
    "SELECT show_id, CAST(count(*) AS BIGINT) AS changes, CAST(count(*) FILTER (WHERE op_norm = 'delete') AS BIGINT) AS deletes, "
    f"min(changed_at) AS first_change, max(changed_at) AS last_change FROM ({VALID_UPDATES_SQL}) GROUP BY show_id) "
    "ORDER BY changes DESC, show_id LIMIT 20"
)

_SNAPSHOT_IDS = "SELECT DISTINCT trim(show_id, ' ') AS show_id FROM titles WHERE trim(show_id, ' ') <> ''"

NEW_TITLES_FROM_FEED_SQL = (
    f"WITH v AS ({VALID_UPDATES_SQL}), up AS (SELECT * FROM v WHERE op_norm = 'upsert' AND show_id NOT IN ({_SNAPSHOT_IDS})), "
    "f AS (SELECT show_id, min(changed_at) AS first_seen, CAST(count(*) AS BIGINT) AS upserts FROM up GROUP BY show_id), "
    "fc AS (SELECT f.*, (SELECT min(change_id) FROM up WHERE up.show_id = f.show_id AND up.changed_at = f.first_seen) AS first_change_id FROM f), "
    "d AS (SELECT show_id, op_norm FROM (SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY changed_at DESC, change_id DESC) AS rk FROM v) WHERE rk = 1) "
    "SELECT fc.show_id, fc.first_seen, fc.first_change_id, fc.upserts, d.op_norm = 'delete' AS deleted FROM fc JOIN d ON fc.show_id = d.show_id"
)

REMOVED_TITLES_SQL = (
    f"WITH v AS ({VALID_UPDATES_SQL}), "
    "d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY changed_at DESC, change_id DESC) AS rk FROM v) WHERE rk = 1) "
    f"SELECT show_id, changed_at AS deleted_at, change_id, show_id IN ({_SNAPSHOT_IDS}) AS in_snapshot FROM d WHERE op_norm = 'delete'"
)

TITLE_HISTORY_SQL = (
    "SELECT show_id, change_id, op_norm AS op, changed_at AS valid_from, "
    "lead(changed_at) OVER (PARTITION BY show_id ORDER BY changed_at, change_id) AS valid_to, "
    "lead(changed_at) OVER (PARTITION BY show_id ORDER BY changed_at, change_id) IS NULL AS is_current, "
    "CASE WHEN op_norm <> 'delete' THEN title END AS title, CASE WHEN op_norm <> 'delete' THEN type END AS type, "
    "CASE WHEN op_norm <> 'delete' THEN rating END AS rating, CASE WHEN op_norm <> 'delete' THEN duration END AS duration "
    f"FROM ({VALID_UPDATES_SQL})"
)

TITLE_EDIT_SESSIONS_SQL = (
    f"WITH v AS (SELECT show_id, change_id, changed_at, lag(changed_at) OVER (PARTITION BY show_id ORDER BY changed_at, change_id) AS prev FROM ({VALID_UPDATES_SQL})), "
    "f AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(changed_at) - epoch_us(prev) > 1800e6 THEN 1 ELSE 0 END AS st FROM v), "
    "g AS (SELECT *, sum(st) OVER (PARTITION BY show_id ORDER BY changed_at, change_id ROWS UNBOUNDED PRECEDING) AS sid FROM f) "
    "SELECT show_id, min(changed_at) AS session_start, max(changed_at) AS session_end, CAST(count(*) AS BIGINT) AS changes FROM g GROUP BY show_id, sid"
)


def stream_source(path: str) -> str:
    """A file-stream source path for ``path``: folders are used as they are;
    a single file becomes a one-file glob, since file streams list folders."""
    if path.endswith("/") or not os.path.splitext(path)[1]:
        return path
    if os.path.isdir(path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def run_title_changes_upsert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the upsert stream over the feed file and return the current
    catalog table it maintains (a rerun processes nothing new)."""
    from marquee.streaming.catalog_upserts import current_catalog, run_upsert_stream
    from marquee.sources.tables import table_path

    base = job_dir(spark, "title_changes_upsert_stream", tables_dir)
    source = stream_source(table_path(tables_dir, "title_updates"))
    run_upsert_stream(spark, source, os.path.join(base, "table"), os.path.join(base, "checkpoint"))
    return current_catalog(spark, os.path.join(base, "table"))

# The stream's final table equals the batch merge restricted to titles the
# feed decides with an upsert.
TITLE_CHANGES_UPSERT_STREAM_SQL = (
    f"WITH v AS ({VALID_UPDATES_SQL}), "
    "d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY changed_at DESC, change_id DESC) AS rk FROM v) WHERE rk = 1) "
    f"SELECT {_COLS}, change_id AS last_change_id, changed_at AS last_changed_at FROM d WHERE op_norm = 'upsert'"
)


def _current_catalog_genre_sql() -> str:
    from marquee.plans.genres import YEARLY_GENRE_PREVALENCE_SQL

    merged = f"(SELECT {_COLS} FROM ({CATALOG_CHANGE_MERGE_SQL}))"
    return YEARLY_GENRE_PREVALENCE_SQL.replace("FROM titles", f"FROM {merged}")


CURRENT_CATALOG_GENRE_PREVALENCE_SQL = _current_catalog_genre_sql()


def run_late_changes_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late messages found by the streaming monitor over the feed file."""
    from marquee.streaming.feed_monitors import late_changes_table, run_late_changes_stream as run
    from marquee.sources.tables import table_path

    out = job_dir(spark, "late_changes_stream", tables_dir)
    run(spark, stream_source(table_path(tables_dir, "title_updates")), out)
    return late_changes_table(spark, out)


def run_change_volume_hourly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly change volume maintained by the streaming monitor over the
    feed file."""
    from marquee.streaming.feed_monitors import hourly_volume_table, run_hourly_volume_stream as run
    from marquee.sources.tables import table_path

    out = job_dir(spark, "change_volume_hourly_stream", tables_dir)
    run(spark, stream_source(table_path(tables_dir, "title_updates")), out)
    return hourly_volume_table(spark, out)


def run_hourly_volume_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly figures as first published and as corrected by late messages, from
    a stream over the feed file."""
    from marquee.streaming.feed_monitors import hourly_figures_table, run_hourly_figures_stream
    from marquee.sources.tables import table_path

    out = job_dir(spark, "hourly_volume_corrections", tables_dir)
    run_hourly_figures_stream(spark, stream_source(table_path(tables_dir, "title_updates")), out)
    return hourly_figures_table(spark, out)


def run_new_titles_from_feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New titles from per-title activity maintained by a stream over the
    feed file."""
    from marquee.streaming.feed_monitors import run_title_activity_stream, title_activity_table
    from marquee.sources.tables import table_path

    out = job_dir(spark, "new_titles_from_feed_stream", tables_dir)
    run_title_activity_stream(spark, stream_source(table_path(tables_dir, "title_updates")), out)
    return new_titles(title_activity_table(spark, out), read_titles(spark, tables_dir))
