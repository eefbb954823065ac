"""How the editorial team works: which changes were overtaken before they
arrived, how many editing sessions run at once, and how many titles are edited
in a span of days."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.numbers import utc_day
from marquee.operators.sequence import HOUR_MICROS, latest_before, prefix_scan_by_key
from marquee.plans.feed import VALID_UPDATES_SQL, title_edit_sessions, valid_changes
from marquee.sources.tables import read_title_updates
from marquee.sources.workspace import job_dir

MINUTE_MICROS = 60_000_000


def version_on_arrival(updates: DataFrame) -> DataFrame:
    """Per valid change: the version of its title that was current when the
    message arrived, and whether that version is newer than the change itself."""
    valid = valid_changes(updates).select("change_id", "show_id", "changed_at", "received_at", F.col("op_norm").alias("op"))
    version = F.struct("changed_at", "change_id", "op")
    found = latest_before(valid, valid, "show_id", "received_at", "changed_at", version, out="current")
    own = F.struct("changed_at", "change_id", "op")
    return found.select(
        "change_id",
        "show_id",
        "received_at",
        F.col("current.change_id").alias("current_change_id"),
        F.col("current.op").alias("current_op"),
        F.coalesce(F.col("current") > own, F.lit(False)).alias("overtaken"),
    )


VERSION_ON_ARRIVAL_SQL = (
    f"WITH v AS ({VALID_UPDATES_SQL}), m AS (SELECT a.change_id, a.show_id, a.received_at, a.changed_at, "
    "max(struct_pack(t := b.changed_at, id := b.change_id, op := b.op_norm)) AS c "
    "FROM v a LEFT JOIN v b ON a.show_id = b.show_id AND b.changed_at <= a.received_at GROUP BY ALL) "
    "SELECT change_id, show_id, received_at, c.id AS current_change_id, c.op AS current_op, "
    "coalesce((c.t, c.id) > (changed_at, change_id), false) AS overtaken FROM m"
)


def interval_overlap_hourly(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Per UTC hour with an open interval (both ends included): ``open``
    intervals, the ``peak`` number open at one instant, and the pairs whose
    overlap begins in the hour (``new_overlaps``).

    Starts and ends are counted per instant, and a running sum over minutes of
    instants tells how many intervals are open, so no pair is ever formed.  Each
    hour has an instant of its own, as it begins, so the intervals are read once.
    """
    hour = lambda c: F.floor(F.unix_micros(c) / HOUR_MICROS)
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    instant = lambda at, started, ended: F.struct(at.alias("at"), started.alias("started"), ended.alias("ended"))
    ends = F.array(instant(F.unix_micros(start), one, zero), instant(F.unix_micros(end), zero, one))
    begun = F.transform(F.sequence(hour(start), hour(end)), lambda h: instant(h * HOUR_MICROS, zero, zero))
    instants = intervals.select(F.inline(F.concat(ends, begun))).groupBy("at").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
    summed = prefix_scan_by_key(
        instants.withColumn("all", F.lit(0)), "all", "at", {"s": "started", "e": "ended"}, block=MINUTE_MICROS, inclusive=False
    )
    before = F.col("s") - F.col("e")
    pairs = F.col("started") * before + F.expr("started * (started - 1) div 2")
    return summed.groupBy(F.floor(F.col("at") / HOUR_MICROS).alias("hour")).agg(
        (F.min_by(before, "at") + F.sum("started")).alias("open"),
        F.max(before + F.col("started")).alias("peak"),
        F.sum(pairs).alias("new_overlaps"),
    ).withColumn("hour", F.timestamp_micros(F.col("hour") * HOUR_MICROS))


def edit_session_overlap(updates: DataFrame) -> DataFrame:
    """Per UTC hour: editing sessions open, the most open at once, and pairs that
    begin to overlap."""
    hourly = interval_overlap_hourly(title_edit_sessions(updates), "session_start", "session_end")
    return hourly.withColumnRenamed("open", "open_sessions")


def daily_title_sketches(updates: DataFrame, precision: int = 14) -> DataFrame:
    """Per UTC day of ``changed_at``: a sketch of the titles edited, 16 kB at
    most with the default precision (about 0.8% standard error)."""
    valid = valid_changes(updates, dedupe=False)  # copies can't change a set
    return valid.groupBy(utc_day(F.col("changed_at")).alias("day")).agg(F.hll_sketch_agg("show_id", precision).alias("titles"))


def distinct_titles_by_period(sketches: DataFrame) -> DataFrame:
    """The approximate number of titles edited in every span of days, from daily
    sketches alone.  Spans that begin on one day grow by a day at a time."""
    later = sketches.select(F.col("day").alias("to_day"), "titles")
    spans = sketches.select(F.col("day").alias("from_day")).join(later, F.col("from_day") <= F.col("to_day"))
    growing = Window.partitionBy("from_day").orderBy("to_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = F.hll_union_agg("titles").over(growing)
    return spans.select("from_day", "to_day", F.hll_sketch_estimate(merged).alias("approx_titles"))


def run_version_on_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return version_on_arrival(read_title_updates(spark, tables_dir))


def run_edit_session_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edit_session_overlap(read_title_updates(spark, tables_dir))


def run_distinct_titles_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the daily sketches, then answer every span from that table."""
    path = os.path.join(job_dir(spark, "distinct_titles_by_period", tables_dir), "daily_titles")
    daily_title_sketches(read_title_updates(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return distinct_titles_by_period(spark.read.parquet(path))
