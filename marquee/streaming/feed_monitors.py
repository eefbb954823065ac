"""Streaming monitors of the change feed: late arrivals and hourly volume.

Most streams allow files in any order, so they use no watermark: it would
discard messages of files that come late.  The hourly figures with corrections
do, for feeds that run for years in order of arrival.  The other counting streams therefore remember every
change_id they have counted (one small state row a change, spread over the
state store); late messages are de-duplicated when their table is read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.numbers import hours_between, utc_hour_start
from marquee.functions.text import blank_to_null
from marquee.operators.changes import drop_redelivered
from marquee.plans.feed import DELETE, LATE_AFTER_HOURS, UPSERT, annotate, edit_sessions
from marquee.sources.tables import UPDATES_SCHEMA

def deduplicated(updates_stream: DataFrame) -> DataFrame:
    """One row per change_id, however far apart its copies arrive."""
    return updates_stream.dropDuplicates(["change_id"])


def late_changes_stream(updates_stream: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Stateless filter: messages, copies included, that arrived more than
    ``hours`` after they were made."""
    delay = hours_between(F.col("received_at"), F.col("changed_at"))
    late = updates_stream.where(F.col("changed_at").isNotNull() & (delay > F.lit(float(hours))))
    return late.select(
        "change_id", blank_to_null("show_id").alias("show_id"), "changed_at", "received_at", delay.alias("delay_hours")
    )


def hourly_title_counts_stream(updates_stream: DataFrame) -> DataFrame:
    """Streaming aggregate per (UTC hour of changed_at, show_id): upserts
    and deletes.  State is one row per hour and title, spread over the
    state store by key; the hourly report sums it."""
    valid = annotate(deduplicated(updates_stream)).where(F.col("reason").isNull())
    return valid.withColumn("window_start", utc_hour_start(F.col("changed_at"))).groupBy("window_start", "show_id").agg(
        F.count_if(F.col("op_norm") == UPSERT).alias("upserts"),
        F.count_if(F.col("op_norm") == DELETE).alias("deletes"),
    )


def _reader(spark: SparkSession, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(UPDATES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_late_changes_stream(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Append late messages from every available file under ``source`` to
    ``out_dir/late_changes`` (exactly once, via the file sink's log)."""
    _await(
        late_changes_stream(_reader(spark, max_files_per_trigger).parquet(source))
        .writeStream.format("parquet")
        .option("path", os.path.join(out_dir, "late_changes"))
        .option("checkpointLocation", os.path.join(out_dir, "_ckpt_late"))
        .trigger(availableNow=True)
        .start()
    )


def run_hourly_volume_stream(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Maintain per (hour, title) change counts from every available file
    under ``source``; each batch's updated rows go to their own log folder."""
    hourly_log = os.path.join(out_dir, "hourly_log")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(hourly_log, f"batch_id={batch_id}")
        )

    _await(
        hourly_title_counts_stream(_reader(spark, max_files_per_trigger).parquet(source))
        .writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(out_dir, "_ckpt_hourly"))
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def run_monitors(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Run both monitors over every available file under ``source``."""
    run_late_changes_stream(spark, source, out_dir, max_files_per_trigger)
    run_hourly_volume_stream(spark, source, out_dir, max_files_per_trigger)


LATE_SCHEMA = "change_id bigint, show_id string, changed_at timestamp, received_at timestamp, delay_hours double"
HOURLY_LOG_SCHEMA = "window_start timestamp, show_id string, upserts bigint, deletes bigint, batch_id bigint"


def late_changes_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Late messages, one for each change_id."""
    return spark.read.schema(LATE_SCHEMA).parquet(os.path.join(out_dir, "late_changes")).dropDuplicates(["change_id"])


def hourly_volume_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Hourly upserts, deletes and titles from the latest counts of each
    (hour, title) in the monitor's log."""
    log = spark.read.schema(HOURLY_LOG_SCHEMA).parquet(os.path.join(out_dir, "hourly_log"))
    latest = log.groupBy("window_start", "show_id").agg(
        F.max(F.struct("batch_id", "upserts", "deletes")).alias("l")
    )
    return latest.groupBy("window_start").agg(
        F.sum("l.upserts").cast("long").alias("upserts"),
        F.sum("l.deletes").cast("long").alias("deletes"),
        F.count(F.lit(1)).cast("long").alias("titles"),
    )


NEW_TITLE_LOG_SCHEMA = (
    "show_id string, first struct<changed_at: timestamp, change_id: bigint>, upserts bigint, "
    "last struct<changed_at: timestamp, change_id: bigint, op_norm: string>, batch_id bigint"
)


def title_activity_stream(updates_stream: DataFrame) -> DataFrame:
    """Streaming aggregate per show_id over valid, de-duplicated changes:
    the first upsert, the number of upserts and the deciding change."""
    valid = annotate(deduplicated(updates_stream)).where(F.col("reason").isNull())
    return valid.groupBy("show_id").agg(
        F.min(F.when(F.col("op_norm") == UPSERT, F.struct("changed_at", "change_id"))).alias("first"),
        F.count_if(F.col("op_norm") == UPSERT).cast("long").alias("upserts"),
        F.max(F.struct("changed_at", "change_id", "op_norm")).alias("last"),
    )


def run_title_activity_stream(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Maintain per-title feed activity from every available file under
    ``source``; each batch's updated titles go to their own log folder."""
    log_dir = os.path.join(out_dir, "activity_log")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(log_dir, f"batch_id={batch_id}")
        )

    _await(
        title_activity_stream(_reader(spark, max_files_per_trigger).parquet(source))
        .writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(out_dir, "_ckpt_activity"))
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def title_activity_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest logged activity row per show_id (a later batch always carries
    the newer aggregate)."""
    log = spark.read.schema(NEW_TITLE_LOG_SCHEMA).parquet(os.path.join(out_dir, "activity_log"))
    latest = log.groupBy("show_id").agg(F.max(F.struct("batch_id", "first", "upserts", "last")).alias("l"))
    return latest.select("show_id", "l.first", "l.upserts", "l.last")


CHANGE_LOG_SCHEMA = "show_id string, change_id bigint, changed_at timestamp"


def run_change_log_stream(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Append title, id and time of every valid change under ``source`` to
    ``out_dir/change_log``, exactly once a message.

    The stream keeps changes, not sessions: a late change may join two sessions,
    which a closed session could not take back.  It needs no state."""
    valid = annotate(_reader(spark, max_files_per_trigger).parquet(source)).where(F.col("reason").isNull())
    _await(
        valid.select("show_id", "change_id", "changed_at")
        .writeStream.format("parquet")
        .option("path", os.path.join(out_dir, "change_log"))
        .option("checkpointLocation", os.path.join(out_dir, "_ckpt_change_log"))
        .trigger(availableNow=True)
        .start()
    )


def edit_sessions_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The editing sessions of all changes logged so far."""
    log = spark.read.schema(CHANGE_LOG_SCHEMA).parquet(os.path.join(out_dir, "change_log"))
    return edit_sessions(drop_redelivered(log, "change_id"))


FIGURES_SCHEMA = "window_start timestamp, show_id string, changes bigint, received_to timestamp, batch_id bigint"
COPIES_WITHIN = "1 hour"


def run_hourly_figures_stream(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Count the valid changes of each hour and title: those that arrived within a
    day in ``out_dir/on_time``, later ones in ``out_dir/corrections``.

    Files must come in order of arrival.  Copies of a message arrive within
    ``COPIES_WITHIN`` of each other, and only so long is its id remembered, so the
    stream's state doesn't grow with its length.  Each batch writes its own
    counts to a folder of its own, which a repeated batch replaces.
    """
    valid = annotate(_reader(spark, max_files_per_trigger).parquet(source)).where(F.col("reason").isNull())
    late = hours_between(F.col("received_at"), F.col("changed_at")) > F.lit(float(LATE_AFTER_HOURS))
    once = (
        valid.select("change_id", "show_id", "received_at", utc_hour_start(F.col("changed_at")).alias("window_start"), late.alias("late"))
        .withWatermark("received_at", COPIES_WITHIN)
        .dropDuplicatesWithinWatermark(["change_id"])
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("window_start", "show_id", "late").agg(
            F.count(F.lit(1)).alias("changes"), F.max("received_at").alias("received_to")
        )
        counts = counts.withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
        for folder, kept in (("on_time", ~F.col("late")), ("corrections", F.col("late"))):
            path = os.path.join(out_dir, folder, f"batch_id={batch_id}")
            counts.where(kept).drop("late").write.mode("overwrite").parquet(path)
        counts.unpersist()

    _await(
        once.writeStream.option("checkpointLocation", os.path.join(out_dir, "_ckpt_figures"))
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def hourly_figures_table(spark: SparkSession, out_dir: str, closed_only: bool = False) -> DataFrame:
    """Per hour, the changes and titles first published (``first_changes``,
    ``first_titles``) and those with late messages added (``changes``, ``titles``).

    With ``closed_only``, hours that can still get messages in time are left out."""
    read = lambda folder: spark.read.schema(FIGURES_SCHEMA).parquet(os.path.join(out_dir, folder))
    log = read("on_time").withColumn("late", F.lit(False)).unionByName(read("corrections").withColumn("late", F.lit(True)))
    in_time = F.when(~F.col("late"), F.col("changes"))
    titles = log.groupBy("window_start", "show_id").agg(F.sum(in_time).alias("first"), F.sum("changes").alias("changes"))
    hours = titles.groupBy("window_start").agg(
        F.coalesce(F.sum("first"), F.lit(0)).alias("first_changes"),
        F.count("first").alias("first_titles"),
        F.sum("changes").alias("changes"),
        F.count(F.lit(1)).alias("titles"),
    )
    if closed_only:
        closed = F.col("window_start") + F.expr(f"INTERVAL {LATE_AFTER_HOURS + 1} HOURS")
        hours = hours.where(closed < log.agg(F.max("received_to")).scalar())
    return hours
