"""Continuously apply the catalog change feed to a current-catalog table.

The stream keeps, per show_id, the latest valid change in Spark's state
store: a streaming ``groupBy(show_id).agg(max(struct(changed_at,
change_id, ...)))`` in update mode.  ``max`` makes the result independent
of batching and arrival order: a late message older than the applied one
cannot win.  Redelivered change_ids are dropped before the aggregate
(copies are identical, including ``received_at``, so a watermark on
``received_at`` bounds that state); a copy that slipped through would
compare equal to itself and have no effect anyway.  State and source offsets live in the checkpoint
folder, so a restart resumes exactly where the last committed batch
ended.

Each micro-batch's updated keys are written to ``<table>/log/batch_id=N``
with overwrite of that batch's own folder, which makes a replayed batch
(after a failure between write and commit) idempotent.  The table is read
merge-on-read: the latest row per show_id over the newest compacted
snapshot and the log batches after it, keeping those whose op is an
upsert.  ``compact`` folds the log into a new snapshot so reads stay
proportional to the table, not to the history of the feed.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.feed import UPSERT, annotate
from marquee.sources.tables import CATALOG_COLUMNS, UPDATES_SCHEMA

STATE_COLUMNS = ["changed_at", "change_id", "op_norm"] + [c for c in CATALOG_COLUMNS if c != "show_id"]


def latest_changes_stream(updates_stream: DataFrame) -> DataFrame:
    """Streaming aggregate: the latest valid change per show_id.  Copies of a
    change don't alter the maximum."""
    valid = annotate(updates_stream).where(F.col("reason").isNull())
    return valid.groupBy("show_id").agg(F.max(F.struct(*[F.col(c) for c in STATE_COLUMNS])).alias("latest"))


def _log_writer(log_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("show_id", "latest.*").write.mode("overwrite").parquet(
            os.path.join(log_dir, f"batch_id={batch_id}")
        )

    return write


def run_upsert_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every change message available under ``source`` (a folder
    or glob of Parquet files in arrival order) and stop; rerunning later
    picks up only new files."""
    reader = spark.readStream.schema(UPDATES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source)
    query = (
        latest_changes_stream(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_log_writer(os.path.join(table_dir, "log")))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


LOG_SCHEMA = (
    "show_id string, changed_at timestamp, change_id bigint, op_norm string, type string, title string, "
    "director string, cast string, country string, date_added string, release_year int, rating string, "
    "duration string, listed_in string, description string, batch_id bigint"
)


def _latest_snapshot(spark: SparkSession, table_dir: str):
    """``(upto, DataFrame)`` of the newest compacted snapshot, or ``(-1, None)``.

    Snapshots are found by partition discovery on ``snapshot/upto=N``; only
    committed files are visible, so an interrupted compaction is ignored.
    """
    try:
        snapshots = spark.read.schema(LOG_SCHEMA.replace("batch_id bigint", "upto bigint")).parquet(
            os.path.join(table_dir, "snapshot")
        )
    except AnalysisException:
        return -1, None
    upto = snapshots.agg(F.max("upto")).first()[0]
    if upto is None:
        return -1, None
    return int(upto), snapshots.where(F.col("upto") == upto).drop("upto")


def _latest_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Latest applied change per show_id: the newest snapshot plus the log
    batches written after it, reduced with the same maximum as the stream."""
    upto, snapshot = _latest_snapshot(spark, table_dir)
    log = spark.read.schema(LOG_SCHEMA).parquet(os.path.join(table_dir, "log")).where(F.col("batch_id") > upto)
    rows = log.drop("batch_id")
    if snapshot is not None:
        rows = snapshot.select(*rows.columns).unionByName(rows)
    return rows.groupBy("show_id").agg(F.max(F.struct(*[F.col(c) for c in STATE_COLUMNS])).alias("l"))


def compact(spark: SparkSession, table_dir: str) -> int:
    """Fold the snapshot and the log into a new snapshot folder
    ``snapshot/upto=<last batch id>`` and return that id (deletes included,
    so late older changes still cannot win).  Existing files are left in
    place; later reads start from the new snapshot."""
    log = spark.read.schema(LOG_SCHEMA).parquet(os.path.join(table_dir, "log"))
    last = log.agg(F.max("batch_id")).first()[0]
    if last is None:
        return -1
    folded = _latest_rows(spark, table_dir).select("show_id", "l.*")
    folded.write.mode("overwrite").parquet(os.path.join(table_dir, "snapshot", f"upto={last}"))
    return int(last)


def current_catalog(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current-catalog table: one row per show_id whose deciding change
    is an upsert, with its cleaned image and the change that set it."""
    latest = _latest_rows(spark, table_dir)
    return latest.where(F.col("l.op_norm") == UPSERT).select(
        "show_id",
        *[F.col(f"l.{c}").alias(c) for c in CATALOG_COLUMNS if c != "show_id"],
        F.col("l.change_id").alias("last_change_id"),
        F.col("l.changed_at").alias("last_changed_at"),
    )
