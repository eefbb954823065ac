"""Keeping the search index in step with a new catalog snapshot.

Only documents that changed are sent, and removals.  Both snapshots are
reduced to digests of their documents first, so the texts of unchanged titles
are never shuffled.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.exports import curated_catalog
from marquee.plans.populations import clean_catalog
from marquee.sources.tables import read_titles
from marquee.sources.workspace import job_dir


def _row_documents(curated: DataFrame) -> DataFrame:
    """The document of every curated row with an id, and its digest.  Two rows
    have the same document only if they are equal."""
    doc = F.to_json(F.struct(*[F.col(c) for c in curated.columns]))
    rows = curated.where(F.col("show_id").isNotNull()).select("show_id", doc.alias("doc"))
    return rows.withColumn("digest", F.sha2(F.col("doc").cast("binary"), 256))


def search_index_sync(old: DataFrame, new: DataFrame) -> DataFrame:
    """The actions that bring an index of the curated snapshot ``old`` to
    ``new``: for each title whose set of distinct rows differs, ``index`` with
    the document of one of its new rows, or ``delete`` without a document.
    """
    fresh = _row_documents(new)
    held = _row_documents(old).select("show_id", "digest", F.lit(False).alias("new")).unionByName(
        fresh.select("show_id", "digest", F.lit(True).alias("new"))
    )
    states = held.groupBy("show_id", "digest").agg(F.bool_and("new").alias("added"), F.bool_or("new").alias("stays"))
    changed = (
        states.groupBy("show_id")
        .agg(F.bool_or(F.col("added") | ~F.col("stays")).alias("changed"), F.min(F.when(F.col("stays"), F.col("digest"))).alias("digest"))
        .where("changed")
        .drop("changed")
    )
    # Repeated rows of a title have one document; they are reduced before the shuffle.
    docs = fresh.join(changed.where(F.col("digest").isNotNull()), ["show_id", "digest"]).groupBy("show_id").agg(F.min("doc").alias("doc"))
    removed = changed.where(F.col("digest").isNull())
    return docs.select("show_id", F.lit("index").alias("action"), "doc").unionByName(
        removed.select("show_id", F.lit("delete").alias("action"), F.lit(None).cast("string").alias("doc"))
    )


def write_sync_file(actions: DataFrame, out_dir: str, index: str) -> str:
    """Write the actions as newline-delimited bulk text into
    ``out_dir/<index>.sync``, replacing that folder, and return it.

    Every action names the id and carries the whole document, so sending the
    file twice leaves the same index."""
    path = os.path.join(out_dir, f"{index}.sync")
    target = F.struct(F.lit(index).alias("_index"), F.col("show_id").alias("_id"))
    line = F.to_json(F.struct(*[F.when(F.col("action") == a, target).alias(a) for a in ("index", "delete")]))
    actions.select(F.concat_ws("\n", line, "doc").alias("value")).write.mode("overwrite").text(path)
    return path


def run_search_index_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    old, new = (curated_catalog(clean_catalog(read_titles(spark, tables_dir, t))) for t in ("titles", "titles_next"))
    actions = search_index_sync(old, new)
    write_sync_file(actions, job_dir(spark, "search_index_sync", tables_dir), "titles")
    return actions
