"""Comparing catalog snapshots with each other and with the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.profile import row_digest
from marquee.plans.feed import DELETE, UPSERT, valid_changes
from marquee.plans.populations import clean_catalog
from marquee.plans.sql_common import CLEAN_TITLES_SQL
from marquee.sources.tables import CATALOG_COLUMNS, read_title_updates, read_titles

COMPARED = [c for c in CATALOG_COLUMNS if c != "show_id"]


def catalog_snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per title that differs between two cleaned snapshots: ``added``,
    ``removed`` or ``changed``, with the names of the changed columns.

    A title may have several rows; a column changed if its set of distinct
    values did, NULL being a value.  Values are compared by digest and each is
    reduced map-side to whether the snapshots hold it, so repeated rows and
    long texts cost little.
    """
    value = lambda i, c: F.struct(F.lit(i).alias("i"), F.unhex(F.sha2(F.col(c).cast("string").cast("binary"), 256)).alias("v"))
    values = F.explode(F.array(*[value(i, c) for i, c in enumerate(COMPARED)]))
    both = old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    cells = both.where(F.col("show_id").isNotNull()).select("show_id", "_new", values.alias("cell"))
    held = cells.groupBy("show_id", "cell").agg(F.bool_or(~F.col("_new")).alias("before"), F.bool_or("_new").alias("after"))
    titles = held.groupBy("show_id").agg(
        F.bool_or("before").alias("before"),
        F.bool_or("after").alias("after"),
        F.collect_set(F.when(F.col("before") != F.col("after"), F.col("cell.i"))).alias("changed"),
    )
    names = F.transform(F.sort_array("changed"), lambda i: F.get(F.array(*map(F.lit, COMPARED)), i))
    change = F.when(~F.col("after"), "removed").when(~F.col("before"), "added").otherwise("changed")
    return titles.where(F.size("changed") > 0).select(
        "show_id",
        change.alias("change"),
        F.when(F.col("before") & F.col("after"), F.array_join(names, ",")).alias("changed_columns"),
    )


def snapshot_feed_audit(old: DataFrame, new: DataFrame, updates: DataFrame) -> DataFrame:
    """For every title that differs between two cleaned snapshots, whether a
    feed message accounts for its new state.

    An upsert does if the title's rows in the new snapshot all equal its
    image, a delete if the title is gone.  ``source`` is ``latest`` if the
    title's last valid change does, ``older`` if another one does,
    ``unexplained`` if none of them does and ``no_message`` without any.
    Messages are reduced to the latest of each distinct state before they meet
    the titles, so a title with very many changes is no hot join key.
    """
    state = (
        new.select("show_id", row_digest(CATALOG_COLUMNS).alias("state"))
        .groupBy("show_id")
        .agg(F.min("state").alias("state"), F.max("state").alias("other"))
    )
    image = F.when(F.col("op_norm") == UPSERT, row_digest(CATALOG_COLUMNS))
    messages = (
        valid_changes(updates, dedupe=False)
        .select("show_id", "op_norm", image.alias("image"), F.struct("changed_at", "change_id").alias("at"))
        .groupBy("show_id", "op_norm", "image")
        .agg(F.max("at").alias("at"))
    )
    gone = (F.col("op_norm") == DELETE) & (F.col("change") == "removed")
    same = (F.col("image") == F.col("state")) & (F.col("state") == F.col("other"))
    fits = F.coalesce(gone | same, F.lit(False))
    audited = (
        catalog_snapshot_diff(old, new)
        .join(state, "show_id", "left")
        .join(messages, "show_id", "left")
        .groupBy("show_id", "change")
        .agg(F.max("at").alias("last"), F.max(F.when(fits, F.col("at"))).alias("fit"))
    )
    source = (
        F.when(F.col("last").isNull(), "no_message")
        .when(F.col("fit").isNull(), "unexplained")
        .when(F.col("fit") == F.col("last"), "latest")
        .otherwise("older")
    )
    return audited.select("show_id", "change", source.alias("source"), F.col("fit.change_id").alias("change_id"))


def _snapshots(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [clean_catalog(read_titles(spark, tables_dir, name)) for name in ("titles", "titles_next")]


def run_catalog_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_snapshot_diff(*_snapshots(spark, tables_dir))


def run_snapshot_feed_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_feed_audit(*_snapshots(spark, tables_dir), read_title_updates(spark, tables_dir))


# --- DuckDB reference SQL over the registered views ``titles`` and ``titles_next``.

_SETS = ", ".join(
    f"list_sort(list(DISTINCT coalesce('=' || CAST(\"{c}\" AS VARCHAR), ''))) AS \"{c}\"" for c in COMPARED
)
_CHANGED = ", ".join(f"CASE WHEN a.\"{c}\" <> b.\"{c}\" THEN '{c}' END" for c in COMPARED)
CLEAN_TITLES_NEXT_SQL = CLEAN_TITLES_SQL.replace("FROM titles", "FROM titles_next")
CATALOG_SNAPSHOT_DIFF_SQL = (
    f"WITH a AS (SELECT show_id, {_SETS} FROM ({CLEAN_TITLES_SQL}) WHERE show_id IS NOT NULL GROUP BY show_id), "
    f"b AS (SELECT show_id, {_SETS} FROM ({CLEAN_TITLES_NEXT_SQL}) WHERE show_id IS NOT NULL GROUP BY show_id), "
    "d AS (SELECT coalesce(a.show_id, b.show_id) AS show_id, CASE WHEN b.show_id IS NULL THEN 'removed' "
    "WHEN a.show_id IS NULL THEN 'added' ELSE 'changed' END AS change, "
    f"concat_ws(',', {_CHANGED}) AS names FROM a FULL JOIN b ON a.show_id = b.show_id) "
    "SELECT show_id, change, CASE WHEN change = 'changed' THEN names END AS changed_columns FROM d "
    "WHERE change <> 'changed' OR names <> ''"
)
