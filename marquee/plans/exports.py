"""Exports of the catalog: CSV files, warehouse tables and search-index
bulk files.

* ``catalog_csv_export`` writes headed CSV that reads back losslessly.
* ``catalog_warehouse_load`` registers the raw catalog as an external
  table (no copy) and replaces a curated, typed table for SQL analysis.
* ``search_documents`` turns curated rows into one JSON document per
  title id and writes a bulk-index file (action line, then document line).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.functions.text import first_int
from marquee.operators.relational import group_mode, impute_group_mode, one_per_key
from marquee.plans.populations import clean_catalog, valid_titles, with_added_dates
from marquee.plans.sql_common import CLEAN_TITLES_SQL, FIRST_INT, VALID_TITLES_SQL, parse_date_sql
from marquee.sources.csv_io import csv_scan, csv_sink
from marquee.sources.tables import CATALOG_COLUMNS, CATALOG_SCHEMA, read_titles, table_path
from marquee.sources.workspace import job_dir

CURATED_COLUMNS = CATALOG_COLUMNS + ["added_date", "year_added", "duration_filled", "duration_num"]


EXPORT_FOLDER = "catalog_csv"


def catalog_csv_export(clean: DataFrame, out_dir: str) -> DataFrame:
    """Write the cleaned catalog as headed CSV files into
    ``out_dir/catalog_csv`` (replacing that folder on a rerun) and return
    the rows read back with the same reader settings."""
    path = os.path.join(out_dir, EXPORT_FOLDER)
    csv_sink(clean.select(*CATALOG_COLUMNS), path, mode="overwrite")
    return csv_scan(clean.sparkSession, path, CATALOG_SCHEMA)


def curated_catalog(clean: DataFrame) -> DataFrame:
    """VALID rows with parsed dates, the type-mode-filled duration and its
    first digit run (any unit)."""
    valid = with_added_dates(valid_titles(clean))
    modes = group_mode(valid_titles(clean), "type", "duration", mode_col="mode_duration")
    filled = impute_group_mode(valid, "type", "duration", out="duration_filled", modes=modes, bounded_keys=True)
    return filled.select(
        *CATALOG_COLUMNS,
        "added_date",
        F.col("year_added").cast("int"),
        "duration_filled",
        first_int(F.col("duration_filled")).alias("duration_num"),
    )


def register_external(
    spark: SparkSession, name: str, path: str, source: str = "parquet", schema: StructType | None = None, **options: str
) -> DataFrame:
    """Expose files as a queryable table without copying them, for CSV with a
    declared ``schema`` and reader options.  An external table of that name is
    replaced, which leaves its files alone; any other table is refused."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql(f"DROP TABLE {name}")
    return spark.catalog.createTable(name, path=path, source=source, schema=schema, **options)


def load_table(df: DataFrame, name: str, warehouse_dir: str) -> DataFrame:
    """Save ``df`` as table ``name`` stored in ``warehouse_dir/<name>``,
    replacing that table's earlier contents, and return the table."""
    path = os.path.join(warehouse_dir, name)
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def catalog_warehouse_load(
    spark: SparkSession, raw_path: str, warehouse_dir: str, raw_name: str = "catalog_raw", curated_name: str = "catalog_curated"
) -> DataFrame:
    """Register the raw catalog and (re)load the curated table into
    ``warehouse_dir``; returns the curated table."""
    register_external(spark, raw_name, raw_path)
    clean = clean_catalog(spark.table(raw_name).select(*[F.col(f.name).cast(f.dataType) for f in CATALOG_SCHEMA.fields]))
    return load_table(curated_catalog(clean), curated_name, warehouse_dir)


def search_documents(curated: DataFrame) -> DataFrame:
    """One JSON document per distinct non-NULL show_id.

    NULL members are omitted, dates are ``yyyy-MM-dd`` text and integers are
    numbers.  When several curated rows share a show_id, the smallest row
    (column by column) is indexed; the choice is a partial aggregation, so a
    repeated id is reduced map-side.
    """
    one = one_per_key(curated.where(F.col("show_id").isNotNull()), "show_id")
    return one.select("show_id", F.to_json(F.struct(*[F.col(c) for c in curated.columns])).alias("doc"))


def write_bulk_file(docs: DataFrame, out_dir: str, index: str) -> str:
    """Write newline-delimited bulk-index text into ``out_dir/<index>.bulk``
    (replacing that folder on a rerun): an action line naming the index and
    id before each document line.  Returns the folder written."""
    path = os.path.join(out_dir, f"{index}.bulk")
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col("show_id").alias("_id")).alias("index")))
    docs.select(F.concat_ws("\n", action, F.col("doc")).alias("value")).write.mode("overwrite").text(path)
    return path


def run_catalog_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "catalog_csv_export", tables_dir)
    return catalog_csv_export(clean_catalog(read_titles(spark, tables_dir)), out)


def run_catalog_warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "catalog_warehouse_load", tables_dir)
    return catalog_warehouse_load(spark, table_path(tables_dir, "titles"), out)


def run_search_index_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = job_dir(spark, "search_index_export", tables_dir)
    docs = search_documents(curated_catalog(clean_catalog(read_titles(spark, tables_dir))))
    write_bulk_file(docs, base, "titles")
    return docs


# --- DuckDB reference SQL over the registered view ``titles``.

# The export reads back exactly the cleaned catalog.
CATALOG_CSV_EXPORT_SQL = CLEAN_TITLES_SQL

CATALOG_WAREHOUSE_LOAD_SQL = (
    f"WITH v AS (SELECT *, {parse_date_sql('date_added')} AS added_date FROM ({VALID_TITLES_SQL})), "
    "c AS (SELECT type, duration, count(*) AS n FROM v WHERE duration IS NOT NULL GROUP BY ALL), "
    "m AS (SELECT type, duration AS mode_duration FROM (SELECT *, row_number() OVER (PARTITION BY type ORDER BY n DESC, duration) AS rk FROM c) WHERE rk = 1), "
    "f AS (SELECT v.*, coalesce(v.duration, m.mode_duration) AS duration_filled FROM v LEFT JOIN m ON v.type = m.type) "
    "SELECT show_id, type, title, director, \"cast\", country, date_added, release_year, rating, duration, listed_in, description, "
    "added_date, CAST(year(added_date) AS INTEGER) AS year_added, duration_filled, "
    f"{FIRST_INT.format(x='duration_filled')} AS duration_num FROM f"
)


def sql_aggregate(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run ``sql`` with each keyword argument registered as a temporary view
    of that name (for SQL-first analysts over raw or curated tables)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
