"""Ingest raw catalog export files into a typed table, once per file.

The ingested table itself is the ledger: a run parses only files whose
name is not yet in the table and appends their records in one job, so a
rerun after success adds nothing and a rerun after a failed job (which
commits no files) retries exactly the missing files.  Malformed records
are kept in the table with their reason, and the quarantine view lists
them.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.raw_csv import catalog_csv_ingest, catalog_csv_rejects, parse_records, reassemble_records
from marquee.sources.tables import CATALOG_COLUMNS, read_catalog_lines
from marquee.sources.workspace import job_dir


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def ingest_export_files(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Append the records of not-yet-ingested files to ``out_dir/records``,
    refresh ``out_dir/quarantine`` and return all ingested rows."""
    records_path = os.path.join(out_dir, "records")
    done = _existing(spark, records_path)
    todo = lines
    if done is not None:
        todo = lines.join(done.select("file_name").distinct(), "file_name", "left_anti")
    parse_records(reassemble_records(todo)).write.mode("append").parquet(records_path)
    table = spark.read.parquet(records_path)
    table.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "field_count").write.mode(
        "overwrite"
    ).parquet(os.path.join(out_dir, "quarantine"))
    return table.select("file_name", "line_no", *CATALOG_COLUMNS)


def run_catalog_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "catalog_csv_ingest", tables_dir)
    return ingest_export_files(spark, read_catalog_lines(spark, tables_dir), out)


def run_catalog_csv_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_csv_rejects(read_catalog_lines(spark, tables_dir))


def parse_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rows without writing anything (for inspection)."""
    return catalog_csv_ingest(read_catalog_lines(spark, tables_dir))
