"""From raw catalog export files to tables, reports and search documents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.plans.exports import curated_catalog, load_table, register_external, search_documents, write_bulk_file
from marquee.plans.jobs import catalog_reports_run
from marquee.plans.populations import clean_catalog
from marquee.sources.csv_io import READ_OPTIONS
from marquee.sources.raw_csv import parse_records, reassemble_records
from marquee.sources.tables import CATALOG_COLUMNS, CATALOG_SCHEMA, read_catalog_lines, table_path
from marquee.sources.workspace import job_dir

#: What was loaded of each type and rating of the raw files; NULL is a value.
LOAD_AUDIT_SQL = """
WITH raw AS (
  SELECT nullif(trim(type), '') AS type, nullif(trim(rating), '') AS rating, count(*) AS raw_rows
  FROM {raw} GROUP BY 1, 2
), curated AS (
  SELECT type, rating, count(*) AS curated_rows FROM {curated} GROUP BY type, rating
)
SELECT raw.type, raw.rating, raw_rows, coalesce(curated_rows, 0) AS curated_rows
FROM raw LEFT JOIN curated ON raw.type <=> curated.type AND raw.rating <=> curated.rating
"""


def raw_export_sql_audit(spark: SparkSession, files: str, warehouse: str, raw: str = "export_raw", curated: str = "export_curated") -> DataFrame:
    """Query headed CSV export files where they lie, next to the curated table.

    ``files`` is a folder of any depth.  It becomes the external table ``raw``
    with the catalog's declared schema; records may span lines.  The curated
    table is loaded from it into ``warehouse``, replacing an earlier one, and
    both are counted in SQL by type and rating.
    """
    options = READ_OPTIONS | {"recursiveFileLookup": "true"}
    clean = clean_catalog(register_external(spark, raw, files, "csv", CATALOG_SCHEMA, **options))
    load_table(curated_catalog(clean), curated, warehouse)
    return spark.sql(LOAD_AUDIT_SQL.format(raw=raw, curated=curated))


def catalog_csv_etl_run(spark: SparkSession, lines: DataFrame, guide_path: str, out_dir: str, curated: str = "etl_curated") -> DataFrame:
    """The whole flow from the lines of raw export files; returns ``(output,
    rows)`` with one row for each thing written.

    Under ``out_dir`` it writes the parsed records, the malformed ones
    (``catalog_csv_rejects``), the curated table, every report as headed CSV in
    its order, and search documents for bulk loading.  A rerun replaces them.
    The lines are parsed once; all else starts from the written records.
    """
    place = lambda name: os.path.join(out_dir, name)
    counted: list[tuple[str, Observation]] = []

    def count(name: str, df: DataFrame) -> DataFrame:
        counted.append((name, Observation(name)))
        return df.observe(counted[-1][1], F.count(F.lit(1)).alias("rows"))

    parse_records(reassemble_records(lines)).write.mode("overwrite").parquet(place("records"))
    records = spark.read.parquet(place("records"))
    rejects = records.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "field_count")
    count("catalog_csv_rejects", rejects).write.mode("overwrite").parquet(place("catalog_csv_rejects"))
    clean = clean_catalog(records.select(*CATALOG_COLUMNS))
    table = load_table(count("catalog_warehouse_load", curated_catalog(clean)), curated, place("warehouse"))
    reports = catalog_reports_run(spark, place("records"), guide_path, place("reports"), place("work"))
    write_bulk_file(count("search_index_export", search_documents(table)), place("search"), "titles")
    others = [(name, int(seen.get["rows"])) for name, seen in counted]
    return reports.toDF("output", "rows").unionAll(spark.createDataFrame(others, "output string, rows bigint"))


def run_catalog_csv_etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "catalog_csv_etl_run", tables_dir)
    return catalog_csv_etl_run(spark, read_catalog_lines(spark, tables_dir), table_path(tables_dir, "rating_guide"), out)
