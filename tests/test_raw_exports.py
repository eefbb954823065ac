"""The flow from raw export files.  The small files are made up for these
tests."""

import glob
import os
import tempfile

from conftest import assert_same_bag, duck

from marquee.plans.catalog_queries import load_clean
from marquee.plans.ratings import TRAILING_YEAR_ADDITIONS_SQL, trailing_year_additions
from marquee.plans.raw_exports import catalog_csv_etl_run, raw_export_sql_audit
from marquee.sources.raw_csv import catalog_csv_ingest, catalog_csv_rejects
from marquee.sources.tables import CATALOG_COLUMNS, read_catalog_lines, table_path

HEADER = ",".join(CATALOG_COLUMNS)


def test_files_are_queried_in_place(spark):
    out = tempfile.mkdtemp(prefix="exports-")
    files = {
        "a/one.csv": f'﻿{HEADER}\ns1,Movie,"A ""quoted"", title",,,,,2001,PG,90 min,Dramas,"two\nlines"\n\ns2, Movie ,B,,,,,x,PG,,,\n',
        "two.csv": f'{HEADER}\r\ns3,Short,C,,,,,2001,,,,\r\ns4,TV Show,D,,,,,2001,"",1 Season,,end,extra\r\ns5,TV Show\r\n',
    }
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{out}/files/{name}"), exist_ok=True)
        with open(f"{out}/files/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    for _ in range(2):  # a rerun replaces both tables
        got = {tuple(r) for r in raw_export_sql_audit(spark, f"{out}/files", f"{out}/warehouse", "raw_t", "curated_t").collect()}
        assert got == {("Movie", "PG", 2, 2), ("Short", None, 1, 0), ("TV Show", None, 2, 2)}
    spark.sql("DROP TABLE raw_t")
    spark.sql("DROP TABLE curated_t")


def test_whole_flow(spark, sf0001):
    out, lines = tempfile.mkdtemp(prefix="etl-"), read_catalog_lines(spark, sf0001)
    for _ in range(2):
        rows = dict(catalog_csv_etl_run(spark, lines, table_path(sf0001, "rating_guide"), out, "etl_t").collect())
        assert len(rows) == 21
        valid = catalog_csv_ingest(lines).where("trim(type) IN ('Movie', 'TV Show')")
        assert rows["catalog_warehouse_load"] == valid.count() == spark.table("etl_t").count()
        assert rows["catalog_csv_rejects"] == catalog_csv_rejects(lines).count()
        assert rows["search_index_export"] == valid.selectExpr("nullif(trim(show_id), '') AS i").where("i IS NOT NULL").distinct().count()
        assert rows["dataset_overview"] == 1
    (report,) = glob.glob(f"{out}/reports/country_contribution/part-*.csv")
    totals = [int(r["total_titles"]) for r in spark.read.option("header", True).csv(report).collect()]
    assert totals == sorted(totals, reverse=True) and len(totals) == rows["country_contribution"]
    spark.sql("DROP TABLE etl_t")


def test_trailing_year(spark, sf0001, odd):
    for tables in (sf0001, odd):
        got = trailing_year_additions(load_clean(spark, tables)).collect()
        assert_same_bag(got, duck(tables).sql(TRAILING_YEAR_ADDITIONS_SQL).fetchall())
    assert trailing_year_additions(load_clean(spark, sf0001).limit(0)).count() == 0
