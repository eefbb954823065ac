"""CSV export round trip, warehouse tables and search documents."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from conftest import assert_same_bag, make_titles
from marquee.plans import exports
from marquee.plans.catalog_queries import load_clean
from marquee.plans.populations import clean_catalog


def test_csv_export_round_trip(spark, odd):
    clean = load_clean(spark, odd)
    out = tempfile.mkdtemp(prefix="export-")
    back = exports.catalog_csv_export(clean, out)
    assert_same_bag(back.collect(), clean.collect())
    again = exports.catalog_csv_export(clean, out)
    assert_same_bag(again.collect(), clean.collect())


def test_csv_export_keeps_awkward_values(spark):
    # Made-up values with tabs, CR/LF, quotes, commas, Unicode and padding.
    rows = [
        ("s1", "Movie", "\tTab\t", "a\r\nb", 'say "x"', "a,b", "x\ry", 2020, "  ", "é😀", "", " nbsp "),
        ("s1", "Movie", "\tTab\t", "a\r\nb", 'say "x"', "a,b", "x\ry", 2020, "  ", "é😀", "", " nbsp "),
        ("s2", None, None, None, None, None, None, None, None, None, None, '"'),
    ]
    clean = clean_catalog(make_titles(spark, rows))
    back = exports.catalog_csv_export(clean, tempfile.mkdtemp(prefix="export-"))
    assert_same_bag(back.collect(), clean.collect())


def test_warehouse_load_is_repeatable(spark, sf0001):
    first = exports.run_catalog_warehouse_load(spark, sf0001).collect()
    second = exports.run_catalog_warehouse_load(spark, sf0001).collect()
    assert_same_bag(first, second)
    raw = spark.table("catalog_raw")
    assert raw.count() == spark.read.parquet(os.path.join(sf0001, "titles.parquet")).count()
    assert spark.sql("SELECT count(*) FROM catalog_curated").first()[0] == len(first)


def test_search_documents(spark, odd):
    curated = exports.curated_catalog(load_clean(spark, odd))
    docs = exports.search_documents(curated).collect()
    ids = {r.show_id for r in curated.where("show_id IS NOT NULL").select("show_id").distinct().collect()}
    assert {d.show_id for d in docs} == ids and len(docs) == len(ids)
    allowed = set(curated.columns)
    for d in docs:
        assert "\n" not in d.doc
        obj = json.loads(d.doc)
        assert obj["show_id"] == d.show_id and set(obj) <= allowed
        assert all(v is not None for v in obj.values())
        if "added_date" in obj:
            assert len(obj["added_date"]) == 10
        if "release_year" in obj:
            assert isinstance(obj["release_year"], int)


def test_bulk_file_pairs_actions_and_documents(spark, sf0001):
    docs = exports.run_search_index_export(spark, sf0001)
    out = exports.write_bulk_file(docs, tempfile.mkdtemp(prefix="bulk-"), "titles")
    lines = [r.value for r in spark.read.text(out).collect()]
    assert len(lines) == 2 * docs.count()
    for action, doc in zip(lines[0::2], lines[1::2]):
        a = json.loads(action)["index"]
        assert a["_index"] == "titles" and json.loads(doc)["show_id"] == a["_id"]
