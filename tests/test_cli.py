"""The command-line entry runs the scheduled jobs."""

import os
import tempfile

from marquee.__main__ import main


def test_reports_command(spark, sf0001):
    base = tempfile.mkdtemp(prefix="cli-")
    code = main([
        "reports", "--titles", f"{sf0001}/titles.parquet", "--guide", f"{sf0001}/rating_guide.parquet",
        "--out", f"{base}/out", "--work", f"{base}/work",
    ])
    assert code == 0 and os.path.isdir(f"{base}/out/yearly_genre_prevalence")


def test_merge_and_ingest_commands(spark, sf0001):
    base = tempfile.mkdtemp(prefix="cli-")
    assert main(["merge", "--titles", f"{sf0001}/titles.parquet", "--updates", f"{sf0001}/title_updates.parquet", "--out", f"{base}/m"]) == 0
    assert spark.read.parquet(f"{base}/m/current_catalog").count() > 0
    assert main(["ingest", "--lines", f"{sf0001}/catalog_csv.parquet", "--out", f"{base}/i"]) == 0
    first = spark.read.parquet(f"{base}/i/records").count()
    assert main(["ingest", "--lines", f"{sf0001}/catalog_csv.parquet", "--out", f"{base}/i"]) == 0
    assert spark.read.parquet(f"{base}/i/records").count() == first > 0


def test_upsert_stream_command(spark, sf0001):
    from marquee.plans.feed import stream_source
    from marquee.streaming.catalog_upserts import current_catalog

    base = tempfile.mkdtemp(prefix="cli-stream-")
    source = stream_source(f"{sf0001}/title_updates.parquet")
    args = ["upsert-stream", "--source", source, "--table", f"{base}/t", "--checkpoint", f"{base}/c"]
    assert main(args) == 0
    first = sorted(map(tuple, current_catalog(spark, f"{base}/t").collect()))
    assert main(args) == 0
    assert sorted(map(tuple, current_catalog(spark, f"{base}/t").collect())) == first and first
