"""Progress of jobs outlives the session that made it."""

import os
import subprocess
import sys

RUN = """
import sys
from pyspark.sql import SparkSession
from marquee.plans.feed import run_title_changes_upsert_stream
from marquee.plans.ingest import run_catalog_csv_ingest
spark = (
    SparkSession.builder.master("local[4]")
    .config("spark.ui.enabled", "false")
    .config("spark.sql.shuffle.partitions", "4")
    .config("spark.checkpoint.dir", sys.argv[1])
    .getOrCreate()
)
print(run_title_changes_upsert_stream(spark, sys.argv[2]).count(), run_catalog_csv_ingest(spark, sys.argv[2]).count())
"""


def _files(folder):
    return {
        os.path.join(d, f)
        for d, _, names in os.walk(os.path.join(folder, "marquee-jobs"))
        for f in names
        if f.startswith("part-") and os.path.getsize(os.path.join(d, f)) and ("log" in d or "records" in d)
    }


def test_second_session_processes_nothing_again(tmp_path, sf0001):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    run = lambda: subprocess.run(
        [sys.executable, "-c", RUN, str(tmp_path), sf0001], cwd=root, capture_output=True, text=True, check=True, timeout=300
    ).stdout.split()[-2:]
    first = run()
    logs = {f for f in _files(tmp_path) if f"{os.sep}log{os.sep}" in f}
    assert logs and run() == first
    assert {f for f in _files(tmp_path) if f"{os.sep}log{os.sep}" in f} == logs
