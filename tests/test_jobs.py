"""Report jobs write single-file headed CSV reports that read back."""

import csv
import glob
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from conftest import assert_same_bag
from marquee.plans import jobs
from marquee.plans.catalog_queries import load_clean
from marquee.sources.csv_io import csv_sink
from marquee.sources.tables import read_titles


def _one_csv(folder):
    parts = glob.glob(os.path.join(folder, "part-*.csv"))
    assert len(parts) == 1
    return parts[0]


def test_profile_job_writes_eight_reports(spark, sf0001):
    out = tempfile.mkdtemp(prefix="profile-")
    summary = jobs.catalog_profile_job(spark, read_titles(spark, sf0001), out)
    clean = load_clean(spark, sf0001)
    for name, build in jobs.PROFILE_REPORTS.items():
        _one_csv(os.path.join(out, name))
        expected = build(clean)
        assert_same_bag(jobs.read_report(spark, os.path.join(out, name), expected).collect(), expected.collect())
    assert summary.count() == 13
    jobs.catalog_profile_job(spark, read_titles(spark, sf0001), out)
    _one_csv(os.path.join(out, "column_summary"))


def test_trend_job_round_trips_empty_genre(spark, odd):
    out = tempfile.mkdtemp(prefix="trends-")
    prevalence = jobs.genre_duration_trend_job(spark, read_titles(spark, odd), out)
    back = jobs.read_report(spark, os.path.join(out, "yearly_genre_prevalence"), prevalence)
    assert_same_bag(back.collect(), prevalence.collect())


def test_country_job(spark, sf0001):
    out = tempfile.mkdtemp(prefix="countries-")
    totals = jobs.country_contribution_job(spark, read_titles(spark, sf0001), out)
    back = jobs.read_report(spark, os.path.join(out, "country_contribution"), totals)
    assert_same_bag(back.collect(), totals.collect())


def test_duration_job_writes_summary_and_audit(spark, sf0001):
    out = tempfile.mkdtemp(prefix="durations-")
    summary = jobs.duration_imputation_job(spark, read_titles(spark, sf0001), out)
    assert {r.Type for r in summary.collect()} == {"Movies", "TV Shows"}
    assert os.path.isdir(os.path.join(out, "imputation_audit"))


def test_reports_run_lists_every_report(spark, sf0001):
    base = tempfile.mkdtemp(prefix="run-")
    listing = {r.report: r.rows for r in jobs.catalog_reports_run(
        spark, f"{sf0001}/titles.parquet", f"{sf0001}/rating_guide.parquet", f"{base}/reports", f"{base}/work"
    ).collect()}
    assert len(listing) == 18 and listing["dataset_overview"] == 1 and listing["duration_summary"] == 2
    for name in listing:
        _one_csv(os.path.join(base, "reports", name))


def test_reports_run_fails_without_partial_output(spark, sf0001):
    base = tempfile.mkdtemp(prefix="run-missing-")
    with pytest.raises(AnalysisException):
        jobs.catalog_reports_run(spark, f"{base}/absent.parquet", f"{sf0001}/rating_guide.parquet", f"{base}/reports", f"{base}/work")
    assert not os.path.exists(os.path.join(base, "reports"))


def test_sink_refuses_existing_folder(spark, sf0001):
    from marquee.sources.csv_io import csv_sink

    folder = tempfile.mkdtemp(prefix="keep-")
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not ours")
    with pytest.raises(AnalysisException):
        csv_sink(spark.range(3), folder)
    assert os.path.exists(os.path.join(folder, "notes.txt"))


def test_jobs_leave_other_files_alone(spark, sf0001):
    out = tempfile.mkdtemp(prefix="shared-out-")
    with open(os.path.join(out, "notes.txt"), "w") as fh:
        fh.write("not ours")
    jobs.country_contribution_job(spark, read_titles(spark, sf0001), out)
    jobs.country_contribution_job(spark, read_titles(spark, sf0001), out)
    assert os.path.exists(os.path.join(out, "notes.txt"))


def test_reports_from_csv_keep_their_order(spark, odd):
    base = tempfile.mkdtemp(prefix="run-csv-")
    csv_sink(read_titles(spark, odd), f"{base}/titles")
    run = lambda path, kind: {
        r.report: r.rows
        for r in jobs.catalog_reports_run(spark, path, f"{odd}/rating_guide.parquet", f"{base}/{kind}", f"{base}/work", kind).collect()
    }
    assert run(f"{base}/titles", "csv") == run(f"{odd}/titles.parquet", "parquet")
    with open(_one_csv(f"{base}/csv/country_contribution"), newline="") as file:
        totals = [int(row["total_titles"]) for row in csv.DictReader(file)]
    with open(_one_csv(f"{base}/csv/yearly_genre_prevalence"), newline="") as file:
        ranks = [(int(row["year_added"]), int(row["rank"])) for row in csv.DictReader(file)]
    assert len(totals) > 1 and totals == sorted(totals, reverse=True)
    assert len(ranks) > 1 and ranks == sorted(ranks)
