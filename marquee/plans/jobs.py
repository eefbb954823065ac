"""Report jobs: compute a family of reports and write each as headed CSV.

A job writes each report into a subfolder of the given output folder that
it names itself (the report's name) and replaces only that subfolder on a
rerun; the output folder itself and anything else in it are left alone.

Every report is one lazy aggregate; a job runs one write per report (row
counts, when listed, are observed during that write), never a driver-side
loop over data.  ``catalog_reports_run`` reads the raw catalog once: it writes the
cleaned catalog as a Parquet table in the job's work folder and computes
every report from that table, which also cuts the lineage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.plans import countries, durations, genres, profiling, ratings
from marquee.plans.populations import clean_catalog
from marquee.sources.csv_io import csv_scan, csv_sink, csv_sink_single
from marquee.sources.tables import read_titles, table_path
from marquee.sources.workspace import job_dir

PROFILE_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "dataset_overview": profiling.dataset_overview,
    "column_summary": profiling.column_summary,
    "release_year_stats": profiling.release_year_stats,
    "movie_minutes_stats": profiling.movie_minutes_stats,
    "tv_seasons_stats": profiling.tv_seasons_stats,
    "feature_medians": profiling.feature_medians,
    "top_ratings": profiling.top_ratings,
    "top_genres": profiling.top_genres,
}

TREND_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "data_quality_summary": profiling.data_quality_summary,
    "yearly_genre_prevalence": genres.yearly_genre_prevalence,
    "movie_duration_trends": genres.movie_duration_trends,
    "tv_duration_trends": genres.tv_duration_trends,
}


#: Row order of report files: column and whether it ascends.
REPORT_ORDER: dict[str, dict[str, bool]] = {
    "country_contribution": {"total_titles": False, "country": True},
    "country_by_type": {"total_titles": False, "country": True, "type": True},
    "yearly_genre_prevalence": {"year_added": True, "rank": True},
    "movie_duration_trends": {"year_added": True, "titles": False, "genre": True},
    "tv_duration_trends": {"year_added": True, "titles": False, "genre": True},
}


def report_order(name: str) -> list[Column]:
    """Sort columns of the report ``name``; none if its order is free."""
    return [F.col(c).asc() if up else F.col(c).desc() for c, up in REPORT_ORDER.get(name, {}).items()]


def read_report(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a written report back with the schema of the DataFrame it came
    from."""
    return csv_scan(spark, path, like.schema)


def write_reports(clean: DataFrame, reports: dict[str, Callable[[DataFrame], DataFrame]], out_dir: str) -> dict[str, DataFrame]:
    """Write each report to ``out_dir/<name>`` as one headed CSV file,
    replacing earlier output; returns the written reports."""
    written = {}
    for name, build in reports.items():
        df, path = build(clean), os.path.join(out_dir, name)
        csv_sink_single(df, path, report_order(name), mode="overwrite")
        written[name] = read_report(clean.sparkSession, path, df)
    return written


def catalog_profile_job(spark: SparkSession, titles: DataFrame, out_dir: str) -> DataFrame:
    """Write the eight profiling reports; returns the column summary."""
    built = write_reports(clean_catalog(titles), PROFILE_REPORTS, out_dir)
    return built["column_summary"]


def genre_duration_trend_job(spark: SparkSession, titles: DataFrame, out_dir: str) -> DataFrame:
    """Write the data-quality summary, yearly genre prevalence and the two
    duration trends; returns the genre prevalence."""
    built = write_reports(clean_catalog(titles), TREND_REPORTS, out_dir)
    return built["yearly_genre_prevalence"]


def duration_imputation_job(spark: SparkSession, titles: DataFrame, out_dir: str) -> DataFrame:
    """Fill missing durations with the type mode, write the imputation audit
    and the duration summary as headed CSV; returns the summary."""
    reports = {"imputation_audit": durations.imputation_audit, "duration_summary": durations.duration_summary}
    return write_reports(clean_catalog(titles), reports, out_dir)["duration_summary"]


def country_contribution_job(spark: SparkSession, titles: DataFrame, out_dir: str) -> DataFrame:
    """Write country totals and totals by type as headed CSV folders (any
    number of part files); returns the country totals."""
    clean = clean_catalog(titles)
    totals = countries.country_contribution(clean)
    reports = {"country_contribution": totals, "country_by_type": countries.country_by_type(clean)}
    for name, report in reports.items():
        csv_sink(report.orderBy(*report_order(name)), os.path.join(out_dir, name), mode="overwrite")
    return read_report(spark, os.path.join(out_dir, "country_contribution"), totals)


def all_reports(guide: DataFrame) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Every catalog report of the full run, by name."""
    reports = dict(PROFILE_REPORTS)
    reports.update(
        {
            "duration_summary": durations.duration_summary,
            "data_quality_summary": profiling.data_quality_summary,
            "yearly_genre_prevalence": genres.yearly_genre_prevalence,
            "movie_duration_trends": genres.movie_duration_trends,
            "tv_duration_trends": genres.tv_duration_trends,
            "country_contribution": countries.country_contribution,
            "country_by_type": countries.country_by_type,
            "type_counts": ratings.type_counts,
            "rating_distribution": ratings.rating_distribution,
            "audience_share": lambda clean: ratings.audience_share(clean, guide),
        }
    )
    return reports


def catalog_reports_run(
    spark: SparkSession, titles_path: str, guide_path: str, out_dir: str, work_dir: str, titles_format: str = "parquet"
) -> DataFrame:
    """Read the raw catalog once, write every report into its own folder
    under ``out_dir`` and return ``(report, rows)``.  The catalog is Parquet,
    or headed CSV if ``titles_format`` is ``csv``.

    Both inputs are resolved before anything is written, so a missing input
    fails the run without partial output.  Each report folder is replaced
    on rerun.
    """
    from marquee.sources.tables import CATALOG_SCHEMA, RATING_GUIDE_SCHEMA

    raw = csv_scan(spark, titles_path, CATALOG_SCHEMA) if titles_format == "csv" else spark.read.parquet(titles_path)
    guide_raw = spark.read.parquet(guide_path)
    titles = raw.select(*[F.col(f.name).cast(f.dataType) for f in CATALOG_SCHEMA.fields])
    guide = guide_raw.select(*[F.col(f.name).cast(f.dataType) for f in RATING_GUIDE_SCHEMA.fields])
    clean_path = os.path.join(work_dir, "clean_catalog")
    clean_catalog(titles).write.mode("overwrite").parquet(clean_path)
    clean = spark.read.parquet(clean_path)
    listing = []
    for name, build in all_reports(guide).items():
        # The row count is an observed metric of the write itself, so each
        # report costs one action.
        seen = Observation(name)
        report = build(clean).observe(seen, F.count(F.lit(1)).alias("rows"))
        csv_sink_single(report, os.path.join(out_dir, name), report_order(name), mode="overwrite")
        listing.append((name, int(seen.get["rows"])))
    return spark.createDataFrame(listing, "report string, rows bigint")


def run_catalog_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_profile_job(spark, read_titles(spark, tables_dir), job_dir(spark, "catalog_profile_job", tables_dir))


def run_genre_duration_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_duration_trend_job(
        spark, read_titles(spark, tables_dir), job_dir(spark, "genre_duration_trend_job", tables_dir)
    )


def run_duration_imputation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_imputation_job(
        spark, read_titles(spark, tables_dir), job_dir(spark, "duration_imputation_job", tables_dir)
    )


def run_country_contribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_contribution_job(
        spark, read_titles(spark, tables_dir), job_dir(spark, "country_contribution_job", tables_dir)
    )


def run_catalog_reports_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = job_dir(spark, "catalog_reports_run", tables_dir)
    return catalog_reports_run(
        spark,
        table_path(tables_dir, "titles"),
        table_path(tables_dir, "rating_guide"),
        os.path.join(base, "reports"),
        os.path.join(base, "work"),
    )
