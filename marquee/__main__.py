"""Command-line entry for scheduled catalog jobs.

    spark-submit -m marquee reports --titles T --guide G --out OUT --work WORK
    python -m marquee merge --titles T --updates U --out OUT
    python -m marquee ingest --lines L --out OUT
    python -m marquee upsert-stream --source DIR --table TABLE --checkpoint CKPT

Session settings come from ``spark-submit`` / ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _spark() -> SparkSession:
    return SparkSession.builder.appName("marquee").getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marquee", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("reports", help="write every catalog report, one folder each")
    p.add_argument("--titles", required=True)
    p.add_argument("--titles-format", choices=["parquet", "csv"], default="parquet")
    p.add_argument("--guide", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--work", required=True)

    p = sub.add_parser("merge", help="apply the change feed to the snapshot")
    p.add_argument("--titles", required=True)
    p.add_argument("--updates", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("ingest", help="ingest new raw export files (lines table)")
    p.add_argument("--lines", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("upsert-stream", help="apply new change-feed files to the current catalog")
    p.add_argument("--source", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--max-files-per-trigger", type=int, default=None)

    args = parser.parse_args(argv)
    spark = _spark()
    if args.command == "reports":
        from marquee.plans.jobs import catalog_reports_run

        catalog_reports_run(spark, args.titles, args.guide, args.out, args.work, args.titles_format).show(truncate=False)
    elif args.command == "merge":
        from marquee.plans.feed import merge_job
        from marquee.sources.tables import CATALOG_SCHEMA, UPDATES_SCHEMA
        from marquee.operators.relational import cast_columns

        titles = cast_columns(spark.read.parquet(args.titles), CATALOG_SCHEMA)
        updates = cast_columns(spark.read.parquet(args.updates), UPDATES_SCHEMA)
        merge_job(spark, titles, updates, args.out)
    elif args.command == "ingest":
        from marquee.plans.ingest import ingest_export_files
        from marquee.operators.relational import cast_columns
        from marquee.sources.tables import CSV_LINES_SCHEMA

        ingest_export_files(spark, cast_columns(spark.read.parquet(args.lines), CSV_LINES_SCHEMA), args.out)
    elif args.command == "upsert-stream":
        from marquee.streaming.catalog_upserts import run_upsert_stream

        run_upsert_stream(spark, args.source, args.table, args.checkpoint, args.max_files_per_trigger)
    return 0


if __name__ == "__main__":
    sys.exit(main())
