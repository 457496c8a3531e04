"""Command line for the scheduled jobs, for ``spark-submit`` or ``python -m silverline``.

    python -m silverline land     --source 's3://in/trips_{year_month}.parquet' --raw s3://lake/bronze --periods 2024-01
    python -m silverline refine   --raw-table lake.bronze_trips --out s3://lake/refined --database lake [--periods 2024-01]
    python -m silverline incremental --raw s3://lake/bronze --out s3://lake/refined --checkpoint s3://lake/_ckpt/refine
    python -m silverline ingest   --runs s3://ops/ingest_runs --source '...{year_month}...' --raw s3://lake/bronze --database lake --out s3://lake/refined
    python -m silverline refresh  --path s3://lake/bronze --table bronze_trips --database lake

Each command prints a small summary (per-period counts, added partitions, drift rows).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _periods(text: str | None) -> list[str] | None:
    return [p.strip() for p in text.split(",") if p.strip()] if text else None


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="silverline", description="Monthly trip refinement jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)

    land = sub.add_parser("land", help="land monthly source files in the raw table")
    land.add_argument("--source", required=True, help="path template with {year_month}")
    land.add_argument("--raw", required=True, help="raw table folder")
    land.add_argument("--periods", required=True, help="comma-separated YYYY-MM periods")
    land.add_argument("--raw-table", help="registered raw table, database.table, whose schema the files must fit")

    refine = sub.add_parser("refine", help="refine raw rows into quarantine and clean tables")
    refine.add_argument("--raw-table", required=True, help="registered raw table, database.table")
    refine.add_argument("--out", required=True, help="folder for silver/, quarantine/ and metrics/")
    refine.add_argument("--database", help="catalog database for the clean table")
    refine.add_argument("--periods", help="comma-separated YYYY-MM periods (default: all)")

    inc = sub.add_parser("incremental", help="refine only periods with newly arrived raw files")
    inc.add_argument("--raw", required=True, help="raw table folder, partitioned by year and month")
    inc.add_argument("--raw-table", help="registered raw table, database.table, whose schema the files have")
    inc.add_argument("--out", required=True)
    inc.add_argument("--checkpoint", required=True)
    inc.add_argument("--database")

    ingest = sub.add_parser("ingest", help="land, audit, register and refine each run's due period")
    ingest.add_argument("--runs", required=True, help="Parquet of run_id, fired_at")
    ingest.add_argument("--source", required=True)
    ingest.add_argument("--raw", required=True)
    ingest.add_argument("--database", required=True)
    ingest.add_argument("--out", help="refine the landed periods into this folder")
    ingest.add_argument("--receipts", help="folder for audit receipts (default: the raw folder's name with _receipts)")

    refresh = sub.add_parser("refresh", help="register or sync a table folder and report drift")
    refresh.add_argument("--path", required=True)
    refresh.add_argument("--table", required=True)
    refresh.add_argument("--database", default="default")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"silverline-{args.command}").getOrCreate()

    if args.command == "land":
        from silverline.sources.landing import land_monthly

        schema = spark.table(args.raw_table).schema if args.raw_table else None
        landed = land_monthly(spark, args.source, _periods(args.periods), args.raw, schema=schema)
        print("landed", ", ".join(f"{y}-{m}" for y, m in landed))
    elif args.command == "refine":
        from silverline.plans.refine import RefineTargets, refine
        from silverline.sources.catalog import scan_table

        targets = RefineTargets.under(args.out, args.database)
        refine(spark, scan_table(spark, args.raw_table), targets, periods=_periods(args.periods)).show(1000, False)
    elif args.command == "incremental":
        from silverline.plans.refine import RefineTargets
        from silverline.streaming.refine_stream import refine_incremental

        schema = spark.table(args.raw_table).schema if args.raw_table else spark.read.parquet(args.raw).schema
        targets = RefineTargets.under(args.out, args.database)
        refine_incremental(spark, args.raw, schema, targets, args.checkpoint).show(1000, False)
    elif args.command == "ingest":
        from silverline.plans.ingest import monthly_ingest
        from silverline.plans.refine import RefineTargets

        targets = RefineTargets.under(args.out) if args.out else None
        runs = spark.read.parquet(args.runs)
        result = monthly_ingest(spark, runs, args.source, args.raw, args.database, refine_targets=targets, receipts_path=args.receipts)
        result.groupBy("year_month", "landed_rows").count().orderBy("year_month").show(1000, False)
    elif args.command == "refresh":
        from silverline.plans.catalog_refresh import refresh_table

        result = refresh_table(spark, args.path, args.table, args.database)
        print("added partitions:", [tuple(r) for r in result.added_partitions.collect()])
        result.drift.show(1000, False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
