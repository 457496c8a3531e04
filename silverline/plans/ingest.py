"""The scheduled monthly ingest: pick each run's due period, land and audit its source file,
refresh the raw table's partitions, then refine the landed periods.

Runs are processed together: many runs share a due period, and landing is idempotent, so
each distinct due period is landed once. The list of due periods is calendar metadata (one
entry per month of run history) and is handled on the driver; all row work runs on Spark.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.plans.ingest_queries import due_periods
from silverline.plans.refine import RefineTargets, refine
from silverline.sources.catalog import qualified, register_table, scan_table, sync_partitions
from silverline.sources.landing import audit_files, available_periods, land_monthly, parse_period, source_path
from silverline.sources.tables import write_partitions
from silverline.spec import TRIPS, RefineSpec

log = logging.getLogger(__name__)


def monthly_ingest(
    spark: SparkSession,
    runs: DataFrame,
    source_template: str,
    raw_path: str,
    database: str,
    raw_table: str = "bronze_trips",
    refine_targets: RefineTargets | None = None,
    spec: RefineSpec = TRIPS,
    lag_months: int = 2,
    receipts_path: str | None = None,
) -> DataFrame:
    """Ingests the due period of every run in ``runs`` (``run_id``, ``fired_at``).

    Once the raw table is registered, later files are fitted to its schema, and one that does
    not fit raises before anything is replaced. Every landed file's audit receipt is written,
    by period, to ``receipts_path`` (by default the raw folder's name with ``_receipts``).

    Returns one row per run: run_id, year_month and landed_rows, the rows landed for that
    period (0 when no source file exists for it).
    """
    due = due_periods(runs, "fired_at", lag_months)
    wanted = sorted(r[0] for r in due.select("year_month").distinct().collect())
    present = available_periods(spark, source_template, wanted)
    log.info("due periods %s, with source files %s", wanted, present)

    name = qualified(database, raw_table)
    counts = {}
    if present:
        schema = scan_table(spark, name).schema if spark.catalog.tableExists(name) else None
        counts = land_monthly(spark, source_template, present, raw_path, spec.partition_by, schema)
        receipts = audit_files(spark, {p: source_path(source_template, p) for p in present})
        period = F.split("year_month", "-")
        write_partitions(
            receipts.withColumns({"year": period[0], "month": period[1]}), receipts_path or f"{raw_path.rstrip('/')}_receipts"
        )
        if spark.catalog.tableExists(name):
            added = sync_partitions(spark, name, spec.partition_by)
            log.info("registered new raw partitions %s", [tuple(r) for r in added.collect()])
        else:
            register_table(spark, raw_path, raw_table, database, spec.partition_by)
        if refine_targets is not None:
            refine(spark, scan_table(spark, name), refine_targets, spec, present)

    landed = spark.createDataFrame(
        [(p, counts[parse_period(p)]) for p in present], "year_month string, landed_rows bigint"
    )
    return due.join(landed, "year_month", "left").select(
        "run_id", "year_month", F.coalesce("landed_rows", F.lit(0)).cast("long").alias("landed_rows")
    )
