"""Named queries that run the refinement and its sinks over ``trip_records``.

Each run writes under a fresh folder of the session's shared work root
(``spark.checkpoint.dir``) and returns what it wrote, read back lazily.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from silverline.operators.periods import filter_out_of_period
from silverline.operators.refine import silver_rows
from silverline.plans.reclaim import reclaim
from silverline.plans.refine import (
    RefineTargets,
    read_null_profile,
    read_quarantine,
    read_silver,
    refine,
    silver_schema,
)
from silverline.plans.trip_queries import NULL_PROFILE_BY_PERIOD_SQL, raw_trips
from silverline.sources.catalog import register_table
from silverline.sources.tables import new_run_folder, write_partitions
from silverline.spec import TRIPS

# Periods a backfill re-runs when none are named.
DEFAULT_BACKFILL = ("2023-12", "2024-02")


def _database(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def refine_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full run: quarantine and clean partitions written, clean table registered; per-period counts."""
    root = new_run_folder(spark, "refine")
    return refine(
        spark, raw_trips(spark, tables_dir), RefineTargets.under(root, _database("lake")), partitioned_input=False
    )


def refine_null_profile_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full run, then the NULL profile it recorded per period in its metrics table.

    The run counts NULLs of the required columns over all raw rows of each period in the
    same pass as its routing counts, so the recorded profile equals the raw one.
    """
    targets = RefineTargets.under(new_run_folder(spark, "refine-nulls"))
    refine(spark, raw_trips(spark, tables_dir), targets, partitioned_input=False)
    return read_null_profile(spark, targets.metrics_path)


# The recorded profile is the raw table's profile per period.
REFINE_NULL_PROFILE_BY_PERIOD_SQL = NULL_PROFILE_BY_PERIOD_SQL


REFINE_TRIPS_SQL = """
WITH routed AS (
    SELECT *, CAST(tpep_dropoff_datetime AS DATE) BETWEEN try_cast(year || '-' || month || '-01' AS DATE) - 2
           AND last_day(try_cast(year || '-' || month || '-01' AS DATE)) + 2 AS t
    FROM trip_records
)
SELECT year, month, count(*) AS total_count,
       CAST(count(*) FILTER (WHERE t) AS BIGINT) AS valid_count,
       CAST(count(*) FILTER (WHERE NOT t) AS BIGINT) AS invalid_count,
       CAST(count(*) FILTER (WHERE t IS NULL) AS BIGINT) AS unrouted_count,
       CAST(count(*) FILTER (WHERE t
            AND VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
            AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
            AND total_amount IS NOT NULL AND NOT isnan(total_amount)
            AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
            AND trip_distance > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime) AS BIGINT) AS clean_count
FROM routed GROUP BY ALL"""


def backfill_periods(spark: SparkSession, tables_dir: str, periods: tuple[str, ...] = DEFAULT_BACKFILL) -> DataFrame:
    """Refines all periods, then the named ones again, which replaces just their partitions."""
    targets = RefineTargets.under(new_run_folder(spark, "backfill"))
    raw = raw_trips(spark, tables_dir)
    refine(spark, raw, targets, partitioned_input=False)
    return refine(spark, raw, targets, periods=list(periods), partitioned_input=False)


BACKFILL_PERIODS_SQL = (
    REFINE_TRIPS_SQL.replace("FROM trip_records", "FROM trip_records WHERE year || '-' || month IN ('2023-12', '2024-02')")
)


def reclaim_quarantined_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full run, then misfiled trips moved from quarantine to the clean table; where each belongs."""
    targets = RefineTargets.under(new_run_folder(spark, "reclaim"))
    raw = raw_trips(spark, tables_dir)
    refine(spark, raw, targets, partitioned_input=False)
    return reclaim(raw, targets)


RECLAIM_QUARANTINED_TRIPS_SQL = """
WITH misfiled AS (
    SELECT *, strftime(tpep_dropoff_datetime, '%Y') AS new_year, strftime(tpep_dropoff_datetime, '%m') AS new_month
    FROM trip_records
    WHERE CAST(tpep_dropoff_datetime AS DATE) < CAST(year || '-' || month || '-01' AS DATE) - 2
       OR CAST(tpep_dropoff_datetime AS DATE) > last_day(CAST(year || '-' || month || '-01' AS DATE)) + 2
)
SELECT trip_id, year, month, new_year, new_month,
       (new_year, new_month) IN (SELECT (year, month) FROM trip_records)
       AND VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
       AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
       AND total_amount IS NOT NULL AND NOT isnan(total_amount)
       AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
       AND coalesce(trip_distance > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime, false) AS reclaimed
FROM misfiled"""


def write_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-period rows written to an empty quarantine folder by period, read back."""
    raw = raw_trips(spark, tables_dir)
    path = new_run_folder(spark, "quarantine")
    write_partitions(filter_out_of_period(raw).hint("rebalance", *TRIPS.partition_by), path, TRIPS.partition_by)
    return read_quarantine(spark, path, raw.schema).select(*raw.columns)


def write_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean labelled rows written as the partitioned clean table, read back."""
    raw = raw_trips(spark, tables_dir)
    rows = silver_rows(raw)
    path = new_run_folder(spark, "silver")
    write_partitions(rows.hint("rebalance", *TRIPS.partition_by), path, TRIPS.partition_by)
    return read_silver(spark, path, raw.schema).select(*rows.columns)


def register_silver_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows written, the folder registered as ``silver_trips``; its registered columns."""
    raw = raw_trips(spark, tables_dir)
    path = new_run_folder(spark, "silver")
    write_partitions(silver_rows(raw).hint("rebalance", *TRIPS.partition_by), path, TRIPS.partition_by)
    return register_table(spark, path, "silver_trips", _database("lake"), TRIPS.partition_by, silver_schema(raw.schema))


REGISTER_SILVER_TABLE_SQL = """
SELECT column_name, data_type, is_partition FROM catalog_columns WHERE table_name = 'silver_trips'"""
