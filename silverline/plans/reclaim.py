"""Moves misfiled trips from quarantine to the month in which they ended."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.functions.quality import is_clean
from silverline.operators.periods import filter_out_of_period
from silverline.operators.refine import silver_rows
from silverline.plans.refine import RefineTargets, select_periods
from silverline.sources.tables import clear_partitions, partitions_in, write_partitions
from silverline.spec import TRIPS, RefineSpec


def refiled_trips(raw: DataFrame, spec: RefineSpec = TRIPS) -> DataFrame:
    """The out-of-period rows of ``raw``, filed under the calendar month of their dropoff.

    ``filed_year`` and ``filed_month`` keep the period they came with. ``reclaimed`` says that
    the row is clean in its new month and that ``raw`` holds that month at all.
    """
    ended = F.col(spec.timestamp)
    known = [f"{y}-{m}" for y, m in partitions_in(raw, spec.partition_by)]
    rows = filter_out_of_period(raw, spec).withColumns({"filed_year": F.col(spec.year), "filed_month": F.col(spec.month)})
    rows = rows.withColumns(
        {
            spec.year: F.lpad(F.year(ended).cast("string"), 4, "0"),
            spec.month: F.lpad(F.month(ended).cast("string"), 2, "0"),
        }
    )
    landed = F.concat_ws("-", spec.year, spec.month).isin(known)
    return rows.withColumn("reclaimed", F.coalesce(landed & is_clean(raw.schema, spec), F.lit(False)))


def reclaim(raw: DataFrame, targets: RefineTargets, spec: RefineSpec = TRIPS) -> DataFrame:
    """Adds reclaimed rows to the clean table, removes them from quarantine, and lists all misfiled rows.

    Months that gain rows are written anew from ``raw``, together with the rows they gain, and
    quarantine keeps the rest. Both follow from ``raw`` alone, so a second run, or one after a
    stop between the two writes, gives the same tables and adds no row twice. Refining a month
    again takes its reclaimed rows out; run this afterwards.
    """
    by = spec.partition_by
    rows = refiled_trips(raw, spec)
    moved = rows.filter("reclaimed").select(*raw.columns)
    gaining = partitions_in(moved, by)
    if gaining:
        clean = silver_rows(select_periods(raw, gaining, spec).unionByName(moved), spec)
        write_partitions(clean.hint("rebalance", *by), targets.silver_path, by)

    filed = rows.withColumns({spec.year: F.col("filed_year"), spec.month: F.col("filed_month")})
    left = filed.filter("NOT reclaimed").select(*raw.columns)
    write_partitions(left.hint("rebalance", *by), targets.quarantine_path, by)
    kept = set(partitions_in(left, by))
    clear_partitions(raw, targets.quarantine_path, by, [p for p in partitions_in(filed, by) if p not in kept])
    return rows.select(
        "trip_id",
        F.col("filed_year").alias(spec.year),
        F.col("filed_month").alias(spec.month),
        F.col(spec.year).alias("new_year"),
        F.col(spec.month).alias("new_month"),
        "reclaimed",
    )
