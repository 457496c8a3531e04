"""Splitting raw rows by their period test: in period, out of period (quarantine), unrouted.

All steps are narrow filters or single-pass aggregates with map-side partial aggregation,
so they need no shuffle beyond a tiny per-period exchange.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.functions.periods import month_of, period_first_day, range_end, range_start
from silverline.functions.quality import in_period
from silverline.spec import TRIPS, RefineSpec


def with_period_bounds(df: DataFrame, spec: RefineSpec = TRIPS) -> DataFrame:
    """Adds ``range_start`` and ``range_end``: the first and last accepted dropoff dates."""
    return df.withColumns(
        {
            "range_start": range_start(spec.year, spec.month, spec.slack_days),
            "range_end": range_end(spec.year, spec.month, spec.slack_days),
        }
    )


def select_due_period(df: DataFrame, as_of, lag_months: int = 2, spec: RefineSpec = TRIPS) -> DataFrame:
    """Rows of the period due on the run date ``as_of``: ``lag_months`` calendar months
    before its month. The period is computed once as literals, so on a table partitioned by
    period this is a partition filter and other periods are never listed or read."""
    when = as_of if isinstance(as_of, date) else date.fromisoformat(str(as_of)[:10])
    index = when.year * 12 + (when.month - 1) - lag_months
    year, month = f"{index // 12:04d}", f"{index % 12 + 1:02d}"
    return df.filter((F.col(spec.year) == year) & (F.col(spec.month) == month))


def filter_in_period(df: DataFrame, spec: RefineSpec = TRIPS) -> DataFrame:
    """Rows whose period test is TRUE."""
    return df.filter(in_period(spec))


def filter_out_of_period(df: DataFrame, spec: RefineSpec = TRIPS) -> DataFrame:
    """Rows whose period test is FALSE: the rows to quarantine."""
    return df.filter(~in_period(spec))


def filter_unrouted(df: DataFrame, spec: RefineSpec = TRIPS) -> DataFrame:
    """Rows whose period test is NULL: they reach neither the clean table nor quarantine."""
    return df.filter(in_period(spec).isNull())


def split_counts(df: DataFrame, spec: RefineSpec = TRIPS) -> DataFrame:
    """One row: valid_count, invalid_count and unrouted_count; zeros on empty input."""
    test = in_period(spec)
    return df.agg(
        F.count_if(test).alias("valid_count"),
        F.count_if(~test).alias("invalid_count"),
        F.count_if(test.isNull()).alias("unrouted_count"),
    )


def quarantine_by_side(df: DataFrame, spec: RefineSpec = TRIPS) -> DataFrame:
    """Per period with quarantined rows: how many dropped off too early and too late."""
    d = F.to_date(F.col(spec.timestamp))
    early = d < range_start(spec.year, spec.month, spec.slack_days)
    late = d > range_end(spec.year, spec.month, spec.slack_days)
    return (
        df.filter(early | late)
        .groupBy(spec.year, spec.month)
        .agg(F.count_if(early).alias("early_count"), F.count_if(late).alias("late_count"))
    )


def quarantine_dropoff_months(df: DataFrame, spec: RefineSpec = TRIPS) -> DataFrame:
    """Quarantined rows counted by file period and the calendar month of the dropoff."""
    return (
        filter_out_of_period(df, spec)
        .groupBy(spec.year, spec.month, month_of(spec.timestamp).alias("dropoff_month"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def cross_period_counts(clean: DataFrame, spec: RefineSpec = TRIPS) -> DataFrame:
    """Per period of clean rows: dropoffs in the slack days before and after the month."""
    d = F.to_date(F.col(spec.timestamp))
    first = period_first_day(spec.year, spec.month)
    return clean.groupBy(spec.year, spec.month).agg(
        F.count_if(d < first).alias("before_count"),
        F.count_if(d > F.last_day(first)).alias("after_count"),
        F.count(F.lit(1)).alias("clean_count"),
    )
