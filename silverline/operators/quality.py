"""Completeness, cleaning rules and data-quality profiles of raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.functions.quality import in_period, is_complete, is_float_column, is_missing, outcome, rule_passes, rules_pass
from silverline.spec import CLEAN, INCOMPLETE, QUARANTINED, RULE_FAILED, TRIPS, UNROUTED, RefineSpec, Rule


def drop_incomplete(df: DataFrame, required: tuple[str, ...] = TRIPS.required) -> DataFrame:
    """Drops rows with NULL, or NaN in a floating-point column, in any required column."""
    return df.filter(is_complete(df.schema, required))


def apply_rules(df: DataFrame, rules: tuple[Rule, ...] = TRIPS.rules) -> DataFrame:
    """Keeps rows for which every rule is TRUE; a NULL rule result drops the row."""
    return df.filter(rules_pass(rules))


def null_profile(df: DataFrame, columns: tuple[str, ...] = TRIPS.required, by: tuple[str, ...] = ()) -> DataFrame:
    """NULL count of each column under the column's own name; NaN is a value, not NULL.

    Without ``by`` the result is one row, zeros on empty input. With ``by`` there is one row
    per group, and a ``row_count`` column.
    """
    counts = [F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    if not by:
        return df.agg(*counts)
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("row_count"), *counts)


def clean_count(clean: DataFrame) -> DataFrame:
    """One row: the number of rows in ``clean``."""
    return clean.agg(F.count(F.lit(1)).alias("clean_count"))


def outcome_counts(df: DataFrame, spec: RefineSpec = TRIPS, by: tuple[str, ...] | None = None) -> DataFrame:
    """Per period, how many raw rows take each outcome, plus total_count.

    One pass and one aggregate: the outcome is a CASE expression evaluated per row, and the
    five counts are partial-aggregated map-side before a per-period exchange.
    """
    by = spec.partition_by if by is None else by
    o = outcome(df.schema, spec)
    return df.groupBy(*by).agg(
        F.count_if(o == F.lit(UNROUTED)).alias("unrouted_count"),
        F.count_if(o == F.lit(QUARANTINED)).alias("quarantined_count"),
        F.count_if(o == F.lit(INCOMPLETE)).alias("incomplete_count"),
        F.count_if(o == F.lit(RULE_FAILED)).alias("rule_failed_count"),
        F.count_if(o == F.lit(CLEAN)).alias("clean_count"),
        F.count(F.lit(1)).alias("total_count"),
    )


def routing_counts(df: DataFrame, spec: RefineSpec = TRIPS, with_nulls: bool = False) -> DataFrame:
    """Per period: total, valid, invalid, unrouted and clean counts of a refinement run.

    With ``with_nulls`` the NULL count of every required column over all rows is added,
    so one pass gives both the routing metrics and the null profile.
    """
    test = in_period(spec)
    clean = F.coalesce(test, F.lit(False)) & is_complete(df.schema, spec.required) & rules_pass(spec.rules)
    aggs = [
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(test).alias("valid_count"),
        F.count_if(~test).alias("invalid_count"),
        F.count_if(test.isNull()).alias("unrouted_count"),
        F.count_if(clean).alias("clean_count"),
    ]
    if with_nulls:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in spec.required]
    return df.groupBy(*spec.partition_by).agg(*aggs)


def rule_failure_counts(df: DataFrame, spec: RefineSpec = TRIPS) -> DataFrame:
    """Per period and rule: in-period complete rows failing that rule (zeros included)."""
    candidates = df.filter(in_period(spec) & is_complete(df.schema, spec.required))
    wide = candidates.groupBy(*spec.partition_by).agg(
        *[F.count_if(~rule_passes(r)).alias(r.name) for r in spec.rules]
    )
    return wide.unpivot(list(spec.partition_by), [r.name for r in spec.rules], "rule", "failures")


def incomplete_by_column(df: DataFrame, spec: RefineSpec = TRIPS) -> DataFrame:
    """Per period and required column: in-period rows NULL or NaN there (non-zero only)."""
    schema = df.schema
    aggs = []
    for c in spec.required:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        nan = F.count_if(F.isnan(F.col(c))) if is_float_column(schema, c) else F.lit(0).cast("long")
        aggs.append(nan.alias(f"{c}__nan"))
    wide = filter_in_period_with_gap(df, spec).groupBy(*spec.partition_by).agg(*aggs)
    stacked = wide.select(
        *spec.partition_by,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__null").alias("null_count"),
                        F.col(f"{c}__nan").alias("nan_count"),
                    )
                    for c in spec.required
                ]
            )
        ).alias("g"),
    )
    return stacked.select(*spec.partition_by, "g.*").filter(F.col("null_count") + F.col("nan_count") > 0)


def filter_in_period_with_gap(df: DataFrame, spec: RefineSpec = TRIPS) -> DataFrame:
    """In-period rows with at least one required column missing."""
    schema = df.schema
    gap = F.lit(False)
    for c in spec.required:
        gap = gap | is_missing(schema, c)
    return df.filter(in_period(spec) & gap)


def duplicate_row_report(df: DataFrame, by: tuple[str, ...] = TRIPS.partition_by) -> DataFrame:
    """Per period: rows, distinct rows, repeated rows and the largest number of equal rows.

    Rows are equal when every column is equal; Spark's grouping treats NULLs as equal and
    normalizes NaN, so a group-by on all columns is exact. The first aggregate shuffles on
    the full row (partial aggregation removes copies within a task first); the second is
    a tiny per-period aggregate.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        copies.groupBy(*by)
        .agg(
            F.sum("_copies").cast("long").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.max("_copies").cast("long").alias("max_copies"),
        )
        .withColumn("repeated_rows", F.col("row_count") - F.col("distinct_rows"))
        .select(*by, "row_count", "distinct_rows", "repeated_rows", "max_copies")
    )


def partition_stats(
    df: DataFrame,
    key: str = "trip_id",
    start: str = "tpep_pickup_datetime",
    end: str = "tpep_dropoff_datetime",
    by: tuple[str, ...] = TRIPS.partition_by,
) -> DataFrame:
    """Per period: rows, distinct keys and the observed range of two timestamp columns."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(key).alias("distinct_trips"),
        F.min(start).alias("min_pickup"),
        F.max(start).alias("max_pickup"),
        F.min(end).alias("min_dropoff"),
        F.max(end).alias("max_dropoff"),
    )
