"""Replaces landed months by a new delivery of them and reports what differs, trip by trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.plans.refine import RefineTargets, refine, select_periods
from silverline.sources.landing import parse_period
from silverline.sources.tables import (
    clear_partitions,
    new_run_folder,
    partitions_in,
    read_partitioned,
    with_string_partitions,
    write_partitions,
)
from silverline.spec import TRIPS, RefineSpec

TRIP_KEY = ("year", "month", "trip_id")


def delivery_changes(landed: DataFrame, delivery: DataFrame, key: tuple[str, ...] = TRIP_KEY) -> DataFrame:
    """One row per trip that was added, removed or changed, with the names of changed columns.

    Rows with the same ``key`` are copies and count once. NULL equals NULL and NaN equals NaN.
    Both sides are shuffled once, on the key, for dropping copies and for the join.
    """
    names = sorted(c for c in landed.columns if c not in key)
    old = landed.dropDuplicates([*key]).select(*key, F.struct(*names).alias("old"))
    new = delivery.dropDuplicates([*key]).select(*key, F.struct(*names).alias("new"))
    differs = [F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in names]
    changed = F.array_compact(F.array(*differs))
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.size(changed) > 0, "changed")
    )
    found = old.join(new, [*key], "full").select(*key, change.alias("change"), changed.alias("changed_columns"))
    names_if_changed = F.when(F.col("change") == "changed", F.col("changed_columns"))
    return found.filter("change IS NOT NULL").withColumn("changed_columns", names_if_changed)


def redeliver(
    spark: SparkSession,
    delivery: DataFrame,
    periods: list[str],
    raw_path: str,
    targets: RefineTargets,
    spec: RefineSpec = TRIPS,
) -> DataFrame:
    """Replaces the ``periods`` ('YYYY-MM') of the raw table by ``delivery`` and refines them again.

    Returns the differences from what was landed, which are written down before anything is
    replaced. A named period without rows in the delivery is emptied; others stay as they are.
    """
    by = spec.partition_by
    named = [parse_period(p) for p in periods]
    schema = with_string_partitions(delivery.schema, by)
    delivery = select_periods(delivery, named, spec)
    changes = delivery_changes(select_periods(read_partitioned(spark, raw_path, schema), named, spec), delivery)
    path = new_run_folder(spark, "redelivery")
    changes.write.parquet(path)

    delivered = set(partitions_in(delivery, by))
    write_partitions(delivery.hint("rebalance", *by), raw_path, by)
    clear_partitions(delivery, raw_path, by, [p for p in named if p not in delivered])
    refine(spark, read_partitioned(spark, raw_path, schema), targets, spec, periods)
    return spark.read.schema(changes.schema).parquet(path)
