"""Round trips through the sinks: reruns are idempotent, backfills touch only their periods,
landing replaces periods, and the catalog registers and syncs partitions."""

from __future__ import annotations

import hashlib
import os

import pytest
from table_helpers import duck, rows_of, sql_rows, tables_dir
from pyspark.sql import functions as F

from silverline.operators.periods import filter_out_of_period
from silverline.operators.refine import silver_rows
from silverline.plans import trip_queries as tq
from silverline.plans.refine import (
    RefineTargets,
    read_metrics,
    read_null_profile,
    read_quarantine,
    read_silver,
    refine,
)
from silverline.sources.catalog import qualified, register_table, scan_table, sync_partitions, table_partitions
from silverline.sources.tables import read_table

SMALL = "sf0.001"


@pytest.fixture()
def raw(spark):
    return read_table(spark, tables_dir(SMALL), "trip_records")


def _snapshot(spark, targets, schema):
    return (
        rows_of(read_silver(spark, targets.silver_path, schema)),
        rows_of(read_quarantine(spark, targets.quarantine_path, schema)),
    )


def test_rerun_changes_nothing(spark, raw, scratch):
    targets = RefineTargets.under(scratch)
    first = rows_of(refine(spark, raw, targets))
    before = _snapshot(spark, targets, raw.schema)
    second = rows_of(refine(spark, raw, targets))
    assert first == second
    assert _snapshot(spark, targets, raw.schema) == before
    con = duck(tables_dir(SMALL))
    silver = read_silver(spark, targets.silver_path, raw.schema).select(*silver_rows(raw).columns)
    assert rows_of(silver) == sql_rows(con, tq.SILVER_TRIPS_SQL)
    assert before[1] == sql_rows(con, tq.OUT_OF_PERIOD_TRIPS_SQL)


def test_outcomes_partition_every_row(spark, raw, scratch):
    targets = RefineTargets.under(scratch)
    m = refine(spark, raw, targets)
    assert rows_of(read_metrics(spark, targets.metrics_path)) == rows_of(m)
    totals = m.agg(*[F.sum(c).alias(c) for c in ("total_count", "valid_count", "invalid_count", "unrouted_count")]).first()
    assert totals.total_count == raw.count()
    assert totals.valid_count + totals.invalid_count + totals.unrouted_count == totals.total_count


def test_backfill_replaces_only_named_periods(spark, raw, scratch):
    targets = RefineTargets.under(scratch)
    refine(spark, raw, targets)
    silver_before = read_silver(spark, targets.silver_path, raw.schema)
    others_before = rows_of(silver_before.filter("NOT (year = '2023' AND month = '12')"))
    # A backfill with fewer raw rows for 2023-12 (trips picked up after the 15th removed).
    late_pickup = F.coalesce(F.dayofmonth("tpep_pickup_datetime") > 15, F.lit(False))
    thinner = raw.filter(~((F.col("year") == "2023") & (F.col("month") == "12") & late_pickup))
    result = {(r.year, r.month): r for r in refine(spark, thinner, targets, periods=["2023-12", "1999-01"]).collect()}
    assert result[("1999", "01")].total_count == 0
    silver_after = read_silver(spark, targets.silver_path, raw.schema)
    assert rows_of(silver_after.filter("NOT (year = '2023' AND month = '12')")) == others_before
    assert silver_after.filter("year = '2023' AND month = '12'").count() == result[("2023", "12")].clean_count


def test_stale_quarantine_is_cleared(spark, raw, scratch):
    targets = RefineTargets.under(scratch)
    refine(spark, raw, targets)
    q = read_quarantine(spark, targets.quarantine_path, raw.schema)
    period = q.select("year", "month").first()
    assert period is not None
    # The period landed again without its out-of-period rows.
    stale = filter_out_of_period(raw).filter((F.col("year") == period.year) & (F.col("month") == period.month))
    in_period_only = raw.join(stale.select("trip_id"), "trip_id", "left_anti")
    refine(spark, in_period_only, targets, periods=[f"{period.year}-{period.month}"])
    q_after = read_quarantine(spark, targets.quarantine_path, raw.schema)
    assert q_after.filter((F.col("year") == period.year) & (F.col("month") == period.month)).count() == 0
    assert q_after.count() == q.filter(~((F.col("year") == period.year) & (F.col("month") == period.month))).count()


def test_register_and_sync(spark, raw, scratch):
    bronze = os.path.join(scratch, "bronze")
    raw.filter("year = '2023'").write.partitionBy("year", "month").parquet(bronze)
    cols = {r.column_name: (r.data_type, r.is_partition) for r in register_table(spark, bronze, "bronze_trips", "sync_test").collect()}
    assert cols["month"] == ("string", True) and cols["trip_id"] == ("bigint", False)
    assert cols["tpep_pickup_datetime"] == ("timestamp_ntz", False)
    again = register_table(spark, bronze, "bronze_trips", "sync_test")
    assert again.count() == len(cols)
    with pytest.raises(ValueError):
        register_table(spark, os.path.join(scratch, "elsewhere"), "bronze_trips", "sync_test")
    raw.filter("year = '2024'").write.mode("append").partitionBy("year", "month").parquet(bronze)
    name = qualified("sync_test", "bronze_trips")
    added = sorted(tuple(r) for r in sync_partitions(spark, name).collect())
    assert added == sorted({(r.year, r.month) for r in raw.filter("year = '2024'").select("year", "month").collect()})
    assert sync_partitions(spark, name).count() == 0
    assert rows_of(scan_table(spark, name).select(*raw.columns)) == rows_of(raw)
    assert all(len(r.month) == 2 for r in table_partitions(spark, name).collect())


def test_silver_schema_round_trip(spark, raw, scratch):
    rows = silver_rows(raw)
    targets = RefineTargets.under(scratch)
    refine(spark, raw, targets)
    back = read_silver(spark, targets.silver_path, raw.schema).select(*rows.columns)
    assert back.schema.simpleString() == rows.schema.simpleString()
    assert rows_of(back) == rows_of(rows)


def test_observed_metrics_equal_the_separate_pass(spark, raw, scratch):
    periods = ["2023-12", "2024-02", "2030-01"]
    fused = RefineTargets.under(os.path.join(scratch, "fused"))
    separate = RefineTargets.under(os.path.join(scratch, "separate"))
    got = rows_of(refine(spark, raw, fused, periods=periods, partitioned_input=True))
    want = rows_of(refine(spark, raw, separate, periods=periods, partitioned_input=False))
    assert got == want
    assert _snapshot(spark, fused, raw.schema) == _snapshot(spark, separate, raw.schema)


@pytest.mark.parametrize("partitioned_input", [True, False], ids=["observed", "separate"])
def test_recorded_null_profile_equals_the_raw_one(spark, scratch, partitioned_input):
    odd = tables_dir("odd")
    raw = read_table(spark, odd, "trip_records")
    periods = ["2023-07", "2024-02", "2030-01"]
    targets = RefineTargets.under(os.path.join(scratch, "nulls"))
    refine(spark, raw, targets, periods=periods, partitioned_input=partitioned_input)
    got = rows_of(read_null_profile(spark, targets.metrics_path, periods=[("2023", "07"), ("2024", "02")]))
    want = sql_rows(
        duck(odd),
        f"SELECT * FROM ({tq.NULL_PROFILE_BY_PERIOD_SQL}) WHERE (year, month) IN (('2023', '07'), ('2024', '02'))",
    )
    assert got == want
    assert len(want) == 2


def test_another_feed_refines_with_its_own_spec(spark, raw, scratch):
    from dataclasses import replace

    from silverline.spec import TRIPS, Rule

    green_rows = raw.withColumnsRenamed(
        {"tpep_pickup_datetime": "lpep_pickup_datetime", "tpep_dropoff_datetime": "lpep_dropoff_datetime"}
    )
    green = replace(
        TRIPS,
        timestamp="lpep_dropoff_datetime",
        required=tuple(c.replace("tpep_", "lpep_") for c in TRIPS.required),
        rules=(
            Rule("positive_distance", "trip_distance > 0 AND NOT isnan(trip_distance)"),
            Rule("dropoff_after_pickup", "lpep_dropoff_datetime > lpep_pickup_datetime"),
        ),
    )
    got = rows_of(refine(spark, green_rows, RefineTargets.under(os.path.join(scratch, "green")), spec=green))
    want = rows_of(refine(spark, raw, RefineTargets.under(os.path.join(scratch, "yellow"))))
    assert got == want


def test_monthly_ingest_registers_then_syncs(spark, raw, scratch):
    from datetime import datetime

    from silverline.plans.ingest import monthly_ingest
    from silverline.sources.catalog import table_partitions

    sources = os.path.join(scratch, "sources")
    period = F.concat(F.col("year"), F.lit("-"), F.col("month"))
    raw.withColumn("period", period).drop("year", "month").write.partitionBy("period").parquet(sources)
    template = f"{sources}/period={{year_month}}"
    bronze, refined = os.path.join(scratch, "bronze"), os.path.join(scratch, "refined")
    # Made-up run history: two scheduled runs, then one more month later.
    runs = spark.createDataFrame(
        [(1, datetime(2024, 1, 5, 2, 0)), (2, datetime(2024, 2, 5, 2, 0))], "run_id bigint, fired_at timestamp"
    )
    first = {r.run_id: (r.year_month, r.landed_rows) for r in monthly_ingest(spark, runs, template, bronze, "ingest_test", refine_targets=RefineTargets.under(refined)).collect()}
    counts = {f"{r.year}-{r.month}": r["count"] for r in raw.groupBy("year", "month").count().collect()}
    assert first == {1: ("2023-11", counts["2023-11"]), 2: ("2023-12", counts["2023-12"])}
    later = spark.createDataFrame([(3, datetime(2024, 3, 5, 2, 0))], "run_id bigint, fired_at timestamp")
    second = monthly_ingest(spark, later, template, bronze, "ingest_test", refine_targets=RefineTargets.under(refined)).collect()
    assert [(r.year_month, r.landed_rows) for r in second] == [("2024-01", counts["2024-01"])]
    registered = {tuple(r) for r in table_partitions(spark, "`ingest_test`.`bronze_trips`").collect()}
    assert registered == {("2023", "11"), ("2023", "12"), ("2024", "01")}
    assert {(r.year, r.month) for r in read_metrics(spark, f"{refined}/metrics").collect()} == registered
    receipts = spark.read.parquet(f"{bronze}_receipts").select("year_month").distinct().collect()
    assert {r.year_month for r in receipts} == {"2023-11", "2023-12", "2024-01"}
