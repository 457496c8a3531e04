"""Misfiled trips reach the clean table once, redelivered months replace landed ones, and a
backfill leaves other months alone."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F
from table_helpers import rows_of, tables_dir

from silverline.operators.refine import silver_rows
from silverline.plans.reclaim import reclaim
from silverline.plans.redelivery import delivery_changes, redeliver
from silverline.plans.refine import RefineTargets, read_quarantine, read_silver, refine
from silverline.sources.tables import read_partitioned, read_table, with_string_partitions, write_partitions


def files(folder: str) -> dict[str, int]:
    return {str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def test_reclaimed_trips_move_once(spark, scratch):
    raw = read_table(spark, tables_dir("sf0.001"), "trip_records")
    targets = RefineTargets.under(scratch)
    refine(spark, raw, targets, partitioned_input=False)
    clean = lambda: Counter(r.trip_id for r in read_silver(spark, targets.silver_path, raw.schema).select("trip_id").collect())
    held = lambda: Counter(r.trip_id for r in read_quarantine(spark, targets.quarantine_path, raw.schema).select("trip_id").collect())
    clean_before, held_before = clean(), held()
    moved = Counter(r.trip_id for r in reclaim(raw, targets).filter("reclaimed").collect())
    assert moved
    for _ in range(2):
        assert clean() == clean_before + moved
        assert held() == held_before - moved
        reclaim(raw, targets)


def test_backfill_leaves_other_periods_alone(spark, scratch):
    raw = read_table(spark, tables_dir("sf0.001"), "trip_records")
    targets = RefineTargets.under(scratch)
    refine(spark, raw, targets, partitioned_input=False)
    before = files(targets.silver_path) | files(targets.quarantine_path)
    refine(spark, raw, targets, periods=["2023-12"], partitioned_input=False)
    after = files(targets.silver_path) | files(targets.quarantine_path)
    other = lambda found: {p: t for p, t in found.items() if "year=2023/month=12" not in p}
    assert other(before) == other(after)
    assert before != after


def test_changes_between_deliveries(spark):
    columns = "year string, month string, trip_id long, b double, a string"
    nan = float("nan")
    old = [("2024", "01", 1, nan, None), ("2024", "01", 1, nan, None), ("2024", "01", 2, 1.0, "x"), ("2024", "01", 3, None, "x")]
    new = [("2024", "01", 1, nan, None), ("2024", "01", 2, None, None), ("2024", "02", 3, None, "x")]
    landed, delivery = spark.createDataFrame(old, columns), spark.createDataFrame(new, columns)
    found = {(r.month, r.trip_id): (r.change, r.changed_columns) for r in delivery_changes(landed, delivery).collect()}
    assert found == {("01", 2): ("changed", ["a", "b"]), ("01", 3): ("removed", None), ("02", 3): ("added", None)}
    assert delivery_changes(landed, landed).isEmpty()


def test_redelivery_replaces_and_refines(spark, scratch):
    raw = read_table(spark, tables_dir("sf0.001"), "trip_records")
    targets, bronze = RefineTargets.under(f"{scratch}/refined"), f"{scratch}/bronze"
    write_partitions(raw, bronze)
    refine(spark, raw, targets, partitioned_input=False)
    delivery = raw.filter("month = '01'").withColumn("tip_amount", F.lit(0.5))
    redeliver(spark, delivery, ["2024-01", "2024-02"], bronze, targets)
    expected = raw.filter("month NOT IN ('01', '02')").unionByName(delivery)
    landed = read_partitioned(spark, bronze, with_string_partitions(raw.schema, ("year", "month")))
    assert rows_of(landed.select(*raw.columns)) == rows_of(expected)
    clean = silver_rows(expected)
    assert rows_of(read_silver(spark, targets.silver_path, raw.schema).select(*clean.columns)) == rows_of(clean)
