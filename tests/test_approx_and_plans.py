"""Approximate queries stay within their error bounds; physical plans keep the intended shape
(filters pushed into the scan, columns pruned, no Python on the row path, one exchange)."""

from __future__ import annotations

import contextlib
import io
import math
import os

import pytest
from table_helpers import duck, tables_dir

from silverline.operators.refine import clean_trips, silver_rows
from silverline.plans import trip_queries as tq
from silverline.plans.refine import select_periods, period_slices
from silverline.sources.tables import read_partitioned, read_table, with_string_partitions
from silverline.spec import TRIPS


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_pairs_within_five_percent(spark, folder):
    path = tables_dir(folder)
    exact = {(r[0], r[1]): r[2] for r in duck(path).sql(tq.EXACT_DISTINCT_OD_PAIRS_SQL).fetchall()}
    got = {(r.year, r.month): r.distinct_pairs for r in tq.approx_distinct_od_pairs(spark, path).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


DURATIONS_SQL = (
    tq.CLEAN_TRIPS_SQL
    + """
SELECT year, month, list_sort(list(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime))) AS d
FROM clean GROUP BY ALL"""
)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duration_quantiles_within_rank_error(spark, folder):
    path = tables_dir(folder)
    durations = {(r[0], r[1]): [x / 1e6 for x in r[2]] for r in duck(path).sql(DURATIONS_SQL).fetchall()}
    rows = tq.duration_quantiles_approx(spark, path).collect()
    assert {(r.year, r.month) for r in rows} == set(durations)
    for r in rows:
        d = durations[(r.year, r.month)]
        n = len(d)
        assert r.trips == n
        for q, v in ((0.5, r.p50_seconds), (0.9, r.p90_seconds), (0.99, r.p99_seconds)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(d) if x == v]
            assert ranks, f"{v} is not the duration of a clean trip"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_clean_filter_is_pushed_into_the_scan(spark):
    raw = read_table(spark, tables_dir("sf0.001"), "trip_records")
    plan = plan_of(clean_trips(raw))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    for column in TRIPS.required:
        assert f"IsNotNull({column})" in pushed
    assert "* Filter" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_publishing_needs_no_exchange(spark):
    raw = read_table(spark, tables_dir("sf0.001"), "trip_records")
    plan = plan_of(silver_rows(raw))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan


def test_report_prunes_columns_and_shuffles_once(spark):
    plan = plan_of(tq.trips_by_month_payment(spark, tables_dir("sf0.001")))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "fare_amount" not in read_schema and "tip_amount" not in read_schema
    assert plan.count("hashpartitioning(") == 1


def test_period_selection_prunes_partitions(spark, scratch):
    raw = read_table(spark, tables_dir("sf0.001"), "trip_records")
    folder = os.path.join(scratch, "bronze")
    raw.write.partitionBy("year", "month").parquet(folder)
    table = read_partitioned(spark, folder, with_string_partitions(raw.schema, TRIPS.partition_by))
    plan = plan_of(select_periods(table, [("2023", "12")], TRIPS))
    line = [x for x in plan.splitlines() if "PartitionFilters" in x][0]
    assert "2023" in line and "12" in line


def test_period_slices_push_literal_bounds(spark, scratch):
    raw = read_table(spark, tables_dir("sf0.001"), "trip_records")
    folder = os.path.join(scratch, "bronze")
    raw.write.partitionBy("year", "month").parquet(folder)
    table = read_partitioned(spark, folder, with_string_partitions(raw.schema, TRIPS.partition_by))
    outside = period_slices(table, [("2024", "02")], TRIPS, inside=False)
    plan = plan_of(outside)
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")][0]
    assert "LessThan(tpep_dropoff_datetime,2024-01-30T00:00)" in pushed
    assert "GreaterThanOrEqual(tpep_dropoff_datetime,2024-03-03T00:00)" in pushed
    partition_filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters")][0]
    assert "2024" in partition_filters and "02" in partition_filters
    # Same rows as the row-level period test.
    from silverline.operators.periods import filter_in_period, filter_out_of_period

    feb = table.filter("year = '2024' AND month = '02'")
    assert sorted(outside.collect()) == sorted(filter_out_of_period(feb).collect())
    inside = period_slices(table, [("2024", "02")], TRIPS, inside=True)
    assert sorted(inside.collect()) == sorted(filter_in_period(feb).collect())
