"""Hourly forecasts learn from the past only and are no worse than the mean of each hour."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from table_helpers import tables_dir

from silverline.operators.forecast import forecast_month, shared_weight, zone_hours
from silverline.operators.refine import clean_trips
from silverline.plans.trip_queries import forecast_zone_pickups
from silverline.sources.tables import read_table

COUNTS = "PULocationID long, pickup_hour timestamp_ntz, trips long"


def weekly(start: datetime, days: int):
    """Made-up counts: zone 1 has ten trips at eight on weekdays, zone 2 five, none at weekends."""
    at = [start + timedelta(days=d, hours=8) for d in range(days)]
    return [(zone, t, n) for t in at if t.weekday() < 5 for zone, n in ((1, 10), (2, 5))] + [(3, t + timedelta(hours=4), 1) for t in at]


def test_weekdays_are_learned_from_the_past(spark):
    counts = spark.createDataFrame(weekly(datetime(2024, 1, 1), 91), COUNTS)
    assert shared_weight(counts, datetime(2024, 2, 1), datetime(2024, 3, 1)) > 0.9
    rows = forecast_month(counts, 2024, 3).collect()
    assert len(rows) == 3 * 31 * 24
    at = {(r.PULocationID, r.pickup_hour): r for r in rows}
    assert at[1, datetime(2024, 3, 4, 8)].trips == 10 and at[1, datetime(2024, 3, 4, 8)].forecast > 8
    assert at[1, datetime(2024, 3, 3, 8)].trips == 0 and at[1, datetime(2024, 3, 3, 8)].forecast < 1


def test_the_forecast_month_does_not_shape_its_forecast(spark):
    past = weekly(datetime(2023, 11, 1), 61)
    def forecasts(extra):
        rows = forecast_month(spark.createDataFrame(past + extra, COUNTS), 2024, 1).collect()
        return {(r.PULocationID, r.pickup_hour): r.forecast for r in rows}
    assert forecasts([]) == pytest.approx(forecasts([(1, datetime(2024, 1, 5, 3), 900), (9, datetime(2024, 1, 5, 3), 4)]))


def test_a_single_month_of_past_gives_the_mean_of_each_hour(spark):
    counts = spark.createDataFrame([(1, datetime(2023, 12, 30, 5), 3), (1, datetime(2023, 12, 31, 6), 1)], COUNTS)
    rows = forecast_month(counts, 2024, 1).collect()
    assert len(rows) == 744
    assert all(r.forecast == {5: 1.5, 6: 0.5}.get(r.pickup_hour.hour, 0) for r in rows)
    assert forecast_month(counts.limit(0), 2024, 1).count() == 0


def test_error_is_no_larger_than_that_of_hourly_means(spark):
    folder = tables_dir("sf0.01")
    clean = clean_trips(read_table(spark, folder, "trip_records"))
    newest = clean.selectExpr("max(concat(year, '-', month, '-01')) AS day").first().day
    past = clean.filter(F.col("tpep_pickup_datetime") < F.lit(newest).cast("timestamp_ntz"))
    days = past.select(F.to_date("tpep_pickup_datetime")).distinct().count()
    means = {(r[0], r[1]): r[2] / days for r in past.groupBy("PULocationID", F.hour("tpep_pickup_datetime")).count().collect()}
    counts = {tuple(r)[:2]: r.trips for r in zone_hours(clean).collect()}
    rows = forecast_zone_pickups(spark, folder).collect()
    assert all(r.trips == counts.get((r.PULocationID, r.pickup_hour), 0) and r.forecast >= 0 for r in rows)
    ours = sum((r.trips - r.forecast) ** 2 for r in rows)
    plain = sum((r.trips - means.get((r.PULocationID, r.pickup_hour.hour), 0)) ** 2 for r in rows)
    assert ours <= 1.02 * plain
