"""Generic threshold windows on another event table, the due-period partition filter, and a
catalog refresh on a folder that gains a period."""

from __future__ import annotations

import os
from datetime import date

from table_helpers import tables_dir
from pyspark.sql import functions as F

from silverline.operators.alarms import threshold_windows
from silverline.operators.periods import select_due_period
from silverline.plans.catalog_refresh import refresh_table, table_drift
from silverline.sources.catalog import register_folder
from silverline.sources.tables import read_table


def test_error_events_per_five_minutes(spark):
    events = read_table(spark, tables_dir("sf0.001"), "events")
    metric = F.when(F.col("event_type") == "error", 1.0).otherwise(0.0)
    windows = threshold_windows(events, "ts", metric)
    totals = windows.agg(F.count(F.lit(1)).alias("n"), F.sum("failures").alias("f")).first()
    assert (totals.n, totals.f) == (196, 201.0)


def test_due_period_selects_two_months_back(spark):
    raw = read_table(spark, tables_dir("sf0.001"), "trip_records")
    for run, period in [(date(2024, 1, 5), ("2023", "11")), (date(2024, 2, 29), ("2023", "12")),
                        (date(2024, 3, 1), ("2024", "01")), ("2024-03-31", ("2024", "01"))]:
        got = {tuple(r) for r in select_due_period(raw, run).select("year", "month").distinct().collect()}
        assert got == {period}


def test_refresh_adds_new_period_and_reports_drift(spark, scratch):
    raw = read_table(spark, tables_dir("sf0.001"), "trip_records")
    folder = os.path.join(scratch, "bronze")
    raw.filter("year = '2023' AND month = '12'").write.partitionBy("year", "month").parquet(folder)
    first = refresh_table(spark, folder, "bronze_trips", "refresh_test")
    assert [tuple(r) for r in first.added_partitions.collect()] == [("2023", "12")]
    assert first.drift.count() == 0
    # The next period lands with one column retyped.
    (
        raw.filter("year = '2024' AND month = '01'")
        .withColumn("passenger_count", F.col("passenger_count").cast("double"))
        .write.mode("append")
        .partitionBy("year", "month")
        .parquet(folder)
    )
    second = refresh_table(spark, folder, "bronze_trips", "refresh_test")
    assert [tuple(r) for r in second.added_partitions.collect()] == [("2024", "01")]
    assert {(r.column_name, r.change) for r in second.drift.collect()} == {("passenger_count", "retyped")}


def test_register_folder_by_prefix_and_table_drift(spark, scratch):
    raw = read_table(spark, tables_dir("sf0.001"), "trip_records")
    folder = os.path.join(scratch, "trips")
    raw.filter("year = '2024' AND month = '02'").write.partitionBy("year", "month").parquet(folder)
    register_folder(spark, folder, "prefix_test", "bronze_")
    assert spark.catalog.tableExists("prefix_test.bronze_trips")
    assert table_drift(spark, "prefix_test", "bronze_trips").count() == 0
    raw.filter("year = '2024' AND month = '02'").drop("year", "month", "payment_type").write.mode("overwrite").parquet(
        f"{folder}/year=2024/month=02"
    )
    assert {(r.column_name, r.change) for r in table_drift(spark, "prefix_test", "bronze_trips").collect()} == {
        ("payment_type", "missing")
    }


def test_breach_summary_keeps_a_null_key(spark, scratch):
    import duckdb
    from table_helpers import rows_of, sql_rows

    from silverline.operators.alarms import FUNCTION_ERRORS, breach_summary, failure_windows
    from silverline.plans.alarm_queries import ALARM_BREACH_SUMMARY_SQL

    points = read_table(spark, tables_dir("sf0.001"), "metric_points")
    busiest = (
        points.filter((F.col("namespace") == "functions") & (F.col("metric_name") == "Errors"))
        .groupBy("dimension_value").count().orderBy(F.desc("count"), "dimension_value").first()[0]
    )
    unnamed = points.withColumn(
        "dimension_value", F.when(F.col("dimension_value") == busiest, F.lit(None)).otherwise(F.col("dimension_value"))
    )
    folder = os.path.join(scratch, "points")
    unnamed.write.parquet(folder)
    got = breach_summary(failure_windows(spark.read.parquet(folder), FUNCTION_ERRORS))
    assert got.filter(F.col("function_name").isNull()).count() == 1
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW metric_points AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    assert rows_of(got) == sql_rows(con, ALARM_BREACH_SUMMARY_SQL)


def test_durations_do_not_depend_on_the_session_zone(spark):
    """A 20-minute trip across the hour that New York skips in spring."""
    from silverline.operators.trip_reports import duration_quantiles

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        trip = spark.sql(
            "SELECT '2024' AS year, '03' AS month, TIMESTAMP_NTZ '2024-03-10 01:50:00' AS tpep_pickup_datetime,"
            " TIMESTAMP_NTZ '2024-03-10 02:10:00' AS tpep_dropoff_datetime"
        )
        assert duration_quantiles(trip).first().p50_seconds == 1200
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
