"""Named queries over ``metric_points``: alarm windows, alarm episodes and late points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from silverline.operators import alarms
from silverline.sources.tables import read_table

POINTS_TABLE = "metric_points"


def metric_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, POINTS_TABLE)


def function_error_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute windows in which a function's errors sum to at least one."""
    return alarms.failure_windows(metric_points(spark, tables_dir), alarms.FUNCTION_ERRORS)


FUNCTION_ERROR_WINDOWS_SQL = """
WITH w AS (
    SELECT dimension_value AS function_name,
           to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS window_start, sum(value) AS failures
    FROM metric_points
    WHERE namespace = 'functions' AND metric_name = 'Errors' AND dimension_name = 'FunctionName'
    GROUP BY ALL
)
SELECT function_name, window_start, window_start + INTERVAL 300 SECOND AS window_end, failures
FROM w WHERE failures >= 1"""


def job_failure_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute windows in which failed ETL tasks of all jobs sum to at least one."""
    return alarms.failure_windows(metric_points(spark, tables_dir), alarms.JOB_FAILED_TASKS)


JOB_FAILURE_WINDOWS_SQL = """
WITH w AS (
    SELECT to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS window_start, sum(value) AS failed_tasks
    FROM metric_points
    WHERE namespace = 'etl' AND metric_name = 'driver.aggregate.numFailedTasks'
    GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 300 SECOND AS window_end, failed_tasks
FROM w WHERE failed_tasks >= 1"""


def alarm_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of consecutive breaching error windows per function."""
    return alarms.alarm_episodes(function_error_windows(spark, tables_dir), alarms.FUNCTION_ERRORS)


ALARM_EPISODES_SQL = (
    "WITH windows AS ("
    + FUNCTION_ERROR_WINDOWS_SQL
    + """
), islands AS (
    SELECT *, epoch_us(window_start) - 300000000 * row_number() OVER (PARTITION BY function_name ORDER BY window_start) AS g
    FROM windows
)
SELECT function_name, min(window_start) AS episode_start, max(window_end) AS episode_end,
       count(*) AS windows, sum(failures) AS failures
FROM islands GROUP BY function_name, g"""
)


def late_metric_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per metric source: points that arrived more than ten minutes late, and the longest delay."""
    return alarms.late_points(metric_points(spark, tables_dir), 600)


LATE_METRIC_POINTS_SQL = """
SELECT namespace, metric_name, dimension_value, count(*) AS late_points,
       CAST(max((epoch_us(received_at) - epoch_us(ts)) // 1000000) AS BIGINT) AS max_delay_seconds
FROM metric_points
WHERE epoch_us(received_at) - epoch_us(ts) > 600000000
GROUP BY ALL"""


def alarm_breach_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per function: how often and how long its error alarm breached, and how hard."""
    return alarms.breach_summary(function_error_windows(spark, tables_dir), alarms.FUNCTION_ERRORS)


ALARM_BREACH_SUMMARY_SQL = (
    "WITH episodes AS ("
    + ALARM_EPISODES_SQL
    + "), windows AS ("
    + FUNCTION_ERROR_WINDOWS_SQL
    + """
), per_window AS (
    SELECT function_name, count(*) AS breaching_windows, max(failures) AS max_window_failures,
           sum(failures) AS total_failures, min(window_start) AS first_breach, max(window_end) AS last_breach
    FROM windows GROUP BY function_name
), per_episode AS (
    SELECT function_name, count(*) AS episodes, max(windows) AS longest_episode_windows
    FROM episodes GROUP BY function_name
)
SELECT w.function_name, breaching_windows, episodes, longest_episode_windows, max_window_failures,
       total_failures, first_breach, last_breach
FROM per_window w JOIN per_episode e ON w.function_name IS NOT DISTINCT FROM e.function_name"""
)
