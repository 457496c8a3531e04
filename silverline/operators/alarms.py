"""Failure alarms over metric points: breaching windows, alarm episodes and late arrivals.

A metric point is one row ``(ts, namespace, metric_name, dimension_name, dimension_value,
value, received_at)``. An alarm sums a failure metric over epoch-aligned tumbling windows
and breaches in any single window whose sum reaches the threshold; windows without points
never breach.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverline.functions.time import delay_seconds


@dataclass(frozen=True)
class Alarm:
    """Which points feed an alarm and how they are summed.

    ``key`` names the dimension the alarm is split by (``None`` for one alarm over all
    points) and ``key_name`` the output column for it.
    """

    namespace: str
    metric_name: str
    dimension_name: str | None = None
    key_name: str | None = None
    sum_name: str = "failures"
    seconds: int = 300
    threshold: float = 1.0

    @property
    def period(self) -> str:
        return f"{self.seconds} seconds"


# Function error alarm: per function, errors summed per 5 minutes, breaching at >= 1.
FUNCTION_ERRORS = Alarm("functions", "Errors", "FunctionName", key_name="function_name", sum_name="failures")
# ETL alarm: failed tasks of all jobs together, summed per 5 minutes, breaching at >= 1.
JOB_FAILED_TASKS = Alarm("etl", "driver.aggregate.numFailedTasks", None, key_name=None, sum_name="failed_tasks")


def feeds(alarm: Alarm) -> Column:
    """TRUE for the points an alarm reads: its namespace, metric and, if keyed, dimension name."""
    cond = (F.col("namespace") == alarm.namespace) & (F.col("metric_name") == alarm.metric_name)
    if alarm.dimension_name is not None:
        cond = cond & (F.col("dimension_name") == alarm.dimension_name)
    return cond


def alarm_points(points: DataFrame, alarm: Alarm) -> DataFrame:
    return points.filter(feeds(alarm))


def _keys(alarm: Alarm) -> list:
    return [F.col("dimension_value").alias(alarm.key_name)] if alarm.key_name else []


def threshold_windows(
    events: DataFrame,
    ts: str,
    value,
    keys: tuple[str, ...] = (),
    seconds: int = 300,
    threshold: float = 1.0,
    sum_name: str = "failures",
) -> DataFrame:
    """Epoch-aligned tumbling windows of ``seconds`` whose sum of ``value`` (a column name or
    expression; NULLs ignored) reaches ``threshold``, per key. Windows without rows never
    breach. Works on any event table, batch or streaming."""
    v = F.col(value) if isinstance(value, str) else value
    return (
        events.groupBy(*keys, F.window(ts, f"{seconds} seconds").alias("w"))
        .agg(F.sum(v).alias(sum_name))
        .filter(F.col(sum_name) >= F.lit(threshold))
        .select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), sum_name)
    )


def window_sums(points: DataFrame, alarm: Alarm) -> DataFrame:
    """Sum of non-NULL values per key and epoch-aligned window (all windows with points).

    Works on batch and streaming frames alike; partial sums are combined map-side, so a
    busy function does not concentrate its raw points on one task.
    """
    return (
        alarm_points(points, alarm)
        .groupBy(*_keys(alarm), F.window("ts", alarm.period).alias("w"))
        .agg(F.sum("value").alias(alarm.sum_name))
        .select(
            *([alarm.key_name] if alarm.key_name else []),
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            alarm.sum_name,
        )
    )


def breaching(sums: DataFrame, alarm: Alarm) -> DataFrame:
    """Windows whose sum reaches the threshold (a NULL sum, from NULL values only, never does)."""
    return sums.filter(F.col(alarm.sum_name) >= F.lit(alarm.threshold))


def failure_windows(points: DataFrame, alarm: Alarm) -> DataFrame:
    """Breaching windows of an alarm over a batch of points."""
    return breaching(window_sums(points, alarm), alarm)


def alarm_episodes(windows: DataFrame, alarm: Alarm = FUNCTION_ERRORS) -> DataFrame:
    """Maximal runs of consecutive breaching windows per key, each starting where the last ends.

    Gaps-and-islands: within a run, window start minus rank times the window width is
    constant. The window function ranks breaching windows (at most one row per key and
    five minutes), never raw points.
    """
    keys = [alarm.key_name] if alarm.key_name else []
    width = alarm.seconds * 1_000_000
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("window_start"))
    island = F.unix_micros("window_start") - rank.cast("long") * F.lit(width).cast("long")
    return (
        windows.withColumn("_island", island)
        .groupBy(*keys, "_island")
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max("window_end").alias("episode_end"),
            F.count(F.lit(1)).alias("windows"),
            F.sum(alarm.sum_name).alias(alarm.sum_name),
        )
        .drop("_island")
    )


def late_points(points: DataFrame, max_delay_seconds: int = 600) -> DataFrame:
    """Per metric source: points received more than ``max_delay_seconds`` after their time,
    and the largest delay among them in whole seconds. NULL arrival times are never late."""
    delay_micros = F.unix_micros("received_at") - F.unix_micros("ts")
    return (
        points.filter(delay_micros > F.lit(max_delay_seconds * 1_000_000))
        .groupBy("namespace", "metric_name", "dimension_value")
        .agg(
            F.count(F.lit(1)).alias("late_points"),
            F.max(delay_seconds("ts", "received_at")).alias("max_delay_seconds"),
        )
    )


def breach_summary(windows: DataFrame, alarm: Alarm = FUNCTION_ERRORS) -> DataFrame:
    """Per key: breaching windows, episodes, the longest episode (in windows), the largest
    window sum, the total over breaching windows, and the first and last breaching time.

    Built from the breaching windows and their episodes; both are small (one row per key
    and five-minute window at most), so the closing join is between two tiny aggregates.
    """
    # An alarm without a key summarizes into one row; a constant key joins its two halves.
    if not alarm.key_name:
        windows = windows.withColumn("_alarm", F.lit(alarm.metric_name))
    keys = [alarm.key_name or "_alarm"]
    per_window = windows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("breaching_windows"),
        F.max(alarm.sum_name).alias(f"max_window_{alarm.sum_name}"),
        F.sum(alarm.sum_name).alias(f"total_{alarm.sum_name}"),
        F.min("window_start").alias("first_breach"),
        F.max("window_end").alias("last_breach"),
    )
    episode_alarm = Alarm(alarm.namespace, alarm.metric_name, alarm.dimension_name, keys[0], alarm.sum_name, alarm.seconds)
    per_episode = alarm_episodes(windows, episode_alarm).groupBy(F.col(keys[0]).alias("_episode_key")).agg(
        F.count(F.lit(1)).alias("episodes"),
        F.max("windows").alias("longest_episode_windows"),
    )
    # Null-safe, so the windows of a NULL key keep their summary row.
    same_key = per_window[keys[0]].eqNullSafe(per_episode["_episode_key"])
    return per_window.join(per_episode, same_key).select(
        *([alarm.key_name] if alarm.key_name else []),
        "breaching_windows",
        "episodes",
        "longest_episode_windows",
        f"max_window_{alarm.sum_name}",
        f"total_{alarm.sum_name}",
        "first_breach",
        "last_breach",
    )
