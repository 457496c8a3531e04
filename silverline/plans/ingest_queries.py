"""Named queries over ingest run history (``ingest_runs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.functions.periods import due_period as due_period_of
from silverline.operators.alarms import FUNCTION_ERRORS
from silverline.sources.tables import read_table

INGEST_FUNCTION = "trip-extractor"
#: A run ends within this time; errors of the function from its start until then are its own.
RUN_SECONDS = 300


def due_periods(runs: DataFrame, fired_at: str = "fired_at", lag_months: int = 2) -> DataFrame:
    """Per run: the 'YYYY-MM' period it ingests, ``lag_months`` calendar months before its UTC month."""
    return runs.select("run_id", due_period_of(F.col(fired_at), lag_months).alias("year_month"))


def due_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The period each ingest run takes: two calendar months before the run date."""
    return due_periods(read_table(spark, tables_dir, "ingest_runs"))


DUE_PERIOD_SQL = """
SELECT run_id, strftime(date_trunc('month', timezone('UTC', fired_at)) - INTERVAL 2 MONTH, '%Y-%m') AS year_month
FROM ingest_runs"""


def rerun_report(runs: DataFrame, points: DataFrame, function: str = INGEST_FUNCTION, seconds: int = RUN_SECONDS) -> DataFrame:
    """Per due period: runs, failed runs, the last successful start, and whether all runs failed.

    A run failed if the function's errors within ``seconds`` of its start sum to at least one.
    Runs and errors meet on time slots of that length, of which a run touches two, so the
    join is on equal keys.
    """
    span = seconds * 1_000_000
    fired, at = F.unix_micros("fired_at"), F.unix_micros("ts")
    errors = (
        points.filter(
            (F.col("namespace") == FUNCTION_ERRORS.namespace)
            & (F.col("metric_name") == FUNCTION_ERRORS.metric_name)
            & (F.col("dimension_name") == FUNCTION_ERRORS.dimension_name)
            & (F.col("dimension_value") == function)
        )
        .groupBy(at.alias("at"))
        .agg(F.sum("value").alias("errors"))
        .withColumn("slot", F.floor(F.col("at") / span))
    )
    slot = F.floor(fired / span)
    starts = runs.select("fired_at", fired.alias("start")).distinct().withColumn("slot", F.explode(F.array(slot, slot + 1)))
    failed = (
        starts.join(errors, "slot")
        .filter((F.col("at") >= F.col("start")) & (F.col("at") < F.col("start") + span))
        .groupBy("fired_at")
        .agg((F.sum("errors") >= 1).alias("failed"))
    )
    outcome = runs.join(failed, "fired_at", "left").withColumn("failed", F.coalesce("failed", F.lit(False)))
    return outcome.groupBy(due_period_of("fired_at").alias("year_month")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if("failed").alias("failed_runs"),
        F.max(F.when(~F.col("failed"), F.col("fired_at"))).alias("last_success_at"),
        F.min("failed").alias("needs_rerun"),
    )


def periods_to_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The months taken by ingest runs, and which of them no run has landed successfully."""
    return rerun_report(read_table(spark, tables_dir, "ingest_runs"), read_table(spark, tables_dir, "metric_points"))


PERIODS_TO_RERUN_SQL = """
WITH errors AS (
    SELECT ts, value FROM metric_points
    WHERE namespace = 'functions' AND metric_name = 'Errors' AND dimension_name = 'FunctionName'
      AND dimension_value = 'trip-extractor'
), outcome AS (
    SELECT run_id, fired_at, coalesce(sum(value), 0) >= 1 AS failed
    FROM ingest_runs LEFT JOIN errors ON ts >= fired_at AND ts < fired_at + INTERVAL 300 SECOND
    GROUP BY run_id, fired_at
)
SELECT strftime(date_trunc('month', timezone('UTC', fired_at)) - INTERVAL 2 MONTH, '%Y-%m') AS year_month,
       count(*) AS runs, CAST(count(*) FILTER (WHERE failed) AS BIGINT) AS failed_runs,
       max(fired_at) FILTER (WHERE NOT failed) AS last_success_at, bool_and(failed) AS needs_rerun
FROM outcome GROUP BY ALL"""


def trace_landings(files: DataFrame, runs: DataFrame, seconds: int = RUN_SECONDS) -> DataFrame:
    """Each landed file with the ingest run that landed it, or NULLs if no run explains it.

    That is the last run to start, among those that take the file's ``year_month`` and were within
    ``seconds`` of their start when it landed; the larger ``run_id`` at equal starts. Files and
    runs meet on the month and on time slots of that length, of which a run touches two. All
    files landed at one moment for one month share their run, which is looked up once.
    """
    span = seconds * 1_000_000
    landed, fired = F.unix_micros("landed_at"), F.unix_micros("fired_at")
    moments = files.select("year_month", "landed_at", landed.alias("at"), F.floor(landed / span).alias("slot")).distinct()
    slot = F.floor(fired / span)
    starts = runs.select(
        due_period_of("fired_at").alias("year_month"), fired.alias("start"), "run_id", "trigger_kind", F.explode(F.array(slot, slot + 1)).alias("slot")
    )
    last = F.max(F.struct("start", "run_id", "trigger_kind")).alias("run")
    found = (
        moments.join(starts, ["year_month", "slot"])
        .where((F.col("at") >= F.col("start")) & (F.col("at") < F.col("start") + span))
        .groupBy("year_month", "landed_at", "at")
        .agg(last)
    )
    delay = F.floor((F.col("at") - F.col("run.start")) / 1_000_000).alias("delay_seconds")
    return files.join(found, ["year_month", "landed_at"], "left").select("file_id", "year_month", "run.run_id", "run.trigger_kind", delay)


def trace_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest run that landed each file, and the files that no run explains."""
    return trace_landings(read_table(spark, tables_dir, "landing_files"), read_table(spark, tables_dir, "ingest_runs"))


TRACE_LANDED_FILES_SQL = """
SELECT file_id, year_month, run_id, trigger_kind,
       CAST(floor((epoch_us(landed_at) - epoch_us(fired_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM landing_files LEFT JOIN ingest_runs
  ON strftime(date_trunc('month', timezone('UTC', fired_at)) - INTERVAL 2 MONTH, '%Y-%m') = year_month
 AND landed_at >= fired_at AND landed_at < fired_at + INTERVAL 300 SECOND
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY fired_at DESC, run_id DESC) = 1"""
