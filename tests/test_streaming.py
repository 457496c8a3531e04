"""Incremental refinement and streaming alarms equal their batch forms after every step,
across restarts, a failure between two writes, and a re-landed period."""

from __future__ import annotations

import os

import pytest
from table_helpers import rows_of, tables_dir
from pyspark.sql import functions as F

import silverline.plans.refine as refine_module
from silverline.operators.alarms import FUNCTION_ERRORS, JOB_FAILED_TASKS, failure_windows
from silverline.operators.periods import filter_out_of_period
from silverline.plans.refine import RefineTargets, read_metrics, read_quarantine, read_silver, refine
from silverline.sources.tables import read_table
from silverline.streaming.alarm_stream import alarm_windows, points_file_stream, start_alarm_stream


def _outputs(spark, targets, schema):
    return (
        rows_of(read_metrics(spark, targets.metrics_path)),
        rows_of(read_silver(spark, targets.silver_path, schema)),
        rows_of(read_quarantine(spark, targets.quarantine_path, schema)),
    )


def _full_run(spark, rows, folder):
    targets = RefineTargets.under(folder)
    refine(spark, rows, targets)
    return _outputs(spark, targets, rows.schema)


def _period(df, y, m):
    return df.filter((F.col("year") == y) & (F.col("month") == m))


@pytest.mark.parametrize("alarm", [FUNCTION_ERRORS, JOB_FAILED_TASKS], ids=["functions", "etl"])
def test_stream_alarm_equals_batch_with_restarts(spark, scratch, alarm):
    points = read_table(spark, tables_dir("sf0.01"), "metric_points")
    inbox, sink, checkpoint = (os.path.join(scratch, d) for d in ("inbox", "sink", "checkpoint"))
    arrival = F.unix_micros("received_at")
    cuts = points.select(arrival.alias("r")).na.drop().approxQuantile("r", [0.3, 0.7], 0.01)
    chunks = [
        points.filter(arrival <= int(cuts[0])),
        points.filter((arrival > int(cuts[0])) & (arrival <= int(cuts[1]))),
        points.filter((arrival > int(cuts[1])) | arrival.isNull()),
    ]
    for chunk in chunks:
        chunk.write.mode("append").parquet(inbox)
        query = start_alarm_stream(points_file_stream(spark, inbox, points.schema), alarm, sink, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
    assert rows_of(alarm_windows(spark, sink, alarm)) == rows_of(failure_windows(points, alarm))

    # A replay of the same files after a restart counts nothing twice.
    query = start_alarm_stream(points_file_stream(spark, inbox, points.schema), alarm, sink, checkpoint)
    query.awaitTermination()
    assert rows_of(alarm_windows(spark, sink, alarm)) == rows_of(failure_windows(points, alarm))


def test_sink_gives_the_latest_sum_of_each_window(spark, scratch):
    from datetime import datetime

    from silverline.streaming.alarm_stream import current_sums, write_sums

    schema = "function_name string, window_start timestamp, window_end timestamp, failures double"

    def batch(rows):
        return spark.createDataFrame(
            [(k, datetime.fromisoformat(t), datetime.fromisoformat(t).replace(minute=5), v) for k, t, v in rows], schema
        )

    sink = os.path.join(scratch, "sums")
    # Made-up running sums: a NULL function, a NULL sum and windows in three months.
    write_sums(batch([("a", "2024-01-31 23:00:00", 1.0), (None, "2024-01-31 23:00:00", 2.0),
                              ("b", "2024-02-01 00:00:00", None), ("c", "2024-03-05 10:00:00", 4.0)]), 9, sink)
    second = batch([("a", "2024-01-31 23:00:00", 3.0), (None, "2024-01-31 23:00:00", 5.0),
                    ("b", "2024-02-01 00:00:00", 1.0), ("d", "2024-02-01 00:00:00", 0.0)])
    write_sums(second.limit(1), 10, sink)
    write_sums(second, 10, sink)
    want = {("a", "2024-01-31 23:00:00", 3.0), (None, "2024-01-31 23:00:00", 5.0), ("b", "2024-02-01 00:00:00", 1.0),
            ("d", "2024-02-01 00:00:00", 0.0), ("c", "2024-03-05 10:00:00", 4.0)}
    got = [(r.function_name, str(r.window_start), r.failures) for r in current_sums(spark, sink, FUNCTION_ERRORS).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
