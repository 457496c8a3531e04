"""One notification per change of an alarm, from metric points that arrive late and out of order.

A window is judged once no more points can count for it: when the arrival times seen have passed its
end by the time allowed for late points. What was said then stays true, so no notification is ever
taken back. Spark's state store holds, per alarm, whether it is on and the sums of open windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from silverline.operators.alarms import FUNCTION_ERRORS, Alarm, feeds

#: Points count for a window if they arrive within this time after its end.
LATE_SECONDS = 600
#: Arrival times may step back by this much from one batch to the next.
SLACK = "1 second"
ALARM, OK = "ALARM", "OK"
_STATE = "on boolean, next long, starts array<long>, sums array<double>"


def changes_schema(alarm: Alarm) -> StructType:
    return StructType([StructField(alarm.key_name, StringType()), StructField("window_start", TimestampType()), StructField("state", StringType())])


def judge(sums: dict[int, float], on: bool, following: int, closed_until: int, width: int, threshold: float) -> tuple[list[tuple[int, str]], bool, int]:
    """Changes of one alarm over the windows that end by ``closed_until``, which leave ``sums``.

    ``sums`` maps window starts to sums. While the alarm is on, ``following`` is the start of the
    first window not judged yet; a window without points does not breach. Returns the changes in
    order, and ``on`` and ``following`` afterwards.
    """
    changes = []
    for start in sorted(s for s in sums if s + width <= closed_until):
        if sums.pop(start) < threshold:
            continue
        if on and start > following:
            changes.append((following, OK))
            on = False
        if not on:
            changes.append((start, ALARM))
            on = True
        following = start + width
    if on and following + width <= closed_until:
        changes.append((following, OK))
        on = False
    return changes, on, following


def window_parts(points: DataFrame, alarm: Alarm, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Sums of points by window, made in each task: ``key``, ``start``, ``value``, ``received_at``.

    So a busy function sends a few rows, not all its points, to the task that holds its state.
    Points of other metrics and those too late to count only tell the time: their ``key`` and
    ``start`` are NULL. Points without an arrival time are left out.
    """
    width = alarm.seconds
    start = (F.floor(F.unix_micros("ts") / (width * 1_000_000)) * width).cast("long")
    in_time = F.unix_micros("received_at") <= (start + width + late_seconds) * 1_000_000
    counts = F.coalesce(feeds(alarm) & in_time, F.lit(False))
    rows = points.where("received_at IS NOT NULL").select(
        F.when(counts, F.col("dimension_value")).alias("key"), F.when(counts, start).alias("start"), F.col("value").cast("double").alias("value"), "received_at"
    )

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = pa.Table.from_batches([batch]).group_by(["key", "start"]).aggregate([("value", "sum"), ("received_at", "max")])
            yield from sums.select(["key", "start", "value_sum", "received_at_max"]).rename_columns(batch.schema.names).to_batches()

    return rows.mapInArrow(add_up, rows.schema)


def alarm_changes(points: DataFrame, alarm: Alarm = FUNCTION_ERRORS, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Changes of every alarm, as a stream: its key, ``window_start`` of the window that caused it, ``state``.

    ``points`` is a stream in order of ``received_at``. An alarm starts as OK, turns to ALARM with a
    breaching window and back with the next one that does not breach. The last windows are judged
    when a later point of any metric arrives.
    """
    if not alarm.key_name:
        raise ValueError("the alarm needs a key")
    width, threshold = alarm.seconds, alarm.threshold

    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        on, following, starts, values = state.get if state.exists else (False, 0, [], [])
        sums = dict(zip(map(int, starts), map(float, values)))
        for frame in frames:
            for start, value in frame.loc[frame["start"].notna(), ["start", "value"]].itertuples(index=False):
                sums[int(start)] = sums.get(int(start), 0.0) + (0.0 if pd.isna(value) else value)
        closed_until = (state.getCurrentWatermarkMs() - 1) // 1000 - late_seconds
        changes, on, following = judge(sums, bool(on), int(following), closed_until, width, threshold)
        if on or sums:
            state.update((on, following, list(sums), list(sums.values())))
            first = min([*sums, *([following] if on else [])])
            state.setTimeoutTimestamp((first + width + late_seconds) * 1000 + 1)
        elif state.exists:
            state.remove()
        if changes:
            at = pd.to_datetime([start for start, _ in changes], unit="s")
            yield pd.DataFrame({alarm.key_name: key[0], "window_start": at, "state": [s for _, s in changes]})

    timed = window_parts(points, alarm, late_seconds).withWatermark("received_at", SLACK)
    return timed.groupBy("key").applyInPandasWithState(update, changes_schema(alarm), _STATE, "append", GroupStateTimeout.EventTimeTimeout)


def start_change_stream(points: DataFrame, sink_path: str, checkpoint: str, alarm: Alarm = FUNCTION_ERRORS, available_now: bool = True) -> StreamingQuery:
    """Writes each change once to the Parquet folder ``sink_path``, also over restarts."""
    writer = alarm_changes(points, alarm).writeStream.format("parquet").option("path", sink_path).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_changes(spark: SparkSession, sink_path: str, alarm: Alarm = FUNCTION_ERRORS) -> DataFrame:
    return spark.read.schema(changes_schema(alarm)).parquet(sink_path)
