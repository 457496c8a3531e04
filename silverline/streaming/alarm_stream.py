"""Streaming failure alarms over metric points that arrive out of order.

The stream keeps a running sum per (key, window) in Spark's checkpointed state store and
emits, in update mode, the windows each micro-batch changed, with their full running sums.
Each batch writes them to a folder of its own under the sink, so no earlier batch is touched
and a stop at any moment loses nothing: a replayed batch replaces its own folder with the same
sums. Readers take each window's sum from its latest batch.

Every point counts however late it arrives. The state holds one row per key and five-minute
window, which grows with the time span, not with the number of points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from silverline.operators.alarms import Alarm, breaching, window_sums
from silverline.sources.tables import read_partitioned


def sums_schema(alarm: Alarm) -> StructType:
    keys = [StructField(alarm.key_name, StringType(), True)] if alarm.key_name else []
    return StructType(
        keys
        + [
            StructField("window_start", TimestampType(), True),
            StructField("window_end", TimestampType(), True),
            StructField(alarm.sum_name, DoubleType(), True),
            StructField("batch_id", LongType(), True),
        ]
    )


def write_sums(updates: DataFrame, batch_id: int, sink_path: str) -> None:
    """Writes the windows that a batch changed, as absolute running sums, to the batch's folder."""
    updates.write.mode("overwrite").parquet(f"{sink_path.rstrip('/')}/batch_id={batch_id}")


def start_alarm_stream(
    points: DataFrame,
    alarm: Alarm,
    sink_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Starts the streaming window sums of ``alarm`` over the streaming frame ``points``."""
    sums = window_sums(points, alarm)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_sums(batch, batch_id, sink_path)

    writer = sums.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_sums(spark: SparkSession, sink_path: str, alarm: Alarm) -> DataFrame:
    """The running sum of every (key, window) written by the stream."""
    keys = ([alarm.key_name] if alarm.key_name else []) + ["window_start"]
    latest = F.max_by(F.struct("window_end", alarm.sum_name), "batch_id").alias("latest")
    return read_partitioned(spark, sink_path, sums_schema(alarm)).groupBy(*keys).agg(latest).select(*keys, "latest.*")


def alarm_windows(spark: SparkSession, sink_path: str, alarm: Alarm) -> DataFrame:
    """Breaching windows as of the last completed batch of the stream."""
    return breaching(current_sums(spark, sink_path, alarm), alarm)


def points_file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Metric points arriving as Parquet files in a folder, oldest file first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
