"""Receipts and volume reports over landed files held as rows (one row per file, bytes in a column).

Checksums and lengths are computed where the bytes are read; only the small digest columns
are shuffled, never the file contents.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverline.functions.files import content_digest, md5_hex, size_mb


def audit_receipts(
    files: DataFrame, content: str = "content", key: str = "file_id", period: str = "year_month"
) -> DataFrame:
    """One receipt per file: key, period, size in MB (two decimals, ties to even) and MD5."""
    return files.select(
        F.col(key),
        F.col(period),
        size_mb(F.octet_length(content)).alias("size_mb"),
        md5_hex(content).alias("md5"),
    )


def landing_volume(files: DataFrame, content: str = "content", period: str = "year_month") -> DataFrame:
    """Per period: files landed, empty files, total bytes and distinct byte contents."""
    length = F.octet_length(content)
    digests = files.select(F.col(period), length.alias("_len"), content_digest(content).alias("_digest"))
    return digests.groupBy(period).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("_len") == 0).alias("empty_files"),
        F.sum("_len").cast("long").alias("total_bytes"),
        F.count_distinct("_digest").alias("distinct_contents"),
    )


def duplicate_files(
    files: DataFrame, content: str = "content", key: str = "file_id", period: str = "year_month"
) -> DataFrame:
    """Sets of two or more non-empty files with identical bytes, whatever their names or periods.

    One row per set: md5, number of files, their keys and distinct periods (ascending), size.
    Files are grouped on MD5 plus SHA-256 and length, so distinct contents never merge.
    """
    digests = files.filter(F.octet_length(content) > 0).select(
        F.col(key),
        F.col(period),
        md5_hex(content).alias("md5"),
        content_digest(content).alias("_digest"),
        F.octet_length(content).cast("long").alias("size_bytes"),
    )
    return (
        digests.groupBy("md5", "_digest", "size_bytes")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.array_sort(F.collect_list(key)).alias("file_ids"),
            F.array_sort(F.collect_set(period)).alias("periods"),
        )
        .filter(F.col("files") >= 2)
        .select("md5", "files", "file_ids", "periods", "size_bytes")
    )


def _days_later(instant: str | Column, days: int) -> Column:
    """``days`` times 24 hours after an instant, whatever the session's zone."""
    return F.timestamp_micros(F.unix_micros(instant) + F.lit(days * 86_400_000_000))


def landing_expiry(files: DataFrame, as_of: datetime, keep_days: int = 365, keep_replaced_days: int = 30) -> DataFrame:
    """When each file landed up to ``as_of`` was replaced and when it is due for removal.

    A file is stored under its period and the last part of its name; the next landing under
    both (at equal times the larger ``file_id``) replaces it. It expires ``keep_days`` after
    its landing, or ``keep_replaced_days`` after its replacement if that is earlier.
    """
    stored = files.filter(F.col("landed_at") <= F.lit(as_of)).select(
        "file_id", "year_month", F.substring_index("file_name", "/", -1).alias("object_name"), "landed_at"
    )
    landings = Window.partitionBy("year_month", "object_name").orderBy("landed_at", "file_id")
    replaced = stored.withColumn("replaced_at", F.lead("landed_at").over(landings))
    expires = F.least(_days_later("landed_at", keep_days), _days_later("replaced_at", keep_replaced_days))
    return replaced.select(
        "file_id", "year_month", "object_name", "replaced_at", expires.alias("expires_at"), (expires <= F.lit(as_of)).alias("expired")
    )
