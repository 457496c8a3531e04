"""Named queries over landed source files (``landing_files``: one row per file, bytes in ``content``)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from silverline.operators import files
from silverline.sources.tables import read_table

LANDING_TABLE = "landing_files"
#: The time for which the storage rules are reported.
EXPIRY_AS_OF = datetime(2024, 9, 5, tzinfo=timezone.utc)


def audit_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt per landed file: period, size in MB and MD5 of its bytes."""
    return files.audit_receipts(read_table(spark, tables_dir, LANDING_TABLE))


AUDIT_LANDING_FILES_SQL = """
SELECT file_id, year_month, round_even(octet_length(content) / 1048576.0, 2) AS size_mb, md5(content) AS md5
FROM landing_files"""


def landing_volume_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested period: files, empty files, bytes and distinct contents."""
    return files.landing_volume(read_table(spark, tables_dir, LANDING_TABLE))


LANDING_VOLUME_BY_PERIOD_SQL = """
SELECT year_month, count(*) AS files,
       CAST(count(*) FILTER (WHERE octet_length(content) = 0) AS BIGINT) AS empty_files,
       CAST(sum(octet_length(content)) AS BIGINT) AS total_bytes,
       count(DISTINCT md5(content)) AS distinct_contents
FROM landing_files GROUP BY year_month"""


def duplicate_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of non-empty files with identical bytes landed more than once."""
    return files.duplicate_files(read_table(spark, tables_dir, LANDING_TABLE))


DUPLICATE_LANDING_FILES_SQL = """
SELECT md5(content) AS md5, count(*) AS files, list_sort(list(file_id)) AS file_ids,
       list_sort(list(DISTINCT year_month)) AS periods, CAST(any_value(octet_length(content)) AS BIGINT) AS size_bytes
FROM landing_files WHERE octet_length(content) > 0
GROUP BY md5(content) HAVING count(*) >= 2"""


def expire_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files with the time they were replaced and the time they are due for removal."""
    return files.landing_expiry(read_table(spark, tables_dir, LANDING_TABLE), EXPIRY_AS_OF)


EXPIRE_LANDED_FILES_SQL = """
WITH stored AS (
    SELECT file_id, year_month, regexp_replace(file_name, '^.*/', '', 's') AS object_name, landed_at
    FROM landing_files WHERE landed_at <= TIMESTAMPTZ '2024-09-05 00:00:00+00'
), replaced AS (
    SELECT *, lead(landed_at) OVER (PARTITION BY year_month, object_name ORDER BY landed_at, file_id) AS replaced_at
    FROM stored
), due AS (
    SELECT *, least(landed_at + INTERVAL 8760 HOUR, replaced_at + INTERVAL 720 HOUR) AS expires_at FROM replaced
)
SELECT file_id, year_month, object_name, replaced_at, expires_at,
       expires_at <= TIMESTAMPTZ '2024-09-05 00:00:00+00' AS expired
FROM due"""
