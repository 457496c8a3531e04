"""Catalog refresh: what a crawler run does for one table folder, as Spark calls.

Registers the folder if it is new (schema frozen at that point), adds newly landed
partitions with the frozen schema, and reports how the data files now differ from it,
without changing the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from silverline.operators.drift import schema_drift
from silverline.sources.catalog import (
    qualified,
    register_table,
    sync_partitions,
    table_columns,
    table_location,
    table_partitions,
)
from silverline.sources.footers import catalog_columns, catalog_partitions, read_footers


def added_schema(partition_by: tuple[str, ...]) -> StructType:
    return StructType([StructField(p, StringType(), False) for p in partition_by])


@dataclass(frozen=True)
class RefreshResult:
    columns: DataFrame
    added_partitions: DataFrame
    drift: DataFrame


def refresh_table(
    spark: SparkSession,
    path: str,
    table: str,
    database: str = "default",
    partition_by: tuple[str, ...] = ("year", "month"),
) -> RefreshResult:
    """Registers ``database.table`` over ``path`` if it is new (every partition then counts
    as added), otherwise adds newly landed partitions; reports drift either way."""
    name = qualified(database, table)
    if spark.catalog.tableExists(name):
        added = sync_partitions(spark, name, partition_by)
        columns = table_columns(spark, name)
    else:
        columns = register_table(spark, path, table, database, partition_by)
        added = spark.createDataFrame(table_partitions(spark, name, partition_by).collect(), added_schema(partition_by))
    drift = schema_drift(
        read_footers(spark, path, table, partition_by),
        catalog_columns(spark, name, table),
        catalog_partitions(spark, name, table, partition_by),
    )
    return RefreshResult(columns, added, drift)


def table_drift(spark: SparkSession, database: str, table: str, partition_by: tuple[str, ...] = ("year", "month")) -> DataFrame:
    """Drift of a registered table: footers of the files at its location against its frozen
    columns and registered partitions. The table itself is not changed."""
    name = qualified(database, table)
    location = table_location(spark, name)
    return schema_drift(
        read_footers(spark, location, table, partition_by),
        catalog_columns(spark, name, table),
        catalog_partitions(spark, name, table, partition_by),
    )
