"""Registering partitioned Parquet folders as catalog tables and keeping their partitions in sync.

A table is registered once with a frozen schema (partition columns as strings, so ``month``
keeps its leading zero). Syncing adds newly landed partition folders with that schema and
leaves existing partitions alone; schema changes in new files are reported by
:mod:`silverline.operators.drift`, never applied to the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from silverline.sources.tables import with_string_partitions

COLUMNS_SCHEMA = StructType(
    [
        StructField("column_name", StringType(), False),
        StructField("data_type", StringType(), False),
        StructField("is_partition", BooleanType(), False),
    ]
)


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def _normalized(location: str) -> str:
    loc = location.rstrip("/")
    return loc[len("file:") :] if loc.startswith("file:") else loc


def table_location(spark: SparkSession, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"] if rows else None


def register_table(
    spark: SparkSession,
    path: str,
    table: str,
    database: str = "default",
    partition_by: tuple[str, ...] = ("year", "month"),
    schema: StructType | None = None,
) -> DataFrame:
    """Registers the Parquet folder ``path`` as ``database.table`` with all its partitions.

    The schema is inferred from the folder once (or given), with partition columns typed
    STRING. Registering the same folder again changes nothing; registering another folder
    under an existing name raises. Returns the registered columns.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = qualified(database, table)
    if spark.catalog.tableExists(f"`{database}`.`{table}`"):
        existing = table_location(spark, name)
        if existing is not None and _normalized(existing) != _normalized(path):
            raise ValueError(f"{database}.{table} is registered at {existing}, not {path}")
    else:
        if schema is None:
            schema = spark.read.parquet(path).schema
        schema = with_string_partitions(schema, partition_by)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        parts = ", ".join(f"`{p}`" for p in partition_by)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY ({parts}) LOCATION '{path}'"
        )
    spark.catalog.recoverPartitions(name)
    return table_columns(spark, name)


def register_folder(
    spark: SparkSession, path: str, database: str, prefix: str = "", partition_by: tuple[str, ...] = ("year", "month")
) -> DataFrame:
    """Registers ``path`` as ``prefix`` + the folder's own name (``bronze_`` + ``trips``)."""
    folder = path.rstrip("/").rsplit("/", 1)[-1]
    return register_table(spark, path, f"{prefix}{folder}", database, partition_by)


def table_columns(spark: SparkSession, name: str) -> DataFrame:
    """The registered columns of a table: name as stored, lower-case type, partition flag."""
    rows = [(c.name, c.dataType.lower(), bool(c.isPartition)) for c in spark.catalog.listColumns(name)]
    return spark.createDataFrame(rows, COLUMNS_SCHEMA)


def table_partitions(spark: SparkSession, name: str, partition_by: tuple[str, ...] = ("year", "month")) -> DataFrame:
    """Registered partitions of a table, one column per partition key (values as strings)."""
    listing = spark.sql(f"SHOW PARTITIONS {name}")
    parts = F.split(F.col("partition"), "/")
    return listing.select(
        *[
            F.regexp_extract(parts[i], f"^{p}=(.*)$", 1).alias(p)
            for i, p in enumerate(partition_by)
        ]
    )


def sync_partitions(spark: SparkSession, name: str, partition_by: tuple[str, ...] = ("year", "month")) -> DataFrame:
    """Adds partition folders not yet registered, keeping the table schema; returns those added.

    Partition listings are catalog metadata (one row per period), collected on the driver.
    """
    before = {tuple(r) for r in table_partitions(spark, name, partition_by).collect()}
    spark.catalog.recoverPartitions(name)
    after = [tuple(r) for r in table_partitions(spark, name, partition_by).collect()]
    added = sorted(p for p in after if p not in before)
    schema = StructType([StructField(p, StringType(), False) for p in partition_by])
    return spark.createDataFrame(added, schema)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Every column of a registered table, partition columns included (as strings)."""
    return spark.table(name)
