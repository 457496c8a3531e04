"""Reading the footers of a table's data files into rows, for schema drift checks.

The file list comes from Spark's binary file source with only the ``path`` column selected,
so file contents are never loaded. Footers are read on executors with Arrow, a few
kilobytes per file, one Arrow batch of paths at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOOTER_SCHEMA = "file_path string, columns array<struct<name:string,type:string>>"


def arrow_type_name(t) -> str:
    """Spark's lower-case name for an Arrow type stored in a Parquet footer."""
    import pyarrow as pa

    if pa.types.is_int64(t):
        return "bigint"
    if pa.types.is_int32(t):
        return "int"
    if pa.types.is_int16(t):
        return "smallint"
    if pa.types.is_int8(t):
        return "tinyint"
    if pa.types.is_float64(t):
        return "double"
    if pa.types.is_float32(t):
        return "float"
    if pa.types.is_boolean(t):
        return "boolean"
    if pa.types.is_string(t) or pa.types.is_large_string(t):
        return "string"
    if pa.types.is_binary(t) or pa.types.is_large_binary(t):
        return "binary"
    if pa.types.is_date32(t):
        return "date"
    if pa.types.is_timestamp(t):
        return "timestamp" if t.tz is not None else "timestamp_ntz"
    if pa.types.is_decimal(t):
        return f"decimal({t.precision},{t.scale})"
    if pa.types.is_list(t) or pa.types.is_large_list(t):
        return f"array<{arrow_type_name(t.value_type)}>"
    if pa.types.is_map(t):
        return f"map<{arrow_type_name(t.key_type)},{arrow_type_name(t.item_type)}>"
    if pa.types.is_struct(t):
        return "struct<" + ",".join(f"{f.name}:{arrow_type_name(f.type)}" for f in t) + ">"
    return str(t)


def open_path(path: str):
    """The Arrow file system of a path and the path within it."""
    from pyarrow import fs

    if path.startswith("file:"):
        return fs.LocalFileSystem(), path[len("file:") :].replace("///", "/", 1)
    if path.startswith("s3a://"):
        path = "s3://" + path[len("s3a://") :]
    return fs.FileSystem.from_uri(path)


def _footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.parquet as pq

    for batch in batches:
        out = []
        for path in batch["path"]:
            filesystem, local = open_path(path)
            schema = pq.read_schema(local, filesystem=filesystem)
            cols = [{"name": f.name, "type": arrow_type_name(f.type)} for f in schema]
            out.append({"file_path": path, "columns": cols})
        yield pd.DataFrame(out, columns=["file_path", "columns"])


def read_footers(
    spark: SparkSession, path: str, table_name: str, partition_by: tuple[str, ...] = ("year", "month")
) -> DataFrame:
    """One row per data file under ``path``: table_name, partition values parsed from the
    file's folder names (as strings), file_path and its footer columns in file order."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(path)
        .select("path")
    )
    footers = listing.mapInPandas(_footers, FOOTER_SCHEMA)
    return footers.select(
        F.lit(table_name).alias("table_name"),
        *[F.regexp_extract("file_path", f"/{p}=([^/]+)/", 1).alias(p) for p in partition_by],
        "file_path",
        "columns",
    )


def catalog_columns(spark: SparkSession, name: str, table_name: str) -> DataFrame:
    """A registered table's columns shaped for drift checks (table_name, column_name, ...)."""
    from silverline.sources.catalog import table_columns

    cols = table_columns(spark, name)
    return cols.select(F.lit(table_name).alias("table_name"), "column_name", "data_type", "is_partition")


def catalog_partitions(
    spark: SparkSession, name: str, table_name: str, partition_by: tuple[str, ...] = ("year", "month")
) -> DataFrame:
    """A registered table's partitions shaped for drift checks (table_name, year, month)."""
    from silverline.sources.catalog import table_partitions

    return table_partitions(spark, name, partition_by).select(F.lit(table_name).alias("table_name"), *partition_by)
