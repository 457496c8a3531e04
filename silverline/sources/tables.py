"""Reading named Parquet tables and writing partitioned Parquet that replaces whole periods."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Partitions that one task keeps files open for. Rows of further ones are sorted first.
OPEN_FILES = 64
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def with_string_partitions(schema: StructType, partition_by: tuple[str, ...]) -> StructType:
    """``schema`` with the partition columns typed STRING and moved to the end.

    Partition inference would read ``month=07`` as the integer 7 and write it back as
    ``month=7``; a STRING partition column keeps the text of the folder name.
    """
    data = [f for f in schema.fields if f.name not in partition_by]
    return StructType(data + [StructField(p, StringType(), True) for p in partition_by])


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads a partitioned Parquet folder with an explicit schema (partition columns included).

    An explicit schema keeps partition values as strings and lets an empty folder be read;
    a folder that was never written reads as an empty table.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the session's ``spark.checkpoint.dir``.

    On a cluster this is the shared location the cluster names. When it is unset (a local
    session), a folder under the system temp directory is created and set once.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    import tempfile

    root = tempfile.mkdtemp(prefix="silverline-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under :func:`work_root`."""
    return f"{work_root(spark)}/silverline/{job}/{uuid.uuid4().hex}"


def save(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as a table under the shared work folder and read back, which cuts its lineage."""
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_run_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder that :func:`new_run_folder` named earlier in the same run."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def files_in(spark: SparkSession, path: str) -> list[str]:
    """The file ``path``, or the data files directly in the folder ``path``, hidden ones left out."""
    p, fs = _hadoop_path(spark, path)
    if fs.getFileStatus(p).isFile():
        return [fs.makeQualified(p).toString()]
    files = [s.getPath() for s in fs.listStatus(p) if s.isFile()]
    return sorted(f.toString() for f in files if f.getName()[0] not in "._")


def partition_path(path: str, partition_by: tuple[str, ...], values: tuple[str, ...]) -> str:
    return path.rstrip("/") + "/" + "/".join(f"{k}={v}" for k, v in zip(partition_by, values))


def write_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...] = ("year", "month"), mode: str = "overwrite") -> None:
    """Writes ``df`` as Parquet partitioned by ``partition_by``, replacing whole partitions.

    Dynamic partition overwrite replaces exactly the partitions that receive rows and leaves
    all others alone, so a rerun of the same periods is idempotent; a period that must lose
    all its rows is emptied with :func:`clear_partitions`. Spark writes through a commit
    protocol: a failed task is retried and a failed job raises without committing its files.
    With ``mode="append"`` the files are added to those already there.

    Each task writes the files of its partitions side by side. Writing them one after another
    would sort the task's rows first, which takes memory for all of them.
    """
    conf = df.sparkSession.conf
    before = conf.get(_OPEN_FILES_SETTING)
    conf.set(_OPEN_FILES_SETTING, OPEN_FILES)
    try:
        (
            df.write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(path)
        )
    finally:
        conf.set(_OPEN_FILES_SETTING, before)


def clear_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...], partitions: list[tuple[str, ...]]) -> None:
    """Empties the listed partitions of ``path`` that exist, using ``df``'s data columns as schema."""
    if not partitions:
        return
    spark = df.sparkSession
    empty = df.select(*[c for c in df.columns if c not in partition_by]).limit(0)
    for values in partitions:
        target = partition_path(path, partition_by, tuple(values))
        if path_exists(spark, target):
            empty.write.mode("overwrite").parquet(target)


def partitions_in(df: DataFrame, partition_by: tuple[str, ...]) -> list[tuple[str, ...]]:
    """Distinct partition values present in ``df`` (one row per period; a small result)."""
    return [tuple(r) for r in df.select(*partition_by).distinct().collect()]
