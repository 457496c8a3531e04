"""Small files are merged without losing or repeating a row, wherever the merge is stopped."""

from __future__ import annotations

import uuid
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from table_helpers import rows_of, tables_dir

from silverline.operators.refine import silver_rows
from silverline.plans.refine import  silver_schema
from silverline.sources.catalog import qualified, register_table
from silverline.sources.tables import read_table, write_partitions


class Stop(Exception):
    pass


def files(folder: str) -> dict[str, int]:
    return {str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def clean_table(spark, folder, pieces=6, tables="sf0.001"):
    raw = read_table(spark, tables_dir(tables), "trip_records")
    write_partitions(silver_rows(raw).repartition(pieces), folder)
    database = f"lake_{uuid.uuid4().hex[:12]}"
    register_table(spark, folder, "silver_trips", database, schema=silver_schema(raw.schema))
    return raw, database, qualified(database, "silver_trips")


def test_partitions_are_written_without_a_sort(spark, scratch, monkeypatch):
    """A sort would hold all rows of a task; Spark leaves it out if a task may keep several files open."""
    setting, write, seen = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *args: (seen.append(int(spark.conf.get(setting))), write(self, *args))[1])
    before = spark.conf.get(setting)
    rows = spark.range(1000).selectExpr("id", "'2024' AS year", "CAST(id % 100 AS STRING) AS month")
    write_partitions(rows, f"{scratch}/parts")
    assert seen[0] > 1 and spark.conf.get(setting) == before
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/parts").collect()) == list(range(1000))
