"""Shared helpers: table folders, DuckDB over them, and comparable forms of results."""

from __future__ import annotations

import math
import os
from datetime import datetime

import duckdb

TABLES = (
    "trip_records",
    "metric_points",
    "landing_files",
    "ingest_runs",
    "file_schemas",
    "catalog_columns",
    "catalog_partitions",
)


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_dir(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """Comparable form of a result value: floats rounded, NaN named, zones dropped."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[str]:
    return sorted(repr(tuple(norm(x) for x in r)) for r in df.collect())


def sql_rows(con, sql: str) -> list[str]:
    return sorted(repr(tuple(norm(x) for x in r)) for r in con.sql(sql).fetchall())


def assert_same(df, con, sql: str) -> None:
    rel = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    got, want = rows_of(df), sql_rows(con, sql)
    assert len(got) == len(want)
    assert got == want
