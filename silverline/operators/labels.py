"""Decoding code columns into labels, dropping the codes, and reports on both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.functions.labels import decode_table, is_known_code
from silverline.spec import PAYMENT_TYPE, RATE_CODE, TRIPS, VENDOR, CodeTable, RefineSpec


def decode(df: DataFrame, table: CodeTable) -> DataFrame:
    """Adds ``table.label_column``: the code's label, or the default for other codes and NULL."""
    return df.withColumn(table.label_column, decode_table(table))


def decode_payment_type(df: DataFrame) -> DataFrame:
    return decode(df, PAYMENT_TYPE)


def decode_rate_code(df: DataFrame) -> DataFrame:
    return decode(df, RATE_CODE)


def decode_vendor(df: DataFrame) -> DataFrame:
    return decode(df, VENDOR)


def decode_all(df: DataFrame, spec: RefineSpec = TRIPS) -> DataFrame:
    """Adds every label column of the spec, in the spec's order, in one projection."""
    return df.withColumns({t.label_column: decode_table(t) for t in spec.code_tables})


def drop_codes(df: DataFrame, columns: tuple[str, ...] = TRIPS.code_columns) -> DataFrame:
    """Removes the decoded code columns and keeps every other column."""
    return df.drop(*columns)


def label_counts(silver: DataFrame, spec: RefineSpec = TRIPS) -> DataFrame:
    """Per period, label column and label: number of rows.

    Each row is expanded into one (label_column, label) pair per label column and counted
    with a single aggregate (partial aggregation map-side), instead of one scan per column.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("label_column"), F.col(c).alias("label")) for c in spec.label_columns])
    return (
        silver.select(*spec.partition_by, F.inline(pairs))
        .groupBy(*spec.partition_by, "label_column", "label")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def unknown_code_counts(clean: DataFrame, spec: RefineSpec = TRIPS) -> DataFrame:
    """Per period, code column and code: clean rows whose code has no label of its own.

    These codes are lost when the code columns are dropped. Only unknown (code column,
    code) pairs are emitted per row, so the expansion is filtered before the shuffle.
    """
    entries = F.array(
        *[
            F.struct(
                F.lit(t.code_column).alias("code_column"),
                F.col(t.code_column).cast("long").alias("code"),
                is_known_code(t).alias("known"),
            )
            for t in spec.code_tables
        ]
    )
    unknown = F.filter(entries, lambda e: ~e["known"])
    return (
        clean.select(*spec.partition_by, F.inline(unknown))
        .groupBy(*spec.partition_by, "code_column", "code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
