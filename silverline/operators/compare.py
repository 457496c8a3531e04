"""Compares the rows of two tables period by period, whatever their order and their files.

Rows are compared as multisets over all columns: a row that occurs twice on one side must occur
twice on the other. NULL equals NULL, and NaN equals NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _row_hash(columns: list[str]) -> Column:
    """64-bit hash of a row. Hashing skips NULLs, so each column also tells whether it is one."""
    return F.xxhash64(*[part for c in sorted(columns) for part in (F.col(c), F.col(c).isNull())])


def period_checksums(rows: DataFrame, partition_by: tuple[str, ...] = ("year", "month")) -> DataFrame:
    """Per period, the number of ``rows`` and a checksum that doesn't depend on their order.

    The checksum adds up row hashes, so tasks combine theirs before the shuffle and rows stay
    where they are. Columns must have the same names and types on both sides of a comparison.
    """
    data = [c for c in rows.columns if c not in partition_by]
    return rows.groupBy(*partition_by).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(_row_hash(data).cast("decimal(28,0)")).alias("checksum")
    )


def row_differences(expected: DataFrame, found: DataFrame, partition_by: tuple[str, ...] = ("year", "month")) -> DataFrame:
    """Per period, the rows of both sides and those that only one side has.

    Copies of a row are combined before the shuffle, which carries all columns: compare only
    periods whose checksums differ.
    """
    sides = expected.withColumn("_side", F.lit(1)).unionByName(found.withColumn("_side", F.lit(-1)))
    copies = sides.groupBy(*expected.columns).agg(
        F.count_if(F.col("_side") > 0).alias("_expected"), F.count_if(F.col("_side") < 0).alias("_found")
    )
    more = F.col("_expected") - F.col("_found")
    return copies.groupBy(*partition_by).agg(
        F.sum("_expected").alias("expected_rows"),
        F.sum("_found").alias("found_rows"),
        F.sum(F.greatest(more, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(-more, F.lit(0))).alias("surplus_rows"),
    )
