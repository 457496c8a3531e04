"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one window sorts on average.
ROWS_PER_LOT = 4_000


def running_total(df: DataFrame, group: list[str], value: Column, name: str, rows: int, order: list[str]) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows of the same group that come before.

    The order is fixed by the columns ``order`` but otherwise arbitrary: rows are dealt into
    lots by a hash of them, so that a group holding a third of all ``rows`` is summed in many
    tasks, and the lots' own totals place them one after another. Groups match with NULL equal.
    """
    lots = max(1, -(-rows // ROWS_PER_LOT))
    dealt = df.withColumn("_lot", F.pmod(F.xxhash64(*order), F.lit(lots))).withColumn("_value", value)
    sums = dealt.groupBy(*group, "_lot").agg(F.sum("_value").alias("_sum"))
    before = F.coalesce(F.sum("_sum").over(Window.partitionBy(*group).orderBy("_lot").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sums.withColumn("_start", before).drop("_sum").withColumnsRenamed({c: f"_{c}" for c in group} | {"_lot": "_lot_"})
    own = F.coalesce(F.sum("_value").over(Window.partitionBy(*group, "_lot").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    same = F.col("_lot") == F.col("_lot_")
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    placed = dealt.withColumn("_own", own).join(starts, same)
    return placed.withColumn(name, F.col("_start") + F.col("_own")).select(*df.columns, name)
