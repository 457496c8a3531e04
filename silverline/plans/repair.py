"""Finds the periods of the clean table that failed or repeated writes left wrong, and refines them again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from silverline.operators.compare import period_checksums, row_differences
from silverline.operators.refine import silver_rows
from silverline.plans.refine import RefineTargets, read_silver, refine, select_periods
from silverline.sources.tables import partitions_in
from silverline.spec import TRIPS, RefineSpec

COUNTS = ("expected_rows", "found_rows", "missing_rows", "surplus_rows")


def repair(
    spark: SparkSession, raw: DataFrame, targets: RefineTargets, spec: RefineSpec = TRIPS, partitioned_input: bool = True
) -> DataFrame:
    """Compares each period of ``raw`` with its clean rows on storage and refines those that differ.

    Returns one row per period of ``raw``: expected and found clean rows, rows that only one of
    both has, and whether the period was refined again. Checksums tell which periods differ; only
    those are compared row by row. The files of all other periods stay as they are, and so do
    clean periods that ``raw`` no longer holds. After a stop, run it again.
    """
    by = spec.partition_by
    expected = silver_rows(raw, spec)
    found = read_silver(spark, targets.silver_path, raw.schema, spec).select(*expected.columns)
    wanted, stored = ({(r[0], r[1]): (r["rows"], r.checksum) for r in period_checksums(side, by).collect()} for side in (expected, found))
    periods = sorted(partitions_in(raw, by))
    wrong = [p for p in periods if wanted.get(p) != stored.get(p)]

    report = {p: (wanted[p][0], wanted[p][0], 0, 0) if p in wanted else (0, 0, 0, 0) for p in periods}
    if wrong:
        differences = row_differences(select_periods(expected, wrong, spec), select_periods(found, wrong, spec), by)
        report |= {(r[0], r[1]): tuple(r[c] for c in COUNTS) for r in differences.collect()}
        refine(spark, raw, targets, spec, [f"{y}-{m}" for y, m in wrong], partitioned_input)
    schema = StructType(
        [StructField(c, StringType()) for c in by] + [StructField(c, LongType()) for c in COUNTS] + [StructField("repaired", BooleanType())]
    )
    return spark.createDataFrame([(*p, *counts, p in wrong) for p, counts in report.items()], schema)
