"""Takes in deliveries that repeat landed months, and redoes only the months whose trips changed.

A journal keeps one small row when a change of a month begins and one when it is complete, with
the month's totals. Rows are only ever added to it, each delivery in a single file, so a stop
leaves it whole. A month whose latest change isn't complete is taken in again by the next run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, LongType, StringType, StructField, StructType

from silverline.operators.compare import period_checksums
from silverline.plans.refine import RefineTargets, read_silver, refine, select_periods
from silverline.sources.landing import fit_to_schema, land_monthly, parse_period, source_path
from silverline.sources.tables import read_partitioned, with_string_partitions
from silverline.spec import TRIPS, RefineSpec


def journal_schema(spec: RefineSpec = TRIPS) -> StructType:
    """``trips`` and ``total_amount`` describe the month's clean rows; ``trips`` is NULL where a change begins."""
    kinds = {"revision": LongType(), "landed_rows": LongType(), "checksum": DecimalType(38, 0), "trips": LongType(), "total_amount": DoubleType()}
    return StructType([StructField(c, StringType()) for c in spec.partition_by] + [StructField(c, t) for c, t in kinds.items()])


def _latest(spark: SparkSession, journal_path: str, spec: RefineSpec) -> DataFrame:
    """Per month, the latest revision begun and the journal row of the latest one completed."""
    journal = read_partitioned(spark, journal_path, journal_schema(spec))
    completed = F.when(F.col("trips").isNotNull(), F.col("revision"))
    row = F.struct("revision", "landed_rows", "checksum", "trips", "total_amount")
    return journal.groupBy(*spec.partition_by).agg(F.max("revision").alias("begun"), F.max_by(row, completed).alias("done"))


def monthly_report(spark: SparkSession, journal_path: str, spec: RefineSpec = TRIPS) -> DataFrame:
    """Clean trips and their total amount per month, with the number of deliveries that changed the month.

    Reads the journal only. Months without clean trips are left out.
    """
    report = _latest(spark, journal_path, spec).select(*spec.partition_by, "done.trips", "done.total_amount", "done.revision")
    return report.filter("trips > 0")


def take_delivery(
    spark: SparkSession,
    source_template: str,
    periods: list[str],
    raw_path: str,
    schema: StructType,
    targets: RefineTargets,
    journal_path: str,
    spec: RefineSpec = TRIPS,
) -> list[str]:
    """Takes in one file per period ('YYYY-MM') and returns the periods whose rows changed.

    A file with the rows of its landed month, in whatever order, causes no write. Any other
    replaces the month in the raw table, whose columns ``schema`` gives, and then in the clean and
    quarantine tables and the report. The files are read once to compare checksums; rows landed
    earlier are not read.
    """
    by = spec.partition_by
    named = {parse_period(p): p for p in periods}
    if not named:
        return []
    data = StructType([f for f in schema.fields if f.name not in by])
    files = [
        fit_to_schema(spark.read.parquet(source_path(source_template, p)), data).withColumns({by[0]: F.lit(y), by[1]: F.lit(m)})
        for (y, m), p in named.items()
    ]
    sums = period_checksums(reduce(DataFrame.unionByName, files), by).collect()
    delivered = {(r[0], r[1]): (r["rows"], r.checksum) for r in sums}
    known = {(r[0], r[1]): r for r in _latest(spark, journal_path, spec).collect()}

    changes = []
    for period in named:
        given, last = delivered.get(period, (0, None)), known.get(period)
        done = last.done if last else None
        begun, revision = last.begun if last else 0, done.revision if done else 0
        if begun != revision or given != ((done.landed_rows, done.checksum) if done else (0, None)):
            changes.append((*period, revision + 1, *given))
    if not changes:
        return []

    def note(totals: dict[tuple[str, str], tuple[int | None, float | None]], otherwise: tuple[int | None, None]) -> None:
        entries = [(*change, *totals.get(change[:2], otherwise)) for change in changes]
        spark.createDataFrame(entries, journal_schema(spec)).coalesce(1).write.mode("append").parquet(journal_path)

    note({}, (None, None))
    changed = [named[change[:2]] for change in changes]
    land_monthly(spark, source_template, changed, raw_path, by, schema)
    refine(spark, read_partitioned(spark, raw_path, with_string_partitions(schema, by)), targets, spec, changed)
    clean = select_periods(read_silver(spark, targets.silver_path, schema, spec), [change[:2] for change in changes], spec)
    totals = clean.groupBy(*by).agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount"))
    note({(r[0], r[1]): (r.trips, r.total_amount) for r in totals.collect()}, (0, None))
    return changed
