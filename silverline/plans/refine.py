"""The refinement job: raw trips -> quarantine, clean table and per-period run metrics.

Dataflow of one run over the raw rows of some periods:

1. Per period: routing counts and the NULL profile of the required columns, one row per
   period, written to the metrics table, from a first pass that reads the tested columns.
2. Out-of-period rows are written unchanged to quarantine, partitioned by period.
3. Clean rows, labelled and without codes, are written to the clean table.

Both writes replace whole periods (dynamic partition overwrite), and a period of the run
that no longer has rows for a sink is emptied there, so reruns and backfills are
idempotent and never leave stale rows. Any failed write raises.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from silverline.functions.periods import accepted_window
from silverline.functions.quality import in_period
from silverline.operators.periods import filter_out_of_period
from silverline.operators.quality import routing_counts
from silverline.operators.refine import silver_rows
from silverline.plans.profiles import profile_schema, store_profiles
from silverline.sources.catalog import qualified, register_table
from silverline.sources.compaction import keep_replaced
from silverline.sources.landing import parse_period
from silverline.sources.tables import clear_partitions, read_partitioned, with_string_partitions, write_partitions
from silverline.spec import TRIPS, RefineSpec

log = logging.getLogger(__name__)

COUNT_COLUMNS = ("total_count", "valid_count", "invalid_count", "unrouted_count", "clean_count")


@dataclass(frozen=True)
class RefineTargets:
    """Where a run writes: clean table, quarantine and metrics folders, and optionally the
    catalog database and table name under which the clean table is registered, and a folder for
    value profiles of the clean rows (see :mod:`silverline.plans.profiles`)."""

    silver_path: str
    quarantine_path: str
    metrics_path: str
    database: str | None = None
    silver_table: str = "silver_trips"
    profiles_path: str | None = None

    @staticmethod
    def under(root: str, database: str | None = None) -> "RefineTargets":
        root = root.rstrip("/")
        return RefineTargets(f"{root}/silver", f"{root}/quarantine", f"{root}/metrics", database)


def metrics_schema(spec: RefineSpec = TRIPS) -> StructType:
    fields = [StructField(c, LongType(), False) for c in COUNT_COLUMNS]
    fields += [StructField(f"null_{c}", LongType(), False) for c in spec.required]
    fields += [StructField(spec.year, StringType(), True), StructField(spec.month, StringType(), True)]
    return StructType(fields)


def silver_schema(raw_schema: StructType, spec: RefineSpec = TRIPS) -> StructType:
    data = [f for f in raw_schema.fields if f.name not in spec.code_columns]
    labels = [StructField(c, StringType(), False) for c in spec.label_columns]
    return with_string_partitions(StructType(data + labels), spec.partition_by)


def select_periods(raw: DataFrame, periods: list[tuple[str, str]], spec: RefineSpec) -> DataFrame:
    """Rows of the named periods; a partition filter on a partitioned table."""
    cond = F.lit(False)
    for y, m in periods:
        cond = cond | ((F.col(spec.year) == y) & (F.col(spec.month) == m))
    return raw.filter(cond)


def period_slices(raw: DataFrame, periods: list[tuple[str, str]], spec: RefineSpec, inside: bool) -> DataFrame:
    """Rows of the given periods whose dropoff is inside (or outside) the period's window.

    One scan per period, combined with ``unionByName``: on a table partitioned by period each
    scan reads only its own partition, and the literal time bounds are pushed into the
    Parquet reader, which skips row groups whose dropoff range lies wholly on the wrong side
    (out-of-period rows are rare, so the quarantine scan reads little). The scans also run
    as separate tasks, one set per period.
    """
    ts = F.col(spec.timestamp)
    ts_type = raw.schema[spec.timestamp].dataType

    def literal(value):
        # Text cast to the column's own type: constant-folded, zone-free for TIMESTAMP_NTZ.
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast(ts_type)

    slices = []
    for y, m in periods:
        match = (F.col(spec.year) == y) & (F.col(spec.month) == m)
        try:
            start, end = (literal(v) for v in accepted_window(y, m, spec.slack_days))
        except ValueError:
            # Not a calendar month in Python's reading: keep the row-level test for it.
            test = in_period(spec)
            slices.append(raw.filter(match & (test if inside else ~test)))
            continue
        window = (ts >= start) & (ts < end) if inside else (ts < start) | (ts >= end)
        slices.append(raw.filter(match & window))
    return reduce(lambda a, b: a.unionByName(b), slices)


def refine(
    spark: SparkSession,
    raw: DataFrame,
    targets: RefineTargets,
    spec: RefineSpec = TRIPS,
    periods: list[str] | None = None,
    partitioned_input: bool = True,
) -> DataFrame:
    """Runs the refinement over ``raw`` (all periods, or only ``periods`` 'YYYY-MM') and
    returns its metrics: one row per period with total, valid, invalid, unrouted and clean
    counts. Named periods without rows give zeros and have their outputs emptied.

    ``partitioned_input`` says that ``raw`` is stored partitioned by period (the raw table):
    the quarantine sink then reads each period's partition separately with literal time
    bounds (see :func:`period_slices`), so Parquet statistics skip the row groups that hold
    no out-of-period rows. For a flat input holding many periods per file, pass False: the
    quarantine sink is then one scan with the row-level period test, so no file is read
    twice. The clean sink is always one scan.

    A first aggregate pass, pruned to the tested columns, gives the metrics. The quarantine
    table is written next and the clean table last, however many periods are named. Rows that
    lie in no period order are gathered by period first, which keeps the files few.
    """
    named = [parse_period(p) for p in dict.fromkeys(periods)] if periods is not None else None
    if named is not None:
        raw = select_periods(raw, named, spec)
    # One row per period, small enough to bring to the driver.
    counted = {(r[spec.year], r[spec.month]): r.asDict() for r in routing_counts(raw, spec, with_nulls=True).collect()}
    run_periods = list(counted)
    if named is not None:
        zero = {c: 0 for c in COUNT_COLUMNS} | {f"null_{c}": 0 for c in spec.required}
        for y, m in named:
            counted.setdefault((y, m), zero | {spec.year: y, spec.month: m})
        run_periods = list(dict.fromkeys(named + run_periods))
    for (y, m), row in sorted(counted.items()):
        log.info(
            "period %s-%s: %s; nulls %s",
            y,
            m,
            {c: row[c] for c in COUNT_COLUMNS},
            {c: row[f"null_{c}"] for c in spec.required},
        )

    schema = metrics_schema(spec)
    metrics_rows = [tuple(counted[p][f.name] for f in schema.fields) for p in run_periods]
    metrics = spark.createDataFrame(metrics_rows, schema)

    # Quarantine: only periods that have out-of-period rows; others are emptied.
    invalid_periods = [p for p in run_periods if counted[p]["invalid_count"] > 0]
    no_invalid = [p for p in run_periods if counted[p]["invalid_count"] == 0]
    if invalid_periods:
        if partitioned_input:
            quarantined = period_slices(raw, invalid_periods, spec, inside=False)
        else:
            quarantined = select_periods(filter_out_of_period(raw, spec), invalid_periods, spec)
        write_partitions(quarantined.hint("rebalance", *spec.partition_by), targets.quarantine_path, spec.partition_by)
    clear_partitions(raw, targets.quarantine_path, spec.partition_by, no_invalid)

    # Clean rows replace every period of the run.
    clean_periods = [p for p in run_periods if counted[p]["clean_count"] > 0]
    no_clean = [p for p in run_periods if counted[p]["clean_count"] == 0]
    if clean_periods:
        # Nearly every row of a period is clean, so statistics cannot skip row groups here:
        # one scan with the row-level test (its IsNotNull conjuncts pushed into the reader).
        clean = silver_rows(raw, spec)
        write_partitions(clean if partitioned_input else clean.hint("rebalance", *spec.partition_by), targets.silver_path, spec.partition_by)
    clear_partitions(silver_rows(raw.limit(0), spec), targets.silver_path, spec.partition_by, no_clean)

    if targets.profiles_path:
        if clean_periods:
            written = read_silver(spark, targets.silver_path, raw.schema, spec)
            store_profiles(select_periods(written, clean_periods, spec), targets.profiles_path, spec)
        clear_partitions(spark.createDataFrame([], profile_schema(spec)), targets.profiles_path, spec.partition_by, no_clean)

    write_partitions(metrics, targets.metrics_path, spec.partition_by)
    if targets.database:
        register_table(
            spark,
            targets.silver_path,
            targets.silver_table,
            targets.database,
            spec.partition_by,
            silver_schema(raw.schema, spec),
        )
        keep_replaced(spark, qualified(targets.database, targets.silver_table), run_periods, spec.partition_by)
    # The run's own counts, independent of the files a later run may replace.
    return metrics.select(spec.year, spec.month, *COUNT_COLUMNS)


def read_metrics(
    spark: SparkSession, metrics_path: str, spec: RefineSpec = TRIPS, periods: list[tuple[str, str]] | None = None
) -> DataFrame:
    """Run metrics as written: year, month and the five counts (optionally some periods)."""
    df = read_partitioned(spark, metrics_path, metrics_schema(spec))
    if periods is not None:
        df = select_periods(df, periods, spec)
    return df.select(spec.year, spec.month, *COUNT_COLUMNS)


def read_null_profile(
    spark: SparkSession, metrics_path: str, spec: RefineSpec = TRIPS, periods: list[tuple[str, str]] | None = None
) -> DataFrame:
    """The NULL profile a run recorded: per period, rows and NULL count of each required column."""
    df = read_partitioned(spark, metrics_path, metrics_schema(spec))
    if periods is not None:
        df = select_periods(df, periods, spec)
    return df.select(
        spec.year,
        spec.month,
        F.col("total_count").alias("row_count"),
        *[F.col(f"null_{c}").alias(c) for c in spec.required],
    )


def read_silver(spark: SparkSession, silver_path: str, raw_schema: StructType, spec: RefineSpec = TRIPS) -> DataFrame:
    return read_partitioned(spark, silver_path, silver_schema(raw_schema, spec))


def read_quarantine(spark: SparkSession, quarantine_path: str, raw_schema: StructType, spec: RefineSpec = TRIPS) -> DataFrame:
    return read_partitioned(spark, quarantine_path, with_string_partitions(raw_schema, spec.partition_by))
