"""Reports over clean trips: volumes per period, label, vendor, zone, zone pair, hour and day.

Every report is one aggregate over the clean rows. Spark partial-aggregates map-side, so a
hot key (one pickup zone holds about a tenth of all trips) is pre-combined per task before
the exchange and does not concentrate raw rows on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverline.functions.time import hour_of
from silverline.spec import TRIPS, RefineSpec


def _count():
    return F.count(F.lit(1))


def trips_by_label(silver: DataFrame, label: str, spec: RefineSpec = TRIPS) -> DataFrame:
    """Clean trips per period and value of one label column."""
    return silver.groupBy(*spec.partition_by, label).agg(_count().alias("trips"))


def vendor_totals(silver: DataFrame, spec: RefineSpec = TRIPS) -> DataFrame:
    """Per period and vendor label: trips, total distance and total amount."""
    return silver.groupBy(*spec.partition_by, "VendorID_label").agg(
        _count().alias("trips"),
        F.sum("trip_distance").alias("distance_sum"),
        F.sum("total_amount").alias("amount_sum"),
    )


def pickup_zone_counts(clean: DataFrame, spec: RefineSpec = TRIPS) -> DataFrame:
    """Per period and pickup zone: trips and total amount."""
    return clean.groupBy(*spec.partition_by, "PULocationID").agg(
        _count().alias("trips"), F.sum("total_amount").alias("amount_sum")
    )


def top_pickup_zones(clean: DataFrame, k: int = 10, spec: RefineSpec = TRIPS) -> DataFrame:
    """The ``k`` busiest pickup zones of each period; ties go to the smaller zone id.

    The ranking window runs over per-zone counts (at most one row per zone and period),
    never over raw trips.
    """
    counts = clean.groupBy(*spec.partition_by, "PULocationID").agg(_count().alias("trips"))
    w = Window.partitionBy(*spec.partition_by).orderBy(F.col("trips").desc(), F.col("PULocationID").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(*spec.partition_by, "rank", "PULocationID", "trips")
    )


def od_pair_counts(clean: DataFrame, spec: RefineSpec = TRIPS) -> DataFrame:
    """Per period and ordered (pickup, dropoff) zone pair: trips and total distance."""
    return clean.groupBy(*spec.partition_by, "PULocationID", "DOLocationID").agg(
        _count().alias("trips"), F.sum("trip_distance").alias("distance_sum")
    )


def approx_distinct_od_pairs(clean: DataFrame, rsd: float = 0.01, spec: RefineSpec = TRIPS) -> DataFrame:
    """Per period: HyperLogLog++ estimate of distinct ordered zone pairs (fixed-size sketch)."""
    return clean.groupBy(*spec.partition_by).agg(
        F.approx_count_distinct(F.struct("PULocationID", "DOLocationID"), rsd).cast("double").alias("distinct_pairs")
    )


def duration_quantiles(
    clean: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000, spec: RefineSpec = TRIPS
) -> DataFrame:
    """Per period: exact trip count and approximate duration quantiles in seconds.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial sketches, so
    memory does not grow with the number of trips; the rank error is at most n / accuracy.
    """
    # Wall-clock difference of two TIMESTAMP_NTZ values; no time zone is involved.
    between = F.col("tpep_dropoff_datetime") - F.col("tpep_pickup_datetime")
    duration = between.cast("interval second").cast("decimal(18,6)").cast("double")
    q = F.percentile_approx(duration, list(quantiles), accuracy)
    names = [f"p{round(x * 100):d}_seconds" for x in quantiles]
    return clean.groupBy(*spec.partition_by).agg(_count().alias("trips"), q.alias("_q")).select(
        *spec.partition_by, "trips", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)]
    )


def hourly_pickups(clean: DataFrame) -> DataFrame:
    """Trips per wall-clock pickup hour over the whole table, whatever the row's period."""
    return clean.groupBy(hour_of("tpep_pickup_datetime").alias("pickup_hour")).agg(_count().alias("trips"))


def daily_dropoffs(clean: DataFrame, spec: RefineSpec = TRIPS) -> DataFrame:
    """Per period and dropoff date: trips and total amount."""
    return clean.groupBy(*spec.partition_by, F.to_date("tpep_dropoff_datetime").alias("dropoff_date")).agg(
        _count().alias("trips"), F.sum("total_amount").alias("amount_sum")
    )


def nonpositive_amount_trips(clean: DataFrame, spec: RefineSpec = TRIPS) -> DataFrame:
    """Per period: clean trips with total amount zero or below (refunds the rules let through)."""
    return (
        clean.filter(F.col("total_amount") <= 0)
        .groupBy(*spec.partition_by)
        .agg(_count().alias("trips"), F.sum("total_amount").alias("amount_sum"))
    )


def tip_share(silver: DataFrame, spec: RefineSpec = TRIPS) -> DataFrame:
    """Per period and payment label: trips, fare and tip totals and tips as a share of fares
    (NULL when the fares sum to zero)."""
    sums = silver.groupBy(*spec.partition_by, "payment_type_label").agg(
        _count().alias("trips"),
        F.sum("fare_amount").alias("fare_sum"),
        F.sum("tip_amount").alias("tip_sum"),
    )
    return sums.withColumn(
        "tip_share", F.when(F.col("fare_sum") != 0, F.col("tip_sum") / F.col("fare_sum"))
    )
