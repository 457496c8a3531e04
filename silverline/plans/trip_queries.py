"""Named queries over the raw trip table ``trip_records`` of a folder of Parquet tables.

Each query takes ``(spark, tables_dir)`` and returns a lazy DataFrame. The ``*_SQL``
constants state the same result in plain SQL over views named after the tables; the test
suite runs them in DuckDB to check the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from silverline.functions.periods import period_label
from silverline.operators import labels, periods, quality, trip_reports
from silverline.operators.forecast import forecast_month, zone_hours
from silverline.operators.refine import clean_trips, silver_rows
from silverline.sources.tables import read_table, save
from silverline.spec import TRIPS

RAW_TABLE = "trip_records"


def raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RAW_TABLE)


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_trips(raw_trips(spark, tables_dir), TRIPS)


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_rows(raw_trips(spark, tables_dir), TRIPS)


# Shared SQL: period bounds of every raw row, and the clean rows.
ROUTED_TRIPS_SQL = """
WITH first_days AS (
    SELECT *, try_cast(year || '-' || month || '-01' AS DATE) AS _first FROM trip_records
), routed AS (
    SELECT *, _first - 2 AS _start, last_day(_first) + 2 AS _end,
           CAST(tpep_dropoff_datetime AS DATE) AS _d
    FROM first_days
)"""

CLEAN_TRIPS_SQL = (
    ROUTED_TRIPS_SQL
    + """, clean AS (
    SELECT * EXCLUDE (_first, _start, _end, _d) , _first, _d FROM routed
    WHERE _d BETWEEN _start AND _end
      AND VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
      AND tpep_dropoff_datetime IS NOT NULL
      AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
      AND total_amount IS NOT NULL AND NOT isnan(total_amount)
      AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
      AND trip_distance > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime
), silver AS (
    SELECT *,
        CASE payment_type WHEN 0 THEN 'Flex Fare trip' WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash'
            WHEN 3 THEN 'No Charge' WHEN 4 THEN 'Dispute' WHEN 6 THEN 'Voided trip'
            ELSE 'Unknown' END AS payment_type_label,
        CASE RatecodeID WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
            WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride'
            ELSE 'Null / unknown' END AS rate_code_label,
        CASE VendorID WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'Curb Mobility, LLC'
            WHEN 6 THEN 'Myle Technologies Inc' WHEN 7 THEN 'Helix' ELSE 'Unknown' END AS VendorID_label
    FROM clean
)"""
)


# ---------------------------------------------------------------- reports on clean trips


def trips_by_month_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips per period and payment type label."""
    return trip_reports.trips_by_label(_silver(spark, tables_dir), "payment_type_label")


TRIPS_BY_MONTH_PAYMENT_SQL = (
    CLEAN_TRIPS_SQL
    + """
SELECT year, month, payment_type_label, count(*) AS trips FROM silver GROUP BY ALL"""
)


def label_counts_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period, every label column and label with its number of clean trips."""
    return labels.label_counts(_silver(spark, tables_dir))


LABEL_COUNTS_BY_PERIOD_SQL = (
    CLEAN_TRIPS_SQL
    + """
SELECT year, month, 'payment_type_label' AS label_column, payment_type_label AS label, count(*) AS trips
FROM silver GROUP BY ALL
UNION ALL
SELECT year, month, 'rate_code_label', rate_code_label, count(*) FROM silver GROUP BY ALL
UNION ALL
SELECT year, month, 'VendorID_label', VendorID_label, count(*) FROM silver GROUP BY ALL"""
)


def vendor_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period and vendor label: clean trips, total distance and total amount."""
    return trip_reports.vendor_totals(_silver(spark, tables_dir))


VENDOR_MONTH_TOTALS_SQL = (
    CLEAN_TRIPS_SQL
    + """
SELECT year, month, VendorID_label, count(*) AS trips, sum(trip_distance) AS distance_sum,
       sum(total_amount) AS amount_sum
FROM silver GROUP BY ALL"""
)


def pickup_zone_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period and pickup zone: clean trips and their total amount."""
    return trip_reports.pickup_zone_counts(_clean(spark, tables_dir))


PICKUP_ZONE_COUNTS_SQL = (
    CLEAN_TRIPS_SQL
    + """
SELECT year, month, PULocationID, count(*) AS trips, sum(total_amount) AS amount_sum
FROM clean GROUP BY ALL"""
)


def top_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest pickup zones of each period by clean trips."""
    return trip_reports.top_pickup_zones(_clean(spark, tables_dir), 10)


TOP_PICKUP_ZONES_SQL = (
    CLEAN_TRIPS_SQL
    + """, counts AS (
    SELECT year, month, PULocationID, count(*) AS trips FROM clean GROUP BY ALL
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY trips DESC, PULocationID) AS INTEGER) AS rank
    FROM counts
)
SELECT year, month, rank, PULocationID, trips FROM ranked WHERE rank <= 10"""
)


def od_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period and ordered zone pair: clean trips and total distance."""
    return trip_reports.od_pair_counts(_clean(spark, tables_dir))


OD_PAIR_COUNTS_SQL = (
    CLEAN_TRIPS_SQL
    + """
SELECT year, month, PULocationID, DOLocationID, count(*) AS trips, sum(trip_distance) AS distance_sum
FROM clean GROUP BY ALL"""
)


def approx_distinct_od_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period: estimated number of distinct ordered zone pairs among clean trips."""
    return trip_reports.approx_distinct_od_pairs(_clean(spark, tables_dir))


EXACT_DISTINCT_OD_PAIRS_SQL = (
    CLEAN_TRIPS_SQL
    + """
SELECT year, month, CAST(count(DISTINCT (PULocationID, DOLocationID)) AS DOUBLE) AS distinct_pairs
FROM clean GROUP BY ALL"""
)


def duration_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period: clean trips and approximate p50, p90, p99 trip durations in seconds."""
    return trip_reports.duration_quantiles(_clean(spark, tables_dir))


def hourly_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips per wall-clock pickup hour."""
    return trip_reports.hourly_pickups(_clean(spark, tables_dir))


HOURLY_PICKUPS_SQL = (
    CLEAN_TRIPS_SQL
    + """
SELECT date_trunc('hour', tpep_pickup_datetime) AS pickup_hour, count(*) AS trips FROM clean GROUP BY ALL"""
)


def forecast_zone_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips per pickup zone and hour of the newest month, with their forecast from the
    time before it. The trips are read once, for the hourly counts and the newest month."""
    clean = _clean(spark, tables_dir).select(*TRIPS.partition_by, "PULocationID", "tpep_pickup_datetime")
    newest = Observation()
    counts = save(zone_hours(clean.observe(newest, F.max(period_label()).alias("period"))), "zone_hours")
    year, month = (newest.get["period"] or "1970-01").split("-")  # any month will do if there are no trips
    return forecast_month(counts, int(year), int(month))


def daily_dropoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period and dropoff date: clean trips and total amount."""
    return trip_reports.daily_dropoffs(_clean(spark, tables_dir))


DAILY_DROPOFFS_SQL = (
    CLEAN_TRIPS_SQL
    + """
SELECT year, month, _d AS dropoff_date, count(*) AS trips, sum(total_amount) AS amount_sum
FROM clean GROUP BY ALL"""
)


def cross_period_dropoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period: clean trips whose dropoff falls in a neighbouring month's slack days."""
    return periods.cross_period_counts(_clean(spark, tables_dir))


CROSS_PERIOD_DROPOFFS_SQL = (
    CLEAN_TRIPS_SQL
    + """
SELECT year, month,
       CAST(count(*) FILTER (WHERE _d < _first) AS BIGINT) AS before_count,
       CAST(count(*) FILTER (WHERE _d > last_day(_first)) AS BIGINT) AS after_count,
       count(*) AS clean_count
FROM clean GROUP BY ALL"""
)


def nonpositive_amount_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period: clean trips with a zero or negative total amount."""
    return trip_reports.nonpositive_amount_trips(_clean(spark, tables_dir))


NONPOSITIVE_AMOUNT_TRIPS_SQL = (
    CLEAN_TRIPS_SQL
    + """
SELECT year, month, count(*) AS trips, sum(total_amount) AS amount_sum
FROM clean WHERE total_amount <= 0 GROUP BY ALL"""
)


def unknown_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period: codes of clean trips that fall to a default label."""
    return labels.unknown_code_counts(_clean(spark, tables_dir))


UNKNOWN_CODE_COUNTS_SQL = (
    CLEAN_TRIPS_SQL
    + """
SELECT year, month, 'payment_type' AS code_column, payment_type AS code, count(*) AS rows
FROM clean WHERE payment_type IS NULL OR payment_type NOT IN (0, 1, 2, 3, 4, 6) GROUP BY ALL
UNION ALL
SELECT year, month, 'RatecodeID', RatecodeID, count(*)
FROM clean WHERE RatecodeID IS NULL OR RatecodeID NOT IN (1, 2, 3, 4, 5, 6) GROUP BY ALL
UNION ALL
SELECT year, month, 'VendorID', VendorID, count(*)
FROM clean WHERE VendorID IS NULL OR VendorID NOT IN (1, 2, 6, 7) GROUP BY ALL"""
)


def clean_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of raw rows that reach the clean table."""
    return quality.clean_count(_clean(spark, tables_dir))


CLEAN_COUNT_SQL = CLEAN_TRIPS_SQL + "\nSELECT count(*) AS clean_count FROM clean"


def silver_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean rows as published: labelled, without the code columns."""
    return _silver(spark, tables_dir)


SILVER_TRIPS_SQL = (
    CLEAN_TRIPS_SQL
    + """
SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       store_and_fwd_flag, PULocationID, DOLocationID, fare_amount, tip_amount, tolls_amount,
       total_amount, year, month, payment_type_label, rate_code_label, VendorID_label
FROM silver"""
)


def tip_share_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period and payment label: clean trips, fares, tips and tips as a share of fares."""
    return trip_reports.tip_share(_silver(spark, tables_dir))


TIP_SHARE_BY_PAYMENT_SQL = (
    CLEAN_TRIPS_SQL
    + """
SELECT year, month, payment_type_label, count(*) AS trips, sum(fare_amount) AS fare_sum,
       sum(tip_amount) AS tip_sum,
       CASE WHEN sum(fare_amount) <> 0 THEN sum(tip_amount) / sum(fare_amount) END AS tip_share
FROM silver GROUP BY ALL"""
)


# ---------------------------------------------------------------- row-level operators on raw trips

RAW_COLUMNS_SQL = (
    "trip_id, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
    "RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, tip_amount, "
    "tolls_amount, total_amount, year, month"
)


def period_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw row: first and last accepted dropoff date of its period."""
    raw = raw_trips(spark, tables_dir)
    return periods.with_period_bounds(raw).select("trip_id", "year", "month", "range_start", "range_end")


PERIOD_BOUNDS_SQL = ROUTED_TRIPS_SQL + "\nSELECT trip_id, year, month, _start AS range_start, _end AS range_end FROM routed"


def in_period_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose dropoff date lies within their period's bounds."""
    return periods.filter_in_period(raw_trips(spark, tables_dir))


IN_PERIOD_TRIPS_SQL = ROUTED_TRIPS_SQL + f"\nSELECT {RAW_COLUMNS_SQL} FROM routed WHERE _d BETWEEN _start AND _end"


def out_of_period_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows to quarantine: dropoff date outside their period's bounds."""
    return periods.filter_out_of_period(raw_trips(spark, tables_dir))


OUT_OF_PERIOD_TRIPS_SQL = ROUTED_TRIPS_SQL + f"\nSELECT {RAW_COLUMNS_SQL} FROM routed WHERE NOT (_d BETWEEN _start AND _end)"


def unrouted_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose period test is NULL."""
    return periods.filter_unrouted(raw_trips(spark, tables_dir))


UNROUTED_TRIPS_SQL = ROUTED_TRIPS_SQL + f"\nSELECT {RAW_COLUMNS_SQL} FROM routed WHERE (_d BETWEEN _start AND _end) IS NULL"


def complete_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with a value (not NULL, not NaN) in every required column."""
    return quality.drop_incomplete(raw_trips(spark, tables_dir))


COMPLETE_TRIPS_SQL = """
SELECT * FROM trip_records
WHERE VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
  AND total_amount IS NOT NULL AND NOT isnan(total_amount)
  AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL"""


def rule_passing_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows passing both cleaning rules."""
    return quality.apply_rules(raw_trips(spark, tables_dir))


RULE_PASSING_TRIPS_SQL = """
SELECT * FROM trip_records
WHERE trip_distance > 0 AND NOT isnan(trip_distance) AND tpep_dropoff_datetime > tpep_pickup_datetime"""


def decode_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with its payment type label."""
    return labels.decode_payment_type(raw_trips(spark, tables_dir)).select(
        "trip_id", "year", "month", "payment_type", "payment_type_label"
    )


DECODE_PAYMENT_TYPE_SQL = """
SELECT trip_id, year, month, payment_type,
    CASE payment_type WHEN 0 THEN 'Flex Fare trip' WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash'
        WHEN 3 THEN 'No Charge' WHEN 4 THEN 'Dispute' WHEN 6 THEN 'Voided trip'
        ELSE 'Unknown' END AS payment_type_label
FROM trip_records"""


def decode_rate_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with its rate code label."""
    return labels.decode_rate_code(raw_trips(spark, tables_dir)).select(
        "trip_id", "year", "month", "RatecodeID", "rate_code_label"
    )


DECODE_RATE_CODE_SQL = """
SELECT trip_id, year, month, RatecodeID,
    CASE RatecodeID WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
        WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride'
        ELSE 'Null / unknown' END AS rate_code_label
FROM trip_records"""


def decode_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with its vendor label."""
    return labels.decode_vendor(raw_trips(spark, tables_dir)).select("trip_id", "year", "month", "VendorID", "VendorID_label")


DECODE_VENDOR_SQL = """
SELECT trip_id, year, month, VendorID,
    CASE VendorID WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'Curb Mobility, LLC'
        WHEN 6 THEN 'Myle Technologies Inc' WHEN 7 THEN 'Helix' ELSE 'Unknown' END AS VendorID_label
FROM trip_records"""


def drop_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row without the three code columns."""
    return labels.drop_codes(raw_trips(spark, tables_dir))


DROP_CODES_SQL = "SELECT * EXCLUDE (payment_type, RatecodeID, VendorID) FROM trip_records"


# ---------------------------------------------------------------- routing and quality profiles


def split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: valid, quarantined and unrouted raw rows."""
    return periods.split_counts(raw_trips(spark, tables_dir))


SPLIT_COUNTS_SQL = (
    ROUTED_TRIPS_SQL
    + """
SELECT CAST(count(*) FILTER (WHERE _d BETWEEN _start AND _end) AS BIGINT) AS valid_count,
       CAST(count(*) FILTER (WHERE NOT (_d BETWEEN _start AND _end)) AS BIGINT) AS invalid_count,
       CAST(count(*) FILTER (WHERE (_d BETWEEN _start AND _end) IS NULL) AS BIGINT) AS unrouted_count
FROM routed"""
)


def quarantine_by_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period: quarantined rows that dropped off too early and too late."""
    return periods.quarantine_by_side(raw_trips(spark, tables_dir))


QUARANTINE_BY_SIDE_SQL = (
    ROUTED_TRIPS_SQL
    + """
SELECT year, month, CAST(count(*) FILTER (WHERE _d < _start) AS BIGINT) AS early_count,
       CAST(count(*) FILTER (WHERE _d > _end) AS BIGINT) AS late_count
FROM routed WHERE _d < _start OR _d > _end GROUP BY ALL"""
)


def quarantine_dropoff_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows by file period and calendar month of the dropoff."""
    return periods.quarantine_dropoff_months(raw_trips(spark, tables_dir))


QUARANTINE_DROPOFF_MONTHS_SQL = (
    ROUTED_TRIPS_SQL
    + """
SELECT year, month, strftime(tpep_dropoff_datetime, '%Y-%m') AS dropoff_month, count(*) AS rows
FROM routed WHERE NOT (_d BETWEEN _start AND _end) GROUP BY ALL"""
)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: NULL count of each required column over all raw rows."""
    return quality.null_profile(raw_trips(spark, tables_dir))


NULL_PROFILE_SQL = """
SELECT count(*) FILTER (WHERE VendorID IS NULL) AS VendorID,
       count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS tpep_pickup_datetime,
       count(*) FILTER (WHERE trip_distance IS NULL) AS trip_distance,
       count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS tpep_dropoff_datetime,
       count(*) FILTER (WHERE total_amount IS NULL) AS total_amount,
       count(*) FILTER (WHERE PULocationID IS NULL) AS PULocationID,
       count(*) FILTER (WHERE DOLocationID IS NULL) AS DOLocationID
FROM trip_records"""


def null_profile_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw period: rows and NULL count of each required column."""
    return quality.null_profile(raw_trips(spark, tables_dir), TRIPS.required, by=TRIPS.partition_by)


NULL_PROFILE_BY_PERIOD_SQL = """
SELECT year, month, count(*) AS row_count,
       count(*) FILTER (WHERE VendorID IS NULL) AS VendorID,
       count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS tpep_pickup_datetime,
       count(*) FILTER (WHERE trip_distance IS NULL) AS trip_distance,
       count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS tpep_dropoff_datetime,
       count(*) FILTER (WHERE total_amount IS NULL) AS total_amount,
       count(*) FILTER (WHERE PULocationID IS NULL) AS PULocationID,
       count(*) FILTER (WHERE DOLocationID IS NULL) AS DOLocationID
FROM trip_records GROUP BY ALL"""


def outcome_counts_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period: how many raw rows end unrouted, quarantined, incomplete, rule-failed or clean."""
    return quality.outcome_counts(raw_trips(spark, tables_dir))


OUTCOME_COUNTS_BY_PERIOD_SQL = (
    ROUTED_TRIPS_SQL
    + """, outcomes AS (
    SELECT year, month,
        CASE WHEN (_d BETWEEN _start AND _end) IS NULL THEN 'unrouted'
             WHEN NOT (_d BETWEEN _start AND _end) THEN 'quarantined'
             WHEN VendorID IS NULL OR tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
                  OR trip_distance IS NULL OR isnan(trip_distance) OR total_amount IS NULL
                  OR isnan(total_amount) OR PULocationID IS NULL OR DOLocationID IS NULL THEN 'incomplete'
             WHEN NOT (trip_distance > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime) THEN 'rule_failed'
             ELSE 'clean' END AS outcome
    FROM routed
)
SELECT year, month,
       CAST(count(*) FILTER (WHERE outcome = 'unrouted') AS BIGINT) AS unrouted_count,
       CAST(count(*) FILTER (WHERE outcome = 'quarantined') AS BIGINT) AS quarantined_count,
       CAST(count(*) FILTER (WHERE outcome = 'incomplete') AS BIGINT) AS incomplete_count,
       CAST(count(*) FILTER (WHERE outcome = 'rule_failed') AS BIGINT) AS rule_failed_count,
       CAST(count(*) FILTER (WHERE outcome = 'clean') AS BIGINT) AS clean_count,
       count(*) AS total_count
FROM outcomes GROUP BY ALL"""
)


def rule_failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period and rule: in-period complete rows failing it."""
    return quality.rule_failure_counts(raw_trips(spark, tables_dir))


RULE_FAILURE_COUNTS_SQL = (
    ROUTED_TRIPS_SQL
    + """, candidates AS (
    SELECT * FROM routed
    WHERE _d BETWEEN _start AND _end
      AND VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
      AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
      AND total_amount IS NOT NULL AND NOT isnan(total_amount)
      AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
)
SELECT year, month, 'positive_distance' AS rule,
       CAST(count(*) FILTER (WHERE NOT (trip_distance > 0)) AS BIGINT) AS failures
FROM candidates GROUP BY ALL
UNION ALL
SELECT year, month, 'dropoff_after_pickup',
       CAST(count(*) FILTER (WHERE NOT (tpep_dropoff_datetime > tpep_pickup_datetime)) AS BIGINT)
FROM candidates GROUP BY ALL"""
)


def incomplete_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period and required column: in-period rows NULL or NaN there."""
    return quality.incomplete_by_column(raw_trips(spark, tables_dir))


INCOMPLETE_BY_COLUMN_SQL = (
    ROUTED_TRIPS_SQL
    + """, valid AS (SELECT * FROM routed WHERE _d BETWEEN _start AND _end), per_column AS (
    SELECT year, month, 'VendorID' AS column_name, count(*) FILTER (WHERE VendorID IS NULL) AS null_count, 0 AS nan_count FROM valid GROUP BY ALL
    UNION ALL SELECT year, month, 'tpep_pickup_datetime', count(*) FILTER (WHERE tpep_pickup_datetime IS NULL), 0 FROM valid GROUP BY ALL
    UNION ALL SELECT year, month, 'tpep_dropoff_datetime', count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL), 0 FROM valid GROUP BY ALL
    UNION ALL SELECT year, month, 'trip_distance', count(*) FILTER (WHERE trip_distance IS NULL), count(*) FILTER (WHERE isnan(trip_distance)) FROM valid GROUP BY ALL
    UNION ALL SELECT year, month, 'total_amount', count(*) FILTER (WHERE total_amount IS NULL), count(*) FILTER (WHERE isnan(total_amount)) FROM valid GROUP BY ALL
    UNION ALL SELECT year, month, 'PULocationID', count(*) FILTER (WHERE PULocationID IS NULL), 0 FROM valid GROUP BY ALL
    UNION ALL SELECT year, month, 'DOLocationID', count(*) FILTER (WHERE DOLocationID IS NULL), 0 FROM valid GROUP BY ALL
)
SELECT year, month, column_name, CAST(null_count AS BIGINT) AS null_count, CAST(nan_count AS BIGINT) AS nan_count
FROM per_column WHERE null_count + nan_count > 0"""
)


def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period: rows, distinct rows, repeated rows and the largest number of copies."""
    return quality.duplicate_row_report(raw_trips(spark, tables_dir))


DUPLICATE_ROW_REPORT_SQL = f"""
WITH copies AS (SELECT {RAW_COLUMNS_SQL}, count(*) AS n FROM trip_records GROUP BY ALL)
SELECT year, month, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, max(n) AS max_copies
FROM copies GROUP BY year, month"""


def bronze_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw period: rows, distinct trip ids and the observed pickup and dropoff ranges."""
    return quality.partition_stats(raw_trips(spark, tables_dir))


BRONZE_PARTITION_STATS_SQL = """
SELECT year, month, count(*) AS row_count, count(DISTINCT trip_id) AS distinct_trips,
       min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup,
       min(tpep_dropoff_datetime) AS min_dropoff, max(tpep_dropoff_datetime) AS max_dropoff
FROM trip_records GROUP BY ALL"""


__all__ = [name for name in dir() if not name.startswith("_") and name != "F"]
