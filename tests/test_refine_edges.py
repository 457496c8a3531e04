"""Boundary cases of the routing rules on hand-built rows, and the run counts they produce."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from silverline.functions.quality import with_outcome
from silverline.operators import labels, periods, quality
from silverline.operators.refine import clean_trips, silver_rows
from silverline.plans.refine import RefineTargets, read_quarantine, read_silver, refine

SCHEMA = (
    "trip_id bigint, VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count bigint, trip_distance double, RatecodeID bigint, store_and_fwd_flag string, "
    "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, tip_amount double, "
    "tolls_amount double, total_amount double, year string, month string"
)
COLUMNS = [c.strip().split(" ")[0] for c in SCHEMA.split(",")]

# Base trip of period 2024-02, whose accepted dropoff dates run from 2024-01-30 to 2024-03-02.
BASE = dict(
    trip_id=0,
    VendorID=1,
    tpep_pickup_datetime=datetime(2024, 1, 1, 0, 0, 0),
    tpep_dropoff_datetime=datetime(2024, 2, 15, 10, 0, 0),
    passenger_count=1,
    trip_distance=1.0,
    RatecodeID=1,
    store_and_fwd_flag="N",
    PULocationID=1,
    DOLocationID=1,
    payment_type=1,
    fare_amount=8.0,
    tip_amount=1.0,
    tolls_amount=0.0,
    total_amount=10.0,
    year="2024",
    month="02",
)

CASES = [
    ("base", {}, "clean"),
    ("lower_bound_inclusive", {"tpep_dropoff_datetime": datetime(2024, 1, 30)}, "clean"),
    ("just_too_early", {"tpep_dropoff_datetime": datetime(2024, 1, 29, 23, 59, 59)}, "quarantined"),
    ("whole_last_day_counts", {"tpep_dropoff_datetime": datetime(2024, 3, 2, 23, 59, 59)}, "clean"),
    ("just_too_late", {"tpep_dropoff_datetime": datetime(2024, 3, 3)}, "quarantined"),
    ("null_dropoff", {"tpep_dropoff_datetime": None}, "unrouted"),
    ("period_test_first", {"tpep_dropoff_datetime": datetime(2009, 1, 1), "VendorID": None}, "quarantined"),
    ("null_vendor", {"VendorID": None}, "incomplete"),
    ("null_pickup", {"tpep_pickup_datetime": None}, "incomplete"),
    ("null_distance", {"trip_distance": None}, "incomplete"),
    ("null_amount", {"total_amount": None}, "incomplete"),
    ("null_pickup_zone", {"PULocationID": None}, "incomplete"),
    ("null_dropoff_zone", {"DOLocationID": None}, "incomplete"),
    ("nan_distance", {"trip_distance": float("nan")}, "incomplete"),
    ("nan_amount", {"total_amount": float("nan")}, "incomplete"),
    ("zero_distance", {"trip_distance": 0.0}, "rule_failed"),
    ("negative_distance", {"trip_distance": -1.0}, "rule_failed"),
    ("zero_duration", {"tpep_pickup_datetime": datetime(2024, 2, 15, 10, 0, 0)}, "rule_failed"),
    ("negative_amount_kept", {"total_amount": -5.0}, "clean"),
    ("null_codes_default", {"payment_type": None, "RatecodeID": None}, "clean"),
    ("unknown_codes_default", {"payment_type": 5, "RatecodeID": 99, "VendorID": 3}, "clean"),
    ("month_13_unrouted", {"month": "13"}, "unrouted"),
    ("copy_of_base_kept", {}, "clean"),
    ("december_year_boundary", {"year": "2023", "month": "12", "tpep_dropoff_datetime": datetime(2024, 1, 2, 8)}, "clean"),
    ("leap_day", {"tpep_dropoff_datetime": datetime(2024, 2, 29, 23, 0)}, "clean"),
]


def _rows(spark, cases):
    data = []
    for i, (_, change, _) in enumerate(cases):
        row = dict(BASE, **change)
        row["trip_id"] = i
        data.append(tuple(row[c] for c in COLUMNS))
    return spark.createDataFrame(data, SCHEMA)


@pytest.fixture()
def edge_rows(spark):
    return _rows(spark, CASES)


def test_each_case_takes_its_outcome(edge_rows):
    got = {r.trip_id: r.outcome for r in with_outcome(edge_rows).select("trip_id", "outcome").collect()}
    want = {i: outcome for i, (_, _, outcome) in enumerate(CASES)}
    assert got == want


def test_period_bounds_of_leap_february(edge_rows):
    row = periods.with_period_bounds(edge_rows).filter("trip_id = 0").first()
    assert str(row.range_start) == "2024-01-30" and str(row.range_end) == "2024-03-02"


def test_split_counts_cover_every_row(edge_rows):
    r = periods.split_counts(edge_rows).first()
    outcomes = [o for _, _, o in CASES]
    assert r.unrouted_count == outcomes.count("unrouted")
    assert r.invalid_count == outcomes.count("quarantined")
    assert r.valid_count + r.invalid_count + r.unrouted_count == len(CASES)


def test_null_profile_ignores_nan(edge_rows):
    r = quality.null_profile(edge_rows).first().asDict()
    assert r["trip_distance"] == 1 and r["total_amount"] == 1
    assert r["tpep_dropoff_datetime"] == 1 and r["VendorID"] == 2


def test_labels_never_null_and_defaults(edge_rows):
    decoded = labels.decode_vendor(labels.decode_rate_code(labels.decode_payment_type(edge_rows)))
    assert decoded.filter(
        F.col("payment_type_label").isNull() | F.col("rate_code_label").isNull() | F.col("VendorID_label").isNull()
    ).count() == 0
    i = [n for n, _, _ in CASES].index("unknown_codes_default")
    r = decoded.filter(F.col("trip_id") == i).first()
    assert (r.payment_type_label, r.rate_code_label, r.VendorID_label) == ("Unknown", "Null / unknown", "Unknown")
    j = [n for n, _, _ in CASES].index("null_codes_default")
    r = decoded.filter(F.col("trip_id") == j).first()
    assert (r.payment_type_label, r.rate_code_label) == ("Unknown", "Null / unknown")


def test_silver_rows_drop_codes_and_keep_copies(edge_rows):
    silver = silver_rows(edge_rows)
    assert not {"payment_type", "RatecodeID", "VendorID"} & set(silver.columns)
    assert silver.columns[-3:] == ["payment_type_label", "rate_code_label", "VendorID_label"]
    assert silver.count() == sum(1 for _, _, o in CASES if o == "clean")


def test_full_run_counts_and_outputs(spark, edge_rows, scratch):
    targets = RefineTargets.under(scratch)
    metrics = {(r.year, r.month): r for r in refine(spark, edge_rows, targets).collect()}
    feb = metrics[("2024", "02")]
    outcomes = [o for (_, c, o) in CASES if dict(BASE, **c)["month"] == "02" and dict(BASE, **c)["year"] == "2024"]
    assert feb.total_count == len(outcomes)
    assert feb.clean_count == outcomes.count("clean")
    assert feb.invalid_count == outcomes.count("quarantined")
    quarantine = read_quarantine(spark, targets.quarantine_path, edge_rows.schema)
    assert quarantine.count() == sum(1 for _, _, o in CASES if o == "quarantined")
    silver = read_silver(spark, targets.silver_path, edge_rows.schema)
    assert silver.count() == clean_trips(edge_rows).count()
    assert sorted({(r.year, r.month) for r in silver.select("year", "month").collect()}) == [("2023", "12"), ("2024", "02")]


def test_empty_input_counts_zero_and_writes_no_quarantine(spark, edge_rows, scratch):
    empty = edge_rows.limit(0)
    r = periods.split_counts(empty).first()
    assert (r.valid_count, r.invalid_count, r.unrouted_count) == (0, 0, 0)
    assert quality.null_profile(empty).first().asDict() == {c: 0 for c in quality.TRIPS.required}
    targets = RefineTargets.under(scratch)
    assert refine(spark, empty, targets).count() == 0
    assert read_quarantine(spark, targets.quarantine_path, edge_rows.schema).count() == 0


def test_decoding_compares_codes_by_equality(spark):
    # A feed whose codes arrive as doubles: 1.5 is not a known code.
    df = spark.createDataFrame([(1.0,), (1.5,), (6.0,), (None,)], "payment_type double")
    got = [r.payment_type_label for r in labels.decode_payment_type(df).collect()]
    assert got == ["Credit Card", "Unknown", "Voided trip", "Unknown"]
