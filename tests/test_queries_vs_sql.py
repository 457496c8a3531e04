"""Every named query that has reference SQL gives the same rows as that SQL run in DuckDB,
on the small and medium table folders and on the folder with nulls and repeated keys."""

from __future__ import annotations

import pytest
from table_helpers import assert_same, duck, tables_dir

from silverline.plans import alarm_queries as aq
from silverline.plans import file_queries as fq
from silverline.plans import ingest_queries as iq
from silverline.plans import refine_queries as rq
from silverline.plans import trip_queries as tq

TRIP_QUERIES = [
    "trips_by_month_payment",
    "label_counts_by_period",
    "vendor_month_totals",
    "pickup_zone_counts",
    "top_pickup_zones",
    "od_pair_counts",
    "hourly_pickups",
    "daily_dropoffs",
    "cross_period_dropoffs",
    "nonpositive_amount_trips",
    "tip_share_by_payment",
    "unknown_code_counts",
    "clean_count",
    "silver_trips",
    "period_bounds",
    "in_period_trips",
    "out_of_period_trips",
    "unrouted_trips",
    "complete_trips",
    "rule_passing_trips",
    "decode_payment_type",
    "decode_rate_code",
    "decode_vendor",
    "drop_codes",
    "split_counts",
    "quarantine_by_side",
    "quarantine_dropoff_months",
    "null_profile",
    "null_profile_by_period",
    "outcome_counts_by_period",
    "rule_failure_counts",
    "incomplete_by_column",
    "duplicate_row_report",
    "bronze_partition_stats",
]

CASES = [(tq, name, getattr(tq, name.upper() + "_SQL")) for name in TRIP_QUERIES]
CASES += [
    (fq, "audit_landing_files", fq.AUDIT_LANDING_FILES_SQL),
    (fq, "landing_volume_by_period", fq.LANDING_VOLUME_BY_PERIOD_SQL),
    (fq, "duplicate_landing_files", fq.DUPLICATE_LANDING_FILES_SQL),
    (aq, "function_error_windows", aq.FUNCTION_ERROR_WINDOWS_SQL),
    (aq, "job_failure_windows", aq.JOB_FAILURE_WINDOWS_SQL),
    (aq, "alarm_episodes", aq.ALARM_EPISODES_SQL),
    (aq, "late_metric_points", aq.LATE_METRIC_POINTS_SQL),
    (aq, "alarm_breach_summary", aq.ALARM_BREACH_SUMMARY_SQL),
    (iq, "due_period", iq.DUE_PERIOD_SQL),
    (iq, "periods_to_rerun", iq.PERIODS_TO_RERUN_SQL),
    (iq, "trace_landed_files", iq.TRACE_LANDED_FILES_SQL),
    (fq, "expire_landed_files", fq.EXPIRE_LANDED_FILES_SQL),
]

WRITE_CASES = [
    (rq, "refine_trips", rq.REFINE_TRIPS_SQL),
    (rq, "refine_null_profile_by_period", rq.REFINE_NULL_PROFILE_BY_PERIOD_SQL),
    (rq, "backfill_periods", rq.BACKFILL_PERIODS_SQL),
    (rq, "reclaim_quarantined_trips", rq.RECLAIM_QUARANTINED_TRIPS_SQL),
    (rq, "write_quarantine", tq.OUT_OF_PERIOD_TRIPS_SQL),
    (rq, "write_silver", tq.SILVER_TRIPS_SQL),
    (rq, "register_silver_table", rq.REGISTER_SILVER_TABLE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_query_matches_sql(spark, folder, module, name, sql):
    path = tables_dir(folder)
    assert_same(getattr(module, name)(spark, path), duck(path), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,sql", WRITE_CASES, ids=[c[1] for c in WRITE_CASES])
def test_writing_query_matches_sql(spark, folder, module, name, sql):
    path = tables_dir(folder)
    assert_same(getattr(module, name)(spark, path), duck(path), sql)
