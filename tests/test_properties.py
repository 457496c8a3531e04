"""Routing invariants on generated rows: every row takes exactly one outcome, the counts add
up, labels are never NULL, the literal-bound period slices agree with the row-level test,
and a rerun of the refinement changes nothing."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

from hypothesis import HealthCheck, Phase, given, settings
from table_helpers import rows_of
from hypothesis import strategies as st
from pyspark.sql import functions as F

from silverline.functions.quality import with_outcome
from silverline.operators import periods, quality
from silverline.operators.refine import clean_trips, silver_rows
from silverline.plans.refine import RefineTargets, period_slices, read_quarantine, read_silver, refine
from silverline.spec import OUTCOMES, TRIPS

SCHEMA = (
    "trip_id bigint, VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "trip_distance double, RatecodeID bigint, PULocationID bigint, DOLocationID bigint, payment_type bigint, "
    "total_amount double, year string, month string"
)

BASE = datetime(2024, 1, 1)
moments = st.one_of(st.none(), st.integers(min_value=-40 * 24, max_value=70 * 24).map(lambda h: BASE + timedelta(hours=h)))
numbers = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([-1.0, 0.0, 0.5, 3.0, 1e6]))
codes = st.one_of(st.none(), st.integers(min_value=0, max_value=9))
period = st.sampled_from([("2023", "12"), ("2024", "01"), ("2024", "02"), ("2024", "13"), ("2024", "1")])

rows = st.lists(
    st.tuples(moments, moments, numbers, numbers, codes, codes, codes, codes, codes, period),
    min_size=0,
    max_size=40,
)


def _frame(spark, generated):
    data = [
        (i, vendor, pickup, dropoff, distance, rate, pu, do, pay, amount, y, m)
        for i, (pickup, dropoff, distance, amount, vendor, rate, pu, do, pay, (y, m)) in enumerate(generated)
    ]
    return spark.createDataFrame(data, SCHEMA)


# Each example runs Spark jobs, so failures are reported as generated, without shrinking.
@settings(
    max_examples=12,
    deadline=None,
    phases=[Phase.explicit, Phase.reuse, Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(generated=rows)
def test_routing_invariants(spark, generated):
    df = _frame(spark, generated)
    total = len(generated)
    by_outcome = {r.outcome: r["count"] for r in with_outcome(df).groupBy("outcome").count().collect()}
    assert set(by_outcome) <= set(OUTCOMES)
    assert sum(by_outcome.values()) == total

    split = periods.split_counts(df).first()
    assert split.valid_count + split.invalid_count + split.unrouted_count == total
    assert split.invalid_count == by_outcome.get("quarantined", 0)
    assert split.unrouted_count == by_outcome.get("unrouted", 0)
    assert periods.filter_in_period(df).count() == split.valid_count

    clean = clean_trips(df).count()
    assert clean == by_outcome.get("clean", 0)
    silver = silver_rows(df)
    assert silver.count() == clean
    assert silver.filter(F.col("payment_type_label").isNull() | F.col("rate_code_label").isNull() | F.col("VendorID_label").isNull()).count() == 0

    nulls = quality.null_profile(df).first().asDict()
    assert nulls["trip_distance"] == sum(1 for g in generated if g[2] is None)

    all_periods = sorted({p for *_, p in generated})
    if all_periods:
        assert period_slices(df, all_periods, TRIPS, inside=False).count() == split.invalid_count
        assert period_slices(df, all_periods, TRIPS, inside=True).count() == split.valid_count


@settings(
    max_examples=4,
    deadline=None,
    phases=[Phase.explicit, Phase.reuse, Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(generated=rows)
def test_rerun_changes_nothing(spark, generated):
    df = _frame(spark, generated)
    targets = RefineTargets.under(tempfile.mkdtemp(prefix="silverline-property-"))
    metrics = refine(spark, df, targets)
    first = rows_of(metrics)
    silver = rows_of(read_silver(spark, targets.silver_path, df.schema))
    quarantine = rows_of(read_quarantine(spark, targets.quarantine_path, df.schema))
    assert rows_of(refine(spark, df, targets)) == first
    assert rows_of(read_silver(spark, targets.silver_path, df.schema)) == silver
    assert rows_of(read_quarantine(spark, targets.quarantine_path, df.schema)) == quarantine
    assert sum(r.clean_count for r in metrics.collect()) == len(silver)
