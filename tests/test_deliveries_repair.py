"""Repeated deliveries and repairs touch only the months that differ, also after a stop."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from table_helpers import rows_of, tables_dir

from silverline.operators.compare import period_checksums, row_differences
from silverline.operators.refine import silver_rows
from silverline.plans import deliveries
from silverline.plans.deliveries import monthly_report, take_delivery
from silverline.plans.refine import RefineTargets, read_quarantine, read_silver, refine
from silverline.plans.repair import repair
from silverline.operators.periods import filter_out_of_period
from silverline.sources.tables import read_partitioned, read_table, with_string_partitions, write_partitions

MONTHS = ["2023-12", "2024-01", "2024-02"]
BY = ("year", "month")


class Stop(Exception):
    pass


def files(*folders: str) -> dict[str, int]:
    return {str(p): p.stat().st_mtime_ns for folder in folders for p in Path(folder).rglob("*.parquet")}


def trips(spark):
    raw = read_table(spark, tables_dir("sf0.001"), "trip_records")
    return raw.filter(F.concat_ws("-", *BY).isin(MONTHS)).cache()


def deliver(spark, rows, root, name):
    template = f"{root}/{name}/{{year_month}}"
    for month in MONTHS:
        rows.filter(F.concat_ws("-", *BY) == month).drop(*BY).write.parquet(template.replace("{year_month}", month))
    return lambda: take_delivery(
        spark, template, MONTHS, f"{root}/bronze", rows.schema, RefineTargets.under(root), f"{root}/journal"
    )


def check_tables(spark, root, raw):
    schema, targets = raw.schema, RefineTargets.under(root)
    assert rows_of(read_partitioned(spark, f"{root}/bronze", with_string_partitions(schema, BY)).select(*raw.columns)) == rows_of(raw)
    clean = silver_rows(raw)
    assert rows_of(read_silver(spark, targets.silver_path, schema).select(*clean.columns)) == rows_of(clean)
    assert rows_of(read_quarantine(spark, targets.quarantine_path, schema).select(*raw.columns)) == rows_of(filter_out_of_period(raw))
    totals = clean.groupBy(*BY).agg(F.count("*"), F.sum("total_amount"))
    assert rows_of(monthly_report(spark, f"{root}/journal").drop("revision")) == rows_of(totals)


def revisions(spark, root):
    return {f"{r.year}-{r.month}": r.revision for r in monthly_report(spark, f"{root}/journal").collect()}


def test_an_unchanged_month_causes_no_write(spark, scratch):
    raw = trips(spark)
    fewer = raw.filter("NOT (month = '01' AND payment_type <=> 2)")
    assert deliver(spark, fewer, scratch, "first")() == MONTHS
    before = files(f"{scratch}/bronze", f"{scratch}/silver", f"{scratch}/quarantine")
    assert deliver(spark, raw, scratch, "second")() == ["2024-01"]
    after = files(f"{scratch}/bronze", f"{scratch}/silver", f"{scratch}/quarantine")
    assert {f for f in before if "month=01" not in f} == {f for f in after if before.get(f) == after[f]}
    written = files(scratch)
    again = deliver(spark, raw.orderBy(F.desc("trip_id")), scratch, "third")
    assert again() == []
    assert {f: t for f, t in files(scratch).items() if "/third/" not in f} == written
    assert revisions(spark, scratch) == {"2023-12": 1, "2024-01": 2, "2024-02": 1}
    check_tables(spark, scratch, raw)


@pytest.mark.parametrize("step", ["land_monthly", "refine", "read_silver"])
@pytest.mark.parametrize("after", [False, True])
def test_a_stopped_delivery_is_completed_once(spark, scratch, monkeypatch, step, after):
    raw = trips(spark)
    deliver(spark, raw.filter("NOT (month = '01' AND payment_type <=> 2)"), scratch, "first")()
    second, work = deliver(spark, raw, scratch, "second"), getattr(deliveries, step)

    def stopping(*args):
        if after:
            work(*args)
        raise Stop

    monkeypatch.setattr(deliveries, step, stopping)
    with pytest.raises(Stop):
        second()
    monkeypatch.undo()
    assert second() == ["2024-01"]
    assert second() == []
    assert revisions(spark, scratch) == {"2023-12": 1, "2024-01": 2, "2024-02": 1}
    check_tables(spark, scratch, raw)


def test_after_a_stop_the_earlier_rows_count_as_a_change(spark, scratch, monkeypatch):
    raw = trips(spark)
    first = deliver(spark, raw, scratch, "first")
    first()
    fewer = deliver(spark, raw.filter("NOT (month = '01' AND payment_type <=> 2)"), scratch, "second")
    monkeypatch.setattr(deliveries, "refine", lambda *args: (_ for _ in ()).throw(Stop))
    with pytest.raises(Stop):
        fewer()
    monkeypatch.undo()
    assert first() == ["2024-01"]
    check_tables(spark, scratch, raw)


def test_a_month_that_comes_empty_is_emptied(spark, scratch):
    raw = trips(spark)
    deliver(spark, raw, scratch, "first")()
    left = raw.filter("month <> '02'")
    assert deliver(spark, left, scratch, "second")() == ["2024-02"]
    assert deliver(spark, left, scratch, "third")() == []
    check_tables(spark, scratch, left)


def test_repair_rewrites_wrong_months_only(spark, scratch):
    raw, targets = trips(spark), RefineTargets.under(scratch)
    clean = silver_rows(raw)
    refine(spark, raw, targets, partitioned_input=False)
    gone = clean.filter("month = '12'").withColumn("month", F.lit("11"))
    january = clean.filter("month = '01'").cache()
    one = january.limit(1).cache()
    write_partitions(january.exceptAll(one).unionByName(one.withColumn("tip_amount", F.lit(None).cast("double"))).unionByName(gone), targets.silver_path)
    before = files(targets.silver_path)
    n = {r.month: r["count"] for r in clean.groupBy("month").count().collect()}
    found = {r.month: tuple(r)[2:] for r in repair(spark, raw, targets, partitioned_input=False).collect()}
    assert found == {
        "12": (n["12"], n["12"], 0, 0, False),
        "01": (n["01"], n["01"], 1, 1, True),
        "02": (n["02"], n["02"], 0, 0, False),
    }
    after = files(targets.silver_path)
    assert {f for f in before if "month=01" not in f} == {f for f in after if before.get(f) == after[f]}
    stored = read_silver(spark, targets.silver_path, raw.schema).select(*clean.columns)
    assert rows_of(stored) == rows_of(clean.unionByName(gone))
    assert not any(r.repaired for r in repair(spark, raw, targets, partitioned_input=False).collect())
    assert files(targets.silver_path) == after


def test_checksums_see_copies_and_places_of_nulls(spark):
    def table(*rows):
        return spark.createDataFrame([("2024", "01", *r) for r in rows], "year string, month string, a double, b double")

    def checksum(df):
        return tuple(period_checksums(df).first())

    nan = float("nan")
    base = table((1.0, None), (nan, 2.0), (1.0, None))
    assert checksum(base) == checksum(table((nan, 2.0), (1.0, None), (1.0, None)))
    for other in (table((None, 1.0), (nan, 2.0), (1.0, None)), table((1.0, None), (nan, 2.0), (nan, 2.0)), table((1.0, None), (nan, 2.0))):
        assert checksum(base) != checksum(other)
    difference = row_differences(base, table((1.0, None), (nan, 2.0), (nan, 2.0), (None, None))).first()
    assert tuple(difference) == ("2024", "01", 3, 4, 1, 2)
