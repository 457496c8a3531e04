"""Repeated reports of a trip are grouped as by comparing all pairs."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from silverline.operators import repeats
from silverline.operators.repeats import find_repeats, without_repeats

COLUMNS = "trip_id long, report int, VendorID long, PULocationID long, DOLocationID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, fare double"


def groups(rows: list[tuple], seconds: int) -> dict:
    """The smallest id of each row's group."""
    first = {r[:2]: r[:2] for r in rows}

    def root(i):
        while first[i] != i:
            i = first[i]
        return i

    near = lambda a, b: abs(a - b) <= timedelta(seconds=seconds)
    whole = [r for r in rows if None not in r[2:7]]
    for i, a in enumerate(whole):
        for b in whole[:i]:
            if a[2:5] == b[2:5] and near(a[5], b[5]) and near(a[6], b[6]):
                low, high = sorted((root(a[:2]), root(b[:2])))
                first[high] = low
    return {i: root(i) for i in first}


@pytest.mark.parametrize("span, n", [(20_000, 700), (300, 400), (12, 120)])
def test_groups_as_by_brute_force(spark, span, n):
    rng = random.Random(span)
    rows = []
    for i in range(n):
        start = datetime(1969, 12, 31, 23) + timedelta(seconds=rng.randrange(span), microseconds=rng.choice([0, 0, 1, 999_999]))
        end = start + timedelta(seconds=600 + rng.choice([0, 0, 3, 5, 6, 20]))
        row = [rng.randrange(10 * n), i, rng.choice([1, 1, 2]), 132, rng.choice([132, 132, 7]), start, end, 1.0]
        if rng.random() < 0.05:
            row[rng.randrange(2, 7)] = None
        rows.append(tuple(row))
    reports = spark.createDataFrame(rows, COLUMNS)
    found = find_repeats(reports)
    assert found.columns == ["trip_id", "report", "kept_trip_id", "kept_report"]
    expected = {i: kept for i, kept in groups(rows, 5).items() if kept != i}
    assert {tuple(r[:2]): tuple(r[2:]) for r in found.collect()} == expected
    left = without_repeats(reports, found)
    assert left.columns == reports.columns
    assert sorted(tuple(r[:2]) for r in left.collect()) == sorted(r[:2] for r in rows if r[:2] not in expected)


def test_no_reports(spark):
    assert find_repeats(spark.createDataFrame([], COLUMNS)).collect() == []


def test_reports_without_another_near_them_are_left_out_first(spark, monkeypatch):
    start, work, sizes = datetime(2024, 1, 1, 0, 1), repeats.save, []
    rows = [(i, 1, 1, 132, 7, start + timedelta(seconds=20 * i), start + timedelta(seconds=20 * i + 600), 1.0) for i in range(150)]
    again = (900, 1, *rows[70][2:5], *(t + timedelta(seconds=3) for t in rows[70][5:7]), 1.0)

    def saving(df, job):
        saved = work(df, job)
        sizes.append(saved.count())
        return saved

    monkeypatch.setattr(repeats, "save", saving)
    found = find_repeats(spark.createDataFrame([*rows, again], COLUMNS))
    assert [tuple(r) for r in found.collect()] == [(900, 1, 70, 1)]
    assert max(sizes) <= 4
