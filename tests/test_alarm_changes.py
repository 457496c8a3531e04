"""Each change of an alarm is told once, whatever the batches, the restarts and late points."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from silverline.streaming.alarm_changes import judge, read_changes, start_change_stream
from silverline.streaming.alarm_stream import points_file_stream

COLUMNS = "ts timestamp, namespace string, metric_name string, dimension_name string, dimension_value string, value double, received_at timestamp"
START = datetime(2024, 1, 1)


def made_up_points(seed: int) -> list[tuple]:
    """Invented error counts; some arrive long after their window."""
    rng = random.Random(seed)
    rows = []
    for _ in range(900):
        ts = START + timedelta(seconds=rng.randrange(4 * 3600))
        late = rng.choice([0, 1, 2, 5, 400, 599, 700, 5000])
        errors = rng.random() < 0.8
        value = rng.choice([0.0, 0.0, 0.0, 0.5, 1.0, None])
        rows.append((ts, "functions", "Errors" if errors else "Invocations", "FunctionName", rng.choice(["a", "a", "A", "b "]), value, ts + timedelta(seconds=late)))
    # Arrives exactly when its window stops taking points, and so counts.
    rows.append((START, "functions", "Errors", "FunctionName", "edge", 1.0, START + timedelta(seconds=900)))
    rows.append((START, "functions", "Errors", "FunctionName", "late", 1.0, START + timedelta(seconds=901)))
    return sorted(rows, key=lambda r: r[-1])


def expected(rows: list[tuple]) -> list[tuple]:
    sums: dict = defaultdict(float)
    for ts, _, metric, _, name, value, received in rows:
        window = int((ts - START).total_seconds()) // 300
        if metric == "Errors" and received <= START + timedelta(seconds=300 * window + 900):
            sums[name, window] += value or 0
    bad = {k for k, s in sums.items() if s >= 1}
    at = lambda window: START + timedelta(seconds=300 * window)
    changes = [(name, at(w), "ALARM") for name, w in bad if (name, w - 1) not in bad]
    return sorted(changes + [(name, at(w + 1), "OK") for name, w in bad if (name, w + 1) not in bad])


@pytest.mark.parametrize("cuts", [[], [300, 301, 700]])
def test_changes_are_told_once(spark, scratch, cuts):
    rows = made_up_points(len(cuts))
    closing = (None, None, None, None, None, None, rows[-1][-1] + timedelta(days=1))
    told: set = set()
    for part in [*(rows[a:b] for a, b in zip([0, *cuts], [*cuts, len(rows)])), [closing, (START, "functions", "Errors", "FunctionName", "never", 5.0, None)]]:
        spark.createDataFrame(part, COLUMNS).coalesce(2).write.mode("append").parquet(f"{scratch}/inbox")
        for _ in range(2):
            stream = points_file_stream(spark, f"{scratch}/inbox", spark.createDataFrame([], COLUMNS).schema)
            start_change_stream(stream, f"{scratch}/sink", f"{scratch}/checkpoint").awaitTermination()
        found = [tuple(r) for r in read_changes(spark, f"{scratch}/sink").collect()]
        assert len(set(found)) == len(found) and told <= set(found)
        told = set(found)
    assert sorted(told) == expected(rows)


def test_windows_still_open_are_not_judged():
    sums = {0: 1.0, 300: 0.0, 900: 2.0}
    assert judge(sums, False, 0, 599, 300, 1.0) == ([(0, "ALARM")], True, 300)
    assert judge(sums, True, 300, 600, 300, 1.0) == ([(300, "OK")], False, 300)
    assert judge(sums, False, 300, 1200, 300, 1.0) == ([(900, "ALARM")], True, 1200)
    assert sums == {}
