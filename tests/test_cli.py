"""The command line runs landing, registration and refinement end to end."""

from __future__ import annotations

import os

from table_helpers import tables_dir

from silverline.__main__ import main
from silverline.plans.refine import read_metrics
from silverline.sources.tables import read_table


def test_land_refresh_refine(spark, scratch, capsys):
    raw = read_table(spark, tables_dir("sf0.001"), "trip_records")
    sources = os.path.join(scratch, "sources")
    for y, m in [("2023", "12"), ("2024", "01")]:
        raw.filter(f"year = '{y}' AND month = '{m}'").drop("year", "month").write.parquet(f"{sources}/trips_{y}-{m}.parquet")
    bronze = os.path.join(scratch, "bronze")
    assert main(["land", "--source", f"{sources}/trips_{{year_month}}.parquet", "--raw", bronze, "--periods", "2023-12,2024-01"], spark) == 0
    assert main(["refresh", "--path", bronze, "--table", "bronze_trips", "--database", "cli_test"], spark) == 0
    out = os.path.join(scratch, "refined")
    assert main(["refine", "--raw-table", "cli_test.bronze_trips", "--out", out, "--database", "cli_test"], spark) == 0
    metrics = {(r.year, r.month): r.total_count for r in read_metrics(spark, f"{out}/metrics").collect()}
    expected = {(r.year, r.month): r["count"] for r in raw.filter("(year = '2023' AND month = '12') OR (year = '2024' AND month = '01')").groupBy("year", "month").count().collect()}
    assert metrics == expected
    again = os.path.join(scratch, "incremental")
    args = ["--raw", bronze, "--raw-table", "cli_test.bronze_trips", "--out", again, "--checkpoint", os.path.join(scratch, "checkpoint")]
    assert main(["incremental", *args], spark) == 0
    assert {(r.year, r.month): r.total_count for r in read_metrics(spark, f"{again}/metrics").collect()} == expected
    assert "landed 2023-12, 2024-01" in capsys.readouterr().out
