"""Finds trips that were reported more than once, under other ids and at slightly other times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverline.functions.time import wall_micros
from silverline.operators.components import components
from silverline.sources.tables import save

REPORT_ID = ("trip_id", "report")
SAME = ("VendorID", "PULocationID", "DOLocationID")
TIMES = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
SECONDS = 5


def _near(a: str, b: str, width: int) -> Column:
    return F.abs(F.col(a) - F.col(b)) <= width


def _near_in_time(rows: DataFrame, same: tuple[str, ...], width: int) -> DataFrame:
    """The rows that may match another: those with one equal in ``same`` at most ``width`` away in ``t0``.

    Time is cut into blocks, so that no task gets all rows of a busy pair of zones. The few rows
    next to the edge of a block are kept unseen.
    """
    block = 720 * (width + 1)
    rows = rows.withColumn("at", F.expr(f"pmod(t0, {block})")).withColumn("block", F.col("t0") - F.col("at"))
    each = Window.partitionBy(*same, "block").orderBy("t0")
    rows = rows.withColumns({"before": F.lag("t0").over(each), "after": F.lead("t0").over(each)})
    edge = (F.col("at") < width) | (F.col("at") >= block - width)
    return rows.where(edge | _near("before", "t0", width) | _near("after", "t0", width)).drop("at", "block", "before", "after")


def find_repeats(reports: DataFrame, seconds: int = SECONDS, report_id: tuple[str, ...] = REPORT_ID, same: tuple[str, ...] = SAME, times: tuple[str, str] = TIMES) -> DataFrame:
    """The reports to drop, each with the one to keep in its place (``kept_`` and the id's columns).

    Two reports match if they are equal in ``same`` and both their ``times`` are at most ``seconds``
    apart; a NULL in any of these matches nothing. Reports linked by matches, directly or through
    others, are one group, of which the smallest id stays. Ids must be unique and not NULL.

    Most reports have no other near them. They are left out first, in one shuffle, and take no part
    in what follows. The plane of the two times is cut into squares as wide as the tolerance. All
    reports in one square match, so each is linked with the first only. Between neighbouring
    squares, each report is linked with the first it matches. So the number of links grows with the
    reports, not with the pairs among them.
    """
    width = seconds * 1_000_000
    keys = [*same, "t0", "t1"]
    rows = reports.select(F.struct(*report_id).alias("id"), *same, *[wall_micros(t).alias(f"t{i}") for i, t in enumerate(times)]).dropna(subset=keys)
    rows = save(_near_in_time(rows, same, width), "near_reports")
    points = rows.groupBy(*keys).agg(F.min("id").alias("node"))
    square = {f"s{i}": F.expr(f"(t{i} - pmod(t{i}, {width + 1})) div {width + 1}") for i in range(2)}
    points = save(points.withColumns(square), "report_times")
    place = [*same, "s0", "s1"]

    copies = rows.join(points, keys).select(F.col("id").alias("a"), F.col("node").alias("b"))
    firsts = points.groupBy(*place).agg(F.min("node").alias("b"))
    together = points.join(firsts, place).select(F.col("node").alias("a"), "b")
    # Half of the eight neighbours: the others see this square as theirs.
    ahead = [F.struct((F.col("s0") + i).alias("s0"), (F.col("s1") + j).alias("s1")) for i, j in ((0, 1), (1, -1), (1, 0), (1, 1))]
    asking = points.select(*same, "t0", "t1", "node", F.explode(F.array(*ahead)).alias("to")).select(*same, "to.*", "t0", "t1", F.col("node").alias("a"))
    there = points.select(*place, F.col("t0").alias("u0"), F.col("t1").alias("u1"), "node")
    across = asking.join(there, place).where(_near("t0", "u0", width) & _near("t1", "u1", width)).groupBy("a", "s0", "s1").agg(F.min("node").alias("b"))

    links = copies.union(together).union(across.select("a", "b")).where("a <> b")
    found = components(links).where("node <> component")
    return found.select("node.*", *[F.col(f"component.{c}").alias(f"kept_{c}") for c in report_id])


def without_repeats(reports: DataFrame, repeats: DataFrame, report_id: tuple[str, ...] = REPORT_ID) -> DataFrame:
    """``reports`` without those that :func:`find_repeats` gives up."""
    return reports.join(repeats, list(report_id), "left_anti")
