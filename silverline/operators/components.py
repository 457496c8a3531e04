"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.sources.tables import save


def _nearest(links: DataFrame) -> DataFrame:
    """Each node ``a`` with the smallest node it is linked with, itself included."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def _round(links: DataFrame) -> DataFrame:
    """Ties every node to smaller nodes of its component, keeping all of them connected."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    higher = both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    down = higher.where("a > b").distinct()
    low = _nearest(down)
    joined = down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return joined.union(low.select("a", F.col("low").alias("b"))).where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node``, ``component``.

    ``links`` has two columns of node ids per link, in any direction and number; ids are of any
    type that can be ordered. Each round joins every node's neighbours to the smallest of them,
    so a component of n nodes becomes a star in about log n rounds; a node linked with a large
    part of all nodes takes part as rows of an aggregate and of a join that Spark can split. A
    node linked only with itself, or with NULL, is not returned; the smallest node of a
    component is.
    """
    a, b = links.columns[:2]
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    links, last = save(links.distinct(), "components"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            break
        links, last = save(_round(links), "components"), state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
