"""Near-duplicate embedding vectors by spherical-cap filters."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.operators.components import components
from silverline.sources.tables import save

SIMILARITY = 0.95
#: Independent codes, and the filters of each that a vector passes on average: together enough
#: for two similar vectors to share one almost surely.
CODES = 8
FILTERS_PER_CODE = 4
FILTERS_PER_VECTOR = CODES * FILTERS_PER_CODE
#: Vectors that a filter holds on average, and those compared with each other in one tile.
VECTORS_PER_FILTER = 32
TILE = 1024
#: Filters that one task's group compares one after another.
FILTERS_PER_GROUP = 256


def usable(vector: Column) -> Column:
    """Is the vector given, finite in every component and not zero?"""
    values = vector.cast("array<double>")
    bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(values, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def unit(x: np.ndarray) -> np.ndarray:
    x = x / np.maximum(np.abs(x).max(axis=1, keepdims=True), np.finfo(float).tiny)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def cap_height(width: int, share: float) -> float:
    """The inner product with a fixed direction that ``share`` of all unit vectors exceed."""
    heights = np.linspace(0, 1, 200_001)
    density = np.maximum(1 - heights**2, 1e-300) ** ((width - 3) / 2)
    above = np.cumsum(density[::-1])[::-1]
    return float(heights[np.searchsorted(-above, -2 * share * above[0])])


class ProductCode:
    """Filter directions made of two random halves: ``size`` choices for each, ``size``² directions."""

    def __init__(self, width: int, size: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.turn = np.linalg.qr(rng.standard_normal((width, width)))[0]
        self.cut = (width + 1) // 2
        self.size = size
        self.halves = [unit(rng.standard_normal((size, w))) * math.sqrt(w / width) for w in (self.cut, width - self.cut) if w]
        self.least = cap_height(width, min(0.5, FILTERS_PER_CODE / size ** len(self.halves)))

    def decode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (row, filter) pairs whose inner product exceeds the threshold.

        The directions are not tried one by one: a first half is extended only if it passes
        together with the best second half.
        """
        x = x @ self.turn
        first = x[:, : self.cut] @ self.halves[0].T
        if len(self.halves) == 1:
            return np.nonzero(first >= self.least)
        second = x[:, self.cut :] @ self.halves[1].T
        row, a = np.nonzero(first + second.max(axis=1, keepdims=True) >= self.least)
        rows, filters = [], []
        for at in range(0, len(row), 1 << 14):
            r, c = row[at : at + (1 << 14)], a[at : at + (1 << 14)]
            k, b = np.nonzero(second[r] >= (self.least - first[r, c])[:, None])
            rows.append(r[k])
            filters.append(c[k] * self.size + b)
        return (np.concatenate(rows), np.concatenate(filters)) if rows else (row, a)


def _spanning(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For ``n`` members linked by ``a``-``b``, the smallest member each is connected with."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _tile(x: np.ndarray, side: np.ndarray, sizes: np.ndarray, earlier: Callable[[], tuple[np.ndarray, np.ndarray]], similarity: float) -> tuple | None:
    """Members of one filter's tile linked with others: the number of new links, then each one's lowest member.

    A pair meets in every filter that both pass; it counts only in the first of these, which
    ``earlier``, the members' lower filters as (member, filter), tells.
    """
    a, b = np.nonzero(x @ x.T >= similarity)
    new = (a < b) & ((side[a] != side[b]) | (side[a] == 0))
    a, b = a[new], b[new]
    if not len(a):
        return None
    low = _spanning(a, b, len(x))
    member, lower = earlier()
    if len(lower):
        kinds, place = np.unique(lower, return_inverse=True)
        passed = np.zeros((len(x), len(kinds)), np.float32)
        passed[member, place] = 1
        fresh = (passed @ passed.T)[a, b] == 0
        a, b = a[fresh], b[fresh]
    return np.bincount(a, sizes[b], len(x)) + np.bincount(b, sizes[a], len(x)), low


def link_similar(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links vectors with a cosine of at least ``similarity`` and groups them by their links.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    ``vec_id`` reachable, itself included) and ``kept`` (whether the vector is that one), a row
    per row of ``vectors`` (``vec_id``, ``embedding``; other columns are ignored).

    Each vector passes the filters whose random direction lies within a cap around it, found by
    list decoding of structured product codes; vectors that pass a common filter are compared
    in double precision. So no link is wrong, and a link is missed only if its vectors share
    none of about 32 filters each. The codes grow with the number of vectors, which keeps the
    filters' loads alike; a filter that still fills up is compared in tiles. Equal vectors are
    searched for once and counted as often as they occur.

    Vectors that are NULL, zero, or hold a NULL or non-finite component link with nothing.
    Vectors of another length than the longest are padded with zeros. Rows that repeat a
    ``vec_id`` count as vectors of their own.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    kind = rows.schema["embedding"].dataType.simpleString()
    good = rows.where(usable(F.col("embedding")))
    width = good.agg(F.max(F.size("embedding"))).first()[0] or 1
    padded = F.concat("embedding", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("embedding")).cast(kind))
    good = good.select("vec_id", padded.alias("embedding"), F.xxhash64(padded).alias("key"))
    equal = save(good.groupBy("embedding", "key").agg(F.min("vec_id").alias("rep"), F.count("*").alias("size")), "equal_vectors")
    n = equal.count()
    size = 1 << max(2, math.ceil(math.log2(max(1.0, n * FILTERS_PER_CODE / VECTORS_PER_FILTER)) / 2))
    codes = [ProductCode(width, size, seed) for seed in range(CODES)]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                x = unit(matrix(part.column("embedding")))
                passed = [(row, filters + k * size * size) for k, (row, filters) in enumerate(code.decode(x) for code in codes)]
                row, filters = (np.concatenate(c) for c in zip(*passed))
                order = np.lexsort((filters, row))
                ends = np.searchsorted(row[order], np.arange(part.num_rows + 1))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(filters[order], pa.int64()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, "filters"])

    coded = save(equal.select("rep", "size", "embedding").mapInArrow(decode, f"rep long, size long, embedding {kind}, filters array<long>"), "vector_filters")
    each = coded.withColumn("filter", F.explode("filters"))
    loads = each.groupBy("filter").agg(F.ceil(F.count("*") / (TILE // 2)).cast("int").alias("cuts")).where("cuts > 1")
    dealt = each.join(loads, "filter", "left").withColumn("cuts", F.coalesce("cuts", F.lit(1)))
    own = F.pmod(F.xxhash64("rep"), F.col("cuts")).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), F.col("cuts") - 1), lambda o: F.struct(F.least(F.col("own"), o).alias("i"), F.greatest(F.col("own"), o).alias("j")))
    dealt = dealt.withColumn("own", own).withColumn("tile", F.explode(tiles))
    side = F.when(F.col("tile.i") == F.col("tile.j"), 0).otherwise(F.when(F.col("own") == F.col("tile.i"), 1).otherwise(2))
    dealt = dealt.select("rep", "size", "embedding", "filters", "filter", side.alias("side"), "tile", (F.col("filter") / FILTERS_PER_GROUP).cast("long").alias("lot"))

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([("filter", "ascending"), ("rep", "ascending")]).combine_chunks()
        filters, ids, side, sizes = (group.column(c).to_numpy() for c in ("filter", "rep", "side", "size"))
        x = unit(matrix(group.column("embedding").combine_chunks()))
        lists = group.column("filters").combine_chunks()
        ends, passed = lists.offsets.to_numpy(), lists.values.to_numpy()
        starts = np.flatnonzero(np.diff(filters, prepend=-1))
        found = []
        for at, end in zip(starts.tolist(), [*starts[1:].tolist(), len(filters)]):

            def earlier() -> tuple[np.ndarray, np.ndarray]:
                member, lower = np.repeat(np.arange(end - at), np.diff(ends[at : end + 1])), passed[ends[at] : ends[end]]
                return member[lower < filters[at]], lower[lower < filters[at]]

            linked = _tile(x[at:end], side[at:end], sizes[at:end].astype(float), earlier, similarity) if end - at > 1 else None
            if linked:
                n_links, low = linked
                own, counted, tied = ids[at:end], np.flatnonzero(n_links), np.flatnonzero(low != np.arange(end - at))
                found.append((own[counted], n_links[counted].astype(np.int64), np.full(len(counted), -1)))
                found.append((own[tied], np.zeros(len(tied), np.int64), own[low[tied]]))
        rep, n_links, other = (np.concatenate(c) for c in zip(*found)) if found else [np.empty(0, np.int64)] * 3
        kept = np.zeros(len(rep), bool) if not found else np.concatenate([np.full(len(f[0]), k % 2 == 0) for k, f in enumerate(found)])
        return pa.table({"rep": rep, "n_links": n_links, "other": pa.array(other, pa.int64(), mask=kept)})

    found = save(dealt.groupBy("lot", "tile").applyInArrow(compare, "rep long, n_links long, other long"), "vector_links")
    counts = found.groupBy("rep").agg(F.sum("n_links").alias("others"))
    groups = components(found.where("other IS NOT NULL").select("rep", "other")).withColumnRenamed("node", "rep")
    classes = equal.join(counts, "rep", "left").join(groups, "rep", "left")
    known = classes.select("embedding", "key", (F.coalesce("others", F.lit(0)) + F.col("size") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    linked = good.join(known, ["key", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable(F.col("embedding"))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
