"""Near-duplicate texts by SimHash fingerprints within a few differing bits."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.llm.words import slices
from silverline.operators.components import components
from silverline.sources.tables import save

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Candidates that are compared in pairs; a larger group is split by further parts first.
GROUP = 64
#: Splitting ends when this few bits are free, of which no more than 64 values exist.
FREE_BITS = 6


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, each counted as often as it occurs.

    A-Z count as lower case; words are runs of characters other than ASCII white space. A text
    with fewer words than a shingle has its whole word sequence as the only one; a text without
    words has the fingerprint 0. A bit is set if more than half the shingle hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), np.uint64)
    set_in = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << b for b in np.flatnonzero(2 * set_in > len(hashes)).tolist())


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the fingerprint of ``text`` as a signed LONG, a row per row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                marks = np.array([fingerprint(t, shingle) for t in piece.column("text").to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(marks.view(np.int64))], names=["doc_id", "mark"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, mark long")


def group_bits(together: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Deals the bits into equal parts, each gathering bits that correlate.

    ``together`` counts the fingerprints in which two bits are both set, out of ``n``.
    """
    p = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    likeness = np.abs((together / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread))
    np.fill_diagonal(likeness, 0)
    left, groups = list(range(BITS)), []
    for k in range(parts):
        room = len(left) // (parts - k)
        own = [max(left, key=lambda b: likeness[b, left].sum())]
        left.remove(own[0])
        while len(own) < room:
            own.append(max(left, key=lambda b: likeness[b, own].sum()))
            left.remove(own[-1])
        groups.append(sorted(own))
    return groups


def allot(costs: list[list[float]], total: int) -> list[int]:
    """Thresholds of at least -1 per part that sum to ``total`` at the least cost.

    ``costs[i][t]`` is the cost of threshold ``t`` in part ``i``; -1 leaves the part out, free.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        after: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t in range(-1, len(part)):
                option = (cost + (part[t] if t >= 0 else 0.0), [*chosen, t])
                if spent + t not in after or option < after[spent + t]:
                    after[spent + t] = option
        best = after
    return best[total][1]


def _value(bits: list[int]) -> Column:
    """The fingerprint with all bits outside a part cleared."""
    word = sum(1 << b for b in bits)
    return F.col("mark").bitwiseAND(F.lit(word - (1 << 64) if word >> 63 else word))


def _flips(bits: list[int], reach: int) -> list[int]:
    """All ways to change up to ``reach`` of the bits, as signed words."""
    ways = {0}
    for _ in range(reach):
        ways |= {w ^ (1 << b) for w in ways for b in bits}
    return [w - (1 << 64) if w >> 63 else w for w in sorted(ways)]


def _plan(marks: DataFrame, max_bits: int) -> list[tuple[list[int], int]]:
    """Parts of bits and their thresholds with the fewest expected candidates."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            words = batch.column("mark").to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(words, axis=1, bitorder="little").astype(np.float32)
            together, n = together + bits.T @ bits, n + len(bits)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS + 1)), pa.array([*together.ravel(), float(n)])], names=["cell", "n"])

    cells = np.array([r.n for r in marks.mapInArrow(count, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).orderBy("cell").collect()])
    if not len(cells) or not cells[-1]:
        return []
    n, together = cells[-1], cells[:-1].reshape(BITS, BITS)
    differ = 2 * np.diag(together) / n * (1 - np.diag(together) / n)
    options = []
    for parts in range(2, max_bits + 2):
        groups = group_bits(together, int(n), parts)
        each = marks.select(F.explode(F.array(*[F.struct(F.lit(i).alias("part"), _value(g).alias("value")) for i, g in enumerate(groups)])).alias("x")).select("x.*")
        equal = each.groupBy("part", "value").count().groupBy("part").agg(F.sum(F.col("count").cast("double") * F.col("count")).alias("pairs"))
        pairs = {r.part: r.pairs for r in equal.collect()}
        costs = []
        for i, bits in enumerate(groups):
            chance = np.array([1.0])
            for b in bits:
                chance = np.convolve(chance, [1 - differ[b], differ[b]])
            near = np.cumsum(chance[: max_bits + 1])
            ways = [sum(comb(len(bits), j) for j in range(t + 1)) for t in range(max_bits + 1)]
            costs.append([pairs[i] * near[t] / max(near[0], 1e-300) + n * ways[t] for t in range(max_bits + 1)])
        chosen = allot(costs, max_bits + 1 - parts)
        options.append((sum(c[t] for c, t in zip(costs, chosen) if t >= 0), [(g, t) for g, t in zip(groups, chosen) if t >= 0]))
    return min(options, key=lambda o: o[0])[1]


def _further_parts(plan: list[tuple[list[int], int]], max_bits: int) -> tuple[list[tuple[int, int, int, int]], int]:
    """How groups that meet in a part are split by the bits outside it: (part, node, child, bits), and how deep.

    Each node cuts its free bits into three times as many parts as bits may differ, so two
    fingerprints that are near enough are equal in two thirds of them. There is a child for every
    such choice of parts; ``bits`` are all that its members share.
    """
    rows, depth = [], 0
    level = [(part, 0, [b for b in range(BITS) if b not in bits], 0) for part, (bits, _) in enumerate(plan)]
    while any(len(free) > max(FREE_BITS, max_bits) for _, _, free, _ in level):
        depth, after = depth + 1, []
        for part, node, free, shared in level:
            choices = list(combinations([free[k :: 3 * max_bits] for k in range(3 * max_bits)], 2 * max_bits))
            for k, chosen in enumerate(choices):
                own = set(chain.from_iterable(chosen))
                child, word = node * len(choices) + k + 1, shared | sum(1 << b for b in own)
                rows.append((part, node, child, word - (1 << 64) if word >> 63 else word))
                after.append((part, child, [b for b in free if b not in own], word))
        level = after
    return rows, depth


def near_links(marks: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between all distinct fingerprints within ``max_bits`` bits.

    If two fingerprints differ in at most k bits and the parts' thresholds sum to k + 1 - parts,
    then in some part they differ by at most its threshold. So fingerprints are probed by the
    value of each part, and those that meet are verified on all bits. A group too large for that
    is split by further parts of the remaining bits, as often as needed.
    """
    probes, plan = [], _plan(marks, max_bits)
    for i, (bits, reach) in enumerate(plan):
        keys = marks.select("mark", F.lit(i).alias("part"), _value(bits).alias("own"))
        near = F.explode(F.transform(F.array(*map(F.lit, _flips(bits, reach))), lambda w: w.bitwiseXOR(F.col("own"))))
        probes.append(keys.select("mark", "part", "own", (near if reach else F.col("own")).alias("value")))
    if not probes:
        return marks.select(F.col("mark").alias("a"), F.col("mark").alias("b"))
    group = ["part", "value", "node", "shared"]
    left = reduce(DataFrame.union, probes).withColumns({"node": F.lit(0), "shared": F.lit(0).cast("long")})
    rows, depths = _further_parts(plan, max_bits)
    further, links = marks.sparkSession.createDataFrame(rows, "part int, node int, child int, bits long"), []
    for depth in range(depths + 1):
        sizes = left.groupBy(*group).agg(F.count("*").alias("n")).where("n > 1")
        met = save(left.join(sizes, group), "simhash_links")
        few = met.where((F.col("n") <= GROUP) | F.lit(depth == depths))
        there = few.where("own = value").select(*group, F.col("mark").alias("b"))
        pairs = few.select(*group, F.col("mark").alias("a")).join(there, group).where("a <> b")
        links.append(pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).select("a", "b"))
        many = met.where(F.col("n") > GROUP)
        if depth == depths or many.isEmpty():
            return reduce(DataFrame.union, links).distinct()
        split = many.join(F.broadcast(further), ["part", "node"])
        left = split.select("mark", "part", "own", "value", F.col("child").alias("node"), F.col("mark").bitwiseAND(F.col("bits")).alias("shared"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups texts whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and ``component_id``, the
    smallest ``doc_id`` reachable, itself included. Equal fingerprints are one node of the
    search, so any number of copies costs no more than one document.

    A NULL or empty text has the fingerprint zero and links like any other. Rows with the same
    ``doc_id`` stay separate rows; a NULL ``doc_id`` names a group only if all its are NULL.
    Other columns are ignored.
    """
    if max_bits < 0:
        raise ValueError("max_bits must not be negative")
    marked = save(fingerprints(docs, shingle), "simhash_marks")
    classes = save(marked.groupBy("mark").agg(F.min("doc_id").alias("first")), "simhash_classes")
    if max_bits:
        nodes = components(near_links(classes.select("mark"), max_bits)).withColumnRenamed("node", "mark")
        joined = classes.join(nodes, "mark", "left").withColumn("component", F.coalesce("component", "mark"))
        firsts = joined.groupBy("component").agg(F.min("first").alias("component_id"))
        classes = joined.join(firsts, "component").select("mark", "component_id")
    else:
        classes = classes.withColumnRenamed("first", "component_id")
    return marked.join(classes, "mark").select("doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")
