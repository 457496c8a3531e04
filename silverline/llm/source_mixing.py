"""Mixing of sources to target weights in fixed-length blocks of words."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.running import running_total
from silverline.llm.words import slices
from silverline.sources.tables import save

BLOCK_WORDS = 64
SHARD_BLOCKS = 8192
SLOTS_PER_TASK = 200_000
WORD = r"[^\x20\x09-\x0D]+"


class Mix(NamedTuple):
    """``documents``: ``source``, ``doc_id``, ``size``, ``start`` (words of the source before it),
    ``source_size`` and ``target``; ``pieces``: what each output slot takes of them."""

    documents: DataFrame
    pieces: DataFrame


def share_targets(sizes: list[int], weights: list[float], total: float, repeats: float) -> list[float]:
    """Splits ``total`` by weight; no share exceeds ``repeats`` times its size, the excess is split again."""
    targets, open_ = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s]
    while open_:
        left, weight = total - sum(targets), sum(weights[i] for i in open_)
        shares = {i: left * weights[i] / weight for i in open_}
        above = [i for i in open_ if shares[i] >= repeats * sizes[i]]
        for i in above or open_:
            targets[i] = repeats * sizes[i] if above else shares[i]
        open_ = [i for i in open_ if i not in above] if above else []
    return targets


def draw_counts(left: np.ndarray, size: int, seed: tuple[int, ...]) -> np.ndarray:
    """Multinomial source counts of ``size`` draws, which the quotas ``left`` can fill.

    The chances are the sources' remaining quotas; what a draw takes beyond a quota goes to the
    sources with the most left.
    """
    drawn = np.minimum(np.random.default_rng(seed).multinomial(size, left / left.sum()), left)
    for i in np.argsort(drawn - left, kind="stable"):
        drawn[i] += max(min(size - int(drawn.sum()), int(left[i] - drawn[i])), 0)
    return drawn


def shard_counts(quotas: np.ndarray, shard_blocks: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """How many blocks of each source the shards before ``shard`` take, and how many it takes itself.

    The shards are halved again and again, and each time a draw splits the quotas between the
    halves. Its seed depends on the halves alone, so any task can find the counts of any shard
    in a few draws, and all shards together use up every quota.
    """
    before, left = np.zeros(len(quotas), np.int64), quotas
    first, end = 0, -(-int(quotas.sum()) // shard_blocks)
    while end - first > 1:
        middle = (first + end) // 2
        drawn = draw_counts(left, (middle - first) * shard_blocks, (seed, first, end))
        if shard < middle:
            left, end = drawn, middle
        else:
            before, left, first = before + drawn, left - drawn, middle
    return before, left


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of 0..n-1 for ``key``, applied to ``index`` (a Feistel network)."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    out, todo = index.astype(np.uint64), np.ones(len(index), bool)
    while todo.any():
        x = out[todo]
        left, right = x >> half, x & low
        for turn in range(4):
            word = (right + np.uint64((key * 4 + turn) % (1 << 62))) * np.uint64(0x9E3779B97F4A7C15)
            word = (word ^ (word >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((word >> np.uint64(32)) & low)
        out[todo] = (left << half) | right
        todo = out >= n
    return out.astype(np.int64)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 11, row: str = "doc_id") -> Mix:
    """Takes words of each source of ``docs`` (``doc_id``, ``text``, ``source``) to meet its target.

    The sources by code point, NULL last, have the ``weights`` in turn and share ``share`` times
    all words. No source gives more than ``repeats`` times its words; what it would is shared by
    the others. A source's words, document after document, form blocks of ``block_words``. Each
    output shard draws how many of its blocks come from each source, and a source's n-th draw
    takes the n-th block of a pseudorandom order that starts anew only when all were taken; so
    no document gives more than ``repeats`` times its words. The same input gives the same mix.

    A piece has ``source``, ``start`` (of its document), ``doc_id``, ``first`` and ``words`` (its
    place in the document), ``pass``, ``shard`` and ``slot``. Documents without words give none.
    Rows that repeat a ``doc_id`` are documents of their own; where they have other texts, ``row``
    names a column that tells all rows apart. One row per source passes through the driver.
    """
    sized = docs.select(F.col("source").cast("string").alias("source"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.col(row).alias("row"))
    sized = save(sized, "mix_sizes")
    each = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    each = sorted(each, key=lambda r: (r.source is None, (r.source or "").encode()))
    sizes = [r["size"] for r in each]
    targets = share_targets(sizes, [weights[i % len(weights)] for i in range(len(each))], share * sum(sizes), repeats)
    n_blocks = [-(-s // block_words) for s in sizes]
    quotas = [min(round(t * n / s), repeats * n) if s else 0 for t, n, s in zip(targets, n_blocks, sizes)]
    spark = docs.sparkSession
    facts = spark.createDataFrame([(i, r.source, s, float(t)) for i, (r, s, t) in enumerate(zip(each, sizes, targets))], "no int, name string, source_size long, target double")
    placed = running_total(sized, ["source"], F.col("size"), "start", sum(r.n for r in each), ["doc_id", "size"])
    documents = save(placed.join(F.broadcast(facts), F.col("source").eqNullSafe(F.col("name"))).drop("name"), "mix_documents")

    quotas = np.array(quotas, np.int64)

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                before, drawn = shard_counts(quotas, shard_blocks, shard, seed)
                slots = np.cumsum(drawn) - drawn
                for no in np.flatnonzero(drawn).tolist():
                    turns, of = before[no] + np.arange(drawn[no]), n_blocks[no]
                    rounds, block = turns // of, np.empty(len(turns), np.int64)
                    for r in np.unique(rounds).tolist():
                        block[rounds == r] = permuted(turns[rounds == r] % of, of, seed + 1000 * no + r)
                    same = lambda v, kind: pa.array(np.full(len(turns), v), kind)
                    yield pa.RecordBatch.from_arrays([same(no, pa.int32()), pa.array(block), pa.array(rounds), same(shard, pa.int64()), pa.array(slots[no] + np.arange(len(turns)))], names=["no", "block", "pass", "shard", "slot"])

    total = int(quotas.sum())
    shards = spark.range(0, -(-total // shard_blocks), numPartitions=max(1, -(-total // SLOTS_PER_TASK)))
    slots = shards.mapInArrow(take, "no int, block long, pass long, shard long, slot long")
    size, start, block = F.col("size"), F.col("start"), F.col("block") * block_words
    cut = documents.where("size > 0").withColumn("block", F.explode(F.sequence((start / block_words).cast("long"), ((start + size - 1) / block_words).cast("long"))))
    first = F.greatest(start, block) - start
    cut = cut.select("no", "block", "source", "doc_id", "row", "start", first.alias("first"), (F.least(start + size, block + block_words) - start - first).alias("words"))
    return Mix(documents, slots.hint("merge").join(cut, ["no", "block"]).select("no", "source", "start", "doc_id", "row", "first", "words", "pass", "shard", "slot"))


def words_taken(mix: Mix) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` (words, repeats counted) per document."""
    taken = mix.pieces.groupBy("no", "start").agg(F.sum("words").alias("taken"))
    counted = mix.documents.join(taken, ["no", "start"], "left")
    return counted.select("doc_id", "size", "source_size", "target", F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, mix: Mix, row: str = "doc_id") -> DataFrame:
    """``docs`` with the words that the mix takes as ``text``, once per time taken, in reading order.

    Adjoining pieces keep the white space between them; a gap becomes a line break. Documents
    of which nothing is taken are left out; columns stay as they are. ``row`` is the column given to
    :func:`mix_sources`, which must be unique and not NULL.
    """
    parts = mix.pieces.groupBy(F.col("row").alias("_row")).agg(F.array_sort(F.collect_list(F.struct("pass", "first", "words"))).alias("_parts"))
    names = docs.columns
    word = re.compile(WORD)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                texts = []
                for text, taken in zip(piece.column("text").to_pylist(), piece.column("_parts").to_pylist()):
                    spans, runs = [m.span() for m in word.finditer(text)], []
                    for p in taken:
                        if runs and runs[-1][0] == p["pass"] and runs[-1][2] == p["first"]:
                            runs[-1][2] += p["words"]
                        else:
                            runs.append([p["pass"], p["first"], p["first"] + p["words"]])
                    texts.append("\n".join(text[spans[a][0] : spans[b - 1][1]] for _, a, b in runs))
                kept = piece.drop_columns(["_parts"])
                yield kept.set_column(names.index("text"), "text", pa.array(texts, pa.string()))

    return docs.join(parts, docs[row] == parts["_row"]).select(*names, "_parts").mapInArrow(cut, docs.schema)
