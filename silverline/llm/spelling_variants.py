"""Groups spelling variants: words one edit apart, found with k-d trees over letter counts.

One inserted, deleted or replaced letter changes a word's letter counts by at most one up and one
down. So words are points in the space of letter counts, and all that lie one edit from a word lie
in a small box around it. A k-d tree per word length cuts the space into leaves; a word is sent to
the leaves that its box touches, and compared letter by letter with the words that live there.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.words import slices, words_of
from silverline.sources.tables import save

#: Letters share this many counts by their code point, which never moves two words further apart.
COUNTS = 64
#: Words that the shared trees are grown from, and words in one of their leaves.
TREE_WORDS = 200_000
LEAF_WORDS = 16_384
#: Words compared at once; a task cuts its leaf down to about this size.
TILE_WORDS = 512
#: What a word is to a leaf: it lives there, looks for words of its length, or for longer ones.
HOME, SAME, LONGER = 0, 1, 2


def _in_word(data: np.ndarray) -> np.ndarray:
    """ASCII letters and U+00C0 to U+00FF, whose UTF-8 form begins with the byte C3."""
    letter = data | 32
    wide = data == 0xC3
    wide[1:] |= wide[:-1].copy()
    return wide | ((letter >= 97) & (letter <= 122))


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in ``text``: ``word``, ``n``. Words are runs of Latin letters up to
    U+00FF, with A-Z in lower case."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, _ = words_of(part.column("text"), _in_word)
                counted = pc.value_counts(words)
                yield pa.RecordBatch.from_arrays(counted.flatten(), names=["word", "n"])

    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letters_of(words: list[str], length: int) -> np.ndarray:
    """The code points of words of one length, a row per word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, length)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    n = len(letters)
    cells = np.arange(n)[:, None] * COUNTS + letters % COUNTS
    return np.bincount(cells.ravel(), minlength=n * COUNTS).reshape(n, COUNTS).astype(np.int32)


class Tree(NamedTuple):
    """Nodes of a k-d tree: a point goes to ``low`` if its count ``axis`` is at most ``cut``, else to
    ``high``. Negative numbers are leaves, -1 being the first."""

    axis: list[int]
    cut: list[int]
    low: list[int]
    high: list[int]


def grow_tree(points: np.ndarray, leaf: float) -> Tree:
    """Splits ``points`` at the most even cut until about ``leaf`` of them, or only equal ones, are left."""
    tree, leaves = Tree([], [], [], []), 0

    def split(own: np.ndarray) -> int:
        nonlocal leaves
        if len(own) > leaf:
            options = []
            for cut in range(int(own.max())):
                below = (own <= cut).sum(axis=0)
                axis = int(np.abs(below - len(own) / 2).argmin())
                options.append((abs(below[axis] - len(own) / 2), axis, cut))
            off, axis, cut = min(options, default=(len(own), 0, 0))
            if off < len(own) / 2:
                node = len(tree.axis)
                for column, value in zip(tree, (axis, cut, 0, 0)):
                    column.append(value)
                below = own[:, axis] <= cut
                tree.low[node], tree.high[node] = split(own[below]), split(own[~below])
                return node
        leaves += 1
        return -leaves

    split(points)
    return tree


def touched(tree: Tree, points: np.ndarray, more: int, less: int) -> tuple[np.ndarray, np.ndarray]:
    """(point, leaf) for every leaf that a point reaches by raising counts by up to ``more`` in all and
    lowering others by up to ``less``."""
    found = []
    start = 0 if tree.axis else -1
    todo = [(start, np.arange(len(points)), points, np.full(len(points), more), np.full(len(points), less))]
    while todo:
        node, which, at, up, down = todo.pop()
        if not len(which):
            continue
        if node < 0:
            found.append((which, np.full(len(which), -node - 1)))
            continue
        axis, cut = tree.axis[node], tree.cut[node]
        value = at[:, axis]
        for child, over, left in ((tree.low[node], np.maximum(value - cut, 0), down), (tree.high[node], np.maximum(cut + 1 - value, 0), up)):
            go = over <= left
            moved = at[go]
            moved[over[go] > 0, axis] = cut + (left is up)
            spent = left[go] - over[go]
            todo.append((child, which[go], moved, spent if left is up else up[go], spent if left is down else down[go]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    which, leaf = (np.concatenate(c) for c in zip(*found))
    return which, leaf


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows of letters differ by one replaced letter or, if ``long`` is longer, one inserted letter."""
    if short.shape == long.shape:
        return (short != long).sum(axis=1) == 1
    head = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= short.shape[1]


def near_pairs(letters: np.ndarray, homes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row of ``letters``, row of ``homes``) of all words one edit apart.

    The trees go on within a leaf until few words are left. Of these, pairs whose letters differ in
    more than two parities are too far apart; the others are compared letter by letter.
    """
    less = 1 if letters.shape == homes.shape or letters.shape[1] == homes.shape[1] else 0
    points = letter_counts(homes)
    tree = grow_tree(points, TILE_WORDS)
    own, own_leaf = touched(tree, points, 0, 0)
    ask, ask_leaf = touched(tree, letter_counts(letters), 1, less)
    parity = lambda rows: np.bitwise_xor.reduce(np.uint64(1) << (rows % COUNTS).astype(np.uint64), axis=1)
    marks, home_marks = parity(letters), parity(homes)
    own, ask = own[np.argsort(own_leaf, kind="stable")], ask[np.argsort(ask_leaf, kind="stable")]
    leaves = np.arange(max(own_leaf.max(initial=-1), 0) + 2)
    own_at, ask_at = np.searchsorted(np.sort(own_leaf), leaves), np.searchsorted(np.sort(ask_leaf), leaves)
    found = []
    for leaf in leaves[:-1]:
        there, asking = own[own_at[leaf] : own_at[leaf + 1]], ask[ask_at[leaf] : ask_at[leaf + 1]]
        for i in range(0, len(asking), 2 * TILE_WORDS):
            for j in range(0, len(there), 2 * TILE_WORDS):
                some, others = asking[i : i + 2 * TILE_WORDS], there[j : j + 2 * TILE_WORDS]
                a, b = np.nonzero(np.bitwise_count(marks[some][:, None] ^ home_marks[others][None, :]) <= 2)
                a, b = some[a], others[b]
                near = one_edit(letters[a], homes[b])
                found.append((a[near], b[near]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    a, b = (np.concatenate(c) for c in zip(*found))
    return a, b


def _best_near(word: np.ndarray, near: np.ndarray, texts: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    """Per word, the number of its near words and the most frequent of them, by code points among equals."""
    rank = pc.rank(texts, tiebreaker="first").to_numpy()
    order = np.lexsort((rank[near], -counts[near], word))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.append(True, np.diff(word) != 0)[: len(word)])
    n_near = np.diff(np.append(first, len(word)))
    columns = [texts.take(pa.array(word[first])), pa.array(n_near), pa.array(-counts[near[first]]), texts.take(pa.array(near[first]))]
    return pa.RecordBatch.from_arrays(columns, names=["word", "n_near", "less", "near"])


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct ``words`` (``word``, ``n``) that has words one edit from it: their number
    ``n_near``, the most frequent of them, ``near``, and its ``near_n``."""
    lengths = {r.length: r.n for r in words.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("n")).collect()}
    every = max(1, -(-sum(lengths.values()) // TREE_WORDS))
    sample: dict[int, list[str]] = {}
    for r in words.where(F.pmod(F.xxhash64("word"), F.lit(every)) == 0).select("word").collect():
        sample.setdefault(len(r.word), []).append(r.word)
    trees = {size: grow_tree(letter_counts(letters_of(own, size)), LEAF_WORDS / every) for size, own in sample.items()}
    whole = Tree([], [], [], [])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.utf8_length(batch.column("word"))
            for size in pc.unique(sizes).to_pylist():
                own = batch.filter(pc.equal(sizes, size))
                points = letter_counts(letters_of(own.column("word").to_pylist(), size))
                for role, target, more, less in ((HOME, size, 0, 0), (SAME, size, 1, 1), (LONGER, size + 1, 1, 0)):
                    if target not in lengths:
                        continue
                    which, leaf = touched(trees.get(target, whole), points, more, less)
                    if role == HOME:
                        home = np.empty(len(points), np.int64)
                        home[which] = leaf
                    elif role == SAME:
                        away = leaf != home[which]
                        which, leaf = which[away], leaf[away]
                    there = own.take(pa.array(which))
                    fill = lambda v: pa.array(np.full(len(which), v, np.int32))
                    yield pa.RecordBatch.from_arrays([fill(target), pa.array(leaf.astype(np.int32)), fill(role), *there.columns], names=["length", "leaf", "role", "word", "n"])

    def meet(table: pa.Table) -> pa.Table:
        texts, counts = table.column("word").combine_chunks(), table.column("n").to_numpy()
        role, size = table.column("role").to_numpy(), table.column("length")[0].as_py()
        homes = np.flatnonzero(role == HOME)
        rows = lambda which, length: letters_of(texts.take(pa.array(which)).to_pylist(), length)
        there, parts = rows(homes, size), []
        for asking, length in ((np.flatnonzero(role != LONGER), size), (np.flatnonzero(role == LONGER), size - 1)):
            if len(asking) and len(homes):
                a, b = near_pairs(rows(asking, length), there)
                a, b = asking[a], homes[b]
                if length < size:
                    a, b = np.concatenate([a, b]), np.concatenate([b, a])
                parts.append(_best_near(a, b, texts, counts))
        return pa.Table.from_batches(parts, schema=pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("less", pa.int64()), ("near", pa.string())]))

    sent = words.select("word", "n").mapInArrow(send, "length int, leaf int, role int, word string, n long")
    # Comparing takes much longer than moving the words, so tasks go by leaves, not by bytes.
    sent = sent.repartition(sum(-(-n // LEAF_WORDS) for n in lengths.values()) or 1, "length", "leaf")
    met = sent.groupBy("length", "leaf").applyInArrow(meet, "word string, n_near long, less long, near string")
    best = F.min(F.struct("less", "near")).alias("best")
    return met.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))


def group_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """The words of ``text`` with at least ``min_letters`` letters and ``min_count`` occurrences, and what
    each is a variant of.

    A word's ``form`` is the most frequent word one edit from it, if that occurs at least ``times`` as
    often; among equals, the first by code points. ``root`` is the last word reached by following
    forms, the word itself if it has none. Returns ``word``, ``form``, ``root``, ``n``, ``n_near``
    (words one edit from it) and ``form_n``.

    A NULL or empty text has no words. Repeated rows count each. Other columns are ignored.
    ``times`` must exceed 1, so that forms never lead in a circle.
    """
    if times <= 1:
        raise ValueError("times must exceed 1")
    words = save(word_counts(docs).where((F.length("word") >= min_letters) & (F.col("n") >= min_count)), "variant_words")
    found = words.join(near_words(words), "word", "left")
    formed = F.col("near_n") >= times * F.col("n")
    found = save(
        found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(formed, F.col("near")).alias("form"), F.when(formed, F.col("near_n")).alias("form_n")),
        "variant_forms",
    )
    # Each round doubles how far a word looks along its chain of ever more frequent forms.
    paths = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        paths = save(paths.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "variant_roots")
        if paths.where("moved").isEmpty():
            break
        paths = paths.drop("moved")
    return found.join(paths.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
