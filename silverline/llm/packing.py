"""Packing of tokenised documents into sequences of a fixed length with little padding."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverline.llm.running import running_total
from silverline.llm.words import slices, split_words
from silverline.sources.tables import save

SEQUENCE_TOKENS = 4096
END_ID = 2
#: Lengths are planned in steps of this many tokens; real pieces lie in the sequence without gaps.
STEP = 8
#: Tokenised words that a worker keeps between slices of text.
KEPT_WORDS = 600_000
#: Lower-case letters in their composed form, then marks: what most words are made of.
_SIMPLE = re.compile("([a-z\u00df-\u00f6\u00f8-\u00ff]+)([.,;:!?]*)")
_vocabularies: dict[str, _Vocabulary] = {}


def _runs(flat: np.ndarray, ends: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``which`` of ``flat`` one after another, and their sizes; run k lies between ``ends[k]`` and ``ends[k + 1]``."""
    sizes = np.diff(ends)[which]
    stops = np.cumsum(sizes)
    at = np.repeat(ends[which] - (stops - sizes), sizes) + np.arange(stops[-1] if len(stops) else 0)
    return flat[at], sizes


class _Vocabulary:
    """A tokenizer and the ids of words that it has met, held in flat arrays."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words, self.ids, self.ends = pa.array([], pa.string()), np.empty(0, np.uint32), np.zeros(1, np.int64)
        self.letters = self._letters()

    def _letters(self) -> dict[int, str] | None:
        """How the model spells each letter, if the tokenizer keeps runs of letters and of marks whole."""
        if self.tokenizer.pre_tokenizer is None:
            return None
        split = lambda text: [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        letters = {c: "".join(split(chr(c))) for c in [*range(0x61, 0x7B), *range(0xDF, 0x100)] if _SIMPLE.fullmatch(chr(c))}
        return letters if split("a\u00e9z.,;:!?") == ["a\u00e9z".translate(letters), ".,;:!?"] else None

    def _encode(self, words: list[str]) -> list[list[int]]:
        """The ids of each word. Simple words go straight to the model, which takes a quarter of the time."""
        found: list[list[int]] = [[]] * len(words)
        others, tokenize = [], self.tokenizer.model.tokenize
        for k, word in enumerate(words):
            simple = _SIMPLE.fullmatch(word) if self.letters else None
            if simple:
                found[k] = [t.id for part in (simple[1].translate(self.letters), simple[2]) if part for t in tokenize(part)]
            else:
                others.append(k)
        for at in range(0, len(others), 10_000):
            part = others[at : at + 10_000]
            for k, code in zip(part, self.tokenizer.encode_batch_fast([words[k] for k in part], add_special_tokens=False)):
                found[k] = code.ids
        return found

    def places(self, words: pa.Array) -> np.ndarray:
        """Where the runs of distinct ``words`` lie in ``ids``. When too many are kept, those that
        occur in this slice of text as well stay: frequent words are in every slice."""
        known = pc.index_in(words, self.words)
        new = words.filter(pc.is_null(known))
        if not len(new):
            return known.to_numpy()
        if len(self.words) + len(new) > KEPT_WORDS:
            kept = known.drop_null()
            self.words = self.words.take(kept)
            self.ids, sizes = _runs(self.ids, self.ends, kept.to_numpy())
            self.ends = np.concatenate([[0], np.cumsum(sizes)])
        codes = self._encode(new.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, codes), np.int64, len(codes))
        self.words = pa.concat_arrays([self.words, new])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(codes), np.uint32, int(sizes.sum()))])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        return pc.index_in(words, self.words).to_numpy()


def word_ids(path: str, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of every word one after another, and their number per word.

    Each distinct word is tokenised once, A-Z in lower case unless the word may hold a special
    token, which is matched as written. This gives the ids of the whole text for tokenizers
    that ignore case, drop white space and never join tokens across it.
    """
    if path not in _vocabularies:
        _vocabularies[path] = _Vocabulary(path)
    known = _vocabularies[path]
    coded = words.dictionary_encode()
    written = coded.dictionary
    plain = pc.if_else(pc.match_substring(written, "<|"), written, pc.ascii_lower(written)).dictionary_encode()
    places = known.places(plain.dictionary)[plain.indices.to_numpy(zero_copy_only=False)]
    return _runs(known.ids, known.ends, places[coded.indices.to_numpy(zero_copy_only=False)])


def token_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID, with_ids: bool = True) -> DataFrame:
    """Each document's token ids and a closing ``end_id``, cut into pieces of at most ``length``.

    Returns ``doc_id``, ``piece`` (its number in the document), ``start``, ``length``,
    ``doc_tokens``, ``ids_crc32`` of the little-endian ids and, unless left out, the ``ids``.
    All pieces but a document's last are full. A NULL text is empty: just the closing id.
    ``tokenizer`` is the path of a word-based tokenizer file that every worker can read.
    """
    columns = "doc_id long, start long, length long, doc_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                words, n_words = split_words(part.column("text"))
                ids, counts = word_ids(tokenizer, words)
                sums = np.concatenate([[0], np.cumsum(counts)])
                ends = sums[np.cumsum(n_words)]
                begin, rows, bodies = 0, [], []
                for doc, end in zip(part.column("doc_id").to_pylist(), ends.tolist()):
                    own = np.append(ids[begin:end], np.uint32(end_id)).astype("<u4")
                    begin = end
                    for at in range(0, len(own), length):
                        body = own[at : at + length]
                        rows.append((doc, at, len(body), len(own), zlib.crc32(body)))
                        if with_ids:
                            bodies.append(body.astype(np.int32))
                data = [pa.array(c, pa.int64()) for c in zip(*rows)]
                if with_ids:
                    data.append(pa.array(bodies, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(data, names=[c.split()[0] for c in columns.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, columns)


def _best_pattern(prices: np.ndarray, room: int) -> np.ndarray:
    """The most valuable set of lengths that fits ``room``, as counts, by dynamic programming.

    ``prices[i]`` is the price of length ``i + 1``.
    """
    worth, last = np.zeros(room + 1), np.zeros(room + 1, int)
    for space in range(1, room + 1):
        options = prices[:space] + worth[space - 1 :: -1][:space]
        pick = int(options.argmax())
        worth[space], last[space] = (options[pick], pick + 1) if options[pick] > worth[space - 1] + 1e-12 else (worth[space - 1], 0)
    pattern, space = np.zeros(room, int), room
    while space:
        if last[space]:
            pattern[last[space] - 1] += 1
            space -= last[space]
        else:
            space -= 1
    return pattern


def cutting_patterns(demand: np.ndarray, rounds: int = 2000) -> list[tuple[np.ndarray, int]]:
    """Patterns of lengths and how often to use each, so that all of ``demand`` is packed.

    ``demand[i]`` is the number of pieces of length ``i + 1``; a sequence has room for
    ``len(demand)``. Column generation solves the linear program of using the fewest
    sequences: its prices make a knapsack problem, whose solution is the next useful pattern.
    The solution is rounded down, and the few pieces left are packed first-fit, longest first.
    """
    room = len(demand)
    kinds = np.flatnonzero(demand)
    if not len(kinds):
        return []
    need = demand[kinds].astype(float)
    fits = room // (kinds + 1)
    inverse, basis = np.diag(1.0 / fits), np.diag(fits).astype(float)
    uses = inverse @ need
    for _ in range(rounds):
        prices = np.full(room, -1.0)
        prices[kinds] = inverse.sum(axis=0)
        pattern = _best_pattern(prices, room)[kinds].astype(float)
        if pattern @ prices[kinds] <= 1 + 1e-6:
            break
        enters = inverse @ pattern
        up = enters > 1e-9
        ratios = np.full(len(kinds), np.inf)
        ratios[up] = uses[up] / enters[up]
        out = int(ratios.argmin())
        uses = uses - ratios[out] * enters
        uses[out] = ratios[out]
        inverse[out] /= enters[out]
        others = np.arange(len(kinds)) != out
        inverse[others] -= np.outer(enters[others], inverse[out])
        basis[:, out] = pattern
    whole = np.floor(np.maximum(uses, 0) + 1e-6).astype(int)
    left = demand[kinds].copy()
    plan = []
    for k in np.flatnonzero(whole):
        pattern, times = basis[:, k].astype(int), int(whole[k])
        held = pattern > 0
        times = min(times, int((left[held] // pattern[held]).min()))
        if times:
            left -= pattern * times
            plan.append((pattern, times))
    while left.any():
        pattern, space = np.zeros(len(kinds), int), room
        for i in range(len(kinds) - 1, -1, -1):
            pattern[i] = min(left[i], space // (kinds[i] + 1))
            space -= pattern[i] * (kinds[i] + 1)
        held = pattern > 0
        times = int((left[held] // pattern[held]).min())
        left -= pattern * times
        plan.append((pattern, times))
    full = []
    for pattern, times in plan:
        wide = np.zeros(room, int)
        wide[kinds] = pattern
        full.append((wide, times))
    return full


def pack(pieces: DataFrame, length: int = SEQUENCE_TOKENS, step: int = STEP) -> DataFrame:
    """Assigns ``pieces`` to sequences of at most ``length`` tokens: adds ``sequence_id``, ``offset``.

    ``pieces`` has ``doc_id``, ``start`` and ``length`` (1 to ``length``), and keeps its other
    columns. The pieces' lengths are counted in steps of ``step`` tokens; cutting-stock column
    generation finds patterns that fill sequences with these counts. Pieces of equal length
    are ranked, and the patterns' places are given out by rank. In a sequence pieces follow
    each other without gaps. Only the histogram and the patterns, both bounded by the number
    of steps, pass through the driver. An empty table gives an empty one.
    """
    room = length // step
    sized = pieces.withColumn("_kind", F.ceil(F.col("length") / step).cast("int"))
    counted = {r["_kind"]: r["count"] for r in sized.groupBy("_kind").count().collect()}
    demand = np.array([counted.get(i + 1, 0) for i in range(room)], np.int64)
    plan = cutting_patterns(demand)
    firsts = np.cumsum([0, *(times for _, times in plan)])
    places: dict[int, tuple] = {}
    for kind in counted:
        use = [(k, p[kind - 1], times) for k, (p, times) in enumerate(plan) if p[kind - 1]]
        each = np.array([n for _, n, _ in use])
        ends = np.cumsum([n * times for _, n, times in use])
        places[kind] = (ends, each, firsts[[k for k, _, _ in use]])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, ranks = batch.column("_kind").to_numpy(), batch.column("_rank").to_numpy()
            to = np.zeros(len(kinds), np.int64)
            for kind in np.unique(kinds).tolist():
                ends, each, first = places[kind]
                own = kinds == kind
                k = np.searchsorted(ends, ranks[own], side="right")
                to[own] = first[k] + (ranks[own] - np.concatenate([[0], ends[:-1]])[k]) // each[k]
            yield batch.drop_columns(["_kind", "_rank"]).append_column("sequence_id", pa.array(to))

    ranked = running_total(sized, ["_kind"], F.lit(1).cast("long"), "_rank", int(demand.sum()), ["doc_id", "start"])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long"
    placed = ranked.mapInArrow(assign, schema)
    before = Window.partitionBy("sequence_id").orderBy("doc_id", "start").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def pack_documents(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """Tokenises ``doc_id`` and ``text`` of ``docs`` and packs the pieces: :func:`token_pieces`, :func:`pack`.

    Repeated rows are packed each; a NULL ``doc_id`` is kept. Other columns are ignored.
    """
    return pack(save(token_pieces(docs, tokenizer, length, with_ids=with_ids), "token_pieces"), length)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and its token ``ids`` in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
