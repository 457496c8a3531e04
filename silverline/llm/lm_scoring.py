"""Scoring of texts with an interpolated n-gram language model trained on the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm import blocks as B
from silverline.llm.words import hash_words, mix, split_words
from silverline.sources.tables import save

TRAINING, TUNING, UNSEEN = 0, 1, 2
#: Widths of the bins, in powers of e, that held-out events are counted in.
BIN = 0.05
#: Not a word: words hold no white space.
_END = np.uint64(xxhash.xxh64_intdigest("\n"))
_PAIR = np.uint64(0x9E3779B97F4A7C15)
_EVENTS = "bucket int, pair_bin int, word_bin int, n long, pair_lift double, word_lift double"
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


class _Block:
    """Tokens of a block: each document's words and then one end; the first word follows an end."""

    def __init__(self, payload: bytes):
        self.rows = B.unpack(payload)
        words, counts = split_words(pc.ascii_lower(self.rows.column("text").combine_chunks()))
        self.counts = counts + 1
        ends = np.cumsum(self.counts) - 1
        self.tokens = np.full(int(self.counts.sum()), _END, np.uint64)
        inner = np.ones(len(self.tokens), bool)
        inner[ends] = False
        self.tokens[inner] = hash_words(words)
        before = np.concatenate([[_END], self.tokens[:-1]]).astype(np.uint64)
        self.pairs = mix(before * _PAIR + self.tokens)
        self.before = np.concatenate([[0], np.arange(len(self.tokens) - 1)]) if len(self.tokens) else np.empty(0, int)
        self.firsts = ends + 1 - self.counts
        self.ends = ends

    def counts_of(self, replies: list[dict], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Training and tuning counts of every token's key."""
        _, which = np.unique(keys, return_inverse=True)
        parts = [B.grow(r, np.int64).reshape(2, -1) for r in B.in_order(replies)]
        total, tuning = np.concatenate(parts, axis=1)
        return total[which].astype(np.float64), tuning[which].astype(np.float64)

    def context(self, counts: np.ndarray) -> np.ndarray:
        """The count of the token before each token, given every token's own."""
        held = counts[self.before]
        held[self.firsts] = counts[self.ends]
        return held


def _question(keys_of):
    def question(row: dict) -> tuple[np.ndarray, np.ndarray]:
        keys, times = np.unique(keys_of(_Block(row["payload"])), return_counts=True)
        return keys, np.stack([times * (row["role"] != UNSEEN), times * (row["role"] == TUNING)], axis=1).astype(np.uint32)

    return question


def _count(keys: list[np.ndarray], facts: list[bytes]) -> list[bytes]:
    """Each key's training and tuning counts over all blocks; last, the range's totals."""
    every, which = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.zeros((2, len(every)), np.int64)
    given = np.concatenate([B.grow(f, np.uint32).reshape(-1, 2) for f in facts])
    for k in range(2):
        sums[k] = np.bincount(which, weights=given[:, k], minlength=len(every))
    ends = np.cumsum([len(k) for k in keys])[:-1]
    kept = sums[0] - sums[1]
    totals = np.array([sums[0].sum(), (sums[0] > 0).sum(), kept.sum(), (kept > 0).sum()], np.int64)
    return [B.shrink(sums[:, w]) for w in np.split(which, ends)] + [totals.tobytes()]


def _bucket(context: np.ndarray) -> np.ndarray:
    """Contexts seen about equally often share mixture weights: one bucket per power of two."""
    return np.where(context > 0, np.floor(np.log2(np.maximum(context, 1))) + 1, 0).astype(np.int32)


def _share(count: np.ndarray, of: np.ndarray | float) -> np.ndarray:
    return np.divide(count, of, out=np.zeros_like(count), where=np.asarray(of) > 0)


def fit_weights(events: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Mixture weights (pair, word, uniform) per context bucket by expectation-maximisation.

    ``events`` has the columns bucket, number of held-out events, and by how much the pair and
    the word estimate exceed the uniform one. A bucket without events gets the weights of all.
    """
    top = 65
    weights = np.tile([0.0, 0.5, 0.5], (top, 1))
    if not len(events):
        return weights
    bucket, n = events[:, 0].astype(int), events[:, 1]
    lifts = np.column_stack([events[:, 2], events[:, 3], np.ones(len(events))])

    def climb(index: np.ndarray, size: int) -> np.ndarray:
        w = np.full((size, 3), 1 / 3)
        for _ in range(rounds):
            parts = w[index] * lifts
            parts *= (n / parts.sum(axis=1))[:, None]
            sums = np.column_stack([np.bincount(index, parts[:, k], size) for k in range(3)])
            w = (sums + 1e-3) / (sums + 1e-3).sum(axis=1, keepdims=True)
        return w

    weights[:] = climb(np.zeros(len(events), int), 1)
    seen = np.unique(bucket)
    weights[seen] = climb(bucket, top)[seen]
    weights[0, 0], weights[0] = 0, [0, *(weights[0, 1:] / weights[0, 1:].sum())]
    return weights


def score_texts(docs: DataFrame, held_out: str, tuning: str) -> DataFrame:
    """Scores each text by a word-pair model whose estimates are mixed by deleted interpolation.

    ``held_out`` and ``tuning`` are SQL conditions on the rows: held-out documents are scored
    but never counted; all others train the model, and the tuning ones among them also set
    the mixture weights. For those weights, the tuning documents' own counts are deleted, and
    expectation-maximisation finds, per bucket of equally frequent contexts, how much to trust
    the pair estimate, the word estimate and the uniform one on text that was not counted. The
    scores then use the counts of all training documents.

    Tokens are the words of the text, A-Z in lower case, and one end. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by add-one word frequencies) and ``score`` (log10
    probability by the model, over the known words and one slot for any other).

    A NULL or empty text is a single end. Repeated rows count each time. Without training
    documents every token has the uniform probability. Other columns are ignored.
    """
    role = f"CASE WHEN {held_out} THEN {UNSEEN} WHEN {tuning} THEN {TUNING} ELSE {TRAINING} END"
    blocks = B.to_blocks(docs, "lm_scoring", role)
    ranges = B.ranges_for(blocks)
    words = save(B.ask(blocks, _question(lambda b: b.tokens), _count, ranges), "lm_scoring")
    pairs = save(B.ask(blocks, _question(lambda b: b.pairs), _count, ranges), "lm_scoring")
    totals = sum((np.frombuffer(r.reply, np.int64) for r in words.where("block IS NULL").select("reply").collect()), np.zeros(4, np.int64))
    n_all, v_all, n_kept, v_kept = map(float, totals)
    known = B.with_replies(B.with_replies(blocks, words, "words"), pairs, "pairs")

    def events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in B.rows_of(batch):
                block = _Block(row["payload"])
                word, own = block.counts_of(row["words"], block.tokens)
                pair, pair_own = block.counts_of(row["pairs"], block.pairs)
                word, pair = word - own, pair - pair_own
                context = block.context(word)
                lifts = np.column_stack([_share(pair, context), _share(word, n_kept)]) * (v_kept + 1)
                bins = np.where(lifts > 0, np.floor(np.log(np.maximum(lifts, 1e-300)) / BIN), np.iinfo(np.int16).min).astype(np.int32)
                cells, which, n = np.unique(np.column_stack([_bucket(context), bins]), axis=0, return_inverse=True, return_counts=True)
                sums = [np.bincount(which.ravel(), lifts[:, k], len(n)) for k in range(2)]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(cells[:, k], pa.int32()) for k in range(3)), pa.array(n, pa.int64()), *map(pa.array, sums)],
                    names=["bucket", "pair_bin", "word_bin", "n", "pair_lift", "word_lift"],
                )

    binned = known.where(F.col("role") == TUNING).mapInArrow(events, _EVENTS).groupBy("bucket", "pair_bin", "word_bin")
    cells = binned.agg(F.sum("n").alias("n"), (F.sum("pair_lift") / F.sum("n")).alias("p"), (F.sum("word_lift") / F.sum("n")).alias("w"))
    weights = fit_weights(np.array([[r.bucket, r.n, r.p, r.w] for r in cells.collect()]).reshape(-1, 4))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in B.rows_of(batch):
                block = _Block(row["payload"])
                word, _ = block.counts_of(row["words"], block.tokens)
                pair, _ = block.counts_of(row["pairs"], block.pairs)
                context = block.context(word)
                w = weights[_bucket(context)]
                chance = w[:, 0] * _share(pair, context) + w[:, 1] * _share(word, n_all) + w[:, 2] / (v_all + 1)
                if not n_all:
                    chance = np.ones_like(word)
                add = lambda x: np.add.reduceat(x, block.firsts) if len(block.firsts) else x
                yield pa.RecordBatch.from_arrays(
                    [
                        block.rows.column("doc_id").combine_chunks(),
                        pa.array(np.full(len(block.counts), row["role"] == UNSEEN)),
                        pa.array(block.counts, pa.int64()),
                        pa.array(add((word > 0).astype(np.int64)), pa.int64()),
                        pa.array(np.full(len(block.counts), int(n_all)), pa.int64()),
                        pa.array(add(np.log10((word + 1) / (n_all + v_all + 1)))),
                        pa.array(add(np.log10(chance))),
                    ],
                    names=[c.split()[0] for c in _SCORES.split(", ")],
                )

    return known.mapInArrow(scores, _SCORES)
