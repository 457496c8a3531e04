"""Severity of toxic language by cumulative-link ordinal regression on word features."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from silverline.llm.words import hash_words, slices, split_words

#: Labelled documents that the model is fitted on at most.
FIT_ROWS = 8_000
#: Words are features by a hash of this many bits.
FEATURE_BITS = 20
#: A document is rejected from this expected severity on.
REJECT_FROM = 0.5
_EDGES = ".,;:!?\"'()[]*|#%&$-"


@dataclass(frozen=True)
class OrdinalModel:
    """Weights shared by all grades, and the ascending thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, totals: np.ndarray) -> np.ndarray:
        """Expected grade for given sums of weights: the chances of exceeding each threshold, added up."""
        return (1 / (1 + np.exp(np.clip(self.thresholds[None, :] - totals[:, None], -60, 60)))).sum(axis=1)


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of each distinct word of each text, lower-case and without outer punctuation."""
    words, counts = split_words(texts)
    words = pc.ascii_trim(pc.utf8_lower(words), _EDGES)
    marks = (hash_words(words) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    pairs = np.unique((np.repeat(np.arange(len(counts)), counts) << FEATURE_BITS) | marks)
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


def fit_ordinal(rows: np.ndarray, features: np.ndarray, grades: np.ndarray, penalty: float = 2.0, rounds: int = 150) -> OrdinalModel:
    """Fits P(grade > k) = sigmoid(x·w - threshold k) to present features by accelerated proximal descent.

    An L1 ``penalty`` (in documents) keeps the weights of chance words at zero. Features in
    fewer than three documents are left out. ``grades`` count from 0.
    """
    n, top = len(grades), int(grades.max(initial=0))
    kinds, place, seen = np.unique(features, return_inverse=True, return_counts=True)
    often = seen >= 3
    rows, place = rows[often[place]], (np.cumsum(often) - 1)[place[often[place]]]
    kinds = kinds[often]
    above = np.array([(grades > k).mean() if n else 0 for k in range(top)])
    cuts = np.log((1 - above) / np.maximum(above, 1e-9)) if top else np.array([50.0])
    w = np.zeros(len(kinds))
    if not top or not len(kinds):
        return OrdinalModel(kinds, w, cuts)
    scale = 1 / np.sqrt(np.maximum(np.bincount(place, minlength=len(kinds)), 1))
    value = scale[place]
    v = np.random.default_rng(0).standard_normal(len(kinds))
    for _ in range(20):
        v = np.bincount(place, (np.bincount(rows, value * v[place], n))[rows] * value, len(kinds))
        norm = np.linalg.norm(v)
        v /= norm
    step = 1 / (0.25 * norm * 1.1 + 1e-9)
    ahead, speed = w, 1.0
    for _ in range(rounds):
        totals = np.bincount(rows, value * ahead[place], n)
        below = np.column_stack([np.zeros(n), 1 / (1 + np.exp(np.clip(totals[:, None] - cuts[None, :], -60, 60))), np.ones(n)])
        high, low = below[np.arange(n), grades + 1], below[np.arange(n), grades]
        slope = 1 - high - low
        new = ahead - step * np.bincount(place, slope[rows] * value, len(kinds))
        new = np.sign(new) * np.maximum(np.abs(new) - step * penalty * scale, 0)
        after = (1 + np.sqrt(1 + 4 * speed**2)) / 2
        ahead, w, speed = new + (speed - 1) / after * (new - w), new, after
        chance = np.maximum(high - low, 1e-12)
        for k in range(top):
            f = below[:, k + 1]
            pull = np.where(grades == k, -f * (1 - f) / chance, 0) + np.where(grades == k + 1, f * (1 - f) / chance, 0)
            cuts[k] -= pull.sum() / max((f * (1 - f)).sum(), 1.0) * 0.5
        cuts = np.sort(cuts)
    kept = w != 0
    return OrdinalModel(kinds[kept], (w * scale)[kept], cuts)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> OrdinalModel:
    """Fits severity grades on at most ``rows`` labelled documents, chosen by a hash of their id.

    ``labels`` (``doc_id``, ``toxic``) only say whether a text is toxic. A first fit tells the
    toxic ones apart by degree: those above their median total are grade 2, the others grade 1,
    clean documents grade 0. The second fit orders all three. Labels that are NULL or belong
    to no document do not count; without any label nothing is toxic.
    """
    chosen = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", (F.col("toxic") > 0).alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "toxic").limit(rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", 2 << 20):
                row, marks = text_features(piece.column("text"))
                ends = np.searchsorted(row, np.arange(piece.num_rows + 1))
                packed = [marks[a:b].astype(np.int32).tobytes() for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([piece.column("toxic"), pa.array(packed, pa.binary())], names=["toxic", "marks"])

    labelled = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    given = labelled.select("text", "toxic").mapInArrow(features, "toxic boolean, marks binary").collect()
    marks = [np.frombuffer(r.marks, np.int32) for r in given]
    row = np.repeat(np.arange(len(marks)), [len(m) for m in marks])
    marks = np.concatenate(marks).astype(np.int64) if marks else np.empty(0, np.int64)
    grades = np.array([int(r.toxic) for r in given], np.int64)
    first = fit_ordinal(row, marks, grades)
    if not grades.any():
        return first
    totals = _totals(first, row, marks, len(grades))
    grades[(grades > 0) & (totals > np.median(totals[grades > 0]))] = 2
    return fit_ordinal(row, marks, grades)


def _totals(model: OrdinalModel, rows: np.ndarray, features: np.ndarray, n: int) -> np.ndarray:
    if not len(model.features):
        return np.zeros(n)
    at = np.minimum(np.searchsorted(model.features, features), len(model.features) - 1)
    hit = model.features[at] == features
    return np.bincount(rows[hit], model.weights[at[hit]], n)


def score_toxicity(docs: DataFrame, model: OrdinalModel, reject_from: float = REJECT_FROM) -> DataFrame:
    """Adds ``severity`` (expected grade) and ``rejected`` to every row of ``docs``, read in full.

    A NULL or empty text has no features and is as severe as the grades' shares make it.
    Columns of the same names are replaced; all others stay.
    """
    rest = docs.drop("severity", "rejected")
    kinds = StructType([*rest.schema, StructField("severity", DoubleType()), StructField("rejected", BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", 2 << 20):
                row, marks = text_features(piece.column("text"))
                severity = model.severity(_totals(model, row, marks, piece.num_rows))
                yield piece.append_column("severity", pa.array(severity)).append_column("rejected", pa.array(severity >= reject_from))

    return rest.mapInArrow(run, kinds)
