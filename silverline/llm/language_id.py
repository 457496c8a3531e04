"""Language of texts by word frequencies, with character sequences for words never seen.

A word scores each language by how frequent it is there. A word that no language knows is scored by
its longest character sequences that any language knows: five characters, then four, and so on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from silverline.llm.words import hash_words, mix, slices, split_words
from silverline.sources.tables import save

#: About how many documents of each language the model learns from, and of how many languages.
FIT_ROWS = 2_000
LANGUAGES = 100
#: Words, and sequences of each length, that the model keeps: the most frequent of each language.
KEPT = 200_000
LONGEST = 5
#: Cost, in powers of ten, of a word or sequence that a language lacks.
PENALTY = 7.0
UNKNOWN = "und"
_SPACE = 32


@dataclass(frozen=True)
class LanguageModel:
    """``costs[k]``: for the ascending ``keys[k]``, minus log10 of the frequency in each language.

    Level 0 holds words, level k sequences of k characters.
    """

    languages: list[str]
    keys: list[np.ndarray]
    costs: list[np.ndarray]


def letter_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Runs of letters in lower case, and their number per text."""
    return split_words(pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"\PL+", " "))


def sequences(words: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """(word, key) of every run of ``length`` characters; a word has a space at each end, which
    alone is no sequence."""
    codes = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = np.flatnonzero(codes == _SPACE)
    edge = int(length > 1)
    first, count = ends[:-1] + 1 - edge, np.maximum(np.diff(ends) - 1 + 2 * edge - length + 1, 0)
    word = np.repeat(np.arange(len(count)), count)
    at = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(len(word))
    keys = np.full(len(word), length, np.uint64)
    for k in range(length):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + codes[at + k])
    return word, keys


def _by_level(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word, key) on each level of the model."""
    yield np.arange(len(words)), hash_words(words)
    texts = words.to_pylist()
    for length in range(1, LONGEST + 1):
        yield sequences(texts, length)


def fit_languages(docs: DataFrame, rows: int = FIT_ROWS, languages: int = LANGUAGES, kept: int = KEPT) -> LanguageModel:
    """Learns from ``text`` and ``lang`` of ``docs``.

    About ``rows`` documents of each language are read, chosen by a hash of ``doc_id``, and at most
    ``kept`` words, and as many sequences of each length, stay in the model over all languages.
    With more ``languages`` than the limit the most frequent are learned. Rows with a NULL text
    or language do not count; without any the model knows no language.
    """
    given = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    sizes = given.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(languages).collect()
    names = sorted(r.lang for r in sizes)
    if not names:
        return LanguageModel([], [], [])
    number = F.create_map(*[F.lit(x) for i, name in enumerate(names) for x in (name, i)])
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r.lang, rows / r.n)])
    chosen = given.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, counts = letter_words(part.column("text"))
                language = np.repeat(part.column("language").to_numpy(), counts)
                for own in np.unique(language).tolist():
                    distinct, n = pc.value_counts(words.filter(pa.array(language == own))).flatten()
                    for level, (word, keys) in enumerate(_by_level(distinct)):
                        keys, which = np.unique(keys, return_inverse=True)
                        sums = np.bincount(which, n.to_numpy()[word], len(keys)).astype(np.int64)
                        fill = lambda v: pa.array(np.full(len(keys), v, np.int32))
                        yield pa.RecordBatch.from_arrays([fill(own), fill(level), pa.array(keys.view(np.int64)), pa.array(sums)], names=["language", "level", "key", "n"])

    counted = chosen.select("text", number[F.col("lang")].alias("language")).where("language IS NOT NULL").mapInArrow(count, "language int, level int, key long, n long")
    counted = save(counted.groupBy("language", "level", "key").agg(F.sum("n").alias("n")), "language_counts")
    totals = {(r.language, r.level): r.n for r in counted.groupBy("language", "level").agg(F.sum("n").alias("n")).collect()}
    place = F.row_number().over(Window.partitionBy("language", "level").orderBy(F.desc("n"), "key"))
    best = counted.withColumn("place", place).where(F.col("place") <= kept // len(names)).drop("place").toArrow()
    language, level, key, n = (best.column(c).to_numpy() for c in ("language", "level", "key", "n"))
    keys, costs = [], []
    for k in range(LONGEST + 1):
        own = level == k
        known, which = np.unique(key[own].view(np.uint64), return_inverse=True)
        cost = np.full((len(known), len(names)), PENALTY)
        of = np.array([totals.get((i, k), 1) for i in range(len(names))], float)
        cost[which, language[own]] = np.minimum(np.log10(of[language[own]] / n[own]), PENALTY)
        keys.append(known)
        costs.append(cost.astype(np.float32))
    return LanguageModel(names, keys, costs)


def _look_up(model: LanguageModel, level: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys the model knows, and their costs."""
    known = model.keys[level]
    if not len(known):
        return np.zeros(len(keys), bool), np.empty((0, len(model.languages)))
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    hit = known[at] == keys
    return hit, model.costs[level][at[hit]]


def word_costs(words: pa.Array, model: LanguageModel) -> np.ndarray:
    """What each word costs in each language; NaN if the model knows none of its characters."""
    costs = np.full((len(words), len(model.languages)), np.nan)
    hit, found = _look_up(model, 0, hash_words(words))
    costs[hit] = found
    left = np.flatnonzero(~hit)
    texts = words.take(pa.array(left)).to_pylist()
    for length in range(LONGEST, 0, -1):
        if not len(left):
            break
        word, keys = sequences(texts, length)
        hit, found = _look_up(model, length, keys)
        n = np.bincount(word[hit], minlength=len(left))
        seen = n > 0
        for k in range(len(model.languages)):
            costs[left[seen], k] = np.bincount(word[hit], found[:, k], len(left))[seen] / n[seen]
        left, texts = left[~seen], [t for t, s in zip(texts, seen) if not s]
    return costs


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``lang_pred``, the language in which the words of ``text`` cost least on average, and ``score``.

    ``score`` is that language's part of all languages' mean word likelihoods, from 0 to 1. Equal
    costs go to the first language by code points. A text that is NULL or has no letter is
    ``und`` with score 0, and so are all texts if the model knows no language. Columns of these
    names are replaced; all others stay.
    """
    rest = docs.drop("lang_pred", "score")
    kinds = StructType([*rest.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    names = pa.array([*model.languages, UNKNOWN], pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, counts = letter_words(part.column("text").cast(pa.string()))
                best, score = np.full(part.num_rows, len(model.languages)), np.zeros(part.num_rows)
                if model.languages and len(words):
                    coded = words.dictionary_encode()
                    costs = word_costs(coded.dictionary, model)
                    known = ~np.isnan(costs[:, 0])
                    which = coded.indices.to_numpy(zero_copy_only=False)
                    text = np.repeat(np.arange(part.num_rows), counts)
                    n = np.bincount(text, known[which], part.num_rows)
                    costs = np.nan_to_num(costs)
                    sums = np.column_stack([np.bincount(text, costs[which, k], part.num_rows) for k in range(costs.shape[1])])
                    shares = 10 ** -(sums / np.maximum(n, 1)[:, None])
                    has = counts > 0
                    best[has] = shares.argmax(axis=1)[has]
                    score[has] = (shares.max(axis=1) / shares.sum(axis=1))[has]
                yield part.append_column("lang_pred", names.take(pa.array(best))).append_column("score", pa.array(score))

    return rest.mapInArrow(run, kinds)
