"""Ranked search: the documents that best match the words of each query text.

Documents are indexed in shards, and each shard's postings are divided among a few term owners.
A bundle of queries passes through the owners one after another. It carries the scores that a
shard's documents have so far; each owner adds what its own terms contribute. After the last
owner the best documents are chosen, first within each shard, then over all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverline.llm.blocks import LAST_ID, grow, rows_of, shrink
from silverline.llm.topk_search import best_of_tile
from silverline.llm.words import hash_words, slices, words_of
from silverline.sources.tables import save

OWNERS = 4
#: Bounds of one shard's text and of one bundle, and so of the scores that a bundle carries.
SHARD_BYTES = 12 << 20
BUNDLE_QUERIES = 256
GROUPS_PER_TASK = 4
MOST_TASKS = 20_000
#: Size of the table that tells which terms any query may ask for.
FILTER_BITS = 20
_POSTINGS = "shard long, owner int, documents long, words long, ids binary, sizes binary, terms binary, rows binary, times binary"
_STATE = "shard long, bundle long, queries binary, places binary, scores binary"


def _in_term(data: np.ndarray) -> np.ndarray:
    """ASCII letters and digits, and every character beyond ASCII."""
    letter = data | 32
    return (data >= 128) | ((data >= 48) & (data <= 57)) | ((letter >= 97) & (letter <= 122))


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, counts = words_of(texts, _in_term)
    return hash_words(words), counts


def _query_terms(queries: DataFrame) -> DataFrame:
    """One row per query and distinct term: ``bundle``, ``place``, ``item_id``, ``term``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, BUNDLE_QUERIES):
                part = batch.slice(at, BUNDLE_QUERIES)
                terms, counts = _terms(part.column("text"))
                place = np.repeat(np.arange(part.num_rows), counts)
                order = np.lexsort((terms, place))
                place, terms = place[order], terms[order]
                new = np.append(True, (np.diff(place) != 0) | (terms[1:] != terms[:-1]))[: len(terms)]
                place, terms = place[new], terms[new]
                columns = [pa.array(np.full(len(terms), bundle)), pa.array(place), part.column("item_id").take(pa.array(place)), pa.array(terms.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["bundle", "place", "item_id", "term"])
                bundle += 1

    return queries.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "bundle long, place long, item_id long, term long")


def _index(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Postings of the ``wanted`` terms, one row per shard and term owner."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", SHARD_BYTES):
                terms, sizes = _terms(part.column("text"))
                rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
                asked = wanted[(terms >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
                terms, rows = terms[asked], rows[asked]
                order = np.argsort(terms, kind="stable")
                terms, rows = terms[order], rows[order]
                new = np.append(True, (terms[1:] != terms[:-1]) | (np.diff(rows) != 0))[: len(terms)]
                first = np.flatnonzero(new)
                times = np.diff(np.append(first, len(terms))).astype(np.int32)
                terms, rows = terms[first], rows[first]
                ids = part.column("doc_id").fill_null(LAST_ID).to_numpy(zero_copy_only=False)
                for owner in range(OWNERS):
                    own = terms % np.uint64(OWNERS) == owner
                    counted = (int((sizes > 0).sum()), int(sizes.sum())) if owner == 0 else (0, 0)
                    packed = map(shrink, (ids, sizes, terms[own], rows[own], times[own]))
                    yield pa.RecordBatch.from_pylist([dict(zip(_names(_POSTINGS), (shard, owner, *counted, *packed)))], schema=_schema(_POSTINGS))
                shard += 1

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, _POSTINGS)


def _names(columns: str) -> list[str]:
    return [c.split()[0] for c in columns.split(", ")]


def _schema(columns: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, columns.split(", "))])


def _document_counts(postings: DataFrame) -> DataFrame:
    """In how many documents each indexed term occurs: ``term``, ``df``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column("terms").to_pylist():
                terms, counts = np.unique(grow(packed, np.uint64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts)], names=["term", "df"])

    return postings.select("terms").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))


def _bundles(terms: DataFrame) -> DataFrame:
    """Weighted query terms packed by bundle: ``bundle`` and ``queries``, its rows place, id, term, weight."""

    def pack(table: pa.Table) -> pa.Table:
        columns = [table.column(c).combine_chunks().fill_null(LAST_ID).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("place", "item_id", "term", "weight")]
        return pa.table({"bundle": table.column("bundle").slice(0, 1), "queries": pa.array([shrink(np.stack(columns))], pa.binary())})

    return terms.groupBy("bundle").applyInArrow(pack, "bundle long, queries binary")


def _scores_so_far(row: dict, shape: tuple[int, int]) -> np.ndarray:
    scores = np.zeros(shape[0] * shape[1], np.int64)
    if row["places"]:
        scores[np.cumsum(grow(row["places"], np.uint32), dtype=np.int64)] = grow(row["scores"], np.int64)
    return scores.reshape(shape)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Each query's ``k`` best documents by weighted term frequencies, in integer arithmetic.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``. Terms are runs
    of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case. Rare terms weigh
    more; repeats within a document count ever less, and less in long documents. Returns
    ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, ties to the smaller ``doc_id``.

    Documents that share no weighted term with a query are not returned, so a NULL or empty
    text matches nothing. Repeated rows are documents, or queries, of their own; a NULL
    ``doc_id`` ranks last among equals. Terms are compared by 64-bit hashes. Other columns are ignored.
    """
    asked = save(_query_terms(queries), "search_terms")
    slots = asked.select(F.shiftrightunsigned("term", 64 - FILTER_BITS).alias("slot")).distinct().collect()
    wanted = np.zeros(1 << FILTER_BITS, bool)
    wanted[[r.slot for r in slots]] = True
    postings = save(_index(docs, wanted), "search_index")
    facts = postings.agg(F.sum("documents").alias("n"), F.sum("words").alias("words"), F.count_if(F.expr("owner = 0")).alias("shards")).first()
    n, words = facts.n or 0, max(facts.words or 0, 1)

    weight = F.floor(1000 * F.log((2 * F.lit(float(n)) + 2) / (2 * F.col("df") + 1))).cast("long")
    weighted = asked.join(_document_counts(postings), "term").withColumn("weight", weight).where("weight > 0")
    bundles = save(_bundles(weighted), "search_bundles")
    tasks = min(max(1, math.ceil(facts.shards * bundles.count() / GROUPS_PER_TASK)), MOST_TASKS)

    def add(state: pa.Table, found: pa.Table) -> pa.Table:
        (row,), (index,) = state.to_pylist(), found.to_pylist()
        place, _, wanted_terms, weights = grow(row["queries"], np.int64).reshape(4, -1)
        sizes = grow(index["sizes"], np.int64)
        scores = _scores_so_far(row, (int(place.max()) + 1, len(sizes)))
        terms, rows, times = (grow(index[c], kind) for c, kind in (("terms", np.uint64), ("rows", np.int32), ("times", np.int32)))
        length = 10 + 90 * sizes * n // words
        times = times.astype(np.int64)
        share = 1_000_000_000 * times // (1000 * times + 8 * length[rows])
        wanted_terms = wanted_terms.view(np.uint64)
        begin, end = np.searchsorted(terms, wanted_terms), np.searchsorted(terms, wanted_terms, side="right")
        for at in np.flatnonzero(end > begin):
            own = slice(begin[at], end[at])
            scores[place[at], rows[own]] += weights[at] * share[own]
        flat = np.flatnonzero(scores)
        packed = {"places": shrink(np.diff(flat, prepend=0).astype(np.uint32)), "scores": shrink(scores.ravel()[flat])}
        return pa.Table.from_pylist([row | packed], schema=_schema(_STATE))

    keys = ["shard", "bundle"]
    shards = postings.where("owner = 0").select("shard")
    state = shards.crossJoin(bundles).select("shard", "bundle", "queries", F.lit(None).cast("binary").alias("places"), F.lit(None).cast("binary").alias("scores"))
    for owner in range(OWNERS):
        index = postings.where(F.col("owner") == owner).select(F.col("shard").alias("of"), "sizes", "terms", "rows", "times").crossJoin(bundles.select(F.col("bundle").alias("for")))
        left, right = state.repartition(tasks, *keys), index.repartition(tasks, "of", "for")
        state = left.groupBy(*keys).cogroup(right.groupBy("of", "for")).applyInArrow(add, _STATE)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in rows_of(batch):
                place, items, _, _ = grow(row["queries"], np.int64).reshape(4, -1)
                ids = grow(row["ids"], np.int64)
                scores = _scores_so_far(row, (int(place.max()) + 1, len(ids)))
                item_of = np.zeros(len(scores), np.int64)
                item_of[place] = items
                query, doc = best_of_tile(np.where(scores > 0, scores, -np.inf), ids, k)
                columns = [np.full(len(query), row["bundle"]), query, item_of[query], ids[doc], scores[query, doc]]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["bundle", "place", "item_id", "doc_id", "score"])

    ids = postings.where("owner = 0").select("shard", "ids")
    best = state.join(ids, "shard").mapInArrow(choose, "bundle long, place long, item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("bundle", "place").orderBy(F.desc("score"), "doc_id"))
    known = lambda c: F.nullif(F.col(c), F.lit(LAST_ID).cast("long")).alias(c)
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select(known("item_id"), "rank", known("doc_id"), "score")
