"""Exact search for the best-matching vectors by inner product."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverline.llm.blocks import rows_of
from silverline.llm.embedding_dedup import matrix
from silverline.sources.tables import save

QUERIES_PER_TILE = 512
VECTORS_PER_SHARD = 4096
#: Shards whose lists are merged with each other in one step of the tree.
FAN = 16


def _shards(vectors: DataFrame, rows: int) -> DataFrame:
    """``vectors`` (``id``, ``values``) as matrices of at most ``rows`` rows: ``shard``, ``ids``, ``matrix``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                body = matrix(part.column("values")).tobytes()
                ids = part.column("id").to_numpy(zero_copy_only=False).astype(np.int64).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([made]), pa.array([ids]), pa.array([body])], names=["shard", "ids", "matrix"])
                made += 1

    return vectors.mapInArrow(run, "shard long, ids binary, matrix binary")


def best_of_tile(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each row's ``k`` highest scores, ties to the smaller id; -inf takes no part."""
    k = min(k, scores.shape[1])
    floor = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]
    row, column = np.nonzero((scores >= floor[:, None]) & np.isfinite(scores))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def top_matches(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` vectors with the highest inner products, ties to the smaller id.

    Both inputs have ``id`` (LONG) and ``values`` (ARRAY<DOUBLE>, finite, of one length); a
    vector with the query's own id is passed over. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; a query with fewer candidates has fewer rows. Rows that repeat an id
    are candidates, or queries, of their own. Products of integers are exact up to 2^53.

    Blocks of queries meet shards of vectors as matrices. Each tile is one matrix product, of
    which only every query's best k survive; these lists are then merged in a tree of steps, so
    that no task receives the lists of all shards.
    """
    shards = save(_shards(vectors, VECTORS_PER_SHARD), "vector_shards")
    asked = save(_shards(queries, QUERIES_PER_TILE).toDF("tile", "query_ids", "query_matrix"), "query_tiles")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in rows_of(batch):
                ids, query_ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids"))
                x, q = np.frombuffer(row["matrix"]).reshape(len(ids), -1), np.frombuffer(row["query_matrix"]).reshape(len(query_ids), -1)
                scores = q @ x.T
                scores[query_ids[:, None] == ids[None, :]] = -np.inf
                a, b = best_of_tile(scores, ids, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(a), row["tile"])), pa.array(a), pa.array(query_ids[a]), pa.array(ids[b]), pa.array(scores[a, b]), pa.array(np.full(len(a), row["shard"]))], names=["tile", "place", "query_id", "vec_id", "score", "shard"]
                )

    best = shards.crossJoin(asked).mapInArrow(score, "tile long, place long, query_id long, vec_id long, score double, shard long")
    best = best.withColumn("lot", F.xxhash64("shard"))
    lots = FAN ** max(0, math.ceil(math.log(max(shards.count(), 1), FAN)) - 1)
    while True:
        best = best.withColumn("lot", F.pmod("lot", F.lit(lots)))
        place = F.row_number().over(Window.partitionBy("tile", "place", "lot").orderBy(F.desc("score"), "vec_id"))
        best = best.withColumn("rank", place).where(F.col("rank") <= k)
        if lots == 1:
            return best.select("query_id", "rank", "vec_id", "score")
        lots //= FAN
