"""Blocks of documents, and questions about hashed keys that blocks ask of the whole corpus.

Corpus-wide facts about words or word sequences ("does this key occur elsewhere?", "how
often?") concern about as many keys as there are words. Sending them as one row each would
cost far more than the answer is worth, so the documents are first written as blocks, one row
of a few megabytes each. A block asks its distinct keys packed by key range; a range's group
settles them for all blocks and replies in the order asked. A key that fills a third of the
corpus is asked once per block, so no range outgrows the others.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.words import slices
from silverline.sources.tables import save

BLOCK_BYTES = 4 << 20
#: Blocks whose keys one range group settles together; bounds its memory.
BLOCKS_PER_RANGE = 6
LAST_ID = np.iinfo(np.int64).max
_ASKED = "block long, range int, keys binary, facts binary"
_REPLIES = "block long, range int, reply binary"


def _pack(rows: pa.Table) -> bytes:
    order = pc.sort_indices(rows, sort_keys=[("doc_id", "ascending")], null_placement="at_end")
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(rows.take(order).combine_chunks())
    return out.getvalue().to_pybytes()


def unpack(payload: bytes) -> pa.Table:
    """The rows ``doc_id``, ``text`` of a block, ascending by ``doc_id`` with NULL last."""
    return pa.ipc.open_stream(payload).read_all().combine_chunks()


def to_blocks(docs: DataFrame, job: str, role: str = "0", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Writes ``doc_id`` and ``text`` of ``docs`` as blocks: ``block``, ``role`` and ``payload``.

    Documents of one block share the value of the SQL expression ``role`` (an INT).
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        held: dict[int, list] = {}
        sizes: dict[int, int] = {}
        made = 0

        def row(part: int) -> pa.RecordBatch:
            nonlocal made
            made += 1
            payload = _pack(pa.Table.from_batches(held.pop(part)))
            sizes.pop(part)
            return pa.RecordBatch.from_pydict(
                {"block": pa.array([first + made], pa.int64()), "role": pa.array([part], pa.int32()), "payload": pa.array([payload], pa.binary())}
            )

        for batch in batches:
            for piece in slices(batch, "text", block_bytes // 4):
                parts = piece.column("role")
                for part in pc.unique(parts).to_pylist():
                    rows = piece.filter(pc.equal(parts, part)).select(["doc_id", "text"])
                    held.setdefault(part, []).append(rows)
                    sizes[part] = sizes.get(part, 0) + rows.column("text").nbytes
                    if sizes[part] >= block_bytes:
                        yield row(part)
        for part in list(held):
            yield row(part)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.expr(role).cast("int").alias("role"))
    return save(rows.mapInArrow(fill, "block long, role int, payload binary"), job)


def ranges_for(blocks: DataFrame) -> int:
    return max(1, math.ceil(blocks.count() / BLOCKS_PER_RANGE))


def by_range(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal key ranges begins in ascending ``keys``, and their end."""
    bounds = [(r << 64) // ranges for r in range(1, ranges)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(bounds, np.uint64)), [len(keys)]]).astype(np.int64)


def shrink(values: np.ndarray) -> bytes:
    """Values packed for transport, led by their unpacked size."""
    raw = np.ascontiguousarray(values).tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True) if raw else b""


def grow(data: bytes, kind) -> np.ndarray:
    """Inverse of :func:`shrink`."""
    if not data:
        return np.empty(0, kind)
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True), kind)


def ask(
    blocks: DataFrame,
    question: Callable[[dict], tuple[np.ndarray, np.ndarray]],
    settle: Callable[[list[np.ndarray], list[bytes]], list[bytes]],
    ranges: int,
) -> DataFrame:
    """Asks every block's keys of the corpus; returns ``block``, ``range`` and ``reply``.

    ``question`` takes a block row and returns its distinct 64-bit keys, ascending, and one
    fact per key. ``settle`` takes, for one key range, the keys and packed facts of each block
    and returns one reply per block, or one more, which is a remark about the range itself and
    is returned with a NULL block.
    """

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in rows_of(batch):
                keys, facts = question(row)
                at = by_range(keys, ranges)
                full = [r for r in range(ranges) if at[r] < at[r + 1]]
                yield pa.RecordBatch.from_pydict(
                    {
                        "block": pa.array([row["block"]] * len(full), pa.int64()),
                        "range": pa.array(full, pa.int32()),
                        "keys": pa.array([keys[at[r] : at[r + 1]].tobytes() for r in full], pa.binary()),
                        "facts": pa.array([shrink(facts[at[r] : at[r + 1]]) for r in full], pa.binary()),
                    }
                )

    def settled(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        keys = [np.frombuffer(k.as_buffer(), np.uint64) for k in table.column("keys")]
        replies = settle(keys, table.column("facts").to_pylist())
        names = table.column("block").to_pylist() + [None] * (len(replies) - table.num_rows)
        return pa.table(
            {"block": pa.array(names, pa.int64()), "range": pa.array([table.column("range")[0].as_py()] * len(replies), pa.int32()), "reply": pa.array(replies, pa.binary())}
        )

    return blocks.mapInArrow(asked, _ASKED).groupBy("range").applyInArrow(settled, _REPLIES)


def rows_of(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch one at a time, so that one block's bytes are held at once."""
    for i in range(batch.num_rows):
        yield {name: batch.column(k)[i].as_py() for k, name in enumerate(batch.schema.names)}


def with_replies(blocks: DataFrame, replies: DataFrame, name: str) -> DataFrame:
    """``blocks`` with the replies to each, an array ``name`` of ``range`` and ``reply``."""
    each = replies.where("block IS NOT NULL").groupBy("block").agg(F.collect_list(F.struct("range", "reply")).alias(name))
    return blocks.join(each, "block", "left")


def in_order(replies: list[dict] | None) -> list[bytes]:
    """The replies to a block in the order of its ascending keys."""
    return [r["reply"] for r in sorted(replies or [], key=lambda r: r["range"])]
