"""Words of texts as Arrow arrays and 64-bit word hashes, shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 8 << 20
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` with at most ``limit`` bytes in ``column`` (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words (runs of characters other than ASCII white space) and their number per text.

    A NULL text has no words.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    full = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    if not full.all():
        row = np.repeat(np.arange(len(counts)), counts)
        counts = np.bincount(row[full], minlength=len(counts)).astype(np.int64)
        words = words.filter(pa.array(full))
    return words, counts


def hash_words(words: pa.Array) -> np.ndarray:
    """XXH64 of every word's UTF-8 bytes, each distinct word being hashed once."""
    if not len(words):
        return np.empty(0, np.uint64)
    coded = words.dictionary_encode()
    texts = coded.dictionary.to_pylist()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts))
    return hashes[coded.indices.to_numpy(zero_copy_only=False)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * _MIX
    return x ^ (x >> np.uint64(33))


def words_of(texts: pa.Array, in_word: Callable[[np.ndarray], np.ndarray]) -> tuple[pa.Array, np.ndarray]:
    """The longest runs of bytes that ``in_word`` marks, A-Z in lower case, and their number per text.

    ``in_word`` takes all UTF-8 bytes at once. A NULL text has no words.
    """
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    given = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data and len(texts) else np.empty(0, np.uint8)
    lower = np.where((given >= 65) & (given <= 90), given | 32, given)
    spaced = np.where(in_word(given), lower, np.uint8(32)).astype(np.uint8)
    own = (ends - ends[0]).astype(np.int32) if len(texts) else np.zeros(1, np.int32)
    return split_words(pa.StringArray.from_buffers(len(texts), pa.py_buffer(own), pa.py_buffer(spaced)))
