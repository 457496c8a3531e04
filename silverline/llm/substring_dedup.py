"""Removal of word sequences that already occur earlier in the corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from silverline.llm import blocks as B
from silverline.llm.words import hash_words, mix, split_words
from silverline.sources.tables import save

WINDOW_WORDS = 20
#: A perfect difference cover: any two numbers lie on it, modulo the period, after one common shift below the period.
PERIOD = 13
COVER = (0, 1, 3, 9)
_BASE = 0x9E3779B97F4A7C15


def _spans(h: np.ndarray, length: int) -> np.ndarray:
    """Order-sensitive hash of the ``length`` words from each position on (zero-padded at the end)."""
    total, done, width, span = np.zeros_like(h), 0, 1, h
    left = length
    while left:
        if left & 1:
            total = total + _ahead(span, done) * np.uint64(pow(_BASE, done, 1 << 64))
            done += width
        left >>= 1
        if left:
            span = span + _ahead(span, width) * np.uint64(pow(_BASE, width, 1 << 64))
            width *= 2
    return mix(total)


def _ahead(x: np.ndarray, by: int) -> np.ndarray:
    out = np.zeros_like(x)
    if by < len(x):
        out[: len(x) - by] = x[by:]
    return out


class _Block:
    """Word positions of a block's documents, with anchors and windows."""

    def __init__(self, payload: bytes, window: int):
        self.rows = B.unpack(payload)
        self.words, self.counts = split_words(self.rows.column("text").combine_chunks())
        self.hashes = hash_words(self.words)
        n = len(self.hashes)
        starts = np.cumsum(self.counts) - self.counts
        self.doc = np.repeat(np.arange(len(self.counts)), self.counts)
        place = np.arange(n) - starts[self.doc]
        self.whole = place + window <= self.counts[self.doc]
        reach = window - PERIOD + 1
        anchors = np.isin(place % PERIOD, COVER) & (place + reach <= self.counts[self.doc]) & (self.counts[self.doc] >= window)
        self.anchors = np.flatnonzero(anchors)
        self.window = window
        self.anchor_keys = _spans(self.hashes, reach)[self.anchors]

    def repeated_windows(self, bits: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Starts and keys of the whole windows that hold an anchor seen more than once."""
        keys, which, times = np.unique(self.anchor_keys, return_inverse=True, return_counts=True)
        elsewhere = np.concatenate([np.frombuffer(b, np.bool_) for b in bits]) if bits else np.zeros(0, bool)
        repeated = ((times > 1) | elsewhere)[which] if len(keys) else np.zeros(0, bool)
        marks = np.zeros(len(self.hashes) + PERIOD + 1, np.int32)
        marks[self.anchors[repeated]] = 1
        sums = np.concatenate([[0], np.cumsum(marks)])
        held = sums[PERIOD : PERIOD + len(self.hashes)] > sums[: len(self.hashes)]
        starts = np.flatnonzero(held & self.whole)
        return starts, _spans(self.hashes, self.window)[starts]


def _elsewhere(keys: list[np.ndarray], _: list[bytes]) -> list[bytes]:
    """Per block and key: does another block hold the key too?"""
    _, which, times = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    again = times[which] > 1
    ends = np.cumsum([len(k) for k in keys])
    return [part.tobytes() for part in np.split(again, ends[:-1])]


def _later(keys: list[np.ndarray], docs: list[bytes]) -> list[bytes]:
    """Per block and key: does the key start in an earlier document of another block?"""
    every = np.concatenate(keys)
    order = np.lexsort((np.concatenate([B.grow(d, np.int64) for d in docs]), every))
    again = np.zeros(len(every), bool)
    again[order[1:]] = every[order[1:]] == every[order[:-1]]
    ends = np.cumsum([len(k) for k in keys])
    return [part.tobytes() for part in np.split(again, ends[:-1])]


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Removes each word covered by a window of ``window`` words that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before it in the same document;
    windows are judged on the input texts. Words are runs of characters other than ASCII
    white space. Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept`` (the remaining words
    joined by one space) and ``kept_sha256`` of its UTF-8 bytes.

    Any two equal windows contain, at one common offset, a pair of shorter anchor sequences
    whose positions both lie on a difference cover of the period. So only four of thirteen
    positions are hashed and compared across the corpus; the windows around anchors found
    twice are then extended to full length and the earliest start of each is kept.

    A NULL or empty text has no words and keeps none; documents shorter than a window keep
    everything. A NULL ``doc_id`` counts as the last one; of rows with one ``doc_id``, one is
    taken as the earlier. Other columns are ignored. Windows are compared by 64-bit hashes.
    """
    if window < PERIOD:
        raise ValueError(f"a window needs at least {PERIOD} words")
    blocks = B.to_blocks(docs, "substring_dedup")
    ranges = B.ranges_for(blocks)

    def anchors(row: dict) -> tuple[np.ndarray, np.ndarray]:
        keys = np.unique(_Block(row["payload"], window).anchor_keys)
        return keys, np.empty((len(keys), 0), np.uint8)

    def windows(row: dict) -> tuple[np.ndarray, np.ndarray]:
        block = _Block(row["payload"], window)
        starts, keys = block.repeated_windows(B.in_order(row["anchors"]))
        keys, first = np.unique(keys, return_index=True)
        ids = block.rows.column("doc_id").fill_null(B.LAST_ID).to_numpy()
        return keys, ids[block.doc[starts[first]]]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in B.rows_of(batch):
                block = _Block(row["payload"], window)
                starts, keys = block.repeated_windows(B.in_order(row["anchors"]))
                _, first, which = np.unique(keys, return_index=True, return_inverse=True)
                bits = B.in_order(row["windows"])
                again = np.concatenate([np.frombuffer(b, np.bool_) for b in bits])[which] if bits else np.zeros(0, bool)
                again |= np.arange(len(keys)) != first[which] if len(keys) else False
                edges = np.zeros(len(block.hashes) + 1, np.int64)
                edges[starts[again]] += 1
                edges[starts[again] + window] -= 1
                gone = np.cumsum(edges)[:-1] > 0
                removed = np.bincount(block.doc[gone], minlength=len(block.counts)).astype(np.int64)
                left = block.words.filter(pa.array(~gone)).to_pylist()
                ends = np.cumsum(block.counts - removed)
                kept = [" ".join(left[a:b]) for a, b in zip(np.concatenate([[0], ends[:-1]]), ends)] if len(ends) else []
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": block.rows.column("doc_id").combine_chunks(),
                        "n_words": pa.array(block.counts, pa.int64()),
                        "n_removed": pa.array(removed, pa.int64()),
                        "kept": pa.array(kept, pa.string()),
                        "kept_sha256": pa.array([hashlib.sha256(k.encode()).hexdigest() for k in kept], pa.string()),
                    }
                )

    known = B.with_replies(blocks, save(B.ask(blocks, anchors, _elsewhere, ranges), "substring_dedup"), "anchors")
    asked = B.with_replies(known, save(B.ask(known, windows, _later, ranges), "substring_dedup"), "windows")
    return asked.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string")
