"""Removal of multi-line passages that already occur elsewhere in the corpus."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.sources.tables import save

#: One line in this many ends a chunk.
LINES_PER_CHUNK = 3


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often and deep ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def line_chunks(text: Column, every: int = LINES_PER_CHUNK) -> Column:
    """The text's lines as chunks that end where the hash of two adjoining lines' hashes says so.

    A boundary depends on the two lines before it only, so lines that are put in or left out
    elsewhere move no other boundary. Each chunk has ``no``, ``lines`` and ``body``.
    """

    def ends(marks: Column) -> Column:
        rolling = lambda i: F.xxhash64(F.get(marks, i - 2), F.get(marks, i - 1))
        return F.filter(F.sequence(F.lit(1), F.size(marks)), lambda i: (i == F.size(marks)) | (F.pmod(rolling(i), F.lit(every)) == 0))

    def chunk(lines: Column, end: Column, no: Column, begin: Column) -> Column:
        return F.struct(no.alias("no"), (end - begin).alias("lines"), F.array_join(F.slice(lines, begin + 1, end - begin), "\n").alias("body"))

    def chunks(lines: Column) -> Column:
        at = _let(F.transform(lines, lambda x: F.xxhash64(x)), ends)
        return _let(at, lambda at: F.transform(at, lambda end, no: chunk(lines, end, no, F.when(no == 0, 0).otherwise(F.get(at, no - 1)))))

    return _let(F.split(text, "\n", -1), chunks)


def remove_repeated_lines(docs: DataFrame, every: int = LINES_PER_CHUNK) -> DataFrame:
    """Removes each chunk of two or more lines that occurs earlier in the corpus, byte for byte.

    Earlier means in a document with a smaller ``doc_id`` (NULL last), or before it in the same
    one, so the first occurrence stays. ``docs`` has ``doc_id`` and ``text`` and keeps its rows
    and columns; only ``text`` changes. Chunks are content-defined, see :func:`line_chunks`.

    Hashes find the chunks that may repeat; those alone are then compared as text. Counting
    combines equal chunks in every task before the shuffle, so a passage in a third of all
    documents weighs no more than another. Only built-in functions are used.

    A NULL text stays NULL, chunks of white space stay, and rows equal in ``doc_id`` and
    ``text`` are treated alike, as one document.
    """
    known = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), known.alias("_id"), F.xxhash64("text").alias("_key"))
    chunks = keyed.select("_id", "_key", F.explode(line_chunks(F.col("doc.text"), every)).alias("c")).select("_id", "_key", "c.*")
    chunks = chunks.where((F.col("lines") > 1) & F.col("body").rlike(r"\S")).withColumn("hash", F.xxhash64("body"))
    place = F.struct("_id", "_key", "no")
    again = chunks.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").select("hash")
    # Aggregates are written first: between plain tables, Spark splits the join of a common passage.
    again = save(again, "repeated_hashes")
    likely = save(chunks.hint("merge").join(again, "hash"), "line_chunks")
    firsts = save(likely.groupBy("hash", "body").agg(F.min(place).alias("first")), "first_chunks")
    gone = likely.join(firsts, ["hash", "body"]).where(place != F.col("first"))
    gone = save(gone.groupBy("_id", "_key").agg(F.collect_set("no").alias("_gone")), "repeated_lines")
    left = F.filter(line_chunks(F.col("doc.text"), every), lambda c: ~F.array_contains("_gone", c["no"]))
    text = F.when(F.col("_gone").isNull(), F.col("doc.text")).otherwise(F.array_join(F.transform(left, lambda c: c["body"]), "\n"))
    return keyed.hint("merge").join(gone, ["_id", "_key"], "left").select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
