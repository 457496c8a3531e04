"""Web archives (WARC 1.1): writing pages as records, and reading archives even where damaged."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.words import slices
from silverline.sources.tables import new_run_folder

#: Equal payloads from this size on are stored once.
REVISIT_BYTES = 100
RECORDS_PER_ARCHIVE = 5000
#: A gzip member is unpacked in pieces of this size, so that little beyond its end is copied.
PIECE_BYTES = 1 << 14
#: Zero bytes between gzip members are padding to every reader; Spark's text sink needs a separator.
_BETWEEN = "\0"
_MEMBER = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "offset long, length long, problem string, page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string"


class Found(NamedTuple):
    """A record of an archive, or a quarantined gap if ``problem`` is set."""

    offset: int
    length: int
    problem: str | None = None
    page_id: int | None = None
    url: str | None = None
    record_type: str | None = None
    refers_to: int | None = None
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One record; a revisit holds the headers of the response and refers to it for the payload."""
    block = _HTTP if revisit else _HTTP + payload
    heads = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _name(page_id),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": None if url is None else re.sub(r"[\r\n]+", " ", url),
        "Content-Type": "application/http;msgtype=response",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "X-Payload-Length": len(payload),
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Profile": _PROFILE if revisit else None,
        "WARC-Refers-To": _name(refers_to) if revisit else None,
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in heads.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def gzipped(data: bytes) -> bytes:
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(data) + pack.flush()


def parse(data: bytes, at: int = 0) -> tuple[int, Found]:
    """The record at ``at`` and its end; raises ValueError if any check fails."""
    if not _VERSION.match(data, at):
        raise ValueError("no version line")
    split = data.find(b"\r\n\r\n", at)
    if split < 0:
        raise ValueError("headers do not end")
    heads = {}
    for line in data[at:split].split(b"\r\n")[1:]:
        key, colon, value = line.decode("utf-8", "replace").partition(": ")
        if not colon:
            raise ValueError("a header has no value")
        heads[key.lower()] = value
    if not heads.get("content-length", "").isdigit():
        raise ValueError("no content length")
    begin, end = split + 4, split + 4 + int(heads["content-length"])
    block = data[begin:end]
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("the record does not end where it should")
    if heads.get("warc-block-digest") != f"sha256:{hashlib.sha256(block).hexdigest()}":
        raise ValueError("wrong digest")
    page = lambda key: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", heads.get(key, ""))) else None
    kind = heads.get("warc-type")
    payload = block.partition(b"\r\n\r\n")[2] if kind == "response" else None
    size = heads.get("x-payload-length", "")
    return end + 4, Found(
        at, end + 4 - at, None, page("warc-record-id"), heads.get("warc-target-uri"), kind, page("warc-refers-to"), payload,
        len(payload) if payload is not None else int(size) if size.isdigit() else None,
        hashlib.sha256(payload).hexdigest() if payload is not None else heads.get("warc-payload-digest", "").removeprefix("sha256:"),
    )


def _member(data: memoryview, at: int) -> tuple[int, Found]:
    """The record in the gzip member at ``at``, checked by gzip's own sum too."""
    unpack, end, parts = zlib.decompressobj(31), at, []
    try:
        while not unpack.eof and end < len(data):
            parts.append(unpack.decompress(data[end : end + PIECE_BYTES]))
            end += PIECE_BYTES
    except zlib.error as e:
        raise ValueError(f"bad gzip member: {e}") from e
    if not unpack.eof:
        raise ValueError("the gzip member is cut off")
    size = min(end, len(data)) - at - len(unpack.unused_data)
    body = b"".join(parts)
    stop, found = parse(body)
    if stop != len(body):
        raise ValueError("the gzip member holds more than a record")
    return at + size, found._replace(offset=at, length=size)


def salvage(data: bytes) -> Iterator[Found]:
    """All sound records of an archive, plain or gzipped by record, in order.

    Where a check fails, the reader looks for the next member or version line that begins a
    sound record, goes on from there, and reports the bytes between as a gap with the reason.
    """
    at, view = 0, memoryview(data)
    member = version = -1
    gap, reason = None, ""
    while at < len(data):
        if data[at] == 0 and gap is None:
            at += 1
            continue
        try:
            end, found = _member(view, at) if data[at : at + 3] == _MEMBER else parse(data, at)
        except ValueError as e:
            if gap is None:
                gap, reason = at, str(e)
            if member <= at:
                found_at = data.find(_MEMBER, at + 1)
                member = found_at if found_at >= 0 else len(data)
            if version <= at:
                plain = _VERSION.search(data, at + 1)
                version = plain.start() if plain else len(data)
            at = min(member, version)
            continue
        if gap is not None:
            yield Found(gap, at - gap, reason)
            gap = None
        yield found
        at = end
    if gap is not None:
        yield Found(gap, len(data) - gap, reason)


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes a gzipped record per row of ``pages`` (``page_id``, ``url``, ``html``) under ``path``.

    Of pages with equal payloads of 100 bytes or more, the one with the smallest ``page_id`` is
    written as a response and the others as revisits of it. A NULL html is an empty payload; a
    NULL id has no number in its record's name. Rows that repeat the smallest id are responses
    too. Other columns are ignored.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    firsts = rows.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(firsts, "digest", "left")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "html"):
                made = []
                for r in piece.to_pylist():
                    revisit = r["first"] is not None and r["first"] != r["page_id"]
                    made.append(gzipped(record(r["page_id"], r["url"], r["html"].encode(), r["digest"], r["first"], revisit)))
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], names=["record"])

    written = rows.mapInArrow(records, "record binary").select(F.col("record").cast("string").alias("value"))
    written.write.option("lineSep", _BETWEEN).option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path)


def read_archives(spark, path: str) -> DataFrame:
    """Every record and every quarantined gap of the archives under ``path``, see :func:`salvage`.

    A gap is a row whose ``problem`` is set. A revisit has no ``payload``, but the size and digest
    of the one it refers to. An archive is read as a whole by one task.
    """
    names = [c.split()[0] for c in RECORDS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                file, held = batch.column("path")[i].as_py(), []
                schema = pa.schema([("archive", pa.string()), *((n, _ARROW[c.split()[1]]) for n, c in zip(names, RECORDS.split(", ")))])
                for found in salvage(batch.column("content")[i].as_py()):
                    held.append({"archive": file} | found._asdict())
                    if len(held) == 500:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held = []
                yield pa.RecordBatch.from_pylist(held, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, "archive string, " + RECORDS)


_ARROW = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def archive_pages(pages: DataFrame) -> DataFrame:
    """Writes ``pages`` as archives under the shared work folder and returns what reading them finds."""
    path = new_run_folder(pages.sparkSession, "web_archives")
    write_archives(pages, path)
    return read_archives(pages.sparkSession, path)
