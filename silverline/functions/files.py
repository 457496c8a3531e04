"""Column expressions over file bytes: size receipts and checksums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES_PER_MB = 1_048_576


def size_mb(length: str | Column) -> Column:
    """Megabytes (2**20 bytes) rounded to two decimals, ties to even (131,072 bytes -> 0.12)."""
    c = F.col(length) if isinstance(length, str) else length
    return F.bround(c.cast("double") / F.lit(float(BYTES_PER_MB)), 2)


def md5_hex(content: str | Column) -> Column:
    """MD5 of the bytes as 32 lowercase hex digits."""
    c = F.col(content) if isinstance(content, str) else content
    return F.md5(c)


def content_digest(content: str | Column) -> Column:
    """Strong content identity for grouping equal bytes: SHA-256 plus length."""
    c = F.col(content) if isinstance(content, str) else content
    return F.concat_ws(":", F.sha2(c, 256), F.octet_length(c).cast("string"))
