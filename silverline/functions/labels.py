"""Decoding integer codes into text labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from silverline.spec import CodeTable


def decode(column: str | Column, mapping: tuple[tuple[int, str], ...] | dict, default: str) -> Column:
    """CASE expression mapping codes to labels by equality, ``default`` for others and NULL.

    Equality (not a cast-and-lookup) keeps a fractional code such as 1.5 from decoding as 1.
    """
    c = F.col(column) if isinstance(column, str) else column
    items = list(mapping.items()) if isinstance(mapping, dict) else list(mapping)
    if not items:
        return F.lit(default)
    expr = F.when(c == F.lit(items[0][0]), F.lit(items[0][1]))
    for code, label in items[1:]:
        expr = expr.when(c == F.lit(code), F.lit(label))
    return expr.otherwise(F.lit(default))


def decode_table(table: CodeTable) -> Column:
    return decode(table.code_column, table.labels, table.default)


def is_known_code(table: CodeTable, column: str | Column | None = None) -> Column:
    """TRUE when the code has its own label; NULL codes are not known."""
    c = F.col(column or table.code_column) if not isinstance(column, Column) else column
    return F.coalesce(c.isin(*table.known_codes), F.lit(False))
