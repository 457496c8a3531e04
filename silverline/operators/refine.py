"""Row-level refinement: the clean subset of raw rows and the published clean rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from silverline.functions.quality import is_clean
from silverline.operators.labels import decode_all, drop_codes
from silverline.spec import TRIPS, RefineSpec


def clean_trips(raw: DataFrame, spec: RefineSpec = TRIPS) -> DataFrame:
    """Raw rows that reach the clean table: in period, complete and passing every rule.

    One filter: Spark pushes its IsNotNull conjuncts into the Parquet scan; the period and
    rule tests compare columns with each other and run right after the scan.
    """
    return raw.filter(is_clean(raw.schema, spec))


def silver_rows(raw: DataFrame, spec: RefineSpec = TRIPS) -> DataFrame:
    """Clean rows as published: labels added in spec order, code columns dropped."""
    return drop_codes(decode_all(clean_trips(raw, spec), spec), spec.code_columns)
