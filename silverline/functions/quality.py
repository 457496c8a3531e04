"""Column predicates for completeness, cleaning rules and the routing outcome of a raw row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from silverline.functions.periods import period_test
from silverline.spec import CLEAN, INCOMPLETE, QUARANTINED, RULE_FAILED, TRIPS, UNROUTED, RefineSpec, Rule


def _all(predicates: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, predicates) if predicates else F.lit(True)


def is_float_column(schema: StructType, name: str) -> bool:
    return isinstance(schema[name].dataType, (DoubleType, FloatType))


def is_missing(schema: StructType, name: str) -> Column:
    """TRUE when the column is NULL, or NaN for a floating-point column."""
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if is_float_column(schema, name) else c.isNull()


def is_complete(schema: StructType, columns: tuple[str, ...] | list[str]) -> Column:
    """TRUE when none of ``columns`` is NULL or NaN (the semantics of ``dropna(subset=...)``).

    Written as IsNotNull conjuncts so that Spark pushes them into the Parquet scan.
    """
    preds = []
    for name in columns:
        c = F.col(name)
        preds.append(c.isNotNull())
        if is_float_column(schema, name):
            preds.append(~F.isnan(c))
    return _all(preds)


def rule_passes(rule: Rule) -> Column:
    """TRUE when the rule holds; NULL operands make it FALSE rather than NULL."""
    return F.coalesce(F.expr(rule.sql), F.lit(False))


def rules_pass(rules: tuple[Rule, ...]) -> Column:
    return _all([rule_passes(r) for r in rules])


def in_period(spec: RefineSpec = TRIPS) -> Column:
    """Three-valued period test of a raw row under ``spec``."""
    return period_test(spec.timestamp, spec.year, spec.month, spec.slack_days)


def is_clean(schema: StructType, spec: RefineSpec = TRIPS) -> Column:
    """TRUE for rows that reach the clean table: in period, complete, passing every rule."""
    return F.coalesce(in_period(spec), F.lit(False)) & is_complete(schema, spec.required) & rules_pass(spec.rules)


def outcome(schema: StructType, spec: RefineSpec = TRIPS) -> Column:
    """Where a raw row ends, taking the first that applies:
    unrouted, quarantined, incomplete, rule_failed, clean."""
    test = in_period(spec)
    return (
        F.when(test.isNull(), F.lit(UNROUTED))
        .when(~test, F.lit(QUARANTINED))
        .when(~is_complete(schema, spec.required), F.lit(INCOMPLETE))
        .when(~rules_pass(spec.rules), F.lit(RULE_FAILED))
        .otherwise(F.lit(CLEAN))
    )


def with_outcome(df: DataFrame, spec: RefineSpec = TRIPS, name: str = "outcome") -> DataFrame:
    return df.withColumn(name, outcome(df.schema, spec))
