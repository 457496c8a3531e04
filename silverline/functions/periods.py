"""Column expressions for monthly periods.

Periods are named by string ``year`` and ``month`` columns (``'2024'``, ``'02'``). All
expressions are built-in Spark functions, so they run inside whole-stage codegen and
work the same on batch and streaming frames.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_first_day(year: str | Column = "year", month: str | Column = "month") -> Column:
    """First day of the period as a DATE; NULL when year and month do not form a date.

    ``try_to_date`` keeps ANSI mode from failing the whole job on a month such as '13'.
    """
    return F.try_to_date(F.concat(_col(year), F.lit("-"), _col(month), F.lit("-01")))


def range_start(year: str | Column = "year", month: str | Column = "month", slack_days: int = 2) -> Column:
    """First accepted dropoff date: the period's first day minus ``slack_days``."""
    return F.date_add(period_first_day(year, month), -slack_days)


def range_end(year: str | Column = "year", month: str | Column = "month", slack_days: int = 2) -> Column:
    """Last accepted dropoff date: the period's last day plus ``slack_days``."""
    return F.date_add(F.last_day(period_first_day(year, month)), slack_days)


def period_test(
    ts: str | Column = "tpep_dropoff_datetime",
    year: str | Column = "year",
    month: str | Column = "month",
    slack_days: int = 2,
) -> Column:
    """TRUE when the date of ``ts`` lies within the period's bounds, both ends inclusive.

    Three-valued: NULL when ``ts`` is NULL or the period is not a date. Such rows are
    neither in period nor out of it.
    """
    d = F.to_date(_col(ts))
    return (d >= range_start(year, month, slack_days)) & (d <= range_end(year, month, slack_days))


def period_label(year: str | Column = "year", month: str | Column = "month") -> Column:
    """'YYYY-MM' text of a period."""
    return F.concat(_col(year), F.lit("-"), _col(month))


def month_of(ts: str | Column) -> Column:
    """'YYYY-MM' of a timestamp or date (four-digit year, two-digit month)."""
    return F.date_format(_col(ts), "yyyy-MM")


def due_period(run_ts: str | Column, lag_months: int = 2) -> Column:
    """'YYYY-MM' of the calendar month ``lag_months`` before the month of ``run_ts`` in UTC.

    The UTC calendar date is derived from the epoch, so the result does not depend on
    the session time zone.
    """
    utc_date = F.date_from_unix_date(F.floor(F.unix_micros(_col(run_ts)) / F.lit(86_400_000_000)).cast("int"))
    return F.date_format(F.add_months(F.trunc(utc_date, "month"), -lag_months), "yyyy-MM")


def accepted_window(year: str, month: str, slack_days: int = 2) -> tuple[datetime, datetime]:
    """[start, end) wall-clock bounds of accepted dropoff times of one period, as literals.

    The same test as :func:`period_test` for a known period: a timestamp's date lies within
    the bounds exactly when start <= timestamp < end. Literal bounds let Parquet skip row
    groups by their min/max statistics.
    """
    y, m = int(year), int(month)
    first = date(y, m, 1)
    last = date(y, m, calendar.monthrange(y, m)[1])
    start = first - timedelta(days=slack_days)
    end = last + timedelta(days=slack_days + 1)
    return datetime(start.year, start.month, start.day), datetime(end.year, end.month, end.day)
