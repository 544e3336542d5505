"""Helpers for Julian dates and UTC nights, all independent of the session time zone."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import Column
from pyspark.sql.functions import col, date_from_unix_date, expr, greatest, least, lit

UNIX_EPOCH_JD = 2440587.5

# Ephemerides are partitioned into periods of this many days. Times outside 1970-2100 go to the first or last period.
PERIOD_DAYS = 32
_LAST_PERIOD = 1484

Date = datetime.date | str
Span = tuple[float, float]


def as_date(date: Date) -> datetime.date:
    return datetime.date.fromisoformat(date) if isinstance(date, str) else date


def midnight_jd(date: Date) -> float:
    """Return the Julian date at 00:00 UTC on `date`."""
    return UNIX_EPOCH_JD + (as_date(date) - datetime.date(1970, 1, 1)).days


def date_span(start_date: Date, end_date: Date | None = None) -> Span:
    """Return the half-open Julian date range covering `start_date` through the end of `end_date`."""
    return midnight_jd(start_date), midnight_jd(end_date or start_date) + 1


def optional_date_span(start_date: Date | None, end_date: Date | None) -> Span:
    """Like `date_span`, but a missing date leaves that side unbounded."""
    return midnight_jd(start_date) if start_date else -math.inf, (
        midnight_jd(end_date) + 1 if end_date else math.inf
    )


def period_index(jd: Column) -> Column:
    periods = (jd - UNIX_EPOCH_JD) / PERIOD_DAYS
    return greatest(least(periods, lit(_LAST_PERIOD)), lit(0)).cast("int")


def in_span(jd_col: str, span: Span) -> Column:
    """Return a simple range predicate that can be pushed down to the Parquet scan."""
    return (col(jd_col) >= span[0]) & (col(jd_col) < span[1])


def utc_day(jd_col: str) -> Column:
    """Return the number of whole days since 1970-01-01."""
    return expr(f"int(floor({jd_col} - {UNIX_EPOCH_JD}D))")


def utc_date(jd_col: str) -> Column:
    return date_from_unix_date(utc_day(jd_col))
