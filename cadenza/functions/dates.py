"""Date column expressions used by the calendar, facts and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F


def as_col(value) -> Column:
    """A column, a column name, or a Python date literal as a DATE column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, (dt.date, dt.datetime)):
        return F.lit(value).cast("date")
    return F.col(value)


def add_days(d, n) -> Column:
    return F.date_add(as_col(d), n if isinstance(n, int) else as_col(n).cast("int"))


def date_key(d) -> Column:
    """A date as the integer yyyyMMdd (year*10000 + month*100 + day)."""
    d = as_col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(k) -> Column:
    """Inverse of :func:`date_key`."""
    k = as_col(k).cast("int")
    return F.make_date(F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"), (k % 100).cast("int"))


def iso_week(d) -> Column:
    """ISO-8601 week number (2022-01-01 falls in week 52)."""
    return F.weekofyear(as_col(d))


def month_name(d) -> Column:
    """Full English month name, e.g. ``January``."""
    return F.date_format(as_col(d), "MMMM")


def weekday_name(d) -> Column:
    """Full English weekday name, e.g. ``Monday``."""
    return F.date_format(as_col(d), "EEEE")


def is_weekend(d) -> Column:
    """Saturday or Sunday (``weekday`` counts Monday as 0)."""
    return F.weekday(as_col(d)) >= 5


def earlier_date(a, b) -> Column:
    """The earlier of two dates (``least`` skips NULLs)."""
    return F.least(as_col(a), as_col(b))


def play_date(ts) -> Column:
    """Date part of a zone-less timestamp, with no time-zone shift."""
    return F.to_date(as_col(ts))
