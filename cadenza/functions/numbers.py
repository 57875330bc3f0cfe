"""Numeric column expressions of the reports."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def seconds_to_hours(seconds) -> Column:
    """Seconds as hours with two decimals, rounded as a binary double.

    The value is divided by 3600 in double precision, multiplied by 100,
    rounded half away from zero to a whole number and divided by 100.
    ``round(x, 2)`` on the hours would instead round the decimal text of the
    double and disagree for values such as 522 seconds (0.145 hours).
    """
    s = seconds if isinstance(seconds, Column) else F.col(seconds)
    return F.round(s.cast("double") / F.lit(3600.0) * F.lit(100.0), 0) / F.lit(100.0)
