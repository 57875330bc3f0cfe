"""Business keys: a prefix, a hyphen and the source number padded to four digits."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def business_key(prefix: str, n) -> Column:
    """``PREFIX-0042``; numbers longer than four digits are never cut."""
    n = n if isinstance(n, Column) else F.col(n)
    return F.format_string(f"{prefix}-%04d", n.cast("long"))


def business_number(prefix: str, key) -> Column:
    """The source number inside a business key made by :func:`business_key`."""
    key = key if isinstance(key, Column) else F.col(key)
    return F.substring(key, len(prefix) + 2, 64).cast("long")
