"""Standard spellings of coded values.

Feeds spell one code in several ways: ``hip hop`` or ``Hip-Hop``, ``SmartTV`` or
``smart_tv``. A value stands for the code that it equals once case, accents,
white space, hyphens and underscores are left out of both. Nothing else is
guessed; other values stay as they are.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from cadenza.operators.checks import COUNTRIES, DEVICES, GENDERS, GENRES, REGIONS

#: Feed -> its coded columns, each with its code list.
CODED_COLUMNS = {
    "artists": {"genre": GENRES, "country": COUNTRIES},
    "tracks": {"genre": GENRES},
    "listeners": {"country": COUNTRIES, "region": REGIONS, "gender": GENDERS},
    "region_changes": {"region": REGIONS},
    "plays": {"device_type": DEVICES},
}


def plain_spelling(value: str) -> str:
    """``value`` without accents, white space, hyphens and underscores, in small letters."""
    kept = (c for c in unicodedata.normalize("NFD", value) if not (c in "-_" or c.isspace() or unicodedata.category(c)[0] == "M"))
    return "".join(kept).lower()


def to_code(value: Column, codes: list[str]) -> Column:
    """The code that a value stands for; NULL if there is none."""
    known = {plain_spelling(c): c for c in codes}

    @F.pandas_udf("string")
    def look_up(values: pd.Series) -> pd.Series:
        # A batch holds few distinct values, so each is worked out once.
        return values.map({v: known.get(plain_spelling(v)) for v in values.dropna().unique()}).astype(object)

    # Otherwise filters on codes would move ahead of distinct(), and every row would be looked up.
    return look_up.asNondeterministic()(value)


def standardize(feed: DataFrame, name: str) -> DataFrame:
    """The feed ``name`` with its coded columns in standard spelling; all else, unknown values included, is unchanged.

    Codes are worked out for the distinct values of a column. The variant spellings among
    them are few, and are sent to the rows: dealt by their values, all rows of a common
    one would meet in one task.
    """
    columns = feed.columns
    for column, codes in CODED_COLUMNS[name].items():
        values = feed.select(F.col(column).alias("spelling")).distinct()
        found = values.withColumn("code", to_code(F.col("spelling"), codes)).where("code != spelling")
        feed = feed.join(F.broadcast(found), F.col(column) == F.col("spelling"), "left").withColumn(column, F.coalesce("code", column)).select(columns)
    return feed


def code_mapping(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every distinct value of the coded columns with its code (NULL if none) and the rows that hold it."""
    parts = []
    for name, feed in feeds.items():
        for column, codes in CODED_COLUMNS[name].items():
            counts = feed.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            parts.append(counts.select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "value", to_code(F.col("value"), codes).alias("standard_value"), "rows"))
    return reduce(DataFrame.unionByName, parts)
