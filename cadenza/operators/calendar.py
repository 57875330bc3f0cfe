"""The calendar dimension: one row per day, keyed yyyyMMdd."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from cadenza.functions import dates
from cadenza.schemas import CALENDAR_DAYS, CALENDAR_START, conform


def build_dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """``days`` consecutive days from ``start`` with their calendar attributes.

    The row count is the ``days`` parameter, not data, so the table is small
    and safe to broadcast into any join. ``is_holiday`` is always false.
    """
    d = dates.add_days(start, F.col("id").cast("int"))
    cal = spark.range(days, numPartitions=1).select(d.alias("full_date"))
    return conform(
        cal.select(
            dates.date_key("full_date").alias("date_sk"),
            "full_date",
            F.dayofmonth("full_date").alias("day"),
            F.month("full_date").alias("month"),
            dates.month_name("full_date").alias("month_name"),
            F.quarter("full_date").alias("quarter"),
            F.year("full_date").alias("year"),
            dates.iso_week("full_date").alias("week"),
            dates.weekday_name("full_date").alias("day_of_week"),
            dates.is_weekend("full_date").alias("is_weekend"),
            F.lit(False).alias("is_holiday"),
        ),
        "dim_date",
    )


def calendar_through(spark: SparkSession, last_day: dt.date, start: dt.date = CALENDAR_START) -> DataFrame:
    """The calendar from ``start`` up to and including ``last_day``."""
    return build_dim_date(spark, start, (last_day - start).days + 1)
