"""Scalar expressions, the calendar and dense surrogate keys."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cadenza.functions import dates, keys, numbers
from cadenza.operators import calendar
from cadenza.operators.surrogate import assign_dense_keys


def test_hours_round_the_binary_double(spark):
    df = spark.createDataFrame([(522,), (1800,), (-522,), (None,), (359,)], "s int")
    got = [r[0] for r in df.select(numbers.seconds_to_hours("s")).collect()]
    assert got == [0.14, 0.5, -0.14, None, 0.1]


def test_business_keys_pad_but_never_cut(spark):
    df = spark.createDataFrame([(7,), (12345,), (3000000000,)], "n long")
    got = [r[0] for r in df.select(keys.business_key("ART", "n")).collect()]
    assert got == ["ART-0007", "ART-12345", "ART-3000000000"]
    back = [r[0] for r in df.select(keys.business_number("ART", keys.business_key("ART", "n"))).collect()]
    assert back == [7, 12345, 3000000000]


def test_calendar_attributes(spark):
    cal = {r.full_date: r for r in calendar.build_dim_date(spark).collect()}
    assert len(cal) == 1460 and max(cal) == dt.date(2025, 12, 30)
    first = cal[dt.date(2022, 1, 1)]
    assert (first.date_sk, first.week, first.year, first.month_name, first.day_of_week) == (
        20220101, 52, 2022, "January", "Saturday"
    )
    assert first.is_weekend and not first.is_holiday and first.quarter == 1
    assert cal[dt.date(2024, 12, 30)].week == 1 and cal[dt.date(2024, 12, 30)].year == 2024


def test_date_key_round_trip(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),), (dt.date(2025, 12, 31),)], "d date")
    got = df.select(dates.date_key("d").alias("k")).select("k", dates.date_from_key("k").alias("d")).collect()
    assert [tuple(r) for r in got] == [(20240229, dt.date(2024, 2, 29)), (20251231, dt.date(2025, 12, 31))]


def _keys(df):
    return {r.k: r.sk for r in df.select("k", "sk").collect()}


def test_dense_keys_follow_the_ordering_across_many_ranges(spark):
    rng = random.Random(7)
    values = rng.sample(range(-(10**15), 10**15), 5000) + [2**62, -(2**62)]
    df = spark.createDataFrame([(v,) for v in values], "k long").repartition(13)
    got = _keys(assign_dense_keys(df, "k", "sk", start=101, key_type="long", rows_per_bucket=97))
    assert got == {v: i for i, v in enumerate(sorted(values), 101)}


def test_dense_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 3000).select((F.col("id") * 7919 % 100003).alias("k"))
    a = _keys(assign_dense_keys(df.repartition(3), "k", "sk", rows_per_bucket=50))
    b = _keys(assign_dense_keys(df.repartition(11), "k", "sk", rows_per_bucket=50))
    c = _keys(assign_dense_keys(df.coalesce(1), "k", "sk"))
    assert a == b == c and sorted(a.values()) == list(range(1, 3001))


def test_key_ranges_of_large_tables_fit_a_task(spark, monkeypatch):
    from cadenza.operators import surrogate

    asked = []
    monkeypatch.setattr(surrogate, "_bucket_bounds", lambda df, order_col, rows, buckets: asked.append(rows / buckets) or [])
    assign_dense_keys(spark.range(10**8), "id", "sk")
    assert asked and asked[0] <= 500_000


def test_each_key_range_has_a_task_of_its_own(spark):
    keyed = assign_dense_keys(spark.range(8_000).toDF("k"), "k", "sk", rows_per_bucket=500, min_rows_per_bucket=500)
    spans = keyed.groupBy(F.spark_partition_id()).agg(F.count("*").alias("rows"), (F.max("sk") - F.min("sk") + 1).alias("span")).collect()
    assert len(spans) == 16 and all(r.rows == r.span for r in spans)


def test_dense_keys_of_nothing(spark):
    df = spark.createDataFrame([], "k long")
    assert assign_dense_keys(df, "k", "sk").count() == 0


def test_key_ranges_stay_balanced_on_clustered_keys(spark):
    from cadenza.operators.surrogate import _bucket_bounds, _bucketed

    # Made-up keys: a dense run of 20,000 plus a sparse tail spread over 2**60.
    dense = spark.range(0, 20_000).select(F.col("id").alias("k"))
    sparse = spark.range(0, 2_000).select((F.col("id") * (2**49) + 10**6).alias("k"))
    df = dense.unionByName(sparse)
    bounds = _bucket_bounds(df, "k", df.count(), 16)
    sizes = [r["count"] for r in _bucketed(df, "k", bounds).groupBy("__key_bucket").count().collect()]
    assert max(sizes) <= 2 * (22_000 / 16)


def test_bounds_of_key_ranges_come_from_all_partitions_at_once(spark):
    from cadenza.operators.surrogate import _bucket_bounds

    context = spark.sparkContext
    context.setJobGroup("key-bounds", "bounds of key ranges")
    try:
        assert len(_bucket_bounds(spark.range(0, 3000, 1, 32), "id", 3000, 4)) == 3
        assert len(context.statusTracker().getJobIdsForGroup("key-bounds")) == 1
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)


def test_dense_keys_survive_keys_that_share_a_double(spark):
    # 64-bit keys above 2**53 collide as doubles; ranges merge but the numbering stays exact.
    df = spark.range(0, 3000).select((F.lit(2**60) + F.col("id") * 3).alias("k"))
    got = _keys(assign_dense_keys(df, "k", "sk", key_type="long", rows_per_bucket=100))
    assert got == {2**60 + i * 3: i + 1 for i in range(3000)}


def test_dense_keys_with_more_ranges_than_the_coarse_grid(spark):
    df = spark.range(0, 3000).select((F.col("id") * 7 + 11).alias("k"))
    got = _keys(assign_dense_keys(df, "k", "sk", rows_per_bucket=10))
    assert got == {i * 7 + 11: i + 1 for i in range(3000)}
