"""Sessions, audiences, listening times and catalog tables."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from cadenza.operators import checks, sessions
from cadenza.plans import catalog, queries
from cadenza.sources.raw import read_sources
from conftest import canonical

DAY = dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def small(spark, data_root):
    return read_sources(spark, f"{data_root}/sf0.001")


@pytest.fixture()
def folder(spark):
    return tempfile.mkdtemp(prefix="wh-", dir=spark.conf.get("spark.checkpoint.dir"))


def test_sessions_equal_a_plain_loop(spark):
    # Made-up plays: a busy listener, breaks of exactly half an hour, several plays at one moment.
    rng, at, plays = random.Random(1), dt.datetime(2024, 1, 1, 22), []
    for _ in range(3000):
        at += rng.choice([dt.timedelta(0), dt.timedelta(minutes=3), dt.timedelta(minutes=30), dt.timedelta(minutes=29, seconds=59), dt.timedelta(hours=9)])
        plays.append((rng.choice([1, 1, 1, 2]), at, rng.choice([None, 5, -1]), rng.choice([None, True, False])))
    want = []
    for user in (1, 2):
        own, last = [], None
        for _, at, seconds, skipped in (p for p in plays if p[0] == user):
            if last is None or at - last >= dt.timedelta(minutes=30):
                own.append([f"USR-000{user}", at, at, 0, 0, None])
            s, last = own[-1], at
            s[2:5] = at, s[3] + 1, s[4] + bool(skipped)
            s[5] = s[5] if seconds is None else (s[5] or 0) + seconds
        want += own
    rng.shuffle(plays)
    rows = spark.createDataFrame(plays, "user_no long, played_at timestamp_ntz, listened_seconds int, was_skipped boolean")
    found = sessions.listening_sessions(rows.withColumn("play_date", F.to_date("played_at")))
    assert canonical(found.collect()) == canonical(want)


def planned(rows) -> list[str]:
    """The physical plan, a line for each step from the last to the first."""
    return rows._jdf.queryExecution().executedPlan().toString().splitlines()


PLAYS = "user_no long, play_date date, played_at timestamp_ntz, listened_seconds int, was_skipped boolean, artist_id string"


def test_plays_of_a_busy_listener_are_dealt_by_day(spark):
    plays = spark.createDataFrame([], PLAYS).repartition(8, "user_no")
    dealt = [line for line in planned(sessions.listening_sessions(plays, tasks=40)) if "Exchange hashpartitioning(user_no" in line]
    assert any("play_date" in line and ", 40)" in line for line in dealt)


@pytest.fixture(scope="module")
def stored(spark, data_root):
    """Catalog tables in a database of their own."""
    spark.sql("CREATE DATABASE IF NOT EXISTS catalog_test")
    spark.sql("USE catalog_test")
    for view in catalog.TABLES:  # other tests may have left views of these names
        spark.catalog.dropTempView(view)
    yield canonical(queries.catalog_warehouse(spark, f"{data_root}/sf0.001").collect())
    spark.sql("USE default")


def test_catalog_tables_can_be_created_again(spark, data_root, stored):
    assert canonical(queries.catalog_warehouse(spark, f"{data_root}/sf0.001").collect()) == stored
    named = spark.sql("SELECT count(*) FROM fact_streams JOIN dim_track USING (track_sk) JOIN dim_user USING (user_sk)").first()[0]
    assert named == spark.table("fact_streams").count() > 0


def test_facts_join_their_listeners_where_they_lie(spark, stored):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = spark.table("fact_streams").join(spark.table("dim_user"), "user_sk")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_loads_into_the_catalog_are_checked_first(spark, stored):
    before = spark.table("dim_user").count()
    top = spark.table("dim_user").agg(F.max("user_sk")).first()[0]
    row = lambda key, start: spark.createDataFrame([(start, key, "USR-x")], "valid_from date, user_sk int, user_id string")
    for bad in (row(None, DAY), row(top, DAY), row(top + 1, None), row(top + 1, DAY).union(row(top + 1, DAY)), row(top + 1, DAY).withColumn("is_current", F.lit(None).cast("boolean"))):
        with pytest.raises(checks.LoadCheckError):
            catalog.append(bad, "dim_user")
    assert spark.table("dim_user").count() == before
    catalog.append(row(top + 1, DAY), "dim_user")
    new = spark.table("dim_user").where(F.col("user_sk") == top + 1).first()
    assert (new["valid_from"], new["valid_to"], new["is_current"], new["user_id"], new["name"]) == (DAY, dt.date(9999, 12, 31), True, "USR-x", None)
