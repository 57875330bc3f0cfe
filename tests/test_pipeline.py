"""Stored warehouse: refresh, refusal, incremental loads, streaming restarts and plan shape."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cadenza.operators import checks, facts, reports
from cadenza.plans import queries, refresh
from cadenza.plans.model import build_model
from cadenza.schemas import SOURCE_SCHEMAS, columns
from cadenza.sources.raw import read_sources


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module")
def small(spark, data_root):
    return read_sources(spark, f"{data_root}/sf0.001")


def test_facts_plus_rejects_cover_each_play_once(spark, small):
    model = build_model(spark, small)
    ids = model.fact_streams.select("play_id").unionByName(model.rejected_plays.select("play_id"))
    assert ids.count() == ids.distinct().count() == small.plays.select("play_id").distinct().count()
    assert model.rejected_plays.where(
        ~(F.col("unknown_user") | F.col("unknown_track") | F.col("after_horizon") | F.col("no_version"))
    ).count() == 0
    model.release()


def _write_feed_parts(spark, plays, folder, parts):
    """Split a plays table by arrival time into ``parts`` files of a feed folder."""
    bounds = plays.select(F.percentile_approx(F.unix_micros(F.col("ingested_at").cast("timestamp")), [i / parts for i in range(1, parts)])).first()[0]
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        t = F.unix_micros(F.col("ingested_at").cast("timestamp"))
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (t >= edges[i])
        if edges[i + 1] is not None:
            cond = cond & (t < edges[i + 1])
        path = f"{folder}/part-{i}"
        plays.where(cond).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_report_plan_shape(spark, data_root):
    plan = queries.top_artists_by_hours(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    for slow in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert slow not in plan


def test_source_scan_prunes_columns(spark, data_root):
    df = checks.orphan_keys(*[read_sources(spark, f"{data_root}/sf0.001").__getattribute__(n) for n in SOURCE_SCHEMAS])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_no:bigint>" in plan
    assert "played_at" not in plan


def test_judged_plays_are_stored_until_the_model_is_released(spark, small):
    model = build_model(spark, small)
    files = [Path(f.removeprefix("file://")) for f in model.judged_plays.inputFiles()]
    assert files and all(f.parent.name.startswith("judged-plays-") and f.exists() for f in files)
    assert not model.judged_plays.storageLevel.useMemory
    model.release()
    assert not any(f.parent.exists() for f in files)


def test_judged_plays_have_one_row_per_play(spark, small):
    model = build_model(spark, small)
    judged = facts.judge_plays(
        facts.distinct_plays(small.plays), facts.version_index(model.dim_user),
        model.dim_track.select("track_no", "track_sk"),
    )
    assert judged.count() == judged.select("play_id").distinct().count()
    model.release()


def test_plays_stay_where_they_are_while_they_are_looked_up(spark, small, monkeypatch):
    model = build_model(spark, small, persist=False)
    judge = lambda: facts.judge_plays(facts.distinct_plays(small.plays), facts.version_index(model.dim_user), model.dim_track.select("track_no", "track_sk"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sent = judge().select("play_id", "user_sk", "track_sk", "is_fact")
        assert sent._jdf.queryExecution().executedPlan().toString().count("BroadcastHashJoin") >= 2
        # Tables too large to be sent give the same rows by a shuffle.
        monkeypatch.setattr(facts, "LOOKUP_ROWS", 0)
        shuffled = judge().select(*sent.columns)
        assert "SortMergeJoin" in shuffled._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(str, sent.collect())) == sorted(map(str, shuffled.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_copy_merge_combines_before_the_shuffle(spark, small):
    plan = facts.distinct_plays(small.plays)._jdf.queryExecution().executedPlan().toString()
    assert "partial_min_by" in plan and plan.index("Exchange") < plan.index("partial_min_by")


def test_many_plays_are_dealt_before_their_copies_are_sorted(spark, small, monkeypatch):
    expected = _rows(facts.distinct_plays(small.plays))
    monkeypatch.setattr("cadenza.session.TASK_ROWS", 100)
    dealt = facts.distinct_plays(small.plays)
    plan = dealt._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(play_id" in plan[plan.index("partial_min_by") :]
    assert _rows(dealt) == expected


def test_weekly_sums_shuffle_only_groups_of_artists(spark):
    """Plays are summed by artist and region before the first shuffle; it once moved a row for each listener and track."""
    played = spark.createDataFrame([(1, 1, 60, 2024, 24), (1, 1, None, 2024, 24), (2, 2, 30, 2024, 24)], "user_sk int, track_sk int, listened_seconds int, year int, week int")
    users = spark.createDataFrame([(1, "North", True), (2, "South", False)], "user_sk int, region string, is_current boolean")
    tracks = spark.createDataFrame([(1, 5), (2, 5)], "track_sk int, artist_sk int")
    artists = spark.createDataFrame([(5, "A")], "artist_sk int, artist_name string")
    sums = lambda current: reports.seconds_by_artist_region(played, tracks, artists, users, current_only=current, period_cols=("year", "week"))
    assert _rows(sums(True)) == [(2024, 24, "A", "North", 60)]
    assert _rows(sums(False)) == [(2024, 24, "A", "North", 60), (2024, 24, "A", "South", 30)]
    plan = sums(False)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("partial_sum") == 1 and "hashpartitioning(user_sk" not in plan


def test_sources_keep_their_declared_types(spark):
    from cadenza.sources.raw import read_source

    folder = tempfile.mkdtemp(prefix="src-", dir=spark.conf.get("spark.checkpoint.dir"))
    # Made-up feed whose key arrives as text: reading it with the declared schema must fail.
    spark.createDataFrame([("7", "A", "MX", "Pop")], "artist_no string, artist_name string, country string, genre string").write.parquet(
        f"{folder}/artists.parquet"
    )
    with pytest.raises(Exception):
        read_source(spark, folder, "artists").collect()


def test_cluster_settings_scale_with_input():
    from cadenza.session import cluster_conf

    small_conf = cluster_conf(10 << 30, executors=10, cores_per_executor=4)
    big_conf = cluster_conf(100 << 40, executors=1000, cores_per_executor=8)
    assert int(small_conf["spark.sql.shuffle.partitions"]) == 80
    assert int(big_conf["spark.sql.shuffle.partitions"]) == (100 << 40) // (2 << 30)


def test_command_line_refresh_and_report(spark, data_root, capsys):
    from cadenza.__main__ import run

    root = tempfile.mkdtemp(prefix="cli-", dir=spark.conf.get("spark.checkpoint.dir"))
    run(spark, ["refresh", "--sources", f"{data_root}/sf0.001", "--warehouse", f"{root}/wh"])
    run(spark, ["report", "--warehouse", f"{root}/wh", "--as-of", "2024-06-12", "--output", f"{root}/report"])
    written = spark.read.parquet(f"{root}/report")
    expected = queries.top_artists_by_hours(spark, f"{data_root}/sf0.001")
    assert _rows(written) == _rows(expected)
    assert "fact_streams" in capsys.readouterr().out
