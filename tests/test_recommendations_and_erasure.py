"""Recommended tracks, and listeners who ask to be forgotten."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cadenza.operators import recommendations
from cadenza.plans import queries
from cadenza.sources.raw import read_sources

DAY = dt.date(2024, 1, 1)


def recommend(spark, plays, k=10):
    """Recommendations from (listener, track) pairs; every listener has two versions."""
    people, tracks = {u for u, _ in plays}, {t for _, t in plays}
    dim_user = spark.createDataFrame([(2 * u + v, f"USR-{u}") for u in people for v in (0, 1)], "user_sk int, user_id string")
    dim_track = spark.createDataFrame([(t, f"TRK-{t}") for t in tracks], "track_sk int, track_id string")
    facts = spark.createDataFrame([(2 * u + i % 2, t, 20231231) for i, (u, t) in enumerate(plays)] + [(2 * plays[0][0], 10**6, 20240101)], "user_sk int, track_sk int, date_sk int")
    found = defaultdict(list)
    for r in recommendations.recommend_tracks(facts, dim_user, dim_track, DAY, k).orderBy("user_id", "ranking").collect():
        found[int(r["user_id"][4:])].append((r["ranking"], int(r["track_id"][4:]), r["score"]))
    return found


def test_groups_that_share_no_track_get_their_own(spark):
    # Made-up plays: 120 listeners of tracks 0 to 199 and 260 of tracks 200 to 999, few of which are played by many.
    rng = random.Random(3)
    pick = lambda low, size: {low + int(size * rng.random() ** 2) for _ in range(40)}
    plays = [(u, t) for u in range(380) for t in (pick(0, 200) if u < 120 else pick(200, 800))]
    found = recommend(spark, plays)
    assert sum((u < 120) == (t < 200) for u, rows in found.items() for _, t, _ in rows) >= 0.95 * 3800
    heard = set(plays)
    for u in range(380):
        ranks, tracks, scores = zip(*found[u])
        assert ranks == tuple(range(1, 11)) and len(set(tracks)) == 10 and not heard & {(u, t) for t in tracks}
        assert list(scores) == sorted(scores, reverse=True)


def test_listeners_of_nearly_everything_get_the_rest(spark):
    # Made-up plays: too few listeners for groups, so the lists follow popularity.
    plays = [(1, t) for t in range(12)] + [(2, t) for t in range(0, 12, 2)] + [(3, t) for t in (0, 1, 2, 11)] + [(3, 0)]
    found, listeners = recommend(spark, plays, k=5), Counter(t for _, t in set(plays))
    assert set(found) == {2, 3}
    for u, rows in found.items():
        want = sorted(set(range(12)) - {t for v, t in plays if v == u}, key=lambda t: (-listeners[t], t))[:5]
        assert [t for _, t, _ in rows] == want


def test_recommended_tracks_are_played_later(spark, data_root):
    src = read_sources(spark, f"{data_root}/sf0.01")
    facts = src.plays.join(src.listeners, "user_no").select(F.concat(F.lit("USR-"), F.lpad(F.col("user_no").cast("string"), 4, "0")), "user_no", "track_no", F.to_date("played_at") >= queries.LEARN_BEFORE)
    early, late = defaultdict(set), defaultdict(set)
    for _, user, track, is_late in facts.collect():
        (late if is_late else early)[user].add(track)
    listeners = Counter(t for own in early.values() for t in own)
    popular = sorted(listeners, key=lambda t: (-listeners[t], t))
    plain = sum(len(set([t for t in popular if t not in own][:10]) & late[u]) for u, own in early.items())
    found = queries.recommend_tracks(spark, f"{data_root}/sf0.01").collect()
    hits = sum(int(r["track_id"][4:]) in late[int(r["user_id"][4:])] for r in found)
    assert hits >= 0.9 * plain - 3 * plain**0.5 and plain > 0


ERASED = """
    SELECT l.user_no, count(*) FILTER (f.played_at IS NOT NULL) > 0 AS played
    FROM listeners l LEFT JOIN plays f ON f.user_no = l.user_no WHERE l.user_no % 10 = 0 GROUP BY 1
"""
