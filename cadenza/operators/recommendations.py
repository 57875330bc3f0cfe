"""Tracks that a listener hasn't played yet but may like.

Listeners are put into groups of like taste: implicit matrix factorisation places
each of them by the tracks they play, and k-means divides the places. Every group
has one list of all tracks, ordered by the share of listeners who play them, where
the other groups count by how much their listening resembles the group's own. So
groups with nothing in common don't influence each other, and where all listeners
are alike, the lists come to overall popularity.

A listener gets the first tracks of the group's list that they haven't played.
These are found from the gaps between the places of the tracks they have played,
so no listener is ever compared with all tracks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window, functions as F

from cadenza.functions.dates import date_key
from cadenza.session import checkpoint_root

#: Groups of taste at most, and how many listeners a group should have for its shares to mean something.
MOST_GROUPS, LISTENERS_PER_GROUP = 16, 50
RANK, ROUNDS = 16, 8


def tracks_heard(facts: DataFrame, dim_user: DataFrame, before: dt.date) -> DataFrame:
    """``listener``, ``track_sk`` and ``plays`` before a day; a listener is the lowest ``user_sk`` of all their versions."""
    first = dim_user.groupBy("user_id").agg(F.min("user_sk").alias("listener"))
    versions = dim_user.select("user_id", "user_sk").join(first, "user_id").select("user_sk", "listener")
    plays = facts.where(F.col("date_sk") < date_key(before)).groupBy("user_sk", "track_sk").agg(F.count(F.lit(1)).alias("plays"))
    return plays.join(versions, "user_sk").groupBy("listener", "track_sk").agg(F.sum("plays").alias("plays"))


def taste_groups(heard: DataFrame, groups: int) -> DataFrame:
    """``listener`` and ``taste``, the number of the listener's group from 0."""
    if groups == 1:
        return heard.select("listener", F.lit(0).alias("taste")).distinct()
    rated = heard.select("listener", "track_sk", F.log1p("plays").cast("float").alias("rating"))
    als = ALS(rank=RANK, maxIter=ROUNDS, implicitPrefs=True, alpha=10.0, userCol="listener", itemCol="track_sk", ratingCol="rating", seed=1)
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    places = als.fit(rated).userFactors.select(F.col("id").alias("listener"), array_to_vector(F.transform("features", lambda x: x / F.greatest(length, F.lit(1e-9)))).alias("features")).checkpoint()
    found = KMeans(k=groups, seed=1, predictionCol="taste").fit(places).transform(places)
    return found.select("listener", "taste")


def _shares(heard: DataFrame, tastes: DataFrame, groups: int) -> DataFrame:
    """For every group and track: ``taste``, ``track_sk``, ``score`` and ``listeners`` (of all groups)."""
    own = [F.count_if(F.col("taste") == g).cast("double").alias(f"n{g}") for g in range(groups)]
    tracks = heard.join(tastes, "listener").groupBy("track_sk").agg(*own).checkpoint()
    n = [F.col(f"n{g}") for g in range(groups)]
    products = tracks.agg(*(F.sum(n[a] * n[b]) for a in range(groups) for b in range(a + 1))).first()
    sizes = dict(tastes.groupBy("taste").count().collect())
    at = lambda a, b: products[max(a, b) * (max(a, b) + 1) // 2 + min(a, b)]
    lists = []
    for a in range(groups):
        likeness = [at(a, b) / (at(a, a) * at(b, b)) ** 0.5 if at(a, b) else 0.0 for b in range(groups)]
        people = sum(w * sizes.get(b, 0) for b, w in enumerate(likeness)) or 1.0
        lists.append(F.struct(F.lit(a).alias("taste"), (sum(c * w for c, w in zip(n, likeness)) / people).alias("score")))
    return tracks.select("track_sk", sum(n).alias("listeners"), F.inline(F.array(*lists)))


def _ranked(shares: DataFrame) -> DataFrame:
    """``taste``, ``place`` (from 1), ``track_sk`` and ``score``; numbered in parts, so no task sorts a whole list."""
    order = ["taste", F.desc("score"), F.desc("listeners"), "track_sk"]
    sorted_rows = shares.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    rows = sorted_rows.withColumn("part", F.shiftright("at", 33))
    parts = rows.groupBy("taste", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("taste").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("taste", "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    return rows.join(parts, ["taste", "part"]).select("taste", (F.col("at") - F.col("first") + F.col("earlier") + 1).alias("place"), "track_sk", "score")


def recommend_tracks(facts: DataFrame, dim_user: DataFrame, dim_track: DataFrame, before: dt.date, k: int = 10) -> DataFrame:
    """The ``k`` best new tracks for every listener with plays before a day, learnt from those plays alone.

    Returns ``user_id``, ``ranking`` (from 1, no ties), ``track_id`` and ``score``,
    the share of like-minded listeners who play the track. Only tracks that someone
    played before that day are recommended; a listener who has played nearly all of
    them gets what is left. ``facts`` needs ``user_sk``, ``track_sk`` and ``date_sk``.
    """
    checkpoint_root(facts.sparkSession)
    heard = tracks_heard(facts, dim_user, before).checkpoint()
    people, tracks = heard.agg(F.count_distinct("listener"), F.count_distinct("track_sk")).first()
    groups = max(1, min(MOST_GROUPS, people // LISTENERS_PER_GROUP))
    tastes = taste_groups(heard, groups).checkpoint()
    lists = _ranked(_shares(heard, tastes, groups)).checkpoint()
    played = heard.join(tastes, "listener").join(lists, ["taste", "track_sk"]).select("listener", "taste", "place")
    start = tastes.select("listener", "taste", F.lit(0).cast("long").alias("place"))
    order = Window.partitionBy("listener").orderBy("place")
    gaps = start.unionByName(played).select("listener", "taste", "place", (F.row_number().over(order) - 1).alias("known"), F.lead("place", 1, tracks + 1).over(order).alias("next"))
    last = F.least(F.col("next") - 1, F.col("known") + k)
    places = gaps.where(F.col("place") < last).select("listener", "taste", "known", F.explode(F.sequence(F.col("place") + 1, last)).alias("place"))
    found = places.join(lists, ["taste", "place"]).select("listener", (F.col("place") - F.col("known")).cast("int").alias("ranking"), "track_sk", "score")
    users = dim_user.select(F.col("user_sk").alias("listener"), "user_id")
    return found.join(users, "listener").join(dim_track.select("track_sk", "track_id"), "track_sk").select("user_id", "ranking", "track_id", "score")
