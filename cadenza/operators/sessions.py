"""Listening sessions: a listener's plays with no long break between them.

A play opens a session if the one before it started ``gap`` or longer ago. This is
decided within each listener and day first, and the pieces of each day are then
joined over midnight in the same way. Pieces of a day start at least ``gap``
apart, so even the busiest listener has few of them, whatever the number of plays.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from cadenza.functions.keys import business_key
from cadenza.schemas import USER_PREFIX

GAP = dt.timedelta(minutes=30)


def _join_close(pieces: DataFrame, keys: list[str], gap: dt.timedelta) -> DataFrame:
    """Join pieces of a session (``started_at`` to ``last_played_at``) less than ``gap`` apart, within ``keys``."""
    order = Window.partitionBy(*keys).orderBy("started_at", "last_played_at")
    opens = F.coalesce(F.col("started_at") >= F.lag("last_played_at").over(order) + F.lit(gap), F.lit(True))
    numbered = pieces.withColumn("opens", opens.cast("int")).withColumn("session", F.sum("opens").over(order))
    sums = [F.sum(c).alias(c) for c in ("plays", "skipped", "seconds")]
    return numbered.groupBy(*keys, "session").agg(F.min("started_at").alias("started_at"), F.max("last_played_at").alias("last_played_at"), *sums).drop("session")


def listening_sessions(plays: DataFrame, gap: dt.timedelta = GAP, tasks: int | None = None) -> DataFrame:
    """One row per session of ``plays`` (judged plays that are facts, each once).

    ``tasks`` is how many share the work; see :func:`cadenza.session.tasks_for`.

    ``seconds`` leaves out plays without a listening time, and is NULL if none has one.
    """
    at = F.col("played_at")
    # Dealt by day too, so that no task holds all plays of a busy listener.
    deal = lambda rows, *keys: rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)
    plays = deal(plays.select("user_no", "play_date", "played_at", "was_skipped", "listened_seconds"), "user_no", "play_date")
    # Plays at one moment are one piece, so copies of a busy moment combine before they are ordered.
    moments = plays.groupBy("user_no", "play_date", at.alias("started_at"), at.alias("last_played_at")).agg(
        F.count("*").alias("plays"), F.count_if("was_skipped").alias("skipped"), F.sum(F.col("listened_seconds").cast("long")).alias("seconds")
    )
    of_days = _join_close(moments, ["user_no", "play_date"], gap).drop("play_date")
    found = _join_close(deal(of_days, "user_no"), ["user_no"], gap)
    return found.select(business_key(USER_PREFIX, "user_no").alias("user_id"), "started_at", "last_played_at", "plays", "skipped", "seconds")
