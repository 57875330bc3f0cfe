"""The play fact table and its quarantine.

A play id may arrive several times; the copy with the earliest
``ingested_at`` is the play. A play becomes a fact when its track is known,
its listener has a type-2 version valid on the play date and the date is on
or before the load horizon; every other play is rejected with the reasons
that apply.

Scale notes:

* Copies are merged by an aggregate (``min_by``) that combines map-side, so
  a play id repeated many times never lands whole in one task. It sorts all rows
  of a task, so many plays are first dealt among as many tasks as their number asks for.
* The version lookup joins each play to *one* row per listener holding that
  listener's versions as an array, then picks the version covering the play
  date with a higher-order ``filter``. The join has no range condition and
  no fan-out, a listener's array is bounded by the days in the load span,
  and the same join tells whether the listener exists at all.
* Tables of up to ``LOOKUP_ROWS`` tracks or listeners are sent to every executor,
  so that plays are neither shuffled nor sorted to be looked up. Larger ones are
  joined by a shuffle, in which adaptive execution splits skewed partitions (one
  track may carry a tenth of all plays).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from cadenza.functions.dates import date_key, play_date
from cadenza.operators.surrogate import assign_dense_keys
from cadenza.schemas import DEFAULT_HORIZON
from cadenza.session import tasks_for

PLAY_FIELDS = ["user_no", "track_no", "played_at", "listened_seconds", "was_skipped", "device_type", "ingested_at"]

#: Rows of a lookup table that fit every executor's memory (about 150 bytes for a listener's versions).
LOOKUP_ROWS = 2_000_000


def distinct_plays(plays: DataFrame, fields: Sequence[str] = PLAY_FIELDS) -> DataFrame:
    """One row per ``play_id``: ``fields`` of its earliest-ingested copy, plus ``copies`` (rows seen)."""
    first = F.min_by(F.struct(*fields), F.col("ingested_at"))
    tasks = tasks_for(plays)
    if tasks > plays.sparkSession.sparkContext.defaultParallelism:
        # By arrival too, so that the copies of one play are spread out.
        plays = plays.repartition(tasks, "play_id", "ingested_at")
    merged = plays.groupBy("play_id").agg(first.alias("_p"), F.count(F.lit(1)).alias("copies"))
    return merged.select("play_id", *[F.col(f"_p.{c}").alias(c) for c in fields], "copies")


def version_index(dim_user: DataFrame) -> DataFrame:
    """One row per listener (``user_no``) with the array of its versions' validity and key."""
    return dim_user.groupBy("user_no").agg(
        F.collect_list(F.struct("valid_from", "valid_to", "user_sk")).alias("versions")
    )


def lookup(table: DataFrame) -> DataFrame:
    """``table`` for a join with plays: adaptive execution alone would have shuffled the plays before it knows that the table is small."""
    return F.broadcast(table) if table.count() <= LOOKUP_ROWS else table


def judge_plays(
    plays: DataFrame,
    versions: DataFrame,
    track_keys: DataFrame,
    horizon: dt.date = DEFAULT_HORIZON,
) -> DataFrame:
    """Resolve distinct plays against the dimensions and flag why a play cannot load.

    ``plays`` holds one row per play id (see :func:`distinct_plays`);
    ``versions`` comes from :func:`version_index`; ``track_keys`` maps
    ``track_no -> track_sk``. Adds ``play_date, user_sk, track_sk, date_sk``,
    the four reject flags and ``is_fact``.
    """
    d = F.col("play_date")
    covering = F.filter("versions", lambda v: (v["valid_from"] <= d) & (d < v["valid_to"]))
    resolved = (
        plays.withColumn("play_date", play_date("played_at"))
        .join(lookup(track_keys), "track_no", "left")
        .join(lookup(versions), "user_no", "left")
        .withColumn("user_sk", F.get(covering, 0)["user_sk"])
    )
    unknown_user = F.col("versions").isNull()
    unknown_track = F.col("track_sk").isNull()
    after_horizon = d > F.lit(horizon)
    no_version = F.col("versions").isNotNull() & F.col("user_sk").isNull()
    return resolved.select(
        *[c for c in resolved.columns if c != "versions"],
        date_key(d).alias("date_sk"),
        unknown_user.alias("unknown_user"),
        unknown_track.alias("unknown_track"),
        F.coalesce(after_horizon, F.lit(False)).alias("after_horizon"),
        no_version.alias("no_version"),
        (~unknown_track & F.col("user_sk").isNotNull() & (d <= F.lit(horizon))).alias("is_fact"),
    )


def fact_rows(judged: DataFrame, *, start: int = 1) -> DataFrame:
    """Facts of judged plays, ``stream_sk`` numbered from ``start`` by ascending ``play_id``.

    Keeps ``play_id`` as a trailing column for the load ledger.
    """
    facts = judged.where(F.col("is_fact"))
    keyed = assign_dense_keys(facts, "play_id", "stream_sk", start=start, key_type="long")
    return keyed.select(
        "stream_sk",
        "user_sk",
        "track_sk",
        "date_sk",
        "listened_seconds",
        F.lit(1).alias("play_count"),
        "was_skipped",
        "device_type",
        "play_id",
    )


REJECT_REASONS = ["unknown_user", "unknown_track", "after_horizon", "no_version"]
REJECT_FIELDS = ["play_id", "user_no", "track_no", "play_date", *REJECT_REASONS]


def rejected_rows(judged: DataFrame) -> DataFrame:
    """The quarantine: distinct plays that did not become facts, with their flags and measures."""
    return judged.where(~F.col("is_fact")).select(*REJECT_FIELDS, "listened_seconds", "was_skipped", "device_type")


def judge_again(rejected: DataFrame, versions: DataFrame, track_keys: DataFrame, horizon: dt.date = DEFAULT_HORIZON) -> DataFrame:
    """Quarantined plays (see :func:`rejected_rows`) judged against newer dimensions."""
    plays = rejected.drop(*REJECT_REASONS).withColumnRenamed("play_date", "played_at")
    return judge_plays(plays, versions, track_keys, horizon)


def reconcile(judged: DataFrame) -> DataFrame:
    """One-row reconciliation of the plays feed with the load."""
    rejected = ~F.col("is_fact")
    return judged.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("input_rows"),
        F.count(F.lit(1)).alias("distinct_plays"),
        F.count_if(F.col("is_fact")).alias("facts"),
        F.count_if(rejected).alias("rejected"),
        F.count_if(rejected & F.col("unknown_user")).alias("unknown_user"),
        F.count_if(rejected & F.col("unknown_track")).alias("unknown_track"),
        F.count_if(rejected & F.col("after_horizon")).alias("after_horizon"),
        F.count_if(rejected & F.col("no_version")).alias("no_version"),
    )
