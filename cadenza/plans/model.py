"""The whole warehouse built from raw sources as lazy DataFrames.

:func:`build_model` is the single place that wires the builders together:
the calendar, artists, tracks, the type-2 users, the judged plays, facts and
rejects. Nothing is written here; :mod:`cadenza.plans.refresh` checks and
stores the result, and the reports read it directly.

The judged plays are the expensive part (copy merging plus the track and
version lookups) and feed the facts, the rejects and the reconciliation, so
they are written once to a scratch folder and read from there; losing an
executor does not lose them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from cadenza.operators import calendar, dimensions, facts, scd2
from cadenza.schemas import CALENDAR_START, DEFAULT_HORIZON
from cadenza.session import Staged
from cadenza.sources.raw import Sources


@dataclass
class Model:
    dim_date: DataFrame
    dim_artist: DataFrame
    dim_track: DataFrame
    dim_user: DataFrame
    change_outcomes: DataFrame
    judged_plays: DataFrame
    fact_streams: DataFrame
    rejected_plays: DataFrame
    staged: Staged | None = None

    def release(self) -> None:
        for df in (self.dim_artist, self.dim_track, self.dim_user, self.fact_streams):
            df.unpersist()
        if self.staged:
            self.staged.remove()


def build_dimensions(sources: Sources, horizon: dt.date = DEFAULT_HORIZON, *, persist: bool = True):
    """Artist, track and user dimensions plus the judged change feed."""
    level = StorageLevel.MEMORY_AND_DISK
    dim_artist = dimensions.build_dim_artist(sources.artists)
    if persist:
        dim_artist = dim_artist.persist(level)
    dim_track = dimensions.build_dim_track(sources.tracks, dim_artist)
    dim_user, outcomes = scd2.build_dim_user_with_outcomes(sources.listeners, sources.region_changes, horizon)
    if persist:
        dim_track = dim_track.persist(level)
        dim_user = dim_user.persist(level)
    return dim_artist, dim_track, dim_user, outcomes


def judge_all_plays(sources: Sources, dim_user: DataFrame, dim_track: DataFrame, horizon: dt.date) -> DataFrame:
    return facts.judge_plays(
        facts.distinct_plays(sources.plays),
        facts.version_index(dim_user),
        dimensions.track_keys(dim_track),
        horizon,
    )


def build_model(
    spark: SparkSession,
    sources: Sources,
    *,
    horizon: dt.date = DEFAULT_HORIZON,
    calendar_start: dt.date = CALENDAR_START,
    persist: bool = True,
) -> Model:
    """Build every warehouse table from ``sources``; the calendar runs through ``horizon``."""
    dim_artist, dim_track, dim_user, outcomes = build_dimensions(sources, horizon, persist=persist)
    judged = judge_all_plays(sources, dim_user, dim_track, horizon)
    staged = Staged(judged, "judged-plays") if persist else None
    if staged:
        judged = staged.rows
    fact_streams = facts.fact_rows(judged)
    if persist:
        fact_streams = fact_streams.persist(StorageLevel.MEMORY_AND_DISK)
    return Model(
        dim_date=calendar.calendar_through(spark, horizon, calendar_start),
        dim_artist=dim_artist,
        dim_track=dim_track,
        dim_user=dim_user,
        change_outcomes=outcomes,
        judged_plays=judged,
        fact_streams=fact_streams,
        rejected_plays=facts.rejected_rows(judged),
        staged=staged,
    )
