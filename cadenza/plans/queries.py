"""Named jobs over a folder of raw feeds: ``job(spark, source_root) -> DataFrame``.

Each job reads the five raw sources under ``source_root`` and returns its
result lazily (jobs that store tables write under the session's shared
checkpoint folder and return what they read back). Parameters that a team
would pin for a scheduled run -- the report date, ``k``, the load horizon,
cut-off times of incremental loads -- are module constants here and keyword
arguments of the operators they call.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from cadenza.operators import calendar, checks, codes, dimensions, facts, recommendations, reports, scd2, sessions
from cadenza.plans import catalog, erasure, refresh
from cadenza.plans.model import build_dimensions, judge_all_plays
from cadenza.schemas import CALENDAR_DAYS, CALENDAR_START, DEFAULT_HORIZON, SOURCE_SCHEMAS, conform
from cadenza.session import checkpoint_root, scratch_dir, tasks_for
from cadenza.sources.raw import read_sources
from cadenza.streaming import plays as stream_plays
from cadenza.streaming import region_changes as stream_changes

REPORT_DATE = dt.date(2024, 6, 12)
REPORT_K = 10
SNAPSHOT_DATE = dt.date(2024, 6, 12)
# An early horizon that cuts through many versions, to inspect loadable windows.
WINDOW_HORIZON = dt.date(2023, 6, 30)
# Incremental scenarios: the warehouse as loaded up to a cut-off, then the rest of the feed.
CHANGES_CUTOFF = dt.datetime(2025, 1, 1)
PLAYS_CUTOFF = dt.datetime(2025, 7, 1)
# Listeners who signed up and tracks released from this day on arrive after their plays.
LATE_ARRIVALS = dt.date(2025, 1, 1)
# Recommendations learn from the plays before this day.
LEARN_BEFORE = dt.date(2025, 10, 1)


# -- dimensions --------------------------------------------------------------

def build_dim_artist(spark: SparkSession, source_root: str) -> DataFrame:
    src = read_sources(spark, source_root)
    return conform(dimensions.build_dim_artist(src.artists), "dim_artist")


def build_dim_track(spark: SparkSession, source_root: str) -> DataFrame:
    src = read_sources(spark, source_root)
    dim_artist = dimensions.build_dim_artist(src.artists)
    return conform(dimensions.build_dim_track(src.tracks, dim_artist), "dim_track")


def build_dim_user_initial(spark: SparkSession, source_root: str) -> DataFrame:
    src = read_sources(spark, source_root)
    return conform(scd2.initial_versions(src.listeners), "dim_user")


def build_dim_user(spark: SparkSession, source_root: str) -> DataFrame:
    src = read_sources(spark, source_root)
    return conform(scd2.build_dim_user(src.listeners, src.region_changes, DEFAULT_HORIZON), "dim_user")


def region_change_outcomes(spark: SparkSession, source_root: str) -> DataFrame:
    src = read_sources(spark, source_root)
    return scd2.region_change_outcomes(src.listeners, src.region_changes, DEFAULT_HORIZON).select(
        "change_seq", "user_no", "outcome", F.col("new_user_sk").cast("int")
    )


def users_as_of(spark: SparkSession, source_root: str) -> DataFrame:
    src = read_sources(spark, source_root)
    dim_user = scd2.build_dim_user(src.listeners, src.region_changes, DEFAULT_HORIZON)
    return scd2.users_as_of(dim_user, SNAPSHOT_DATE)


def active_validity_windows(spark: SparkSession, source_root: str) -> DataFrame:
    src = read_sources(spark, source_root)
    dim_user = scd2.build_dim_user(src.listeners, src.region_changes, DEFAULT_HORIZON)
    return scd2.active_validity_windows(dim_user, WINDOW_HORIZON)


# -- facts -------------------------------------------------------------------

def _judged_once(spark: SparkSession, source_root: str):
    """The track dimension and the judged plays, for jobs that read these once."""
    src = read_sources(spark, source_root)
    _, dim_track, dim_user, _ = build_dimensions(src, DEFAULT_HORIZON, persist=False)
    return dim_track, judge_all_plays(src, dim_user, dim_track, DEFAULT_HORIZON)


def _judged(spark: SparkSession, source_root: str):
    """The track dimension and the judged plays.

    Keying reads the judged plays several times, so they are written once to
    the shared checkpoint folder (a reliable checkpoint: it survives executor
    loss and, unlike a cache, is not silently shared with later jobs).
    """
    checkpoint_root(spark)
    dim_track, judged = _judged_once(spark, source_root)
    return dim_track, judged.checkpoint()


def build_fact_streams(spark: SparkSession, source_root: str) -> DataFrame:
    _, judged = _judged(spark, source_root)
    return conform(facts.fact_rows(judged), "fact_streams")


def play_reconciliation(spark: SparkSession, source_root: str) -> DataFrame:
    _, judged = _judged_once(spark, source_root)
    return facts.reconcile(judged)


def listen_time_violations(spark: SparkSession, source_root: str) -> DataFrame:
    dim_track, judged = _judged(spark, source_root)
    return checks.listen_time_violations(facts.fact_rows(judged), dim_track)


def fact_dates_outside_calendar(spark: SparkSession, source_root: str) -> DataFrame:
    _, judged = _judged_once(spark, source_root)
    default_calendar = calendar.build_dim_date(spark, CALENDAR_START, CALENDAR_DAYS)
    return checks.dates_outside_calendar(judged.where("is_fact"), default_calendar)


# -- checks on raw sources ---------------------------------------------------

def source_key_violations(spark: SparkSession, source_root: str) -> DataFrame:
    from cadenza.schemas import SOURCE_KEYS

    src = read_sources(spark, source_root)
    return checks.all_key_violations({name: (getattr(src, name), key) for name, key in SOURCE_KEYS.items()})


def domain_violations(spark: SparkSession, source_root: str) -> DataFrame:
    src = read_sources(spark, source_root)
    return checks.domain_violations(src.artists, src.tracks, src.listeners, src.plays)


def standardize_codes(spark: SparkSession, source_root: str) -> DataFrame:
    """Store the five feeds with variant spellings replaced by their codes; returns the mapping."""
    src = read_sources(spark, source_root)
    folder = scratch_dir(spark, "standard-feeds")
    for name in SOURCE_SCHEMAS:
        codes.standardize(getattr(src, name), name).write.parquet(f"{folder}/{name}.parquet")
    return codes.code_mapping({name: getattr(src, name) for name in codes.CODED_COLUMNS})


def orphan_keys(spark: SparkSession, source_root: str) -> DataFrame:
    src = read_sources(spark, source_root)
    return checks.orphan_keys(src.artists, src.tracks, src.listeners, src.region_changes, src.plays)


def scd2_integrity(spark: SparkSession, source_root: str) -> DataFrame:
    """Type-2 invariants of the dimension as built (no rows when it is sound)."""
    src = read_sources(spark, source_root)
    return checks.scd2_integrity_violations(scd2.build_dim_user(src.listeners, src.region_changes))


# -- reports -----------------------------------------------------------------

REPORT_FIELDS = ["user_no", "track_no", "played_at", "listened_seconds"]


def _report_inputs(spark: SparkSession, source_root: str, as_of: dt.date | None = None):
    """Facts (unkeyed: the report never reads ``stream_sk``) and the dimensions it joins.

    With ``as_of``, plays of other weeks are left out before copies are merged;
    copies of a play differ only in when they arrived.
    """
    src = read_sources(spark, source_root)
    plays = src.plays if as_of is None else src.plays.where(reports.played_in_period(F.col("played_at"), as_of))
    # Not persisted: the result is returned lazily, so nothing could release it.
    dim_artist, dim_track, dim_user, _ = build_dimensions(src, DEFAULT_HORIZON, persist=False)
    merged = facts.distinct_plays(plays, REPORT_FIELDS)
    judged = facts.judge_plays(merged, facts.version_index(dim_user), dimensions.track_keys(dim_track), DEFAULT_HORIZON)
    fact_rows = judged.where("is_fact")
    dim_date = calendar.calendar_through(spark, DEFAULT_HORIZON)
    return fact_rows, dim_date, dim_track, dim_artist, dim_user


def top_artists_by_hours(spark: SparkSession, source_root: str) -> DataFrame:
    return reports.top_artists_by_hours(*_report_inputs(spark, source_root, REPORT_DATE), REPORT_DATE, REPORT_K)


def top_artists_by_play_region(spark: SparkSession, source_root: str) -> DataFrame:
    return reports.top_artists_by_hours(
        *_report_inputs(spark, source_root, REPORT_DATE), REPORT_DATE, REPORT_K, current_only=False
    )


def top_artists_weekly_history(spark: SparkSession, source_root: str) -> DataFrame:
    return reports.top_artists_weekly_history(*_report_inputs(spark, source_root), REPORT_K)


def signup_cohort_retention(spark: SparkSession, source_root: str) -> DataFrame:
    """Of the listeners who signed up in a month, how many play songs in each later month."""
    src = read_sources(spark, source_root)
    _, judged = _judged_once(spark, source_root)
    return reports.signup_cohort_retention(src.listeners, judged.where("is_fact"), DEFAULT_HORIZON)


def listening_sessions(spark: SparkSession, source_root: str) -> DataFrame:
    """Each listener's plays grouped into sessions, which end with a break of half an hour."""
    _, judged = _judged_once(spark, source_root)
    return sessions.listening_sessions(judged.where("is_fact"), tasks=tasks_for(read_sources(spark, source_root).plays))


def recommend_tracks(spark: SparkSession, source_root: str) -> DataFrame:
    """Ten tracks for every listener that they haven't played yet, learnt from what all listeners play."""
    src = read_sources(spark, source_root)
    _, dim_track, dim_user, _ = build_dimensions(src, DEFAULT_HORIZON, persist=False)
    plays = judge_all_plays(src, dim_user, dim_track, DEFAULT_HORIZON).where("is_fact")
    return recommendations.recommend_tracks(plays, dim_user, dim_track, LEARN_BEFORE)


# -- stored warehouse --------------------------------------------------------


LISTENING_BY_QUARTER = """
    SELECT d.year, d.quarter, t.genre, u.country,
           sum(f.play_count) AS plays,
           count(DISTINCT u.user_id) AS listeners,
           sum(f.listened_seconds) AS seconds,
           count_if(f.was_skipped) / nullif(count(f.was_skipped), 0) AS skip_share
    FROM fact_streams f
    JOIN dim_date d ON d.date_sk = f.date_sk
    JOIN dim_track t ON t.track_sk = f.track_sk
    JOIN dim_user u ON u.user_sk = f.user_sk
    GROUP BY d.year, d.quarter, t.genre, u.country
"""


def catalog_warehouse(spark: SparkSession, source_root: str) -> DataFrame:
    """The warehouse as catalog tables that any SQL can name; returns their data dictionary."""
    catalog.load_catalog(spark, read_sources(spark, source_root), scratch_dir(spark, "catalog"))
    return catalog.data_dictionary(spark)


# -- streaming ---------------------------------------------------------------

def _feed_location(source_root: str, name: str) -> str:
    # A glob that names exactly one table file; a production feed is a folder.
    return f"{source_root.rstrip('/')}/{{{name}}}.parquet"
