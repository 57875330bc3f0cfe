"""Weekly top-artists reports.

The report sums ``listened_seconds`` per artist name and region for the
days of one (calendar year, ISO week) pair, ranks artists within each region
by the exact sum (dense rank, descending, NULL last) and keeps ranks up to
``k``, ties included. Hours are shown rounded to two decimals.

Plan shape, chosen for very large fact tables:

1. the week's days come from the calendar, which is bounded by its length and
   broadcast, so a date-partitioned fact table is pruned to those days;
2. each fact finds its region and artist in tables sent to every executor (see
   :func:`cadenza.operators.facts.lookup`), so facts are not shuffled;
3. tasks sum their facts by artist and region before anything is shuffled: there are
   few such groups, while a listener seldom plays a track twice in a week;
4. the final ranking window is preceded by Spark's per-partition group limit,
   so each region's window sees only candidates for the top ``k``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from cadenza.functions.dates import as_col, iso_week
from cadenza.functions.numbers import seconds_to_hours
from cadenza.operators.facts import lookup

DEFAULT_K = 10


def reporting_period(as_of: dt.date | None = None) -> tuple[Column, Column]:
    """(ISO week, calendar year) of ``as_of``, or of today when it is None."""
    day = as_col(as_of) if as_of is not None else F.current_date()
    return iso_week(day), F.year(day)


def week_days(dim_date: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Calendar days whose ISO week and calendar year equal those of ``as_of`` (today if None).

    Week 1 of 2024 therefore holds 2024-01-01..07 and also 2024-12-30..31.
    """
    week, year = reporting_period(as_of)
    return dim_date.where((F.col("week") == week) & (F.col("year") == year)).select("date_sk")


def played_in_period(played_at: Column, as_of: dt.date) -> Column:
    """Whether a play falls into the report week of ``as_of``, as ranges of time that a file scan can use."""
    first = dt.date(as_of.year, 1, 1)
    days = [first + dt.timedelta(n) for n in range(366)]
    days = [d for d in days if d.year == as_of.year and d.isocalendar().week == as_of.isocalendar().week]
    starts = [d for d in days if d - dt.timedelta(1) not in days]
    ends = [d + dt.timedelta(1) for d in days if d + dt.timedelta(1) not in days]
    at = lambda d: F.lit(d.isoformat()).cast("timestamp_ntz")
    return reduce(Column.__or__, [(played_at >= at(a)) & (played_at < at(b)) for a, b in zip(starts, ends)])


def current_versions(dim_user: DataFrame) -> DataFrame:
    """The current version of each listener."""
    return dim_user.where(F.col("is_current"))


def seconds_by_artist_region(
    facts: DataFrame,
    dim_track: DataFrame,
    dim_artist: DataFrame,
    dim_user: DataFrame,
    *,
    current_only: bool,
    period_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Sum of listened seconds per (period..., artist_name, region)."""
    users = current_versions(dim_user) if current_only else dim_user
    artists = dim_track.select("track_sk", "artist_sk").join(dim_artist.select("artist_sk", "artist_name"), "artist_sk")
    named = facts.join(lookup(users.select("user_sk", "region")), "user_sk").join(lookup(artists.drop("artist_sk")), "track_sk")
    return named.groupBy(*period_cols, "artist_name", "region").agg(F.sum("listened_seconds").alias("seconds"))


def rank_top_k(sums: DataFrame, partition_cols: list[str], k: int) -> DataFrame:
    """Dense rank of ``seconds`` (descending, NULL last) within partitions; keep ranks <= k."""
    order = F.col("seconds").desc_nulls_last()
    ranked = sums.withColumn("ranking", F.dense_rank().over(Window.partitionBy(*partition_cols).orderBy(order)))
    return ranked.where(F.col("ranking") <= k).withColumn("ranking", F.col("ranking").cast("long"))


def top_artists_by_hours(
    facts: DataFrame,
    dim_date: DataFrame,
    dim_track: DataFrame,
    dim_artist: DataFrame,
    dim_user: DataFrame,
    as_of: dt.date | None = None,
    k: int = DEFAULT_K,
    *,
    current_only: bool = True,
) -> DataFrame:
    """Each region's top ``k`` artists by hours listened in the week of ``as_of``.

    With ``current_only`` (the default) a fact counts only if its user
    version is current, so plays made before a listener's last move drop out.
    Without it every fact counts for the region of the version it is keyed
    to, that is where the listener lived when playing.
    """
    week = facts.join(F.broadcast(week_days(dim_date, as_of)), "date_sk", "left_semi")
    sums = seconds_by_artist_region(week, dim_track, dim_artist, dim_user, current_only=current_only)
    return (
        rank_top_k(sums, ["region"], k)
        .select("artist_name", "region", seconds_to_hours("seconds").alias("total_hours"), "ranking")
        .orderBy("region", "ranking", "artist_name")
    )


def top_artists_weekly_history(
    facts: DataFrame,
    dim_date: DataFrame,
    dim_track: DataFrame,
    dim_artist: DataFrame,
    dim_user: DataFrame,
    k: int = DEFAULT_K,
) -> DataFrame:
    """The weekly report for every (year, ISO week) pair of the calendar, as one table."""
    periods = F.broadcast(dim_date.select("date_sk", "year", "week"))
    dated = facts.join(periods, "date_sk")
    sums = seconds_by_artist_region(
        dated, dim_track, dim_artist, dim_user, current_only=True, period_cols=("year", "week")
    )
    return (
        rank_top_k(sums, ["year", "week", "region"], k)
        .select(
            "year", "week", "artist_name", "region", seconds_to_hours("seconds").alias("total_hours"), "ranking"
        )
        .orderBy("year", "week", "region", "ranking", "artist_name")
    )


def signup_cohort_retention(listeners: DataFrame, facts: DataFrame, horizon: dt.date) -> DataFrame:
    """Active listeners of each month's signups, for every month from signup through ``horizon``.

    ``facts`` has ``user_no`` and ``play_date``. A listener counts once a month.
    """
    last = F.lit(horizon.replace(day=1))
    month = lambda c: F.trunc(c, "month").alias("cohort_month")
    cohorts = listeners.select("user_no", month("signup_date")).where(F.col("cohort_month") <= last)
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("listeners"))
    months = F.sequence(F.lit(0), F.months_between(last, "cohort_month").cast("int"))
    grid = sizes.select("cohort_month", F.explode(months).alias("months_since_signup"), "listeners")
    played = facts.select("user_no", F.trunc("play_date", "month").alias("played")).distinct().join(cohorts, "user_no")
    since = F.months_between("played", "cohort_month").cast("int").alias("months_since_signup")
    active = played.groupBy("cohort_month", since).agg(F.count("*").alias("active"))
    found = grid.join(active, ["cohort_month", "months_since_signup"], "left").fillna(0, ["active"])
    return found.select("cohort_month", "months_since_signup", "listeners", "active", (F.col("active") / F.col("listeners")).alias("retention"))
