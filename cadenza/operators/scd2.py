"""The type-2 (SCD-2) user dimension: one row per version of a listener.

Only ``region`` varies between versions. Intervals are half-open
``[valid_from, valid_to)``, so a change date belongs to the new version, and
the open end is 9999-12-31.

A region change takes effect when it is complete, names a known listener,
falls after the listener's start and on or before the load horizon, is the
highest ``change_seq`` of that listener and day, and moves the listener to a
region other than the one in force before it. Changes are judged in
``change_date`` order, not feed order, so late-recorded rows are placed where
they belong.

Skew: the highest change of each listener and day is found by an aggregate
with map-side combining, so resent copies of one change never pile up in one
task; the region comparison then runs over the surviving changes, at most one
per listener and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from cadenza.functions.dates import as_col, earlier_date
from cadenza.functions.keys import business_key, business_number
from cadenza.operators.surrogate import assign_dense_keys
from cadenza.schemas import DEFAULT_HORIZON, OPEN_END, USER_PREFIX

# Outcomes of a region change, in the order they are tested.
OUTCOMES = (
    "incomplete",
    "unknown_user",
    "not_after_start",
    "past_horizon",
    "superseded",
    "same_region",
    "applied",
)

_ATTRIBUTES = ["user_id", "name", "country", "age", "gender", "signup_date"]
DIM_USER_ORDER = [
    "user_sk", "user_id", "name", "country", "region", "age", "gender",
    "signup_date", "valid_from", "valid_to", "is_current",
]


def initial_versions(listeners: DataFrame) -> DataFrame:
    """First load: one open, current version per listener, keyed 1..N by ``user_no``.

    The source has no validity columns, so they take the table defaults:
    ``valid_to`` = 9999-12-31 and ``is_current`` = true.
    """
    keyed = assign_dense_keys(listeners, "user_no", "user_sk")
    first = keyed.select(
        "user_sk",
        business_key(USER_PREFIX, "user_no").alias("user_id"),
        "name",
        "country",
        "region",
        "age",
        "gender",
        "signup_date",
        F.col("signup_date").alias("valid_from"),
        "user_no",
    )
    return apply_defaults(first).select(*DIM_USER_ORDER, "user_no")


def apply_defaults(df: DataFrame) -> DataFrame:
    """Fill ``valid_to`` and ``is_current`` with the table defaults when the columns are absent.

    An explicit NULL in a present column stays NULL (and fails the not-null check).
    """
    if "valid_to" not in df.columns:
        df = df.withColumn("valid_to", F.lit(OPEN_END))
    if "is_current" not in df.columns:
        df = df.withColumn("is_current", F.lit(True))
    return df


def judge_changes(changes: DataFrame, anchors: DataFrame, horizon: dt.date = DEFAULT_HORIZON) -> DataFrame:
    """Give every change row its outcome (see :data:`OUTCOMES`).

    ``anchors`` has one row per known listener: ``user_no``, ``anchor_from``
    (the day a change must come after) and ``anchor_region`` (the region in
    force before the first change). Returns ``change_seq, user_no,
    change_date, region, outcome``.
    """
    base = changes.select("change_seq", "user_no", "change_date", "region")
    complete = F.col("user_no").isNotNull() & F.col("change_date").isNotNull() & F.col("region").isNotNull()
    incomplete = base.where(~complete).withColumn("outcome", F.lit("incomplete"))

    known = anchors.select("user_no", F.lit(True).alias("_known"), "anchor_from", "anchor_region")
    located = base.where(complete).join(known, "user_no", "left")
    early = (
        F.when(F.col("_known").isNull(), "unknown_user")
        .when(F.col("change_date") <= F.col("anchor_from"), "not_after_start")
        .when(F.col("change_date") > F.lit(horizon), "past_horizon")
    )
    located = located.withColumn("outcome", early)
    refused = located.where(F.col("outcome").isNotNull()).select(*base.columns, "outcome")
    passing = located.where(F.col("outcome").isNull()).drop("outcome", "_known")

    # Highest change_seq of each listener and day (partial aggregation first).
    top = passing.groupBy("user_no", "change_date").agg(F.max("change_seq").alias("change_seq"))
    flagged = passing.join(top.select("change_seq", F.lit(True).alias("_top")), "change_seq", "left")

    survivors = flagged.where(F.col("_top").isNotNull())
    before = F.lag("region").over(Window.partitionBy("user_no").orderBy("change_date"))
    in_force = F.coalesce(before, F.col("anchor_region"))
    survivors = survivors.withColumn(
        "outcome", F.when(F.col("region").eqNullSafe(in_force), "same_region").otherwise("applied")
    )
    superseded = flagged.where(F.col("_top").isNull()).withColumn("outcome", F.lit("superseded"))

    cols = [*base.columns, "outcome"]
    return (
        incomplete.select(cols)
        .unionByName(refused.select(cols))
        .unionByName(superseded.select(cols))
        .unionByName(survivors.select(cols))
    )


def close_versions(versions: DataFrame, partition_col: str = "user_no") -> DataFrame:
    """Set ``valid_to`` to the next version's ``valid_from`` and flag the last one current."""
    nxt = F.lead("valid_from").over(Window.partitionBy(partition_col).orderBy("valid_from"))
    return versions.withColumn("valid_to", F.coalesce(nxt, F.lit(OPEN_END))).withColumn(
        "is_current", F.col("valid_to") == F.lit(OPEN_END)
    )


def _listener_anchors(initial: DataFrame) -> DataFrame:
    return initial.select(
        "user_no", F.col("signup_date").alias("anchor_from"), F.col("region").alias("anchor_region")
    )


def _new_versions(applied: DataFrame, attributes: DataFrame, first_key: int) -> DataFrame:
    """Versions opened by applied changes, keyed from ``first_key`` by ascending ``change_seq``."""
    return _with_attributes(assign_dense_keys(applied, "change_seq", "user_sk", start=first_key), attributes)


def _with_attributes(keyed: DataFrame, attributes: DataFrame) -> DataFrame:
    """Versions opened by keyed changes, with the listener's other attributes."""
    return keyed.join(attributes.select("user_no", *_ATTRIBUTES), "user_no").select(
        "user_sk",
        *_ATTRIBUTES[:3],
        "region",
        *_ATTRIBUTES[3:],
        F.col("change_date").alias("valid_from"),
        "user_no",
        "change_seq",
    )


def build_dim_user_with_outcomes(
    listeners: DataFrame, changes: DataFrame, horizon: dt.date = DEFAULT_HORIZON
) -> tuple[DataFrame, DataFrame]:
    """Full type-2 dimension (with ``user_no``) and the judged change feed (with ``new_user_sk``)."""
    initial = initial_versions(listeners)
    judged = judge_changes(changes, _listener_anchors(initial), horizon)
    applied = judged.where(F.col("outcome") == "applied")
    # Initial keys are 1..N, so new versions start after the listener count.
    opened = _new_versions(applied, initial, listeners.count() + 1)
    versions = initial.select(*DIM_USER_ORDER[:9], "user_no").unionByName(
        opened.select(*DIM_USER_ORDER[:9], "user_no")
    )
    dim = close_versions(versions).select(*DIM_USER_ORDER, "user_no")
    outcomes = judged.join(
        opened.select("change_seq", F.col("user_sk").alias("new_user_sk")), "change_seq", "left"
    ).select("change_seq", "user_no", "outcome", "new_user_sk")
    return dim, outcomes


def build_dim_user(listeners: DataFrame, changes: DataFrame, horizon: dt.date = DEFAULT_HORIZON) -> DataFrame:
    """Initial versions (keys 1..N) plus one version per applied change (keys N+1.. by ``change_seq``)."""
    return build_dim_user_with_outcomes(listeners, changes, horizon)[0]


def region_change_outcomes(listeners: DataFrame, changes: DataFrame, horizon: dt.date = DEFAULT_HORIZON) -> DataFrame:
    """Audit of the change feed: each change's outcome and the version key it opened."""
    return build_dim_user_with_outcomes(listeners, changes, horizon)[1]


def with_user_no(dim_user: DataFrame) -> DataFrame:
    """A stored dimension with its listener number decoded from ``user_id``."""
    if "user_no" in dim_user.columns:
        return dim_user
    return dim_user.withColumn("user_no", business_number(USER_PREFIX, "user_id"))


def apply_region_changes(
    stored: DataFrame, batch: DataFrame, horizon: dt.date = DEFAULT_HORIZON, *, top_key: int | None = None
) -> DataFrame:
    """Merge a batch of region changes into a stored type-2 dimension.

    Each listener starts from its stored current version. Stored rows keep
    their keys and values, except that a current version closed by the batch
    ends on the first applied change date. New versions are keyed after the
    stored maximum (``top_key``, computed when not given) by ascending
    ``change_seq``. Applying the same batch again
    changes nothing, because every applied change is then on or before the
    listener's current ``valid_from``.
    """
    stored = with_user_no(stored)
    current = stored.where(F.col("is_current"))
    anchors = current.select(
        "user_no", F.col("valid_from").alias("anchor_from"), F.col("region").alias("anchor_region")
    )
    judged = judge_changes(batch, anchors, horizon)
    applied = judged.where(F.col("outcome") == "applied")
    if top_key is None:
        top_key = stored.agg(F.max("user_sk")).first()[0] or 0
    opened = _new_versions(applied, current, top_key + 1)
    opened = close_versions(opened.select(*DIM_USER_ORDER[:9], "user_no")).select(*DIM_USER_ORDER, "user_no")

    first_change = applied.groupBy("user_no").agg(F.min("change_date").alias("_closes_on"))
    closing = F.col("is_current") & F.col("_closes_on").isNotNull()
    kept = stored.join(first_change, "user_no", "left").select(
        *[c for c in DIM_USER_ORDER if c not in ("valid_to", "is_current")],
        F.when(closing, F.col("_closes_on")).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(closing, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        "user_no",
    )
    return kept.select(*DIM_USER_ORDER, "user_no").unionByName(opened)


def rebuild_versions(stored: DataFrame, changes: DataFrame, horizon: dt.date = DEFAULT_HORIZON, *, top_key: int) -> DataFrame:
    """Rebuild the versions of the listeners named in ``changes``, which holds all their changes so far.

    The result doesn't depend on the order in which changes arrived. A version
    that starts on the same day as a stored one keeps its key; new ones are keyed
    after ``top_key`` by ascending ``change_seq``; stored versions that no change
    supports any more are left out. Other listeners' rows stay as they are.
    """
    stored = with_user_no(stored)
    touched = changes.select("user_no").distinct()
    own = stored.join(touched, "user_no", "left_semi")
    first = own.where(F.col("valid_from") == F.col("signup_date"))
    judged = judge_changes(changes, _listener_anchors(first), horizon)
    applied = judged.where(F.col("outcome") == "applied").drop("outcome")
    known = own.select("user_no", F.col("valid_from").alias("change_date"), "user_sk")
    held = _with_attributes(applied.join(known, ["user_no", "change_date"]), first)
    opened = _new_versions(applied.join(known, ["user_no", "change_date"], "left_anti"), first, top_key + 1)
    start = [*DIM_USER_ORDER[:9], "user_no"]
    rebuilt = close_versions(first.select(start).unionByName(held.select(start)).unionByName(opened.select(start)))
    columns = [*DIM_USER_ORDER, "user_no"]
    return stored.join(touched, "user_no", "left_anti").select(columns).unionByName(rebuilt.select(columns))


def users_as_of(dim_user: DataFrame, on_date: dt.date) -> DataFrame:
    """Each listener's version valid on ``on_date`` (``valid_from <= on_date < valid_to``)."""
    d = as_col(on_date)
    return dim_user.where((F.col("valid_from") <= d) & (d < F.col("valid_to"))).select(
        "user_sk", "user_id", "region", "is_current"
    )


def active_validity_windows(dim_user: DataFrame, horizon: dt.date) -> DataFrame:
    """Each version's loadable window: end capped at ``horizon``, then start capped at that end."""
    active_to = earlier_date("valid_to", horizon)
    return dim_user.select(
        "user_sk",
        "valid_from",
        "valid_to",
        earlier_date("valid_from", active_to).alias("active_from"),
        active_to.alias("active_to"),
    )
