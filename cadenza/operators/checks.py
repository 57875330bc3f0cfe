"""Load checks: keys, required columns, code lists, listening times, references,
calendar coverage and type-2 invariants.

Every check is an aggregation that returns offending values with row counts,
never the offending rows themselves, so its result stays small however large
the input. Counting is pushed below any join (child references are counted per
key before the anti-join with their parent), which keeps the shuffles small
and makes a hot key cost one row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

# Code lists of the source systems: genres, countries, regions (precomposed
# accents), genders and device types, and the valid age range.
GENRES = ["Pop", "Rock", "Hip-Hop", "Electronic", "Jazz", "Classical", "Reggaeton", "R&B", "Latin", "Metal", "Indie"]
COUNTRIES = ["MX", "US", "CO", "AR", "BR", "ES", "UK", "KR", "NG", "CA"]
REGIONS = [
    "CDMX", "GDL", "MTY", "NYC", "LAX", "Miami", "Bogotá", "Lima", "Madrid", "Buenos Aires", "Liverpool", "Manchester",
]
GENDERS = ["M", "F", "NB"]
DEVICES = ["mobile", "desktop", "tablet", "smart_tv"]
AGE_RANGE = (15, 55)
MIN_LISTEN_SECONDS = 30


class LoadCheckError(RuntimeError):
    """A blocking check found violations; nothing was written."""


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that are NULL or held by more than one row, with their row counts."""
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    bad = counts.where(F.col("key_value").isNull() | (F.col("rows") > 1))
    return bad.select(
        F.lit(table_name).alias("table_name"), F.col("key_value").cast("long").alias("key_value"), "rows"
    )


def all_key_violations(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """:func:`key_violations` of several tables, as one table."""
    return _union([key_violations(df, key, name) for name, (df, key) in tables.items()])


def not_null_violations(df: DataFrame, required: list[str] | tuple[str, ...]) -> DataFrame:
    """One row per required column with the number of rows where it is NULL, zeros included."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
    return counts.unpivot([], list(required), "column_name", "null_rows").select(
        "column_name", F.col("null_rows").cast("long")
    )


def _coded_violations(df: DataFrame, table_name: str, rules: dict[str, list[str]], ranges: dict[str, tuple[int, int]]):
    """Unpivot a table's coded columns to (column, value) and count the values outside their rule."""
    pairs = []
    for col, allowed in rules.items():
        pairs.append(
            F.when(
                F.col(col).isNotNull() & ~F.col(col).isin(allowed),
                F.struct(F.lit(col).alias("column_name"), F.col(col).cast("string").alias("value")),
            )
        )
    for col, (lo, hi) in ranges.items():
        pairs.append(
            F.when(
                F.col(col).isNotNull() & ~F.col(col).between(lo, hi),
                F.struct(F.lit(col).alias("column_name"), F.col(col).cast("string").alias("value")),
            )
        )
    found = df.select(F.explode(F.filter(F.array(*pairs), lambda p: p.isNotNull())).alias("p"))
    return found.groupBy("p.column_name", "p.value").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"), "column_name", "value", "rows"
    )


def domain_violations(artists: DataFrame, tracks: DataFrame, listeners: DataFrame, plays: DataFrame) -> DataFrame:
    """Coded values and ages outside the source systems' lists; exact matching, NULL never counts.

    Each table is scanned once: its checked columns are unpivoted per row and
    only offending (column, value) pairs are counted.
    """
    return _union(
        [
            _coded_violations(artists, "artists", {"genre": GENRES, "country": COUNTRIES}, {}),
            _coded_violations(tracks, "tracks", {"genre": GENRES}, {}),
            _coded_violations(
                listeners,
                "listeners",
                {"country": COUNTRIES, "region": REGIONS, "gender": GENDERS},
                {"age": AGE_RANGE},
            ),
            _coded_violations(plays, "plays", {"device_type": DEVICES}, {}),
        ]
    )


def listen_time_violations(fact_streams: DataFrame, dim_track: DataFrame, minimum: int = MIN_LISTEN_SECONDS) -> DataFrame:
    """Facts listened under ``minimum`` seconds or longer than their track; NULL makes a flag false."""
    joined = fact_streams.select("stream_sk", "track_sk", "listened_seconds").join(
        dim_track.select("track_sk", "duration_seconds"), "track_sk", "left"
    )
    too_short = F.coalesce(F.col("listened_seconds") < minimum, F.lit(False))
    too_long = F.coalesce(F.col("listened_seconds") > F.col("duration_seconds"), F.lit(False))
    return joined.select(
        "stream_sk", "track_sk", "listened_seconds", "duration_seconds",
        too_short.alias("too_short"), too_long.alias("too_long"),
    ).where(F.col("too_short") | F.col("too_long"))


def orphan_references(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, reference: str) -> DataFrame:
    """Non-NULL child values with no parent row, counted per value before the anti-join."""
    counts = (
        child.where(F.col(child_col).isNotNull())
        .groupBy(F.col(child_col).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    parents = parent.select(F.col(parent_col).alias("key_value"))
    return counts.join(parents, "key_value", "left_anti").select(
        F.lit(reference).alias("reference"), F.col("key_value").cast("long"), "rows"
    )


def orphan_keys(artists: DataFrame, tracks: DataFrame, listeners: DataFrame, changes: DataFrame, plays: DataFrame) -> DataFrame:
    """Every reference between the raw sources that points at no parent row."""
    return _union(
        [
            orphan_references(tracks, "artist_no", artists, "artist_no", "tracks.artist_no"),
            orphan_references(changes, "user_no", listeners, "user_no", "region_changes.user_no"),
            orphan_references(plays, "user_no", listeners, "user_no", "plays.user_no"),
            orphan_references(plays, "track_no", tracks, "track_no", "plays.track_no"),
        ]
    )


def dates_outside_calendar(fact_streams: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact ``date_sk`` values with no calendar row, with the number of facts on each."""
    per_day = fact_streams.groupBy("date_sk").agg(F.count(F.lit(1)).alias("facts"))
    return per_day.join(F.broadcast(dim_date.select("date_sk")), "date_sk", "left_anti")


def scd2_integrity_violations(dim_user: DataFrame) -> DataFrame:
    """Broken type-2 rules per ``user_id``: current_count, overlap, gap, bad_interval.

    Overlap and gap are found by one sweep per user in ``valid_from`` order:
    a proper interval overlaps an earlier one when the latest end seen so far
    lies after its start. An inverted interval [f, t) with t <= f shares a day
    only with an interval that starts before t and ends after f; those are
    found by placing it in the sweep at position t and asking the same
    running maximum. No pairs of versions are formed.
    """
    v = dim_user.select("user_id", "user_sk", "valid_from", "valid_to", "is_current")
    per_user = v.groupBy("user_id").agg(
        F.count_if(F.coalesce(F.col("is_current"), F.lit(False))).alias("_current"),
        F.count_if(F.col("valid_from") >= F.col("valid_to")).alias("_inverted"),
    )
    current_count = per_user.where(F.col("_current") != 1).select("user_id", F.lit("current_count").alias("rule"))
    bad_interval = per_user.where(F.col("_inverted") > 0).select("user_id", F.lit("bad_interval").alias("rule"))

    order = Window.partitionBy("user_id").orderBy("valid_from", "valid_to", "user_sk")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    swept = v.select(
        "user_id",
        "valid_from",
        "valid_to",
        F.max("valid_to").over(earlier).alias("_latest_end"),
        F.lead("valid_from").over(order).alias("_next_from"),
    )
    proper = F.col("valid_from") < F.col("valid_to")
    overlap_proper = swept.where(proper & (F.col("_latest_end") > F.col("valid_from"))).select("user_id")
    gap = swept.where(F.col("_next_from") > F.col("valid_to")).select("user_id", F.lit("gap").alias("rule")).distinct()

    # Inverted intervals as queries at position valid_to, placed before
    # intervals starting on that same day (a start must be strictly earlier).
    events = v.select("user_id", F.col("valid_from").alias("_pos"), F.lit(1).alias("_kind"),
                      F.col("valid_to").alias("_end"), F.lit(None).cast("date").alias("_ask"))
    asks = v.where(~proper).select("user_id", F.col("valid_to").alias("_pos"), F.lit(0).alias("_kind"),
                                   F.lit(None).cast("date").alias("_end"), F.col("valid_from").alias("_ask"))
    sweep = Window.partitionBy("user_id").orderBy("_pos", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    answered = events.unionByName(asks).withColumn("_latest_end", F.max("_end").over(sweep))
    overlap_inverted = answered.where((F.col("_kind") == 0) & (F.col("_latest_end") > F.col("_ask"))).select("user_id")

    overlap = overlap_proper.unionByName(overlap_inverted).distinct().select("user_id", F.lit("overlap").alias("rule"))
    return _union([current_count, overlap, gap, bad_interval])
