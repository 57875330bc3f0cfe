"""Declared schemas of the raw sources and the warehouse tables.

Sources are read with these schemas rather than inferred ones, so a feed that
changes shape fails loudly instead of silently changing the warehouse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# Last day the warehouse loads; plays and region changes after it are refused.
DEFAULT_HORIZON = dt.date(2025, 12, 31)
# Open end of a current type-2 version (the table default of valid_to).
OPEN_END = dt.date(9999, 12, 31)
# First day of the default calendar and its default length (365 * 4 days,
# which ends one day short of the horizon; the full refresh extends the
# calendar through the horizon, 1461 days).
CALENDAR_START = dt.date(2022, 1, 1)
CALENDAR_DAYS = 1460


def _struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "artists": _struct(
        ("artist_no", T.LongType(), True),
        ("artist_name", T.StringType(), True),
        ("country", T.StringType(), True),
        ("genre", T.StringType(), True),
    ),
    "tracks": _struct(
        ("track_no", T.LongType(), True),
        ("track_name", T.StringType(), True),
        ("artist_no", T.LongType(), True),
        ("genre", T.StringType(), True),
        ("duration_seconds", T.IntegerType(), True),
        ("album", T.StringType(), True),
        ("release_date", T.DateType(), True),
    ),
    "listeners": _struct(
        ("user_no", T.LongType(), True),
        ("name", T.StringType(), True),
        ("country", T.StringType(), True),
        ("region", T.StringType(), True),
        ("age", T.IntegerType(), True),
        ("gender", T.StringType(), True),
        ("signup_date", T.DateType(), True),
    ),
    "region_changes": _struct(
        ("change_seq", T.LongType(), True),
        ("user_no", T.LongType(), True),
        ("change_date", T.DateType(), True),
        ("region", T.StringType(), True),
        ("recorded_at", T.TimestampNTZType(), True),
    ),
    "plays": _struct(
        ("play_id", T.LongType(), True),
        ("user_no", T.LongType(), True),
        ("track_no", T.LongType(), True),
        ("played_at", T.TimestampNTZType(), True),
        ("listened_seconds", T.IntegerType(), True),
        ("was_skipped", T.BooleanType(), True),
        ("device_type", T.StringType(), True),
        ("ingested_at", T.TimestampNTZType(), True),
    ),
}

# Source keys: the column each raw table promises to identify its rows by.
SOURCE_KEYS: dict[str, str] = {
    "artists": "artist_no",
    "tracks": "track_no",
    "listeners": "user_no",
    "region_changes": "change_seq",
    "plays": "play_id",
}

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": _struct(
        ("date_sk", T.IntegerType(), False),
        ("full_date", T.DateType(), True),
        ("day", T.IntegerType(), True),
        ("month", T.IntegerType(), True),
        ("month_name", T.StringType(), True),
        ("quarter", T.IntegerType(), True),
        ("year", T.IntegerType(), True),
        ("week", T.IntegerType(), True),
        ("day_of_week", T.StringType(), True),
        ("is_weekend", T.BooleanType(), True),
        ("is_holiday", T.BooleanType(), True),
    ),
    "dim_artist": _struct(
        ("artist_sk", T.IntegerType(), False),
        ("artist_id", T.StringType(), True),
        ("artist_name", T.StringType(), True),
        ("country", T.StringType(), True),
        ("genre", T.StringType(), True),
    ),
    "dim_track": _struct(
        ("track_sk", T.IntegerType(), False),
        ("track_id", T.StringType(), True),
        ("track_name", T.StringType(), True),
        ("artist_sk", T.IntegerType(), True),
        ("genre", T.StringType(), True),
        ("duration_seconds", T.IntegerType(), True),
        ("album", T.StringType(), True),
        ("release_date", T.DateType(), True),
    ),
    "dim_user": _struct(
        ("user_sk", T.IntegerType(), False),
        ("user_id", T.StringType(), True),
        ("name", T.StringType(), True),
        ("country", T.StringType(), True),
        ("region", T.StringType(), True),
        ("age", T.IntegerType(), True),
        ("gender", T.StringType(), True),
        ("signup_date", T.DateType(), True),
        ("valid_from", T.DateType(), False),
        ("valid_to", T.DateType(), False),
        ("is_current", T.BooleanType(), False),
    ),
    "fact_streams": _struct(
        ("stream_sk", T.LongType(), False),
        ("user_sk", T.IntegerType(), True),
        ("track_sk", T.IntegerType(), True),
        ("date_sk", T.IntegerType(), True),
        ("listened_seconds", T.IntegerType(), True),
        ("play_count", T.IntegerType(), True),
        ("was_skipped", T.BooleanType(), True),
        ("device_type", T.StringType(), True),
    ),
    "rejected_plays": _struct(
        ("play_id", T.LongType(), False),
        ("user_no", T.LongType(), True),
        ("track_no", T.LongType(), True),
        ("play_date", T.DateType(), True),
        ("unknown_user", T.BooleanType(), True),
        ("unknown_track", T.BooleanType(), True),
        ("after_horizon", T.BooleanType(), True),
        ("no_version", T.BooleanType(), True),
        # What the play becomes a fact with, should its listener and track arrive later.
        ("listened_seconds", T.IntegerType(), True),
        ("was_skipped", T.BooleanType(), True),
        ("device_type", T.StringType(), True),
    ),
    # Sums of listened seconds of the report week, kept by the streaming report.
    "weekly_artist_seconds": _struct(
        ("year", T.IntegerType(), True),
        ("week", T.IntegerType(), True),
        ("artist_name", T.StringType(), True),
        ("region", T.StringType(), True),
        ("seconds", T.LongType(), True),
    ),
    "weekly_top_artists": _struct(
        ("artist_name", T.StringType(), True),
        ("region", T.StringType(), True),
        ("total_hours", T.DoubleType(), True),
        ("ranking", T.LongType(), True),
    ),
    # Listening of current user versions by week, kept up to date by every load.
    "weekly_rollup": _struct(
        ("year", T.IntegerType(), True),
        ("week", T.IntegerType(), True),
        ("region", T.StringType(), True),
        ("artist_name", T.StringType(), True),
        ("plays", T.LongType(), True),
        ("timed_plays", T.LongType(), True),
        ("seconds", T.LongType(), True),
    ),
    # Sketches of what each load has added, for questions about any range of days.
    "audience_sketches": _struct(
        ("artist_sk", T.IntegerType(), True),
        ("date_sk", T.IntegerType(), True),
        ("listeners", T.BinaryType(), True),
    ),
    "time_sketches": _struct(
        ("genre", T.StringType(), True),
        ("device_type", T.StringType(), True),
        ("date_sk", T.IntegerType(), True),
        ("seconds", T.BinaryType(), True),
    ),
    # Region changes received so far, so that late ones can be put in their place.
    "received_changes": SOURCE_SCHEMAS["region_changes"],
    # Tracks whose artist has not arrived yet.
    "unlinked_tracks": _struct(
        ("track_id", T.StringType(), True),
        ("artist_no", T.LongType(), True),
    ),
    # Every play id the loader has judged, with the fact it became (if any);
    # incremental and streaming loads consult it so a play is judged once. A
    # play released from the quarantine has a second row, with its fact.
    "play_ledger": _struct(
        ("play_id", T.LongType(), False),
        ("stream_sk", T.LongType(), True),
    ),
}

# Primary keys of the warehouse tables.
WAREHOUSE_KEYS: dict[str, str] = {
    "dim_date": "date_sk",
    "dim_artist": "artist_sk",
    "dim_track": "track_sk",
    "dim_user": "user_sk",
    "fact_streams": "stream_sk",
    "rejected_plays": "play_id",
    "play_ledger": "play_id",
}

# Tables of the live report; they follow from the facts and are dropped when stored facts change.
REPORT_TABLES = ("weekly_artist_seconds", "weekly_top_artists")

# Tables that loads keep up to date once they are stored; a full refresh drops them.
KEPT_TABLES = ("weekly_rollup", "audience_sketches", "time_sketches")

# What columns hold that an insert leaves out, in SQL.
TABLE_DEFAULTS = {"dim_user": {"valid_to": f"DATE'{OPEN_END}'", "is_current": "true"}}

# Columns of dim_user that the table declares NOT NULL.
DIM_USER_REQUIRED = ("valid_from", "valid_to", "is_current")

# Business-key prefixes of the dimensions.
ARTIST_PREFIX = "ART"
TRACK_PREFIX = "TRK"
USER_PREFIX = "USR"


def columns(table: str) -> list[str]:
    """Declared column order of a warehouse table."""
    return [f.name for f in WAREHOUSE_SCHEMAS[table].fields]


def conform(df, table: str):
    """Project ``df`` to a warehouse table's columns, cast to its types."""
    from pyspark.sql import functions as F

    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in WAREHOUSE_SCHEMAS[table].fields]
    )
