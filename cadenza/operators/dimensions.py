"""Artist and track dimensions.

Both keep their source number (``artist_no``, ``track_no``) as a trailing
column so later steps can look keys up; :func:`cadenza.schemas.conform`
drops it when a table is written or returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cadenza.functions.keys import business_key
from cadenza.operators.surrogate import assign_dense_keys
from cadenza.schemas import ARTIST_PREFIX, TRACK_PREFIX


def build_dim_artist(artists: DataFrame) -> DataFrame:
    """One row per artist: ``artist_sk`` 1..n by ascending ``artist_no`` and an ``ART-`` id.

    Names, countries and genres are copied as given; namesakes stay separate.
    """
    keyed = assign_dense_keys(artists, "artist_no", "artist_sk")
    return keyed.select(
        "artist_sk",
        business_key(ARTIST_PREFIX, "artist_no").alias("artist_id"),
        "artist_name",
        "country",
        "genre",
        "artist_no",
    )


def artist_keys(dim_artist: DataFrame) -> DataFrame:
    """``artist_no -> artist_sk`` lookup of a built artist dimension."""
    return dim_artist.select("artist_no", "artist_sk")


def build_dim_track(tracks: DataFrame, dim_artist: DataFrame) -> DataFrame:
    """One row per track: ``track_sk`` 1..n by ascending ``track_no``, linked to its artist.

    ``artist_sk`` is NULL when the track's artist is NULL or unknown; such
    tracks are kept. The artist lookup is an equi-join that adaptive
    execution broadcasts when the artist side is small at run time.
    """
    linked = tracks.join(artist_keys(dim_artist), "artist_no", "left")
    keyed = assign_dense_keys(linked, "track_no", "track_sk")
    return keyed.select(
        "track_sk",
        business_key(TRACK_PREFIX, "track_no").alias("track_id"),
        "track_name",
        "artist_sk",
        "genre",
        "duration_seconds",
        "album",
        "release_date",
        "track_no",
    )


def track_keys(dim_track: DataFrame) -> DataFrame:
    """``track_no -> track_sk`` lookup of a built track dimension."""
    return dim_track.select("track_no", "track_sk")
