"""Rows that arrive late or out of order: quarantined plays, region changes, and the stored weekly sums."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from cadenza.operators import codes
from cadenza.plans import queries
from cadenza.schemas import DEFAULT_HORIZON
from cadenza.sources.raw import read_sources
from conftest import canonical

FACTS = ["user_id", "valid_from", "track_id", "date_sk", "listened_seconds", "was_skipped", "device_type"]
VERSIONS = ["user_id", "region", "valid_from", "valid_to", "is_current"]


@pytest.fixture(scope="module")
def small(spark, data_root):
    return read_sources(spark, f"{data_root}/sf0.001")


def test_standardizing_again_changes_nothing(spark):
    # Made-up spellings for the test.
    rows = [(1, "a", "mx ", "hip hop"), (2, "b", None, "R & B"), (3, "c", "USA", ""), (4, "d", "M_X", "HIP-HOP")]
    artists = spark.createDataFrame(rows, "artist_no long, artist_name string, country string, genre string")
    once = codes.standardize(artists, "artists")
    want = [(1, "a", "MX", "Hip-Hop"), (2, "b", None, "R&B"), (3, "c", "USA", ""), (4, "d", "MX", "Hip-Hop")]
    assert canonical(once.collect()) == canonical(want)
    assert canonical(codes.standardize(once, "artists").collect()) == canonical(want)


def test_rows_of_a_common_spelling_stay_spread(spark):
    plays = spark.range(800).selectExpr("id play_id", "'Mobile' device_type").repartition(8, "play_id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = codes.standardize(plays, "plays").groupBy(F.spark_partition_id(), "device_type").count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(found) > 4 and {r["device_type"] for r in found} == {"mobile"}


def test_spelling_is_worked_out_for_distinct_values_only(spark, small):
    plan = codes.standardize(small.plays, "plays")._jdf.queryExecution().optimizedPlan().toString().splitlines()
    worked_out = next(i for i, line in enumerate(plan) if "ArrowEvalPython" in line)
    assert "Aggregate [device_type" in plan[worked_out + 1] or "Aggregate [spelling" in plan[worked_out + 1]
