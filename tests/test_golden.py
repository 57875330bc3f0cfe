"""Small hand-made cases for the report's quirks and the type-2 rules.

All artists, listeners, plays and changes below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from cadenza.operators import calendar, reports, scd2
from cadenza.schemas import SOURCE_SCHEMAS, WAREHOUSE_SCHEMAS

D = dt.date
OPEN = D(9999, 12, 31)


@pytest.fixture(scope="module")
def report_tables(spark):
    artists = spark.createDataFrame(
        [(i, f"ART-{i:04d}", name, "MX", "Pop") for i, name in enumerate(["Ana", "Ana", "Bo", "Cy", "Di"], 1)],
        WAREHOUSE_SCHEMAS["dim_artist"],
    )
    tracks = spark.createDataFrame(
        [(10 + a, f"TRK-{10 + a:04d}", f"t{a}", a, "Pop", 400, None, None) for a in range(1, 6)],
        WAREHOUSE_SCHEMAS["dim_track"],
    )
    users = spark.createDataFrame(
        [
            (1, "USR-0001", "u", "MX", "Lima", 30, "F", D(2022, 1, 1), D(2022, 1, 1), D(2023, 6, 1), False),
            (2, "USR-0001", "u", "MX", "Lima", 30, "F", D(2022, 1, 1), D(2023, 6, 1), OPEN, True),
            (3, "USR-0002", "v", "MX", "Madrid", 30, "F", D(2022, 1, 1), D(2022, 1, 1), OPEN, True),
        ],
        WAREHOUSE_SCHEMAS["dim_user"],
    )
    facts = spark.createDataFrame(
        [
            (1, 2, 11, 20240102, 300, 1, True, "mobile"),  # a skipped play counts
            (2, 2, 12, 20241230, 222, 1, False, "mobile"),  # namesake; December day of week 1
            (3, 2, 13, 20240103, 360, 1, False, "mobile"),  # tie
            (4, 2, 14, 20240107, 360, 1, False, "mobile"),  # tie, on a Sunday
            (5, 2, 15, 20240104, 359, 1, False, "mobile"),  # same hours, lower rank
            (6, 1, 15, 20240102, 400, 1, False, "mobile"),  # closed version: dropped
            (7, 3, 13, 20240103, 180, 1, False, "mobile"),  # second region
            (8, 2, 15, 20240108, 400, 1, False, "mobile"),  # week 2: dropped
            (9, 2, 15, 20230103, 400, 1, False, "mobile"),  # another year: dropped
            (10, 2, 99, 20240102, 400, 1, False, "mobile"),  # unknown track: dropped
            (11, 3, 14, 20240105, None, 1, False, "mobile"),  # a NULL sum ranks last
        ],
        WAREHOUSE_SCHEMAS["fact_streams"],
    )
    return facts, calendar.build_dim_date(spark), tracks, artists, users


def test_report_golden_case(report_tables):
    out = reports.top_artists_by_hours(*report_tables, as_of=D(2024, 1, 4), k=10).collect()
    assert [tuple(r) for r in out] == [
        ("Ana", "Lima", 0.14, 1),
        ("Bo", "Lima", 0.1, 2),
        ("Cy", "Lima", 0.1, 2),
        ("Di", "Lima", 0.1, 3),
        ("Bo", "Madrid", 0.05, 1),
        ("Cy", "Madrid", None, 2),
    ]


def test_report_cut_keeps_ties(report_tables):
    out = reports.top_artists_by_hours(*report_tables, as_of=D(2024, 1, 4), k=2).collect()
    assert sorted((r.artist_name, r.region) for r in out) == [
        ("Ana", "Lima"), ("Bo", "Lima"), ("Bo", "Madrid"), ("Cy", "Lima"), ("Cy", "Madrid"),
    ]


@pytest.fixture(scope="module")
def scd2_inputs(spark):
    listeners = spark.createDataFrame(
        [
            (1, "A", "MX", "Lima", 30, "F", D(2022, 3, 1)),
            (2, "B", "US", "NYC", 40, "M", D(2023, 1, 1)),
        ],
        SOURCE_SCHEMAS["listeners"],
    )
    at = dt.datetime(2024, 1, 1)
    changes = spark.createDataFrame(
        [
            (1, 1, D(2022, 6, 1), "Madrid", at),  # applied
            (2, 1, D(2022, 9, 1), "Madrid", at),  # same region
            (3, 1, D(2023, 2, 1), "GDL", at),  # a later change that day wins
            (4, 1, D(2023, 2, 1), "Lima", at),  # applied
            (5, 2, D(2023, 1, 1), "LAX", at),  # not after valid_from
            (6, 2, D(2026, 1, 1), "LAX", at),  # past the horizon
            (7, 9, D(2023, 5, 1), "LAX", at),  # unknown user
            (8, None, D(2023, 5, 1), "LAX", at),  # incomplete
        ],
        SOURCE_SCHEMAS["region_changes"],
    )
    return listeners, changes


EXPECTED_DIM = [
    (1, "USR-0001", "Lima", D(2022, 3, 1), D(2022, 6, 1), False),
    (2, "USR-0002", "NYC", D(2023, 1, 1), OPEN, True),
    (3, "USR-0001", "Madrid", D(2022, 6, 1), D(2023, 2, 1), False),
    (4, "USR-0001", "Lima", D(2023, 2, 1), OPEN, True),
]


def _dim_rows(df):
    return sorted(tuple(r) for r in df.select("user_sk", "user_id", "region", "valid_from", "valid_to", "is_current").collect())


def test_scd2_golden_case(scd2_inputs):
    listeners, changes = scd2_inputs
    assert _dim_rows(scd2.build_dim_user(listeners, changes)) == EXPECTED_DIM


def test_scd2_outcomes(scd2_inputs):
    listeners, changes = scd2_inputs
    out = {r.change_seq: (r.outcome, r.new_user_sk) for r in scd2.region_change_outcomes(listeners, changes).collect()}
    assert out == {
        1: ("applied", 3),
        2: ("same_region", None),
        3: ("superseded", None),
        4: ("applied", 4),
        5: ("not_after_start", None),
        6: ("past_horizon", None),
        7: ("unknown_user", None),
        8: ("incomplete", None),
    }


def test_reapplying_the_feed_changes_nothing(scd2_inputs):
    listeners, changes = scd2_inputs
    dim = scd2.build_dim_user(listeners, changes)
    again = scd2.apply_region_changes(dim.drop("user_no"), changes)
    assert _dim_rows(again) == EXPECTED_DIM


def test_merge_closes_current_version_and_keys_after_maximum(spark, scd2_inputs):
    listeners, changes = scd2_inputs
    dim = scd2.build_dim_user(listeners, changes).drop("user_no")
    batch = spark.createDataFrame(
        [
            (20, 2, D(2024, 3, 1), "Miami", dt.datetime(2024, 3, 2)),
            (21, 2, D(2024, 5, 1), "NYC", dt.datetime(2024, 5, 2)),
            (22, 1, D(2023, 1, 1), "GDL", dt.datetime(2024, 5, 2)),  # before the current version: dropped
        ],
        SOURCE_SCHEMAS["region_changes"],
    )
    merged = _dim_rows(scd2.apply_region_changes(dim, batch))
    assert merged == [
        EXPECTED_DIM[0],
        (2, "USR-0002", "NYC", D(2023, 1, 1), D(2024, 3, 1), False),
        EXPECTED_DIM[2],
        EXPECTED_DIM[3],
        (5, "USR-0002", "Miami", D(2024, 3, 1), D(2024, 5, 1), False),
        (6, "USR-0002", "NYC", D(2024, 5, 1), OPEN, True),
    ]


def test_initial_versions_take_table_defaults(spark, scd2_inputs):
    listeners, _ = scd2_inputs
    rows = scd2.initial_versions(listeners).select("valid_to", "is_current").distinct().collect()
    assert [tuple(r) for r in rows] == [(OPEN, True)]


def test_apply_defaults_only_fills_absent_columns(spark):
    schema = T.StructType([T.StructField("user_sk", T.IntegerType()), T.StructField("valid_to", T.DateType())])
    df = spark.createDataFrame([(1, None)], schema)
    out = scd2.apply_defaults(df).collect()[0]
    assert out.valid_to is None and out.is_current is True
