"""Jobs over a small made-up data set full of awkward rows, against the reference SQL.

All names, dates and values below are invented for the test.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from cadenza.plans import queries
from cadenza.schemas import SOURCE_SCHEMAS

D, TS = dt.date, dt.datetime


def _artists():
    return [
        (10, "Ana", "MX", "Pop"),
        (20, "Ana", "mx", "Rock"),  # namesake, code in lower case
        (30, None, None, ""),  # no name, empty genre
        (40, " Bo ", "USA", "K-Pop"),  # spaces and codes outside the lists
        (3_000_000_000_000, "Cy", "KR", "Jazz"),  # a key longer than four digits
    ]


def _tracks():
    return [
        (1, "Hot", 10, "Pop", 213, "A", D(2020, 1, 1)),
        (2, "Two", 20, "Rock", 180, None, None),
        (3, "Three", 30, " Jazz", None, "B", D(2021, 5, 5)),
        (4, "Four", 40, "Hip Hop", 20, "C", D(2019, 3, 3)),
        (5, "Five", None, "Pop", 200, "D", D(2018, 1, 1)),  # no artist
        (6, "Six", 99, "Pop", 1900, "E", D(2017, 1, 1)),  # unknown artist
        (7, "Seven", 3_000_000_000_000, "Jazz", 240, "F", D(2016, 1, 1)),
    ]


def _listeners():
    return [
        (1, "Uno", "MX", "Lima", 30, "F", D(2022, 1, 1)),
        (2, "Dos", "US", None, 0, "f", D(2022, 2, 1)),  # NULL region, impossible age
        (3, "Tres", "CO", "Bogota\u0301", 120, "X", D(2022, 3, 1)),  # decomposed accent
        (4, "Cuatro", "ES", "Madrid", 40, "M", D(2024, 6, 10)),  # signs up in the report week
        (5, "Cinco", "BR", "NYC ", None, None, D(2023, 1, 1)),
        (6, None, None, "", 25, "", D(2022, 1, 1)),
    ]


def _changes():
    at = TS(2024, 1, 1, 8)
    return [
        (100, 1, D(2023, 1, 1), "Madrid", at),
        (101, 1, D(2023, 1, 1), "GDL", at),  # same day, higher sequence wins
        (102, 1, D(2023, 1, 1), "GDL", at),  # resent copy under a new sequence: wins
        (103, 1, D(2023, 3, 1), "GDL", at),  # same region as in force
        (104, 1, D(2024, 6, 11), "Lima", TS(2024, 9, 1)),  # recorded late
        (105, 1, D(2024, 2, 1), "NYC", TS(2024, 8, 1)),  # late and out of date order
        (106, 2, D(2023, 5, 1), "LAX", at),  # from a NULL region: applied
        (107, 3, D(2022, 3, 1), "Lima", at),  # on the signup day: refused
        (108, 4, D(2026, 1, 2), "CDMX", at),  # past the horizon
        (109, 77, D(2023, 1, 1), "CDMX", at),  # unknown listener
        (110, None, D(2023, 1, 1), "CDMX", at),  # incomplete
        (111, 5, None, "CDMX", at),  # incomplete
        (112, 5, D(2024, 1, 1), None, at),  # incomplete
        (113, 3, D(2024, 6, 12), "Bogot\u00e1", at),  # precomposed: differs from the decomposed form
        (114, 6, D(2025, 12, 31), "MTY", at),  # on the horizon: applied
    ]


def _plays():
    rows = []
    base = TS(2024, 6, 12, 9)
    # One play id delivered 3000 times; the earliest copy is the play.
    for i in range(3000):
        rows.append((1, 1, 1, base, 100 + i, False, "mobile", TS(2024, 6, 12, 10) + dt.timedelta(seconds=3000 - i)))
    # A hot track played by everyone across the report week and elsewhere.
    pid = 10
    for day in range(-3, 10):
        for user in (1, 2, 3, 4, 5, 6):
            played = TS(2024, 6, 12, 12) + dt.timedelta(days=day, minutes=user)
            rows.append((pid, user, 1 + (pid % 7), played, 60 + pid % 300, pid % 4 == 0, "Mobile ", played))
            pid += 1
    rows += [
        (900, None, 1, TS(2024, 6, 12, 1), 100, False, "tablet", TS(2024, 6, 12, 2)),  # no listener
        (901, 1, None, TS(2024, 6, 12, 1), 100, False, "tablet", TS(2024, 6, 12, 2)),  # no track
        (902, 77, 1, TS(2024, 6, 12, 1), 100, False, "tablet", TS(2024, 6, 12, 2)),  # unknown listener
        (903, 1, 88, TS(2024, 6, 12, 1), 100, False, "tablet", TS(2024, 6, 12, 2)),  # unknown track
        (904, 4, 2, TS(2024, 6, 9, 23), 100, False, "tablet", TS(2024, 6, 10, 2)),  # before signup
        (905, 1, 2, TS(2026, 1, 5, 1), 100, False, "tablet", TS(2026, 1, 5, 2)),  # after the horizon
        (906, 77, 88, TS(2026, 1, 5, 1), None, None, None, TS(2026, 1, 5, 2)),  # every reason at once
        (907, 1, 2, TS(2024, 6, 11, 0), 100, False, "", TS(2024, 7, 30)),  # on a change date, 49 days late
        (908, 3, 7, TS(2024, 6, 16, 23, 59, 59, 999999), -40, None, "smart_tv", TS(2024, 6, 17)),  # Sunday night
        (909, 3, 7, TS(2024, 6, 17, 0, 0, 0), None, True, "SmartTV", TS(2024, 6, 17)),  # next week
        (910, 5, 3, TS(2025, 12, 31, 12), 30, False, "desktop", TS(2025, 12, 31, 13)),
        (910, 5, 3, TS(2025, 12, 31, 12), 30, False, "desktop", TS(2025, 12, 31, 13)),  # exact copy
    ]
    return rows


@pytest.fixture(scope="module")
def odd_folder(spark):
    folder = tempfile.mkdtemp(prefix="odd-", dir=spark.conf.get("spark.checkpoint.dir"))
    for name, rows in (
        ("artists", _artists()),
        ("tracks", _tracks()),
        ("listeners", _listeners()),
        ("region_changes", _changes()),
        ("plays", _plays()),
    ):
        spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_earliest_copy_is_the_play(spark, odd_folder):
    facts = queries.build_fact_streams(spark, odd_folder)
    first = [r for r in facts.collect() if r.stream_sk == 1]
    assert first and first[0].listened_seconds == 100 + 2999


def test_odd_report_is_not_empty(spark, odd_folder):
    rows = queries.top_artists_by_hours(spark, odd_folder).collect()
    assert len(rows) >= 5 and any(r.total_hours is not None for r in rows)
    domain = {(r.column_name, r.value) for r in queries.domain_violations(spark, odd_folder).collect()}
    assert ("region", "Bogota\u0301") in domain and ("region", "Bogot\u00e1") not in domain
