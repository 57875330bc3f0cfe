"""Stops, repeated loads and refused feeds against the stored warehouse."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from cadenza.plans import queries
from cadenza.sources.raw import read_sources


@pytest.fixture(scope="module")
def small(spark, data_root):
    return read_sources(spark, f"{data_root}/sf0.001")


@pytest.mark.parametrize("job", [queries.top_artists_by_hours, queries.top_artists_by_play_region])
def test_weekly_reports_read_only_their_week(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan" in line and "plays.parquet" in line)
    assert "GreaterThanOrEqual(played_at" in scan
    assert "was_skipped" not in scan.split("ReadSchema")[1] and "device_type" not in scan.split("ReadSchema")[1]


def test_empty_feed_reconciles_to_zero(spark, small):
    from cadenza.operators import facts
    from cadenza.plans.model import build_model

    model = build_model(spark, small.replace(plays=small.plays.limit(0)), persist=False)
    assert facts.reconcile(model.judged_plays).first()["input_rows"] == 0
