"""Every named job against its DuckDB reference SQL, on a regular and an odd data set."""

from __future__ import annotations

import pytest

from cadenza.plans import queries
from cadenza.plans.reference_sql import reference_sql
from conftest import canonical, duck_query

JOBS = sorted(reference_sql())
DATA_SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("data_set", DATA_SETS)
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, data_root, name, data_set):
    folder = f"{data_root}/{data_set}"
    job = getattr(queries, name)
    got = job(spark, folder)
    want_cols, want = duck_query(folder, reference_sql()[name])
    assert got.columns == want_cols
    got_rows = canonical(got.collect())
    want_rows = canonical(want)
    assert len(got_rows) == len(want_rows)
    assert got_rows == want_rows
