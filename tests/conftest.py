from __future__ import annotations

import math
import os
import tempfile

import pytest

from cadenza.session import build_session

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd data sets."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder that holds the test data sets")
    return root


@pytest.fixture(scope="session")
def spark():
    # Spark's Python workers import the library too.
    os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])
    scratch = tempfile.mkdtemp(prefix="cadenza-tests-")
    session = build_session(
        "local[8]",
        "cadenza-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": scratch,
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_query(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` run by DuckDB over the raw feeds in ``folder``."""
    import duckdb

    con = duckdb.connect()
    for name in ("artists", "tracks", "listeners", "region_changes", "plays"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value):
    if isinstance(value, float) and not math.isnan(value):
        return round(value, 9)
    return value


def canonical(rows) -> list[tuple]:
    """Rows as tuples, sorted with NULLs placed consistently."""
    tuples = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(tuples, key=lambda t: tuple((v is None, "" if v is None else v) for v in t))
