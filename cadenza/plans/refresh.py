"""Full rebuild of the warehouse from the five raw sources.

Order of work:

1. read the sources with their declared schemas;
2. check the keys of the artist, track, listener and region-change feeds;
3. build every table lazily (:func:`cadenza.plans.model.build_model`), with
   the calendar extended through the load horizon so every fact day has a
   calendar row;
4. check every table's key (unique, non-NULL) and dim_user's required
   validity columns; any violation raises :class:`LoadCheckError` and nothing
   is written;
5. write all tables and commit them together (see
   :class:`cadenza.sources.warehouse.Warehouse`): a stopped or failed run
   leaves the previous state, and a rerun gives the same tables because every
   key is a deterministic function of the sources.

The summary has one row per written table with its row count, plus
``dim_user_changes``: versions beyond each listener's first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from cadenza.operators import calendar, checks
from cadenza.plans.model import Model, build_dimensions, build_model
from cadenza.schemas import DEFAULT_HORIZON, DIM_USER_REQUIRED, KEPT_TABLES, REPORT_TABLES, SOURCE_KEYS, WAREHOUSE_KEYS, WAREHOUSE_SCHEMAS
from cadenza.sources.literal import literal_frame
from cadenza.sources.raw import Sources, read_sources
from cadenza.sources.warehouse import Warehouse

EMPTY_AT_START = ["fact_streams", "rejected_plays", "play_ledger"]
REFRESHED = ["dim_date", "dim_artist", "dim_track", "dim_user", "fact_streams", "rejected_plays"]


def blocking_violations(tables: dict[str, DataFrame], dim_user: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Key violations of ``tables`` and NULL counts of dim_user's required columns."""
    keys = checks.all_key_violations({name: (df, WAREHOUSE_KEYS[name]) for name, df in tables.items()})
    nulls = checks.not_null_violations(dim_user, DIM_USER_REQUIRED)
    return keys, nulls


def source_violations(sources: Sources) -> DataFrame:
    """Repeated or missing keys of the feeds in which a key must not repeat (a play may arrive twice)."""
    feeds = {name: (getattr(sources, name), key) for name, key in SOURCE_KEYS.items() if name != "plays"}
    return checks.all_key_violations(feeds)


def enforce(keys: DataFrame, nulls: DataFrame | None = None) -> None:
    """Raise :class:`LoadCheckError` when either check found anything."""
    bad_keys = keys.limit(20).collect()
    bad_nulls = [r for r in nulls.collect() if r["null_rows"]] if nulls is not None else []
    if bad_keys or bad_nulls:
        detail = [f"{r['table_name']}.{r['key_value']} x{r['rows']}" for r in bad_keys]
        detail += [f"{r['column_name']} NULL x{r['null_rows']}" for r in bad_nulls]
        raise checks.LoadCheckError("load refused: " + "; ".join(detail))


def model_tables(model: Model) -> dict[str, DataFrame]:
    return {
        "dim_date": model.dim_date,
        "dim_artist": model.dim_artist,
        "dim_track": model.dim_track,
        "dim_user": model.dim_user,
        "fact_streams": model.fact_streams,
        "rejected_plays": model.rejected_plays,
    }


def play_ledger(fact_streams: DataFrame, rejected: DataFrame) -> DataFrame:
    """Every judged play id with the fact it became (NULL when rejected).

    Files are sorted by id so that later loads can skip row groups outside a
    batch's id range.
    """
    return (
        fact_streams.select("play_id", "stream_sk")
        .unionByName(rejected.select("play_id", F.lit(None).cast("long").alias("stream_sk")))
        .sortWithinPartitions("play_id")
    )


def refresh_warehouse(
    spark: SparkSession,
    sources: Sources,
    warehouse: Warehouse,
    *,
    horizon: dt.date = DEFAULT_HORIZON,
    partition_facts: bool = False,
) -> DataFrame:
    """Rebuild, check and replace the warehouse; returns the load summary."""
    enforce(source_violations(sources))
    model = build_model(spark, sources, horizon=horizon)
    try:
        tables = model_tables(model)
        enforce(*blocking_violations(tables, model.dim_user))
        warehouse.commit(
            replace={**tables, "play_ledger": play_ledger(model.fact_streams, model.rejected_plays), "received_changes": sources.region_changes},
            tag="refresh",
            partition_by={"fact_streams": ["date_sk"] if partition_facts else []},
            drop=[*REPORT_TABLES, *KEPT_TABLES],
            forget_tags=True,
        )
    finally:
        model.release()
    return load_summary(warehouse)


def initialize_dimensions(
    spark: SparkSession, sources: Sources, warehouse: Warehouse, *, horizon: dt.date = DEFAULT_HORIZON
) -> int:
    """Store checked dimensions with empty fact, quarantine and ledger tables (for feed-driven loads)."""
    enforce(source_violations(sources))
    dim_artist, dim_track, dim_user, _ = build_dimensions(sources, horizon)
    try:
        dim_date = calendar.calendar_through(spark, horizon)
        dims = {"dim_date": dim_date, "dim_artist": dim_artist, "dim_track": dim_track, "dim_user": dim_user}
        enforce(*blocking_violations(dims, dim_user))
        empty = {name: literal_frame(spark, [], WAREHOUSE_SCHEMAS[name]) for name in EMPTY_AT_START}
        received = {"received_changes": sources.region_changes}
        return warehouse.commit(replace={**dims, **empty, **received}, tag="dimensions", drop=[*REPORT_TABLES, *KEPT_TABLES], forget_tags=True)
    finally:
        for df in (dim_artist, dim_track, dim_user):
            df.unpersist()


def load_summary(warehouse: Warehouse) -> DataFrame:
    """Rows per refreshed table plus ``dim_user_changes``, from the committed state."""
    state = warehouse.state()
    rows = [(name, state[name].rows) for name in REFRESHED if name in state]
    if "dim_user" in state:
        changes = warehouse.read("dim_user").agg(
            (F.count(F.lit(1)) - F.count_distinct("user_id")).alias("n")
        ).first()["n"]
        rows.append(("dim_user_changes", int(changes)))
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
    return literal_frame(warehouse.spark, rows, schema)


def refresh_from_folder(spark: SparkSession, source_root: str, warehouse_root: str, **kwargs) -> DataFrame:
    """Read the raw feeds under ``source_root`` and refresh the warehouse at ``warehouse_root``."""
    return refresh_warehouse(spark, read_sources(spark, source_root), Warehouse(spark, warehouse_root), **kwargs)
