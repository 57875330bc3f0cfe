"""Continuous fact load from the plays feed, with an optional live weekly report.

The feed is read with Structured Streaming's file source in arrival order.
Each micro-batch is handed to :func:`cadenza.plans.incremental.load_plays`
through ``foreachBatch``:

* copies of a play inside one batch are merged to the earliest-ingested one;
* play ids already in the load ledger (from earlier batches or a batch
  refresh) are skipped, so a copy arriving days later adds nothing;
* facts, rejects, ledger rows and report updates of a batch are committed
  together under the tag ``<name>:<query id>:<epoch>``; when Spark re-runs an
  epoch after a restart, the tag is found and the batch is skipped.

Together with the stream's checkpoint this gives exactly-once results
across stops and restarts. No watermark is used: a play is never dropped for
arriving late, because lateness is judged against the ledger, not against
event time, and the ledger is a stored table rather than state held in
executor memory.

The live report keeps the report week's (artist, region) sums as a small
table; each batch folds its own pre-aggregated contribution into it and
replaces the ranked report. Stored facts are read only when the sums are
missing: at the start, after a refresh or a merge of region changes, and when
another week is reported.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from cadenza.functions.numbers import seconds_to_hours
from cadenza.operators import reports
from cadenza.plans import incremental
from cadenza.schemas import DEFAULT_HORIZON
from cadenza.sources.warehouse import Warehouse
from cadenza.streaming import feeds


def weekly_report_update(warehouse: Warehouse, as_of: dt.date, k: int):
    """``extra`` hook of :func:`load_plays` that keeps the report of ``as_of``'s week current."""
    number, year = reports.reporting_period(as_of)

    def sums_of(fact_rows: DataFrame) -> DataFrame:
        week = fact_rows.join(F.broadcast(reports.week_days(warehouse.read("dim_date"), as_of)), "date_sk", "left_semi")
        dims = (warehouse.read(name) for name in ("dim_track", "dim_artist", "dim_user"))
        sums = reports.seconds_by_artist_region(week, *dims, current_only=True)
        return sums.select("artist_name", "region", F.col("seconds").cast("long"))

    def update(new_facts: DataFrame) -> dict[str, DataFrame]:
        stored = warehouse.read("weekly_artist_seconds").where((F.col("week") == number) & (F.col("year") == year))
        if not warehouse.has_table("weekly_artist_seconds") or not stored.take(1):
            # A new week, or stored facts have changed: start from the facts loaded so far.
            earlier = sums_of(warehouse.read("fact_streams"))
        else:
            earlier = stored.drop("year", "week")
        sums = earlier.unionByName(sums_of(new_facts)).groupBy("artist_name", "region").agg(F.sum("seconds").alias("seconds"))
        report = reports.rank_top_k(sums, ["region"], k).select(
            "artist_name", "region", seconds_to_hours("seconds").alias("total_hours"), "ranking"
        )
        dated = sums.withColumns({"year": year, "week": number})
        return {"weekly_artist_seconds": dated, "weekly_top_artists": report}

    return update


def start_plays_to_facts(
    plays: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    *,
    name: str = "plays",
    horizon: dt.date = DEFAULT_HORIZON,
    report_as_of: dt.date | None = None,
    report_k: int = reports.DEFAULT_K,
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading a plays stream into ``warehouse`` (see the module notes).

    With ``report_as_of`` the weekly top-artists report of that week is kept
    in ``weekly_top_artists``. ``available_now`` processes what has arrived
    and stops; otherwise the query keeps running.
    """
    extra = weekly_report_update(warehouse, report_as_of, report_k) if report_as_of else None
    session = plays.sparkSession

    def load_batch(batch: DataFrame, epoch: int) -> None:
        tag = feeds.epoch_tag(session, name, epoch)
        incremental.load_plays(warehouse, batch, horizon=horizon, tag=tag, extra=extra)

    writer = plays.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.queryName(name).start()
