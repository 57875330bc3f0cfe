"""Continuous type-2 merge of the region-change feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cadenza.plans import incremental
from cadenza.schemas import DEFAULT_HORIZON
from cadenza.sources.warehouse import Warehouse
from cadenza.streaming import feeds


def start_region_changes_merge(
    changes: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    *,
    name: str = "region_changes",
    horizon: dt.date = DEFAULT_HORIZON,
    available_now: bool = True,
) -> StreamingQuery:
    """Start merging a region-change stream into the stored type-2 user dimension.

    Each micro-batch is applied with :func:`cadenza.plans.incremental.merge_changes_in_any_order`
    (which also re-keys stored facts whose version was split) and committed
    under ``<name>:<query id>:<epoch>``. The result is the same however the feed
    is split into batches.
    """

    session = changes.sparkSession

    def merge_batch(batch: DataFrame, epoch: int) -> None:
        incremental.merge_changes_in_any_order(warehouse, batch, horizon=horizon, tag=feeds.epoch_tag(session, name, epoch))

    writer = changes.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.queryName(name).start()
