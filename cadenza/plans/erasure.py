"""Removal of listeners who ask to be forgotten."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cadenza.operators import scd2
from cadenza.plans import rollup, sketches
from cadenza.schemas import REPORT_TABLES
from cadenza.session import checkpoint_root
from cadenza.sources.warehouse import Warehouse

PERSONAL_TABLES = ("dim_user", "fact_streams", "rejected_plays", "play_ledger", "received_changes", "weekly_rollup", "audience_sketches", "time_sketches", *REPORT_TABLES)


def erase_listeners(warehouse: Warehouse, listeners: DataFrame) -> DataFrame:
    """Remove the listeners in ``user_no`` from every stored table, in one commit; returns a receipt.

    Their versions, facts, quarantined plays, region changes and ledger entries
    go. All other rows keep their values and keys. Stored weekly sums and sketches
    are worked out anew, and the live report is dropped. The receipt has one row
    for each different listener asked for: ``user_no``, and how many
    ``user_versions``, ``facts`` and ``rejected_plays`` were removed. A null
    ``user_no`` is nobody; a second run removes nothing.

    Folders with earlier contents are removed if this ``warehouse`` object wrote
    them. Those of earlier runs still hold the listeners: remove what
    ``warehouse.unreferenced(PERSONAL_TABLES)`` names once no job reads it. Take
    the listeners out of the feeds as well, or the next full load brings them back.
    """
    checkpoint_root(warehouse.spark)
    gone = listeners.select(F.col("user_no").cast("long").alias("user_no")).where("user_no IS NOT NULL").distinct().checkpoint()
    users, facts, rejected, ledger = (warehouse.read(name) for name in ("dim_user", "fact_streams", "rejected_plays", "play_ledger"))
    versions = scd2.with_user_no(users).join(gone, "user_no", "left_semi").select("user_no", "user_sk").checkpoint()
    own_facts = facts.select("stream_sk", "user_sk").join(versions, "user_sk").select("user_no", "stream_sk").checkpoint()
    own_rejected = rejected.select("play_id", "user_no").join(gone, "user_no", "left_semi").checkpoint()
    receipt = gone
    for name, rows in (("user_versions", versions), ("facts", own_facts), ("rejected_plays", own_rejected)):
        receipt = receipt.join(rows.groupBy("user_no").agg(F.count(F.lit(1)).alias(name)), "user_no", "left")
    receipt = receipt.na.fill(0).checkpoint()
    # A play that was released from the quarantine has two entries, of which only one names its fact.
    own_plays = ledger.join(own_facts, "stream_sk", "left_semi").select("play_id").union(own_rejected.select("play_id"))
    kept_users, kept_facts = users.join(versions, "user_sk", "left_anti"), facts.join(versions, "user_sk", "left_anti")
    replace = {
        "dim_user": kept_users,
        "fact_streams": kept_facts,
        "rejected_plays": rejected.join(gone, "user_no", "left_anti"),
        "play_ledger": ledger.join(own_plays, "play_id", "left_anti").sortWithinPartitions("play_id"),
        "received_changes": warehouse.read("received_changes").join(gone, "user_no", "left_anti"),
        **sketches.of_new_facts(warehouse, kept_facts, kept_users),
    }
    if warehouse.has_table("weekly_rollup"):
        replace["weekly_rollup"] = rollup.weekly_sums(warehouse, kept_facts, kept_users, warehouse.read("dim_track"))
    warehouse.commit(replace=replace, drop=REPORT_TABLES)
    warehouse.remove_own_unreferenced(PERSONAL_TABLES)
    return receipt
