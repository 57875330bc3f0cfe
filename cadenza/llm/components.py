"""Connected components of a large graph, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cadenza.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the columns ``a`` and ``b`` of one ordered type, none null.
    Returns ``node`` and ``component`` for every node that occurs in a link.

    Each step links every larger neighbour of a node to the smallest node around
    it, then every smaller neighbour likewise. Components become stars around
    their smallest node after a number of steps that grows with the logarithm
    of their size, and the number of links never grows. A hot node's neighbours
    are only ever aggregated and joined, never collected.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        # Larger neighbours of each node go to the smallest node around it.
        both = edges.union(edges.select(F.col("b"), F.col("a"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
        large = large.where("a != b").distinct()
        # Smaller neighbours and the node itself go to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        new = small.where("a != b").distinct().checkpoint()
        if not new.exceptAll(edges).take(1) and not edges.exceptAll(new).take(1):
            break
        edges = new
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.toDF("node", "component").union(roots)
