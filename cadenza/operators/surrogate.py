"""Dense surrogate keys without a single-partition window.

``row_number()`` over an unpartitioned window sends every row to one task,
and ``monotonically_increasing_id`` is neither dense nor stable. Instead the
ordering column is cut into ranges whose bounds come from a small sample,
chosen by a hash of the keys; each row's range is a deterministic function of its value, so
the per-range counts and the numbering agree however Spark partitions,
retries or recomputes the work. Each range is numbered by its own window
task, offset by the prefix sum of the counts of the ranges below it.

The number of ranges grows with the input: one per ``rows_per_bucket``
rows, but never fewer than four for each of the session's cores once there are
more than ``min_rows_per_bucket`` rows in each, so mid-sized inputs are numbered by
all cores and tiny ones by a single window partition. Each range has a task of its
own, which therefore sorts no more rows in a large input than in a small one.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

ROWS_PER_BUCKET = 500_000
MIN_ROWS_PER_BUCKET = 50_000
MAX_BUCKETS = 65_536

# Keys sampled for each range, about. Bounds only balance the ranges; exact counts follow.
SAMPLED_PER_BUCKET = 40

_BUCKET = "__key_bucket"
_AS_DOUBLE = "__key_as_double"


def _bucket_bounds(df: DataFrame, order_col: str, rows: int, buckets: int) -> list[float]:
    """Bounds between ranges, from about ``SAMPLED_PER_BUCKET`` keys for each.

    One job looks for these keys in all partitions at once and brings them as Arrow
    batches, in which each takes eight bytes.
    """
    slots = 1 << 40
    share = min(1.0, SAMPLED_PER_BUCKET * buckets / rows)
    chosen = df.where(F.pmod(F.xxhash64(order_col), F.lit(slots)) < int(share * slots))
    keys = np.sort(chosen.select(F.col(order_col).cast("double").alias("key")).toArrow().column("key").to_numpy())
    return sorted({float(keys[i * len(keys) // buckets]) for i in range(1, buckets)}) if len(keys) else []


def _bucketed(df: DataFrame, order_col: str, bounds: list[float]) -> DataFrame:
    """Tag rows with the index of their value range (monotone in ``order_col``)."""
    from pyspark.ml.feature import Bucketizer

    # The double image of a 64-bit key is monotone non-decreasing, so range
    # indexes stay ordered even where nearby keys share a double.
    splits = [-math.inf, *bounds, math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol=_AS_DOUBLE, outputCol=_BUCKET, handleInvalid="keep")
    tagged = bucketizer.transform(df.withColumn(_AS_DOUBLE, F.col(order_col).cast("double")))
    return tagged.withColumn(_BUCKET, F.col(_BUCKET).cast("int")).drop(_AS_DOUBLE)


def assign_dense_keys(
    df: DataFrame,
    order_col: str,
    key_col: str,
    *,
    start: int = 1,
    key_type: str = "int",
    rows_per_bucket: int = ROWS_PER_BUCKET,
    min_rows_per_bucket: int = MIN_ROWS_PER_BUCKET,
    max_buckets: int = MAX_BUCKETS,
) -> DataFrame:
    """Add ``key_col`` numbering the rows start, start+1, ... by ascending ``order_col``.

    ``order_col`` must be unique and non-null. The key of a row depends only
    on the set of ``order_col`` values, never on partitioning. The input is
    read more than once (a count and, when there are several ranges, a sample and
    a count of each), so callers should persist an expensive ``df`` first.
    """
    n = df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    by_size = math.ceil(n / max(1, rows_per_bucket))
    by_cores = min(4 * parallelism, n // max(1, min_rows_per_bucket))
    buckets = min(max_buckets, max(1, by_size, by_cores))
    bounds = _bucket_bounds(df, order_col, n, buckets) if buckets > 1 else []
    if not bounds:
        tagged = df.withColumn(_BUCKET, F.lit(0))
        offset: Column = F.lit(0).cast("long")
    else:
        tagged = _bucketed(df, order_col, bounds)
        counts = dict(tagged.groupBy(_BUCKET).count().collect())
        tagged = tagged.repartitionById(len(bounds) + 1, F.col(_BUCKET))
        offsets, running = [], 0
        for b in range(len(bounds) + 1):
            offsets.append(running)
            running += counts.get(b, 0)
        offset = F.element_at(F.lit(offsets).cast("array<bigint>"), F.col(_BUCKET) + 1)
    position = F.row_number().over(Window.partitionBy(_BUCKET).orderBy(F.col(order_col)))
    key = (F.lit(start).cast("long") - 1 + offset + position).cast(key_type)
    return tagged.withColumn(key_col, key).drop(_BUCKET)
