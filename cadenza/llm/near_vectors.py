"""Near-duplicate vectors by sorted projection passes.

A pass gives each vector a row of random hashes: on which side of random planes it
lies. Sorted by these hashes, one after the other, near vectors tend to stand
close together, and each is compared with a bounded window of neighbours. Every
pass has planes of its own, and what any of them finds is united. The number of
passes follows from the largest label, so that a pair at the limit is missed with
a chance of ``MISSED`` at most where vectors spread evenly.

A pass tells only which vectors hang together, so large groups give few rows. The
links of each vector are counted afterwards within its group. Vectors near the
group's centre, by half the angle of the limit, are all linked to each other and
only need counting; the others are compared with the whole group, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, functions as F

from cadenza.llm.batches import runs
from cadenza.llm.components import connected_components
from cadenza.session import checkpoint_root, scratch_dir

LEAST_COSINE = 0.93
#: Vectors compared at once. Each meets at least so many that follow it in order.
WINDOW = 256
MISSED = 0.005
#: Random planes of a pass.
PLANES = 62
#: Vectors of a group that are held at once while links are counted.
HELD = 2048
#: Angles this close to a limit are not trusted.
MARGIN = 1e-6


def passes_for(size: int, least: float = LEAST_COSINE, missed: float = MISSED) -> int:
    """Passes after which a pair at the limit is missed with a chance of ``missed``, among ``size`` vectors.

    A window holds what agrees in the first ``log2(size / WINDOW)`` hashes.
    """
    found = (1 - math.acos(least) / math.pi) ** max(0.0, math.log2(max(size, 1) / WINDOW))
    return 1 if found >= 1 else math.ceil(math.log(missed) / math.log(1 - found))


def unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch, all of one dimension, at length one and in double precision."""
    x = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(batch.num_rows, -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def sort_keys(rows: DataFrame, passes: int) -> DataFrame:
    """``rows`` once for each pass (column ``pass``), with the hashes of that pass as the bits of ``key``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (dims,), part in runs(batches, "dims"):
            x, bits = unit_vectors(part), 1 << np.arange(PLANES)[::-1]
            for k in range(passes):
                planes = np.random.default_rng([k, dims]).standard_normal((dims, PLANES))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), k)), pa.array((x @ planes > 0) @ bits), *part.columns], names=["pass", "key", *part.schema.names])

    return rows.mapInArrow(run, f"pass long, key long, {_kinds(rows)}")


def _kinds(rows: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)


def group_of(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it can reach."""
    group = np.arange(len(linked))
    while True:
        least = np.where(linked, group, len(linked)).min(axis=1, initial=len(linked))
        new = np.minimum(group, least)
        new = new[new]
        if (new == group).all():
            return group
        group = new


def link_neighbours(batches: Iterator[pa.RecordBatch], least: float, *columns: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between sorted rows that are alike in ``columns``, as arrays of row numbers."""
    for _, parts in groupby(runs(batches, *columns), key=lambda part: part[0]):
        row, x = np.zeros(0, np.int64), None
        for _, part in parts:
            for a in range(0, part.num_rows, WINDOW):
                own = part.slice(a, WINDOW)
                # The window: these rows, and up to twice as many before them.
                row = np.concatenate([row[-2 * WINDOW :], own.column("row").to_numpy()])
                x = np.concatenate([x[-2 * WINDOW :], unit_vectors(own)]) if x is not None else unit_vectors(own)
                group = group_of(x @ x.T >= least)
                some = np.flatnonzero(group != np.arange(len(group)))
                yield row[some], row[group[some]]


def find_links(rows: DataFrame, passes: int, least: float = LEAST_COSINE) -> DataFrame:
    """Links ``a``, ``b`` that hold together all groups of near ``rows`` that the passes find."""
    order = ["pass", "label", "dims", "key", "row"]
    ordered = sort_keys(rows, passes).repartitionByRange(*order).sortWithinPartitions(*order)
    kinds = _kinds(ordered)
    names = ["a", "b", "border", *ordered.columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, last, task = [], [], TaskContext.get().partitionId()

        def seen() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if sum(b.num_rows for b in first) < WINDOW:
                    first.append(batch.slice(0, WINDOW))
                last.append(batch.slice(max(0, batch.num_rows - WINDOW)))
                while sum(b.num_rows for b in last[1:]) >= WINDOW:
                    last.pop(0)
                yield batch

        def packed(*links: np.ndarray, border: int | None = None, rows: pa.RecordBatch | None = None) -> pa.RecordBatch:
            size = rows.num_rows if rows else len(links[0])
            ends = [pa.nulls(size, pa.int64())] * 2 if rows else map(pa.array, links)
            of = rows.columns if rows else [pa.nulls(size, f.type) for f in last[0].schema]
            return pa.RecordBatch.from_arrays([*ends, pa.array([border] * size, pa.int64()), *of], names=names)

        for a, b in link_neighbours(seen(), least, "pass", "label", "dims"):
            yield packed(a, b)
        # The rows on both sides of a border between tasks meet afterwards.
        if first:
            end = pa.Table.from_batches(last)
            for border, side in ((task - 1, pa.Table.from_batches(first).slice(0, WINDOW)), (task, end.slice(max(0, end.num_rows - WINDOW)))):
                for part in side.to_batches():
                    yield packed(border=border, rows=part)

    folder = scratch_dir(rows.sparkSession, "vector-links")
    ordered.mapInArrow(run, f"a long, b long, border long, {kinds}").write.parquet(folder)
    found = rows.sparkSession.read.parquet(folder)
    borders = found.where("border is not null").drop("a", "b").repartition("border").sortWithinPartitions("border", *order)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for a, b in link_neighbours(batches, least, "border", "pass", "label", "dims"):
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return found.where("a is not null").select("a", "b").union(borders.mapInArrow(across, "a long, b long"))


def count_links(members: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``row`` and ``n_links`` of all ``members`` (``row``, ``vector``, ``dims``, ``component``) within their component."""
    limit = math.acos(least)
    centres = members.groupBy("component").agg(vector_to_array(Summarizer.mean(array_to_vector(F.col("vector").cast("array<double>")))).alias("centre"), F.count("*").alias("size"))

    def near_centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in runs(batches, "dims"):
            centre = part.column("centre").flatten().to_numpy().reshape(part.num_rows, -1)
            with np.errstate(all="ignore"):  # without a centre, a vector isn't near it
                cosine = (unit_vectors(part) * centre).sum(axis=1) / np.linalg.norm(centre, axis=1)
                core = np.arccos(np.clip(cosine, -1, 1)) < limit / 2 - MARGIN
            part = part.drop_columns(["centre"])
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(core)], names=[*part.schema.names, "core"])

    joined = members.join(centres, "component")
    judged = joined.mapInArrow(near_centre, f"{_kinds(joined.drop('centre'))}, core boolean").checkpoint()
    cores = judged.where("core").groupBy("component").agg(F.count("*").alias("cores"))
    sure = judged.where("core").join(cores, "component").select("row", (F.col("cores") - 1).alias("n"))

    # Those further out ask every part of their group.
    parts = F.ceil(F.col("size") / HELD).cast("int")
    outer = judged.where("not core")
    held = judged.join(outer.select("component").distinct(), "component", "left_semi").withColumn("part", F.pmod(F.xxhash64("row"), parts).cast("int"))
    asking = outer.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    dealt = held.withColumn("asks", F.lit(False)).unionByName(asking.withColumn("asks", F.lit(True)))
    dealt = dealt.repartition("component", "part").sortWithinPartitions("component", "part", "asks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in groupby(runs(batches, "component", "part", "asks"), key=lambda part: part[0][:2]):
            own, x, found = [], None, None
            for (*_, asks), part in parts:
                if not asks:
                    own.append(part)
                    continue
                if x is None and own:
                    x, row = np.concatenate([unit_vectors(p) for p in own]), np.concatenate([p.column("row").to_numpy() for p in own])
                    core, found = np.concatenate([p.column("core").to_numpy(zero_copy_only=False) for p in own]), np.zeros(len(row), np.int64)
                for a in range(0, part.num_rows if own else 0, HELD):
                    some = part.slice(a, HELD)
                    linked = (unit_vectors(some) @ x.T >= least) & (some.column("row").to_numpy()[:, None] != row)
                    found += linked.sum(axis=0)
                    yield pa.RecordBatch.from_arrays([some.column("row"), pa.array(linked.sum(axis=1))], names=["row", "n"])
            if found is not None:
                yield pa.RecordBatch.from_arrays([pa.array(row[core]), pa.array(found[core])], names=["row", "n"])

    return sure.union(dealt.mapInArrow(compare, "row long, n long")).groupBy("row").agg(F.sum("n").alias("n_links"))


def near_vectors(vectors: DataFrame, least: float = LEAST_COSINE, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Groups of vectors of one label whose cosine is ``least`` or more, directly or through others.

    Returns for every row: ``id_col``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id that it can reach) and ``kept`` (its own is the
    smallest). A vector that is null, empty or zero, or holds null or a number that
    isn't finite, links with nothing, as does one without a label; vectors of
    different dimension never link. Repeated rows are linked to each other. Further
    columns are ignored.
    """
    checkpoint_root(vectors.sparkSession)
    finite = lambda v: F.coalesce(F.abs(v) < math.inf, F.lit(False))
    vector = F.col("vector")
    usable = F.col("label").isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda v: v != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.xxhash64(label_col).alias("hash"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    rows = rows.withColumns({"usable": F.coalesce(usable, F.lit(False)), "dims": F.size("vector"), "row": F.monotonically_increasing_id()}).drop("label").checkpoint()
    some = rows.where("usable").select("row", F.col("hash").alias("label"), "dims", "vector")
    largest = some.groupBy("label", "dims").count().agg(F.max("count")).first()[0] or 0
    groups = connected_components(find_links(some, passes_for(largest, least), least)).withColumnsRenamed({"node": "row"})
    members = some.join(groups, "row").select("row", "dims", "vector", "component").checkpoint()
    smallest = rows.select("row", "id").join(groups, "row").groupBy("component").agg(F.min("id").alias("smallest"))
    of_row = groups.join(smallest, "component").select("row", "smallest").join(count_links(members, least), "row")
    found = rows.select("row", "id").join(of_row, "row", "left").withColumn("component_id", F.coalesce("smallest", "id"))
    return found.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
