"""Ranked search of all documents for many items at once, over trees of shared terms.

Only terms of the items matter, so each document becomes a short row of such terms
with their counts. A task puts its documents into a tree in which those that start
with the same terms, common ones first, share a path. Every branch knows the
highest count of each term and the smallest length factor below it, which
together bound the score of any document there. The search goes down branch by
branch, with the items for which the bound still reaches their tenth best score.
"""

from __future__ import annotations

import math
from bisect import insort
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from cadenza.llm.batches import encode_words, slices, texts_of
from cadenza.session import scratch_dir

BEST = 10
#: Items searched for in one pass over the documents.
ITEMS = 500
#: Documents in a tree, and those that a branch is not divided below.
TREE, LEAF = 8192, 32
#: By byte: letters and digits, A-Z made small, and all that isn't ASCII; the rest is white.
TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
#: Sums of fewer products than this are exact in double precision.
EXACT_TERMS = 300_000


def terms_of(text: str) -> list[bytes]:
    return text.encode().translate(TERMS).split()


def item_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``item`` and its distinct ``terms``; rows that share an id are one item."""
    light = items.select(F.col(id_col).alias("item"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({*terms_of(t)}) for t in texts_of(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("item"), pa.array(found, pa.list_(pa.binary()))], names=["item", "terms"])

    found = light.mapInArrow(run, f"item {light.schema['item'].dataType.simpleString()}, terms array<binary>")
    return found.select("item", F.explode("terms").alias("term")).groupBy("item").agg(F.collect_set("term").alias("terms"))


@dataclass
class Items:
    """The terms of some items, and what they weigh."""

    terms: list[list[bytes]]
    vocabulary: dict[bytes, int] = field(init=False)

    def __post_init__(self):
        self.vocabulary = {t: i for i, t in enumerate(sorted(set().union(*self.terms)))}

    def weights(self, documents: int, holding: np.ndarray) -> np.ndarray:
        """A row for each term and a column for each item; ``holding`` is how many documents have the term."""
        weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding]
        found = np.zeros((len(weight), len(self.terms)), float if max(map(len, self.terms)) < EXACT_TERMS else np.int64)
        for item, terms in enumerate(self.terms):
            own = [self.vocabulary[t] for t in terms]
            found[own, item] = np.array(weight)[own]
        return found


def restricted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``id``, ``n`` (all terms of the text), and by number the ``terms`` it has of the vocabulary, with their ``times``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                codes, ends, words = encode_words([terms_of(t) for t in texts_of(part, "text")])
                term = np.array([vocabulary.get(w, -1) for w in words], np.int64)[codes] if words else np.zeros(0, np.int64)
                doc = np.repeat(np.arange(part.num_rows), np.diff(ends))
                keys, times = np.unique((doc << 32 | term)[term >= 0], return_counts=True)
                starts = np.searchsorted(keys, np.arange(part.num_rows + 1) << 32).astype(np.int32)
                lists = [pa.ListArray.from_arrays(starts, pa.array(x.astype(np.int32))) for x in (keys & 0xFFFFFFFF, times)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.diff(ends)), *lists], names=["id", "n", "terms", "times"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n long, terms array<int>, times array<int>")


def count_holding(rows: DataFrame, size: int) -> np.ndarray:
    """For each of ``size`` terms, how many documents have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten(), minlength=size)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["term", "n"])

    found = np.zeros(size, np.int64)
    for term, n in rows.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).toLocalIterator():
        found[term] = n
    return found


def gain(times: np.ndarray, factor: np.ndarray | int) -> np.ndarray:
    """What a term adds, before its weight: more for more uses, less for a larger length factor."""
    return 1_000_000_000 * times // (1000 * times + 8 * factor)


@dataclass
class Branch:
    """Documents ``start`` to ``end`` of a tree, whose first ``depth`` terms are the same."""

    start: int
    end: int
    depth: int
    parts: list[Branch] = field(default_factory=list)
    #: The smallest length factor of its documents and, if it has parts, the highest count of each term.
    factor: int = 0
    times: np.ndarray | None = None


class TermTree:
    """Documents by their terms, the most common term first."""

    def __init__(self, terms: list[np.ndarray], times: list[np.ndarray], factor: np.ndarray, size: int):
        # Terms are numbered by how common they are, so the order of bytes is that of the paths.
        self.order = sorted(range(len(terms)), key=[t.astype(">u4").tobytes() for t in terms].__getitem__)
        self.terms, self.times = (np.concatenate([x[i] for i in self.order]).astype(np.int64) for x in (terms, times))
        self.starts = np.cumsum([0, *(len(terms[i]) for i in self.order)])
        self.factor = factor[self.order]
        self.root = Branch(0, len(terms), 0)
        branches = [self.root]
        for branch in branches:  # grows as branches are divided
            branches += self.divide(branch)
        for branch in reversed(branches):
            branch.factor = int(self.factor[branch.start : branch.end].min())
            if branch.parts:
                branch.times = np.zeros(size, np.int64)
                for part in branch.parts:
                    if part.parts:
                        np.maximum(branch.times, part.times, out=branch.times)
                    else:
                        own = slice(self.starts[part.start], self.starts[part.end])
                        np.maximum.at(branch.times, self.terms[own], self.times[own])

    def divide(self, branch: Branch) -> list[Branch]:
        """Part a branch's documents by the first term that not all of them share."""
        first, last = self.starts[branch.start : branch.end], self.starts[branch.start + 1 : branch.end + 1]
        depth = branch.depth
        while branch.end - branch.start > LEAF and (first + depth < last).any():
            following = np.where(first + depth < last, self.terms[np.minimum(first + depth, len(self.terms) - 1)], -1)
            cuts, depth = (np.flatnonzero(np.diff(following)) + 1 + branch.start).tolist(), depth + 1
            if cuts:
                branch.parts = [Branch(a, b, depth) for a, b in zip([branch.start, *cuts], [*cuts, branch.end])]
                break
        return branch.parts

    def scores(self, branch: Branch, weights: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Scores of a branch's documents, one row each, for some items."""
        own = slice(self.starts[branch.start], self.starts[branch.end])
        doc = np.repeat(np.arange(branch.end - branch.start), np.diff(self.starts[branch.start : branch.end + 1]))
        used, at = np.unique(self.terms[own], return_inverse=True)
        table = np.zeros((branch.end - branch.start, len(used)), weights.dtype)
        table[doc, at] = gain(self.times[own], self.factor[branch.start + doc])
        return table @ weights[np.ix_(used, items)]


class Best:
    """The highest-scoring documents of each item so far; equal scores by id, null last."""

    def __init__(self, items: int, size: int = BEST):
        self.size, self.found = size, [[] for _ in range(items)]
        #: The score that a document needs.
        self.least = np.ones(items)

    def search(self, tree: TermTree, ids: list, weights: np.ndarray) -> None:
        waiting = [(tree.root, np.arange(weights.shape[1]))]
        while waiting:
            branch, items = waiting.pop()
            if branch.parts:
                bound = gain(branch.times, branch.factor).astype(weights.dtype) @ weights
                items = items[bound[items] >= self.least[items]]
                if len(items):
                    waiting += [(part, items) for part in reversed(branch.parts)]
                continue
            scores = tree.scores(branch, weights, items)
            for i, k in zip(*np.nonzero(scores >= self.least[items])):
                self.add(int(items[k]), int(scores[i, k]), ids[tree.order[branch.start + i]])

    def add(self, item: int, score: int, doc) -> None:
        found = self.found[item]
        entry = -score, doc is None, doc
        if len(found) < self.size or entry[:2] < found[-1][:2] or entry[:2] == found[-1][:2] and doc is not None and doc < found[-1][2]:
            insort(found, entry, key=lambda e: (*e[:2], 0 if e[2] is None else e[2]))
            del found[self.size :]
            if len(found) == self.size:
                self.least[item] = -found[-1][0]


def trees(batches: Iterator[pa.RecordBatch], number: np.ndarray, documents: int, length: int) -> Iterator[tuple[list, TermTree]]:
    """The ids of up to ``TREE`` documents at a time, and their tree; ``number`` orders terms by how common they are."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            ends = batch.column("terms").offsets.to_numpy()
            terms, times = number[batch.column("terms").values.to_numpy()], batch.column("times").values.to_numpy()
            for i, n, a, b in zip(batch.column("id").to_pylist(), batch.column("n").to_pylist(), ends, ends[1:]):
                if a < b:
                    order = np.argsort(terms[a:b])
                    yield i, n, terms[a:b][order], times[a:b][order]

    for part in batched(rows(), TREE):
        ids, n, terms, times = zip(*part)
        yield ids, TermTree(terms, times, 10 + 90 * np.array(n, np.int64) * documents // length, len(number))


def search_block(docs: DataFrame, items: Items, best: int) -> DataFrame:
    """``at`` (an item's number), ``id`` and ``score`` of each task's best documents for each of some items."""
    folder = scratch_dir(docs.sparkSession, "search")
    restricted(docs, items.vocabulary).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    documents, length = rows.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    holding = count_holding(rows, len(items.vocabulary))
    common = np.argsort(-holding, kind="stable")
    number, weights = np.argsort(common), items.weights(documents, holding)[common]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, kinds = Best(len(items.terms), best), []

        def seen() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kinds[:] = [batch.column("id").type]
                yield batch

        for ids, tree in trees(seen(), number, documents, length):
            found.search(tree, ids, weights)
        rows = [(at, doc, -score) for at, own in enumerate(found.found) for score, _, doc in own]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), *kinds, pa.int64()))], names=["at", "id", "score"])

    return rows.mapInArrow(run, f"at long, id {rows.schema['id'].dataType.simpleString()}, score long")


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """The ``best`` highest-scoring documents for each item.

    A term is a run of letters, digits and characters beyond ASCII; only A-Z are made
    small. It weighs more the fewer documents have it, and counts once for an item.
    Returns ``item_col``, ``rank`` (from 1), ``id_col`` and ``score``, above 0. Equal
    scores go by id, null last. Null texts have no terms; items without terms, or
    whose terms no document has, have no rows. Rows of ``items`` that share an id are
    one item; repeated documents are ranked one by one; further columns are ignored.

    ``ITEMS`` items are searched for at a time, each block of them in all documents.
    """
    light = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    terms = item_terms(items, item_col, text_col)
    item_kind, doc_kind = terms.schema["item"].dataType.simpleString(), light.schema["id"].dataType.simpleString()
    found = docs.sparkSession.createDataFrame([], f"item {item_kind}, id {doc_kind}, score long")
    for block in batched(terms.toLocalIterator(), ITEMS):
        ids = docs.sparkSession.createDataFrame([(i, r["item"]) for i, r in enumerate(block)], f"at long, item {item_kind}")
        of_block = search_block(light, Items([r["terms"] for r in block]), best)
        found = found.union(of_block.join(F.broadcast(ids), "at").select("item", "id", "score"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
