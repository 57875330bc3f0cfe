"""Quality rules: fixed limits on repetition and length, then trees over text statistics.

The trees learn from documents that people have labelled good or bad. Features
that speak against a text whatever else holds, such as the share of repeated
words, may only lower its score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cadenza.llm import boosted_trees
from cadenza.llm.batches import encode_words, slices, sum_by_doc, texts_of

WHITE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
#: Labelled documents that the trees learn from, at most.
MAX_LABELLED = 20_000
#: A text goes if the trees give it less than this chance of being good.
MIN_SCORE = 0.5
#: Feature -> whether a higher value may only raise (1) or lower (-1) the score, or do either (0).
FEATURES = {
    "words": 0, "word_length": 0, "symbols": -1, "repeated_words": -1, "repeated_lines": -1,
    "distinct_words": 0, "capitals": -1, "exclamations": -1, "digits": 0, "letters": 0, "words_a_line": 0,
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Odd 64-bit factors: one for each word of a window, and one for the document.
FACTORS = np.random.default_rng(8).integers(1, 1 << 63, WINDOW + 1, np.uint64) | np.uint64(1)
CAPITALS, DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"


def repeated_words(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Per document, the words in windows of 8 words that occur twice or more in it."""
    covered = np.zeros(len(codes) + 1, np.int64)
    if len(codes) >= WINDOW:
        doc = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        starts = np.flatnonzero(doc[WINDOW - 1 :] == doc[: len(doc) - WINDOW + 1])
        keys = doc[starts].astype(np.uint64) * FACTORS[-1]
        words = codes.astype(np.uint64) + np.uint64(1)
        for k in range(WINDOW):
            keys += words[starts + k] * FACTORS[k]
        ordered = np.sort(keys)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(twice):
            at = starts[np.isin(keys, twice)]
            np.add.at(covered, at, 1)
            np.subtract.at(covered, at + WINDOW, 1)
    return sum_by_doc((np.cumsum(covered[:-1]) > 0).astype(np.int64), ends)


def measure(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The counts and the features of some whole texts, one row each."""
    data = [t.encode() for t in texts]
    codes, ends, _ = encode_words([d.split() for d in data])
    n_words = np.diff(ends)
    repeated = repeated_words(codes, ends)
    distinct = np.zeros(len(texts), np.int64)
    if len(codes):
        doc = np.repeat(np.arange(len(texts), dtype=np.uint64), n_words)
        distinct = np.bincount((np.unique(doc << np.uint64(32) | codes.astype(np.uint64)) >> np.uint64(32)).astype(np.int64), minlength=len(texts))
    counts, features = [], []
    for i, (text, raw) in enumerate(zip(texts, data)):
        chars = len(text) - sum(map(text.count, WHITE))
        symbols = sum(map(text.count, SYMBOLS))
        lines = [x for x in text.split("\n") if x.strip(WHITE)]
        again = len(lines) - len(set(lines))
        counts.append((n_words[i], chars, symbols, again, repeated[i]))
        without = lambda drop: len(raw) - len(raw.translate(None, drop))
        n, c, k = max(1, n_words[i]), max(1, chars), max(1, len(lines))
        ascii_marks = without(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
        features.append((
            np.log1p(n_words[i]), chars / n, symbols / c, repeated[i] / n, again / k,
            distinct[i] / n, without(CAPITALS) / c, text.count("!") / c, without(DIGITS) / c, 1 - ascii_marks / c, n_words[i] / k,
        ))
    return np.array(counts, np.int64).reshape(-1, len(COUNTS)), np.array(features, float).reshape(-1, len(FEATURES))


def fails_limits(counts: np.ndarray) -> np.ndarray:
    """Texts with too few words, or too many of them in repeated passages."""
    n_words, repeated = counts[:, 0], counts[:, 4]
    return (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)


def learn_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> boosted_trees.Trees | None:
    """Trees learnt from at most ``max_labelled`` labelled documents, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null: no label).
    None if one of the two kinds is missing.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("quality").cast("double").alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(max_labelled)
    )
    light = docs.select("doc_id", F.col("text").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                _, features = measure(texts_of(part, "text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("good"), *map(pa.array, features.T)], names=["doc_id", "good", *FEATURES])

    kind = light.schema["doc_id"].dataType.simpleString()
    found = light.join(F.broadcast(chosen), "doc_id").mapInArrow(run, f"doc_id {kind}, good double, " + ", ".join(f"{f} double" for f in FEATURES))
    rows = found.toArrow().sort_by([("doc_id", "ascending"), *((f, "ascending") for f in ("good", *FEATURES))])
    good = rows.column("good").to_numpy()
    if len(set(good.tolist())) < 2:
        return None
    return boosted_trees.fit(np.stack([rows.column(f).to_numpy() for f in FEATURES], axis=1), good, list(FEATURES.values()))


def assess(docs: DataFrame, trees: boosted_trees.Trees | None, min_score: float = MIN_SCORE) -> DataFrame:
    """Counts and verdict of every whole text.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept`` and
    ``score``, the chance of being good (null without trees; then the fixed
    limits decide alone). Null texts count as empty and fail; repeated rows get
    the same verdict; further columns of ``docs`` are ignored.
    """
    light = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    out = ", ".join(f"{c} long" for c in COUNTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                counts, failed, score, kept = judge(texts_of(part, "text"), trees, min_score)
                scores = pa.nulls(len(kept), pa.float64()) if score is None else pa.array(score)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, counts.T), pa.array(failed), pa.array(kept), scores], names=["doc_id", *COUNTS, "base_failed", "kept", "score"])

    kind = light.schema["doc_id"].dataType.simpleString()
    return light.mapInArrow(run, f"doc_id {kind}, {out}, base_failed boolean, kept boolean, score double")


def judge(texts: list[str], trees: boosted_trees.Trees | None, min_score: float) -> tuple[np.ndarray, np.ndarray, np.ndarray | None, np.ndarray]:
    """Counts, whether the fixed limits fail, the score and whether the text stays."""
    counts, features = measure(texts)
    failed = fails_limits(counts)
    score = trees and trees.score(features)
    return counts, failed, score, ~failed if score is None else ~failed & (score >= min_score)


def keep_good(docs: DataFrame, trees: boosted_trees.Trees | None, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs``, with all columns, whose ``text`` passes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.filter(pa.array(judge(texts_of(part, "text"), trees, min_score)[3]))

    return docs.mapInArrow(run, docs.schema)
