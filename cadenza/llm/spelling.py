"""Spelling variants: words one letter apart, found by products of letter counts.

Two words that differ by one letter have nearly the same letter counts: the
squared distance of the counts is one if a letter was put in or left out, and at
most two if it was replaced. For a block of words against another, NumPy gives all
these distances as one matrix product, and only pairs within two are compared
letter by letter.

Blocks hold words of one length, so a word meets its own block and the next longer
ones. As vocabularies grow, blocks of one length are divided by how many of a
word's letters lie in each of several groups of letters. One edit moves at most
one letter between groups, so a word still meets every block that may hold a
variant of it.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cadenza.llm.batches import encode_words, runs, slices, texts_of
from cadenza.session import checkpoint_root

LEAST_LETTERS, LEAST_USES = 5, 3
#: A form is used at least so many times as often as its variant.
MORE = 2
#: One in so many pairs of a document and a word loses a letter.
WORN = 97
#: By Latin-1 byte: small letters as they are, capitals A-Z made small, all else white.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
#: By Latin-1 byte: where a letter is counted. A capital with an accent shares its small letter's place.
SLOT = np.array([c - 97 if c < 123 else 26 + c % 32 for c in range(256)]).clip(0)
SLOTS = 58
SLICE_BYTES = 8 << 20
#: Distances worked out at once.
PRODUCT = 4 << 20
#: UTF-8 lengths up to which checksums of joined parts come from a table.
SHORT = 64


def joined_checksums(ids: list, words: list[bytes], codes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """CRC-32 of ``<id>:<word>`` for every use of a word, given by its number and its document's.

    A checksum is linear in its input: that of two joined parts follows from the
    second part's own and from the first part's, followed by as many zeros.
    """
    encoded = [w if w.isascii() else w.decode("latin-1").encode() for w in words]
    own, size = np.array([zlib.crc32(w) for w in encoded], np.uint32), np.array([*map(len, encoded)], np.int64)
    starts, zeros = [zlib.crc32(f"{i}:".encode()) for i in ids], [zlib.crc32(bytes(n)) for n in range(SHORT + 1)]
    shift = np.zeros((len(ids), SHORT + 1), np.uint32)
    for row, start in zip(shift, starts):
        for n in range(SHORT + 1):
            row[n] = start ^ zeros[n]
            start = zlib.crc32(b"\0", start)
    found = own[codes] ^ shift[doc, np.minimum(size, SHORT)[codes]]
    for at in np.flatnonzero((size > SHORT)[codes]):
        found[at] = zlib.crc32(encoded[codes[at]], starts[doc[at]])
    return found


def count_words(docs: DataFrame, worn: int = WORN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``word`` and ``n``, its uses in all texts.

    Words are runs of Latin letters; only A-Z are made small. Texts get a steady
    share of misspellings: where ``worn`` divides the CRC-32 ``h`` of
    ``<id>:<word>``, the document's uses of that word lack letter ``h`` modulo its length.
    """
    light = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                codes, ends, words = encode_words([t.encode("latin-1", "replace").translate(LETTERS).split() for t in texts_of(part, "text")])
                if not words:
                    continue
                doc = np.repeat(np.arange(part.num_rows), np.diff(ends))
                sums = joined_checksums(part.column("id").to_pylist(), words, codes, doc)
                lacking = np.flatnonzero(sums % worn == 0)
                size = np.array([*map(len, words)])
                cut = np.stack([codes[lacking], sums[lacking] % size[codes[lacking]]], axis=1)
                cut, times = np.unique(cut, axis=0, return_counts=True) if len(cut) else (cut, [])
                whole = np.bincount(np.delete(codes, lacking), minlength=len(words))
                found = [w.decode("latin-1") for w in words] + [(words[i][:k] + words[i][k + 1 :]).decode("latin-1") for i, k in cut]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(np.concatenate([whole, times]).astype(np.int64))], names=["word", "n"])

    return light.mapInArrow(run, "word string, n long").where("n > 0").groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(words: np.ndarray) -> np.ndarray:
    """How often each letter occurs in words of one length, given as rows of Latin-1 bytes."""
    at = SLOT[words] + np.arange(len(words))[:, None] * SLOTS
    return np.bincount(at.ravel(), minlength=len(words) * SLOTS).reshape(-1, SLOTS).astype(np.float32)


def letter_groups(totals: np.ndarray, groups: int) -> np.ndarray:
    """A group for each letter, so that all groups are used about equally."""
    load, found = np.zeros(groups), np.zeros(len(totals), np.int64)
    for letter in np.argsort(-totals, kind="stable"):
        found[letter] = load.argmin()
        load[found[letter]] += totals[letter]
    return found


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of the words of each length, and their Latin-1 bytes as rows."""
    size = np.array([*map(len, words)])
    for length in np.unique(size):
        at = np.flatnonzero(size == length)
        yield at, np.frombuffer("".join(words[i] for i in at).encode("latin-1"), np.uint8).reshape(-1, length)


def deal_out(words: DataFrame, groups: np.ndarray) -> DataFrame:
    """Each word once in its own ``block``, and once in every other block that may hold a variant as long or longer.

    A block is known by a sum of one random number for each letter, which depends on
    the letter's group. So a letter more or another letter moves it by a known step.
    """
    size = int(groups.max()) + 1
    key = np.random.default_rng(11).integers(1 << 62, size=size)
    # A letter of group i more; or one of group i for one of group j, which the word must have.
    steps = [(key[i], None) for i in range(size)] + [(key[i] - key[j], j) for i in range(size) for j in range(i)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, rows in _by_length(batch.column("word").to_pylist()):
                own, of = batch.take(pa.array(at)), groups[SLOT[rows]]
                block = key[of].sum(axis=1)
                yield _dealt(block, False, own)
                for step, lost in steps:
                    some = np.arange(len(at)) if lost is None else np.flatnonzero((of == lost).any(axis=1))
                    yield _dealt(block[some] + step, True, own.take(pa.array(some)))

    return words.select("word", "n").mapInArrow(run, "block long, asks boolean, word string, n long")


def _dealt(block: np.ndarray, asks: bool, words: pa.RecordBatch) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(block), pa.array(np.full(len(block), asks)), *words.columns], names=["block", "asks", *words.schema.names])


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words in the rows of ``b`` differ from those of ``a`` by one letter, replaced or put in."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    same_start = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= a.shape[1]


class Block:
    """The words of a block; finds the near ones of others and remembers its own."""

    def __init__(self, words: list[str], n: np.ndarray):
        order = sorted(range(len(words)), key=words.__getitem__)
        self.words, self.n = [words[i] for i in order], n[order]
        self.rows = next(_by_length(self.words))[1]
        self.counts = letter_counts(self.rows)
        self.square = (self.counts**2).sum(axis=1)
        self.near = np.zeros(len(words), np.int64)
        self.best: list[tuple[int, str] | None] = [None] * len(words)

    def pairs(self, rows: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of the given words and of the block's own that are one edit apart."""
        size = max(1, PRODUCT // len(self.words))
        for a in range(0, len(rows), size):
            part = counts[a : a + size]
            distance = (part**2).sum(axis=1)[:, None] + self.square - 2 * part @ self.counts.T
            i, j = np.nonzero(distance <= 2)
            # Letters are compared for a bounded number of pairs at a time.
            for k in range(0, len(i), PRODUCT // 16):
                x, y = i[k : k + PRODUCT // 16] + a, j[k : k + PRODUCT // 16]
                right = one_edit(rows[x], self.rows[y])
                yield x[right], y[right]

    def within(self) -> None:
        """Compare the block's words with each other."""
        for x, y in self.pairs(self.rows, self.counts):
            self.note(self.near, self.best, y, x, self.words, self.n)

    def ask(self, words: list[str], n: np.ndarray) -> Iterator[tuple[str, int, int, str]]:
        """Compare with words of another block; gives what these find: word, near words, and the most used of them."""
        for at, rows in _by_length(words):
            near, best = np.zeros(len(at), np.int64), [None] * len(at)
            own = [words[i] for i in at]
            for x, y in self.pairs(rows, letter_counts(rows)):
                self.note(near, best, x, y, self.words, self.n)
                self.note(self.near, self.best, y, x, own, n[at])
            yield from ((own[i], int(near[i]), *best[i]) for i in np.flatnonzero(near))

    @staticmethod
    def note(near: np.ndarray, best: list, at: np.ndarray, other: np.ndarray, words: list[str], n: np.ndarray) -> None:
        """Add near words to what is known of the words ``at``; ``best`` has the uses, negative, and the word."""
        near += np.bincount(at, minlength=len(near))
        order = np.lexsort((-n[other], at))
        at, other = at[order], other[order]
        first = np.flatnonzero(np.diff(at, prepend=-1))
        most = np.repeat(n[other[first]], np.diff(np.append(first, len(at))))
        for i, j in zip(at[n[other] == most].tolist(), other[n[other] == most].tolist()):
            found = -int(n[j]), words[j]
            if best[i] is None or found < best[i]:
                best[i] = found

    def found(self) -> Iterator[tuple[str, int, int, str]]:
        return ((self.words[i], int(self.near[i]), *self.best[i]) for i in np.flatnonzero(self.near))


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, str]]:
    """Near words by block. Rows come in order of block, its own words before those that ask."""
    for _, parts in groupby(runs(batches, "block", "asks"), key=lambda part: part[0][0]):
        own, block = ([], []), None
        for (_, asks), part in parts:
            words, n = part.column("word").to_pylist(), part.column("n").to_numpy()
            if not asks:
                own[0].extend(words)
                own[1].append(n)
            elif own[0]:
                block = block or Block(own[0], np.concatenate(own[1]))
                yield from block.ask(words, n)
        if own[0]:
            block = block or Block(own[0], np.concatenate(own[1]))
            block.within()
            yield from block.found()


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` (``word``, ``n``) with near ones: ``n_near``, and the most used as ``near`` with its uses ``near_n``."""
    size = words.count()

    def letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS)
        for batch in batches:
            for _, rows in _by_length(batch.column("word").to_pylist()):
                total += letter_counts(rows).sum(axis=0, dtype=float)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(SLOTS)), pa.array(total)], names=["letter", "n"])

    totals = np.zeros(SLOTS)
    for letter, n in words.select("word").mapInArrow(letters, "letter long, n double").groupBy("letter").agg(F.sum("n")).collect():
        totals[letter] = n
    # A group more divides blocks by about e, so that they keep their size.
    groups = letter_groups(totals, max(2, round(math.log(max(size, 1))) - 9))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(_near_words(batches), 50_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64(), pa.string()))], names=["word", "n_near", "less", "near"])

    dealt = deal_out(words, groups).repartition("block").sortWithinPartitions("block", "asks")
    found = dealt.mapInArrow(run, "word string, n_near long, less long, near string")
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "near")).alias("best"))
    return found.select("word", "n_near", "best.near", (-F.col("best.less")).alias("near_n"))


def last_forms(forms: DataFrame, longest: int) -> DataFrame:
    """``word`` and ``root``, where the forms lead; ``forms`` has ``word`` and ``form``, and no chain is over ``longest``."""
    found = forms.select("word", F.col("form").alias("root"))
    for _ in range(max(0, longest - 1).bit_length()):  # each step doubles the part of a chain that is followed
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        found = found.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root")).checkpoint()
    return found


def spelling_variants(docs: DataFrame, worn: int = WORN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words of all texts, each with the more common word that it is a variant of.

    Words (see :func:`count_words`) have at least ``LEAST_LETTERS`` letters and
    ``LEAST_USES`` uses. Returns ``word``, ``form`` (of the words one edit away, the
    most used one, if it has ``MORE`` times as many uses; ties go to the first by code
    points), ``root`` (where the forms lead), ``n``, ``n_near`` (words one edit away)
    and ``form_n``. Null texts have no words, repeated rows count each, a null id
    counts as an empty one, and further columns of ``docs`` are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.withColumn(id_col, F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    words = count_words(docs, worn, id_col, text_col).where((F.length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_USES)).checkpoint()
    is_form = F.col("near_n") >= MORE * F.col("n")
    found = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *(F.when(is_form, F.col(c)).alias(name) for c, name in (("near", "form"), ("near_n", "form_n")))
    ).checkpoint()
    most = words.agg(F.max("n")).first()[0] or 1
    roots = last_forms(found.where("form is not null"), int(math.log(most, MORE)) + 1)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
