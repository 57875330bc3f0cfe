"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A
word's probability in a language is the sum over all ways to write it as a row
of pieces, which a forward pass over its letters gives without listing them. A
text's words are independent, so each distinct word is worked out once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, functions as F

from cadenza.llm.batches import encode_words, slices, sum_by_doc, texts_of

LETTERS = regex.compile(r"\p{L}+")
#: Marks the start of a word, in the vocabulary and here.
START = "▁"
#: Letters after which the forward values of a word are brought back to one, lest they vanish.
RESCALED = 24
#: Labelled documents to learn from, about, and those that any language may use; chosen by a hash of the id.
MAX_LABELLED, LEAST_LABELLED = 20_000, 100
HASHES = 1 << 40
UNKNOWN = "und"
#: Memory for the words that a task remembers, about, before it starts anew; and what one takes besides its scores.
WORD_MEMORY, OVERHEAD = 128 << 20, 170
#: Parts words at ASCII characters that aren't letters, and makes the letters small.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
FACTOR = np.uint64(0x9E3779B97F4A7C15)
SLOTS = 20


def read_pieces(path: str) -> list[str]:
    """The lower-case pieces of letters in a sentencepiece vocabulary."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    return sorted(p for p in pieces if LETTERS.fullmatch(p.removeprefix(START) or "a"))


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(PLAIN).split()


def letters_of(words: list[str], width: int) -> np.ndarray:
    """Code points, one row for each word, filled up with zeros."""
    flat = np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le"), np.uint32)
    return flat.reshape(len(words), width).astype(np.uint64)


def prefix_hashes(points: np.ndarray) -> np.ndarray:
    """Rolling hashes of each row's first 0, 1, 2, ... letters."""
    found = np.zeros((len(points), points.shape[1] + 1), np.uint64)
    for i in range(points.shape[1]):
        found[:, i + 1] = found[:, i] * FACTOR + points[:, i] + np.uint64(1)
    return found


class PieceIndex:
    """Finds the pieces that end at each letter of many words at once."""

    def __init__(self, pieces: list[str]):
        keys = np.concatenate([prefix_hashes(letters_of([p], len(p)))[:, -1] for p in pieces])
        self.size, self.longest = len(pieces), max(map(len, pieces))
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], order
        # A bit for each hash prefix in use spares most searches.
        self.seen = np.zeros(1 << SLOTS, bool)
        self.seen[(keys * FACTOR) >> np.uint64(64 - SLOTS)] = True

    def find(self, hashes: np.ndarray) -> list[list[tuple[int, np.ndarray, np.ndarray]]]:
        """For each end within words of one length: starts, each with the words that have a piece there, and its number."""
        count, length = len(hashes), hashes.shape[1] - 1
        found: list[list[tuple[int, np.ndarray, np.ndarray]]] = [[] for _ in range(length + 1)]
        for size in range(1, min(self.longest, length) + 1):
            keys = (hashes[:, size:] - hashes[:, :-size] * FACTOR ** np.uint64(size)).T.ravel()
            maybe = np.flatnonzero(self.seen[(keys * FACTOR) >> np.uint64(64 - SLOTS)])
            at = np.minimum(np.searchsorted(self.keys, keys[maybe]), self.size - 1)
            right = self.keys[at] == keys[maybe]
            (start, word), ids = np.divmod(maybe[right], count), self.ids[at[right]]
            cuts = (np.flatnonzero(np.diff(start)) + 1).tolist()
            for a, b in zip([0, *cuts], [*cuts, len(start)]):
                if b > a:
                    found[start[a] + size].append((int(start[a]), word[a:b], ids[a:b]))
        return found


def by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Runs of letters in the words, each after a start mark, in groups of one length; with the word of each run."""
    found: dict[int, tuple[list[int], list[str]]] = {}
    for i, word in enumerate(words):
        for letters in LETTERS.findall(word.decode().lower()):
            own = found.setdefault(len(letters), ([], []))
            own[0].append(i)
            own[1].append(START + letters)
    for at, texts in found.values():
        yield np.array(at), texts


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    pieces: list[str]
    #: Piece probabilities by language; the last row is for a letter that no piece covers.
    chance: np.ndarray

    def score_words(self, index: PieceIndex, words: list[bytes]) -> np.ndarray:
        """Log probability of each word in each language, over all segmentations; 0 without letters."""
        total = np.zeros((len(words), len(self.languages)))
        for at, texts in by_length(words):
            length = len(texts[0])
            ending, logs = index.find(prefix_hashes(letters_of(texts, length))), np.zeros((len(texts), len(self.languages)))
            forward = np.zeros((length + 1, len(texts), len(self.languages)))
            forward[0] = 1
            for end in range(1, length + 1):
                now = forward[end]
                now += forward[end - 1] * self.chance[-1]
                for start, rows, ids in ending[end]:
                    now[rows] += forward[start][rows] * self.chance[ids]
                if end % RESCALED == 0 or end == length:
                    logs += np.log(now)
                    forward[max(0, end - index.longest) : end + 1] /= now.copy()
            np.add.at(total, at, logs)
        return total


def shares(sizes: dict[str, int], most: int) -> dict[str, float]:
    """What part of each language to use, ``most`` documents in all: the same number of each, and small languages whole."""
    found, left = {}, most
    for i, (lang, size) in enumerate(sorted(sizes.items(), key=lambda x: (x[1], x[0]))):
        own = min(size, max(LEAST_LABELLED, left / (len(sizes) - i)))
        found[lang] = own / size
        left -= own
    return found


def learn_languages(docs: DataFrame, pieces: list[str], usable: Column, max_labelled: int = MAX_LABELLED) -> LanguageModel:
    """Piece probabilities for each language of ``lang``.

    Uses the rows where ``usable`` holds and ``lang`` isn't null. If there are
    more than ``max_labelled``, about so many are chosen by a hash of ``doc_id``,
    each language at its own rate, so that small languages are used whole. A
    piece counts wherever it occurs in a text; tasks count for themselves, and
    one row for each language and piece is gathered.
    """
    rows = docs.where(usable & F.col("lang").isNotNull()).select("doc_id", F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    sizes = dict(rows.groupBy("lang").count().collect())
    if sum(sizes.values()) > max_labelled:
        limits = [(lang, math.ceil(share * HASHES)) for lang, share in shares(sizes, max_labelled).items()]
        limits = docs.sparkSession.createDataFrame(limits, "lang string, below long")
        rows = rows.join(F.broadcast(limits), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(HASHES)) < F.col("below"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, total = PieceIndex(pieces), {}
        for batch in batches:
            for part in slices(batch, "text"):
                langs = np.array(part.column("lang").to_pylist())
                found = [words_of(t) for t in texts_of(part, "text")]
                for lang in np.unique(langs):
                    codes, _, words = encode_words([found[i] for i in np.flatnonzero(langs == lang)])
                    times = np.bincount(codes, minlength=len(words)).astype(float)
                    own = total.setdefault(str(lang), np.zeros(len(pieces)))
                    for at, texts in by_length(words):
                        for ending in index.find(prefix_hashes(letters_of(texts, len(texts[0])))):
                            for _, which, ids in ending:
                                np.add.at(own, ids, times[at[which]])
        for lang, own in total.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(own[used])], names=["lang", "piece", "n"])

    counts = rows.select("lang", "text").mapInArrow(run, "lang string, piece long, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((len(pieces) + 1, len(languages)), 0.5)
    table[counts["piece"], np.searchsorted(languages, counts["lang"])] += counts["n"]
    table[-1] = 0.01
    return LanguageModel(languages, pieces, table / table.sum(axis=0))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The likeliest language of every whole text.

    Returns ``id_col``, ``lang_pred`` and ``score``, the language's share among
    all, from 0 to 1. A text without a letter, or null, is ``und`` with score 0,
    as is every text if the model knows no language. Ties go to the first
    language by name. Repeated rows get the same result; further columns of
    ``docs`` are ignored.
    """
    light = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    if not model.languages:
        return light.select(F.col("id").alias(id_col), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    names, most = np.array([*model.languages, UNKNOWN]), WORD_MEMORY // (OVERHEAD + 8 * len(model.languages))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, known = PieceIndex(model.pieces), {}
        for batch in batches:
            for part in slices(batch, "text"):
                codes, ends, words = encode_words([words_of(t) for t in texts_of(part, "text")])
                if len(known) > most:
                    known.clear()
                new = [w for w in words if w not in known]
                known.update(zip(new, map(bytes, model.score_words(index, new))))
                of_words = np.frombuffer(b"".join(map(known.__getitem__, words))).reshape(len(words), len(model.languages))
                total = sum_by_doc(of_words[codes] if len(codes) else np.zeros((0, len(model.languages))), ends)
                share, some = np.exp(total - total.max(axis=1, keepdims=True)), total.any(axis=1)
                best = np.where(some, share.argmax(axis=1), -1)
                score = np.where(some, 1 / share.sum(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(names[best].tolist(), pa.string()), pa.array(score)], names=["id", "lang_pred", "score"])

    return light.mapInArrow(run, f"id {light.schema['id'].dataType.simpleString()}, lang_pred string, score double").withColumnRenamed("id", id_col)
