"""Exact token counts at every prefix of a text, for budgets and truncation.

Byte-level BPE splits a text into short pieces (a word with its leading space,
a run of digits, ...) and merges bytes only within a piece. Two facts make the
counts of all prefixes cheap:

* The count up to the end of a piece is the count up to its start plus the
  piece's own tokens.
* Inside a piece, the tokens of a prefix are those of a shorter prefix plus one
  last token. Only one last token is possible: the one that the merge rules
  would not have joined with, or torn apart for, the token before it. So a table
  filled from left to right holds the last token and the count at every byte.

Tables of pieces are remembered, so a text costs one look-up for each piece.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from cadenza.llm.batches import slices, texts_of

#: How byte-level BPE cuts a text into pieces.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Pieces and neighbouring tokens that a task remembers before it starts anew.
MAX_PIECES, MAX_PAIRS = 900_000, 1_000_000
LIMIT = 512


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Merges:
    """The merge rules of a byte-level BPE tokenizer file, by bytes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        of = byte_alphabet()
        raw = lambda piece: bytes(of[c] for c in piece)
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.specials = re.compile(f"({'|'.join(map(re.escape, special)) or '(?!)'})")
        #: For each token, the step at which it comes about, and its two parts.
        self.step = {bytes([b]): 0 for b in range(256)}
        self.parts: dict[bytes, tuple[bytes, bytes]] = {}
        for step, pair in enumerate(spec["model"]["merges"], 1):
            left, right = map(raw, pair.split(" ") if isinstance(pair, str) else pair)
            self.step[left + right] = step
            self.parts[left + right] = left, right
        self.longest = max(map(len, self.step))
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self.special_tables = {text: [0] * len(text.encode()) + [1] for text in special}
        self.tables = dict(self.special_tables)

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether BPE over both tokens' bytes ends with just these two.

        Undo the merges of either token, last one first. If at any moment the
        two inner neighbours could have merged before the next step to be
        undone, BPE would have taken that merge instead.
        """
        step, parts = self.step, self.parts
        undone = len(step) + 1
        while True:
            joined = left + right
            if joined in parts and parts[joined] == (left, right) and step[joined] < undone:
                return False
            a, b = step[left], step[right]
            if not a and not b:
                return True
            if a > b:
                undone, left = a, parts[left][1]
            else:  # of equal merges BPE does the left one first, so one that starts further left still wins
                undone, right = b + 1, parts[right][0]

    def learn(self, pieces: set[str]) -> None:
        """Fill the tables of new pieces, in order, so that neighbours share what their first bytes have in common."""
        if len(self.tables) > MAX_PIECES:
            self.tables = dict(self.special_tables)
        if len(self.pairs) > MAX_PAIRS:
            self.pairs.clear()
        before, counts, last = b"", [0], [b""]
        for piece in sorted(pieces - self.tables.keys()):
            data = piece.encode()
            same = next((i for i, (a, b) in enumerate(zip(before, data)) if a != b), min(len(before), len(data)))
            counts, last, before = counts[: same + 1], last[: same + 1], data
            self._fill(data, counts, last)
            self.tables[piece] = bytes(counts) if max(counts) < 256 else tuple(counts)  # counts may fall

    def _fill(self, data: bytes, counts: list[int], last: list[bytes]) -> None:
        """Carry on the count and the last token of each prefix up to the end of ``data``."""
        step, pairs = self.step, self.pairs
        for end in range(len(counts), len(data) + 1):
            # Only one last token fits, so try first what fits most often: the previous one, grown by a byte.
            grown = end - 1 - len(last[-1])
            for start in (grown, *range(max(0, end - self.longest), end)):
                token = data[start:end]
                if token in step:
                    if not start:
                        break
                    pair = last[start], token
                    apart = pairs.get(pair)
                    if apart is None:
                        apart = pairs[pair] = self.stay_apart(*pair)
                    if apart:
                        break
            counts.append(counts[start] + 1)
            last.append(token)

    def pieces_of(self, text: str) -> list[str]:
        """The pieces of a text; a special token is a piece of its own."""
        found = []
        for i, part in enumerate(self.specials.split(text)):
            found += [part] if i % 2 else PIECES.findall(part)
        return found


@lru_cache(maxsize=2)
def load_merges(path: str) -> Merges:
    return Merges(path)


def prefix_table(merges: Merges, text: str) -> list[int]:
    """The number of tokens of the first 0, 1, 2, ... UTF-8 bytes of a text.

    Exact wherever the text can be cut without changing the pieces before the
    cut, which holds at the end of every piece and between letters or digits.
    """
    pieces = merges.pieces_of(text)
    merges.learn(set(pieces))
    counts = [0]
    for piece in pieces:
        before = counts[-1]
        counts += [before + n for n in merges.tables[piece][1:]]
    return counts


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = LIMIT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token counts of every whole text, and where it must end to fit a budget.

    Returns ``id_col``, ``n_bytes``, ``n_tokens``, ``over_limit`` (more than
    ``limit`` tokens) and ``fit_bytes``, the bytes up to the last piece that
    still ends within the limit. Null texts count as empty; repeated rows are
    each counted; further columns of ``docs`` are ignored.
    """
    light = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    out = "n_bytes long, n_tokens long, over_limit boolean, fit_bytes long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = load_merges(tokenizer_path)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = texts_of(part, "text")
                docs_pieces = list(map(merges.pieces_of, texts))
                merges.learn(set().union(*docs_pieces))
                rows = []
                for text, pieces in zip(texts, docs_pieces):
                    ends = list(accumulate(merges.tables[p][-1] for p in pieces))
                    size, total = len(text.encode()), ends[-1] if ends else 0
                    fit = size if total <= limit else len("".join(pieces[: bisect_right(ends, limit)]).encode())
                    rows.append((size, total, total > limit, fit))
                columns = zip(*rows)
                kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], names=["id", "n_bytes", "n_tokens", "over_limit", "fit_bytes"])

    return light.mapInArrow(run, f"id {light.schema['id'].dataType.simpleString()}, {out}").withColumnRenamed("id", id_col)
