"""BPE encoding and decoding with reuse of chunks that documents share.

A rolling hash over the last bytes cuts every text into chunks at places that
depend on the content alone, so a passage that occurs in many documents falls
into the same chunks in each of them. A task encodes each distinct chunk once.

A cut may fall inside a word, where the tokens of the two sides are wrong. No
token of the tokenizer spans white space, so a chunk's tokens are certain from
its first to its last white space. The join between two chunks is repaired by
re-encoding the text from the last white space on the left to the first on the
right; if a chunk has none, the span grows over the next chunk until both sides
agree. Rebuilding a text therefore gives the library's own tokens.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cadenza.llm.batches import slices, texts_of

#: Bytes that decide on a cut, and the mean distance of cuts (a power of two).
WINDOW, SPACING = 16, 256
#: Memory for the words and for the chunks that a task remembers, about, before it starts anew; and what one takes besides its text.
WORD_MEMORY, CHUNK_MEMORY, OVERHEAD = 64 << 20, 16 << 20, 200
#: Text bytes encoded together, and new words that the tokenizer gets at once.
SLICE_BYTES, BATCH_WORDS = 2 << 20, 5_000
WHITE = b" \t\n\v\f\r"
#: Marks that often follow a word.
MARKS = b".,;:!?#$%&*|"


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use the cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def cut_points(data: bytes) -> np.ndarray:
    """Offsets at which a rolling hash of the preceding bytes cuts ``data``."""
    if len(data) <= WINDOW:
        return np.zeros(0, np.int64)
    raw = np.frombuffer(data, np.uint8).astype(np.uint32)
    # Doubling: the hash of 2k bytes from the hashes of its two halves.
    rolled, width, factor = (raw + np.uint32(1)) * np.uint32(0x9E3779B1), 1, 0x01000193
    while width < WINDOW:
        rolled = rolled[:-width] * np.uint32(factor) + rolled[width:]
        factor, width = factor * factor & 0xFFFFFFFF, 2 * width
    mixed = rolled ^ (rolled >> np.uint32(15))
    return np.flatnonzero((mixed * np.uint32(0x85EBCA6B)) >> np.uint32(32 - SPACING.bit_length() + 1) == 0) + WINDOW


class ChunkCodec:
    """Encodes and decodes texts of one task; remembers words and chunks within fixed bounds."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.words: dict[bytes, bytes] = {}
        self.word_bytes = self.chunk_bytes = 0
        #: Per chunk: its open start, the token ids of what is certain, its open end; None without white space.
        self.chunks: dict[bytes, tuple[bytes, bytes, bytes] | None] = {}
        size = tokenizer.get_vocab_size(with_added_tokens=True)
        self.pieces = [tokenizer.id_to_token(i) or "" for i in range(size)]

    def _learn(self, words: set[bytes]) -> None:
        """Encode the words that are new. Marks after a letter are tokens of their own, so they are split off first."""
        if self.word_bytes > WORD_MEMORY:
            self.words.clear()
            self.word_bytes = 0
        split = {}
        for word in words - self.words.keys():
            stem = word.rstrip(MARKS)
            if stem != word and stem[-1:].isalpha() and b"<|" not in stem:
                split[word] = stem, word[len(stem) :]
        new = list((words - split.keys()).union(*split.values()) - self.words.keys())
        for some in batched(new, BATCH_WORDS):
            for word, found in zip(some, self.tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)):
                self.words[word] = array("I", found.ids).tobytes()
        for word, (stem, marks) in split.items():
            self.words[word] = self.words[stem] + self.words[marks]
        self.word_bytes += sum(len(w) + len(self.words[w]) + OVERHEAD for x in (new, split) for w in x)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The token ids of each text, as little-endian 32-bit integers."""
        if self.chunk_bytes > CHUNK_MEMORY:
            self.chunks.clear()
            self.chunk_bytes = 0
        docs = []
        for text in texts:
            data = text.encode()
            if b"<|" not in data:  # only special tokens tell upper case from lower case
                data = data.lower()
            cuts = [0, *cut_points(data).tolist(), len(data)]
            docs.append([data[a:b] for a, b in zip(cuts, cuts[1:])])
        fresh: dict[bytes, tuple[bytes, list[bytes], bytes] | None] = {}
        for chunk in {c for chunks in docs for c in chunks} - self.chunks.keys():
            words = chunk.split()
            opens, closes = chunk[:1] not in WHITE, chunk[-1:] not in WHITE
            if len(words) == 1 and opens and closes:
                fresh[chunk] = None
            else:
                head = words.pop(0) if words and opens else b""
                fresh[chunk] = head, words, words.pop() if words and closes else b""
        # Each join: the open end of one chunk with the open start of the next.
        joins: list[list[bytes]] = []
        for chunks in docs:
            own, span = [], b""
            for chunk in chunks:
                ends = fresh[chunk] if chunk in fresh else self.chunks[chunk]
                if ends is None:  # no white space: the two sides can't agree yet
                    span += chunk
                else:
                    own.append(span + ends[0])
                    span = ends[2]
            joins.append([*own, span])
        self._learn({w for x in fresh.values() if x for w in x[1]}.union(*joins))
        ids_of = self.words.__getitem__
        for chunk, x in fresh.items():
            self.chunks[chunk] = x and (x[0], b"".join(map(ids_of, x[1])), x[2])
            self.chunk_bytes += len(chunk) + sum(map(len, self.chunks[chunk] or ())) + 2 * OVERHEAD
        for chunks, own in zip(docs, joins):
            inner = [x[1] for c in chunks if (x := self.chunks[c])]
            yield b"".join(x for pair in zip(map(ids_of, own), [*inner, b""]) for x in pair)

    def decode(self, ids: bytes) -> str:
        """The text of some token ids: their pieces, separated by one space."""
        return " ".join(map(self.pieces.__getitem__, array("I", ids)))


def encode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids and decoded text of every whole text.

    Returns ``id_col``, ``token_ids`` (binary, little-endian 32-bit integers)
    and ``decoded``. Null texts count as empty and give no tokens; repeated
    rows are each encoded; further columns of ``docs`` are ignored. The
    tokenizer must never join characters across white space and must have no
    decoder of its own, so that decoded tokens are separated by one space.
    """
    return _encoded(docs, tokenizer_path, id_col, text_col, token_ids=bytes, decoded=str)


def encode_ids(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As :func:`encode`, without decoding: ``id_col`` and ``token_ids``."""
    return _encoded(docs, tokenizer_path, id_col, text_col, token_ids=bytes)


def encode_digests(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As :func:`encode`, with the number of tokens and SHA-256 digests in place of the long values."""
    return _encoded(docs, tokenizer_path, id_col, text_col, n_tokens=int, ids_sha256=str, decoded_sha256=str)


def _encoded(docs: DataFrame, path: str, id_col: str, text_col: str, **wanted: type) -> DataFrame:
    """``id_col`` and the columns in ``wanted``, by their Python types."""
    light = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    of_ids = {"token_ids": lambda ids: ids, "n_tokens": lambda ids: len(ids) // 4, "ids_sha256": lambda ids: hashlib.sha256(ids).hexdigest()}
    of_text = {"decoded": lambda text: text, "decoded_sha256": lambda text: hashlib.sha256(text.encode()).hexdigest()}
    arrow, sql = {bytes: pa.binary(), str: pa.string(), int: pa.int64()}, {bytes: "binary", str: "string", int: "long"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ChunkCodec(load_tokenizer(path))
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                ids = list(codec.encode(texts_of(part, "text")))
                found = {name: map(of_ids[name], ids) for name in wanted if name in of_ids}
                if found.keys() != wanted.keys():
                    decoded = [codec.decode(x) for x in ids]
                    found |= {name: map(of_text[name], decoded) for name in wanted if name in of_text}
                yield pa.RecordBatch.from_arrays([part.column("id"), *(pa.array(found[n], arrow[k]) for n, k in wanted.items())], names=["id", *wanted])

    kind = light.schema["id"].dataType.simpleString()
    return light.mapInArrow(run, ", ".join([f"id {kind}", *(f"{n} {sql[k]}" for n, k in wanted.items())])).withColumnRenamed("id", id_col)
