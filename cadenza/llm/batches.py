"""Helpers for Arrow batches of texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes worked on at once; a longer single text is a slice of its own.
SLICE_BYTES = 2 << 20
#: Rows of a slice at most, so that 16 bits number them.
SLICE_ROWS = 1 << 16


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch holding about ``max_bytes`` of text each."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.stack([np.cumsum(sizes, dtype=np.int64) // max_bytes, np.arange(len(sizes)) // SLICE_ROWS])
    starts = [0, *(np.flatnonzero(np.diff(part).any(axis=0)) + 1).tolist(), batch.num_rows]
    for a, b in zip(starts, starts[1:]):
        yield batch.slice(a, b - a)


def runs(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Consecutive rows that are alike in some columns of numbers or truth values, within each batch; with these values."""
    for batch in batches:
        keys = np.stack([batch.column(c).cast(pa.int64()).to_numpy(zero_copy_only=False) for c in columns])
        cuts = (np.flatnonzero(np.diff(keys).any(axis=0)) + 1).tolist()
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            if b > a:
                yield tuple(keys[:, a].tolist()), batch.slice(a, b - a)


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a column; null counts as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def encode_words(docs: list[list]) -> tuple[np.ndarray, np.ndarray, list]:
    """Number the distinct words of some documents.

    Returns the number of each word in reading order, the offset at which each
    document starts (one more entry than documents) and the distinct words.
    """
    ends = np.cumsum([0, *map(len, docs)], dtype=np.int64)
    kind = pa.string() if any(d and isinstance(d[0], str) for d in docs) else pa.binary()
    table = pa.array(list(chain.from_iterable(docs)), kind).dictionary_encode()
    return table.indices.to_numpy(zero_copy_only=False), ends, table.dictionary.to_pylist()


def sum_by_doc(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum the values of each document's words; documents without words give 0."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    return total[ends[1:]] - total[ends[:-1]]
