"""SimHash fingerprints and near duplicates by multi-index hashing.

Two fingerprints of 64 bits that differ in at most 3 bits differ in at most one
bit within one of their halves. So each half has an index of its own: every
fingerprint is stored under the value of the half, and looks up that value and
the values one bit away. What the look-ups find is verified over all 64 bits.
With halves of 32 bits, hardly anything is found that isn't near.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from cadenza.llm.batches import slices, texts_of
from cadenza.llm.components import connected_components
from cadenza.session import checkpoint_root

SHINGLE_WORDS, MAX_BITS = 3, 3
SEED = 42
HALF = 32


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles; a text without words gives 0."""
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
    votes = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the fingerprint ``bits`` (a signed 64-bit integer) of every whole text."""
    light = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                bits = np.array([fingerprint(t, words) for t in texts_of(part, "text")], np.uint64)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(bits.view(np.int64))], names=["id", "bits"])

    return light.mapInArrow(run, f"id {light.schema['id'].dataType.simpleString()}, bits long").withColumnRenamed("id", id_col)


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints (column ``bits``) that differ in 1 to ``max_bits`` bits.

    ``max_bits`` is at most 3, so that one half differs in one bit at most. Of
    two halves one bit apart, the one with the bit unset looks up the other.
    """
    if not 1 <= max_bits <= 3:
        raise ValueError("max_bits must be 1, 2 or 3")
    halves = [F.col("bits").bitwiseAND((1 << HALF) - 1), F.shiftrightunsigned("bits", HALF)]
    half = lambda i, value: F.struct(F.lit(i).alias("half"), value.alias("value"))

    def flipped(i: int, value: Column) -> Column:
        masks = F.array(*(F.lit(1 << k) for k in range(HALF)))
        return F.transform(F.filter(masks, lambda m: value.bitwiseAND(m) == 0), lambda m: half(i, value.bitwiseOR(m)))

    stored = prints.select(F.col("bits").alias("b"), F.inline(F.array(*(half(i, v) for i, v in enumerate(halves)))))
    same = F.array(*(half(i, v) for i, v in enumerate(halves)))
    lookups = prints.select(F.col("bits").alias("a"), F.explode(F.concat(same, *(flipped(i, v) for i, v in enumerate(halves)))).alias("at")).select("a", "at.half", "at.value")
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return lookups.join(stored, ["half", "value"]).where((F.col("a") != F.col("b")) & (differing <= max_bits)).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents whose fingerprints link, directly or through others.

    Returns ``id_col``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``id_col`` that the document can reach.
    Equal fingerprints always link; documents without words share fingerprint
    zero. Null texts count as empty, repeated rows get the same result each, and
    further columns of ``docs`` are ignored. Ids that are null never name a
    component unless the whole component has none.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, words, id_col, text_col).checkpoint()
    distinct = prints.groupBy("bits").agg(F.min(id_col).alias("first"))
    groups = connected_components(near_pairs(distinct, max_bits))
    # The smallest id of each group of linked fingerprints.
    members = distinct.join(groups, distinct["bits"] == groups["node"]).select("bits", "first", "component")
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    linked = members.join(smallest, "component").select("bits", "component_id")
    ids = distinct.join(linked, "bits", "left").select("bits", F.coalesce("component_id", "first").alias("component_id"))
    return prints.join(ids, "bits").select(id_col, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
