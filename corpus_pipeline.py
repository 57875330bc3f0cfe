"""From raw documents to the tokens of a training corpus.

``STAGES`` run in order, each on what the one before has kept: documents of poor
quality go, then exact copies, then near copies; the sources are mixed to their
target weights, where a document may come twice; the rest becomes tokens. Each
stage takes ``(spark, docs, folder)``, where ``folder`` holds further tables, and
all but the last return the columns of ``docs``. A document is known by its
``doc_id``; stages that choose among documents treat rows that share one alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cadenza.llm import bpe_codec, exact_dedup, mixing, quality, queries, simhash
from cadenza.session import scratch_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules; without labels, the fixed limits alone."""
    return quality.keep_good(docs, quality.learn_quality(docs, queries.read_table(spark, folder, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = simhash.near_duplicates(docs).select(F.col("component_id").alias("kept_id")).distinct()
    return docs.join(groups, docs["doc_id"].eqNullSafe(groups["kept_id"]), "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    copies = mixing.mix(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"))
    taken = rows.join(copies, rows["id"].eqNullSafe(copies["doc_id"]))
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The tokens of each document that the mix takes."""
    return bpe_codec.encode_ids(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``; each one's result is stored before the next one starts."""
    docs, store = queries.read_table(spark, folder, "documents"), scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{store}/{number}")
        docs = spark.read.parquet(f"{store}/{number}")
    return docs
