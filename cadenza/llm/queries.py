"""The corpus operators applied to the tables of a folder: ``job(spark, folder) -> DataFrame``.

Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from cadenza.llm import bpe_codec, exact_dedup, html_text, language_id, mixing, near_vectors, quality, ranked_search, secrets, simhash, spelling, token_counts


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_check(modulus: int):
    """A document's part of ``modulus`` parts, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their tokens and of the decoded text."""
    return bpe_codec.encode_digests(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return mixing.mix(read_table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of all documents, by limits and by trees learnt from the labels."""
    docs = read_table(spark, folder, "documents")
    return quality.assess(docs, quality.learn_quality(docs, read_table(spark, folder, "labels")))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, and whether they exceed the limit."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, learnt from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    held_out = id_check(4) == 2
    model = language_id.learn_languages(docs, language_id.read_pieces(tokenizer_file("piece_bpe_32k.model")), ~held_out)
    found = language_id.identify(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and the groups that they form."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For all documents, which one of equal texts stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: counts of the known forms, and where everything found stands."""
    found = secrets.scan_secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    digest = F.sha2(secrets.describe(F.col("known")), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, secrets.KNOWN), digest, secrets.describe(F.col("secrets")).alias("spans"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return html_text.extract_text(read_table(spark, folder, "pages"))


def search_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return ranked_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near embeddings within each label."""
    return near_vectors.near_vectors(read_table(spark, folder, "embeddings"))


def group_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The words of all documents, and which more common word each is a variant of."""
    return spelling.spelling_variants(read_table(spark, folder, "documents"))
