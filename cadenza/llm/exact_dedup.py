"""Exact duplicates, found without ever putting a large group of copies into one task.

Copies are merged three times: within each task, then in groups of digest and
salt, then over the salts. So a text with millions of copies reaches the last
merge as one row for each salt. Every merge compares the whole content; digests
only decide where a row goes. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Parts into which the copies of one text are dealt.
SALTS = 32
WHITE = " \t\n\u000b\f\r"


def content(text: Column) -> Column:
    """What makes texts equal: everything but ASCII white space. Null counts as empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), WHITE, "")


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id, content, its digests, and the rank by which one of equal texts stays: the longest, then the smallest id."""
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), content(F.col(text_col)).alias("content"))
    rank = F.struct((-F.length(F.coalesce("text", F.lit("")))).alias("length"), F.col("id").isNull().alias("no_id"), "id")
    return found.select("id", "content", F.sha2("content", 256).alias("digest"), F.xxhash64("content").alias("second"), rank.alias("rank"))


def winners(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each distinct content: ``digest``, ``second`` (another hash), ``keep_id`` and ``group_size``."""
    salted = _keyed(docs, id_col, text_col).withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)))
    by_salt = salted.groupBy("digest", "second", "content", "salt").agg(F.min("rank").alias("rank"), F.count("*").alias("n"))
    overall = by_salt.groupBy("digest", "second", "content").agg(F.min("rank").alias("rank"), F.sum("n").alias("group_size"))
    return overall.select("digest", "second", F.col("rank.id").alias("keep_id"), "group_size")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which document stands for each one.

    Returns for every row of ``docs``: ``id_col``, ``keep_id`` (of equal texts,
    the one with the most characters, then with the smallest id), ``group_size``,
    ``kept`` and ``text_sha256``. Null texts count as empty; null ids rank last.
    Rows that repeat both id and text are alike in all columns. Further columns
    of ``docs`` are ignored.
    """
    rows = _keyed(docs, id_col, text_col).select("id", "digest", "second")
    found = rows.join(winners(docs, id_col, text_col), ["digest", "second"])
    return found.select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all columns; of rows that repeat id and text, one."""
    text = content(F.col(text_col))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.sha2(text, 256).alias("digest"), F.xxhash64(text).alias("second"))
    best = winners(docs, id_col, text_col).select(F.col("digest").alias("d"), F.col("second").alias("s"), "keep_id")
    kept = rows.join(best, (F.col("digest") == F.col("d")) & (F.col("second") == F.col("s")) & F.col("id").eqNullSafe(F.col("keep_id")), "left_semi")
    return kept.dropDuplicates(["digest", "second", "id"]).select("row.*")
