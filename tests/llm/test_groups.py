"""Duplicates, mixing and the pipeline, on rows made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cadenza.llm import exact_dedup, mixing, simhash
from cadenza.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def groups_of(nodes, linked):
    """The smallest member of each node's group, by following all links."""
    found, left = {}, set(nodes)
    while left:
        group, new = set(), {min(left)}
        while new:
            group |= new
            new = {b for a in new for b in left if linked(a, b)} - group
        found |= dict.fromkeys(group, min(group))
        left -= group
    return found


def test_components_of_random_graphs(spark):
    random.seed(2)
    pairs = [(random.randrange(200), random.randrange(200)) for _ in range(120)] + [(i, i + 1) for i in range(300, 360)]
    edges = {*pairs, *((b, a) for a, b in pairs)}
    want = groups_of({n for p in pairs if p[0] != p[1] for n in p}, lambda a, b: (a, b) in edges)
    got = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert len(got) == len(want) and {r["node"]: r["component"] for r in got} == want


def test_no_near_pair_is_missed(spark):
    random.seed(3)
    base = [random.getrandbits(64) for _ in range(20)]
    prints = {b ^ sum(1 << k for k in random.sample(range(64), n)) for b in base for n in (0, 1, 2, 3, 4, 5) for _ in range(3)}
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    got = simhash.near_pairs(spark.createDataFrame([(signed(p),) for p in prints], "bits long")).collect()
    want = {frozenset((signed(a), signed(b))) for a in prints for b in prints if 0 < (a ^ b).bit_count() <= 3}
    assert {frozenset(r) for r in got} == want


def test_fingerprints_bit_by_bit(spark):
    random.seed(8)
    texts = ["", "One", "one two", "É é\x1cx", *(" ".join(random.choices(["a", "B", "ñ", "d\t", "ee"], k=n)) for n in range(3, 60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["bits"] for r in simhash.fingerprints(docs).collect()}
    for i, text in enumerate(texts):
        small = "".join(c.lower() if c.isascii() else c for c in text)
        words = re.findall(r"[^\x20\x09-\x0D]+", small)
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))
        assert got[i] % (1 << 64) == bits


def test_near_duplicates_of_odd_rows(spark):
    texts = [None, "", " \n", "One two", "one\tTWO", "a b c d e f g h", "A b  c d e f g h", "something else entirely now"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, bits string")
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert [got[i]["component_id"] for i in range(8)] == [0, 0, 0, 3, 3, 5, 5, 7]
    assert got[0]["fingerprint"] == "0" * 16
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_exact_duplicates_by_brute_force(spark):
    texts = [None, "", " \t", "a b", "ab", "a  b", "c d", "cd", *["copy of a text"] * 300, "copy  of a text"]
    rows = [(i, t, None, "s", 1) for i, t in enumerate(texts)]
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    docs = spark.createDataFrame(rows + rows[3:4], SCHEMA)  # one row comes twice
    want = {i: (min(g)[1], len(g) + any(j == 3 for _, j in g)) for g in groups.values() for _, i in g}
    got = exact_dedup.exact_duplicates(docs).collect()
    assert len(got) == len(rows) + 1 and all((r["keep_id"], r["group_size"]) == want[r["doc_id"]] for r in got)
    plain = lambda i: re.sub(r"[\x20\x09-\x0D]", "", texts[i] or "")
    assert all(r["kept"] == (r["doc_id"] == want[r["doc_id"]][0]) and r["text_sha256"] == hashlib.sha256(plain(r["doc_id"]).encode()).hexdigest() for r in got)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted({k for k, _ in want.values()})


def test_targets_stop_at_the_cap():
    got = mixing.targets({"a": 10, "b": 1000, "c": 0}, {"a": 5.0, "b": 2.0, "c": 1.0}, 1515.0)
    assert got == pytest.approx({"a": 20, "b": 1495, "c": 0})


def test_mix_meets_its_targets_and_repeats(spark):
    random.seed(4)
    rows = [(i, "w " * int(random.expovariate(0.01)), None, random.choice(["a", "b", "c", "d", None]), 0) for i in range(3000)] + [(9000, None, None, "e", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    first, again = (mixing.mix(d).orderBy("doc_id").collect() for d in (docs, docs.repartition(7)))
    assert first == again and len(first) == len(rows)
    source = {r[0]: r[3] for r in rows}
    for name in {r[3] for r in rows}:
        own = [r for r in first if source[r["doc_id"]] == name]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], rel=0.01)
    assert all(r["taken"] <= 2 * r["size"] for r in first)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mix_of_many_parts_stays_at_its_targets(spark, monkeypatch):
    random.seed(6)
    rows = [(i, "w " * 10, None, f"s{i % 30:02}", 0) for i in range(1500)] + [(i, "w " * random.choice([5, 10, 20]), None, "t", 0) for i in range(2000, 3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    totals = lambda: {r["source"]: r for r in mixing.mix(docs).join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()}
    whole = totals()
    monkeypatch.setattr(mixing, "ORDERED_ROWS", 20)
    parts = totals()
    assert parts == whole and len(parts) == 31
    assert all(abs(r["taken"] - r["target"]) <= 5.01 for s, r in parts.items() if s != "t")


def test_pipeline_stages(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = []
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, folder).checkpoint()
        counts.append(docs.count())
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        if len(counts) == 3:
            assert docs.select(F.countDistinct("doc_id")).first()[0] == counts[-1]
    assert counts[0] > counts[1] >= counts[2] > 0
    empty = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
