"""Ranked search, near vectors and spelling variants, against plain versions of themselves, on rows made up for the test."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.llm import near_vectors, ranked_search, spelling


def small(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


# -- ranked search -------------------------------------------------------------

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranked(docs, items, best):
    """Every document scored for every item; ``docs`` are pairs of id and text, ``items`` texts by id."""
    counts = [(i, Counter(TERM.findall(small(t)))) for i, t in docs]
    documents, length = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    for item, text in items.items():
        found = []
        for i, own in counts:
            factor = 10 + 90 * own.total() * documents // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * factor)) for t in set(TERM.findall(small(text))) & own.keys())
            found += [(-score, i is None, i or 0)] if score else []
        yield from ((item, rank, None if none else i, -score) for rank, (score, none, i) in enumerate(sorted(found)[:best], 1))


@pytest.mark.parametrize("tree", [5, 8192])
def test_search_ranks_as_scoring_every_document_does(spark, monkeypatch, tree):
    rng = random.Random(1)
    words = ["the", "The", "of", "ñu", "x1", "日本", "Éa", *(f"w{i}" for i in range(60))]
    text = lambda: rng.choice([" ", "-", "_", "  "]).join(rng.choices(words, [60 / (k + 1) for k in range(len(words))], k=rng.randrange(1, 60)))
    docs = [(i, text()) for i in range(400)] + [(1000 + i, "w5 w6 the same text") for i in range(60)] + [(None, "w5 w6 the same text"), (2000, None), (2001, "--"), (2002, "w7 " * 20_000), (7, "w7 twice")]
    items = {i: text() for i in range(30)} | {98: None, 99: "...", 100: "neverseen", 101: "w5 w6", None: "w7"}
    monkeypatch.setattr(ranked_search, "ITEMS", 12)
    rows = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, n int, id string").repartition(3)
    # An item in two rows.
    asked = spark.createDataFrame([*items.items(), (5, "w50 extra")], "item_id long, text string")
    items[5] += " w50 extra"
    found = ranked_search.rank_documents(rows, asked, best=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, found.collect()), key=key) == sorted(ranked(docs, items, 7), key=key)
    assert ranked_search.rank_documents(rows.limit(0), asked).count() == ranked_search.rank_documents(rows, asked.limit(0)).count() == 0


def test_no_document_scores_above_the_bound_of_its_branch():
    rng = np.random.default_rng(2)
    terms = [np.sort(rng.choice(40, rng.integers(1, 12), replace=False)) for _ in range(500)]
    tree = ranked_search.TermTree(terms, [rng.integers(1, 9, len(t)) for t in terms], rng.integers(10, 300, 500), 40)
    weights, waiting, seen = rng.integers(0, 9000, (40, 6)).astype(float), [tree.root], 0
    while waiting:
        branch = waiting.pop()
        scores = tree.scores(branch, weights, np.arange(6))
        if branch.parts:
            assert (scores <= ranked_search.gain(branch.times, branch.factor) @ weights).all()
            assert [(p.start, p.end) for p in branch.parts][0][0] == branch.start and branch.parts[-1].end == branch.end
            waiting += branch.parts
        else:
            seen += branch.end - branch.start
    assert seen == 500 and tree.root.parts


# -- near vectors --------------------------------------------------------------

VECTORS = "vec_id long, embedding array<float>, label int, row string"


def near_groups(rows):
    """``n_links`` and ``component_id`` by comparing all pairs."""
    unit = {k: np.array(v, float) / np.linalg.norm(v) for k, (_, v, label, _) in enumerate(rows) if v and label is not None and None not in v and np.isfinite(v).all() and any(v)}
    links = {k: {j for j in unit if j != k and rows[j][2] == rows[k][2] and len(unit[j]) == len(unit[k]) and unit[j] @ unit[k] >= 0.93} for k in unit}
    for k, row in enumerate(rows):
        seen, new = set(), {k}
        while new:
            seen |= new
            new = set().union(*(links.get(j, ()) for j in new)) - seen
        smallest = min(rows[j][0] for j in seen)
        yield row[0], len(links.get(k, ())), smallest, row[0] == smallest


def test_near_vectors_by_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    points = [c + rng.standard_normal(16) * spread for c in centres for spread in (0.02, 0.1, 0.25, 0.3) for _ in range(12)] + [*rng.standard_normal((400, 16))]
    rows = [(1000 - i, np.float32(p).tolist(), i % 3, "x") for i, p in enumerate(points)]
    rows += [(2000 + i, [1e30, 2e30, 3e30], 0, "x") for i in range(150)]  # a group of copies
    rows += [rows[0], (3000, None, 1, None), (3001, [], 1, ""), (3002, [0.0] * 16, 1, ""), (3003, rows[0][1], None, ""), (3004, [math.nan, 1.0], 1, ""), (3005, [math.inf, 1.0], 1, ""), (3006, [None, 1.0], 1, "")]
    monkeypatch.setattr(near_vectors, "passes_for", lambda *_: 12)
    for name in ("WINDOW", "HELD"):
        monkeypatch.setattr(near_vectors, name, 40)
    got = near_vectors.near_vectors(spark.createDataFrame(rows, VECTORS).repartition(5))
    assert got.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(map(tuple, got.collect())) == sorted(near_groups(rows))
    assert near_vectors.near_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_more_vectors_take_more_passes():
    assert near_vectors.passes_for(0) == near_vectors.passes_for(near_vectors.WINDOW) == 1
    assert 1 < near_vectors.passes_for(10**4) < near_vectors.passes_for(10**6)


# -- spelling variants ---------------------------------------------------------


def edits(a, b):
    """Whether two words are one inserted, deleted or replaced letter apart."""
    if len(a) > len(b):
        a, b = b, a
    return a != b and len(b) - len(a) < 2 and any(a[:k] + a[k + (len(a) == len(b)) :] == b[:k] + b[k + 1 :] for k in range(len(b)))


def variants(docs, worn):
    counts = Counter()
    for i, text in docs:
        for word in map(small, re.findall("[A-Za-zÀ-ÿ]+", text or "")):
            h = zlib.crc32(f"{'' if i is None else i}:{word}".encode())
            counts[word[: h % len(word)] + word[h % len(word) + 1 :] if h % worn == 0 else word] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if edits(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 2 * n[w] else None for w, v in best.items()}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, n[w], len(near[w]), n.get(form[w])


def test_spelling_variants_by_all_pairs(spark, monkeypatch):
    rng = random.Random(4)
    base = ["".join(rng.choices("abcdeéÉñ", k=rng.randrange(4, 9))) for _ in range(60)] + ["q" * 70, "ü" * 40]

    def word():
        w = base[min(int(rng.expovariate(0.1)), 61)]
        k = rng.randrange(len(w))
        return rng.choice([w] * 6 + [w[:k] + w[k + 1 :], w[:k] + "a" + w[k:], w[:k] + "é" + w[k + 1 :], w.upper(), w[0].upper() + w[1:]])

    docs = [(i, rng.choice([" ", ", ", "1", "日"]).join(word() for _ in range(40))) for i in range(300)] + [(None, "abcde " * 5), (5, None), (6, ""), (6, ""), (7, "word" * 30_000)]
    rows = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, word string, n int")
    want = sorted(variants(docs, 7), key=lambda r: r[0])
    monkeypatch.setattr(spelling, "PRODUCT", 500)
    got = spelling.spelling_variants(rows, worn=7)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == want
    assert any(r[1] != r[2] for r in want if r[1]) and spelling.spelling_variants(rows.limit(0)).count() == 0


@pytest.mark.parametrize("groups", [1, 3, 8])
def test_variants_meet_in_exactly_one_block(spark, groups):
    rng = random.Random(groups)
    words = sorted({"".join(rng.choices("abcdefé", k=rng.randrange(5, 8))) for _ in range(250)})
    rows = spark.createDataFrame([(w, 3) for w in words], "word string, n long")
    of = spelling.letter_groups(np.arange(spelling.SLOTS, dtype=float), groups)
    dealt = spelling.deal_out(rows, of)
    own, asks = dealt.where("not asks").select("block", F.col("word").alias("a")), dealt.select("block", F.col("word").alias("b"), "asks")
    met = Counter(frozenset((r["a"], r["b"])) for r in own.join(asks, "block").where("asks or a < b").collect())
    assert all(met[frozenset((a, b))] == 1 for a in words for b in words if edits(a, b))
