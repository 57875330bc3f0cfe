"""Operators that read whole texts, against plain versions of themselves, on rows made up for the test."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.llm import bit_mixing, bpe_codec, html_text, language_id, quality, queries, secrets, token_counts

WHITE = re.compile(r"[\x20\x09-\x0D]+")
random.seed(5)
ODD = [
    None, "", " ", "\n\n\t", "a", "word", "x" * 3000, "é" * 2000, "日本語 " * 300, "it's we'll DON'T ''s",
    "<|endoftext|> Hi<|startoftext|>You <|ENDOFTEXT|>", "a\x00b \x1c c d e", "ñ ≠ ́x", "İ ΣΑΣ ß",
    "the, the. THE!! the### (the) 12,345.67", "same text here", "same text here", "one two three four five six seven eight " * 4,
    *("".join(random.choice("aab the'slt\n\t!é́0 ") for _ in range(random.randrange(900))) for _ in range(40)),
]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, with an extra column whose name an operator also uses."""
    rows = [(i, t, "x", "en" if i % 2 else None, None) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, lang string, source string")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_bpe_equals_the_library_both_ways(odd):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    tokenizer, got = Tokenizer.from_file(path), by_id(bpe_codec.encode(odd, path))
    digests = by_id(bpe_codec.encode_digests(odd, path))
    assert len(got) == len(ODD)
    for i, text in enumerate(ODD):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i]["token_ids"], "<u4").tolist() == ids
        assert got[i]["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)
        assert digests[i]["ids_sha256"] == hashlib.sha256(got[i]["token_ids"]).hexdigest()


def test_cuts_depend_on_content_alone():
    passage = "".join(random.choice("abcdefgh ") for _ in range(5000)).encode()
    cuts = lambda before: {c - len(before) for c in bpe_codec.cut_points(before + passage).tolist() if c > len(before) + bpe_codec.WINDOW}
    assert len(cuts(b"")) > 5 and cuts(b"") == cuts(b"something else before")


def test_token_counts_equal_the_library(odd):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer, got = Tokenizer.from_file(path), by_id(token_counts.count_tokens(odd, path, limit=20))
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    for i, text in enumerate(ODD):
        raw = (text or "").encode()
        assert (got[i]["n_bytes"], got[i]["n_tokens"]) == (len(raw), count(text or ""))
        assert got[i]["over_limit"] == (count(text or "") > 20)
        assert count(raw[: got[i]["fit_bytes"]].decode()) <= 20
    merges = token_counts.Merges(path)
    text = "Counting tokens of unbelievably long prefixes"
    table = token_counts.prefix_table(merges, text)
    assert table == [count(text[:n]) for n in range(len(text) + 1)]


def test_counts_that_fall_along_a_piece():
    """A letter more can make for fewer tokens, so the last count of a piece isn't always its highest."""
    merges, rng = token_counts.Merges(tokenizer_file("byte_bpe_50k.json")), random.Random(3)
    while True:
        word = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=520))
        counts = token_counts.prefix_table(merges, word)
        fall = next((i for i in range(1, len(counts)) if counts[i - 1] == 256 and counts[i] == 255), None)
        if fall:
            break
    merges.tables.clear()
    assert token_counts.prefix_table(merges, word[:fall]) == counts[: fall + 1]


def test_quality_counts_by_brute_force(odd):
    got = by_id(quality.assess(odd, None))
    for i, text in enumerate(ODD):
        text = text or ""
        words = [w for w in WHITE.split(text) if w]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        twice = {w for w, n in Counter(windows).items() if n > 1}
        repeated = {k + j for k, w in enumerate(windows) if w in twice for j in range(8)}
        lines = [x for x in text.split("\n") if WHITE.sub("", x)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i][c] for c in quality.COUNTS) == want
        assert got[i]["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) != got[i]["kept"]


def test_trees_respect_directions():
    from cadenza.llm.boosted_trees import fit

    rng = np.random.default_rng(1)
    x = rng.random((2000, 2))
    y = ((x[:, 0] + 0.3 * np.sin(20 * x[:, 1]) + 0.2 * rng.random(2000)) > 0.6).astype(float)
    trees = fit(x, y, [1, 0])
    line = np.linspace(0, 1, 200)
    assert all((np.diff(trees.score(np.stack([line, np.full(200, v)], axis=1))) >= -1e-12).all() for v in (0.1, 0.5, 0.9))
    assert ((trees.score(x) > 0.5) == y).mean() > 0.9


def test_quality_learns_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    found = quality.assess(docs, quality.learn_quality(docs, labels.where(~held))).join(labels.where(held), "doc_id")
    rows = [r for r in found.collect() if not r["base_failed"]]
    assert sum(r["kept"] == (r["quality"] == 1) for r in rows) >= 0.95 * len(rows)


def test_language_sums_all_segmentations():
    pieces = ["▁", "a", "b", "ab", "▁a", "ba"]
    chance = np.array([[0.3], [0.2], [0.15], [0.1], [0.1], [0.1], [0.05]])

    def total(word):  # every way to write the word, one letter or piece after another
        if not word:
            return 1.0
        return chance[-1, 0] * total(word[1:]) + sum(chance[i, 0] * total(word[len(p) :]) for i, p in enumerate(pieces) if word.startswith(p))

    model = language_id.LanguageModel(["x"], pieces, chance)
    got = model.score_words(language_id.PieceIndex(pieces), [b"abab", b"b", b"12", b"caba"])[:, 0]
    assert got == pytest.approx([math.log(total("▁abab")), math.log(total("▁b")), 0, math.log(total("▁caba"))])


def test_long_words_sum_all_segmentations_too():
    rng = random.Random(1)
    pieces = ["▁", "a", "b", "ab", "▁a", "babababababab", "aabbaabbaabbaabb"]
    chance = rng.random() * np.ones((8, 2)) / 50 + np.arange(16).reshape(8, 2) / 100
    model = language_id.LanguageModel(["x", "y"], pieces, chance)
    word = "ba" * 10 + "".join(rng.choices("ab", k=24)) + "aabb" * 4
    assert len(word) == 60
    for k in (0, 1):
        total = [1.0]
        for end in range(1, 62):
            text = ("▁" + word)[:end]
            total.append(total[-1] * chance[-1, k] + sum(total[end - len(p)] * chance[i, k] for i, p in enumerate(pieces) if text.endswith(p)))
        assert model.score_words(language_id.PieceIndex(pieces), [word.encode()])[0, k] == pytest.approx(math.log(total[-1]))
    assert np.isfinite(model.score_words(language_id.PieceIndex(pieces), [b"ab" * 5_000])).all()


def test_texts_without_letters_or_languages_are_undetermined(spark):
    texts = [None, "", "½", "②", "10²", "Ⅷ", "12 !", "x½"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    pieces = ["a", "x", "▁"]
    none = language_id.learn_languages(docs, pieces, F.lit(True))
    assert none.languages == [] and {(r["lang_pred"], r["score"]) for r in language_id.identify(docs, none).collect()} == {("und", 0.0)}
    one = language_id.LanguageModel(["de"], pieces, np.full((4, 1), 0.25))
    assert [by_id(language_id.identify(docs, one))[i]["lang_pred"] for i in range(8)] == ["und"] * 7 + ["de"]


def test_language_of_held_out_documents(spark, data_root, odd):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.learn_languages(docs, language_id.read_pieces(tokenizer_file("piece_bpe_32k.model")), ~held)
    rows = language_id.identify(docs.where(held), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows)
    got = by_id(language_id.identify(odd, model))
    for i, text in enumerate(ODD):
        assert (got[i]["lang_pred"] == "und") == (not any(c.isalpha() for c in text or "")) and 0 <= got[i]["score"] <= 1


def test_small_languages_are_learnt_whole(spark):
    rows = [(i, "de" if i % 2 else "en", "ab") for i in range(6_000)] + [(i, "fi", "ba") for i in range(6_000, 6_009)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = language_id.learn_languages(docs, ["a", "b", "ab", "ba"], F.lit(True), max_labelled=300)
    assert model.languages == ["de", "en", "fi"]
    # A piece has half a use to start with, and a letter without a piece has 0.01.
    n = 9
    assert model.chance[3, 2] == pytest.approx((n + 0.5) / (3 * n + 4 * 0.5 + 0.01))
    assert sum(language_id.shares({"a": 10, "b": 1_000, "c": 5_000}, 1_010)[k] * n for k, n in (("a", 10), ("b", 1_000), ("c", 5_000))) == pytest.approx(1_010)


def test_spelling_tables_grow_with_the_vocabulary():
    sizes = [bit_mixing.no_counts(n).shape[1] for n in (0, 10**6, 3 * 10**6, 10**9)]
    assert sizes == [1 << 16, 1 << 18, 1 << 20, 1 << 20]


def test_known_secrets_by_plain_patterns(spark):
    # All secrets are made up for the test.
    texts = [
        None, "", 'é "password": "abc" token=\'AbCd1234_.-\' Secret = \'token\': \'abcdefghij\'', "AKIAABCDEFGHIJKL12 AKIAQ AKIA",
        "key Zx9Qw3Er7Ty1Ui5Op2As8Df4 " + "f" * 40 + " API_KEY:  " + "a" * 9 + " apikey=0123", "550e8400-e29b-41d4-a716-446655440000", "internationalizationally",
    ]
    rules = {
        "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }
    found = secrets.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = by_id(found.select("doc_id", secrets.describe(F.col("known")).alias("known"), secrets.describe(F.col("secrets")).alias("all")))
    for i, text in enumerate(texts):
        spans = [
            (m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
            for rank, (kind, (pattern, group, least)) in enumerate(rules.items())
            for m in re.finditer(pattern, text or "", re.A | (re.I if kind == "assign" else 0))
            if len(m[group]) >= least
        ]
        assert got[i]["known"] == ",".join(s[2] for s in sorted(spans))
    assert got[4]["all"].startswith("entropy:4:28,") and got[5]["all"] == got[6]["all"] == ""


def test_secrets_of_all_documents_by_plain_patterns(spark, data_root):
    """The query's counts and digests, from a second search with Python's own patterns."""
    folder = f"{data_root}/sf0.01"
    got = by_id(queries.find_secrets(spark, folder))
    rules = [("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16), ("hex", re.compile("[0-9a-f]+"), 0, 32)]
    for row in spark.read.parquet(f"{folder}/documents.parquet").collect():
        spans = sorted((m.start(), rank, kind, m.end()) for rank, (kind, rule, group, least) in enumerate(rules) for m in rule.finditer(row["text"] or "") if len(m[group]) >= least)
        found = got[row["doc_id"]]
        assert [found[f"n_{kind}"] for kind, *_ in rules] == [sum(s[2] == kind for s in spans) for kind, *_ in rules]
        assert found["base_sha256"] == hashlib.sha256(",".join(f"{kind}:{a}:{b}" for a, _, kind, b in spans).encode()).hexdigest()


def test_texts_full_of_checksums(spark):
    # Checksums and random strings made up for the test.
    digest = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    lines = [digest(i) if i % 3 else "Zx9Qw3Er7Ty1Ui5Op2As8Df4" for i in range(3_000)]
    found = secrets.scan_secrets(spark.createDataFrame([(1, "é " + "\n".join(lines))], "doc_id long, text string"))
    want, at = [], 2
    for i, line in enumerate(lines):
        want.append(f"{'hex' if i % 3 else 'entropy'}:{at}:{at + len(line)}")
        at += len(line) + 1
    row = found.select(secrets.describe(F.col("known")).alias("known"), secrets.describe(F.col("secrets")).alias("all")).first()
    assert row["all"] == ",".join(want) and row["known"] == ",".join(w for w in want if w.startswith("hex"))


def test_random_letters_and_keys_beside_documentation(spark):
    # All keys are made up for the test.
    texts = {
        "key QwZxRtYpLkJhGfDsNbVcMuIo end": "entropy:4:28",
        "see samples/Zx9Qw3Er7Ty1Ui5Op2As8Df4": "entropy:4:36",
        "see samples/internationalization/settings": "",
        "see samples/550e8400-e29b-41d4-a716-446655440000": "",
        "Zx9Qw3Er7Ty1-example-Ui5Op2As8Df4": "",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(secrets.scan_secrets(docs).select("doc_id", secrets.describe(F.col("secrets")).alias("all")))
    assert [got[i]["all"] for i in range(len(texts))] == list(texts.values())


def test_entropy_of_every_window(spark):
    texts = ["abcdefghijklmnopqrstuvwxyz0123", "aaaaaaaaaaaaaaaaaaaaaaaa", "abababababababababababab1234567", "short"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", secrets.highest_entropy(F.col("t"))).collect()
    for text, got in rows:
        windows = [text[i : i + 20] for i in range(len(text) - 19)]
        want = max((-sum(n / 20 * math.log2(n / 20) for n in Counter(w).values()) for w in windows), default=0)
        assert got == pytest.approx(want, abs=1e-9)


def test_page_text(spark):
    page = "<html><body><nav><a>Menu</a></nav>{}<footer>(c)</footer></body></html>"
    rows = [
        (1, "http://h/a/1", page.format("<article><h1>A &amp; B</h1><p>one<br>two <b>th</b>ree<p>four<div class='comments'>me too</div></article>")),
        (2, "http://g/a/1", page.format("<p>Site name</p><p>First story</p><p>Vote now</p>")),
        (3, "https://g/a/2?x=1", page.format("<p>Site name</p><p>Second story</p><p>Vote now</p>")),
        (4, None, None), (5, "http://h/a/9", ""), (6, "http://k/", "<p>cut <b>off &am"),
    ]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(1))
    assert {r["page_id"]: r["text"] for r in got.collect()} == {1: "A & B one two three four", 2: "First story", 3: "Second story", 4: "", 5: "", 6: "cut off &am"}


@pytest.mark.parametrize(
    "html, text",
    [
        ("<article><p class='notice'>Note<p>Real text</article>", "Real text"),
        ("<article class='has-sidebar'><div class='content no-comments'>All of it</div></article>", "All of it"),
        ("<div class='modal sidebar'><article>Only one</article></div>", "Only one"),
        ("<main><p>Vote now</p><article><h1>A</h1>long story</article><article>Teaser</article></main>", "A long story"),
        ("<article>Story<section class='comments'><article>I am a much longer comment than that</article></section></article>", "Story"),
        ("<article><ul><li class=ad>Buy<li>One<ul><li>Two</ul><li>Three</ul><p>End", "One Two Three End"),
        ("<article><table><tr><td class='site-footer'>x<td>a<tr><td>b</table><dl><dt>c<dd class=promo>y<dt>d</dl></article>", "a b c d"),
        ("<main>Plain <b>main</b></main><p>Else</p>", "Plain main"),
        ("<article><p>a<div>b</div>c</p>d</article>", "a b c d"),
        ("<div role=article>by <i>role</i></div><div role=banner>no</div>", "by role"),
    ],
)
def test_the_article_is_kept_whole(html, text):
    assert html_text.main_text(*html_text.read_lines(f"<html><body><nav>Menu</nav>{html}"), None) == text


def test_teasers_of_the_whole_site_are_not_the_story(spark):
    # The pages are made up for the test.
    page = "<p>Site</p><article><h2>Welcome</h2>{}</article><article><p>The longest teaser of all, on every page</p></article>"
    rows = [(i, f"http://h/{i}", page.format(story)) for i, story in enumerate(["A fox ran", "Rain fell", "Nothing"])]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(1))
    assert [r["text"] for r in got.orderBy("page_id").collect()] == ["Welcome A fox ran", "Welcome Rain fell", "Welcome Nothing"]


def test_pages_read_by_their_markup_alone(spark, data_root):
    """A second reading of the table's pages: tags are cut out of the text between the article's marks."""
    from html import unescape

    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    for page in pages.collect():
        article = re.search("<article>(.*)</article>", page["html"], re.S)[1]
        blocks = re.split("<(?!/?b>)[^>]*>", article)
        assert got[page["page_id"]] == " ".join(" ".join(unescape(re.sub("</?b>", "", x)).split()) for x in blocks if x.strip())


def test_shared_lines_are_a_longest_common_subsequence():
    for _ in range(200):
        a, b = ([random.choice("abcd") for _ in range(random.randrange(9))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found = html_text.shared_lines(a, b)
        rest = iter(b)
        assert len(found) == best[-1][-1] and all(a[i] in rest for i in sorted(found))
