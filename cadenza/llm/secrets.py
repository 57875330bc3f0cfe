"""Scan for secrets: known forms, and strings too random to be words.

Known forms are assignments to names such as ``password``, access keys and long
hexadecimal runs. Beyond these, a window slides over every long string without
white space; its Shannon entropy follows from counts that change by the
character that enters and the one that leaves. A string whose window reaches the
limit of its character class is reported, unless an allow-list knows its form.
All steps are DataFrame operations.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind -> pattern, the group whose length counts, and that length at least. Kinds in order of report.
KNOWN = {"assign": (ASSIGN, 2, 8), "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]{32,}", 0, 32)}
CANDIDATE, ENTROPY = r"[A-Za-z0-9+/_=-]{20,}", "entropy"
WINDOW = 20
#: Character class -> its pattern and the entropy, in bits a character, from which a window is random.
#: Letters alone are often joined words, whose windows seldom reach their limit; random letters in both cases mostly do.
CLASSES = {"hex": (r"^[0-9A-Fa-f]+$", 3.0), "letters": (r"^[A-Za-z+/_=-]+$", 3.85), "base64": (r"^[A-Za-z0-9+/_=-]+$", 3.8)}
#: Forms that are random by nature but no secrets, or no random strings at all.
ALLOWED = (
    r"^[0-9+/_=-]+$",  # numbers
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",  # UUIDs
)
#: Marks a part between slashes as documentation.
DOCUMENTATION = r"(?i)example|sample|placeholder|xxxx"
SPAN = "struct<start:int,rank:int,end:int,kind:string,text:string>"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out a single time."""
    return F.element_at(F.transform(F.array(value), use), 1)


def in_blocks(array: Column) -> Column:
    """An array cut into about as many blocks as each of them has entries, so that work on single blocks stays small."""

    def cut(whole: Column) -> Column:
        size = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(whole))).cast("int"))
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(whole)), size)
        return once(size, lambda n: F.transform(starts, lambda start: F.slice(whole, start, n)))

    return once(array, cut)


def find_spans(text: Column, pattern: str, group: int, least: int, rank: int, kind: str) -> Column:
    """Matches from left to right without overlap, as an array of spans in characters.

    The text between the matches gives their places. Matches whose ``group`` is
    shorter than ``least`` still use up their text, but are left out. Appending to an
    array copies it, so spans are gathered block by block.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(found.alias("match"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"), F.split(text, pattern, -1).alias("gap"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), part["match"].alias("text"))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    none, one, many = F.array().cast(f"array<{SPAN}>"), f"struct<at:int,spans:array<{SPAN}>>", f"struct<at:int,blocks:array<array<{SPAN}>>>"
    start = lambda at: F.struct(at.alias("at"), none.alias("spans")).cast(one)

    def add_block(state: Column, block: Column) -> Column:
        own = F.aggregate(block, start(state["at"]), lambda s, p: add(s, p).cast(one))
        return once(own, lambda o: F.struct(o["at"].alias("at"), F.concat(state["blocks"], F.array(o["spans"])).alias("blocks")))

    blocks = in_blocks(F.filter(parts, lambda p: p["match"].isNotNull()))
    empty = F.struct(F.lit(0).alias("at"), F.array().alias("blocks")).cast(many)
    spans = F.flatten(F.aggregate(blocks, empty, lambda s, b: add_block(s, b).cast(many))["blocks"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def reach(spans: Column) -> Column:
    """Spans in blocks, each with the stretch of text that it covers."""
    return F.transform(in_blocks(spans), lambda b: F.struct(F.array_min(F.transform(b, lambda s: s["start"])).alias("start"), F.array_max(F.transform(b, lambda s: s["end"])).alias("end"), b.alias("spans")))


def highest_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits a character, of any window of a string.

    With ``c`` of each character in the window, the entropy is the logarithm of
    the window's length less the mean of ``c * log(c)``. That sum changes only in
    the terms of the character that leaves and the one that enters.
    """
    term = lambda c: F.when(c > 1, c * F.log2(c)).otherwise(0.0)
    count = lambda text, char: F.length(text) - F.length(F.replace(text, char, F.lit("")))

    def slide(state: Column, char: Column) -> Column:
        full = F.length(state["seen"]) == window
        leaving = F.substring(state["seen"], 1, 1)
        left = count(state["seen"], leaving)
        rest = F.when(full, F.substring(state["seen"], 2, window)).otherwise(state["seen"])
        total = state["total"] - F.when(full, term(left) - term(left - 1)).otherwise(0.0)
        here = count(rest, char)
        total = total + term(here + 1) - term(here)
        entropy = F.when(F.length(rest) == window - 1, math.log2(window) - total / window).otherwise(0.0)
        return F.struct(F.concat(rest, char).alias("seen"), total.alias("total"), F.greatest(state["most"], entropy).alias("most"))

    kind = "struct<seen:string,total:double,most:double>"
    start = F.struct(F.lit("").alias("seen"), F.lit(0.0).alias("total"), F.lit(0.0).alias("most")).cast(kind)
    return F.aggregate(F.split(string, ""), start, lambda s, c: slide(s, c).cast(kind))["most"]


def without_documentation(string: Column) -> Column:
    """A string without those parts between slashes that are documentation."""
    rest = F.array_join(F.filter(F.split(string, "/"), lambda part: ~part.rlike(DOCUMENTATION)), "/")
    return F.when(string.rlike(DOCUMENTATION), F.btrim(rest, F.lit("/"))).otherwise(string)


def looks_random(string: Column) -> Column:
    """Whether a string's entropy, documentation left out, reaches the limit of its class and no allowed form fits."""

    def judge(rest: Column) -> Column:
        limit = F.lit(None).cast("double")
        for pattern, least in reversed(CLASSES.values()):
            limit = F.when(rest.rlike(pattern), least).otherwise(limit)
        allowed = F.lit(False)
        for pattern in ALLOWED:
            allowed = allowed | rest.rlike(pattern)
        return F.when(allowed, False).otherwise(highest_entropy(rest) >= limit)

    return F.exists(F.array(without_documentation(string)), judge)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets in every whole text.

    Returns ``id_col``, the array ``known`` of known forms and the array
    ``secrets`` of all findings, each with ``start``, ``end`` (in characters,
    exclusive), ``kind`` and ``text``, in order of start, then kind. A random
    string is left out where it overlaps a known form. Null texts count as empty
    and have none; repeated rows are each scanned; further columns are ignored.
    """
    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    found = [find_spans(text, *rule, rank, kind) for rank, (kind, rule) in enumerate(KNOWN.items())]
    rows = rows.select("id", F.array_sort(F.concat(*found)).alias("known"), find_spans(text, CANDIDATE, 0, WINDOW, len(KNOWN), ENTROPY).alias("candidates"))
    cross = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    overlaps = lambda blocks, c: F.exists(blocks, lambda b: cross(b, c) & F.exists(b["spans"], lambda k: cross(k, c)))
    random = once(reach(F.col("known")), lambda blocks: F.filter("candidates", lambda c: ~overlaps(blocks, c) & looks_random(c["text"])))
    return rows.select(F.col("id").alias(id_col), "known", F.array_sort(F.concat("known", random)).alias("secrets"))


def describe(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
