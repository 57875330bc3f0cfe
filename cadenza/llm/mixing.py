"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, the number of times that the mix takes it. Of all
rates that bring every source's words to its target, entropy balancing picks
those that stray least from 1: exponentials of the document's size, tilted by
one number for each source, and cut off at ``MAX_COPIES``. These numbers solve a
convex problem, which Newton steps do over sums that Spark makes.

Rates then become whole copies. Along the documents of a source in order of
size, copies are given whenever the sum of the rates passes another half, so the
words taken stay within about one long document of the target.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from cadenza.session import checkpoint_root

WEIGHTS = (5.0, 2.0, 1.0)
#: What the mix takes of all words, and of one document at most.
SHARE, MAX_COPIES = 1.5, 2
#: Sources are listed on the driver, as their weights are. More are an error.
MAX_SOURCES = 100_000
#: Documents that are put in order together, about.
ORDERED_ROWS = 20_000
#: Rates are added as whole numbers of this part of a copy, so that no order of adding changes the sums.
COPY = 10**8
STEPS, CLOSE = 60, 1e-7
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """The number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: dict, weights: dict, total: float, most: float = MAX_COPIES) -> dict:
    """Shares of ``total`` by weight. A source stops at ``most`` times its size; what is left goes to the others."""
    found, open_ = {}, {s for s in sizes if weights[s] > 0}
    while open_:
        left = total - sum(found.values())
        heavy = math.fsum(weights[s] for s in open_)
        above = {s for s in open_ if left * weights[s] / heavy > most * sizes[s]}
        found |= {s: most * sizes[s] for s in above} or {s: left * weights[s] / heavy for s in open_}
        open_ = open_ - above if above else set()
    return {s: float(found.get(s, 0)) for s in sizes}


def _rate(tilt: Column, size: Column, unit: Column) -> Column:
    return F.least(F.lit(float(MAX_COPIES)), F.exp(F.least(F.lit(50.0), tilt * size / unit)))


def _solve(histogram: DataFrame, sizes: dict, goals: dict) -> dict:
    """The tilt of each source at which its rated words meet the goal.

    The sums are whole numbers, so no order of adding changes them. A Newton
    step that leaves the bracket around the solution is halved into it.
    """
    spark = histogram.sparkSession
    low, high = dict.fromkeys(sizes, -60.0), dict.fromkeys(sizes, 60.0)
    tilt = dict.fromkeys(sizes, 0.0)
    active = [s for s in sizes if 0 < goals[s] < MAX_COPIES * sizes[s]]
    for _ in range(STEPS):
        if not active:
            break
        now = spark.createDataFrame([(s, tilt[s]) for s in active], f"source {histogram.schema['source'].dataType.simpleString()}, tilt double")
        rate = _rate(F.col("tilt"), F.col("size"), F.col("unit"))
        words = F.col("n") * F.col("size") * rate
        slope = F.when(rate < MAX_COPIES, words * F.col("size") / F.col("unit")).otherwise(0.0)
        whole = lambda c: F.sum(F.round(c * 1000).cast("decimal(38,0)")).cast("double") / 1000
        sums = histogram.join(F.broadcast(now), histogram["source"].eqNullSafe(now["source"])).groupBy(now["source"]).agg(whole(words), whole(slope))
        again = []
        for source, got, rise in sums.collect():
            off = got - goals[source]
            if abs(off) <= CLOSE * goals[source]:
                continue
            (high if off > 0 else low)[source] = tilt[source]
            step = tilt[source] - off / rise if rise > 0 else math.inf
            inside = low[source] < step < high[source]
            tilt[source] = step if inside else (low[source] + high[source]) / 2
            again.append(source)
        active = again
    return tilt


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Sources in order of their code points, null last, weigh 5, 2, 1, 5, ... and
    share ``SHARE`` times all words. Returns for every row of ``docs``:
    ``id_col``, ``size`` (words), ``source_size``, ``target`` (words that the mix
    should take from the source), ``copies`` (0, 1 or 2) and ``taken`` (words).
    Documents without words are taken once. Ties in size go by a hash of the id;
    repeated rows count one by one. Reruns agree. Further columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    light = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")).checkpoint()
    histogram = light.groupBy("source", "size").agg(F.count("*").alias("n"))
    unit = histogram.groupBy("source").agg((F.sum(F.col("size") * F.col("n"))).alias("words"), F.sum("n").alias("docs"), F.max("size").alias("longest"))
    found = unit.limit(MAX_SOURCES + 1).collect()
    if len(found) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    order = sorted((r["source"] for r in found), key=lambda s: (s is None, s))
    sizes = {r["source"]: r["words"] for r in found}
    goals = targets(sizes, {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(order)}, SHARE * sum(sizes.values()))
    # Tilts are per mean size of a source, so that they are of one order everywhere.
    units = {r["source"]: max(1.0, r["words"] / r["docs"]) for r in found}
    kind = light.schema["source"].dataType.simpleString()
    plan = docs.sparkSession.createDataFrame([(s, units[s]) for s in order], f"s {kind}, unit double")
    sized = histogram.join(F.broadcast(plan), histogram["source"].eqNullSafe(plan["s"])).select("source", "size", "n", "unit").checkpoint()
    tilt = _solve(sized, sizes, goals)
    rows = [(s, sizes[s], goals[s], tilt[s], units[s], 0 < goals[s] < MAX_COPIES * sizes[s]) for s in order]
    plan = docs.sparkSession.createDataFrame(rows, f"s {kind}, source_size long, target double, tilt double, unit double, free boolean")
    every = F.when(F.col("target") > 0, float(MAX_COPIES)).otherwise(0.0)
    rate = F.when(F.col("size") == 0, 1.0).when(F.col("free"), _rate(F.col("tilt"), F.col("size"), F.col("unit"))).otherwise(every)
    # All documents of a size have one rate, so the counts by size give the sum of the rates before each size.
    larger = Window.partitionBy("source").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    groups = sized.drop("unit").join(F.broadcast(plan), sized["source"].eqNullSafe(plan["s"])).withColumn("rate", F.round(rate * COPY).cast("long"))
    groups = groups.withColumn("before", F.coalesce(F.sum(F.col("n") * F.col("rate")).over(larger), F.lit(0)))
    groups = groups.select(F.col("source").alias("s"), F.col("size").alias("of"), "source_size", "target", "rate", "before", F.ceil(F.col("n") / ORDERED_ROWS).alias("parts"))
    rated = light.join(groups, light["source"].eqNullSafe(groups["s"]) & (light["size"] == groups["of"])).drop("s", "of")
    # Many documents of one size are dealt into parts by a hash; each part goes on where the one before ends.
    rated = rated.withColumn("hash", F.xxhash64("id", F.lit(7))).withColumn("part", F.pmod("hash", "parts"))
    earlier = Window.partitionBy("s", "of").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    dealt = rated.where("parts > 1").groupBy(F.col("source").alias("s"), F.col("size").alias("of"), F.col("part").alias("p")).agg(F.count("*").alias("n"))
    dealt = dealt.select("s", "of", "p", F.sum("n").over(earlier).alias("skipped"))
    rated = rated.join(F.broadcast(dealt), rated["source"].eqNullSafe(dealt["s"]) & (rated["size"] == dealt["of"]) & (rated["part"] == dealt["p"]), "left")
    number = F.coalesce("skipped", F.lit(0)) + F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("hash", "id"))
    passed = lambda n: F.call_function("div", F.col("before") + n * F.col("rate") + COPY // 2, F.lit(COPY))
    rated = rated.withColumn("number", number).withColumn("copies", (passed(F.col("number")) - passed(F.col("number") - 1)).cast("int"))
    return rated.select(F.col("id").alias(id_col), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).cast("long").alias("taken"))
