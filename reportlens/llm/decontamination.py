"""Benchmark items inside training documents, by exact comparison of item-sized windows.

Texts are compared as lower-case words without punctuation, in shingles of
five words. A window that shares no shingle with an item has a
similarity of zero to it, so windows are only laid where a run of shared
shingles begins, in the size and position of the item that the run belongs to.
Each window is compared with that item by the weighted similarity of their
shingles. All of it runs in DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportlens.llm.texts import hashed_pairs, let, plain_words

SHINGLE = 5
LEAST_SIMILARITY = 0.8


def shingles(text: Column) -> Column:
    """Hashes of all runs of ``SHINGLE`` words of ``text`` in order; none for shorter texts."""
    ones = F.transform(plain_words(text), lambda w: F.xxhash64(w))
    fours = let(ones, lambda one: F.struct(one.alias("ones"), let(hashed_pairs(one, 1), lambda two: hashed_pairs(two, 2)).alias("fours")))
    count = lambda x: F.greatest(F.size(x["ones"]) - 4, F.lit(0))
    return let(fours, lambda x: F.zip_with(F.slice(x["fours"], 1, count(x)), F.slice(x["ones"], 5, count(x)), lambda a, b: F.xxhash64(a, b)))


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two lists of shingles; a shingle weighs as often as it occurs."""
    times = lambda all_, x: F.size(F.filter(all_, lambda y: y == x))
    common = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    return common / (F.size(a) + F.size(b) - common)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items that each document contains, near copies included.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Returns one row per ``doc_id`` and
    ``item_id`` with ``similarity`` (of the best window, at least
    ``LEAST_SIMILARITY``), ``start`` (its first word, punctuation not counted)
    and ``n_words``. Documents without a leak have no row. Texts that are null
    or have under ``SHINGLE`` words match nothing. Repeated rows count once;
    rows without an id are left out.
    """
    items = (
        benchmark.where("item_id is not null").select("item_id", shingles(F.col("text")).alias("item"))
        .where(F.size("item") > 0).distinct().withColumn("size", F.size("item")))
    # Where an item's shingle may begin a run: after another shingle than the item's previous one.
    known = items.select("item_id", "item", "size", F.posexplode("item").alias("at", "shingle")).select(
        "shingle", "at", "item_id", "size", F.get("item", F.col("at") - 1).alias("previous")).distinct()
    # An outer generator: before an inner one, Spark computes the shingles once more to leave out empty lists.
    found = docs.where("doc_id is not null").select("doc_id", shingles(F.col("text")).alias("all"))
    begin = F.greatest(F.col("position") - F.col("at"), F.lit(0))
    windows = (
        found.select("doc_id", "all", F.posexplode_outer("all").alias("position", "shingle")).join(known, "shingle")
        .where(~F.get("all", F.col("position") - 1).eqNullSafe(F.col("previous")) | F.col("previous").isNull())
        .select("doc_id", "item_id", "size", begin.alias("start"), F.slice("all", begin + 1, F.col("size")).alias("window")).distinct())
    scored = windows.join(items, ["item_id", "size"]).withColumn("similarity", similarity(F.col("window"), F.col("item"))).where(F.col("similarity") >= LEAST_SIMILARITY)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), (F.size("window") + SHINGLE - 1).alias("n_words"))).alias("best")
    return scored.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.before")).alias("start"), "best.n_words")
