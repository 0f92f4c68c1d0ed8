"""Licences in texts, by the Dice coefficient of word bigrams with the notices and texts of known licences.

Runs in DataFrame expressions. A licence may stand anywhere, over any number of
lines. So each template is compared with windows of its own size, or with the
whole text where that is shorter. The least similarity bounds how many bigrams
a window may lack, and how much shorter than the template a text may be. One
more bigram than that, those with the longest words, are the template's
anchors: a window without any of them can't be similar enough. Windows are laid
where an anchor of the text falls on its place in the template.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportlens.llm.license_texts import LICENSE_TEXTS, ONE_LINE_NOTICES
from reportlens.llm.storage import saved
from reportlens.llm.texts import plain_words

LEAST_SIMILARITY = 0.75


def bigrams(text: str) -> list[str]:
    words = re.findall(r"[a-z0-9]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def anchors(known: list[str], least: float) -> list[tuple[str, int]]:
    """Bigrams of a template, with their places, of which every similar enough window has one."""
    times = Counter(known)
    # A text of n bigrams shares at most n, so similar ones share at least this many of the template's distinct ones.
    needed = math.ceil(len(times) * least / (2 - least) - 1e-9)
    chosen = sorted(times, key=lambda b: (-min(map(len, b.split())), -len(b), b))[: len(times) - needed + 1]
    return [(b, i) for i, b in enumerate(known) if b in set(chosen)]


def word_pairs(words: Column) -> Column:
    """Each two neighbouring words, joined by a space."""
    size = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), size), F.slice(words, F.lit(2), size), lambda a, b: F.concat_ws(" ", a, b))


def overlaps_better(x: Column, y: Column) -> Column:
    """Whether find ``y`` overlaps ``x`` and explains it better: by similarity, then length, then place and name."""
    def order(s: Column) -> Column:
        return F.struct((-s["similarity"]).alias("a"), (-s["n_words"]).alias("b"), s["start"].alias("c"), s["license"].alias("d"))

    return (x["start"] < y["start"] + y["n_words"]) & (y["start"] < x["start"] + x["n_words"]) & (order(y) < order(x))


def license_notices(docs: DataFrame, templates: tuple[tuple[str, str], ...] = ONE_LINE_NOTICES + LICENSE_TEXTS,
                    least: float = LEAST_SIMILARITY) -> DataFrame:
    """The licences in ``docs`` (``doc_id``, ``text``), one row per place that states one.

    Returns ``doc_id``, ``start`` (the first word, from 0; words are runs of
    letters and digits), ``n_words``, ``license`` and ``similarity``, the Dice
    coefficient of the distinct word bigrams there and in the template. Of finds that
    overlap the most similar stays, then the longest. Null and empty texts
    have none. Repeated rows count once; a row without doc_id keeps a null
    one. Other columns are ignored.
    """
    spark = docs.sparkSession
    known = [(i, name, bigrams(text)) for i, (name, text) in enumerate(templates)]
    # Both tables are as long as the templates, which are written by hand.
    places = F.broadcast(spark.createDataFrame(
        [(b, i, at, len(own) + 1) for i, _, own in known for b, at in anchors(own, least)], "pair string, template int, at int, size int")
        .groupBy("pair").agg(F.collect_list(F.struct("template", "at", "size")).alias("places")))
    texts = F.broadcast(spark.createDataFrame([(i, name, sorted(set(own))) for i, name, own in known], "template int, license string, known array<string>"))

    # Texts with an anchor are stored and cut into pairs; the longer words of the anchors tell most others apart at once.
    pairs = sorted({b for _, _, own in known for b, _ in anchors(own, least)})
    words = docs.select("doc_id", F.xxhash64("text").alias("version"), plain_words(F.col("text")).alias("words"))
    words = saved(words.where(
        F.arrays_overlap("words", F.lit(sorted({max(b.split(), key=len) for b in pairs}))) & F.arrays_overlap(word_pairs(F.col("words")), F.lit(pairs))), "licenses")
    met = words.select("doc_id", "version", F.size("words").alias("n"), F.posexplode(word_pairs(F.col("words"))).alias("position", "pair")).join(places, "pair")
    met = met.select("doc_id", "version", "n", "position", F.explode("places").alias("place"))
    size = F.least("place.size", "n")
    start = F.greatest(F.lit(0), F.least(F.col("position") - F.col("place.at"), F.col("n") - size))
    windows = met.groupBy("doc_id", "version").agg(F.collect_set(F.struct(start.alias("start"), size.alias("n_words"), F.col("place.template").alias("template"))).alias("windows"))

    some = words.withColumnRenamed("doc_id", "id").withColumnRenamed("version", "v").join(
        windows, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("v") == F.col("version"))).dropDuplicates(["doc_id", "version"])
    cut = F.transform("windows", lambda w: F.struct(w["start"].alias("start"), w["n_words"].alias("n_words"), w["template"].alias("template"),
                                                    F.array_distinct(word_pairs(F.slice("words", w["start"] + 1, w["n_words"]))).alias("own")))
    found = some.select("doc_id", "version", F.explode(cut).alias("w")).select("doc_id", "version", "w.*").join(texts, "template")
    similarity = 2 * F.size(F.array_intersect("own", "known")) / (F.size("own") + F.size("known"))
    found = found.withColumn("similarity", similarity).where(F.col("similarity") >= least)
    best = found.groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "n_words", "license", "similarity")).alias("found"))
    best = best.select("doc_id", F.explode(F.filter("found", lambda x: ~F.exists("found", lambda y: overlaps_better(x, y)))).alias("f"))
    return best.select("doc_id", "f.*")
