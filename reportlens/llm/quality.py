"""Document quality: countable text rules, and likeness to trusted texts by hashed n-grams.

Each word and each pair of neighbouring words is hashed to one of ``BUCKETS``
numbers. A bucket's weight is the logarithm of how much more frequent it is in
trusted documents than in the whole corpus; a document's score is the mean
weight of its n-grams. Scores move with the sizes of the corpus and of the
trusted part, so the least score is found anew for each corpus, from labelled
documents. Texts are split into two halves by hash, and each half is scored
with the trusted documents of the other: no document is compared with counts
that it is part of. All of it runs in DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportlens.llm.texts import hashed_pairs, let, words

BUCKETS = 1 << 14
# Most labelled IDs that are sent to every task; with more of them the texts are shuffled instead.
BROADCAST_IDS = 4_000_000
# N-grams of the corpus' distribution that smooth the trusted counts.
PRIOR = 1000
# Where no document is labelled bad: standard deviations below the trusted documents' mean score that are still like them.
DEVIATIONS = 4
SCORE_STEP = 0.001
TRUSTED = "quality = 1 and coalesce(toxic, 0) = 0"
REPEAT_WINDOW = 8
LEAST_WORDS = 20


def with_n_grams(docs: DataFrame) -> DataFrame:
    """``docs`` with its words (``_words``), their hashes (``_ones``) and those of neighbouring words (``_twos``)."""
    docs = docs.withColumn("_words", words(F.col("text")))
    docs = docs.withColumn("_ones", F.transform("_words", lambda w: F.xxhash64(w)))
    return docs.withColumn("_twos", hashed_pairs(F.col("_ones"), 1))


def bucket(n_gram: Column) -> Column:
    return n_gram.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def repeated_words(fours: Column) -> Column:
    """Words covered by windows of ``REPEAT_WINDOW`` words that occur at least twice, from the hashes of four words each."""

    def covered(order: Column) -> Column:
        """``order`` has (hash, position), sorted: equal windows are neighbours."""
        twice = F.filter(order, lambda x, k: F.get(order, k - 1)["h"].eqNullSafe(x["h"]) | F.get(order, k + 1)["h"].eqNullSafe(x["h"]))
        return let(F.sort_array(F.transform(twice, lambda x: x["i"])), lambda at: F.aggregate(
            F.transform(at, lambda x, k: F.coalesce(F.least(F.get(at, k + 1) - x, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW))), F.lit(0), lambda a, x: a + x))

    def all_differ(hashes: Column) -> Column:
        return F.size(F.array_distinct(hashes)) == F.size(hashes)

    # Most texts repeat no four words, and so no longer window.
    return F.when(all_differ(fours), F.lit(0)).otherwise(let(hashed_pairs(fours, 4), lambda h: F.when(all_differ(h), F.lit(0)).otherwise(
        let(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), covered)))).cast("long")


def half(text: Column) -> Column:
    """0 or 1; equal texts are in the same half."""
    return F.xxhash64(text).bitwiseAND(F.lit(1)).cast("int")


def labelled(labels: DataFrame, condition: str) -> DataFrame:
    """The ``doc_id`` of every document with a label that meets ``condition``."""
    return labels.where(f"{condition} and doc_id is not null").select("doc_id").distinct()


def sent(ids: DataFrame) -> DataFrame:
    """``ids`` for a join with texts, which stay where they are unless the IDs are too many."""
    return F.broadcast(ids) if ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS else ids


def likeness_weights(docs: DataFrame, labels: DataFrame) -> list[float]:
    """Per bucket the log ratio of its share in trusted documents to its share in ``docs``; all documents count.

    Trusted are documents that ``labels`` (``doc_id``, ``quality``, ``toxic``) calls good and not toxic. The first
    ``BUCKETS`` weights are for texts of half 0 and come from the trusted documents of half 1, the rest the other way.
    """
    trusted = labelled(labels, TRUSTED).withColumn("trusted", F.lit(1))
    found = docs.select("doc_id", "text").join(sent(trusted), "doc_id", "left").select(
        (F.col("trusted") + half(F.col("text"))).alias("side"), words(F.col("text")).alias("word"))
    # One row per word and the next: beside whole texts, every n-gram would cost a look at its text.
    following = F.slice("word", 2, F.greatest(F.size("word"), F.lit(1)))
    one, two = F.xxhash64("word"), F.xxhash64(F.xxhash64("word"), F.xxhash64("next"))
    counts = (
        found.select("side", F.inline(F.arrays_zip("word", following.alias("next"))).alias("word", "next"))
        .select("side", F.explode(F.array(bucket(one), F.when(F.col("next").isNotNull(), bucket(two)))).alias("bucket")).where("bucket is not null")
        .groupBy("bucket").agg(F.count("*").alias("n"), F.count_if(F.col("side") == 2).alias("for_0"), F.count_if(F.col("side") == 1).alias("for_1")).collect())
    total, weights = sum(r["n"] for r in counts), [0.0] * (2 * BUCKETS)
    for side, name in enumerate(("for_0", "for_1")):
        chosen = sum(r[name] for r in counts)
        for r in counts:
            share = r["n"] / total
            weights[side * BUCKETS + r["bucket"]] = math.log((r[name] + PRIOR * share) / (chosen + PRIOR) / share)
    return weights


def least_score(good: dict[float, int], bad: dict[float, int]) -> float:
    """The score that best parts trusted from bad documents, given how many of each have which score.

    With it the fewest labelled documents are judged wrong, and it lies midway
    between two scores.
    Without bad documents it is ``DEVIATIONS`` standard deviations below the
    trusted mean; without trusted ones every score will do.
    """
    n_good, n_bad = sum(good.values()), sum(bad.values())
    if not n_good:
        return -math.inf
    if not n_bad:
        mean = sum(x * n for x, n in good.items()) / n_good
        return mean - DEVIATIONS * math.sqrt(sum(n * (x - mean) ** 2 for x, n in good.items()) / n_good) - SCORE_STEP
    scores = sorted({*good, *bad})
    wrong, best = n_bad, (n_bad, -math.inf)
    for x, after in zip(scores, [*scores[1:], scores[-1] + SCORE_STEP], strict=True):
        wrong += good.get(x, 0) - bad.get(x, 0)
        if wrong < best[0]:
            best = wrong, (x + after) / 2
    return best[1]


def with_counts(docs: DataFrame, weights: Column) -> DataFrame:
    """``docs`` with a struct ``_counts``: all fields of ``quality`` but the verdict."""
    text, found = F.coalesce("text", F.lit("")), F.col("_words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def total(own: Column) -> Column:
        added = F.lit(0.0)
        for n_grams in ("_ones", "_twos"):
            added = F.aggregate(n_grams, added, lambda a, x: a + F.get(own, bucket(x)))
        return added

    own = F.when(half(F.col("text")) == 0, F.slice(weights, 1, BUCKETS)).otherwise(F.slice(weights, BUCKETS + 1, BUCKETS))
    score = let(own, total) / F.nullif(F.size("_ones") + F.size("_twos"), F.lit(0))
    counted = with_n_grams(docs).withColumn("_fours", hashed_pairs(F.col("_twos"), 2)).withColumn("_counts", F.struct(
        F.size(found).cast("long").alias("n_words"),
        F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_fours")).alias("n_repeat_words"),
        score.alias("score")))
    return counted.drop("_words", "_ones", "_twos", "_fours")


def base_failed(counts: Column) -> Column:
    return (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])


def least_scores(docs: DataFrame, labels: DataFrame, weights: Column) -> list[float]:
    """The least score of each half, from its labelled documents that pass the base rules."""
    marks = labelled(labels, TRUSTED).withColumn("good", F.lit(True)).union(labelled(labels, "quality = 0").withColumn("good", F.lit(False)))
    marked = with_counts(docs.select("doc_id", "text").join(sent(marks), "doc_id"), weights)
    # Scores in steps, so the number of groups is bounded.
    step = F.round(F.col("_counts.score") / SCORE_STEP).cast("long").alias("step")
    found: list[dict[bool, dict[float, int]]] = [{True: {}, False: {}}, {True: {}, False: {}}]
    # A filter on the base rules would move below the join, where every document is judged.
    for r in marked.groupBy(half(F.col("text")).alias("half"), "good", base_failed(F.col("_counts")).alias("failed"), step).count().collect():
        if not r["failed"]:
            found[r["half"]][r["good"]][r["step"] * SCORE_STEP] = r["count"]
    return [least_score(x[True], x[False]) for x in found]


def quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any other columns) with one more column ``quality``, a struct.

    It holds ``n_words``, ``word_chars`` (characters in words), ``n_symbols``
    (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (see ``repeated_words``), ``base_failed`` (under
    20 words, or over 30 % of them repeated), ``score`` and ``kept``: the rules
    hold and the score is at least that which parts labelled trusted from bad
    documents in this corpus (see ``least_score``).

    Null and wordless texts have zero counts, no score and are not kept. Every
    row is judged by itself, so repeated rows get equal results. An existing
    column named ``quality`` is replaced. Without labels or documents all
    weights are zero and the rules decide alone.
    """
    # A constant: the weights are fixed in number and fold to one array.
    weights = F.split(F.lit(",".join(f"{w:.6g}" for w in likeness_weights(docs, labels))), ",").cast("array<double>")
    least = least_scores(docs, labels, weights)
    c = F.col("_counts")
    failed = base_failed(c)
    enough = c["score"] >= F.when(half(F.col("text")) == 0, F.lit(least[0])).otherwise(F.lit(least[1]))
    return with_counts(docs, weights).withColumn("quality", F.struct(
        *(c[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed.alias("base_failed"), c["score"].alias("score"), (~failed & enough).alias("kept"))).drop("_counts")
