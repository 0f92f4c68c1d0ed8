"""Find which dictionary entries each report mentions: the join at the heart of tagging.

Literal matching is an equi-join, not a nested loop. Every mention of a needle
starts with the needle's first word run as a whole token of the text (or, for
a needle without word characters, its first character). So the text is cut
into its distinct tokens, joined to the broadcast needle table on that key,
and only needles longer than one token are verified with their whole-word
pattern. The task that cuts a text also verifies its candidates, so the text
is never shuffled. A dictionary too large to broadcast is the exception: its
token rows are shuffled without the text, and joined back to it on ``code``.

Regex matching (IDs and names used as unescaped patterns) cannot be keyed. It
runs Python's ``re``, but only for patterns whose fixed characters the text
has; one automaton finds these for all patterns in a single pass.
"""

from __future__ import annotations

import re
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportlens.functions.text import (
    MATRIX_WORDS, key_is_whole_needle, keyword_pattern, literal_pattern, mentions, needle_key, python_regex, text_keys,
)
from reportlens.session import materialize

HIT_COLUMNS = ["code", "matrix", "kind", "ord", "term_id"]
MODES = {"id": ("id",), "name": ("name",), "both": ("id", "name")}
# Largest needle table broadcast to every task; beyond it the token join shuffles.
BROADCAST_NEEDLES = 200_000
# Patterns that one pass over the texts tests.
REGEX_NEEDLES = 50_000


def needle_table(terms: DataFrame, by=("id", "name")) -> DataFrame:
    """Dictionary rows as needles: one per ID and one per non-null, non-empty name."""
    parts = []
    if "id" in by:
        parts.append(terms.select("matrix", "kind", "ord", "term_id", F.lit("id").alias("by"),
                                  F.col("term_id").alias("needle")))
    if "name" in by:
        parts.append(terms.select("matrix", "kind", "ord", "term_id", F.lit("name").alias("by"),
                                  F.col("name").alias("needle")))
    needles = parts[0]
    for p in parts[1:]:
        needles = needles.unionByName(p)
    needles = needles.where(F.col("needle").isNotNull() & (F.col("needle") != ""))
    return needles.select(
        "*",
        needle_key(F.col("needle")).alias("key"),
        key_is_whole_needle(F.col("needle")).alias("single"),
    )


def _small(df: DataFrame, limit: int) -> bool:
    return df.limit(limit + 1).count() <= limit


def term_hits(reports: DataFrame, terms: DataFrame, by=("id", "name"),
              text_col: str = "text", key_col: str = "code") -> DataFrame:
    """Every (report, dictionary row, by) where the report mentions the row's ID or name literally."""
    needles = needle_table(terms, by)
    cols = [key_col, "matrix", "kind", "ord", "term_id", "by"]
    key = F.explode(text_keys(F.col(text_col))).alias("key")
    # A plain substring test first: most candidates share only the first word
    # with the text, and it avoids compiling their pattern at all.
    mentioned = F.col(text_col).contains(F.col("needle")) & F.regexp_like(F.col(text_col), literal_pattern(F.col("needle")))
    if _small(needles, BROADCAST_NEEDLES):
        found = reports.select(key_col, text_col, key).join(F.broadcast(needles), "key")
        return found.where(F.col("single") | (F.col(key_col).isNotNull() & mentioned)).select(*cols)
    # Stored, as both branches below read them: cutting the texts into tokens is the costly part.
    candidates = materialize(reports.select(key_col, key).join(needles, "key").select(
        *cols, "single", F.when(~F.col("single"), F.col("needle")).alias("needle")))
    direct = candidates.where(F.col("single")).select(*cols)
    verified = candidates.where(~F.col("single")).join(reports.select(key_col, text_col), key_col).where(mentioned).select(*cols)
    return direct.unionByName(verified)


def select_mode(hits: DataFrame, mode: str, key_col: str = "code") -> DataFrame:
    """Hits found by the chosen mode (id, name or both), one row per report and dictionary row."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {sorted(MODES)}, not {mode!r}")
    return hits.where(F.col("by").isin(*MODES[mode])).select(
        key_col, "matrix", "kind", "ord", "term_id").distinct()


def match_terms(reports: DataFrame, terms: DataFrame, by: str = "both", syntax: str = "literal") -> DataFrame:
    """Dictionary rows each report mentions by ID, by name or by either."""
    if syntax == "regex":
        return select_mode(regex_term_hits(reports, terms, MODES[by]), by)
    return select_mode(term_hits(reports, terms, MODES[by]), by)


def mention_search(reports: DataFrame, needle: str, syntax: str = "literal") -> DataFrame:
    """Reports whose text mentions one string as a whole word."""
    return reports.where(mentions(F.col("text"), needle, syntax)).select("code")


def keyword_array(text):
    """The matrix words a text names as whole words, in any letter case."""
    return F.array_compact(F.array(*[
        F.when(F.regexp_like(text, F.lit(keyword_pattern(w))), F.lit(w)) for w in MATRIX_WORDS
    ]))


def keyword_matrices(reports: DataFrame, text_col: str = "text", key_col: str = "code") -> DataFrame:
    """(report, matrix) where the text names the matrix as a whole word, in any letter case.

    Uses a precomputed ``keywords`` column when the reports carry one, so the
    text itself need not travel to this step.
    """
    found = F.col("keywords") if "keywords" in reports.columns else keyword_array(F.col(text_col))
    return reports.select(key_col, F.explode(found).alias("matrix"))


# Regex matching ---------------------------------------------------------

_REGEX_HITS = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("matrix", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("ord", T.IntegerType()),
    T.StructField("term_id", T.StringType()),
    T.StructField("by", T.StringType()),
])


def fixed_part(pattern: str) -> str:
    """The longest run of characters that every match of ``pattern`` has; empty where that is hard to tell."""
    if re.search(r"[|\[\]{}\\]|\(\?|\)[*?]", pattern):
        return ""
    # A character before * or ? may be missing, and the one before + is followed by others.
    return max(re.split(r".[*?]+|[.^$()+*?]", pattern, flags=re.DOTALL), key=len)


class Patterns:
    """Dictionary rows by pattern, compiled once each, with an automaton of the patterns' fixed parts."""

    def __init__(self, rows):
        self.rows, self.always, by_part = {}, [], {}
        for r in rows:
            self.rows.setdefault(r["needle"], []).append(r)
        for needle in self.rows:
            try:
                found = re.compile(python_regex(needle)).search, self.rows[needle]
            except re.error:
                continue  # a needle that is not a valid pattern matches nothing
            by_part.setdefault(fixed_part(needle), []).append(found)
        self.always = by_part.pop("", [])
        self.parts = ahocorasick.Automaton()
        for part, found in by_part.items():
            self.parts.add_word(part, (part, found))
        self.parts.make_automaton()

    def matches(self, text: str):
        """The rows whose pattern matches ``text``."""
        seen = dict(value for _, value in self.parts.iter(text)) if len(self.parts) else {}
        for group in (self.always, *seen.values()):
            for search, rows in group:
                if search(text):
                    yield from rows


def regex_term_hits(reports: DataFrame, terms: DataFrame, by=("id", "name"),
                    text_col: str = "text", key_col: str = "code") -> DataFrame:
    """Like :func:`term_hits`, but each ID and name is a Python regular expression.

    Patterns go to the executors in parts of about ``REGEX_NEEDLES``, each a
    pass over the texts, so a dictionary of any size fits. Patterns are
    compiled once per task.
    """
    needles = needle_table(terms, by).select("matrix", "kind", "ord", "term_id", "by", "needle")
    spark, parts = reports.sparkSession, max(1, -(-needles.count() // REGEX_NEEDLES))
    texts = reports.select(F.col(key_col).alias("code"), F.col(text_col).alias("text"))
    part = F.pmod(F.xxhash64("matrix", "kind", "ord", "by"), F.lit(parts))

    def matched(number: int) -> DataFrame:
        shared = spark.sparkContext.broadcast([r.asDict() for r in needles.where(part == number).collect()])
        return texts.mapInPandas(lambda batches: _run_regex(batches, shared), _REGEX_HITS)

    hits = reduce(DataFrame.union, map(matched, range(parts)))
    return hits.withColumnRenamed("code", key_col) if key_col != "code" else hits


def _run_regex(batches, shared):
    patterns = Patterns(shared.value)
    for pdf in batches:
        out = []
        for key, text in zip(pdf["code"], pdf["text"]):
            if text is None:
                continue
            out += [(key, r["matrix"], r["kind"], r["ord"], r["term_id"], r["by"]) for r in patterns.matches(text)]
        yield pd.DataFrame(out, columns=["code", "matrix", "kind", "ord", "term_id", "by"])
