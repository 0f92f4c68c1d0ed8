"""Literal whole-word matching: the token join against a brute-force search of every (text, needle) pair."""

from __future__ import annotations

import pytest
import regex
from pyspark.sql import Row

from reportlens.corpus import Corpus
from reportlens.operators import matching
from tests.conftest import data_dir

WORD = r"[\p{L}\p{N}_]"


def brute_force(reports, terms):
    """Every (code, dictionary row) whose ID or name occurs between non-word characters or text ends."""
    found = set()
    needles = []
    for t in terms:
        for by, needle in (("id", t["term_id"]), ("name", t["name"])):
            if needle:
                needles.append((t, regex.compile(rf"(?<!{WORD}){regex.escape(needle)}(?!{WORD})")))
    for r in reports:
        for t, pat in needles:
            if r["text"] is not None and pat.search(r["text"]):
                found.add((r["code"], t["matrix"], t["kind"], t["ord"], t["term_id"]))
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_token_join_equals_brute_force(spark, folder):
    corpus = Corpus(spark, data_dir(folder))
    got = {tuple(r) for r in matching.match_terms(corpus.reports, corpus.terms, "both").collect()}
    want = brute_force(corpus.reports.select("code", "text").collect(), corpus.terms.collect())
    assert got == want
    assert got


def _terms(spark, rows):
    return spark.createDataFrame([Row(matrix="enterprise", kind=k, ord=i, term_id=tid, name=n)
                                  for i, (k, tid, n) in enumerate(rows)],
                                 "matrix string, kind string, ord int, term_id string, name string")


def _reports(spark, texts):
    return spark.createDataFrame([(f"R{i}", t) for i, t in enumerate(texts)], "code string, text string")


def test_word_boundaries(spark):
    # IDs, names and texts here are made up for the test.
    terms = _terms(spark, [("technique", "T6001", "Command Line"), ("technique", "T6001.002", "Shell (Unix)"),
                           ("technique", "T6002", "Command Line Interface"), ("tactic", "TA7001", "Exécution")])
    texts = [
        "seen as [T6001.002].",            # parent and child by ID
        "xT6001 T60011 t6001 T6001_x",      # near misses only
        "Command Line Interface here",     # overlapping names both hit
        "Command\nLine and command line",  # broken and lower-cased names miss
        "Shell (Unix) and Shell Unix",     # literal parentheses match
        "Exécutions; Exécution²",          # accents and superscript digits are word characters
        "Exécution.",
        None,
    ]
    got = sorted((r.code, r.term_id) for r in matching.match_terms(_reports(spark, texts), terms, "both").collect())
    assert got == [("R0", "T6001"), ("R0", "T6001.002"), ("R2", "T6001"), ("R2", "T6002"), ("R4", "T6001.002"),
                   ("R6", "TA7001")]


@pytest.mark.parametrize("largest", [0, 1000])
def test_odd_reports_match_the_same_with_any_size_of_dictionary(spark, monkeypatch, largest):
    monkeypatch.setattr(matching, "BROADCAST_NEEDLES", largest)
    terms = _terms(spark, [("technique", "T6001", "Command Line Interface"), ("technique", "T6002", None), ("technique", "", "")])
    # Repeated and missing codes, and missing and empty texts, are made up for the test.
    reports = spark.createDataFrame([("a", "T6001"), ("a", "the Command Line Interface"), ("b", "Command Line, no Interface"), ("c", None), ("d", ""),
                                     (None, "T6002, Command Line Interface")], "code string, text string")
    got = {(r.code, r.term_id, r.by) for r in matching.term_hits(reports, terms).collect()}
    assert got == {("a", "T6001", "id"), ("a", "T6001", "name"), (None, "T6002", "id")}


def test_texts_are_not_joined_back_to_their_mentions(spark):
    terms, threshold = _terms(spark, [("technique", "T6001", "Command Line Interface")]), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = matching.term_hits(_reports(spark, ["Command Line Interface"]), terms)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan


def test_modes_and_regex(spark):
    terms = _terms(spark, [("technique", "T6001.001", "Vault (Sealed)"), ("technique", "T6003", "Data+")])
    reports = _reports(spark, ["T6001/001 and Vault Sealed", "Vault (Sealed) T6003", "Dataaa"])
    by_id = {(r.code, r.term_id) for r in matching.match_terms(reports, terms, "id").collect()}
    by_name = {(r.code, r.term_id) for r in matching.match_terms(reports, terms, "name").collect()}
    both = {(r.code, r.term_id) for r in matching.match_terms(reports, terms, "both").collect()}
    assert by_id == {("R1", "T6003")}
    assert by_name == {("R1", "T6001.001")}
    assert both == by_id | by_name
    as_regex = {(r.code, r.term_id) for r in matching.match_terms(reports, terms, "both", syntax="regex").collect()}
    assert as_regex == {("R0", "T6001.001"), ("R1", "T6003"), ("R2", "T6003")}


def test_mention_search_literal_and_regex(spark):
    reports = _reports(spark, ["uses T6001.002 here", "T6001/002", "xT6001.002", "T6001.0022", "see T6001"])
    literal = sorted(r.code for r in matching.mention_search(reports, "T6001.002").collect())
    as_regex = sorted(r.code for r in matching.mention_search(reports, "T6001.002", "regex").collect())
    assert literal == ["R0"]
    assert as_regex == ["R0", "R1"]
    either = sorted(r.code for r in matching.mention_search(reports, "T6001(\\.002)?", "regex").collect())
    assert either == ["R0", "R1", "R3", "R4"]  # "T6001" alone matches in "T6001.0022"
    with pytest.raises(ValueError):
        matching.mention_search(reports, "T6001", "glob")
