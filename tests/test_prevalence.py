"""Prevalence and co-occurrence over small tables built here, against counts worked out by hand or by brute force."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from reportlens.operators import prevalence

LISTS = ["tactics_enterprise", "tactics_ics", "tactics_mobile",
         "techniques_enterprise", "techniques_ics", "techniques_mobile"]


def _table(spark, rows):
    schema = "code string, matrices array<string>, " + ", ".join(f"{c} array<string>" for c in LISTS)
    return spark.createDataFrame(rows, schema)


def test_cooccurrence_equals_pair_count(spark):
    rows = [
        ("A", ["enterprise"], [], [], [], ["T1", "T2", "T3"], [], []),
        ("B", ["enterprise", "ics"], ["TA1"], [], [], ["T2", "T1"], ["T3", "T1"], []),
        ("C", [], [], [], [], [], [], []),
        ("D", ["mobile"], [], [], [], [], [], ["T9"]),
        ("E", ["enterprise"], [], [], [], ["T1.001", "T1"], [], []),
    ]
    got = {(r.term_a, r.term_b): r.n_reports for r in prevalence.term_cooccurrence(
        _table(spark, rows).repartition(3)).collect()}
    want = Counter()
    for r in rows:
        ids = sorted(set(r[5]) | set(r[6]) | set(r[7]))
        want.update(combinations(ids, 2))
    assert got == dict(want)
    assert got[("T1", "T2")] == 2 and got[("T1", "T3")] == 2 and ("T1", "T1.001") in got


def test_tag_prevalence_counts_children_for_parents(spark):
    rows = [
        ("A", ["enterprise"], ["TA1"], [], [], ["T1.001"], [], []),
        ("B", ["enterprise"], [], [], [], ["T1"], [], []),
        ("C", [], [], [], [], [], [], []),
    ]
    terms = spark.createDataFrame(
        [("enterprise", "tactic", 0, "TA1", "Access"), ("enterprise", "technique", 0, "T1", "Run"),
         ("enterprise", "technique", 1, "T1.001", "Run Shell"), ("enterprise", "technique", 2, "T2", "Other")],
        "matrix string, kind string, ord int, term_id string, name string")
    got = {(r.kind, r.term_id): (r.n_reports, r.total_reports, r.pct)
           for r in prevalence.tag_prevalence(_table(spark, rows), terms).collect()}
    assert got == {("tactic", "TA1"): (1, 3, 1 / 3 * 100), ("technique", "T1"): (2, 3, 2 / 3 * 100),
                   ("technique", "T1.001"): (1, 3, 1 / 3 * 100), ("technique", "T2"): (0, 3, 0.0)}


def test_approx_prevalence_within_tolerance(spark):
    from pyspark.sql import functions as F

    from reportlens import jobs
    from reportlens.corpus import Corpus
    from tests.conftest import data_dir

    where = data_dir("sf0.01")
    corpus = Corpus(spark, where)
    approx = {(r.kind, r.term_id): (r.n_reports, r.total_reports) for r in jobs.approx_prevalence(spark, where).collect()}
    # Exact distinct-code counts, by the same mention rule as the exact prevalence.
    archive = corpus.typed_archive.withColumn("rk", F.struct("line_no", "code"))
    tags = prevalence.report_tags(archive, key="rk")
    ids = corpus.terms.select("kind", "term_id").distinct()
    mentioned = tags.join(prevalence.tag_term_map(tags, ids), "tag")
    exact = {(r.kind, r.term_id): r.n for r in mentioned.groupBy("kind", "term_id")
             .agg(F.count_distinct("rk.code").alias("n")).collect()}
    total = corpus.typed_archive.select(F.count_distinct("code")).first()[0]
    assert set(approx) == {(r.kind, r.term_id) for r in ids.collect()}
    for key, (n, t) in approx.items():
        want = exact.get(key, 0)
        assert abs(n - want) <= 0.05 * want + 1, (key, n, want)
        if want == 0:
            assert n == 0
        assert abs(t - total) <= 0.05 * total + 1
