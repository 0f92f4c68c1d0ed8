"""Similar reports, evidence of tags, succeeded IDs and release changes, against plain searches and hand-made cases."""

from __future__ import annotations

import json
import os
import random
import re
import uuid
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reportlens import jobs
from reportlens.corpus import Corpus
from reportlens.operators import matching, releases, similarity, succession, tagging
from reportlens.sources.archive import FULL_COLUMNS, LIST_COLUMNS
from tests.conftest import data_dir, rows_of_spark

TAG = ["code", "matrix", "kind", "ord", "term_id"]


def most_similar(sets, k):
    out = []
    for code, ids in sets.items():
        others = [(-len(ids & b) / len(ids | b), -len(ids & b), other) for other, b in sets.items() if other != code and ids & b]
        out += [(code, i + 1, other, -shared, -value) for i, (value, shared, other) in enumerate(sorted(others)[:k])]
    return sorted(out)


@pytest.mark.parametrize("k", [1, 3, 10])
def test_similar_reports_equal_a_comparison_of_all_pairs(spark, k):
    draw = random.Random(k)
    bases = [draw.sample(range(150), n) for n in (1, 2, 3, 5, 40, 90)]
    rows = [(f"r{i:03}", [f"T{x}" for x in {x for x in draw.choice(bases) if draw.random() < 0.9} | set(draw.sample(range(150), draw.choice((0, 0, 1, 3))))])
            for i in range(240)] + [("alone", ["T999"]), ("none", [])] + [(f"same{i}", ["T1", "T2"]) for i in range(15)]
    table = spark.createDataFrame([(c, ids[:2], ids[1:], []) for c, ids in rows], "code string, techniques_enterprise array<string>, techniques_ics array<string>, techniques_mobile array<string>")
    got = sorted(map(tuple, similarity.report_similarity(table, k).collect()))
    assert got == most_similar({c: set(ids) for c, ids in rows if ids}, k)
    assert similarity.report_similarity(table.limit(0), k).count() == 0


def test_similar_reports_are_the_same_over_many_blocks(spark, monkeypatch):
    """Nearly all sets hold the common technique, so no pair can be ruled out by the techniques alone."""
    monkeypatch.setattr(similarity, "LEAST_IN_BLOCK", 16)
    draw = random.Random(5)
    sets = {f"r{i:03}": {"T0", *(f"T{x}" for x in draw.sample(range(1, 80), draw.choice((0, 1, 2, 8, 30))))} for i in range(300)}
    table = spark.createDataFrame([(c, sorted(ids), [], []) for c, ids in sets.items()], "code string, techniques_enterprise array<string>, techniques_ics array<string>, techniques_mobile array<string>")
    assert sorted(map(tuple, similarity.report_similarity(table, 5).collect())) == most_similar(sets, 5)


def test_similar_reports_compute_their_table_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def counted(ids):
        computed.add(1)
        return ids

    lists = "code string, techniques_enterprise array<string>, techniques_ics array<string>, techniques_mobile array<string>"
    table = spark.createDataFrame([(f"r{i}", [f"T{i % 3}", "T9"], [], []) for i in range(12)], lists)
    table = table.withColumn("techniques_enterprise", counted.asNondeterministic()("techniques_enterprise"))
    assert similarity.report_similarity(table, 2).count() == 24
    assert computed.value == 12


OBJECT = """stix_id string, bundle string, ord int, type string, name string, modified timestamp, revoked boolean, deprecated boolean,
external_references array<struct<source_name:string,external_id:string>>, tactic_refs array<string>, kill_chain_phases array<string>"""


def taxonomy(spark, terms, links):
    """Terms as (object, ID, revoked) and revoked-by links as (object, successor, revoked)."""
    objects = [(o, "ics-attack", i, "x-kb-tactic" if o.startswith("tactic") else "attack-pattern", o, None, revoked, None,
                [("kb", term_id)] if term_id else None, None, None) for i, (o, term_id, revoked) in enumerate(terms)]
    rows = [("ics-attack", "revoked-by", a, b, revoked) for a, b, revoked in links] + [("mobile-attack", "revoked-by", "a", "c", None), ("ics-attack", "uses", "a", "c", None)]
    return spark.createDataFrame(objects, OBJECT), spark.createDataFrame(
        rows, "bundle string, relationship_type string, source_ref string, target_ref string, revoked boolean")


def test_successors_over_chains_forks_and_cycles(spark, scratch):
    objects, links = taxonomy(spark, [
        ("a", "T1", True), ("b", "T2", True), ("c", "T3", None),  # a chain
        ("fork", "T4", True), ("left", "T9", False), ("right", "T10", False), ("nameless", None, False),
        ("x", "T5", True), ("y", "T6", True),  # a cycle
        ("half", "T7", True), ("half2", "T7", False), ("stop", "T8", True),
        ("tactic", "T1", True), ("tactic2", "TA2", False),
    ], [("a", "b", None), ("b", "c", False), ("b", "c", False), ("fork", "left", None), ("fork", "right", None), ("fork", "nameless", None),
        ("fork", "gone", None), ("x", "y", None), ("y", "x", None), ("half", "c", None), ("stop", "c", True), ("c", "left", None), ("tactic", "tactic2", None), ("stop", "tactic2", None)])
    outdated = succession.outdated_terms(objects, links)
    assert {(r.kind, r.term_id): r.successor for r in outdated.collect()} == {
        ("technique", "T1"): "T3", ("technique", "T2"): "T3", ("technique", "T4"): "T10", ("technique", "T5"): None,
        ("technique", "T6"): None, ("technique", "T8"): None, ("tactic", "T1"): "TA2"}

    def stored(line_no, code, **lists):
        return {"line_no": line_no, "code": code, **{c: lists.get(c, []) for c in LIST_COLUMNS}}

    archive = spark.createDataFrame([
        stored(1, "r1", techniques_ics=["T2", "T7", "T3", "T1", "T5"], tactics_ics=["T1", "T1"], techniques_mobile=["T1"]), stored(2, "r2"),
        stored(3, "r1", techniques_ics=["T4"])], "line_no long, code string, " + ", ".join(f"{c} array<string>" for c in LIST_COLUMNS))
    archive = archive.withColumns({c: F.lit("old" if c.startswith("layer") else None).cast("string") for c in FULL_COLUMNS if c not in archive.columns})
    out = os.path.join(scratch, f"migrated-{uuid.uuid4().hex[:8]}")
    got = {r.line_no: r for r in succession.write_migrated_table(archive, objects, links, out).collect()}
    assert (got[1].techniques_ics, got[1].tactics_ics, got[1].techniques_mobile, got[1].n_replaced) == (["T3", "T7", "T5"], ["TA2"], ["T1"], 4)
    assert (got[2].n_replaced, got[3].techniques_ics) == (0, ["T10"])
    table = {r.line_no: r for r in spark.read.parquet(f"{out}/report_table").collect()}
    assert [t["techniqueID"] for t in json.loads(table[1].layer_ics)["techniques"]] == ["T3", "T5", "T7"]
    assert (table[1].layer_mobile, table[2].layer_ics) == ("old", "old")
    assert {r.term_id for r in spark.read.parquet(f"{out}/without_successor").collect()} == {"T5", "T6", "T8"}
    with open(f"{out}/layers/r1-ics.json") as file:  # of the last row of its code
        assert [t["techniqueID"] for t in json.load(file)["techniques"]] == ["T10"]


def test_migration_of_the_stored_table(spark):
    where = data_dir("odd")
    corpus = Corpus(spark, where)
    old = {r.line_no: r for r in corpus.typed_archive.collect()}
    new = {r.line_no: r for r in jobs.migrate_revoked_ids(spark, where).collect()}
    assert new.keys() == old.keys() and any(r.n_replaced for r in new.values())
    assert all(new[i][c] == list(dict.fromkeys(old[i][c])) for i in new if not new[i].n_replaced for c in LIST_COLUMNS)
    outdated = {(r.matrix, r.kind, r.term_id) for r in succession.outdated_terms(corpus.objects, corpus.table("attack_relationships")).where("successor is not null").collect()}
    assert not any((c.split("_")[1], c.split("_")[0][:-1], x) in outdated for r in new.values() for c in LIST_COLUMNS for x in r[c])


def test_tags_have_one_row_for_all_releases(spark):
    terms = spark.createDataFrame([
        ("enterprise", "technique", 1, "T1", "Alpha Beta", [1, 2], [1, 2, 3]), ("enterprise", "technique", 2, "T1", "Alpha", [2], [1, 2, 3]),
        ("ics", "technique", 1, "T2", "Gamma", [2, 3], [1, 2, 3]), ("ics", "technique", 2, "T2", "Delta", [1], [1, 2, 3])],
        "matrix string, kind string, ord int, term_id string, name string, releases array<int>, known array<int>")
    # Repeated and missing codes, and missing texts, are made up for the test.
    reports = spark.createDataFrame([
        ("id until 2", "T1, Alpha and Gamma", ["ics"]), ("twice", "Gamma", []), ("twice", "Delta", ["ics"]), ("no matrix", "Gamma", []),
        ("no text", None, ["ics"]), (None, "Gamma", ["ics"])], "code string, text string, keywords array<string>")
    rows = releases.tags_by_release(reports, terms).collect()
    assert len(rows) == len({(r.code, r.matrix, r.kind, r.term_id) for r in rows})
    assert {(r.code, r.term_id): sorted(r.has) for r in rows if r.has} == {
        ("id until 2", "T1"): [1, 2], ("id until 2", "T2"): [3], ("twice", "T2"): [1, 2, 3]}
    assert releases.tags_by_release(reports, terms.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_release_changes_equal_tagging_with_each_dictionary(spark, folder):
    corpus = Corpus(spark, data_dir(folder))
    files, entries = corpus.table("taxonomy_files"), jobs.load_taxonomy_files(spark, data_dir(folder)).cache()
    usable = {(r.release_no, r.bundle.removesuffix("-attack")) for r in files.collect() if _has_objects(r.json_text)}
    want, before, current = [], None, {}
    for release in sorted({r for r, _ in usable}):
        current |= {m: release for r, m in usable if r == release}
        chosen = " or ".join(f"(matrix = '{m}' and release_no = {r})" for m, r in current.items())
        terms = entries.where(chosen).select("matrix", "kind", F.xxhash64("file_name", "ord").alias("ord"), "term_id", "name")
        hits = matching.term_hits(corpus.reports, terms)
        tags = {(r.code, r.matrix, r.kind, r.term_id) for r in tagging.tag_reports(hits, tagging.infer_matrices(corpus.reports, hits)).collect()}
        if before is not None:
            want += [(release, *t, "gained") for t in tags - before] + [(release, *t, "lost") for t in before - tags]
        before = tags
    got = releases.taxonomy_release_impact(files, entries, corpus.reports)
    assert rows_of_spark(got) == sorted(want, key=repr) and want


def _has_objects(text):
    try:
        return isinstance(json.loads(text)["objects"], list)
    except (ValueError, KeyError, TypeError):
        return False
