"""The pipeline over a small corpus with a case for each stage. All texts, addresses and items are made up for the test."""

import random

import pytest

import corpus_pipeline
from reportlens.llm.storage import saved

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, kept boolean, row string"
WORDS = [a + b + c for a in ("ba", "ke", "lo", "mi", "ru") for b in ("n", "st", "r", "ll") for c in ("a", "en", "ig", "o", "um")]


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


ITEM = prose("item", 30)
CASES = {
    1: prose(1),
    2: prose(1) + " banana",  # a near copy of the first
    3: "only five words in here",
    4: f"{prose(4)} {ITEM} {prose(44)}",
    5: f"{prose(5)} write to jan@mail.example now {prose(55)}",
    6: None,
    7: "",
    8: prose(8),
    9: "again and again " * 60,
}


def folder(spark, root, rows):
    spark.createDataFrame([(i, t, "en", "web", len(t or ""), None, "own") for i, t in rows], DOCUMENTS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(100, 160)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return str(root)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rows = [*CASES.items(), *[(i, prose(i)) for i in range(100, 160)]]
    return folder(spark, tmp_path_factory.mktemp("corpus"), rows)


def test_each_stage_takes_its_case(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    gone = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = saved(stage(spark, docs, corpus), "stage")
        assert after.columns == docs.columns
        before_ids, after_ids = ({r.doc_id for r in d.select("doc_id").collect()} for d in (docs, after))
        gone[name] = before_ids - after_ids
        docs = after
    assert gone == {"quality rules": {3, 6, 7, 9}, "near duplicates": {2}, "benchmark decontamination": {4}, "personal data": set()}
    texts = {r.doc_id: r for r in docs.collect()}
    assert "jan@mail.example" not in texts[5].text and texts[5].text.startswith(prose(5)) and texts[5].text.endswith(prose(55))
    assert texts[8].text == prose(8) and all(r.n_chars == len(r.text) and r.row == "own" for r in texts.values())


def test_packed_documents_are_those_left(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus).collect()
    assert {p.doc_id for p in pieces} == {1, 5, 8, *range(100, 160)}


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, folder(spark, tmp_path, [])).count() == 0
