"""Properties that hold on any data: union of search modes, parent counts, yearly sums, partition independence."""

from __future__ import annotations

from reportlens import jobs
from reportlens.corpus import Corpus
from reportlens.operators import matching
from tests.conftest import data_dir, rows_of_spark


def test_both_is_union_of_id_and_name(spark):
    where = data_dir("odd")
    both = set(rows_of_spark(jobs.match_terms_both(spark, where)))
    by_id = set(rows_of_spark(jobs.match_terms_id(spark, where)))
    by_name = set(rows_of_spark(jobs.match_terms_name(spark, where)))
    assert both == by_id | by_name and both


def test_parent_counts_at_least_each_child(spark):
    rows = {(r.kind, r.term_id): r.n_reports for r in jobs.report_prevalence(spark, data_dir("sf0.01")).collect()}
    children = [(k, t) for k, t in rows if "." in t]
    assert children
    for kind, tid in children:
        parent = (kind, tid.split(".", 1)[0])
        if parent in rows:
            assert rows[parent] >= rows[(kind, tid)]


def test_yearly_counts_sum_to_at_most_global(spark):
    where = data_dir("sf0.01")
    overall = {(r.kind, r.term_id): r.n_reports for r in jobs.report_prevalence(spark, where).collect()}
    yearly = {}
    for r in jobs.prevalence_by_year(spark, where).collect():
        yearly[(r.kind, r.term_id)] = yearly.get((r.kind, r.term_id), 0) + r.n_reports
    assert set(yearly) == set(overall)
    assert all(yearly[k] <= overall[k] for k in overall)


def test_matching_does_not_depend_on_partitioning(spark):
    corpus = Corpus(spark, data_dir("sf0.001"))
    one = rows_of_spark(matching.match_terms(corpus.reports.coalesce(1), corpus.terms, "both"))
    many = rows_of_spark(matching.match_terms(corpus.reports.repartition(13), corpus.terms, "both"))
    assert one == many and one


def test_literal_matching_plans_a_broadcast_hash_join(spark):
    corpus = Corpus(spark, data_dir("sf0.001"))
    plan = matching.term_hits(corpus.reports, corpus.terms)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_tuple_text_round_trip(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st
    from pyspark.sql import functions as F

    from reportlens.functions.tuples import parse_tuple_text, tuple_text

    item = st.text(alphabet=st.characters(blacklist_characters="'", blacklist_categories=("Cs",)), max_size=12)

    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.lists(item, max_size=4), min_size=1, max_size=30))
    def check(lists):
        df = spark.createDataFrame([(i, v) for i, v in enumerate(lists)], "i int, v array<string>")
        back = df.select("i", "v", parse_tuple_text(tuple_text(F.col("v"))).alias("w")).collect()
        assert all(r.v == r.w for r in back)
        texts = {len(r[0]): r[1] for r in df.select("v", tuple_text(F.col("v"))).collect() if len(r[0]) < 2}
        assert texts.get(0, "()") == "()"

    check()
