"""Parameter edge cases of the jobs: empty choices, year 0, a year without reports, large pages."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from reportlens import jobs
from reportlens.session import configure
from tests.conftest import data_dir


def test_select_terms_choices(spark):
    where = data_dir("sf0.001")
    everything = jobs.select_terms(spark, where).count()
    assert everything == jobs.build_attack_dictionary(spark, where).count()
    assert jobs.select_terms(spark, where, matrices=[]).count() == 0
    assert jobs.select_terms(spark, where, kinds=[]).count() == 0
    ics_tactics = jobs.select_terms(spark, where, matrices=["ics"], kinds=["tactic"]).collect()
    assert ics_tactics and all(r.matrix == "ics" and r.kind == "tactic" for r in ics_tactics)


def test_filter_year_zero_keeps_undated_rows(spark):
    where = data_dir("odd")
    everything = jobs.filter_year(spark, where, 0)
    assert everything.count() == jobs.read_report_archive(spark, where).count()
    assert everything.where("report_date IS NULL").count() > 0


def test_year_without_reports(spark):
    rows = jobs.report_prevalence_for_year(spark, data_dir("sf0.001"), 1990).collect()
    assert rows and all(r.n_reports == 0 and r.total_reports == 0 and r.pct is None and r.period == "1990"
                        for r in rows)
    by_year = jobs.prevalence_by_year(spark, data_dir("sf0.001"), years=[1990]).collect()
    assert by_year and all(r.n_reports == 0 and r.pct is None for r in by_year)


def test_python_gets_large_pages_in_small_batches(spark):
    @F.pandas_udf("long")
    def size_of_batch(html: pd.Series) -> pd.Series:
        return pd.Series([html.str.len().sum()] * len(html))

    pages = configure(spark).range(2000, numPartitions=1).select(F.repeat(F.lit("<p>page</p>"), 2000).alias("html"))
    assert pages.select(size_of_batch("html").alias("n")).agg(F.max("n")).first()[0] < 4_000_000
