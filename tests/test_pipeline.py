"""End-to-end properties of the report table: stream equals batch, CSV round trip, upsert idempotence."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from reportlens import jobs
from reportlens.corpus import Corpus
from reportlens.operators import table
from reportlens.sources import archive
from tests.conftest import data_dir, rows_of_spark


def _fresh(scratch: str, label: str) -> str:
    return os.path.join(scratch, f"{label}-{uuid.uuid4().hex[:8]}")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_round_trip(spark, scratch, folder):
    where = data_dir(folder)
    tbl = jobs.scrape_advisories_to_table(spark, where)
    lines = archive.csv_lines(tbl)
    nums = [r.line_no for r in lines.select("line_no").collect()]
    assert sorted(nums) == list(range(1, len(nums) + 1))
    path = _fresh(scratch, "csv")
    lines.orderBy("line_no").select("line").coalesce(1).write.text(path)
    back = archive.read_report_archive(archive.read_archive_csv(spark, path)).select(*archive.FULL_COLUMNS)
    assert rows_of_spark(back) == rows_of_spark(tbl.select(*archive.FULL_COLUMNS))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_upsert_is_idempotent_and_keeps_old_codes(spark, folder):
    corpus = Corpus(spark, data_dir(folder))
    pages = corpus.parsed.where(F.col("error").isNull()).select("code", "fetch_seq")
    once = table.upsert_order(corpus.archive, pages)
    twice = table.upsert_order(corpus.archive, pages.unionByName(pages))
    assert rows_of_spark(once) == rows_of_spark(twice)
    codes = {r.code for r in once.collect()}
    assert {r.code for r in corpus.archive.select("code").collect()} <= codes
    assert once.count() == len(codes)


def test_report_table_has_one_row_per_latest_page(spark):
    where = data_dir("sf0.001")
    latest = jobs.latest_advisory_pages(spark, where)
    tbl = jobs.report_table(spark, where)
    assert tbl.count() == latest.count() == tbl.select("code").distinct().count()
    assert jobs.attach_layers(spark, where).count() == tbl.count()
    empty = tbl.where(F.exists("tactics_enterprise", lambda x: x.isNull())).count()
    assert empty == 0
