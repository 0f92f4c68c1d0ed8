"""Snapshots, counts and interchange files that change by parts. All pages, reports and terms are made up for these tests."""

import datetime
import os

from pyspark.sql import functions as F

from reportlens.operators import prevalence
from reportlens.sources import archive
from reportlens.sources.tables import ADVISORY_PAGES, REPORT_ARCHIVE

from conftest import rows_of_spark

TERMS = [("enterprise", "technique", i, t, None) for i, t in enumerate(["T1", "T1.001", "T2", "T3"])]


def page(seq, code, text):
    field = '<div class="c-field--name-field-{}"><div class="c-field__content">{}</div></div>'
    html = (field.format("alert-code", code) + field.format("release-date", "<time>March 01, 2024</time>")
            + f'<h1 class="c-page-title__title"><span>About {code}</span></h1><p> {text} </p>')
    row = {"fetch_seq": seq, "crawl_id": 1, "url": f"https://a.example/{code}", "status": 200, "html": html,
           "fetched_at": datetime.datetime(2025, 1, 1)}
    return tuple(row.get(f.name) for f in ADVISORY_PAGES)


def test_interchange_file_is_written_in_parts_that_join_to_one_file(spark, tmp_path):
    rows = [(i, f"C-{i:04d}", 'a "b"; c\nd' if i % 7 else " é ", "31/01/2024" if i % 5 else "", "u", "('ics',)", "()", "()", "()",
             "('T1', 'T2')", "()", "()", '{"a": ";"}', "", "") for i in range(500)]
    table = archive.read_report_archive(spark.createDataFrame(rows, REPORT_ARCHIVE).repartition(4))
    rendered = archive.rendered_rows(table)
    root = f"{tmp_path}/table.csv"
    folder = archive.write_csv_parts(rendered, root)
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    joined = "".join(open(f"{folder}/{f}", encoding="utf-8", newline="").read() for f in parts)
    numbered = [r.line for r in archive.numbered_lines(rendered).orderBy("line_no").collect()]
    assert len(parts) > 3 and joined == "".join(line + "\n" for line in numbered)
    raw = archive.read_archive_csv(spark, folder)
    assert [r.code for r in raw.orderBy("line_no").collect()] == [r[1] for r in rows]
    back = archive.read_report_archive(raw).select(*archive.FULL_COLUMNS)
    assert rows_of_spark(back) == rows_of_spark(table.select(*archive.FULL_COLUMNS))
    # A version counts once it is complete, and writing one leaves the others alone.
    newer = archive.write_csv_parts(rendered.where("false"), root)
    assert archive.latest_csv_parts(spark, root) == newer != folder and archive.read_archive_csv(spark, newer).count() == 0
    os.remove(f"{newer}/_SUCCESS")
    assert archive.latest_csv_parts(spark, root) == folder != archive.write_csv_parts(rendered, root) != newer


def test_counts_change_by_rows_replaced(spark):
    terms = spark.createDataFrame(TERMS, "matrix string, kind string, ord int, term_id string, name string")

    def table(**tags):
        rows = spark.createDataFrame(list(tags.items()), "code string, techniques_ics array<string>")
        return rows.select("code", *[F.col(c) if c == "techniques_ics" else F.array().cast("array<string>").alias(c) for c in archive.LIST_COLUMNS])

    changes = prevalence.count_changes(table(a=["T1.001", "T1"], b=["T3"], c=[]), table(a=["T1"], b=["T2"]), terms)
    assert {r.term_id: r.n for r in changes.collect() if r.n} == {None: 1, "T1.001": 1, "T2": -1, "T3": 1}
