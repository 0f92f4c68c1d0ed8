"""Jobs over large pages: Python gets a few MB of them at a time, however many there are."""

from __future__ import annotations

import os
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reportlens import jobs
from reportlens.functions import html
from tests.conftest import TABLES, data_dir

JOBS = [
    "tag_evidence",
    "match_mode_comparison",
    "report_table_changes",
    "threat_group_matches",
    "write_layer_files",
    "keyword_matrices",
    "id_matrices",
    "tag_prevalence",
    "report_layers",
    "infer_matrices",
    "match_terms_id",
    "mitigation_priorities",
    "corpus_layer",
    "upsert_reports",
    "advisory_revisions",
    "scrape_advisories_to_table",
]


@pytest.fixture(scope="module")
def large_pages(spark, tmp_path_factory):
    """The smallest tables, each page fetched 40 times and with a comment of 100,000 characters."""
    folder = tmp_path_factory.mktemp("large-pages")
    for name in TABLES:
        stored = data_dir(f"sf0.001/{name}.parquet")
        if name != "advisory_pages" and os.path.exists(stored):
            (folder / f"{name}.parquet").symlink_to(stored)
    pages = spark.read.parquet(data_dir("sf0.001/advisory_pages.parquet"))
    pages.crossJoin(spark.range(40)).select(
        (F.col("fetch_seq") + 1_000_000 * F.col("id")).alias("fetch_seq"), "crawl_id", "url", "fetched_at", "status",
        F.concat("html", F.lit("<!--"), F.repeat(F.lit("x"), 100_000), F.lit("-->")).alias("html"),
    ).write.parquet(str(folder / "advisory_pages.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", JOBS)
def test_python_gets_large_pages_in_small_batches(spark, large_pages, tmp_path, monkeypatch, job):
    parser, seen = html._advisory_udf, str(tmp_path)

    def noting_sizes(separator: str, want_text: bool):
        parse_batch = parser(separator, want_text).func

        def parse(pages: pd.Series) -> pd.DataFrame:
            with open(f"{seen}/{uuid.uuid4().hex}", "w") as f:
                f.write(str(pages.str.len().sum()))
            return parse_batch(pages)

        return F.pandas_udf(parse, html.ADVISORY_STRUCT)

    monkeypatch.setattr(html, "_advisory_udf", noting_sizes)
    getattr(jobs, job)(spark, large_pages).write.format("noop").mode("overwrite").save()
    sizes = [int(float(p.read_text())) for p in tmp_path.iterdir()]
    assert sum(sizes) > 80_000_000
    assert max(sizes) < 4_000_000
