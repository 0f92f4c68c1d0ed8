"""Layer requests: load every input, find the techniques they mention, one layer per request.

Every distinct input document is loaded and matched once, however many
requests name it; requests then pick up the hits of their own inputs by a join
on the location. Matching is not gated by inferred matrices here: the request
names its matrix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportlens.functions.html import page_text
from reportlens.functions.layers import layer_json
from reportlens.operators.dictionary import select_terms
from reportlens.operators.layers import request_inputs, validate_layer_requests
from reportlens.operators.matching import MODES, term_hits
from reportlens.sources.documents import assemble_pdf_reports
from reportlens.sources.layer_files import write_documents


def input_texts(inputs: DataFrame, pages: DataFrame, report_files: DataFrame, pdf_pages: DataFrame) -> DataFrame:
    """(location, kind, text) for every distinct loadable input location."""
    wanted = inputs.select("location", "kind").distinct()
    urls = wanted.where(F.col("kind") == "url").select(F.col("location").alias("url"))
    latest = (pages.where(F.col("status") == 200).join(urls, "url", "left_semi")
              .groupBy("url").agg(F.max_by("html", "fetch_seq").alias("html")))
    url_texts = latest.select(F.col("url").alias("location"), F.lit("url").alias("kind"),
                              page_text(F.col("html")).alias("text"))
    files = report_files.select(F.col("file_path").alias("location"), F.lit("text").alias("kind"),
                                F.col("content").alias("text"))
    pdfs = assemble_pdf_reports(pdf_pages.join(
        wanted.where(F.col("kind") == "pdf").select(F.col("location").alias("file_path")), "file_path", "left_semi")
    ).where(F.col("text").isNotNull()).select(F.col("source").alias("location"), F.lit("pdf").alias("kind"), "text")
    docs = url_texts.unionByName(files).unionByName(pdfs)
    return docs.join(wanted, ["location", "kind"], "left_semi")


def request_hits(requests: DataFrame, pages: DataFrame, report_files: DataFrame, pdf_pages: DataFrame,
                 terms: DataFrame, mode: str = "both") -> DataFrame:
    """(request_id, location, term_id): techniques of the request's matrix mentioned by each input."""
    checked = validate_layer_requests(requests)
    inputs = request_inputs(requests).join(checked.select("request_id", "matrix", "error"), "request_id")
    docs = input_texts(inputs, pages, report_files, pdf_pages)
    techniques = select_terms(terms, kinds=["technique"])
    keyed = docs.select(F.concat_ws("\u0000", "kind", "location").alias("code"), "text")
    hits = (term_hits(keyed, techniques, MODES[mode]).select("code", "matrix", "term_id").distinct()
            .withColumn("kind", F.split_part(F.col("code"), F.lit("\u0000"), F.lit(1)))
            .withColumn("location", F.substring_index(F.col("code"), "\u0000", -1)))
    return inputs.join(hits, ["location", "kind", "matrix"]).select("request_id", "error", "location", "term_id")


def merge_hits(requests, pages, report_files, pdf_pages, terms, mode: str = "both") -> DataFrame:
    """Per accepted request, each technique found in its inputs and how many distinct inputs mention it."""
    hits = request_hits(requests, pages, report_files, pdf_pages, terms, mode).where(F.col("error").isNull())
    return hits.groupBy("request_id", "term_id").agg(F.count_distinct("location").alias("n_inputs"))


def analyze_reports_to_layer(requests, pages, report_files, pdf_pages, terms, mode: str = "both") -> DataFrame:
    """One row per request: its techniques and layer document, or the reason it was rejected."""
    checked = validate_layer_requests(requests)
    hits = request_hits(requests, pages, report_files, pdf_pages, terms, mode)
    ids = hits.groupBy("request_id").agg(F.array_sort(F.collect_set("term_id")).alias("ids"))
    rejected = F.coalesce(F.col("error").isin("bad matrix", "bad color"), F.lit(False))
    j = checked.join(ids, "request_id", "left")
    tids = F.coalesce("ids", F.array().cast("array<string>"))
    return j.select(
        "request_id", "layer_name", "matrix",
        F.when(~rejected, tids).alias("technique_ids"),
        F.when(~rejected, layer_json(F.col("layer_name"), F.col("matrix"), tids, F.col("color"))).alias("layer_json"),
        F.when(rejected, F.col("error")).alias("error"),
    )


def write_request_layers(layers: DataFrame, out_dir: str) -> DataFrame:
    """Write one ``<request_id>/<layer_name>.json`` document per accepted request; returns the files written.

    Requests may share a layer name. A ``/`` in a name is written as ``%2F``.
    """
    name = F.replace("layer_name", F.lit("/"), F.lit("%2F"))
    file_name = F.concat(F.col("request_id").cast("string"), F.lit("/"), name, F.lit(".json"))
    accepted = layers.where(F.col("layer_json").isNotNull())
    return write_documents(accepted.select(file_name.alias("file_name"), F.col("layer_json").alias("json_text")), out_dir)


# DuckDB statement of merge_hits, a test oracle: every loadable input text of an
# accepted request against every technique ID and name of its matrix, by the
# marker test of the tagging oracles.
from reportlens.operators.dictionary import DICTIONARY_CTE as _DICTIONARY
from reportlens.operators.layers import CLASSIFY_SOURCES_SQL as _CLASSIFY
from reportlens.operators.layers import VALIDATE_LAYER_REQUESTS_SQL as _VALIDATE
from reportlens.operators.tagging import _MARKED
from reportlens.sources.documents import ASSEMBLE_PDF_REPORTS_SQL as _ASSEMBLE
from reportlens.sources.pages import PAGE_TEXT_CTE as _TEXT

MERGE_HITS_SQL = "WITH " + _DICTIONARY + "," + _TEXT + """,
classified AS (""" + _CLASSIFY + """),
validated AS (""" + _VALIDATE + """),
assembled AS (""" + _ASSEMBLE + """),
latest_url AS (SELECT url, max(fetch_seq) AS fetch_seq FROM advisory_pages WHERE status = 200 GROUP BY url),
texts AS (
  SELECT c.request_id, c.location, CASE c.kind
      WHEN 'url' THEN (SELECT t.text FROM latest_url l JOIN page_text t USING (fetch_seq) WHERE l.url = c.location)
      WHEN 'text' THEN (SELECT f.content FROM report_files f WHERE f.file_path = c.location)
      WHEN 'pdf' THEN (SELECT p.text FROM assembled p WHERE p.source = c.location) END AS text
  FROM classified c WHERE c.loadable
),
needles AS (
  SELECT matrix, term_id, term_id AS needle FROM dictionary WHERE kind = 'technique' AND coalesce(term_id, '') <> ''
  UNION ALL
  SELECT matrix, term_id, name FROM dictionary WHERE kind = 'technique' AND coalesce(name, '') <> ''
)
SELECT t.request_id, n.term_id, count(DISTINCT t.location) AS n_inputs
FROM texts t JOIN validated v ON v.request_id = t.request_id AND v.error IS NULL
JOIN needles n ON n.matrix = v.matrix AND contains(t.text, n.needle)
  AND regexp_matches(replace(t.text, n.needle, chr(1)), """ + _MARKED + """)
GROUP BY ALL
"""

from reportlens.functions.layers import layer_json_sql as _layer_json

ANALYZE_REPORTS_TO_LAYER_SQL = """
WITH validated AS (""" + _VALIDATE + """),
hits AS (""" + MERGE_HITS_SQL + """),
ids AS (
  SELECT v.*, coalesce(v.error IN ('bad matrix', 'bad color'), false) AS rejected,
         coalesce((SELECT list_sort(list(h.term_id)) FROM hits h WHERE h.request_id = v.request_id), []::VARCHAR[]) AS tids
  FROM validated v
)
SELECT request_id, layer_name, matrix,
       CASE WHEN NOT rejected THEN tids END AS technique_ids,
       CASE WHEN NOT rejected THEN """ + _layer_json("layer_name", "matrix", "tids", "color") + """ END AS layer_json,
       CASE WHEN rejected THEN error END AS error
FROM ids
"""
