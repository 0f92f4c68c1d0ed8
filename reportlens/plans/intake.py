"""A folder of reports, matched with a team's own techniques: one navigator layer per report.

Unlike crawled advisories, these reports are not gated by inferred matrices:
the caller names the matrix, and its dictionary is used as it was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportlens.functions.layers import DEFAULT_COLOR, empty_strings, layer_json
from reportlens.operators.matching import MODES, term_hits
from reportlens.operators.tagging import MATRIX_ORDER
from reportlens.session import materialize
from reportlens.sources.documents import assemble_pdf_reports, read_text_reports
from reportlens.sources.layer_files import write_documents


def folder_reports(report_files: DataFrame, pdf_pages: DataFrame) -> DataFrame:
    """(source, format, text, error) of every text file and every PDF."""
    texts = read_text_reports(report_files).select(
        "source", F.lit("text").alias("format"), "text", F.lit(None).cast("string").alias("error"))
    return texts.unionByName(assemble_pdf_reports(pdf_pages).select("source", F.lit("pdf").alias("format"), "text", "error"))


def intake_folder_layers(reports: DataFrame, techniques: DataFrame, matrix: str = "enterprise", mode: str = "both",
                         color: str = DEFAULT_COLOR) -> DataFrame:
    """One layer per report of ``folder_reports``, also if it mentions no technique; unreadable ones keep their error.

    ``techniques`` has ``term_id`` and ``name``. ``mode`` says whether a report
    has to mention a technique's ID, its name or either.
    """
    if matrix not in MATRIX_ORDER:
        raise ValueError(f"matrix must be one of {', '.join(MATRIX_ORDER)}, not {matrix!r}")
    terms = techniques.select(F.lit(matrix).alias("matrix"), F.lit("technique").alias("kind"), F.lit(0).alias("ord"), "term_id", "name")
    # A path may occur as a text file and as a PDF. The texts are stored, as matching reads them twice.
    keyed = materialize(reports.withColumn("code", F.concat_ws(":", "format", "source")))
    found = (term_hits(keyed.where(F.col("text").isNotNull()), terms, MODES[mode])
             .groupBy("code").agg(F.array_sort(F.collect_set("term_id")).alias("found")))
    readable = F.col("error").isNull()
    ids = F.coalesce("found", empty_strings())
    return keyed.select("code", "source", "format", "error").join(found, "code", "left").select(
        "source", "format", F.when(readable, ids).alias("technique_ids"),
        F.when(readable, layer_json(F.col("source"), F.lit(matrix), ids, F.lit(color))).alias("layer_json"), "error")


def write_folder_layers(layers: DataFrame, out_dir: str) -> None:
    """Write ``layers/<format>/<source>.json`` per readable report, ``/`` as ``%2F``, and the others to ``unreadable/``."""
    name = F.concat("format", F.lit("/"), F.replace("source", F.lit("/"), F.lit("%2F")), F.lit(".json"))
    write_documents(layers.where("error is null").select(name.alias("file_name"), F.col("layer_json").alias("json_text")), f"{out_dir}/layers")
    layers.where("error is not null").select("source", "format", "error").write.parquet(f"{out_dir}/unreadable")


# DuckDB statement of the layers by ID for the enterprise matrix in orange, a
# test oracle: every text against every ID, by the marker test of the tagging oracles.
from reportlens.functions.layers import layer_json_sql as _layer_json
from reportlens.operators.tagging import _MARKED
from reportlens.sources.documents import ASSEMBLE_PDF_REPORTS_SQL as _ASSEMBLE

INTAKE_FOLDER_LAYERS_SQL = "WITH assembled AS (" + _ASSEMBLE + """),
reports AS (
  SELECT file_path AS source, 'text' AS format, content AS text, CAST(NULL AS VARCHAR) AS error FROM report_files
  UNION ALL
  SELECT source, 'pdf', text, error FROM assembled
),
needles AS (SELECT DISTINCT id_text AS needle FROM user_terms
            WHERE file_name = 'enterprise_techniques.csv' AND coalesce(id_text, '') <> ''),
found AS (
  SELECT source, format, list_sort(list(needle)) AS ids
  FROM reports t JOIN needles n ON contains(t.text, n.needle)
    AND regexp_matches(replace(t.text, n.needle, chr(1)), """ + _MARKED + """)
  GROUP BY ALL
),
filled AS (SELECT source, format, error, coalesce(ids, []::VARCHAR[]) AS ids FROM reports LEFT JOIN found USING (source, format))
SELECT source, format, CASE WHEN error IS NULL THEN ids END AS technique_ids,
       CASE WHEN error IS NULL THEN """ + _layer_json("source", "'enterprise'", "ids", "'#FF6600'") + """ END AS layer_json, error
FROM filled
"""
