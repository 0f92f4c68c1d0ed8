"""Report documents other than web pages: plain-text files and PDFs (as extracted pages)."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_text_reports(report_files: DataFrame) -> DataFrame:
    """One report per stored text file, content exactly as stored."""
    return report_files.select(
        F.col("file_path").alias("source"), F.col("content").alias("text"),
        F.char_length("content").cast("int").alias("n_chars"),
    )


def load_text_files(spark: SparkSession, paths) -> DataFrame:
    """Read whole text files from storage (one report per file), as ``(file_path, content)``."""
    df = spark.read.option("wholetext", True).text(paths)
    return df.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("content"))


def assemble_pdf_reports(pdf_pages: DataFrame) -> DataFrame:
    """Per PDF: its pages' texts in page order, each followed by a newline; or the first error."""
    pages = pdf_pages.distinct()
    agg = pages.groupBy("file_path").agg(
        F.array_sort(F.collect_list(F.when(F.col("page_no").isNotNull(),
                                           F.struct("page_no", F.coalesce("text", F.lit(""))
                                                    .alias("text"))))).alias("pages"),
        F.min(F.when(F.col("extract_error").isNotNull(),
                     F.struct(F.col("page_no").isNotNull().alias("has_no"), "page_no", "extract_error"))
              ).alias("first_error"),
        F.count_distinct("page_no").cast("int").alias("n_pages"),
    )
    text = F.concat_ws("", F.transform("pages", lambda p: F.concat(p.getField("text"), F.lit("\n"))))
    failed = F.col("first_error").isNotNull()
    return agg.select(
        F.col("file_path").alias("source"),
        F.when(~failed, text).alias("text"), "n_pages",
        F.col("first_error.extract_error").alias("error"),
    )


def pdf_page_gaps(pdf_pages: DataFrame) -> DataFrame:
    """PDFs with missing, repeated or failed pages."""
    agg = pdf_pages.groupBy("file_path").agg(
        F.array_sort(F.array_distinct(F.collect_list("page_no"))).alias("present"),
        F.max("page_no").alias("last"),
        F.count_if(F.col("extract_error").isNotNull()).alias("n_errors"),
        F.collect_list("page_no").alias("all_pages"),
    )
    expected = F.when(F.col("last") >= 1, F.sequence(F.lit(1), F.col("last"))).otherwise(F.array().cast("array<int>"))
    missing = F.array_except(expected, F.col("present"))
    counts = F.filter(F.col("present"), lambda p: F.size(F.filter("all_pages", lambda q: q == p)) > 1)
    out = agg.select("file_path", F.array_sort(missing).alias("missing_pages"),
                     F.array_sort(counts).alias("repeated_pages"), F.col("n_errors").cast("bigint").alias("n_errors"))
    return out.where((F.size("missing_pages") > 0) | (F.size("repeated_pages") > 0) | (F.col("n_errors") > 0))


PDF_PAGE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("extract_error", T.StringType()),
])


def _default_extractor():
    """A PDF text extractor: ``pypdf`` when installed, else the built-in one for simple text PDFs."""
    try:
        from pypdf import PdfReader
    except ImportError:
        from reportlens.functions.pdf import pdf_page_texts

        return pdf_page_texts
    import io

    def extract(data: bytes):
        reader = PdfReader(io.BytesIO(data))
        return [page.extract_text() or "" for page in reader.pages]

    return extract


def decode_pdf_files(binary_files: DataFrame, extractor: Callable[[bytes], list] | None = None) -> DataFrame:
    """Binary PDF files ``(path, content)`` to one row per page, with an error row for a file that fails.

    ``extractor`` maps the bytes of one file to its page texts; without one the
    optional ``pypdf`` package is used, and if that is missing the built-in
    decoder of simple text PDFs. Decoding runs on the executors, one file at a
    time; a file that cannot be decoded becomes one error row.
    """
    ext = extractor

    def run(batches):
        fn = ext or _default_extractor()
        for pdf in batches:
            out = []
            for path, data in zip(pdf["path"], pdf["content"]):
                if fn is None:
                    out.append((path, None, None, "no PDF extractor available"))
                    continue
                try:
                    texts = fn(bytes(data))
                except Exception as exc:  # a broken file becomes an error row
                    out.append((path, None, None, f"{type(exc).__name__}: {exc}"))
                    continue
                out.extend((path, i + 1, t, None) for i, t in enumerate(texts))
            yield pd.DataFrame(out, columns=["file_path", "page_no", "text", "extract_error"])

    return binary_files.select("path", "content").mapInPandas(run, PDF_PAGE_SCHEMA)


def read_pdf_files(spark: SparkSession, paths, extractor=None) -> DataFrame:
    """Read PDFs with the ``binaryFile`` source and decode them into pages."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.[pP][dD][fF]").load(paths)
    return decode_pdf_files(files, extractor)


# DuckDB statements of three results above, used as test oracles.
READ_TEXT_REPORTS_SQL = """
SELECT file_path AS source, content AS text, CAST(length(content) AS INTEGER) AS n_chars FROM report_files
"""

PDF_PAGE_GAPS_SQL = """
WITH f AS (
  SELECT file_path, max(page_no) AS last_page, count(*) FILTER (WHERE extract_error IS NOT NULL) AS n_errors
  FROM pdf_pages GROUP BY file_path
), missing AS (
  SELECT file_path, list_sort(list(n)) AS pages FROM (
    SELECT f.file_path, unnest(range(1, coalesce(f.last_page, 0) + 1)) AS n FROM f) g
  WHERE NOT EXISTS (SELECT 1 FROM pdf_pages p WHERE p.file_path = g.file_path AND p.page_no = g.n)
  GROUP BY file_path
), repeated AS (
  SELECT file_path, list_sort(list(page_no)) AS pages FROM (
    SELECT file_path, page_no FROM pdf_pages WHERE page_no IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
  GROUP BY file_path
)
SELECT f.file_path, coalesce(m.pages, []) AS missing_pages, coalesce(r.pages, []) AS repeated_pages, f.n_errors
FROM f LEFT JOIN missing m USING (file_path) LEFT JOIN repeated r USING (file_path)
WHERE len(coalesce(m.pages, [])) > 0 OR len(coalesce(r.pages, [])) > 0 OR f.n_errors > 0
"""

ASSEMBLE_PDF_REPORTS_SQL = """
WITH d AS (SELECT DISTINCT file_path, page_no, text, extract_error FROM pdf_pages),
err AS (
  SELECT file_path, arg_min(extract_error, (page_no IS NOT NULL, coalesce(page_no, 0), extract_error)) AS error
  FROM d WHERE extract_error IS NOT NULL GROUP BY file_path
),
pages AS (
  SELECT file_path, string_agg(coalesce(text, '') || chr(10), '' ORDER BY page_no, text) AS text,
         CAST(count(DISTINCT page_no) AS INTEGER) AS n_pages
  FROM d WHERE page_no IS NOT NULL GROUP BY file_path
),
files AS (SELECT DISTINCT file_path FROM d)
SELECT files.file_path AS source, CASE WHEN err.error IS NULL THEN coalesce(pages.text, '') END AS text,
       coalesce(pages.n_pages, 0) AS n_pages, err.error
FROM files LEFT JOIN pages USING (file_path) LEFT JOIN err USING (file_path)
"""
