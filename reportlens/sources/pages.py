"""Fetched advisory pages: their text, their fields, and the one page each report keeps.

Each page's HTML goes to a Python worker once (Arrow batches) and comes back as
text, code, title and date text; everything after that is JVM work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportlens.functions.dates import parse_page_date
from reportlens.functions.html import advisory_fields, page_text as html_text


def page_text(pages: DataFrame, separator: str = "") -> DataFrame:
    """Visible text of every fetched page, menus and footer included."""
    return pages.select("fetch_seq", "url", html_text(F.col("html"), separator).alias("text"))


def parsed_pages(pages: DataFrame, separator: str = "", with_text: bool = True) -> DataFrame:
    """Every page row with its fields (and text) from one parse, plus its extraction error."""
    parsed = pages.select(
        "fetch_seq", "crawl_id", "url", "fetched_at", "status",
        advisory_fields(F.col("html"), separator, with_text).alias("p"),
    )
    report_date = parse_page_date(F.col("p.date_text"))
    return parsed.select(
        "fetch_seq", "crawl_id", "url", "fetched_at", "status",
        F.col("p.code").alias("code"), F.col("p.title").alias("title"),
        report_date.alias("report_date"), F.col("p.text").alias("text"),
        F.when(F.col("status") != 200, F.concat(F.lit("http "), F.col("status").cast("string")))
        .when(F.col("p.code").isNull(), "no code")
        .when(F.col("p.title").isNull(), "no title")
        .when(report_date.isNull(), "no date")
        .alias("error"),
    )


def page_fields(pages: DataFrame) -> DataFrame:
    """Alert code, title and date of every page, with the first missing item as ``error``."""
    return parsed_pages(pages, with_text=False).select(
        "fetch_seq", "url", "code", "title", "report_date", "error"
    )


def page_extraction_errors(pages: DataFrame) -> DataFrame:
    """The quarantine: pages that cannot become report rows, with the reason."""
    return parsed_pages(pages, with_text=False).where(F.col("error").isNotNull()).select(
        "fetch_seq", "crawl_id", "url", "fetched_at", "error"
    )


def latest_per_code(parsed: DataFrame, extra: tuple = (), usable=None) -> DataFrame:
    """Per code, the usable page that arrived last (greatest ``fetch_seq``) and how many it has.

    ``usable`` defaults to pages without an extraction error. An aggregate with
    map-side combine: a hot advisory fetched in every crawl collapses to one
    row per task before the shuffle.
    """
    good = parsed.where(F.col("error").isNull() if usable is None else usable)
    keep = F.struct("fetch_seq", "url", "title", "report_date", *extra)
    return good.groupBy("code").agg(
        F.max_by(keep, F.col("fetch_seq")).alias("p"), F.count("*").alias("n_fetches")
    ).select("code", "p.*", "n_fetches")


def latest_advisory_pages(pages: DataFrame) -> DataFrame:
    """For each alert code, the latest successfully fetched page."""
    return latest_per_code(parsed_pages(pages, with_text=False)).select(
        "code", "fetch_seq", "url", "title", "report_date", "n_fetches"
    )


def advisory_reports(pages: DataFrame, separator: str = "") -> DataFrame:
    """One report per code: its latest good page, with that page's text.

    The result is hash-partitioned by ``code``; the matching jobs rely on that
    to join tags back to text without another shuffle.
    """
    return latest_per_code(parsed_pages(pages, separator), extra=("text",))


# DuckDB statements of page_text, page_fields and latest_advisory_pages for
# the markup of the stored pages, test oracles written by pattern instead of a
# parser: comments, scripts, styles, the doctype and tags are removed, white
# space before the first text is dropped (an HTML5 parser ignores it before the
# root element), then the character references those pages use are decoded,
# '&amp;' last.
_ENTITIES = (("&lt;", "'<'"), ("&gt;", "'>'"), ("&quot;", "'\"'"), ("&#39;", "chr(39)"),
             ("&nbsp;", "chr(160)"), ("&middot;", "chr(183)"), ("&copy;", "chr(169)"), ("&amp;", "'&'"))


def _decoded(expr: str) -> str:
    for entity, char in _ENTITIES:
        expr = f"replace({expr}, '{entity}', {char})"
    return expr


def _untagged(expr: str) -> str:
    return f"regexp_replace({expr}, '(?s)</?[A-Za-z][^>]*>', '', 'g')"


PAGE_TEXT_CTE = """
page_text AS (
  SELECT fetch_seq, url, """ + _decoded(r"""ltrim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
      regexp_replace(html,
        '(?s)<!--.*?-->', '', 'g'),
        '(?is)<script\b[^>]*>.*?</script\s*>', '', 'g'),
        '(?is)<style\b[^>]*>.*?</style\s*>', '', 'g'),
        '(?s)<![^>]*>', '', 'g'),
        '(?s)</?[A-Za-z][^>]*>', '', 'g'), ' ' || chr(9) || chr(10) || chr(12) || chr(13))""") + """ AS text
  FROM advisory_pages
)"""

PAGE_TEXT_SQL = "WITH " + PAGE_TEXT_CTE + "\nSELECT * FROM page_text"

_CODE_RE = (r'(?s)<div class="[^"]*\bc-field--name-field-alert-code\b[^"]*">.*?'
            r'<div class="[^"]*\bc-field__content\b[^"]*">(.*?)</div>')
_TITLE_RE = r'(?s)<h1 class="[^"]*\bc-page-title__title\b[^"]*"[^>]*>.*?<span[^>]*>(.*?)</span>'
_DATE_RE = (r'(?s)<div class="[^"]*\bc-field--name-field-(?:release-date|last-updated)\b[^"]*">.*?'
            r'<div class="[^"]*\bc-field__content\b[^"]*">.*?<time[^>]*>(.*?)</time>')


def _field(pattern: str) -> str:
    return _decoded(_untagged(f"regexp_extract(html, '{pattern}', 1)"))


PAGE_FIELDS_CTE = f"""
raw_fields AS (
  SELECT fetch_seq, crawl_id, url, fetched_at, status,
    CASE WHEN regexp_matches(html, '{_CODE_RE}') THEN replace({_field(_CODE_RE)}, ' ', '') END AS code,
    CASE WHEN regexp_matches(html, '{_TITLE_RE}') THEN {_field(_TITLE_RE)} END AS title,
    CASE WHEN regexp_matches(html, '{_DATE_RE}') THEN {_field(_DATE_RE)} END AS date_text
  FROM advisory_pages
),
page_fields AS (
  SELECT fetch_seq, crawl_id, url, fetched_at, status, code, title,
    CAST(coalesce(try_strptime(date_text, '%B %d, %Y'), try_strptime(date_text, '%b %d, %Y'),
                  try_strptime(date_text, '%Y-%m-%d'), try_strptime(date_text, '%d %B %Y')) AS DATE) AS report_date
  FROM raw_fields
),
checked_fields AS (
  SELECT *, CASE WHEN status <> 200 THEN 'http ' || status WHEN code IS NULL THEN 'no code'
                 WHEN title IS NULL THEN 'no title' WHEN report_date IS NULL THEN 'no date' END AS error
  FROM page_fields
),
latest_pages AS (
  SELECT code, max(fetch_seq) AS fetch_seq, count(*) AS n_fetches FROM checked_fields WHERE error IS NULL GROUP BY code
),
batch_pages AS (
  SELECT code, max(fetch_seq) AS fetch_seq FROM checked_fields WHERE status = 200 AND coalesce(code, '') <> ''
  GROUP BY code
)"""

PAGE_FIELDS_SQL = "WITH " + PAGE_FIELDS_CTE + "\nSELECT fetch_seq, url, code, title, report_date, error FROM checked_fields"

LATEST_ADVISORY_PAGES_SQL = "WITH " + PAGE_FIELDS_CTE + """
SELECT l.code, l.fetch_seq, f.url, f.title, f.report_date, l.n_fetches
FROM latest_pages l JOIN checked_fields f USING (fetch_seq)
"""

PAGE_EXTRACTION_ERRORS_SQL = "WITH " + PAGE_FIELDS_CTE + """
SELECT fetch_seq, crawl_id, url, fetched_at, error FROM checked_fields WHERE error IS NOT NULL
"""
