"""Crawl bookkeeping: listing pages, links, fetch history and revisions of advisories.

Some advisories are fetched in every crawl, so a single URL or code can hold a
large share of all page rows. Ordered per-key computations here therefore never
put one key's rows into one task: rows are split into buckets of consecutive
``fetch_seq`` (at most ``BUCKET`` rows each, since ``fetch_seq`` is unique),
computed within buckets, and joined to a carry from the key's earlier buckets,
which is a small table of one row per key and bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportlens.functions.html import listing_fields

BUCKET = 1 << 20
LISTING_PATH = "/news-events/cybersecurity-advisories?page="
_ORIGIN = r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)"
_HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^/?#:]*)"


def listing_page_urls(listings: DataFrame) -> DataFrame:
    """Listing page URLs 0..N for the largest last-page number N any fetch showed."""
    parsed = listings.select("url", listing_fields(F.col("html")).alias("p"))
    n = F.regexp_extract(F.col("p.last_href"), r"page=(\d+)", 1).try_cast("int")
    last = (parsed.where(F.col("p.last_href").isNotNull()).select(F.regexp_extract("url", _ORIGIN, 1).alias("origin"), n.alias("n"))
            .where(F.col("n").isNotNull()).groupBy("origin").agg(F.max("n").alias("n")))
    pages = last.select("origin", F.explode(F.sequence(F.lit(0), F.col("n"))).alias("page_no"))
    return pages.groupBy("page_no").agg(
        F.min(F.concat(F.col("origin"), F.lit(LISTING_PATH), F.col("page_no").cast("string"))).alias("url")
    ).select(F.col("page_no").cast("int").alias("page_no"), "url")


def listing_links(listings: DataFrame) -> DataFrame:
    """Advisory link of every teaser row inside the listing view, in page order."""
    parsed = listings.select("fetch_seq", "url", listing_fields(F.col("html")).alias("p"))
    rows = parsed.select("fetch_seq", "url", F.posexplode("p.hrefs").alias("position", "href"))
    host = F.regexp_extract("url", _HOST, 1)
    link = F.when(F.col("href").startswith("/"), F.concat(F.lit("https://"), host, F.col("href"))).otherwise(F.col("href"))
    return rows.select("fetch_seq", F.col("position").cast("int").alias("position"), link.alias("url"))


def normalize_url(url) -> "F.Column":
    """URL without its query string and without one trailing slash."""
    base = F.regexp_replace(url, r"\?.*$", "")
    return F.regexp_replace(base, r"/$", "")


def crawl_gaps(links: DataFrame, pages: DataFrame) -> DataFrame:
    """URLs listed but never fetched, and fetched but never listed."""
    listed = links.where(F.col("url").isNotNull()).select(normalize_url(F.col("url")).alias("url")).distinct()
    fetched = pages.select(normalize_url(F.col("url")).alias("url")).distinct()
    return (listed.join(fetched, "url", "left_anti").withColumn("gap", F.lit("listed_not_fetched"))
            .unionByName(fetched.join(listed, "url", "left_anti").withColumn("gap", F.lit("fetched_not_listed"))))


def url_fetch_history(pages: DataFrame) -> DataFrame:
    """Per URL: fetches, failures, first and last fetch time, latest status, crawls."""
    return pages.groupBy("url").agg(
        F.count("*").alias("n_fetches"),
        F.count_if(F.col("status") != 200).alias("n_failed"),
        F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"),
        F.max_by("status", "fetch_seq").alias("latest_status"),
        F.count_distinct("crawl_id").alias("n_crawls"),
    )


def _bucket() -> "F.Column":
    return F.floor(F.col("fetch_seq") / F.lit(BUCKET)).cast("bigint")


def out_of_order_fetches(pages: DataFrame) -> DataFrame:
    """Rows that arrived after a row of the same URL that was fetched later."""
    rows = pages.select("url", "fetch_seq", "fetched_at").withColumn("bucket", _bucket())
    within = Window.partitionBy("url", "bucket").orderBy("fetch_seq").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = rows.groupBy("url", "bucket").agg(F.max("fetched_at").alias("bmax"))
    carry = per_bucket.select("url", "bucket", F.max("bmax").over(
        Window.partitionBy("url").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("carry"))
    prior = rows.withColumn("inside", F.max("fetched_at").over(within)).join(carry, ["url", "bucket"])
    newest = F.greatest("inside", "carry")
    return prior.where(newest > F.col("fetched_at")).select(
        "fetch_seq", "url", "fetched_at", newest.alias("newest_earlier_fetched_at"))


def advisory_revisions(parsed_good: DataFrame) -> DataFrame:
    """Per code: fetches, versions (changes of page text between consecutive fetches), last change."""
    rows = parsed_good.select("code", "fetch_seq", F.sha2(F.col("text"), 256).alias("h")).withColumn("bucket", _bucket())
    within = Window.partitionBy("code", "bucket").orderBy("fetch_seq")
    per_bucket = rows.groupBy("code", "bucket").agg(F.max_by("h", "fetch_seq").alias("last_h"))
    carry = per_bucket.select("code", "bucket", F.lag("last_h").over(
        Window.partitionBy("code").orderBy("bucket")).alias("carry"))
    prev = F.coalesce(F.lag("h").over(within), F.col("carry"))
    flagged = rows.join(carry, ["code", "bucket"]).withColumn("starts", prev.isNull() | (prev != F.col("h")))
    return flagged.groupBy("code").agg(
        F.count("*").alias("n_fetches"), F.count_if("starts").alias("n_versions"),
        F.min("fetch_seq").alias("first_fetch_seq"), F.max("fetch_seq").alias("last_fetch_seq"),
        F.max(F.when(F.col("starts"), F.col("fetch_seq"))).alias("last_changed_seq"),
    )


# DuckDB statements of two results above, used as test oracles: plain
# aggregates and one unbounded window per URL instead of bucketed windows.
URL_FETCH_HISTORY_SQL = """
SELECT url, count(*) AS n_fetches, count(*) FILTER (WHERE status <> 200) AS n_failed,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       arg_max(status, fetch_seq) AS latest_status, count(DISTINCT crawl_id) AS n_crawls
FROM advisory_pages GROUP BY url
"""

OUT_OF_ORDER_FETCHES_SQL = """
SELECT fetch_seq, url, fetched_at, newest_earlier_fetched_at FROM (
  SELECT fetch_seq, url, fetched_at,
         max(fetched_at) OVER (PARTITION BY url ORDER BY fetch_seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_earlier_fetched_at
  FROM advisory_pages)
WHERE newest_earlier_fetched_at > fetched_at
"""

from reportlens.sources.pages import PAGE_FIELDS_CTE as _FIELDS
from reportlens.sources.pages import PAGE_TEXT_CTE as _TEXT

ADVISORY_REVISIONS_SQL = "WITH " + _FIELDS + "," + _TEXT + """,
good AS (
  SELECT f.code, f.fetch_seq, t.text,
         lag(t.text) OVER (PARTITION BY f.code ORDER BY f.fetch_seq) AS prev,
         row_number() OVER (PARTITION BY f.code ORDER BY f.fetch_seq) AS rn
  FROM checked_fields f JOIN page_text t USING (fetch_seq) WHERE f.error IS NULL
)
SELECT code, count(*) AS n_fetches, count(*) FILTER (WHERE rn > 1 AND prev IS DISTINCT FROM text) + 1 AS n_versions,
       min(fetch_seq) AS first_fetch_seq, max(fetch_seq) AS last_fetch_seq,
       max(fetch_seq) FILTER (WHERE rn = 1 OR prev IS DISTINCT FROM text) AS last_changed_seq
FROM good GROUP BY code
"""

# Listing pages by pattern: teaser rows are taken after the start of the first
# view element, in document order; the last-page number from the pager link.
_VIEW_START = '<div class="c-view">'
_ROW_LINK = r'<div class="[^"]*\bc-teaser__row\b[^"]*">\s*<a [^>]*href="([^"]*)"'
_LAST_PAGE = r'<a [^>]*class="[^"]*\bc-pager__link--last\b[^"]*"[^>]*href="[^"]*page=([0-9]+)'

LISTING_LINKS_CTE = f"""
listing_rows AS (
  SELECT fetch_seq, url, regexp_extract_all(substr(html, strpos(html, '{_VIEW_START}')), '{_ROW_LINK}', 1) AS hrefs
  FROM listing_pages WHERE strpos(html, '{_VIEW_START}') > 0
),
listing_links AS (
  SELECT fetch_seq, CAST(p - 1 AS INTEGER) AS position,
         CASE WHEN starts_with(hrefs[p], '/')
              THEN 'https://' || regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://(?:[^@/?#]*@)?([^/?#:]*)', 1) || hrefs[p]
              ELSE hrefs[p] END AS url
  FROM (SELECT *, unnest(range(1, len(hrefs) + 1)) AS p FROM listing_rows)
)"""

LISTING_LINKS_SQL = "WITH " + LISTING_LINKS_CTE + "\nSELECT * FROM listing_links"

LISTING_PAGE_URLS_SQL = f"""
WITH last AS (
  SELECT regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*)', 1) AS origin,
         TRY_CAST(regexp_extract(html, '{_LAST_PAGE}', 1) AS INTEGER) AS n
  FROM listing_pages WHERE regexp_matches(html, '{_LAST_PAGE}')
), pages AS (SELECT origin, unnest(range(0, n + 1)) AS page_no FROM last WHERE n IS NOT NULL)
SELECT CAST(page_no AS INTEGER) AS page_no, min(origin || '/news-events/cybersecurity-advisories?page=' || page_no) AS url
FROM pages GROUP BY page_no
"""

CRAWL_GAPS_SQL = "WITH " + LISTING_LINKS_CTE + r""",
listed AS (SELECT DISTINCT regexp_replace(split_part(url, '?', 1), '/$', '') AS url FROM listing_links WHERE url IS NOT NULL),
fetched AS (SELECT DISTINCT regexp_replace(split_part(url, '?', 1), '/$', '') AS url FROM advisory_pages)
SELECT url, 'listed_not_fetched' AS gap FROM listed WHERE url NOT IN (SELECT url FROM fetched)
UNION ALL
SELECT url, 'fetched_not_listed' FROM fetched WHERE url NOT IN (SELECT url FROM listed)
"""
