"""The wide report table: one row per report, assembled from the long tag table, and its upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportlens.operators.tagging import ordered_matrices
from reportlens.sources.archive import FULL_COLUMNS, LAYER_COLUMNS, LIST_COLUMNS, TABLE_COLUMNS, TYPED_ARCHIVE_CTE

from reportlens.functions.layers import empty_strings


def _list_spec():
    for col in LIST_COLUMNS:
        kind, matrix = col.split("_")
        yield col, kind[:-1], matrix


def report_table(reports: DataFrame, inferred: DataFrame, tags: DataFrame) -> DataFrame:
    """Metadata, ordered matrices and the six tag lists (dictionary order) per report."""
    lists = tags.groupBy("code").agg(*[
        F.transform(
            F.array_sort(F.collect_list(F.when((F.col("matrix") == m) & (F.col("kind") == k),
                                               F.struct("ord", "term_id")))),
            lambda s: s.getField("term_id"),
        ).alias(col)
        for col, k, m in _list_spec()
    ])
    matrices = inferred.groupBy("code").agg(ordered_matrices(F.collect_set("matrix")).alias("matrices"))
    joined = reports.select("code", "title", "report_date", "url").join(matrices, "code", "left").join(lists, "code", "left")
    return joined.select(
        "code", "title", "report_date", "url",
        F.coalesce("matrices", empty_strings()).alias("matrices"),
        *[F.coalesce(c, empty_strings()).alias(c) for c in LIST_COLUMNS],
    )


def attach_layers(table: DataFrame, layers: DataFrame) -> DataFrame:
    """Each report row with the given layers of its three matrices (null where none)."""
    pivot = layers.groupBy("code").agg(*[
        F.max(F.when(F.col("matrix") == c.split("_")[1], F.col("layer_json"))).alias(c) for c in LAYER_COLUMNS
    ])
    return table.join(pivot, "code", "left")


def upsert_order(archive: DataFrame, pages: DataFrame) -> DataFrame:
    """Which arrival each code keeps: archive rows by ``line_no``, then pages by ``fetch_seq``; last wins."""
    arrivals = (
        archive.select("code", F.lit(0).alias("rank"), F.col("line_no").alias("seq"))
        .unionByName(pages.select("code", F.lit(1).alias("rank"), F.col("fetch_seq").alias("seq")))
    )
    last = arrivals.groupBy("code").agg(F.max(F.struct("rank", "seq")).alias("w"))
    return last.select(
        "code",
        F.when(F.col("w.rank") == 0, "archive").otherwise("page").alias("source"),
        F.when(F.col("w.rank") == 0, F.col("w.seq")).alias("line_no"),
        F.when(F.col("w.rank") == 1, F.col("w.seq")).alias("fetch_seq"),
    )


def latest_archive_rows(typed_archive: DataFrame) -> DataFrame:
    """Per code, the stored row with the greatest ``line_no``."""
    keep = F.struct(*[c for c in typed_archive.columns if c != "code"])
    return typed_archive.groupBy("code").agg(F.max_by(keep, F.col("line_no")).alias("r")).select("code", "r.*")


def upsert_table(typed_archive: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored rows merged with freshly built rows: a fresh row replaces its code's stored row.

    Fresh rows always arrive after the archive, so a code in ``fresh`` takes the
    fresh row and every other code keeps its last stored row.
    """
    old = latest_archive_rows(typed_archive).join(fresh.select("code"), "code", "left_anti")
    return fresh.select(*FULL_COLUMNS).unionByName(old.select(*FULL_COLUMNS))


def report_table_changes(typed_archive: DataFrame, new_table: DataFrame, order: DataFrame) -> DataFrame:
    """What an update does per code: kept, new, unchanged or changed (with the columns that changed)."""
    old = latest_archive_rows(typed_archive).select(
        *[F.col(c).alias(c if c == "code" else f"old_{c}") for c in TABLE_COLUMNS], F.lit(True).alias("in_old"))
    compared = TABLE_COLUMNS[1:]
    j = new_table.select(*TABLE_COLUMNS).join(old, "code", "left").join(order.select("code", "source"), "code", "left")
    diff = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"old_{c}")), F.lit(c)) for c in compared]),
        lambda x: x.isNotNull(),
    )
    change = (F.when(F.col("source") == "archive", "kept")
              .when(F.col("in_old").isNull(), "new")
              .when(F.size(diff) == 0, "unchanged").otherwise("changed"))
    return j.select("code", change.alias("change"),
                    F.when(change == "changed", diff).otherwise(empty_strings()).alias("changed_columns"))


def archive_duplicate_codes(archive: DataFrame) -> DataFrame:
    """Codes stored more than once, with their lines and whether the copies are identical."""
    rest = [c for c in archive.columns if c not in ("line_no", "code")]
    return archive.groupBy("code").agg(
        F.count("*").alias("n_rows"),
        F.array_sort(F.collect_list("line_no")).alias("line_nos"),
        F.count_distinct(F.to_json(F.struct(*rest))).alias("n_variants"),
    ).where(F.col("n_rows") > 1).select("code", "n_rows", "line_nos", (F.col("n_variants") == 1).alias("identical"))


def archive_unknown_ids(typed_archive: DataFrame, terms: DataFrame) -> DataFrame:
    """IDs in the stored tag lists that the dictionary has no entry for in that column's matrix and kind."""
    stacked = typed_archive.select("line_no", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(k).alias("kind"), F.lit(m).alias("matrix"), F.col(c).alias("ids"))
        for c, k, m in _list_spec()
    ])).alias("s")).select("line_no", "s.column", "s.kind", "s.matrix", F.explode("s.ids").alias("term_id"))
    known = terms.select("matrix", "kind", "term_id").distinct()
    unknown = stacked.join(known, ["matrix", "kind", "term_id"], "left_anti")
    return unknown.groupBy("column", "term_id").agg(F.count_distinct("line_no").alias("n_reports"))


def report_date_problems(archive: DataFrame) -> DataFrame:
    """Stored rows whose date text is missing or not a real d/M/yyyy date."""
    from reportlens.functions.dates import parse_day_first

    missing = F.col("date_text").isNull() | (F.col("date_text") == "")
    bad = parse_day_first(F.col("date_text")).isNull()
    return archive.where(missing | bad).select(
        "line_no", "code", "date_text", F.when(missing, "missing").otherwise("invalid").alias("problem"))


def filter_year(typed_archive: DataFrame, year: int) -> DataFrame:
    """Rows dated in one calendar year (0 keeps every row, undated included)."""
    from reportlens.functions.dates import year_range

    rows = typed_archive if year == 0 else typed_archive.where(year_range(F.col("report_date"), year))
    return rows.select("line_no", "code", "report_date")



# DuckDB statements of the archive checks, used as test oracles.
FILTER_YEAR_2024_SQL = "WITH " + TYPED_ARCHIVE_CTE + """
SELECT line_no, code, report_date FROM typed_archive WHERE year(report_date) = 2024
"""

REPORT_DATE_PROBLEMS_SQL = r"""
SELECT line_no, code, date_text,
       CASE WHEN date_text IS NULL OR date_text = '' THEN 'missing' ELSE 'invalid' END AS problem
FROM report_archive
WHERE date_text IS NULL OR date_text = ''
   OR NOT regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
   OR try_strptime(date_text, '%d/%m/%Y') IS NULL
"""

ARCHIVE_DUPLICATE_CODES_SQL = """
SELECT code, count(*) AS n_rows, list_sort(list(line_no)) AS line_nos,
       count(DISTINCT (title, date_text, url, matrix_text, tactics_enterprise, tactics_ics, tactics_mobile,
                       techniques_enterprise, techniques_ics, techniques_mobile,
                       layer_enterprise, layer_ics, layer_mobile)) = 1 AS identical
FROM report_archive GROUP BY code HAVING count(*) > 1
"""

from reportlens.sources.pages import PAGE_FIELDS_CTE as _FIELDS

UPSERT_REPORTS_SQL = "WITH " + _FIELDS + """,
arrivals AS (
  SELECT code, 0 AS rnk, line_no AS seq FROM report_archive
  UNION ALL
  SELECT code, 1, fetch_seq FROM checked_fields WHERE error IS NULL
)
SELECT code, CASE WHEN rnk = 0 THEN 'archive' ELSE 'page' END AS source,
       CASE WHEN rnk = 0 THEN seq END AS line_no, CASE WHEN rnk = 1 THEN seq END AS fetch_seq
FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY rnk DESC, seq DESC) AS r FROM arrivals) WHERE r = 1
"""

# report_table_changes: the batch (status-200 pages with a code) tagged by the
# oracle chain, compared column by column with each code's last stored row.
from reportlens.operators.tagging import report_table_select as _report_rows
from reportlens.operators.tagging import tagging_cte as _tagging

_COMPARED = ["title", "report_date", "url", "matrices", *LIST_COLUMNS]

REPORT_TABLE_CHANGES_SQL = "WITH " + _tagging("batch_pages") + "," + TYPED_ARCHIVE_CTE + """,
fresh AS (""" + _report_rows("batch_pages") + """),
old AS (SELECT * FROM typed_archive QUALIFY row_number() OVER (PARTITION BY code ORDER BY line_no DESC) = 1),
codes AS (SELECT code FROM fresh UNION SELECT code FROM old),
compared AS (
  SELECT c.code, f.code IS NOT NULL AS fresh_row, o.code IS NOT NULL AS old_row,
         list_filter([""" + ", ".join(
    f"CASE WHEN f.{x} IS DISTINCT FROM o.{x} THEN '{x}' END" for x in _COMPARED) + """], lambda x: x IS NOT NULL) AS diff
  FROM codes c LEFT JOIN fresh f ON f.code = c.code LEFT JOIN old o ON o.code = c.code
)
SELECT code, CASE WHEN NOT fresh_row THEN 'kept' WHEN NOT old_row THEN 'new'
                  WHEN len(diff) = 0 THEN 'unchanged' ELSE 'changed' END AS change,
       CASE WHEN fresh_row AND old_row AND len(diff) > 0 THEN diff ELSE [] END AS changed_columns
FROM compared
"""
