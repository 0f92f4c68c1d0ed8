"""Matrix inference and gated tagging of reports.

A report belongs to the matrices whose IDs it mentions; only when it mentions
no ID at all do the matrix keywords decide. Tags are then kept only within the
report's matrices, so a name shared by two matrices tags only the inferred one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportlens.operators.matching import HIT_COLUMNS, MODES, keyword_matrices

MATRIX_ORDER = ("enterprise", "ics", "mobile")


def id_matrices(hits: DataFrame) -> DataFrame:
    """(code, matrix) where the report mentions an ID of the matrix; names play no part."""
    return hits.where(F.col("by") == "id").select("code", "matrix").distinct()


def infer_matrices(reports: DataFrame, hits: DataFrame) -> DataFrame:
    """Matrices by ID hits; keyword matrices only for reports without any ID hit."""
    by_id = id_matrices(hits)
    by_keyword = keyword_matrices(reports).join(by_id.select("code"), "code", "left_anti").distinct()
    return (by_id.withColumn("source", F.lit("id"))
            .unionByName(by_keyword.withColumn("source", F.lit("keyword"))))


def tag_reports(hits: DataFrame, inferred: DataFrame,
                tactics_by: str = "both", techniques_by: str = "both") -> DataFrame:
    """Tags in each mode by kind, kept only within the report's inferred matrices."""
    for m in (tactics_by, techniques_by):
        if m not in MODES:
            raise ValueError(f"mode must be one of {sorted(MODES)}, not {m!r}")
    wanted = (((F.col("kind") == "tactic") & F.col("by").isin(*MODES[tactics_by]))
              | ((F.col("kind") == "technique") & F.col("by").isin(*MODES[techniques_by])))
    tags = hits.where(wanted).select(*HIT_COLUMNS).distinct()
    return tags.join(inferred.select("code", "matrix"), ["code", "matrix"], "left_semi")


def match_mode_comparison(terms: DataFrame, hits: DataFrame) -> DataFrame:
    """Per dictionary row: reports found only by ID, only by name, and by both."""
    per = hits.groupBy("code", "matrix", "kind", "ord").agg(
        F.max(F.col("by") == "id").alias("i"), F.max(F.col("by") == "name").alias("n"))
    counts = per.groupBy("matrix", "kind", "ord").agg(
        F.count_if(F.col("i") & ~F.col("n")).alias("by_id_only"),
        F.count_if(~F.col("i") & F.col("n")).alias("by_name_only"),
        F.count_if(F.col("i") & F.col("n")).alias("by_both"),
    )
    return terms.join(counts, ["matrix", "kind", "ord"], "left").select(
        "matrix", "kind", "ord", "term_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("by_id_only", "by_name_only", "by_both")],
    )


def ordered_matrices(matrices) -> "F.Column":
    """A set of matrix names as an array in the order enterprise, ics, mobile."""
    return F.filter(F.array(*[F.lit(m) for m in MATRIX_ORDER]), lambda m: F.array_contains(matrices, m))


# DuckDB statements of the matching and tagging results over the stored pages,
# used as test oracles. A text mentions a needle when, after every occurrence of
# the needle is replaced by a marker character, some marker stands between
# non-word characters or the text ends; every (report, needle) pair is tested.
from reportlens.operators.dictionary import DICTIONARY_CTE as _DICTIONARY
from reportlens.sources.pages import PAGE_FIELDS_CTE as _FIELDS
from reportlens.sources.pages import PAGE_TEXT_CTE as _TEXT

_MARKED = r"'(^|[^\pL\pN_\x01])\x01($|[^\pL\pN_\x01])'"
_KEYWORD = r"'(?i)(^|[^\pL\pN_])MATRIX($|[^\pL\pN_])'"

def tagging_cte(pages: str = "latest_pages") -> str:
    """The matching and tagging chain over one page per code, taken from the CTE named ``pages``."""
    return _DICTIONARY + "," + _FIELDS + "," + _TEXT + """,
reports AS MATERIALIZED (SELECT l.code, t.text FROM """ + pages + """ l JOIN page_text t USING (fetch_seq)),
needles AS (
  SELECT matrix, kind, ord, term_id, 'id' AS via, term_id AS needle FROM dictionary WHERE coalesce(term_id, '') <> ''
  UNION ALL
  SELECT matrix, kind, ord, term_id, 'name', name FROM dictionary WHERE coalesce(name, '') <> ''
),
hits AS MATERIALIZED (
  SELECT DISTINCT r.code, n.matrix, n.kind, n.ord, n.term_id, n.via FROM reports r JOIN needles n
    ON contains(r.text, n.needle) AND regexp_matches(replace(r.text, n.needle, chr(1)), """ + _MARKED + """)
),
keyword_matrices AS (
  SELECT code, 'enterprise' AS matrix FROM reports WHERE regexp_matches(text, """ + _KEYWORD.replace("MATRIX", "enterprise") + """)
  UNION ALL SELECT code, 'ics' FROM reports WHERE regexp_matches(text, """ + _KEYWORD.replace("MATRIX", "ics") + """)
  UNION ALL SELECT code, 'mobile' FROM reports WHERE regexp_matches(text, """ + _KEYWORD.replace("MATRIX", "mobile") + """)
),
id_matrices AS (SELECT DISTINCT code, matrix FROM hits WHERE via = 'id'),
inferred AS (
  SELECT code, matrix, 'id' AS source FROM id_matrices
  UNION ALL
  SELECT code, matrix, 'keyword' FROM keyword_matrices WHERE code NOT IN (SELECT code FROM id_matrices)
),
tags AS (SELECT DISTINCT h.code, h.matrix, h.kind, h.ord, h.term_id FROM hits h JOIN inferred i USING (code, matrix))"""


TAGGING_CTE = tagging_cte()

MATCH_TERMS_ID_SQL = "WITH " + TAGGING_CTE + "\nSELECT DISTINCT code, matrix, kind, ord, term_id FROM hits WHERE via = 'id'"
MATCH_TERMS_NAME_SQL = "WITH " + TAGGING_CTE + "\nSELECT DISTINCT code, matrix, kind, ord, term_id FROM hits WHERE via = 'name'"
MATCH_TERMS_BOTH_SQL = "WITH " + TAGGING_CTE + "\nSELECT DISTINCT code, matrix, kind, ord, term_id FROM hits"
KEYWORD_MATRICES_SQL = "WITH " + TAGGING_CTE + "\nSELECT code, matrix FROM keyword_matrices"
ID_MATRICES_SQL = "WITH " + TAGGING_CTE + "\nSELECT code, matrix FROM id_matrices"
INFER_MATRICES_SQL = "WITH " + TAGGING_CTE + "\nSELECT code, matrix, source FROM inferred"
TAG_REPORTS_SQL = "WITH " + TAGGING_CTE + "\nSELECT code, matrix, kind, ord, term_id FROM tags"

def report_table_select(pages: str = "latest_pages") -> str:
    """The wide report rows of the codes in the CTE named ``pages``; needs the chain of :func:`tagging_cte`."""
    return """
SELECT l.code, f.title, f.report_date, f.url,
  list_filter(['enterprise', 'ics', 'mobile'], lambda m: list_contains(coalesce(il.ms, []), m)) AS matrices,
""" + ",\n".join(
    f"  coalesce((SELECT list(t.term_id ORDER BY t.ord) FROM tags t WHERE t.code = l.code AND t.matrix = '{m}'"
    f" AND t.kind = '{k}'), []) AS {k}s_{m}"
    for k in ("tactic", "technique") for m in ("enterprise", "ics", "mobile")) + """
FROM """ + pages + """ l JOIN checked_fields f USING (fetch_seq)
LEFT JOIN (SELECT code, list(matrix) AS ms FROM inferred GROUP BY code) il ON il.code = l.code
"""


REPORT_TABLE_SQL = "WITH " + TAGGING_CTE + report_table_select()

MENTION_SEARCH_T6078_SQL = "WITH " + _FIELDS + "," + _TEXT + """,
reports AS (SELECT l.code, t.text FROM latest_pages l JOIN page_text t USING (fetch_seq))
SELECT code FROM reports WHERE contains(text, 'T6078') AND regexp_matches(replace(text, 'T6078', chr(1)), """ + _MARKED + ")"
