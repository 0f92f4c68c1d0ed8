"""Prevalence: how many reports mention each dictionary term, and what share of all reports that is.

Counting is by report, not by mention. A tag mentions a term when the term's
ID occurs in it between word boundaries, so a sub-technique tag ``T6001.002``
counts for its parent ``T6001`` but never the reverse. The distinct tags of a
corpus are few, so they are matched to the term IDs once (token join) and the
small mapping is joined back to the per-report tags; the denominator is a
scalar subquery, so no job crosses the whole table with itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportlens.functions.dates import year_range
from reportlens.functions.text import literal_pattern, regex_pattern
from reportlens.operators.dictionary import compendium_ids
from reportlens.operators.matching import term_hits
from reportlens.sources.archive import LIST_COLUMNS

PREVALENCE_COLUMNS = ["kind", "term_id", "period", "n_reports", "total_reports", "pct"]


def percentage(n: Column, total: Column) -> Column:
    """``n / total * 100``, dividing first; null when the total is 0."""
    return F.try_divide(n.cast("double"), total.cast("double")) * 100


def report_tags(rows: DataFrame, key: str = "line_no") -> DataFrame:
    """(report key, tag) for every distinct element of the six tag lists of each row."""
    all_tags = F.array_distinct(F.flatten(F.array(*[F.col(c) for c in LIST_COLUMNS])))
    return rows.select(key, F.explode(all_tags).alias("tag"))


def tag_term_map(tags: DataFrame, ids: DataFrame) -> DataFrame:
    """(tag, kind, term_id) for every distinct tag and each compendium ID it mentions."""
    distinct_tags = tags.select(F.col("tag").alias("code"), F.col("tag").alias("text")).distinct()
    needles = ids.select(F.lit("all").alias("matrix"), "kind", F.lit(0).alias("ord"), "term_id",
                         F.lit(None).cast("string").alias("name"))
    hits = term_hits(distinct_tags, needles, by=("id",))
    return hits.select(F.col("code").alias("tag"), "kind", "term_id").distinct()


def _with_shares(ids: DataFrame, counts: DataFrame, total: Column, period: Column) -> DataFrame:
    """Every ID with its count ``n`` (0 where ``counts`` has none) and its share of ``total``."""
    n = F.coalesce("n", F.lit(0))
    return ids.join(counts, ["kind", "term_id"], "left").select(
        "kind", "term_id", period.alias("period"), n.cast("bigint").alias("n_reports"),
        total.cast("bigint").alias("total_reports"), percentage(n, total).alias("pct"),
    )


def _prevalence(rows: DataFrame, terms: DataFrame, period: Column, key: str = "line_no") -> DataFrame:
    ids = compendium_ids(terms)
    tags = report_tags(rows, key)
    mentioned = tags.join(tag_term_map(tags, ids), "tag").select(key, "kind", "term_id").distinct()
    counts = mentioned.groupBy("kind", "term_id").agg(F.count("*").alias("n"))
    return _with_shares(ids, counts, rows.select(F.count("*")).scalar(), period)


def count_changes(added: DataFrame, removed: DataFrame | None, terms: DataFrame) -> DataFrame:
    """How the number of reports that mention each term changes when rows of a report table are replaced.

    Both tables have one row per code; a code in both that kept its tags changes
    nothing. The row without a term (null ``kind`` and ``term_id``) has the
    change in the number of reports.
    """
    rows = added.select("code", *LIST_COLUMNS, F.lit(1).alias("weight"))
    if removed is not None:
        rows = rows.unionByName(removed.select("code", *LIST_COLUMNS, F.lit(-1).alias("weight")))
    tags = report_tags(rows.withColumn("report", F.struct("code", "weight")), "report")
    mentioned = tags.join(tag_term_map(tags, compendium_ids(terms)), "tag").select("report", "kind", "term_id").distinct()
    per_term = mentioned.groupBy("kind", "term_id").agg(F.sum("report.weight").alias("n"))
    none = F.lit(None).cast("string")
    return per_term.unionByName(rows.agg(F.coalesce(F.sum("weight"), F.lit(0)).alias("n"))
                                .select(none.alias("kind"), none.alias("term_id"), "n"))


def prevalence_of_counts(counts: DataFrame, terms: DataFrame) -> DataFrame:
    """Prevalence from summed ``count_changes``."""
    total = counts.where("term_id is null").select(F.coalesce(F.sum("n"), F.lit(0))).scalar()
    return rank_prevalence(_with_shares(compendium_ids(terms), counts.where("term_id is not null"), total, F.lit("Global")))


def rank_prevalence(prevalence: DataFrame) -> DataFrame:
    """Tactics before techniques, each by share descending, then by ID."""
    return prevalence.orderBy("kind", F.desc_nulls_last("pct"), "term_id")


def report_prevalence(typed_archive: DataFrame, terms: DataFrame) -> DataFrame:
    """Prevalence of every compendium term over all stored rows."""
    return rank_prevalence(_prevalence(typed_archive, terms, F.lit("Global")))


def report_prevalence_for_year(typed_archive: DataFrame, terms: DataFrame, year: int) -> DataFrame:
    """Prevalence within one calendar year (0: all rows), over that year's rows."""
    if year == 0:
        return report_prevalence(typed_archive, terms)
    rows = typed_archive.where(year_range(F.col("report_date"), year))
    return rank_prevalence(_prevalence(rows, terms, F.lit(str(year))))


def prevalence_by_year(typed_archive: DataFrame, terms: DataFrame, years=None) -> DataFrame:
    """Prevalence of every term in each year, in one job; years default to those with dated rows."""
    dated = typed_archive.where(F.col("report_date").isNotNull()).withColumn("year", F.year("report_date"))
    if years is not None:
        years = sorted({int(y) for y in years})
        dated = dated.where(F.col("year").isin(years))
        year_list = F.array(*[F.lit(y) for y in years]) if years else F.array().cast("array<int>")
    else:
        year_list = dated.select(F.array_sort(F.collect_set("year"))).scalar()
    ids = compendium_ids(terms)
    tags = report_tags(dated.select("line_no", "year", *LIST_COLUMNS)
                       .withColumn("rk", F.struct("year", "line_no")), key="rk")
    mentioned = (tags.join(tag_term_map(tags, ids), "tag")
                 .select(F.col("rk.year").alias("year"), F.col("rk.line_no").alias("line_no"), "kind", "term_id")
                 .distinct())
    counts = mentioned.groupBy("year", "kind", "term_id").agg(F.count("*").alias("n"))
    totals = dated.groupBy("year").agg(F.count("*").alias("total"))
    grid = ids.select("kind", "term_id", F.explode(year_list).alias("year"))
    out = grid.join(totals, "year", "left").join(counts, ["year", "kind", "term_id"], "left")
    n = F.coalesce("n", F.lit(0))
    total = F.coalesce("total", F.lit(0))
    return out.select(
        F.col("year").cast("string").alias("period"), "kind", "term_id",
        n.cast("bigint").alias("n_reports"), total.cast("bigint").alias("total_reports"),
        percentage(n, total).alias("pct"),
    )


def tag_prevalence(table: DataFrame, terms: DataFrame) -> DataFrame:
    """Prevalence over a freshly built report table (one row per code)."""
    return rank_prevalence(_prevalence(table, terms, F.lit("Global"), key="code"))


def search_term_prevalence(typed_archive: DataFrame, term: str, year: int = 0, syntax: str = "literal") -> DataFrame:
    """One row: stored reports whose tag lists mention one search string, overall or in one year."""
    rows = typed_archive if year == 0 else typed_archive.where(year_range(F.col("report_date"), year))
    pattern = literal_pattern(F.lit(term)) if syntax == "literal" else regex_pattern(F.lit(term))
    if syntax not in ("literal", "regex"):
        raise ValueError(f"syntax must be 'literal' or 'regex', not {syntax!r}")
    tags = F.flatten(F.array(*[F.col(c) for c in LIST_COLUMNS]))
    hit = F.exists(tags, lambda t: F.regexp_like(t, pattern))
    agg = rows.agg(F.count_if(hit).alias("n"), F.count("*").alias("total"))
    return agg.select(
        F.lit(term).alias("term"), F.lit("Global" if year == 0 else str(year)).alias("period"),
        F.col("n").cast("bigint").alias("n_reports"), F.col("total").cast("bigint").alias("total_reports"),
        percentage(F.col("n"), F.col("total")).alias("pct"),
    )


def reports_with_term(typed_archive: DataFrame, term: str, syntax: str = "literal") -> DataFrame:
    """Stored rows whose tag lists mention the term."""
    pattern = literal_pattern(F.lit(term)) if syntax == "literal" else regex_pattern(F.lit(term))
    tags = F.flatten(F.array(*[F.col(c) for c in LIST_COLUMNS]))
    return typed_archive.where(F.exists(tags, lambda t: F.regexp_like(t, pattern))).select("line_no", "code")


def prevalence_by_matrix_year(typed_archive: DataFrame) -> DataFrame:
    """Share of each year's dated rows that list each matrix."""
    from reportlens.operators.tagging import MATRIX_ORDER

    dated = typed_archive.where(F.col("report_date").isNotNull()).select(F.year("report_date").alias("year"), "matrices")
    per = dated.groupBy("year").agg(
        F.count("*").alias("total"),
        *[F.count_if(F.array_contains("matrices", m)).alias(m) for m in MATRIX_ORDER],
    )
    stacked = per.select("year", "total", F.explode(F.array(*[
        F.struct(F.lit(m).alias("matrix"), F.col(m).alias("n")) for m in MATRIX_ORDER])).alias("s"))
    return stacked.select(
        F.col("year").cast("int").alias("year"), F.col("s.matrix").alias("matrix"),
        F.col("s.n").cast("bigint").alias("n_reports"), F.col("total").cast("bigint").alias("total_reports"),
        percentage(F.col("s.n"), F.col("total")).alias("pct"),
    )


def term_first_seen(typed_archive: DataFrame, terms: DataFrame) -> DataFrame:
    """First and last report date of every term mentioned by a dated row (children count for parents)."""
    dated = typed_archive.where(F.col("report_date").isNotNull())
    ids = compendium_ids(terms)
    tags = report_tags(dated.withColumn("rk", F.struct("line_no", "report_date", "code")), key="rk")
    mentioned = tags.join(tag_term_map(tags, ids), "tag").select("rk", "kind", "term_id").distinct()
    return mentioned.groupBy("kind", "term_id").agg(
        F.min("rk.report_date").alias("first_date"), F.max("rk.report_date").alias("last_date"),
        F.min(F.struct(F.col("rk.report_date"), F.col("rk.code"))).getField("code").alias("first_code"),
        F.count("*").alias("n_reports"),
    )


def approx_prevalence(typed_archive: DataFrame, terms: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct-code prevalence from HyperLogLog++ sketches: one pass, memory independent of the data.

    Each term's count is a mergeable sketch of report codes, aggregated partially
    on every task; ``rsd`` is the relative standard deviation of the estimate.
    Terms no row mentions get exactly 0.
    """
    ids = compendium_ids(terms)
    tags = report_tags(typed_archive.withColumn("rk", F.struct("line_no", "code")), key="rk")
    mentioned = tags.join(tag_term_map(tags, ids), "tag").select(F.col("rk.code").alias("code"), "kind", "term_id")
    counts = mentioned.groupBy("kind", "term_id").agg(F.approx_count_distinct("code", rsd).alias("n"))
    total = typed_archive.select(F.approx_count_distinct("code", rsd)).scalar()
    return rank_prevalence(ids.join(counts, ["kind", "term_id"], "left").select(
        "kind", "term_id", F.lit("Global").alias("period"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_reports"), total.cast("bigint").alias("total_reports"),
        percentage(F.coalesce("n", F.lit(0)), total).alias("pct"),
    ))


def _technique_set(table: DataFrame) -> "Column":
    return F.array_sort(F.array_distinct(F.concat(*[F.col(c) for c in LIST_COLUMNS if c.startswith("techniques_")])))


def term_cooccurrence(table: DataFrame) -> DataFrame:
    """Reports in which two techniques are tagged together, per unordered pair.

    Each task counts the pairs of its own reports in memory and emits one
    partial count per distinct pair, so what is shuffled is bounded by the
    dictionary (at most D*(D-1)/2 rows per task for D techniques), not by the
    number of reports; a final sum per pair follows. No pair rows are
    produced per report, and no join of the tag table with itself.
    """
    sets = table.select(_technique_set(table).alias("ids")).where(F.size("ids") > 1)
    partial = sets.mapInPandas(_count_pairs, "term_a string, term_b string, n long")
    return partial.groupBy("term_a", "term_b").agg(F.sum("n").cast("bigint").alias("n_reports"))


# Pending pair codes per task before they are reduced to (code, count).
_PAIR_FLUSH = 4_000_000


def _reduce_pairs(codes, counts):
    import numpy as np

    unique, inverse = np.unique(codes, return_inverse=True)
    return unique, np.bincount(inverse, weights=counts, minlength=len(unique)).astype(np.int64)


def _count_pairs(batches):
    """Partial pair counts of one partition's sorted technique sets."""
    import numpy as np
    import pandas as pd

    index: dict[str, int] = {}
    acc_codes = np.empty(0, dtype=np.int64)
    acc_counts = np.empty(0, dtype=np.int64)
    pending, n_pending = [], 0
    triangles = {}

    def flush():
        nonlocal acc_codes, acc_counts, pending, n_pending
        if pending:
            new = np.concatenate(pending)
            acc_codes, acc_counts = _reduce_pairs(np.concatenate([acc_codes, new]),
                                                  np.concatenate([acc_counts, np.ones(len(new), dtype=np.int64)]))
            pending, n_pending = [], 0

    for pdf in batches:
        for ids in pdf["ids"]:
            k = len(ids)
            idx = np.fromiter((index.setdefault(t, len(index)) for t in ids), dtype=np.int64, count=k)
            if k not in triangles:
                triangles[k] = np.triu_indices(k, 1)
            i, j = triangles[k]
            # Sets are sorted, so the element at i precedes the one at j.
            pending.append((idx[i] << 32) | idx[j])
            n_pending += len(i)
            if n_pending >= _PAIR_FLUSH:
                flush()
    flush()
    names = np.array(list(index), dtype=object)
    yield pd.DataFrame({"term_a": names[acc_codes >> 32] if len(acc_codes) else [],
                        "term_b": names[acc_codes & 0xFFFFFFFF] if len(acc_codes) else [],
                        "n": acc_counts})


def untagged_reports(table: DataFrame) -> DataFrame:
    """Report rows with no tag at all, and whether they got no matrix or no term within their matrices."""
    no_tags = F.size(F.flatten(F.array(*[F.col(c) for c in LIST_COLUMNS]))) == 0
    return table.where(no_tags).select(
        "code", F.when(F.size("matrices") == 0, "no matrix").otherwise("no term in inferred matrices").alias("reason"))


def tactic_technique_profile(table: DataFrame) -> DataFrame:
    """Per report and inferred matrix: tactic, technique and sub-technique counts."""
    from reportlens.operators.tagging import MATRIX_ORDER

    per = table.select("code", F.explode(F.array(*[
        F.struct(F.lit(m).alias("matrix"), F.col(f"tactics_{m}").alias("t"), F.col(f"techniques_{m}").alias("s"))
        for m in MATRIX_ORDER])).alias("x"), "matrices")
    return per.where(F.array_contains("matrices", F.col("x.matrix"))).select(
        "code", F.col("x.matrix").alias("matrix"),
        F.size("x.t").cast("int").alias("n_tactics"), F.size("x.s").cast("int").alias("n_techniques"),
        F.size(F.filter("x.s", lambda t: t.contains("."))).cast("int").alias("n_subtechniques"),
    )


def matrix_of_terms_in_reports(terms: DataFrame, tags: DataFrame) -> DataFrame:
    """Per matrix and kind: dictionary terms, those some report is tagged with, and the share used."""
    all_terms = terms.groupBy("matrix", "kind").agg(F.count_distinct("term_id").alias("n_terms"))
    used = tags.groupBy("matrix", "kind").agg(F.count_distinct("term_id").alias("n_used"))
    j = all_terms.join(used, ["matrix", "kind"], "left")
    n_used = F.coalesce("n_used", F.lit(0))
    return j.select("matrix", "kind", F.col("n_terms").cast("bigint").alias("n_terms"),
                    n_used.cast("bigint").alias("n_used"), percentage(n_used, F.col("n_terms")).alias("pct_used"))


# DuckDB statements of the archive prevalence results, used as test oracles.
# They test every (tag, term) pair with a regular expression instead of the
# token join above.
from reportlens.operators.dictionary import DICTIONARY_CTE as _DICTIONARY
from reportlens.sources.archive import TYPED_ARCHIVE_CTE as _TYPED

# A tag mentions an ID when, after every occurrence of the ID is replaced by a
# marker character, some marker stands between non-word characters or the ends.
_MENTION = (r"contains(t.tag, i.term_id) AND regexp_matches(replace(t.tag, i.term_id, chr(1)),"
            r" '(^|[^\pL\pN_\x01])\x01($|[^\pL\pN_\x01])')")
_TAGS = """
ids AS MATERIALIZED (SELECT DISTINCT kind, term_id FROM dictionary),
row_tags AS (
  SELECT DISTINCT line_no, tag FROM (
    SELECT line_no, unnest(tactics_enterprise || tactics_ics || tactics_mobile
                           || techniques_enterprise || techniques_ics || techniques_mobile) AS tag
    FROM rows)
),
distinct_tags AS MATERIALIZED (SELECT DISTINCT tag FROM row_tags),
tag_ids AS MATERIALIZED (SELECT t.tag, i.kind, i.term_id FROM distinct_tags t JOIN ids i ON """ + _MENTION + """),
mentions AS (SELECT DISTINCT t.line_no, m.kind, m.term_id FROM row_tags t JOIN tag_ids m USING (tag))"""


def prevalence_sql_over(ctes: str, rows_sql: str, period: str) -> str:
    """Prevalence of every dictionary term over the rows ``rows_sql`` selects (``line_no`` and the six lists).

    ``ctes`` must define ``dictionary`` and whatever ``rows_sql`` reads.
    """
    return ("WITH " + ctes + ",\nrows AS (" + rows_sql + ")," + _TAGS + """,
counts AS (SELECT kind, term_id, count(*) AS n FROM mentions GROUP BY ALL),
total AS (SELECT count(*) AS n FROM rows)
SELECT i.kind, i.term_id, '""" + period + """' AS period, coalesce(c.n, 0) AS n_reports, total.n AS total_reports,
       CASE WHEN total.n > 0 THEN coalesce(c.n, 0)::DOUBLE / total.n * 100 END AS pct
FROM ids i LEFT JOIN counts c USING (kind, term_id) CROSS JOIN total
""")


def _prevalence_sql(row_filter: str, period: str) -> str:
    return prevalence_sql_over(_DICTIONARY + "," + _TYPED, "SELECT * FROM typed_archive WHERE " + row_filter, period)


REPORT_PREVALENCE_SQL = _prevalence_sql("true", "Global")
REPORT_PREVALENCE_2024_SQL = _prevalence_sql("year(report_date) = 2024", "2024")

PREVALENCE_BY_YEAR_SQL = "WITH " + _DICTIONARY + "," + _TYPED + """,
rows AS (SELECT * FROM typed_archive WHERE report_date IS NOT NULL),""" + _TAGS + """,
years AS (SELECT year(report_date) AS year, count(*) AS total FROM rows GROUP BY ALL),
counts AS (
  SELECT year(r.report_date) AS year, m.kind, m.term_id, count(*) AS n
  FROM mentions m JOIN rows r USING (line_no) GROUP BY ALL
)
SELECT CAST(y.year AS VARCHAR) AS period, i.kind, i.term_id, coalesce(c.n, 0) AS n_reports, y.total AS total_reports,
       coalesce(c.n, 0)::DOUBLE / y.total * 100 AS pct
FROM ids i CROSS JOIN years y LEFT JOIN counts c ON c.year = y.year AND c.kind = i.kind AND c.term_id = i.term_id
"""

TERM_FIRST_SEEN_SQL = "WITH " + _DICTIONARY + "," + _TYPED + """,
rows AS (SELECT * FROM typed_archive WHERE report_date IS NOT NULL),""" + _TAGS + """
SELECT m.kind, m.term_id, min(r.report_date) AS first_date, max(r.report_date) AS last_date,
       arg_min(r.code, (r.report_date, r.code)) AS first_code, count(*) AS n_reports
FROM mentions m JOIN rows r USING (line_no) GROUP BY ALL
"""

PREVALENCE_BY_MATRIX_YEAR_SQL = "WITH " + _TYPED + """,
years AS (SELECT year(report_date) AS year, count(*) AS total FROM typed_archive WHERE report_date IS NOT NULL GROUP BY ALL),
m AS (SELECT unnest(['enterprise', 'ics', 'mobile']) AS matrix)
SELECT CAST(y.year AS INTEGER) AS year, m.matrix,
       (SELECT count(*) FROM typed_archive a WHERE year(a.report_date) = y.year AND list_contains(a.matrices, m.matrix)) AS n_reports,
       y.total AS total_reports,
       (SELECT count(*) FROM typed_archive a WHERE year(a.report_date) = y.year AND list_contains(a.matrices, m.matrix))::DOUBLE
         / y.total * 100 AS pct
FROM years y CROSS JOIN m
"""

_ALL_TAGS = ("tactics_enterprise || tactics_ics || tactics_mobile || techniques_enterprise || techniques_ics"
             " || techniques_mobile")
REPORTS_WITH_T6001_SQL = "WITH " + _TYPED + r"""
SELECT line_no, code FROM typed_archive
WHERE len(list_filter(""" + _ALL_TAGS + r""", lambda t: regexp_matches(t, '(^|[^\pL\pN_])T6001($|[^\pL\pN_])'))) > 0
"""

SEARCH_T6001_PREVALENCE_SQL = "WITH " + _TYPED + r"""
SELECT 'T6001' AS term, 'Global' AS period,
       count(*) FILTER (WHERE len(list_filter(""" + _ALL_TAGS + r""",
                 lambda t: regexp_matches(t, '(^|[^\pL\pN_])T6001($|[^\pL\pN_])'))) > 0) AS n_reports,
       count(*) AS total_reports,
       count(*) FILTER (WHERE len(list_filter(""" + _ALL_TAGS + r""",
                 lambda t: regexp_matches(t, '(^|[^\pL\pN_])T6001($|[^\pL\pN_])'))) > 0)::DOUBLE / count(*) * 100 AS pct
FROM typed_archive
"""

ARCHIVE_UNKNOWN_IDS_SQL = "WITH " + _DICTIONARY + "," + _TYPED + """,
stacked AS (
  SELECT line_no, s.col AS "column", s.kind, s.matrix, unnest(s.ids) AS term_id FROM (
    SELECT line_no, unnest([
      {'col': 'tactics_enterprise', 'kind': 'tactic', 'matrix': 'enterprise', 'ids': tactics_enterprise},
      {'col': 'tactics_ics', 'kind': 'tactic', 'matrix': 'ics', 'ids': tactics_ics},
      {'col': 'tactics_mobile', 'kind': 'tactic', 'matrix': 'mobile', 'ids': tactics_mobile},
      {'col': 'techniques_enterprise', 'kind': 'technique', 'matrix': 'enterprise', 'ids': techniques_enterprise},
      {'col': 'techniques_ics', 'kind': 'technique', 'matrix': 'ics', 'ids': techniques_ics},
      {'col': 'techniques_mobile', 'kind': 'technique', 'matrix': 'mobile', 'ids': techniques_mobile}]) AS s
    FROM typed_archive)
)
SELECT "column", term_id, count(DISTINCT line_no) AS n_reports FROM stacked s
WHERE NOT EXISTS (SELECT 1 FROM dictionary d WHERE d.matrix = s.matrix AND d.kind = s.kind AND d.term_id = s.term_id)
GROUP BY ALL
"""

# tag_prevalence over freshly tagged reports: a report counts for a term when one
# of its tags equals the term's ID or has it as the part before its first '.'.
from reportlens.operators.tagging import TAGGING_CTE as _TAGGING

TAG_PREVALENCE_SQL = "WITH " + _TAGGING + """,
ids AS (SELECT DISTINCT kind, term_id FROM dictionary),
tagged AS (SELECT DISTINCT code, term_id AS tag FROM tags),
expanded AS (SELECT code, tag AS id FROM tagged UNION SELECT code, split_part(tag, '.', 1) FROM tagged),
counts AS (SELECT i.kind, i.term_id, count(DISTINCT e.code) AS n FROM ids i JOIN expanded e ON e.id = i.term_id GROUP BY ALL),
total AS (SELECT count(*) AS n FROM latest_pages)
SELECT i.kind, i.term_id, 'Global' AS period, coalesce(c.n, 0) AS n_reports, total.n AS total_reports,
       coalesce(c.n, 0)::DOUBLE / total.n * 100 AS pct
FROM ids i LEFT JOIN counts c USING (kind, term_id) CROSS JOIN total
"""

MATCH_MODE_COMPARISON_SQL = "WITH " + _TAGGING + """,
per AS (SELECT code, matrix, kind, ord, bool_or(via = 'id') AS i, bool_or(via = 'name') AS n FROM hits GROUP BY ALL)
SELECT d.matrix, d.kind, d.ord, d.term_id,
       count(p.code) FILTER (WHERE p.i AND NOT p.n) AS by_id_only,
       count(p.code) FILTER (WHERE p.n AND NOT p.i) AS by_name_only,
       count(p.code) FILTER (WHERE p.i AND p.n) AS by_both
FROM dictionary d LEFT JOIN per p USING (matrix, kind, ord) GROUP BY ALL
"""

MATRIX_OF_TERMS_IN_REPORTS_SQL = "WITH " + _TAGGING + """,
used AS (SELECT matrix, kind, count(DISTINCT term_id) AS n FROM tags GROUP BY ALL)
SELECT d.matrix, d.kind, count(DISTINCT d.term_id) AS n_terms, coalesce(any_value(u.n), 0) AS n_used,
       coalesce(any_value(u.n), 0)::DOUBLE / count(DISTINCT d.term_id) * 100 AS pct_used
FROM dictionary d LEFT JOIN used u USING (matrix, kind) GROUP BY d.matrix, d.kind
"""

UNTAGGED_REPORTS_SQL = "WITH " + _TAGGING + """
SELECT l.code, CASE WHEN NOT EXISTS (SELECT 1 FROM inferred i WHERE i.code = l.code) THEN 'no matrix'
                    ELSE 'no term in inferred matrices' END AS reason
FROM latest_pages l WHERE NOT EXISTS (SELECT 1 FROM tags t WHERE t.code = l.code)
"""

TACTIC_TECHNIQUE_PROFILE_SQL = "WITH " + _TAGGING + """
SELECT i.code, i.matrix,
  CAST((SELECT count(*) FROM tags t WHERE t.code = i.code AND t.matrix = i.matrix AND t.kind = 'tactic') AS INTEGER)
    AS n_tactics,
  CAST((SELECT count(*) FROM tags t WHERE t.code = i.code AND t.matrix = i.matrix AND t.kind = 'technique') AS INTEGER)
    AS n_techniques,
  CAST((SELECT count(*) FROM tags t WHERE t.code = i.code AND t.matrix = i.matrix AND t.kind = 'technique'
        AND contains(t.term_id, '.')) AS INTEGER) AS n_subtechniques
FROM inferred i
"""

TERM_COOCCURRENCE_SQL = "WITH " + _TAGGING + """,
technique_sets AS (SELECT DISTINCT code, term_id FROM tags WHERE kind = 'technique')
SELECT a.term_id AS term_a, b.term_id AS term_b, count(*) AS n_reports
FROM technique_sets a JOIN technique_sets b ON a.code = b.code AND a.term_id < b.term_id GROUP BY ALL
"""
