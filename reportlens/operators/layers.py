"""Navigator layers from tags, layer requests over mixed inputs, and checks of stored layer files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportlens.functions.layers import (
    DEFAULT_COLOR, DEFAULT_LAYER_NAME, color_error, domain_of, hex_color, layer_json, layer_json_sql, platforms_of,
)
from reportlens.operators.tagging import MATRIX_ORDER

from reportlens.functions.layers import empty_strings


def report_layers(tags: DataFrame, color: str = DEFAULT_COLOR) -> DataFrame:
    """One layer per (report, matrix) with at least one technique tag; tactics alone give none."""
    per = (tags.where(F.col("kind") == "technique").groupBy("code", "matrix")
           .agg(F.array_sort(F.collect_set("term_id")).alias("technique_ids")))
    name = F.concat_ws("-", F.col("code"), F.col("matrix"))
    return per.select(
        "code", "matrix", name.alias("layer_name"), "technique_ids",
        layer_json(name, F.col("matrix"), F.col("technique_ids"), F.lit(color)).alias("layer_json"),
    )


def corpus_layer(hits: DataFrame, matrix: str = "enterprise", name: str = DEFAULT_LAYER_NAME,
                 color: str = DEFAULT_COLOR) -> DataFrame:
    """One layer of every technique of the matrix mentioned anywhere; produced even when empty."""
    ids = (hits.where((F.col("kind") == "technique") & (F.col("matrix") == matrix))
           .agg(F.array_sort(F.collect_set("term_id")).alias("technique_ids")))
    return ids.select(
        F.lit(name).alias("layer_name"), F.lit(matrix).alias("matrix"), "technique_ids",
        layer_json(F.lit(name), F.lit(matrix), F.col("technique_ids"), F.lit(color)).alias("layer_json"),
    )


def prevalence_heatmap_layer(prevalence: DataFrame, terms: DataFrame) -> DataFrame:
    """One layer per matrix of the techniques that reports mention, scored by the number of those reports.

    A matrix without any such technique gets an empty layer.
    """
    counted = prevalence.where((F.col("kind") == "technique") & (F.col("n_reports") > 0)).select("term_id", "n_reports")
    scored = (terms.where(F.col("kind") == "technique").select("matrix", "term_id").distinct().join(counted, "term_id")
              .groupBy("matrix").agg(F.array_sort(F.collect_list(F.struct("term_id", "n_reports"))).alias("found")))
    matrices = terms.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, MATRIX_ORDER))).alias("matrix"))
    filled = matrices.join(scored, "matrix", "left").select(
        "matrix", F.concat(F.lit("prevalence-"), F.col("matrix")).alias("layer_name"),
        F.coalesce("found.term_id", empty_strings()).alias("technique_ids"),
        F.coalesce("found.n_reports", F.array().cast("array<bigint>")).alias("scores"))
    document = layer_json(F.col("layer_name"), F.col("matrix"), F.col("technique_ids"), F.lit(""), F.col("scores"))
    return filled.withColumn("layer_json", document)


def validate_layer_requests(requests: DataFrame) -> DataFrame:
    """Normalised options of each request: matrix, domain, platforms, name, colour, and the first error."""
    matrix = F.coalesce(F.lower(F.trim(F.col("matrix"))), F.lit("enterprise"))
    error = (F.when(~matrix.isin(*MATRIX_ORDER), "bad matrix")
             .when(color_error(F.col("color_r"), F.col("color_g"), F.col("color_b")), "bad color")
             .when(F.size("inputs") == 0, "no inputs"))
    ok = error.isNull()
    return requests.select(
        "request_id",
        F.coalesce("layer_name", F.lit(DEFAULT_LAYER_NAME)).alias("layer_name"),
        matrix.alias("matrix"),
        F.when(ok, domain_of(matrix)).alias("domain"),
        F.when(ok, platforms_of(matrix)).alias("platforms"),
        F.when(ok, hex_color(F.col("color_r"), F.col("color_g"), F.col("color_b"))).alias("color"),
        error.alias("error"),
    )


def classify_location(location) -> "F.Column":
    """url if it has a scheme, '://' and a host; else text or pdf by the last segment's extension; else unknown."""
    last_segment = F.regexp_extract(location, r"([^/\\]*)$", 1)
    ext = F.lower(F.regexp_extract(last_segment, r"\.([^.]*)$", 1))
    is_url = location.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#\s]+")
    return (F.when(is_url, "url").when(ext == "txt", "text").when(ext == "pdf", "pdf").otherwise("unknown"))


def request_inputs(requests: DataFrame) -> DataFrame:
    """One row per input location of each request, with its position and kind."""
    return requests.select("request_id", F.posexplode("inputs").alias("position", "location")).select(
        "request_id", F.col("position").cast("int").alias("position"), "location",
        classify_location(F.col("location")).alias("kind"))


def classify_sources(requests: DataFrame, pages: DataFrame, report_files: DataFrame, pdf_pages: DataFrame) -> DataFrame:
    """Every input of every request labelled url, text, pdf or unknown, and whether it can be loaded."""
    inputs = request_inputs(requests)
    loadable = (
        pages.where(F.col("status") == 200).select(F.col("url").alias("location"), F.lit("url").alias("kind"))
        .unionByName(report_files.select(F.col("file_path").alias("location"), F.lit("text").alias("kind")))
        .unionByName(pdf_pages.where(F.col("text").isNotNull())
                     .select(F.col("file_path").alias("location"), F.lit("pdf").alias("kind")))
        .distinct().withColumn("loadable", F.lit(True))
    )
    return inputs.join(loadable, ["location", "kind"], "left").select(
        "request_id", "position", "location", "kind", F.coalesce("loadable", F.lit(False)).alias("loadable"))


def stale_layer_files(read_layers: DataFrame, typed_archive: DataFrame) -> DataFrame:
    """Stored layer files no report row accounts for: invalid, without code, or without a report layer."""
    has_layer = typed_archive.select("code", F.explode(F.array(*[
        F.struct(F.lit(m).alias("matrix"), F.col(f"layer_{m}").isNotNull().alias("present")) for m in MATRIX_ORDER
    ])).alias("s")).groupBy("code", F.col("s.matrix").alias("matrix")).agg(
        F.min("s.present").alias("all_present"))
    j = read_layers.join(has_layer, ["code", "matrix"], "left")
    reason = (F.when(~F.col("valid"), "invalid json").when(F.col("code").isNull(), "no code")
              .when(F.col("all_present").isNull() | ~F.col("all_present"), "no report"))
    return j.select("file_name", reason.alias("reason")).where(F.col("reason").isNotNull())


def layer_tag_consistency(read_layers: DataFrame, typed_archive: DataFrame) -> DataFrame:
    """Each valid stored layer against the technique list of its report's last stored row."""
    from reportlens.operators.table import latest_archive_rows

    latest = latest_archive_rows(typed_archive).select("code", F.explode(F.array(*[
        F.struct(F.lit(m).alias("matrix"), F.col(f"techniques_{m}").alias("ids")) for m in MATRIX_ORDER
    ])).alias("s")).select("code", "s.matrix", F.array_sort(F.array_distinct("s.ids")).alias("listed"))
    files = read_layers.where(F.col("valid") & F.col("code").isNotNull() & F.col("matrix").isNotNull())
    j = files.join(latest, ["code", "matrix"], "inner")
    missing = F.array_sort(F.array_except("listed", F.coalesce("technique_ids", empty_strings())))
    extra = F.array_sort(F.array_except(F.coalesce("technique_ids", empty_strings()), "listed"))
    return j.select("file_name", "code", "matrix", missing.alias("missing"), extra.alias("extra"),
                    ((F.size(missing) == 0) & (F.size(extra) == 0)).alias("consistent"))


def match_raw_html_layers(parsed: DataFrame, pages: DataFrame, terms: DataFrame, inferred: DataFrame,
                          tag_layers: DataFrame) -> DataFrame:
    """Technique lists from pattern matching on each report's raw HTML, compared with the tag-based layers."""
    from reportlens.operators.dictionary import select_terms
    from reportlens.operators.matching import regex_term_hits
    from reportlens.sources.pages import latest_per_code

    latest = latest_per_code(parsed).select("code", "fetch_seq")
    raw = latest.join(pages.select("fetch_seq", F.col("html").alias("text")), "fetch_seq").select("code", "text")
    hits = regex_term_hits(raw, select_terms(terms, kinds=["technique"]))
    gated = hits.select("code", "matrix", "term_id").join(inferred.select("code", "matrix"), ["code", "matrix"], "left_semi")
    per = gated.groupBy("code", "matrix").agg(F.array_sort(F.collect_set("term_id")).alias("technique_ids"))
    j = per.join(tag_layers.select("code", "matrix", F.col("technique_ids").alias("tag_ids")), ["code", "matrix"], "left")
    return j.select("code", "matrix", "technique_ids",
                    (F.col("tag_ids").isNull() | (F.col("tag_ids") != F.col("technique_ids"))).alias("differs"))


# DuckDB statements of two results above, used as test oracles.
def _platform_cases() -> str:
    from reportlens.functions.layers import PLATFORMS

    return " ".join(
        f"WHEN '{m}' THEN [" + ", ".join("'" + p + "'" for p in names) + "]" for m, names in PLATFORMS.items())


VALIDATE_LAYER_REQUESTS_SQL = """
WITH r AS (
  SELECT request_id, coalesce(layer_name, 'layer') AS layer_name, coalesce(lower(trim(matrix)), 'enterprise') AS matrix,
         color_r, color_g, color_b, inputs,
         color_r IS NULL AND color_g IS NULL AND color_b IS NULL AS no_color
  FROM layer_requests
), e AS (
  SELECT *, CASE
      WHEN matrix NOT IN ('enterprise', 'ics', 'mobile') THEN 'bad matrix'
      WHEN NOT no_color AND (color_r IS NULL OR color_g IS NULL OR color_b IS NULL
                             OR least(color_r, color_g, color_b) < 0 OR greatest(color_r, color_g, color_b) > 255)
        THEN 'bad color'
      WHEN len(inputs) = 0 THEN 'no inputs' END AS error
  FROM r
)
SELECT request_id, layer_name, matrix,
       CASE WHEN error IS NULL THEN matrix || '-attack' END AS domain,
       CASE WHEN error IS NULL THEN CASE matrix """ + _platform_cases() + """ END END AS platforms,
       CASE WHEN error IS NULL THEN CASE WHEN no_color THEN '#FFFF00'
            ELSE '#' || upper(printf('%02x%02x%02x', color_r, color_g, color_b)) END END AS color,
       error
FROM e
"""

CLASSIFY_SOURCES_SQL = r"""
WITH i AS (
  SELECT request_id, CAST(p - 1 AS INTEGER) AS position, inputs[p] AS location
  FROM (SELECT request_id, inputs, unnest(range(1, len(inputs) + 1)) AS p FROM layer_requests)
), k AS (
  SELECT *, string_split(location, '/')[-1] AS segment FROM i
), c AS (
  SELECT request_id, position, location, CASE
      WHEN regexp_matches(location, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#\s]+') THEN 'url'
      WHEN contains(segment, '.') AND lower(string_split(segment, '.')[-1]) = 'txt' THEN 'text'
      WHEN contains(segment, '.') AND lower(string_split(segment, '.')[-1]) = 'pdf' THEN 'pdf'
      ELSE 'unknown' END AS kind
  FROM k
)
SELECT request_id, position, location, kind, CASE kind
    WHEN 'url' THEN EXISTS (SELECT 1 FROM advisory_pages a WHERE a.status = 200 AND a.url = c.location)
    WHEN 'text' THEN EXISTS (SELECT 1 FROM report_files f WHERE f.file_path = c.location)
    WHEN 'pdf' THEN EXISTS (SELECT 1 FROM pdf_pages d WHERE d.file_path = c.location AND d.text IS NOT NULL)
    ELSE false END AS loadable
FROM c
"""


from reportlens.sources.archive import TYPED_ARCHIVE_CTE as _TYPED
from reportlens.sources.layer_files import READ_LAYER_FILES_CTE as _READ_LAYERS

STALE_LAYER_FILES_SQL = "WITH " + _READ_LAYERS + """,
reasons AS (
  SELECT file_name, CASE
    WHEN NOT valid THEN 'invalid json'
    WHEN code IS NULL THEN 'no code'
    WHEN NOT EXISTS (SELECT 1 FROM report_archive a WHERE a.code = f.code)
      OR EXISTS (SELECT 1 FROM report_archive a WHERE a.code = f.code AND coalesce(CASE f.matrix
           WHEN 'enterprise' THEN a.layer_enterprise WHEN 'ics' THEN a.layer_ics WHEN 'mobile' THEN a.layer_mobile END, '') = '')
      THEN 'no report' END AS reason
  FROM read_layer_files f
)
SELECT file_name, reason FROM reasons WHERE reason IS NOT NULL
"""

LAYER_TAG_CONSISTENCY_SQL = "WITH " + _READ_LAYERS + "," + _TYPED + """,
latest AS (SELECT * FROM typed_archive QUALIFY row_number() OVER (PARTITION BY code ORDER BY line_no DESC) = 1),
pairs AS (
  SELECT f.file_name, f.code, f.matrix, coalesce(f.technique_ids, []) AS ids,
         CASE f.matrix WHEN 'enterprise' THEN a.techniques_enterprise WHEN 'ics' THEN a.techniques_ics
                       ELSE a.techniques_mobile END AS listed
  FROM read_layer_files f JOIN latest a ON a.code = f.code
  WHERE f.valid AND f.matrix IN ('enterprise', 'ics', 'mobile')
)
SELECT file_name, code, matrix,
       list_sort(list_distinct(list_filter(listed, lambda x: NOT list_contains(ids, x)))) AS missing,
       list_sort(list_distinct(list_filter(ids, lambda x: NOT list_contains(listed, x)))) AS extra,
       len(list_filter(listed, lambda x: NOT list_contains(ids, x))) = 0
         AND len(list_filter(ids, lambda x: NOT list_contains(listed, x))) = 0 AS consistent
FROM pairs
"""

from reportlens.functions.layers import layer_json_sql as _layer_json
from reportlens.operators.tagging import TAGGING_CTE as _TAGGING

REPORT_LAYERS_SQL = "WITH " + _TAGGING + """,
per AS (SELECT code, matrix, list_sort(list(DISTINCT term_id)) AS ids FROM tags WHERE kind = 'technique' GROUP BY ALL)
SELECT code, matrix, code || '-' || matrix AS layer_name, ids AS technique_ids,
       """ + _layer_json("code || '-' || matrix", "matrix", "ids", "'#FFFF00'") + """ AS layer_json
FROM per
"""

CORPUS_LAYER_SQL = "WITH " + _TAGGING + """,
ids AS (SELECT coalesce(list_sort(list(DISTINCT term_id)), []::VARCHAR[]) AS ids FROM hits
        WHERE kind = 'technique' AND matrix = 'enterprise')
SELECT 'layer' AS layer_name, 'enterprise' AS matrix, ids AS technique_ids,
       """ + _layer_json("'layer'", "'enterprise'", "ids", "'#FFFF00'") + """ AS layer_json
FROM ids
"""

WRITE_LAYER_FILES_SQL = "SELECT layer_name || '.json' AS file_name, layer_json AS json_text FROM (" + REPORT_LAYERS_SQL + ")"

ATTACH_LAYERS_SQL = "WITH " + _TAGGING + """,
per AS (SELECT code, matrix, list_sort(list(DISTINCT term_id)) AS ids FROM tags WHERE kind = 'technique' GROUP BY ALL),
docs AS (SELECT code, matrix, """ + _layer_json("code || '-' || matrix", "matrix", "ids", "'#FFFF00'") + """ AS doc FROM per)
SELECT l.code,
       (SELECT doc FROM docs d WHERE d.code = l.code AND d.matrix = 'enterprise') AS layer_enterprise,
       (SELECT doc FROM docs d WHERE d.code = l.code AND d.matrix = 'ics') AS layer_ics,
       (SELECT doc FROM docs d WHERE d.code = l.code AND d.matrix = 'mobile') AS layer_mobile
FROM latest_pages l
"""


# DuckDB statement of prevalence_heatmap_layer over the stored table, a test oracle.
from reportlens.operators.dictionary import DICTIONARY_CTE as _TERMS
from reportlens.operators.prevalence import REPORT_PREVALENCE_SQL as _SHARES

PREVALENCE_HEATMAP_LAYER_SQL = "WITH " + _TERMS + """,
shares AS (""" + _SHARES + """),
scored AS (
  SELECT matrix, list(term_id ORDER BY term_id) AS technique_ids, list(n_reports ORDER BY term_id) AS scores
  FROM (SELECT DISTINCT matrix, kind, term_id FROM dictionary) JOIN shares USING (kind, term_id)
  WHERE kind = 'technique' AND n_reports > 0 GROUP BY matrix
),
filled AS (
  SELECT matrix, 'prevalence-' || matrix AS layer_name, coalesce(technique_ids, []) AS technique_ids, coalesce(scores, []) AS scores
  FROM (SELECT unnest(['enterprise', 'ics', 'mobile']) AS matrix) LEFT JOIN scored USING (matrix)
)
SELECT *, """ + layer_json_sql("layer_name", "matrix", "technique_ids", "''", "scores") + """ AS layer_json FROM filled
"""
