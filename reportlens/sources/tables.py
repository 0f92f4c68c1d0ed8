"""Explicit schemas for the stored input tables, and a reader that enforces them.

Every read names its schema, so a changed file fails loudly instead of being
silently re-inferred, and Parquet column pruning works from the first scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampType()

ATTACK_OBJECTS = T.StructType([
    T.StructField("stix_id", _S),
    T.StructField("bundle", _S),
    T.StructField("ord", T.IntegerType()),
    T.StructField("type", _S),
    T.StructField("name", _S),
    T.StructField("created", _TS),
    T.StructField("modified", _TS),
    T.StructField("revoked", T.BooleanType()),
    T.StructField("deprecated", T.BooleanType()),
    T.StructField("is_subtechnique", T.BooleanType()),
    T.StructField("external_references", T.ArrayType(T.StructType([
        T.StructField("source_name", _S),
        T.StructField("external_id", _S),
        T.StructField("url", _S),
    ]))),
    T.StructField("kill_chain_phases", T.ArrayType(T.StructType([
        T.StructField("kill_chain_name", _S),
        T.StructField("phase_name", _S),
    ]))),
    T.StructField("tactic_refs", T.ArrayType(_S)),
    T.StructField("description", _S),
])

USER_TERMS = T.StructType([
    T.StructField("file_name", _S),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("id_text", _S),
    T.StructField("name_text", _S),
])

ADVISORY_PAGES = T.StructType([
    T.StructField("fetch_seq", T.LongType()),
    T.StructField("crawl_id", T.IntegerType()),
    T.StructField("url", _S),
    T.StructField("fetched_at", _TS),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", _S),
])

LISTING_PAGES = T.StructType([
    T.StructField("fetch_seq", T.LongType()),
    T.StructField("crawl_id", T.IntegerType()),
    T.StructField("url", _S),
    T.StructField("fetched_at", _TS),
    T.StructField("html", _S),
])

REPORT_FILES = T.StructType([
    T.StructField("file_path", _S),
    T.StructField("modified_at", _TS),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content", _S),
])

PDF_PAGES = T.StructType([
    T.StructField("file_path", _S),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("text", _S),
    T.StructField("extract_error", _S),
])

LAYER_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", _TS),
    T.StructField("layer_name", _S),
    T.StructField("matrix", _S),
    T.StructField("color_r", T.IntegerType()),
    T.StructField("color_g", T.IntegerType()),
    T.StructField("color_b", T.IntegerType()),
    T.StructField("inputs", T.ArrayType(_S)),
])

# The stored report table as the text of its ';' file: every field a string.
ARCHIVE_TEXT_COLUMNS = [
    "code", "title", "date_text", "url", "matrix_text",
    "tactics_enterprise", "tactics_ics", "tactics_mobile",
    "techniques_enterprise", "techniques_ics", "techniques_mobile",
    "layer_enterprise", "layer_ics", "layer_mobile",
]
REPORT_ARCHIVE = T.StructType(
    [T.StructField("line_no", T.LongType())]
    + [T.StructField(c, _S) for c in ARCHIVE_TEXT_COLUMNS]
)

LAYER_FILES = T.StructType([
    T.StructField("file_name", _S),
    T.StructField("written_at", _TS),
    T.StructField("json_text", _S),
])

ATTACK_RELATIONSHIPS = T.StructType([
    T.StructField("relationship_id", _S),
    T.StructField("bundle", _S),
    T.StructField("relationship_type", _S),
    T.StructField("source_ref", _S),
    T.StructField("target_ref", _S),
    T.StructField("created", _TS),
    T.StructField("modified", _TS),
    T.StructField("revoked", T.BooleanType()),
    T.StructField("description", _S),
])

TAXONOMY_FILES = T.StructType([
    T.StructField("file_name", _S),
    T.StructField("bundle", _S),
    T.StructField("release_no", T.IntegerType()),
    T.StructField("released_at", _TS),
    T.StructField("json_text", _S),
])

SCHEMAS = {
    "attack_objects": ATTACK_OBJECTS,
    "user_terms": USER_TERMS,
    "advisory_pages": ADVISORY_PAGES,
    "listing_pages": LISTING_PAGES,
    "report_files": REPORT_FILES,
    "pdf_pages": PDF_PAGES,
    "layer_requests": LAYER_REQUESTS,
    "report_archive": REPORT_ARCHIVE,
    "layer_files": LAYER_FILES,
    "attack_relationships": ATTACK_RELATIONSHIPS,
    "taxonomy_files": TAXONOMY_FILES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
