"""Downloaded taxonomy bundles: JSON documents of any release as dictionary entries.

Every document is read by itself, as if it were the only bundle. Its objects
become rows, so one large document is parsed once and everything after that
is spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportlens.operators.dictionary import build_attack_dictionary
from reportlens.sources.layer_files import is_json_object
from reportlens.sources.stix import MATRIX_TYPE, TERM_TYPES, matrix_of_bundle, stix_quarantine

OBJECT = """id string, type string, name string, modified timestamp, revoked boolean,
external_references array<struct<source_name:string,external_id:string>>,
kill_chain_phases array<struct<kill_chain_name:string,phase_name:string>>, tactic_refs array<string>"""


def checked_files(files: DataFrame) -> DataFrame:
    """``files`` with ``objects`` (the JSON text of each) and, where a document can't be used, ``error``."""
    objects = F.from_json("json_text", "objects array<string>")["objects"]
    return files.withColumn("objects", objects).withColumn(
        "error", F.when(~is_json_object(F.col("json_text")), "not a JSON object").when(F.col("objects").isNull(), "no array of objects"))


def bundle_objects(checked: DataFrame, technique: str, tactic: str, matrix: str) -> DataFrame:
    """The objects of all usable files; ``bundle`` is the file name followed by ``/``, as each file is a bundle of its own.

    The three arguments are the type names that the bundles give to
    techniques, tactics and matrices. Objects of other types are left out.
    """
    rows = checked.where("error is null").select("file_name", F.posexplode("objects").alias("ord", "json"))
    parsed = rows.select("file_name", "ord", F.from_json("json", OBJECT).alias("o"))
    kind = F.when(F.col("o.type") == technique, TERM_TYPES[0]).when(F.col("o.type") == tactic, TERM_TYPES[1]).when(
        F.col("o.type") == matrix, MATRIX_TYPE)
    return parsed.select(
        F.concat("file_name", F.lit("/")).alias("bundle"), "ord", kind.alias("type"),
        # An object without an id is no version of another one.
        F.coalesce("o.id", F.concat(F.lit("#"), "ord")).alias("stix_id"),
        "o.name", "o.modified", "o.revoked", F.lit(False).alias("deprecated"), "o.external_references", "o.kill_chain_phases",
        "o.tactic_refs").where("type is not null")


def load_taxonomy_files(files: DataFrame, out_dir: str, technique: str = TERM_TYPES[0], tactic: str = TERM_TYPES[1],
                        matrix: str = MATRIX_TYPE) -> DataFrame:
    """The dictionary entries of every document: ``file_name, release_no, matrix, kind, ord, term_id, name``.

    Documents that aren't one JSON object with an array ``objects`` are
    written to ``out_dir``/files with the reason, techniques and tactics
    without an ID to ``out_dir``/objects.
    """
    checked = checked_files(files)
    objects = bundle_objects(checked, technique, tactic, matrix)
    checked.where("error is not null").select("file_name", "bundle", "release_no", "error").write.parquet(f"{out_dir}/files")
    name = F.regexp_replace("matrix", "/$", "").alias("file_name")
    stix_quarantine(objects).select(name, "stix_id", "ord", "type", "name").write.parquet(f"{out_dir}/objects")
    terms = build_attack_dictionary(objects).select(name, "kind", "ord", "term_id", "name")
    return terms.join(files.select("file_name", "release_no", matrix_of_bundle(F.col("bundle")).alias("matrix")), "file_name").select(
        "file_name", "release_no", "matrix", "kind", "ord", "term_id", "name")


# DuckDB statement of the same result, a test oracle: JSON paths, and windows
# instead of aggregates.
LOAD_TAXONOMY_FILES_SQL = """
WITH objects AS (
  SELECT file_name, i AS ord, json_extract(json_text, '$.objects[' || i || ']') AS o
  FROM (SELECT file_name, json_text, unnest(range(CAST(json_array_length(json_text, '$.objects') AS BIGINT))) AS i
        FROM taxonomy_files WHERE json_valid(json_text))),
latest AS (
  SELECT file_name, ord, o->>'$.id' AS id, o->>'$.type' AS type, o->>'$.name' AS name, o,
         o->>'$.external_references[0].external_id' AS term_id
  FROM objects
  QUALIFY row_number() OVER (PARTITION BY file_name, o->>'$.id' ORDER BY o->>'$.modified' DESC, ord DESC) = 1),
usable AS (SELECT * FROM latest WHERE term_id IS NOT NULL AND coalesce(o->>'$.revoked', 'false') = 'false'),
refs AS (
  SELECT file_name, ord AS matrix_ord, unnest(CAST(o->'$.tactic_refs' AS VARCHAR[])) AS id,
         generate_subscripts(CAST(o->'$.tactic_refs' AS VARCHAR[]), 1) AS position
  FROM latest WHERE type = 'x-kb-matrix'),
tactics AS (
  SELECT u.file_name, u.term_id, u.name, min((r.matrix_ord, r.position)) AS place
  FROM refs r JOIN usable u ON u.file_name = r.file_name AND u.id = r.id AND u.type = 'x-kb-tactic'
  GROUP BY u.file_name, u.id, u.term_id, u.name),
entries AS (
  SELECT file_name, 'tactic' AS kind, row_number() OVER (PARTITION BY file_name ORDER BY place) - 1 AS ord, term_id, name FROM tactics
  UNION ALL
  SELECT file_name, 'technique', row_number() OVER (PARTITION BY file_name ORDER BY ord) - 1, term_id, name
  FROM usable WHERE type = 'attack-pattern')
SELECT file_name, release_no, regexp_replace(bundle, '-attack$', '') AS matrix, kind, ord, term_id, name
FROM entries JOIN taxonomy_files USING (file_name)
"""
