"""Taxonomy bundles: read the stored STIX objects and keep one version of each.

A bundle may hold an object more than once (an older version under another
name). The kept version is the one with the latest ``modified``; on a tie the
one later in the bundle. That is a hash aggregate with map-side combine, not a
sort: ``max_by`` over a ``(modified, ord)`` key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Object types that become dictionary entries and therefore need an ID.
TERM_TYPES = ("attack-pattern", "x-kb-tactic")
MATRIX_TYPE = "x-kb-matrix"


def matrix_of_bundle(bundle: Column) -> Column:
    """``enterprise-attack`` -> ``enterprise``."""
    return F.regexp_replace(bundle, r"-attack$", "")


def latest_objects(objects: DataFrame) -> DataFrame:
    """One row per (bundle, stix_id): the latest version, with the fields the jobs use."""
    keep = F.struct(
        F.col("ord"), F.col("type"), F.col("name"), F.col("modified"),
        F.col("revoked"), F.col("deprecated"),
        F.get(F.col("external_references"), 0).getField("external_id").alias("external_id"),
        F.col("tactic_refs"), F.col("kill_chain_phases"),
    )
    latest = (
        objects.groupBy("bundle", "stix_id")
        .agg(F.max_by(keep, F.struct("modified", "ord")).alias("o"))
        .select("bundle", "stix_id", "o.*")
    )
    return latest.select(
        matrix_of_bundle(F.col("bundle")).alias("matrix"),
        "bundle", "stix_id", "ord", "type", "name", "modified",
        F.coalesce("revoked", F.lit(False)).alias("revoked"),
        F.coalesce("deprecated", F.lit(False)).alias("deprecated"),
        "external_id",
        (~(F.col("type").isin(*TERM_TYPES) & F.col("external_id").isNull())).alias("valid"),
        "tactic_refs", "kill_chain_phases",
    )


def read_stix_objects(objects: DataFrame) -> DataFrame:
    """Latest version of every object, flagged ``valid`` unless it is a term without an ID."""
    return latest_objects(objects).select(
        "matrix", "stix_id", "ord", "type", "name", "modified",
        "revoked", "deprecated", "external_id", "valid",
    )


def stix_quarantine(objects: DataFrame) -> DataFrame:
    """The objects set aside: tactics and techniques that carry no usable ID."""
    return read_stix_objects(objects).where(~F.col("valid"))


# DuckDB statement of the same result, over ``attack_objects``; a test oracle.
LATEST_OBJECTS_CTE = """
latest_objects AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY bundle, stix_id ORDER BY modified DESC, ord DESC) AS rn
    FROM attack_objects) WHERE rn = 1
)"""

READ_STIX_OBJECTS_SQL = "WITH " + LATEST_OBJECTS_CTE + """
SELECT regexp_replace(bundle, '-attack$', '') AS matrix, stix_id, ord, type, name, modified,
       coalesce(revoked, false) AS revoked, coalesce(deprecated, false) AS deprecated,
       external_references[1].external_id AS external_id,
       NOT (type IN ('attack-pattern', 'x-kb-tactic') AND external_references[1].external_id IS NULL) AS valid
FROM latest_objects
"""
