"""The term dictionary: tactics and techniques of the three matrices, built from the bundles.

Output rows are ``(matrix, kind, ord, term_id, name)``; ``ord`` is the 0-based
position of the entry in its matrix and kind, which the tag lists of the
report table follow. The dictionary is bounded by the taxonomy (thousands of
rows), so the per-matrix windows here are small; the corpus-sized jobs only
ever broadcast it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportlens.sources.stix import LATEST_OBJECTS_CTE, MATRIX_TYPE, latest_objects

MATRICES = ("enterprise", "ics", "mobile")
KINDS = ("tactic", "technique")
DICTIONARY_COLUMNS = ["matrix", "kind", "ord", "term_id", "name"]


def _rank(order_cols: list, partition: str = "matrix"):
    return (F.row_number().over(Window.partitionBy(partition).orderBy(*order_cols)) - 1).cast("int")


def technique_objects(objects: DataFrame) -> DataFrame:
    """The dictionary's techniques with the object each comes from and its kill-chain phases."""
    techniques = latest_objects(objects).where(
        (F.col("type") == "attack-pattern") & ~F.col("revoked") & F.col("external_id").isNotNull()
    )
    return techniques.select(
        "matrix", "bundle", "stix_id", _rank(["ord"]).alias("ord"),
        F.col("external_id").alias("term_id"), "name", "kill_chain_phases",
    )


def technique_dictionary(objects: DataFrame) -> DataFrame:
    """Unrevoked techniques and sub-techniques (deprecated ones stay), ranked by bundle order."""
    return technique_objects(objects).select("matrix", "ord", "term_id", "name")


def _matrix_refs(latest: DataFrame) -> DataFrame:
    """Every tactic reference of every matrix object: (matrix, matrix_id, matrix_ord, position, tactic_ref)."""
    return latest.where(F.col("type") == MATRIX_TYPE).select(
        "matrix", F.col("stix_id").alias("matrix_id"), F.col("ord").alias("matrix_ord"),
        F.posexplode("tactic_refs").alias("position", "tactic_ref"),
    )


def tactic_dictionary(objects: DataFrame) -> DataFrame:
    """Tactics reached from the matrix objects, once each at their first position."""
    latest = latest_objects(objects)
    tactics = latest.where(
        (F.col("type") == "x-kb-tactic") & F.col("external_id").isNotNull()
    ).select("matrix", F.col("stix_id").alias("tactic_ref"), "revoked", "external_id", "name")
    reached = _matrix_refs(latest).join(tactics, ["matrix", "tactic_ref"], "inner").where(~F.col("revoked"))
    first = reached.groupBy("matrix", "tactic_ref").agg(
        F.min(F.struct("matrix_ord", "position", "external_id", "name")).alias("f")
    )
    return first.select(
        "matrix", _rank(["f.matrix_ord", "f.position"]).alias("ord"),
        F.col("f.external_id").alias("term_id"), F.col("f.name").alias("name"),
    )


def build_attack_dictionary(objects: DataFrame) -> DataFrame:
    """Tactics and techniques of all three matrices in one table."""
    tactics = tactic_dictionary(objects).withColumn("kind", F.lit("tactic"))
    techniques = technique_dictionary(objects).withColumn("kind", F.lit("technique"))
    return tactics.unionByName(techniques).select(*DICTIONARY_COLUMNS)


def select_terms(terms: DataFrame, matrices: Iterable[str] = MATRICES, kinds: Iterable[str] = KINDS) -> DataFrame:
    """The entries of the chosen matrices and kinds; an empty choice gives no rows."""
    matrices, kinds = list(matrices), list(kinds)
    if not matrices or not kinds:
        return terms.where(F.lit(False))
    return terms.where(F.col("matrix").isin(matrices) & F.col("kind").isin(kinds))


def compendium(terms: DataFrame) -> DataFrame:
    """Distinct (kind, term_id, name) over all matrices: one ID under two names stays twice."""
    return terms.select("kind", "term_id", "name").distinct()


def compendium_ids(terms: DataFrame) -> DataFrame:
    """One row per (kind, term_id) of the compendium, whatever its names."""
    return terms.select("kind", "term_id").distinct()


def dictionary_name_collisions(terms: DataFrame) -> DataFrame:
    """Names that stand for several IDs, and IDs that carry several names."""
    by_name = (
        terms.where(F.col("name").isNotNull())
        .groupBy("name").agg(F.array_sort(F.collect_set("term_id")).alias("ids"))
        .where(F.size("ids") > 1)
        .select(F.lit("name").alias("what"), F.col("name").alias("value"), "ids",
                F.array(F.col("name")).alias("names"))
    )
    by_id = (
        terms.where(F.col("name").isNotNull())
        .groupBy("term_id").agg(F.array_sort(F.collect_set("name")).alias("names"))
        .where(F.size("names") > 1)
        .select(F.lit("id").alias("what"), F.col("term_id").alias("value"),
                F.array(F.col("term_id")).alias("ids"), "names")
    )
    return by_name.unionByName(by_id)


def revoked_and_deprecated_terms(objects: DataFrame) -> DataFrame:
    """Techniques and tactics that are revoked (left out) or deprecated (kept), with dictionary presence."""
    latest = latest_objects(objects).where(
        F.col("type").isin("attack-pattern", "x-kb-tactic") & F.col("external_id").isNotNull()
        & (F.col("revoked") | F.col("deprecated"))
    )
    flagged = latest.select(
        "matrix", "stix_id", F.col("external_id").alias("term_id"), "name",
        F.when(F.col("revoked"), "revoked").otherwise("deprecated").alias("status"),
    )
    present = build_attack_dictionary(objects).select(
        "matrix", "term_id", "name", F.lit(True).alias("in_dictionary")
    ).distinct()
    return (
        flagged.join(present, flagged["matrix"].eqNullSafe(present["matrix"])
                     & flagged["term_id"].eqNullSafe(present["term_id"])
                     & flagged["name"].eqNullSafe(present["name"]), "left")
        .select(flagged["matrix"], "stix_id", flagged["term_id"], flagged["name"], "status",
                F.coalesce(present["in_dictionary"], F.lit(False)).alias("in_dictionary"))
    )


def matrix_object_audit(objects: DataFrame) -> DataFrame:
    """Each matrix tactic reference as ok, dangling or repeat; plus tactics no matrix reaches."""
    latest = latest_objects(objects)
    refs = _matrix_refs(latest)
    tactic_ids = latest.where(F.col("type") == "x-kb-tactic").select("matrix", F.col("stix_id").alias("tactic_ref"))
    resolved = refs.join(tactic_ids.withColumn("resolves", F.lit(True)), ["matrix", "tactic_ref"], "left")
    first_seen = Window.partitionBy("matrix", "tactic_ref").orderBy("matrix_ord", "position")
    audited = resolved.select(
        "matrix", "matrix_id", F.col("position").cast("int").alias("position"), "tactic_ref",
        F.when(F.col("resolves").isNull(), "dangling")
        .when(F.row_number().over(first_seen) > 1, "repeat")
        .otherwise("ok").alias("status"),
    )
    unreferenced = tactic_ids.join(refs.select("matrix", "tactic_ref"), ["matrix", "tactic_ref"], "left_anti").select(
        "matrix", F.lit(None).cast("string").alias("matrix_id"), F.lit(None).cast("int").alias("position"),
        "tactic_ref", F.lit("unreferenced").alias("status"),
    )
    return audited.unionByName(unreferenced)


def dictionary_drift(user_terms: DataFrame, terms: DataFrame) -> DataFrame:
    """Entries added, removed or renamed in a hand-edited dictionary, against the built one.

    ``user_terms`` is a per-matrix dictionary as read from the files
    (``matrix, kind, term_id, name``). Names compare exactly; a null name
    counts as a name of its own.
    """
    def side(df, label):
        return df.groupBy("matrix", "kind", "term_id").agg(
            F.array_sort(F.array_distinct(F.collect_list(F.struct(F.col("name").alias("n"))))).alias(f"{label}_names"),
            F.min("name").alias(f"{label}_name"),
        )

    j = side(user_terms, "user").join(side(terms, "built"), ["matrix", "kind", "term_id"], "full_outer")
    change = (F.when(F.col("built_names").isNull(), "added")
              .when(F.col("user_names").isNull(), "removed")
              .when(F.col("user_names") != F.col("built_names"), "renamed"))
    return j.select("matrix", "kind", "term_id", change.alias("change"), "user_name", "built_name").where(
        F.col("change").isNotNull())


# DuckDB statements of the dictionary results, used as test oracles. The CTEs
# compose: ``dictionary`` is the table build_attack_dictionary returns.
TECHNIQUES_CTE = """
techniques AS (
  SELECT regexp_replace(bundle, '-attack$', '') AS matrix,
         CAST(row_number() OVER (PARTITION BY bundle ORDER BY ord) - 1 AS INTEGER) AS ord,
         external_references[1].external_id AS term_id, name
  FROM latest_objects
  WHERE type = 'attack-pattern' AND NOT coalesce(revoked, false)
    AND external_references[1].external_id IS NOT NULL
)"""

TACTICS_CTE = """
matrix_refs AS (
  SELECT bundle, ord AS matrix_ord, unnest(tactic_refs) AS ref, unnest(generate_series(0, len(tactic_refs) - 1)) AS pos
  FROM latest_objects WHERE type = 'x-kb-matrix'
),
reached AS (
  SELECT r.bundle, r.matrix_ord, r.pos, t.stix_id, t.external_references[1].external_id AS term_id, t.name,
         row_number() OVER (PARTITION BY r.bundle, t.stix_id ORDER BY r.matrix_ord, r.pos) AS rn
  FROM matrix_refs r JOIN latest_objects t ON t.bundle = r.bundle AND t.stix_id = r.ref
  WHERE t.type = 'x-kb-tactic' AND NOT coalesce(t.revoked, false) AND t.external_references[1].external_id IS NOT NULL
),
tactics AS (
  SELECT regexp_replace(bundle, '-attack$', '') AS matrix,
         CAST(row_number() OVER (PARTITION BY bundle ORDER BY matrix_ord, pos) - 1 AS INTEGER) AS ord, term_id, name
  FROM reached WHERE rn = 1
)"""

DICTIONARY_CTE = LATEST_OBJECTS_CTE + "," + TECHNIQUES_CTE + "," + TACTICS_CTE + """,
dictionary AS (
  SELECT matrix, 'tactic' AS kind, ord, term_id, name FROM tactics
  UNION ALL
  SELECT matrix, 'technique' AS kind, ord, term_id, name FROM techniques
)"""

TECHNIQUE_DICTIONARY_SQL = "WITH " + LATEST_OBJECTS_CTE + "," + TECHNIQUES_CTE + "\nSELECT * FROM techniques"
TACTIC_DICTIONARY_SQL = "WITH " + LATEST_OBJECTS_CTE + "," + TACTICS_CTE + "\nSELECT * FROM tactics"
ATTACK_DICTIONARY_SQL = "WITH " + DICTIONARY_CTE + "\nSELECT * FROM dictionary"
COMPENDIUM_SQL = "WITH " + DICTIONARY_CTE + "\nSELECT DISTINCT kind, term_id, name FROM dictionary"
NAME_COLLISIONS_SQL = "WITH " + DICTIONARY_CTE + """
SELECT 'name' AS what, name AS value, list_sort(list(DISTINCT term_id)) AS ids, [name] AS names
FROM dictionary WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT term_id) > 1
UNION ALL
SELECT 'id', term_id, [term_id], list_sort(list(DISTINCT name))
FROM dictionary WHERE name IS NOT NULL GROUP BY term_id HAVING count(DISTINCT name) > 1
"""
REVOKED_AND_DEPRECATED_SQL = "WITH " + DICTIONARY_CTE + """
SELECT regexp_replace(o.bundle, '-attack$', '') AS matrix, o.stix_id, o.external_references[1].external_id AS term_id,
       o.name, CASE WHEN coalesce(o.revoked, false) THEN 'revoked' ELSE 'deprecated' END AS status,
       EXISTS (SELECT 1 FROM dictionary d WHERE d.matrix = regexp_replace(o.bundle, '-attack$', '')
               AND d.term_id = o.external_references[1].external_id AND d.name IS NOT DISTINCT FROM o.name) AS in_dictionary
FROM latest_objects o
WHERE o.type IN ('attack-pattern', 'x-kb-tactic') AND o.external_references[1].external_id IS NOT NULL
  AND (coalesce(o.revoked, false) OR coalesce(o.deprecated, false))
"""
MATRIX_OBJECT_AUDIT_SQL = "WITH " + LATEST_OBJECTS_CTE + """,
refs AS (
  SELECT bundle, stix_id AS matrix_id, ord AS matrix_ord, unnest(tactic_refs) AS tactic_ref,
         unnest(generate_series(0, len(tactic_refs) - 1)) AS position
  FROM latest_objects WHERE type = 'x-kb-matrix'
),
tactic_ids AS (SELECT bundle, stix_id FROM latest_objects WHERE type = 'x-kb-tactic'),
flagged AS (
  SELECT r.*, t.stix_id IS NOT NULL AS resolves,
         row_number() OVER (PARTITION BY r.bundle, r.tactic_ref ORDER BY r.matrix_ord, r.position) AS seen
  FROM refs r LEFT JOIN tactic_ids t ON t.bundle = r.bundle AND t.stix_id = r.tactic_ref
)
SELECT regexp_replace(bundle, '-attack$', '') AS matrix, matrix_id, CAST(position AS INTEGER) AS position, tactic_ref,
       CASE WHEN NOT resolves THEN 'dangling' WHEN seen > 1 THEN 'repeat' ELSE 'ok' END AS status
FROM flagged
UNION ALL
SELECT regexp_replace(t.bundle, '-attack$', ''), NULL, NULL, t.stix_id, 'unreferenced'
FROM tactic_ids t WHERE NOT EXISTS (SELECT 1 FROM refs r WHERE r.bundle = t.bundle AND r.tactic_ref = t.stix_id)
"""

from reportlens.sources.dictionary_files import READ_USER_DICTIONARY_SQL as _USER

DICTIONARY_DRIFT_SQL = "WITH " + DICTIONARY_CTE + """,
user_dict AS (SELECT * FROM (""" + _USER + """) WHERE matrix <> 'compendium'),
u AS (SELECT matrix, kind, term_id, list_sort(list(DISTINCT coalesce(name, chr(0)))) AS names, min(name) AS user_name
      FROM user_dict GROUP BY ALL),
b AS (SELECT matrix, kind, term_id, list_sort(list(DISTINCT coalesce(name, chr(0)))) AS names, min(name) AS built_name
      FROM dictionary GROUP BY ALL)
SELECT coalesce(u.matrix, b.matrix) AS matrix, coalesce(u.kind, b.kind) AS kind, coalesce(u.term_id, b.term_id) AS term_id,
       CASE WHEN b.term_id IS NULL THEN 'added' WHEN u.term_id IS NULL THEN 'removed' ELSE 'renamed' END AS change,
       u.user_name, b.built_name
FROM u FULL OUTER JOIN b ON u.matrix = b.matrix AND u.kind = b.kind AND u.term_id = b.term_id
WHERE u.term_id IS NULL OR b.term_id IS NULL OR u.names <> b.names
"""
