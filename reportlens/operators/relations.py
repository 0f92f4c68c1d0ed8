"""Reports seen through the taxonomy's own relations: tactics of techniques, mitigations and threat groups.

The taxonomy side of every join is bounded by the taxonomy (thousands of
rows); the report side is the tag table, which is reduced to the columns
needed before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportlens.operators.dictionary import technique_objects, tactic_dictionary
from reportlens.operators.prevalence import percentage
from reportlens.operators.tagging import TAGGING_CTE
from reportlens.sources.stix import latest_objects


def linked_techniques(objects: DataFrame, relationships: DataFrame, source_type: str, relationship_type: str) -> DataFrame:
    """``(matrix, source_id, term_id)``: the dictionary techniques that unrevoked objects of a type are related to.

    Revoked relationships are ignored, repeated ones count once.
    """
    sources = latest_objects(objects).where((F.col("type") == source_type) & ~F.col("revoked")).select(
        "bundle", F.col("stix_id").alias("source_ref"))
    targets = technique_objects(objects).select("bundle", "matrix", F.col("stix_id").alias("target_ref"), "term_id")
    links = relationships.where((F.col("relationship_type") == relationship_type) & ~F.coalesce("revoked", F.lit(False)))
    return (links.select("bundle", "source_ref", "target_ref").join(sources, ["bundle", "source_ref"])
            .join(targets, ["bundle", "target_ref"])
            .select("matrix", F.col("source_ref").alias("source_id"), "term_id").distinct())


def reported_techniques(tags: DataFrame) -> DataFrame:
    """``(code, matrix, term_id)`` of every technique tag, once each."""
    return tags.where(F.col("kind") == "technique").select("code", "matrix", "term_id").distinct()


def _share(n: str, reports: DataFrame) -> list:
    total = reports.select(F.count("*")).scalar()
    return [F.coalesce(n, F.lit(0)).cast("bigint").alias(n), total.cast("bigint").alias("total_reports"),
            percentage(F.coalesce(n, F.lit(0)), total).alias("pct")]


def technique_tactic_coverage(objects: DataFrame, tags: DataFrame, reports: DataFrame) -> DataFrame:
    """Per tactic its number of techniques and the share of reports that mention at least one of them.

    A technique belongs to the tactics that its kill-chain phases name. A
    mention of the tactic itself doesn't count.
    """
    tactics = tactic_dictionary(objects)
    phases = technique_objects(objects).select(
        "matrix", "bundle", F.col("ord").alias("technique"), F.explode("kill_chain_phases").alias("phase"))
    members = (
        phases.where(F.col("phase.kill_chain_name") == F.col("bundle"))
        .select("matrix", "technique", F.col("phase.phase_name").alias("phase"))
        .join(tactics.select("matrix", "ord", F.lower(F.replace("name", F.lit(" "), F.lit("-"))).alias("phase")), ["matrix", "phase"])
        .select("matrix", "ord", "technique").distinct())
    sizes = members.groupBy("matrix", "ord").agg(F.count("*").alias("n_techniques"))
    mentioned = tags.where(F.col("kind") == "technique").select("code", "matrix", F.col("ord").alias("technique"))
    counts = (mentioned.join(members, ["matrix", "technique"]).select("matrix", "ord", "code").distinct()
              .groupBy("matrix", "ord").agg(F.count("*").alias("n_reports")))
    found = tactics.join(sizes, ["matrix", "ord"], "left").join(counts, ["matrix", "ord"], "left")
    return found.select("matrix", "ord", "term_id", "name", F.coalesce("n_techniques", F.lit(0)).cast("bigint").alias("n_techniques"),
                        *_share("n_reports", reports))


def mitigation_priorities(objects: DataFrame, relationships: DataFrame, tags: DataFrame, reports: DataFrame) -> DataFrame:
    """Per mitigation how many techniques it counters, how many of these are reported, and in how many reports.

    Ordered by the share of reports, so the defences that matter most come
    first. Mitigations that counter nothing stay, with zero counts.
    """
    kind = "course-of-action"
    mitigations = latest_objects(objects).where((F.col("type") == kind) & ~F.col("revoked")).select(
        "matrix", F.col("stix_id").alias("source_id"), "name")
    counters = linked_techniques(objects, relationships, kind, "mitigates")
    sizes = counters.groupBy("matrix", "source_id").agg(F.count("*").alias("n_techniques"))
    reported = reported_techniques(tags)
    used = (counters.join(reported.select("matrix", "term_id").distinct(), ["matrix", "term_id"])
            .groupBy("matrix", "source_id").agg(F.count("*").alias("n_reported")))
    counts = (reported.join(counters, ["matrix", "term_id"]).select("matrix", "source_id", "code").distinct()
              .groupBy("matrix", "source_id").agg(F.count("*").alias("n_reports")))
    found = mitigations
    for part in (sizes, used, counts):
        found = found.join(part, ["matrix", "source_id"], "left")
    return found.select(
        "matrix", F.col("source_id").alias("mitigation_id"), "name",
        *(F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("n_techniques", "n_reported")),
        *_share("n_reports", reports)).orderBy(F.desc_nulls_last("pct"), "matrix", "mitigation_id")


def threat_group_matches(objects: DataFrame, relationships: DataFrame, tags: DataFrame) -> DataFrame:
    """Per report and matrix the threat groups that use techniques it mentions, with both shares and a rank.

    Groups with as many techniques in common rank by the share of their own
    techniques; equals share a rank.
    """
    groups = latest_objects(objects).where(F.col("type") == "intrusion-set").select(
        "matrix", F.col("stix_id").alias("source_id"), F.col("name").alias("group_name"))
    uses = linked_techniques(objects, relationships, "intrusion-set", "uses")
    groups = groups.join(uses.groupBy("matrix", "source_id").agg(F.count("*").alias("n_group")), ["matrix", "source_id"])
    # One row per report and matrix, so the number of its techniques needs no second pass over the tags.
    lists = reported_techniques(tags).groupBy("code", "matrix").agg(F.collect_set("term_id").alias("ids"))
    shared = (lists.select("code", "matrix", F.size("ids").alias("n_report"), F.explode("ids").alias("term_id"))
              .join(uses, ["matrix", "term_id"]).groupBy("code", "matrix", "source_id", "n_report")
              .agg(F.count("*").cast("int").alias("n_shared")).join(groups, ["matrix", "source_id"]))
    best_first = Window.partitionBy("code", "matrix").orderBy(F.desc("n_shared"), F.desc("group_share"))
    return shared.withColumn("group_share", F.col("n_shared") / F.col("n_group")).select(
        "code", "matrix", F.col("source_id").alias("group_id"), "group_name", "n_shared",
        (F.col("n_shared") / F.col("n_report")).alias("report_share"), "group_share", F.rank().over(best_first).alias("rank"))


# DuckDB statements of the same results, used as test oracles: subqueries per
# row instead of grouped joins.
_TECHNIQUE_OBJECTS = """,
technique_objects AS (
  SELECT bundle, stix_id, regexp_replace(bundle, '-attack$', '') AS matrix, external_references[1].external_id AS term_id,
         kill_chain_phases, row_number() OVER (PARTITION BY bundle ORDER BY ord) - 1 AS ord
  FROM latest_objects WHERE type = 'attack-pattern' AND NOT coalesce(revoked, false)
    AND external_references[1].external_id IS NOT NULL),
reported AS (SELECT DISTINCT code, matrix, term_id FROM tags WHERE kind = 'technique'),
related AS (
  SELECT DISTINCT r.relationship_type, t.matrix, r.source_ref, t.term_id
  FROM attack_relationships r JOIN technique_objects t ON t.bundle = r.bundle AND t.stix_id = r.target_ref
  WHERE r.revoked IS NOT TRUE)"""

TECHNIQUE_TACTIC_COVERAGE_SQL = "WITH " + TAGGING_CTE + _TECHNIQUE_OBJECTS + """,
members AS (
  SELECT d.matrix, d.ord, t.ord AS technique FROM dictionary d JOIN technique_objects t ON t.matrix = d.matrix
  WHERE d.kind = 'tactic' AND len(list_filter(t.kill_chain_phases, lambda p:
    p.kill_chain_name = t.bundle AND p.phase_name = lower(replace(d.name, ' ', '-')))) > 0),
counted AS (
  SELECT d.matrix, d.ord, d.term_id, d.name,
    (SELECT count(*) FROM members m WHERE m.matrix = d.matrix AND m.ord = d.ord) AS n_techniques,
    (SELECT count(DISTINCT g.code) FROM members m JOIN tags g ON g.matrix = m.matrix AND g.ord = m.technique
     WHERE g.kind = 'technique' AND m.matrix = d.matrix AND m.ord = d.ord) AS n_reports,
    (SELECT count(*) FROM latest_pages) AS total_reports
  FROM dictionary d WHERE d.kind = 'tactic')
SELECT *, n_reports / nullif(total_reports, 0) * 100 AS pct FROM counted
"""

MITIGATION_PRIORITIES_SQL = "WITH " + TAGGING_CTE + _TECHNIQUE_OBJECTS + """,
counted AS (
  SELECT regexp_replace(o.bundle, '-attack$', '') AS matrix, o.stix_id AS mitigation_id, o.name,
    count(DISTINCT r.term_id) AS n_techniques,
    count(DISTINCT r.term_id) FILTER (WHERE p.code IS NOT NULL) AS n_reported,
    count(DISTINCT p.code) AS n_reports, (SELECT count(*) FROM latest_pages) AS total_reports
  FROM latest_objects o
  LEFT JOIN related r ON r.source_ref = o.stix_id AND r.matrix || '-attack' = o.bundle AND r.relationship_type = 'mitigates'
  LEFT JOIN reported p ON p.matrix = r.matrix AND p.term_id = r.term_id
  WHERE o.type = 'course-of-action' AND o.revoked IS NOT TRUE GROUP BY ALL)
SELECT *, n_reports / nullif(total_reports, 0) * 100 AS pct FROM counted
"""

THREAT_GROUP_MATCHES_SQL = "WITH " + TAGGING_CTE + _TECHNIQUE_OBJECTS + """,
known AS (
  SELECT r.matrix, r.source_ref, o.name, list(r.term_id) AS ids
  FROM related r JOIN latest_objects o ON o.stix_id = r.source_ref AND o.bundle = r.matrix || '-attack'
  WHERE r.relationship_type = 'uses' AND o.type = 'intrusion-set' AND o.revoked IS NOT TRUE GROUP BY ALL),
lists AS (SELECT code, matrix, list(term_id) AS ids FROM reported GROUP BY ALL),
pairs AS (
  SELECT l.code, l.matrix, k.source_ref AS group_id, k.name AS group_name,
    CAST(len(list_intersect(l.ids, k.ids)) AS INTEGER) AS n_shared, n_shared / len(l.ids) AS report_share,
    n_shared / len(k.ids) AS group_share
  FROM lists l JOIN known k ON k.matrix = l.matrix WHERE list_has_any(l.ids, k.ids))
SELECT *, 1 + (SELECT count(*) FROM pairs q WHERE q.code = p.code AND q.matrix = p.matrix
  AND (q.n_shared > p.n_shared OR q.n_shared = p.n_shared AND q.group_share > p.group_share)) AS rank
FROM pairs p
"""
