"""Revoked tactics and techniques in stored reports, replaced by the terms that succeeded them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportlens.functions.layers import DEFAULT_COLOR, layer_json
from reportlens.operators.table import latest_archive_rows
from reportlens.session import materialize
from reportlens.sources.archive import FULL_COLUMNS, LIST_COLUMNS
from reportlens.sources.layer_files import write_layer_files
from reportlens.sources.stix import TERM_TYPES, latest_objects

KIND_OF_TYPE = dict(zip(TERM_TYPES, ("technique", "tactic"), strict=True))


def outdated_terms(objects: DataFrame, relationships: DataFrame) -> DataFrame:
    """Every ID that only revoked terms carry, and its ``successor``: ``matrix``, ``kind``, ``term_id``, ``successor``.

    'revoked-by' relationships are followed within a bundle and term type until
    they reach terms in force; of several, the smallest ID succeeds. It is null
    if none is reached. Each step goes on only from objects not seen before, so
    cycles end. All tables here are bounded by the taxonomy.
    """
    terms = latest_objects(objects).where(F.col("type").isin(*TERM_TYPES)).select("matrix", "bundle", "type", "stix_id", "revoked", "external_id")
    terms = materialize(terms)
    part = ["matrix", "bundle", "type"]
    old = terms.where("external_id is not null").groupBy(*part, "external_id").agg(F.min("revoked").alias("all")).where("all")
    steps = (
        relationships.where((F.col("relationship_type") == "revoked-by") & ~F.coalesce("revoked", F.lit(False)))
        .select("bundle", F.col("source_ref").alias("stix_id"), "target_ref")
        .join(terms.where("revoked").select(*part, "stix_id"), ["bundle", "stix_id"])
        .select(*part, "stix_id", "target_ref").distinct())
    steps = materialize(steps)

    seen = new = materialize(terms.join(old.select(*part, "external_id"), [*part, "external_id"]).select(
        *part, F.col("external_id").alias("term_id"), "stix_id"))
    while not new.isEmpty():
        ahead = new.join(steps, [*part, "stix_id"]).select(*part, "term_id", F.col("target_ref").alias("stix_id")).distinct()
        new = materialize(ahead.join(seen, ahead.columns, "left_anti"))
        seen = seen.union(new)
    reached = seen.join(terms.where("not revoked and external_id is not null"), [*part, "stix_id"]).groupBy(*part, "term_id").agg(
        F.min("external_id").alias("successor"))
    kind = F.replace(F.replace("type", F.lit(TERM_TYPES[0]), F.lit(KIND_OF_TYPE[TERM_TYPES[0]])), F.lit(TERM_TYPES[1]), F.lit(KIND_OF_TYPE[TERM_TYPES[1]]))
    return old.withColumnRenamed("external_id", "term_id").join(reached, [*part, "term_id"], "left").select(
        "matrix", kind.alias("kind"), "term_id", "successor")


def migrate_revoked_ids(typed_archive: DataFrame, outdated: DataFrame) -> DataFrame:
    """All columns of the stored table with outdated IDs replaced, the layers of changed technique lists rebuilt, and ``n_replaced``.

    A list keeps its order; of IDs that become equal the first stays. IDs
    without a successor stay. ``changed`` names the matrices with a rebuilt layer.
    """
    entry = F.struct(F.concat("kind", F.lit("s_"), "matrix", F.lit(" "), "term_id"), "successor")
    # One map with a few bytes for each revoked term of the taxonomy.
    new_ids = outdated.where("successor is not null").agg(F.map_from_entries(F.collect_list(entry))).scalar()
    rows = typed_archive.withColumn("new_ids", new_ids)

    def new_ids_of(column: str) -> Column:
        """The successor of each ID in a list, null for IDs that stay."""
        return F.transform(column, lambda old: F.try_element_at("new_ids", F.concat(F.lit(f"{column} "), old)))

    def n_new(column: str) -> Column:
        return F.size(F.array_compact(new_ids_of(column)))

    matrices = [c.removeprefix("techniques_") for c in LIST_COLUMNS if c.startswith("techniques_")]
    rows = rows.select(
        "*", sum(map(n_new, LIST_COLUMNS)).alias("n_replaced"),
        F.array_compact(F.array(*(F.when(n_new(f"techniques_{m}") > 0, F.lit(m)) for m in matrices))).alias("changed"))
    rows = rows.withColumns({c: F.array_distinct(F.zip_with(new_ids_of(c), c, lambda new, old: F.coalesce(new, old))) for c in LIST_COLUMNS})
    layers = {f"layer_{m}": F.when(F.array_contains("changed", m), layer_json(
        F.concat_ws("-", "code", F.lit(m)), F.lit(m), F.array_sort(f"techniques_{m}"), F.lit(DEFAULT_COLOR))).otherwise(F.col(f"layer_{m}")) for m in matrices}
    return rows.withColumns(layers).select("line_no", *FULL_COLUMNS, "n_replaced", "changed")


def write_migrated_table(typed_archive: DataFrame, objects: DataFrame, relationships: DataFrame, out_dir: str) -> DataFrame:
    """Migrate the stored table and write ``report_table/``, ``layers/`` and ``without_successor/`` below ``out_dir``.

    The first holds the whole table, the second a document for each rebuilt
    layer of a code's last row, the third the outdated IDs that nothing
    succeeds. Returns the lists of the table as stored.
    """
    spark, out = typed_archive.sparkSession, out_dir.rstrip("/")
    outdated = materialize(outdated_terms(objects, relationships))
    outdated.where("successor is null").drop("successor").write.parquet(f"{out}/without_successor")
    migrate_revoked_ids(typed_archive, outdated).write.parquet(f"{out}/report_table")
    stored = spark.read.parquet(f"{out}/report_table")
    last = latest_archive_rows(stored).select("code", "layer_enterprise", "layer_ics", "layer_mobile", F.explode("changed").alias("matrix"))
    text = F.when(F.col("matrix") == "enterprise", F.col("layer_enterprise")).when(F.col("matrix") == "ics", F.col("layer_ics")).otherwise(F.col("layer_mobile"))
    write_layer_files(last.select(F.concat_ws("-", "code", "matrix").alias("layer_name"), text.alias("layer_json")), f"{out}/layers")
    return stored.select("line_no", "code", *LIST_COLUMNS, "n_replaced")
