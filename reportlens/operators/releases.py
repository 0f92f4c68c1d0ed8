"""What each release of the taxonomy changes about the tags of the reports.

The texts are searched once, for the terms of all releases together. Which
release knows a term is then a property of the tag, so another release costs
a number in each tag's row, neither more rows nor another pass over the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportlens.functions.text import MATRIX_WORDS
from reportlens.operators.matching import term_hits
from reportlens.session import materialize
from reportlens.sources.stix import matrix_of_bundle
from reportlens.sources.taxonomy_files import checked_files


def release_terms(files: DataFrame, entries: DataFrame) -> DataFrame:
    """Every term of any release, once per name, with the ``releases`` whose dictionary has it and all releases (``known``).

    ``files`` are the downloaded bundle documents, ``entries`` their dictionary
    entries. A release has at least one usable document. A matrix without one
    keeps the dictionary of the release before.
    """
    usable = checked_files(files).where("error is null").select("release_no", matrix_of_bundle(F.col("bundle")).alias("matrix")).distinct()
    usable = materialize(usable)
    known = usable.agg(F.array_sort(F.collect_set("release_no"))).scalar()
    until = F.lead("release_no").over(Window.partitionBy("matrix").orderBy("release_no"))
    spans = usable.select("matrix", "release_no", until.alias("until"), known.alias("known")).select(
        "matrix", "release_no", "known",
        F.filter("known", lambda r: (r >= F.col("release_no")) & (F.col("until").isNull() | (r < F.col("until")))).alias("releases"))
    terms = entries.join(spans, ["matrix", "release_no"]).groupBy("matrix", "kind", "term_id", "name").agg(
        F.array_distinct(F.flatten(F.collect_list("releases"))).alias("releases"), F.any_value("known").alias("known"))
    number = F.row_number().over(Window.partitionBy("matrix", "kind").orderBy("term_id", "name"))
    return terms.withColumn("ord", number.cast("int"))


def held(column: str, values) -> Column:
    """Those of ``values`` that any array of a group has; an aggregate of flags, which unlike a set of arrays needs no sort."""
    return F.array_compact(F.array(*[F.when(F.bool_or(F.array_contains(column, v)), F.lit(v)) for v in values]))


def tags_by_release(reports: DataFrame, terms: DataFrame) -> DataFrame:
    """Each tag of a report once, with the releases that it ``has`` and all releases: ``code, matrix, kind, term_id, has, known``.

    ``reports`` has ``code``, ``text`` and its matrix ``keywords``. As in
    tagging, a report belongs to the matrices whose IDs it mentions, or else to
    those that it names, by the dictionary of the release.
    """
    first = terms.select("known").first()
    known = first["known"] if first else []
    hits = term_hits(reports, terms).join(terms.select("matrix", "kind", "ord", "releases"), ["matrix", "kind", "ord"])
    tags = hits.groupBy("code", "matrix", "kind", "term_id").agg(
        held("releases", known).cast("array<int>").alias("releases"), F.bool_or(F.col("by") == "id").alias("by_id"))
    tags = tags.join(reports.groupBy("code").agg(held("keywords", MATRIX_WORDS).alias("keywords")), "code")
    ids = F.collect_set(F.when(F.col("by_id"), F.struct("matrix", "releases"))).over(Window.partitionBy("code"))
    in_matrix = F.flatten(F.filter("ids", lambda i: i["matrix"] == F.col("matrix"))["releases"])
    without_id = F.array_except("releases", F.flatten("ids.releases"))
    has = F.when(F.array_contains("keywords", F.col("matrix")), F.array_union(F.array_intersect("releases", in_matrix), without_id)).otherwise(
        F.array_intersect("releases", in_matrix))
    return tags.withColumn("ids", ids).select(
        "code", "matrix", "kind", "term_id", has.alias("has"), F.array(*map(F.lit, known)).cast("array<int>").alias("known"))


def taxonomy_release_impact(files: DataFrame, entries: DataFrame, reports: DataFrame) -> DataFrame:
    """Each tag that a release gained or lost against the one before: ``release_no, code, matrix, kind, term_id, change``.

    A report's tags under the first release, with all later changes applied in
    order, are its tags under the last.
    """
    tags = tags_by_release(reports, materialize(release_terms(files, entries)))
    steps = F.zip_with(F.slice("known", 2, F.size("known")), F.slice("known", 1, F.size("known") - 1), lambda now, before: F.struct(
        now.alias("release_no"), F.array_contains("has", now).alias("now"), F.array_contains("has", before).alias("before")))
    return tags.select("code", "matrix", "kind", "term_id", F.explode(steps).alias("step")).where("step.now != step.before").select(
        "step.release_no", "code", "matrix", "kind", "term_id", F.when(F.col("step.now"), "gained").otherwise("lost").alias("change"))
