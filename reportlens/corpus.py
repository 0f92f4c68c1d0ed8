"""The shared intermediate tables of one data folder, built lazily and at most once per object.

Three tables are materialised (persisted, then checkpointed) into the cluster's shared
checkpoint folder the first time a job needs them: the dictionary (small, read
by every matching job), the reports (one per code, with the parsed text: HTML
is parsed once, not once per consumer) and the hit table (report x dictionary
row, the centre of tagging). Everything else is planned lazily on top of them,
so each job's plan is short and no stage repeats the tokenizing join.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reportlens.operators import dictionary, matching, tagging
from reportlens.operators.layers import report_layers
from reportlens.operators.table import report_table
from reportlens.session import configure, materialize, spread
from reportlens.sources import pages as page_sources
from reportlens.sources.archive import read_report_archive
from reportlens.sources.tables import read_table


class Corpus:
    """Lazily derived tables over the stored tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, tactics_by: str = "both", techniques_by: str = "both"):
        self.spark = configure(spark)
        self.data_dir = data_dir
        self.tactics_by = tactics_by
        self.techniques_by = techniques_by

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    # dictionary ------------------------------------------------------------
    @cached_property
    def objects(self) -> DataFrame:
        return self.table("attack_objects")

    @cached_property
    def terms(self) -> DataFrame:
        return materialize(dictionary.build_attack_dictionary(self.objects))

    # pages and reports -------------------------------------------------------
    @cached_property
    def pages(self) -> DataFrame:
        return spread(self.table("advisory_pages"))

    @cached_property
    def parsed(self) -> DataFrame:
        return page_sources.parsed_pages(self.pages)

    @cached_property
    def reports(self) -> DataFrame:
        """One report per code: the latest good page and its text."""
        latest = page_sources.latest_per_code(self.parsed, extra=("text",))
        return materialize(latest.withColumn("keywords", matching.keyword_array(latest["text"])))

    @cached_property
    def hits(self) -> DataFrame:
        return materialize(matching.term_hits(self.reports, self.terms))

    @cached_property
    def inferred(self) -> DataFrame:
        return tagging.infer_matrices(self.reports, self.hits)

    @cached_property
    def tags(self) -> DataFrame:
        return tagging.tag_reports(self.hits, self.inferred, self.tactics_by, self.techniques_by)

    @cached_property
    def report_table(self) -> DataFrame:
        return report_table(self.reports, self.inferred, self.tags)

    @cached_property
    def layers(self) -> DataFrame:
        return report_layers(self.tags)

    # stored report table -----------------------------------------------------
    @cached_property
    def archive(self) -> DataFrame:
        return self.table("report_archive")

    @cached_property
    def typed_archive(self) -> DataFrame:
        return read_report_archive(self.archive)
