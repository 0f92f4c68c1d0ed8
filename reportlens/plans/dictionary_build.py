"""Taxonomy bundles -> the dictionary table and its CSV files.

Plan: latest version per object -> techniques by bundle order, tactics by
matrix reference order -> one table -> six per-matrix files and two compendium
files, written whole and moved into place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from reportlens.operators.dictionary import build_attack_dictionary
from reportlens.sources.dictionary_files import dictionary_lines, write_line_files
from reportlens.sources.stix import stix_quarantine


def build_and_write_dictionary(spark, objects: DataFrame, out_dir: str) -> DataFrame:
    """Build the dictionary, write its files and the quarantine of unusable objects; return the dictionary."""
    out = out_dir.rstrip("/")
    terms = build_attack_dictionary(objects)
    terms.write.mode("overwrite").parquet(f"{out}/terms")
    stored = spark.read.parquet(f"{out}/terms")
    stix_quarantine(objects).write.mode("overwrite").parquet(f"{out}/quarantine")
    write_line_files(spark, dictionary_lines(stored), out)
    return stored
