"""Ready-to-run corpus jobs: each takes a session and the folder of stored tables and returns a DataFrame.

They run an operator of this package over the whole table with its production
parameters and reduce texts, spans and files to counts and digests that can
be compared from run to run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportlens.llm import decontamination, fingerprints, licenses, near_duplicates, packing, personal_data, quality, repeated_passages, secrets, token_files, web_archive
from reportlens.llm.tokens import tokenizer_json
from reportlens.session import new_work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def span_text(spans: Column) -> Column:
    """``kind:start:stop`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def decontaminate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return decontamination.benchmark_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words repeat passages of earlier documents, and a digest of the rest."""
    return repeated_passages.repeated_passages(table(spark, data_dir, "documents"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the credentials in it: counts per known form, a digest of these and all spans."""
    found, spans = secrets.find_secrets(table(spark, data_dir, "documents")), F.col("secrets")
    base = F.filter(spans, lambda s: s["kind"] != "entropy")
    return found.select("doc_id", *(count_of(spans, kind) for kind, *_ in secrets.FORMS),
                        F.sha2(span_text(base), 256).alias("base_sha256"), span_text(spans).alias("spans"))


def archive_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all web pages to WARC archives and read every record back through the index."""
    index = web_archive.write_archives(table(spark, data_dir, "pages"), out_dir or new_work_dir(spark, "archives"))
    return web_archive.read_records(index)


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in all documents."""
    return licenses.license_notices(table(spark, data_dir, "documents"))


def write_tokens(spark: SparkSession, data_dir: str, out_dir: str | None = None, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents' token ids (1 ends a document), then their places and checksums from the files."""
    path = out_dir or new_work_dir(spark, "tokens")
    token_files.write_token_files(table(spark, data_dir, "documents"), path, tokenizer_json(tokenizer_file), end_id=1)
    return token_files.token_positions(spark, path)


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the personal data in it: counts per exact form, a digest of these and all spans."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text")).withColumn(
        "exact", F.filter("personal", lambda s: s["by"] == "form"))
    return found.select("doc_id", *(count_of(F.col("exact"), kind) for kind in personal_data.KINDS),
                        F.sha2(span_text(F.col("exact")), 256).alias("base_sha256"), span_text(F.col("personal")).alias("spans"))


def pack_sequences(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents packed into training sequences (2 ends a document), one row per piece with a checksum of its ids."""
    packed = packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_json(tokenizer_file), end_id=2)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the counts that the quality rules use, its likeness to trusted texts and the verdict."""
    judged = quality.quality_rules(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return judged.select("doc_id", "quality.*")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its group of near duplicates by three-word shingles at a similarity of 0.85."""
    return near_duplicates.near_duplicate_groups(table(spark, data_dir, "documents"))


def group_by_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its SimHash fingerprint of three-word shingles and its group within three bits."""
    groups = fingerprints.fingerprint_groups(table(spark, data_dir, "documents"), shingle=3, radius=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
