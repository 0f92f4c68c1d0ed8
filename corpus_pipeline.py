"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept
and the folder of stored tables. All but the last return documents with the
columns they came with. Every stage's result is written to the shared folder
and read back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportlens.llm.decontamination import benchmark_leaks
from reportlens.llm.jobs import table
from reportlens.llm.near_duplicates import near_duplicate_groups
from reportlens.llm.packing import pack_documents
from reportlens.llm.personal_data import find_personal_data, masked
from reportlens.llm.quality import quality_rules
from reportlens.llm.storage import saved
from reportlens.llm.tokens import tokenizer_json


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    # Spark moves no filter below a column of running numbers; it would judge every document several times there.
    judged = quality_rules(rows, table(spark, sf_dir, "labels")).withColumn("at", F.monotonically_increasing_id())
    return judged.where("quality.kept and at >= 0").select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near duplicates (five-word shingles, similarity 0.8 or more), the document with the smallest doc_id."""
    others = near_duplicate_groups(docs, shingle=5, percent=80).where("not kept").select("doc_id")
    return docs.join(others, "doc_id", "left_anti")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = benchmark_leaks(docs, table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind; ``n_chars`` follows the text."""
    found = find_personal_data(docs.select("text", F.struct("*").alias("row")))
    text = masked(F.col("text"), F.col("personal"))
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return found.select(row.alias("row")).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 4096 token ids, as pieces of documents."""
    return pack_documents(docs, tokenizer_json(), end_id=2)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
