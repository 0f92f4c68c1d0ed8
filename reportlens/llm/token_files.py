"""Token ids of a corpus as Parquet files that can be read by document range or by column.

Rows lie in ascending doc_id order over all files. ``tokens`` is a list column
whose ids are dictionary-encoded (bit-packed indexes into the distinct ids of
a row group). Small pages with page indexes let a filter on ``doc_id`` skip
most pages of a file, and a query for lengths reads no tokens at all.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportlens.llm.texts import text_slices
from reportlens.llm.tokens import encoder

LAYOUT = {
    "compression": "zstd",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}
SCHEMA = "doc_id long, shard int, position int, n_tokens int, tokens array<int>"


def _encode(tokenizer, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, position = encoder(tokenizer.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for lo, hi, data, bounds in text_slices(batch.column(1)):
                ids = encode(data, bounds, end_id)
                sizes = np.array([len(x) for x in ids])
                tokens = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(np.concatenate(ids).view(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(np.full(hi - lo, shard), pa.int32()),
                     pa.array(np.arange(position, position + hi - lo), pa.int32()), pa.array(sizes, pa.int32()), tokens],
                    ["doc_id", "shard", "position", "n_tokens", "tokens"])
                position += hi - lo

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of every whole text in ``docs`` (``doc_id``, ``text``) to a new folder ``path``.

    ``tokenizer`` is the content of a tokenizer file; ``end_id`` follows each
    document, so a null or empty text has that id alone. Rows without doc_id
    come first; rows that repeat one stay next to each other. Other columns
    are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_encode(shared, end_id), SCHEMA).write.options(**LAYOUT).parquet(path)


def read_tokens(spark: SparkSession, path: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """The documents from ``first`` to ``last`` (both inclusive, null: open); the bounds prune files and pages."""
    files = spark.read.schema(SCHEMA).parquet(path)
    if first is not None:
        files = files.where(F.col("doc_id") >= first)
    return files if last is None else files.where(F.col("doc_id") <= last)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch.column(3)
        flat, at = tokens.values.to_numpy().astype("<u4", copy=False), tokens.offsets.to_numpy()
        sums = [zlib.crc32(flat[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(np.diff(at), pa.int64()), pa.array(sums, pa.int64())],
            ["doc_id", "shard", "position", "n_tokens", "ids_crc32"])


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the token files its place in the corpus' id sequence and a checksum, read from the tokens.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit integers).
    """
    read = read_tokens(spark, path).select("doc_id", "shard", "position", "tokens").mapInArrow(
        _checksums, "doc_id long, shard int, position int, n_tokens long, ids_crc32 long")
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per file: the lengths alone are read for it.
    shards = read_tokens(spark, path).groupBy("shard").agg(F.sum(F.col("n_tokens").cast("long")).alias("n_tokens")).select("shard", before.alias("before"))
    inside = Window.partitionBy("shard").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return read.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
