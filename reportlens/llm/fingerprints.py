"""Groups of near-duplicate documents by SimHash fingerprints, compared as bit planes.

1. Every whole text becomes a 64-bit fingerprint of its word shingles, repeats
   included. Equal fingerprints are one class from here on.
2. Two fingerprints within the radius agree in at least one of ``radius`` + 1
   bands of bits, so only classes that share a band's bits have to meet. Long
   lists of such classes are cut into blocks that meet pairwise; short lists
   are put together until they fill a cell.
3. A cell stores its fingerprints vertically, one bit string per bit position.
   A few bitwise operations then update the distances from many fingerprints
   to 64 others each, in carry-save counters. A block of comparisons is
   abandoned once every distance in it exceeds the radius.
4. The links' connected components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportlens.llm.components import smallest_reachable
from reportlens.llm.storage import saved

BITS = 64
SEED = 42
# Bits of a band that decide which classes meet. They bound the number of lists.
BAND_BITS = 16
# A cell holds about so many fingerprints; a list is cut into blocks of that size.
CELL = 2048
# Fingerprints compared with all others of a cell at a time.
QUERIES = 256
HASHES_AT_ONCE = 1 << 16
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """XXH64 of every shingle of ``size`` words, A-Z lower-cased; fewer words are one shingle, no words none."""
    words = (text or "").encode().lower().split()  # on the space and U+0009 to U+000D only
    if not words:
        return np.zeros(0, np.uint64)
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(size, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    return np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, len(words) - size + 1)


def fingerprint(hashes: np.ndarray) -> int:
    """A bit is 1 if it is set in over half of the hashes."""
    count = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at : at + HASHES_AT_ONCE]
        count += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * count > len(hashes), bitorder="little").view(np.int64)[0])


def _fingerprints(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(shingle_hashes(text.as_py(), size)) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return run


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Row k holds bit k of all fingerprints, 64 fingerprints to a word."""
    bits = np.zeros((-(-len(prints) // 64) * 64, BITS), np.uint8)
    bits[: len(prints)] = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits, axis=0, bitorder="little").T).view(np.uint64)


def close_pairs(prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i, j), i < j, of fingerprints that differ in at most ``radius`` bits, in parts."""
    n, planes = len(prints), bit_planes(prints)
    digits = radius.bit_length()
    start = (1 << digits) - radius - 1  # so that a counter runs over at the first bit beyond the radius
    for low in range(0, n, QUERIES):
        rows = np.arange(low, min(low + QUERIES, n))
        first = low // 64
        lanes = np.arange(first * 64, planes.shape[1] * 64)
        unwanted = (lanes <= rows[:, None]) | (lanes >= n)
        over = np.packbits(unwanted, axis=1, bitorder="little").view(np.uint64)
        counters = [np.full(over.shape, ALL if start >> d & 1 else 0, np.uint64) for d in range(digits)]
        own = np.where(prints[rows, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1), ALL, np.uint64(0))
        for k in range(0, BITS, 2):
            x, y = planes[k, first:] ^ own[:, k, None], planes[k + 1, first:] ^ own[:, k + 1, None]
            if counters:  # a carry-save adder takes two planes at once
                half = counters[0] ^ x
                carry = (counters[0] & x) | (half & y)
                counters[0] = half ^ y
                for d in range(1, digits):
                    counters[d], carry = counters[d] ^ carry, counters[d] & carry
                over |= carry
            else:
                over |= x | y
            if k % 8 == 6 and (over == ALL).all():
                break
        else:
            i, j = np.nonzero(np.unpackbits((~over).view(np.uint8), axis=1, bitorder="little"))
            yield rows[i], j + first * 64


def joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` (per element the smallest one of its group) after the links a-b have joined groups."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, high[apart], low[apart])
        while (label[label] != label).any():
            label = label[label]


def _links(radius: int):
    def run(cell: pa.Table) -> pa.Table:
        ids, at = np.unique(cell["class_id"].to_numpy(), return_index=True)
        prints = cell["fingerprint"].to_numpy()[at].view(np.uint64)
        label = np.arange(len(ids))
        for i, j in close_pairs(prints, radius):
            label = joined(label, i, j)
        away = label != np.arange(len(ids))
        return pa.table({"a": ids[away], "b": ids[label[away]]})

    return run


def fingerprint_links(classes: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join all classes (``class_id``, ``fingerprint``) within ``radius`` bits of each other."""
    width = BITS // (radius + 1)
    mask = (1 << min(width, BAND_BITS)) - 1
    bands = F.array(*(F.struct(F.lit(k).alias("band"), F.shiftrightunsigned("fingerprint", k * width).bitwiseAND(mask).alias("value"))
                      for k in range(radius + 1)))
    posts = classes.select("class_id", "fingerprint", F.explode(bands).alias("list"))
    lists = posts.groupBy("list").agg(F.count("*").alias("size")).where("size > 1").select(
        "list", "size", F.ceil(F.col("size") / CELL).alias("blocks"))
    lists = saved(lists, "lists")
    rows = lists.agg(F.sum(F.col("size") * F.col("blocks"))).first()[0] or 0
    # At most 2 ** BAND_BITS lists per band.
    met = posts.join(F.broadcast(lists), "list").select("*", F.pmod(F.xxhash64("fingerprint"), "blocks").alias("own"))
    met = met.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    cell = F.pmod(F.xxhash64("list", F.least("own", "other"), F.greatest("own", "other")), F.lit(rows // CELL + 1))
    return met.select("class_id", "fingerprint", cell.alias("cell")).groupBy("cell").applyInArrow(_links(radius), "a long, b long")


def fingerprint_groups(docs: DataFrame, shingle: int = 5, radius: int = 3) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``) its fingerprint and its group of near duplicates.

    Documents are linked when their fingerprints differ in at most ``radius``
    (0 to 7) bits. Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``,
    the smallest doc_id reachable over links. Null and wordless texts have the
    fingerprint zero and are linked like any other. A row without doc_id is in
    no group: its ``component_id`` is null. Rows that repeat a doc_id each
    return a row; if their texts differ, they link the groups of both. Other
    columns of ``docs`` are ignored.
    """
    if not 0 <= radius <= 7:
        raise ValueError("radius must be between 0 and 7")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = saved(docs.mapInArrow(_fingerprints(shingle), "doc_id long, fingerprint long"), "fingerprints")
    known = prints.where("doc_id is not null")
    classes = saved(known.groupBy("fingerprint").agg(F.min("doc_id").alias("class_id")), "classes")
    repeated = known.distinct().groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    bridges = known.join(repeated, "doc_id").join(classes, "fingerprint").select(F.col("doc_id").alias("a"), F.col("class_id").alias("b"))
    groups = smallest_reachable(fingerprint_links(classes, radius).union(bridges))
    found = classes.join(groups, F.col("class_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "class_id").alias("component_id"))
    return prints.join(found, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
