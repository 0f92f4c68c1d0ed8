"""Groups of near-duplicate documents by word shingles, through an inverted join on MinHash signatures.

1. Every whole text becomes its set of distinct word shingles and a signature
   of ``COORDINATES`` minima. Texts with equal sets are one class from here on.
2. Each class is posted under its coordinate-value pairs. A linked pair agrees
   in at least ``match_threshold`` coordinates (but for a chance below
   ``LOSS``), so a class may skip its longest lists as long as the skipped ones
   count fewer coordinates than that; two linked classes still meet in the
   shortest list they share. Lists with the same members are merged into one.
3. Each remaining list is compared on the full shingle sets. Long lists are
   cut into blocks that meet pairwise, so no task holds more than two blocks,
   and a block returns one link per document, not one per pair.
4. The links' connected components are the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportlens.llm.components import smallest_reachable
from reportlens.llm.storage import saved
from reportlens.llm.texts import ODD, WordHasher, mixed, powers, text_slices

COORDINATES = 16
LOSS = 1e-5
# A block of a long list holds about so many documents and shingles.
BLOCK_DOCUMENTS = 400
BLOCK_SHINGLES = 400_000
SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, signature array<long>"


def match_threshold(percent: int, coordinates: int = COORDINATES, loss: float = LOSS) -> int:
    """The most equal coordinates that a pair of that similarity has with a probability of 1 - ``loss``."""
    p, below, least = percent / 100, 0.0, 0
    while (below := below + math.comb(coordinates, least) * p**least * (1 - p) ** (coordinates - least)) <= loss:
        least += 1
    return max(1, least)


def shingle_sets(hasher: WordHasher, data: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Per text the sorted 64-bit hashes of its distinct shingles; fewer words than ``size`` are one shingle."""
    hashes, first = hasher(data, bounds, True)
    weights = powers(ODD, size)
    n = max(0, len(hashes) - size + 1)
    rolled = np.zeros(n, np.uint64)
    for k in range(size):
        rolled += hashes[k : k + n] * weights[k]
    rolled = mixed(rolled)
    for lo, hi in zip(first[:-1], first[1:], strict=True):
        if hi - lo >= size:
            yield np.unique(rolled[lo : hi - size + 1])
        elif hi > lo:
            yield mixed((hashes[lo:hi] * weights[: hi - lo]).sum(keepdims=True) + np.uint64(hi - lo))
        else:
            yield np.zeros(0, np.uint64)


def _signed(values: list[np.ndarray]) -> pa.Array:
    """Arrays of unsigned numbers as an Arrow list column of signed ones."""
    ends = np.cumsum([0, *map(len, values)])
    flat = np.concatenate([np.zeros(0, np.uint64), *values]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def _sketches(size: int):
    factors = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for lo, hi, data, bounds in text_slices(batch.column(1)):
                sets = list(shingle_sets(hasher, data, bounds, size))
                sums = np.array([[x.sum(), mixed(x).sum()] for x in sets], np.uint64).view(np.int64)
                # One product per coordinate; its number is mixed in, so that equal minima of two coordinates differ.
                least = [mixed((x[:, None] * factors).min(0) + factors) if len(x) else x for x in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array([len(x) for x in sets], pa.int64()),
                     pa.array(sums[:, 0]), pa.array(sums[:, 1]), _signed(least)],
                    ["doc_id", "n_shingles", "set_a", "set_b", "signature"])

    return run


def _with_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for lo, hi, data, bounds in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), batch.column(2).slice(lo, hi - lo),
                     _signed(list(shingle_sets(hasher, data, bounds, size)))], ["doc_id", "lists", "shingles"])

    return run


def common_counts(flat: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many shingles each two of ``n`` sets share; ``flat`` holds all sets' shingles, ``owner`` their sets."""
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    _, group, count = np.unique(flat, return_inverse=True, return_counts=True)
    out = np.zeros((n, n), np.float32)
    rare = count[group] < 16
    for step in range(1, 16):  # of a rare shingle, the rows that lie so far apart
        here = np.flatnonzero(rare[step:] & (group[step:] == group[:-step])) if len(group) > step else []
        if not len(here):
            break
        pair = owner[here].astype(np.int64) * n + owner[here + step]
        out += np.bincount(pair, minlength=n * n).reshape(n, n)
    out += out.T
    owner, column = owner[~rare], np.unique(group[~rare], return_inverse=True)[1]
    for low in range(0, int(column.max(initial=-1)) + 1, 2048):
        part = (column >= low) & (column < low + 2048)
        has = np.zeros((n, 2048), np.float32)
        has[owner[part], column[part] - low] = 1
        out += has @ has.T
    return out


def _links(percent: int):
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id").combine_chunks()
        ids, lists = group["doc_id"].to_numpy(), group["shingles"].combine_chunks()
        sizes = lists.value_lengths().to_numpy().astype(np.int64)
        n = len(ids)
        common = common_counts(lists.flatten().to_numpy(), np.repeat(np.arange(n), sizes), n).astype(np.int64)
        linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
        np.fill_diagonal(linked, True)
        label, before = np.arange(n), None
        while before is None or (label != before).any():
            before, label = label, np.where(linked, label, n).min(1)
        away = label != np.arange(n)
        return pa.table({"a": ids[away], "b": ids[label[away]]})

    return run


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, percent: int = 85) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``) its near-duplicate group.

    Two documents are linked when the Jaccard similarity of their sets of
    ``shingle``-word shingles (A-Z lower-cased) is at least ``percent`` / 100.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    reachable over links) and ``kept`` (true for that document). Null and
    wordless texts have no shingles and are linked with nothing. A row without
    doc_id is in no group: its ``component_id`` is null and it is kept. Rows
    that repeat a doc_id each return a row and share a group. Other columns of
    ``docs`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    least = match_threshold(percent)
    sketches = saved(docs.mapInArrow(_sketches(shingle), SKETCH), "sketches")
    equal = ["set_a", "set_b", "n_shingles"]
    classes = saved(
        sketches.where("doc_id is not null and n_shingles > 0").groupBy(equal)
        .agg(F.min("doc_id").alias("class_id"), F.any_value("signature").alias("signature")), "classes")

    posts = classes.select("class_id", "n_shingles", F.explode("signature").alias("post"))
    lists = posts.groupBy("post").agg(
        F.count("*").alias("size"), F.sum("n_shingles").alias("weight"),
        F.bit_xor(F.xxhash64("class_id")).alias("members")).where("size > 1")
    shared = posts.join(lists, "post").groupBy("class_id", "size", "members").agg(
        F.count("*").alias("matches"), F.max("weight").alias("weight"))
    longer = Window.partitionBy("class_id").orderBy(F.desc("size"), F.desc("members"))
    blocks = F.ceil(F.greatest(F.col("size") / BLOCK_DOCUMENTS, F.col("weight") / BLOCK_SHINGLES))
    wanted = (
        shared.withColumn("skippable", F.sum("matches").over(longer)).where(F.col("skippable") >= least)
        .groupBy("class_id").agg(F.collect_list(F.struct("size", "members", blocks.alias("blocks"))).alias("lists")))

    sets = (
        docs.join(wanted, F.col("doc_id") == F.col("class_id")).select("doc_id", "text", "lists")
        .mapInArrow(_with_sets(shingle), "doc_id long, lists array<struct<size:long,members:long,blocks:long>>, shingles array<long>"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("list.blocks"))
    met = (
        sets.select("doc_id", "shingles", F.explode("lists").alias("list"))
        .select("doc_id", "shingles", "list", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("list.blocks") - 1)).alias("other"))
        .select("doc_id", "shingles", "list.size", "list.members", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    links = met.groupBy("size", "members", "low", "high").applyInArrow(_links(percent), "a long, b long")

    groups = smallest_reachable(links)
    found = classes.join(groups, F.col("class_id") == F.col("node"), "left").select(
        *equal, F.coalesce("component", "class_id").alias("component_id"))
    return sketches.join(found, equal, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"))
