"""Reports with the most similar technique sets: an exact top-k search over blocks of sets.

1. Reports with equal sets are one class; only the first codes of a class can
   show in a list of k.
2. Classes are sorted by size and cut into blocks. Each block meets all blocks,
   those of the most similar sizes first, and keeps the k best of every set. A
   product of two matrices counts the shared techniques of all their pairs.
3. Two sets overlap by at most the ratio of their sizes, so sets too small or
   too large for a list that is already good are not compared.

Time grows with the square of the number of distinct sets; a task holds two
blocks, whatever their number.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportlens.operators.tagging import TAGGING_CTE
from reportlens.session import materialize

# Sets of a block: few enough for a task's memory, and enough blocks to keep all cores busy.
LEAST_IN_BLOCK, MOST_IN_BLOCK = 1024, 8192
BLOCKS_PER_CORE = 3
# Sets of another block compared at once; fewer at first, while nearly every pair would enter a list.
COMPARED = 1024
COMPARED_FIRST = 64
# Above the rounding errors of a product in single precision.
SLACK = 0.01


def technique_sets(table: DataFrame) -> DataFrame:
    """``code`` and the distinct technique IDs of all matrices (``ids``) of each report row that has any."""
    ids = F.array_distinct(F.concat("techniques_enterprise", "techniques_ics", "techniques_mobile"))
    return table.select("code", ids.alias("ids")).where(F.size("ids") > 0)


def numbered_sets(sets: DataFrame) -> DataFrame:
    """``code`` and the set as sorted ``numbers``: each ID has one, below the number of techniques in the taxonomy."""
    rows = sets.select("code", F.explode("ids").alias("id"))
    numbers = materialize(rows.select("id").distinct().select("id", (F.row_number().over(Window.orderBy("id")) - 1).alias("number")))
    return rows.join(numbers, "id").groupBy("code").agg(F.array_sort(F.collect_list("number")).alias("numbers"))


def set_classes(sets: DataFrame, k: int) -> DataFrame:
    """Each distinct set with the first k + 1 of its reports' ``codes`` and a number ``class`` in the order of the first codes."""
    place = F.row_number().over(Window.partitionBy("numbers").orderBy("code"))
    first = sets.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("numbers").agg(F.array_sort(F.collect_list("code")).alias("codes"))
    return first.orderBy(F.col("codes")[0]).withColumn("class", F.monotonically_increasing_id())


class Nearest:
    """The ``k`` sets most like each set of a block, kept up to date while other blocks pass."""

    def __init__(self, classes: np.ndarray, sizes: np.ndarray, numbers: np.ndarray, width: int, k: int):
        self.classes, self.sizes, self.width, self.k = classes, sizes.astype(float), width, k
        self.matrix = self.as_matrix(sizes, numbers)
        self.least = np.zeros(len(classes))  # the overlap of the k-th in each list
        self.lists = np.zeros(0, int), np.zeros(0), np.zeros(0), np.zeros(0, int)  # row, overlap, shared, class

    def as_matrix(self, sizes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """A row of zeros and ones per set, and two more columns."""
        matrix = np.zeros((len(sizes), self.width + 2), np.float32)
        matrix[np.repeat(np.arange(len(sizes)), sizes), numbers] = 1
        return matrix

    def meet(self, classes: np.ndarray, sizes: np.ndarray, numbers: np.ndarray) -> None:
        ends, start = np.concatenate([[0], np.cumsum(sizes)]), 0
        while start < len(sizes):
            end = min(len(sizes), start + (COMPARED if len(self.lists[0]) else COMPARED_FIRST))
            self.compare(classes[start:end], sizes[start:end], numbers[ends[start]:ends[end]])
            start = end

    def compare(self, classes: np.ndarray, sizes: np.ndarray, numbers: np.ndarray) -> None:
        possible = np.minimum(self.sizes, sizes.max()) / np.maximum(self.sizes, sizes.min())
        rows = np.flatnonzero(possible >= self.least)
        if not len(rows):
            return
        # An overlap of x takes x / (1 + x) of both sizes as shared IDs. The last two columns subtract that number.
        share = self.least[rows] / (1 + self.least[rows])
        mine, others = self.matrix[rows], self.as_matrix(sizes, numbers)
        mine[:, -2], mine[:, -1] = -share, -np.where(share > 0, share * self.sizes[rows], 0.5)
        others[:, -2], others[:, -1] = sizes, 1
        above = mine @ others.T
        i, j = np.nonzero(above > -SLACK)
        shared = np.rint(above[i, j] - mine[i, -2] * others[j, -2] - mine[i, -1]).astype(float)
        i = rows[i]
        overlap = shared / (self.sizes[i] + sizes[j] - shared)
        new = (overlap >= self.least[i]) & (classes[j] != self.classes[i])
        if new.any():
            self.add(i[new], overlap[new], shared[new], classes[j][new])

    def add(self, *found: np.ndarray) -> None:
        row, overlap, shared, other = map(np.concatenate, zip(self.lists, found, strict=True))
        order = np.lexsort((other, -shared, -overlap, row))
        counts = np.bincount(row, minlength=len(self.classes))
        place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.lists = tuple(x[order][place < self.k] for x in (row, overlap, shared, other))
        last = order[place == self.k - 1]
        self.least[row[last]] = overlap[last]

    def found(self) -> pd.DataFrame:
        row, overlap, shared, other = self.lists
        return pd.DataFrame({"class": self.classes[row], "other": other, "shared": shared.astype(int), "overlap": overlap})


def similar_sets(classes: DataFrame, k: int) -> DataFrame:
    """For each ``class`` the ``k`` ``other`` classes that come first by overlap, ``shared`` IDs and first code."""
    spark = classes.sparkSession
    n, width = classes.agg(F.count("*"), F.coalesce(F.max(F.array_max("numbers")), F.lit(0)) + 1).first()
    in_block = max(LEAST_IN_BLOCK, min(MOST_IN_BLOCK, n // (BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism) + 1))
    members = F.struct("class", F.size("numbers").alias("size"), "numbers")
    blocks = materialize(
        classes.orderBy(F.size("numbers")).select(F.floor(F.monotonically_increasing_id() / in_block).alias("block"), members.alias("s"))
        .groupBy("block").agg(F.collect_list("s").alias("s"), F.avg("s.size").alias("size"))
        .select("block", "size", F.col("s.class").alias("classes"), F.col("s.size").alias("sizes"), F.flatten("s.numbers").alias("numbers")))
    keys = blocks.select(F.col("block").alias("mine"), F.col("size").alias("my_size"))
    # A block meets itself first, so no other row needs to carry its sets.
    pairs = blocks.crossJoin(F.broadcast(keys)).repartition(max(1, 2 * n // in_block), "mine").sortWithinPartitions(
        "mine", F.col("block") != F.col("mine"), F.abs(F.col("size") - F.col("my_size")))

    def nearest(batches):
        mine, lists = None, None
        for batch in batches:
            for row in batch.itertuples():
                if row.mine != mine:
                    if lists:
                        yield lists.found()
                    mine, lists = row.mine, Nearest(row.classes, row.sizes, row.numbers, width, k)
                lists.meet(row.classes, row.sizes, row.numbers)
        if lists:
            yield lists.found()

    return pairs.select("mine", "classes", "sizes", "numbers").mapInPandas(nearest, "class long, other long, shared int, overlap double")


def report_similarity(table: DataFrame, k: int = 10) -> DataFrame:
    """For each report of ``table`` the ``k`` others whose technique sets overlap most with its own.

    ``rank`` goes by overlap, then by the number of shared techniques, then by
    code. Reports that share no technique are never listed, so a list may be
    shorter; reports without techniques have none. Codes must be unique.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    # Stored first, as numbering reads the sets twice and the table may be costly to compute.
    sets = materialize(numbered_sets(materialize(technique_sets(table))))
    classes = materialize(set_classes(sets, k))
    # Of classes at the same overlap, k with the smallest first codes hold the k smallest codes.
    others = similar_sets(classes, k).join(classes.select(F.col("class").alias("other"), "codes"), "other")
    equal = classes.select("class", F.size("numbers").alias("shared"), F.lit(1.0).alias("overlap"), "codes")
    listed = F.transform("codes", lambda code: F.struct((-F.col("overlap")).alias("order"), (-F.col("shared")).alias("shared"), code.alias("code")))
    lists = others.select(*equal.columns).union(equal).select("class", listed.alias("found")).groupBy("class").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k + 1).alias("found"))
    mine = F.slice(F.filter("found", lambda s: s["code"] != F.col("code")), 1, k)
    return sets.join(classes.select("numbers", "class"), "numbers").join(lists, "class").select("code", F.posexplode(mine).alias("place", "s")).select(
        "code", (F.col("place") + 1).alias("rank"), F.col("s.code").alias("similar_code"),
        (-F.col("s.shared")).alias("n_shared"), (-F.col("s.order")).alias("overlap"))


# DuckDB statement of the lists of ten over the stored pages, a test oracle: every pair is compared.
REPORT_SIMILARITY_SQL = "WITH " + TAGGING_CTE + """,
sets AS (SELECT code, list(DISTINCT term_id) AS ids FROM tags WHERE kind = 'technique' GROUP BY code),
pairs AS (
  SELECT a.code, b.code AS similar_code, len(list_intersect(a.ids, b.ids)) AS n_shared, len(a.ids) + len(b.ids) AS n
  FROM sets a JOIN sets b ON a.code <> b.code)
SELECT code, row_number() OVER (PARTITION BY code ORDER BY n_shared / (n - n_shared) DESC, n_shared DESC, similar_code) AS rank,
       similar_code, n_shared, n_shared / (n - n_shared) AS overlap
FROM pairs WHERE n_shared > 0 QUALIFY rank <= 10
"""
