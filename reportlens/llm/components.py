"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportlens.llm.storage import saved


def _to_smallest(links: DataFrame, around: DataFrame) -> DataFrame:
    """Each link (a, b) of ``links`` turned into (b, smallest neighbour of a in ``around`` or a itself)."""
    least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return moved.union(own).where("a > b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Per linked node the smallest node reachable from it: columns ``node`` and ``component``.

    ``links`` has two integer columns; direction, repeats and self-links don't
    matter. Alternating star contractions (first towards larger neighbours,
    then among smaller ones) turn every component into a star around its
    smallest node in a logarithmic number of steps. Each step is two joins
    on partially aggregated minima, so a node with very many links is split.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    links, before = saved(links, "links"), None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            break
        both = links.union(links.select("b", "a"))
        links = _to_smallest(both.where("b > a"), both)
        links, before = saved(_to_smallest(links, links), "links"), now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
