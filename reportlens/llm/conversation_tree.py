"""The prefix tree of conversations: which openings they share, and what a cache of them saves.

Each turn gets its depth and a digest of the conversation up to it; equal
digests are one node. Totals over subtrees come from parallel tree contraction
(``subtree_totals``), so a deep tree needs far fewer steps than it has levels.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportlens.llm.storage import saved

# A task sorts the turns of one conversation in segments of 2 ** 12 turn numbers.
SEGMENT_BITS = 12
# A digest of ids reads them in texts of the ids that are equal but for their last 16 bits.
ID_BITS = 16
PREFIX = ["depth", "digest_a", "digest_b"]


def _running(rows: DataFrame, order: list[str], columns: list[str], total: Callable, plus: Callable) -> DataFrame:
    """``columns`` replaced by their running totals within each conversation, long ones taken by segments."""
    part = ["conv_id", "segment"]
    earlier = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    own = Window.partitionBy(part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = rows.groupBy(part).agg(*(total(c).alias(c) for c in columns)).select(
        *part, *(F.coalesce(total(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in columns))
    return rows.withColumns({c: total(c).over(own) for c in columns}).join(before, part).select(
        *(c for c in rows.columns if c not in columns), *(plus(F.col(c), F.col(f"before_{c}")).alias(c) for c in columns))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Turns (``conv_id``, ``turn``, ``role``, ``text``) with their ``depth`` in the conversation, from 1.

    They are ordered by turn number, null first, equal ones by role and text. A
    null role or text is empty; rows without conv_id are left out.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.lit(1).cast("long").alias("depth"))
    rows = rows.withColumn("segment", F.coalesce(F.shiftright("turn", SEGMENT_BITS), F.lit(-(1 << 62))))
    return _running(rows, ["turn", "role", "text"], ["depth"], F.sum, Column.__add__)


def conversation_prefixes(turns: DataFrame) -> DataFrame:
    """Per turn its conversation up to there: ``conv_id``, ``depth``, a 128-bit digest, that of the prefix before, ``n_bytes`` of the text."""
    steps = numbered_turns(turns).select(
        "conv_id", "segment", "depth", F.octet_length("text").cast("long").alias("n_bytes"),
        *(F.xxhash64(F.lit(seed), "depth", "role", "text").alias(name) for seed, name in enumerate(PREFIX[1:])))
    steps = steps.withColumns({f"turn_{c}": F.col(c) for c in PREFIX[1:]})
    steps = _running(steps, ["depth"], PREFIX[1:], F.bit_xor, Column.bitwiseXOR)
    return steps.select("conv_id", *PREFIX, "n_bytes", *(F.col(c).bitwiseXOR(F.col(f"turn_{c}")).alias(f"parent_{c}") for c in PREFIX[1:]))


def _without_chains(tree: DataFrame, values: list[str]) -> tuple[DataFrame, DataFrame | None]:
    """``tree`` with every chain of nodes with one child taken out, and these nodes with the next one that is left."""
    edge = F.struct("node", *(f"above_{v}" for v in values))
    only = tree.where("parent is not null").groupBy("parent").agg(F.count("*").alias("n"), F.any_value(edge).alias("child")).where("n = 1")
    chains = tree.where("parent is not null").withColumnRenamed("parent", "top").join(
        only.withColumnRenamed("parent", "node"), "node").select(
        "node", "top", *(f"above_{v}" for v in values), F.col("child.node").alias("next"),
        *((F.col(v) + F.col(f"child.above_{v}")).alias(v) for v in values), F.lit(False).alias("done"))
    chains = saved(chains, "chains")
    if chains.isEmpty():
        return tree, None
    while not chains.where("not done").isEmpty():  # each step doubles how far the nodes see down their chain
        ahead = chains.select(F.col("node").alias("next"), F.col("next").alias("then"), F.col("done").alias("last"), *(F.col(v).alias(f"more_{v}") for v in values))
        moved = chains.where("not done").join(ahead, "next", "left").select(
            "node", "top", *(f"above_{v}" for v in values), F.coalesce("then", "next").alias("next"),
            *((F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values), F.coalesce("last", F.lit(True)).alias("done"))
        chains = saved(chains.where("done").unionByName(moved), "chains")
    first = chains.join(chains.select(F.col("node").alias("top")), "top", "left_anti").select(
        F.col("next").alias("node"), "top", *((F.col(f"above_{v}") + F.col(v)).alias(f"new_{v}") for v in values))
    rest = tree.join(chains.select("node"), "node", "left_anti").join(first, "node", "left").select(
        "node", F.coalesce("top", "parent").alias("parent"), *values,
        *(F.coalesce(f"new_{v}", f"above_{v}").alias(f"above_{v}") for v in values))
    return saved(rest, "tree"), chains.select("node", "next", *values)


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """Per node the sums of ``values`` (long) over its subtree, itself included.

    ``tree`` has ``node``, ``parent`` (null for a root; several roots are fine)
    and the values. Rounds of two steps shrink it to nothing: compress takes
    out all chains of nodes with a single child by pointer doubling, rake adds
    all leaves to their parents. Every node that is left between the two has
    at least two children, so each round at least halves the tree. Then the chains are put back, last
    round first. ``above_`` columns hold what was taken out between a node and
    its present parent.
    """
    tree = saved(tree.select("node", "parent", *values, *(F.lit(0).cast("long").alias(f"above_{v}") for v in values)), "tree")
    raked, taken_out = None, []
    while not tree.isEmpty():
        tree, chains = _without_chains(tree, values)
        taken_out += [chains] if chains else []
        inner = tree.where("parent is not null").select(F.col("parent").alias("node"), F.lit(True).alias("inner")).distinct()
        tree = saved(tree.join(inner, "node", "left"), "tree")
        leaves, inner = tree.where("inner is null"), tree.where("inner")
        raked = leaves.select("node", *values) if raked is None else raked.union(leaves.select("node", *values))
        gained = leaves.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            *(F.sum(F.col(v) + F.col(f"above_{v}")).alias(f"more_{v}") for v in values))
        tree = saved(inner.join(gained, "node", "left").select(
            "node", "parent", *((F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values), *(f"above_{v}" for v in values)), "tree")
    totals = tree.select("node", *values) if raked is None else raked
    for chains in reversed(taken_out):
        below = totals.select(F.col("node").alias("next"), *(F.col(v).alias(f"more_{v}") for v in values))
        totals = saved(totals.union(chains.join(below, "next").select("node", *((F.col(v) + F.col(f"more_{v}")).alias(v) for v in values))), "totals")
    return totals


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts of ids, which arrive in order."""
    now, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for *node, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if node != now:
                done += [[*now, digest.hexdigest()]] if now else []
                now, digest = node, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(text.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done, strict=True)], ["conv_id", "depth", "sha256"])
    if now:
        yield pa.RecordBatch.from_arrays([pa.array([value]) for value in (*now, digest.hexdigest())], ["conv_id", "depth", "sha256"])


def id_digests(ends: DataFrame) -> DataFrame:
    """Per node (``conv_id``, ``depth``) the SHA-256 of its ``member`` ids, ascending and comma-joined.

    A digest has to read its input in order. So the ids are first joined into
    bounded texts in parallel, and one task only reads a node's texts, one by one.
    """
    texts = ends.groupBy("conv_id", "depth", F.shiftright("member", ID_BITS).alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("member")), ",").alias("text"))
    return texts.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part").select(
        "conv_id", "depth", "text").mapInArrow(_digests, "conv_id long, depth long, sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the prefix tree of ``turns``, and at which node each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, in the order of
    ``numbered_turns``; repeated rows are turns of their own, other columns
    are ignored. ``conversations`` (``conv_id``) may add some without turns.
    A node is a distinct sequence of first turns, from the empty one at depth 0; its members start with it. Nodes have

    - ``conv_id`` (the smallest member) and ``depth``, which name a node
    - ``parent_conv_id``, null for the root
    - ``n_convs`` members, ``n_children``, and ``n_leaves`` in its subtree
    - ``saved_tokens``: bytes of text that a cache saves in its subtree when each node's last turn is read once, not once per member

    The second table has ``member`` and its node's ``conv_id`` and ``depth``. Without conversations both are empty.
    """
    steps = saved(conversation_prefixes(turns), "prefixes")
    known = steps.where("depth = 1").select("conv_id")
    if conversations is not None:
        known = known.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"))).distinct()
    zero = F.lit(0).cast("long")
    root = known.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *(zero.alias(c) for c in PREFIX), "conv_id", "n_convs", zero.alias("n_bytes"), *(F.lit(None).cast("long").alias(f"parent_{c}") for c in PREFIX[1:]))
    nodes = steps.groupBy(PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *(F.any_value(c).alias(c) for c in ("n_bytes", "parent_digest_a", "parent_digest_b")))
    nodes = saved(nodes.union(root), "nodes")

    parents = nodes.select(F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"), *(F.col(c).alias(f"parent_{c}") for c in PREFIX[1:]))
    tree = nodes.join(parents, ["depth", "parent_digest_a", "parent_digest_b"], "left")
    node = F.struct("conv_id", "depth")
    parent = F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")))
    tree = saved(tree.select(node.alias("node"), parent.alias("parent"), "n_convs", ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens")), "nodes")
    children = tree.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = saved(tree.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", zero)), "nodes")
    leaf = F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves")
    totals = subtree_totals(tree.select("node", "parent", leaf, "saved_tokens"), ["n_leaves", "saved_tokens"])
    found = tree.drop("saved_tokens").join(totals, "node").select(
        "node.*", F.col("parent.conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens")

    last = steps.groupBy("conv_id").agg(F.max(F.struct(PREFIX)).alias("last")).select(F.col("conv_id").alias("member"), "last.*")
    without = known.join(last, F.col("conv_id") == F.col("member"), "left_anti").select(F.col("conv_id").alias("member"), *(zero.alias(c) for c in PREFIX))
    return found, last.union(without).join(nodes, PREFIX).select("member", "conv_id", "depth")


def summarized_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of ``prefix_tree`` with ``ends_sha256``, a digest of the conversations that end at each."""
    nodes, ends = prefix_tree(turns, conversations)
    return nodes.join(id_digests(ends), ["conv_id", "depth"], "left").select(
        nodes["*"], F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
