"""Trie of conversation prefixes: which openings conversations share, and what sharing saves.

A node is a distinct sequence of first turns (role and text); the root is the empty sequence.
Training or serving that keeps each node's state once reads its last turn once instead of in
every conversation that begins so.

Totals over subtrees are rolled up in depth bands. Within a band of ``band`` depths, every node
sends its values to its ancestors there. The topmost nodes of the bands form a much
flatter trie, whose totals are found in the same way, and each completed total then goes to the
ancestors in the band above. A node is copied at most twice ``band`` times, and the number
of rounds grows with the logarithm of the longest conversation.

Nodes are known by 128 bits: each turn is hashed with its depth, and a prefix combines its
turns. Texts are read once and never shuffled.

Defined cases: null roles and texts are empty ones; turns are ordered by number, null first,
and those of equal number by their hash, so that row order does not matter; repeated rows are turns
of their own; rows without conversation id are left out; an empty table has no nodes. Other
columns are ignored.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicflow.checkpoints import materialize

BAND = 16
WORD = r"[^\x20\x09-\x0D]+"


def _digest(*parts: Column) -> Column:
    """128 bits of the given columns, as two longs."""
    return F.struct(F.xxhash64(F.lit(1), *parts).alias("a"), F.xxhash64(F.lit(2), *parts).alias("b"))


def _combined(x: Column, y: Column) -> Column:
    return F.struct(x["a"].bitwiseXOR(y["a"]).alias("a"), x["b"].bitwiseXOR(y["b"]).alias("b"))


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and depth, the empty prefix included: conv_id, depth, node,
    parent, words of the last turn, and whether the conversation ends there.

    ``conversations`` (conv_id) may name further conversations, which have no turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.filter("conv_id is not null").select("conv_id", "turn", _digest(role, text).alias("said"),
                                                      F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "said")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = (said.withColumn("depth", F.row_number().over(order).cast("long"))
                .withColumn("own", _digest("depth", "said.a", "said.b")))
    node = F.struct(F.bit_xor("own.a").over(so_far).alias("a"), F.bit_xor("own.b").over(so_far).alias("b"))
    deep = (numbered.select("conv_id", "depth", node.alias("node"), "own", "words", F.lead("depth").over(order).isNull().alias("ends"))
            .select("conv_id", "depth", "node", _combined(F.col("node"), F.col("own")).alias("parent"), "words", "ends"))

    ids = said.select("conv_id", F.lit(1).alias("has_turns"))
    if conversations is not None:
        ids = ids.union(conversations.filter("conv_id is not null").select("conv_id", F.lit(0)))
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    roots = ids.groupBy("conv_id").agg(F.max("has_turns").alias("has_turns")).select(
        "conv_id", F.lit(0).cast("long").alias("depth"), root.alias("node"), F.lit(None).cast("struct<a:long,b:long>").alias("parent"),
        F.lit(0).cast("long").alias("words"), (F.col("has_turns") == 0).alias("ends"))
    return roots.union(deep)


def subtree_totals(values: DataFrame, paths: DataFrame, deepest: int, names: list[str], band: int = BAND) -> DataFrame:
    """(node, *names): sums of ``names`` over each node's subtree, itself included.

    ``values`` has one row per node: node, depth, conv_id of any conversation through it, and
    ``names``. ``paths`` has the nodes of every conversation: conv_id, depth, node.
    """
    band_of = F.floor(F.col("depth") / band)
    sums = [F.sum(name).alias(name) for name in names]
    above = paths.select("conv_id", band_of.alias("band"), F.col("depth").alias("height"), F.col("node").alias("ancestor"))
    totals = (values.withColumn("band", band_of).join(above, ["conv_id", "band"]).filter("height <= depth")
              .groupBy(F.col("ancestor").alias("node")).agg(*sums))
    if deepest < band:
        return totals
    totals = materialize(totals)
    is_top, level = F.col("depth") % band == 0, band_of.alias("depth")
    tops = materialize(values.filter(is_top).select("node", "conv_id", level).join(totals, "node"))
    complete = subtree_totals(tops, paths.filter(is_top).select("conv_id", level, "node"), deepest // band, names, band)
    rising = (tops.filter("depth > 0").select("node", "conv_id", (F.col("depth") - 1).alias("band")).join(complete, "node")
              .join(above, ["conv_id", "band"]).select(F.col("ancestor").alias("node"), *names))
    return totals.union(rising).groupBy("node").agg(*sums)


def ending_digests(paths: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 over the ids of the conversations that end at a node, in
    ascending order and joined by commas. Ids stream through the digest; no list is held."""
    schema = "node struct<a:long,b:long>, ends_sha256 string"

    def digests(batches):
        node, digest = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b, ids = (batch.column(i).to_numpy() for i in range(3))
            starts = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])]).tolist()
            done = []
            for start, end in zip(starts, [*starts[1:], len(ids)]):
                listed = ",".join(map(str, ids[start:end].tolist())).encode()
                if node == (a[start], b[start]):
                    digest.update(b"," + listed)
                    continue
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = (a[start], b[start]), hashlib.sha256(listed)
            yield rows(done)
        if node is not None:
            yield rows([(node, digest.hexdigest())])

    def rows(done):
        nodes = pa.StructArray.from_arrays([pa.array([int(n[i]) for n, _ in done], pa.int64()) for i in range(2)], ["a", "b"])
        return pa.RecordBatch.from_arrays([nodes, pa.array([d for _, d in done], pa.string())], ["node", "ends_sha256"])

    ends = paths.filter("ends").select("node.a", "node.b", "conv_id")
    return ends.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(digests, schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """One row per node of the trie over ``turns`` (conv_id, turn, role, text).

    conv_id is the smallest conversation through the node and, with depth, names it;
    parent_conv_id is that of its parent (null for the root). n_convs counts the conversations
    through it, n_children its children and n_leaves the nodes without children in its subtree. saved_tokens
    sums, over its subtree, the words of a node's last turn for all conversations but one.
    ends_sha256 stands for the set of conversations that end exactly there.
    """
    paths = materialize(prefixes(turns, conversations))
    deepest = paths.agg(F.max("depth")).first()[0] or 0
    counted = materialize(paths.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words")))
    children = counted.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = materialize(counted.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))))
    values = nodes.select("node", "conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    totals = subtree_totals(values, paths.select("conv_id", "depth", "node"), deepest, ["n_leaves", "saved_tokens"], band)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals, "node").join(ending_digests(paths), "node", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")))
