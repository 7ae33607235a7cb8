"""Near-duplicate embeddings: links of high cosine found by a forest of random-projection trees.

A tree splits the vectors of one label again and again at the median of a random direction
until few enough are left to compare with one another. Vectors near a split go to both sides
(spill), and each tree has its own directions, so a close pair that one tree separates
meets in others. Every pair that meets is verified with its exact cosine; none is guessed.

A tree is grown for all its parts at once, a few levels a round, from a bounded sample of each
part that is still too large; every vector is then sent down. Parts that no direction can
separate, such as thousands of near copies of one vector, stay whole and are compared in
blocks, each a task of its own.

A pair may meet in several leaves. It counts in the first of them, which both vectors can
tell from their lists of leaves, so that leaves report sums and one link to a representative
for each vector, never their pairs.

Defined cases: equal vectors are compared once and are links of one another; rows whose label is
null, or whose vector is null, zero, empty or holds null or non-finite numbers, link with
nothing; vectors of different lengths are never compared; an empty table gives no rows. Other
columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.checkpoints import materialize
from topicflow.llm.components import connected_components
from topicflow.llm.tables import read_table

COSINE = 0.93
TREES = 6
LEAF_ROWS = 1024
SAMPLE_ROWS = 4096  # of each part, to find the medians of up to LEVELS splits
LEVELS = 6
SPILL = 0.5  # half-width of the overlap, in standard deviations of a barely linked pair's distance
SPLITS = 0.7  # a split that sends more than this share of a part to both sides is not worth it
DEPTHS = 58  # a leaf is known by its tree and the path to it, in one long


def directions(tree: int, first_level: int, levels: int, dimensions: int) -> np.ndarray:
    """Random unit vectors (columns), one for each level of a tree."""
    found = [np.random.default_rng([tree, level]).standard_normal(dimensions) for level in range(first_level, first_level + levels)]
    return np.array([v / np.linalg.norm(v) for v in found]).reshape(levels, dimensions).T


def _unit(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    """Vectors of one length as unit doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    found = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)
    found = found / np.abs(found).max(1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _overlap(cosine: float, dimensions: int) -> float:
    return SPILL * np.sqrt((2 - 2 * cosine) / dimensions)


def _medians(cosine: float, leaf_rows: int):
    """Function that finds where to split one part, from its sample: a heap of medians, NaN where it stays whole."""

    def fit(key, sample):
        tree, path = key[0].as_py(), key[2].as_py()
        vectors = _unit(sample["vector"], sample.num_rows)
        levels = int(min(LEVELS, np.ceil(np.log2(sample["rows"][0].as_py() / leaf_rows))))
        along = vectors @ directions(tree, path.bit_length() - 1, levels, vectors.shape[1])
        width = _overlap(cosine, vectors.shape[1])
        splits = np.full((1 << levels) - 1, np.nan)
        parts = {1: np.arange(len(vectors))}
        for place in range(1, 1 << levels):
            if place not in parts or len(parts[place]) < 2:
                continue
            values = along[parts[place], place.bit_length() - 1]
            median = np.median(values)
            low, high = values <= median + width, values > median - width
            if (low & high).mean() <= SPLITS:
                splits[place - 1] = median
                parts[2 * place], parts[2 * place + 1] = parts[place][low], parts[place][high]
        return pa.table({"tree": [tree], "space": [key[1]], "path": [path], "splits": [splits]},
                        pa.schema([("tree", pa.int32()), ("space", pa.string()), ("path", pa.int64()), ("splits", pa.list_(pa.float64()))]))

    return fit


def _send_down(cosine: float):
    """Function that sends vectors down the splits of their part, to both sides near a split."""

    def send(batches):
        for batch in batches:
            trees, paths = batch["tree"].to_numpy(), batch["path"].to_numpy()
            splits = batch["splits"].to_pylist()
            sizes = np.array([len(v) for v in batch["vector"]])
            depths = np.array([int(p).bit_length() - 1 for p in paths])
            kinds = np.unique(np.column_stack([trees, depths, sizes]), axis=0) if len(paths) else []
            for tree, depth, dimensions in kinds:
                rows = np.flatnonzero((trees == tree) & (depths == depth) & (sizes == dimensions))
                vectors = _unit(batch["vector"].take(pa.array(rows)), len(rows))
                along = vectors @ directions(int(tree), int(depth), LEVELS, int(dimensions))
                width = _overlap(cosine, int(dimensions))
                medians = np.full((len(rows), 1 << LEVELS), np.nan)
                for i, row in enumerate(rows.tolist()):
                    medians[i, 1:len(splits[row]) + 1] = splits[row]
                at, place, done = np.arange(len(rows)), np.ones(len(rows), np.int64), []
                for level in range(LEVELS + 1):
                    split = medians[at, place] if level < LEVELS else np.full(len(at), np.nan)
                    ends = np.isnan(split)
                    whole = np.array([1 << level <= len(splits[rows[i]]) for i in at[ends].tolist()], bool)
                    done.append((at[ends], place[ends], whole))
                    at, place, split = at[~ends], place[~ends], split[~ends]
                    if not len(at):
                        break
                    value = along[at, level]
                    low, high = value <= split + width, value > split - width
                    at, place = np.r_[at[low], at[high]], np.r_[2 * place[low], 2 * place[high] + 1]
                at, place, whole = (np.concatenate(parts) for parts in zip(*done))
                if len(at):
                    own = pa.array(rows[at])
                    steps = np.array([int(p).bit_length() - 1 for p in place], np.int64)
                    path = (paths[rows[at]] << steps) + place - (1 << steps)
                    yield pa.RecordBatch.from_arrays(
                        [batch["tree"].take(own), batch["space"].take(own), pa.array(path), pa.array(whole),
                         batch["node"].take(own), batch["vector"].take(own)],
                        ["tree", "space", "path", "whole", "node", "vector"])

    return send


def leaves(nodes: DataFrame, cosine: float = COSINE, trees: int = TREES, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """(space, leaf, node): the leaves that each node of ``nodes`` (space, node, vector) reaches."""
    part = ["tree", "space", "path"]
    vector = nodes.schema["vector"].dataType.simpleString()
    placed = nodes.select(F.explode(F.array(*[F.lit(t) for t in range(trees)])).alias("tree"), "space",
                          F.lit(1).cast("long").alias("path"), F.lit(False).alias("whole"), "node", "vector")
    leaf = (F.shiftleft(F.col("tree").cast("long"), DEPTHS) + F.col("path")).alias("leaf")
    finished = []
    while True:
        large = materialize(placed.filter("not whole").groupBy(*part).agg(F.count("*").alias("rows"))
                            .filter((F.col("rows") > leaf_rows) & (F.col("path") < 1 << DEPTHS - LEVELS)))
        finished.append(placed.join(large, part, "left").filter("whole or rows is null").select("space", leaf, "node"))
        if large.isEmpty():
            return finished[0] if len(finished) == 1 else materialize(_union(finished))
        too_large = placed.filter("not whole").join(large, part)
        chosen = F.pmod(F.xxhash64("node", "tree"), F.lit(1 << 30)) < (1 << 30) * (SAMPLE_ROWS / F.col("rows"))
        splits = materialize(too_large.filter(chosen).groupBy(*part).applyInArrow(
            _medians(cosine, leaf_rows), "tree int, space string, path long, splits array<double>"))
        placed = materialize(too_large.drop("rows", "whole").join(splits, part).mapInArrow(
            _send_down(cosine), f"tree int, space string, path long, whole boolean, node long, vector {vector}"))


def _union(frames: list[DataFrame]) -> DataFrame:
    first, *others = frames
    for other in others:
        first = first.union(other)
    return first


def _compare(cosine: float):
    """Function that finds the links among the vectors of a leaf, or between two blocks of a large one.

    Returns for each linked node the copies it is linked with, of those pairs that have not met
    in an earlier leaf, and a representative of the nodes that links lead to.
    """

    def links(key, group):
        leaf, same = key[1].as_py(), key[2].as_py() == key[3].as_py()
        side = group["block"].to_numpy() == key[2].as_py()
        vectors = _unit(group["vector"], group.num_rows)
        close = vectors @ vectors.T >= cosine
        if same:
            np.fill_diagonal(close, False)
        else:
            close &= side[:, None] != side
        linked = np.flatnonzero(close.any(1))
        close = close[np.ix_(linked, linked)]
        copies, nodes = group["copies"].to_numpy()[linked], group["node"].to_numpy()[linked]
        reached = group["leaves"].take(pa.array(linked)).combine_chunks()
        row = np.repeat(np.arange(len(linked)), reached.value_lengths().to_numpy(zero_copy_only=False))
        other = reached.flatten().to_numpy()
        earlier = other < leaf
        _, column = np.unique(other[earlier], return_inverse=True)
        before = np.zeros((len(linked), column.max(initial=-1) + 1), np.float32)
        before[row[earlier], column] = 1
        first_here = close & (before @ before.T == 0)
        return pa.table({"node": nodes, "links": first_here @ copies, "root": nodes[_representatives(close)]},
                        pa.schema([("node", pa.int64()), ("links", pa.int64()), ("root", pa.int64())]))

    return links


def _representatives(close: np.ndarray) -> np.ndarray:
    """Index of one member of each row's component."""
    found = np.full(len(close), -1)
    for start in range(len(close)):
        edge = np.array([start] if found[start] < 0 else [], np.int64)
        while len(edge):
            found[edge] = start
            edge = np.flatnonzero(close[edge].any(0) & (found < 0))
    return found


def node_links(nodes: DataFrame, cosine: float = COSINE, trees: int = TREES, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """(node, links, root) for linked nodes of ``nodes`` (space, node, copies, vector), in several rows each."""
    reached = materialize(leaves(nodes, cosine, trees, leaf_rows))
    block_rows = 2 * leaf_rows
    large = (reached.groupBy("space", "leaf").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
             .filter("blocks > 1"))
    own = reached.groupBy("node").agg(F.collect_list("leaf").alias("leaves"))
    members = nodes.join(own, "node").withColumn("leaf", F.explode("leaves")).join(large, ["space", "leaf"], "left")
    blocks = F.coalesce("blocks", F.lit(1))
    pairs = (members.withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("space", "leaf", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"),
                     "block", "node", "copies", "vector", "leaves"))
    return pairs.groupBy("space", "leaf", "low", "high").applyInArrow(_compare(cosine), "node long, links long, root long")


def _comparable(vector: Column, label: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(label.isNotNull() & (F.size(vector) > 0) & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def embedding_duplicates(vectors: DataFrame, cosine: float = COSINE, trees: int = TREES, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links (other vectors of
    the same label found with at least this cosine), component_id (smallest vec_id that links
    lead to) and kept (whether that is the row's own id)."""
    vector, label = F.col("embedding"), F.col("label")
    rows = vectors.select("vec_id", F.when(_comparable(vector, label), vector).alias("vector"),
                          F.concat_ws("/", F.size(vector), label.cast("string")).alias("space"))
    key = F.when(F.col("vector").isNotNull(), F.struct(F.xxhash64(F.lit(1), "space", "vector").alias("a"),
                                                       F.xxhash64(F.lit(2), "space", "vector").alias("b")))
    rows = rows.withColumn("key", key)
    nodes = materialize(rows.filter("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("space").alias("space"),
        F.first("vector").alias("vector")).withColumn("node", F.monotonically_increasing_id()))
    found = materialize(node_links(nodes.select("space", "node", "copies", "vector"), cosine, trees, leaf_rows))
    members = connected_components(found, "node", "root").join(nodes.select("node", "first_id"), "node")
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = members.join(smallest, "root").select("node", "component_id")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = (nodes.select("key", "node", "first_id", "copies").join(links, "node", "left").join(components, "node", "left")
             .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "first_id").alias("component_id")))
    return (rows.select("vec_id", "key").join(known, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def document_embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate component of every embedding."""
    return embedding_duplicates(read_table(spark, tables_dir, "embeddings"))
