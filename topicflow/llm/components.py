"""Connected components of a graph too large for one machine.

Each round gives the nodes a new random order, lets every node follow the first among its
neighbours and itself, and replaces the edges by edges between those followed. Every round
leaves a constant fraction of the nodes, so that the number of rounds grows with the
logarithm of the graph, long chains included; rounds are written to the shared folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.checkpoints import materialize


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node of an edge; nodes of a component share one root, a node
    of that component. Repeated and reversed edges and loops do no harm."""
    edges = materialize(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a is not null and b is not null"))
    followed: list[DataFrame] = []
    while not followed or not edges.isEmpty():
        follow = materialize(_first_neighbours(edges.union(edges.select("b", "a")), len(followed)))
        followed.append(follow)
        ends = [follow.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")) for end in ("a", "b")]
        edges = materialize(edges.join(ends[0], "a").join(ends[1], "b").filter("a_root <> b_root")
                            .select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b"))
                            .distinct())
    return reduce(_follow_on, followed)


def _first_neighbours(edges: DataFrame, salt: int) -> DataFrame:
    """For each node ``a``, the first of itself and its neighbours ``b`` in the order of ``salt``."""
    order = lambda node: F.struct(F.xxhash64(F.lit(salt), node).alias("place"), F.col(node).alias("node"))
    first = edges.groupBy("a").agg(F.min(order("b")).alias("neighbour"))
    return first.select(F.col("a").alias("node"), F.least("neighbour", order("a"))["node"].alias("root"))


def _follow_on(roots: DataFrame, later: DataFrame) -> DataFrame:
    """Replace roots by what they follow in a later round, where they still had edges."""
    later = later.select(F.col("node").alias("root"), F.col("root").alias("later_root"))
    return roots.join(later, "root", "left").select("node", F.coalesce("later_root", "root").alias("root"))
