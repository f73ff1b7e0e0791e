"""Connected components of very large graphs, given as pairs of nodes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import checkpoint_root


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 linked by the pairs a[i], b[i]: the smallest node of each one's component."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        lower = root.copy()
        np.minimum.at(lower, root[a], low)
        np.minimum.at(lower, root[b], low)
        while (lower != lower[lower]).any():
            lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    return root


def _shuffled(node: str) -> Column:
    """A node with a hash before it: in that order long chains shrink by a constant share each round."""
    return F.struct(F.xxhash64(node).alias("hash"), F.col(node).alias("id"))


def _roots(links: DataFrame) -> DataFrame:
    """(node, root) of every linked node, all nodes of a component with the same root.

    Each round points every node to its least neighbour and merges nodes with where they
    point. Tables are checkpointed before they are joined, so that Spark can split the
    tasks of a node with very many links.
    """
    edges = links.where("a <> b").select(_shuffled("a").alias("a"), _shuffled("b").alias("b")).distinct().checkpoint()
    rounds = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        up = (both.groupBy("a").agg(F.min("b").alias("up"))
              .select(F.col("a").alias("node"), F.least("a", "up").alias("up")).checkpoint())
        rounds.append(up)
        edges = (edges.join(up, edges.a == up.node).select(F.col("up").alias("a"), "b")
                 .join(up.withColumnRenamed("up", "to"), F.col("b") == F.col("node"))
                 .select("a", F.col("to").alias("b")).where("a <> b").distinct().checkpoint())
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("a").alias("root")).limit(0)
    roots = rounds.pop()
    while rounds:
        later = roots.select(F.col("node").alias("up"), F.col("up").alias("root"))
        roots = (rounds.pop().join(later, "up", "left")
                 .select("node", F.coalesce("root", "up").alias("up")).checkpoint())
    return roots.select("node.id", F.col("up.id").alias("root")).withColumnRenamed("id", "node")


def label_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component): for every node the smallest ``value`` among the nodes it can reach.

    ``nodes`` holds distinct ``node`` and their ``value``; ``links`` holds pairs ``a``, ``b``
    of nodes, in any order and number. A node without links keeps its own value.
    """
    checkpoint_root(nodes.sparkSession)
    rooted = nodes.join(_roots(links), "node", "left").checkpoint()
    smallest = (rooted.where("root IS NOT NULL").groupBy("root").agg(F.min("value").alias("smallest")).checkpoint())
    return rooted.join(smallest, "root", "left").select("node", F.coalesce("smallest", "value").alias("component"))
