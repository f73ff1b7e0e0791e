"""Nearest neighbours by inner product: a neighbour graph built by NN-descent, searched greedily.

A neighbour of a neighbour is likely a neighbour. Starting from rough lists, each round
lets all neighbours of a vector meet each other and keeps the nearest in each one's list,
until hardly any list changes. A search starts at the query's own place in the graph and
walks on to neighbours of the nearest vectors found, until these have all been visited.

Both are joins over tables of edges, so the graph is never held in one place. Equal vectors
are one node, however many rows have them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import checkpoint_root

# Neighbours in each list, at least. High-dimensional data need long lists: with half as many,
# descent gets stuck well before it has found most neighbours.
NEIGHBOURS = 52
# Vectors that list a vector, which meet those that it lists itself in each round.
LISTED_BY = 8
# What a vector can take from one meeting; others come up again in other meetings.
TAKEN = 8
# Random orders of all vectors for the first lists, the hyperplanes that make an order, and
# the vectors in sequence that are compared with each other.
ORDERS, HYPERPLANES, BLOCK = 3, 24, 512
# Building ends when fewer than this share of all list entries are new.
CHANGED = 0.05
# Nodes with a common home, as a power of two.
HOME_BITS = 8


def _dense(vectors: pa.Array, dtype: str) -> np.ndarray:
    """Equally long vectors, given as lists or as packed bytes, as rows."""
    if pa.types.is_binary(vectors.type):
        return np.frombuffer(b"".join(vectors.to_pylist()), dtype=dtype).reshape(len(vectors), -1)
    return vectors.flatten().to_numpy().astype(dtype).reshape(len(vectors), -1)


def searchable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the rows that take part.

    Left out are vectors that are NULL, empty or all zero, that hold NULL or non-finite
    numbers, or that are not as long as most others are.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.forall("embedding", lambda x: F.abs(x) < float("inf")) & F.exists("embedding", lambda x: x != 0))
    usual = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("embedding") == (usual.length if usual else 0))


def pack_vectors(distinct: DataFrame) -> DataFrame:
    """(node, place): each vector's own numbers in double precision."""
    def pack(batches):
        for batch in batches:
            if len(batch):
                rows = _dense(batch.column("embedding"), "<f8")
                yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([r.tobytes() for r in rows], pa.binary())],
                                                 names=["node", "place"])
    return distinct.select("node", "embedding").mapInArrow(pack, "node bigint, place binary")


def place_nodes(distinct: DataFrame) -> DataFrame:
    """(first, embedding, place): each vector as a point on the unit sphere, in half precision.

    All are divided by the greatest length and get one more component that makes up for
    what they are shorter. Then the nearest points are those with the greatest inner product.
    """
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    longest = distinct.agg(F.max(F.sqrt(squares))).first()[0]

    def place(batches):
        for batch in batches:
            if len(batch):
                rows = _dense(batch.column("embedding"), "<f8") / longest
                rest = np.sqrt(np.maximum(1 - (rows * rows).sum(axis=1, keepdims=True), 0))
                points = np.hstack([rows, rest]).astype("<f2")
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([p.tobytes() for p in points], pa.binary())],
                                                 names=["first", "embedding", "place"])
    return distinct.select("first", "embedding").mapInArrow(place, "first bigint, embedding array<double>, place binary")


def _edges(a: np.ndarray, b: np.ndarray, score: np.ndarray) -> pa.Table:
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "score": pa.array(score, pa.float32())})


def _sides(seed: int):
    """Which sides of random hyperplanes a vector is on, the bits of one number."""
    def find(batches):
        for batch in batches:
            if len(batch):
                places = _dense(batch.column("place"), "<f2").astype(np.float32)
                planes = np.random.default_rng(seed).normal(size=(places.shape[1], HYPERPLANES)).astype(np.float32)
                key = (places @ planes > 0) @ (1 << np.arange(HYPERPLANES)[::-1])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(key)], names=[*batch.schema.names, "side"])
    return find


def _in_sequence(points: DataFrame, key: str, seed: int) -> DataFrame:
    """The points in an order in which near ones often stand near each other."""
    ddl = ", ".join(f"{name} {kind}" for name, kind in points.dtypes)
    return (points.mapInArrow(_sides(seed), f"{ddl}, side bigint")
            .repartitionByRange("side", key).sortWithinPartitions("side", key).drop("side"))


def number_nodes(points: DataFrame) -> DataFrame:
    """(node, embedding, place): near points often get near numbers, and so a common home."""
    return (_in_sequence(points, "first", ORDERS)
            .select(F.monotonically_increasing_id().alias("node"), "embedding", "place").checkpoint())


def _home(node: str) -> Column:
    """The group of nodes that are worked on together."""
    return F.shiftright(node, HOME_BITS).alias("home")


def _firsts(*keys: np.ndarray) -> np.ndarray:
    """For sorted rows, whether a row's keys differ from those of the row before."""
    new = np.ones(len(keys[0]), dtype=bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return new


def _nearest(edges: DataFrame, neighbours: int) -> DataFrame:
    """The nearest of each node's neighbours; ``fresh`` marks those that were not listed before."""
    once = edges.repartition("a").groupBy("a", "b").agg(F.max("score").alias("score"), F.bool_and("fresh").alias("fresh"))
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("score"), "b"))
    return once.withColumn("at", place).where(F.col("at") <= neighbours).drop("at").checkpoint()


def first_lists(nodes: DataFrame, neighbours: int) -> DataFrame:
    """Rough lists from comparing what stands near each other in random orders."""
    def compare(batches):
        for batch in batches:
            for k in range(0, len(batch), BLOCK):
                part = batch.slice(k, BLOCK)
                nodes, places = part.column("node").to_numpy(), _dense(part.column("place"), "<f2").astype(np.float32)
                scores = places @ places.T
                np.fill_diagonal(scores, -np.inf)
                near = np.argsort(-scores, axis=1)[:, :min(neighbours, len(nodes) - 1)]
                row = np.repeat(np.arange(len(nodes)), near.shape[1])
                yield from _edges(nodes[row], nodes[near.ravel()], scores[row, near.ravel()]).to_batches()

    found = None
    for seed in range(ORDERS):
        edges = _in_sequence(nodes.select("node", "place"), "node", seed).mapInArrow(compare, "a bigint, b bigint, score float")
        found = edges if found is None else found.union(edges)
    return _nearest(found.withColumn("fresh", F.lit(True)), neighbours)


def _meet(members: pa.Table) -> pa.Table:
    """What those that meet at the same node a can take from each other: pairs nearer than the worst in the first one's list.

    Two that were both listed before have met already.
    """
    a, b, fresh = (members[c].to_numpy() for c in ("a", "b", "fresh"))
    order = np.lexsort((~fresh, b, a))
    order = order[_firsts(a[order], b[order])]
    node, fresh, worst = b[order], fresh[order], members["worst"].to_numpy()[order]
    places = _dense(members["place"].combine_chunks(), "<f2")[order]
    starts = np.flatnonzero(_firsts(a[order]))
    sizes = np.diff(np.append(starts, len(order)))
    inside = np.arange(sizes.max()) < sizes[:, None]
    at = np.where(inside, starts[:, None] + np.arange(sizes.max()), 0)
    new, group = fresh[at] & inside, places[at].astype(np.float32)
    scores = group @ group.transpose(0, 2, 1)
    useful = (scores > worst[at][:, :, None]) & (new[:, :, None] | new[:, None]) & inside[:, :, None] & inside[:, None]
    scores[~useful | np.eye(sizes.max(), dtype=bool)] = -np.inf
    best = np.argpartition(-scores, min(TAKEN, scores.shape[2] - 1), axis=2)[:, :, :TAKEN]
    which, i, taken = np.nonzero(np.take_along_axis(scores, best, axis=2) > -np.inf)
    j = best[which, i, taken]
    a, b, score = node[at[which, i]], node[at[which, j]], scores[which, i, j]
    order = np.lexsort((b, a))
    once = order[_firsts(a[order], b[order])]
    return _edges(a[once], b[once], score[once])


def _listed_by(graph: DataFrame) -> DataFrame:
    """Edges turned round, at most ``LISTED_BY`` to each vector, fresh ones first."""
    place = F.row_number().over(Window.partitionBy("b").orderBy(F.desc("fresh"), F.xxhash64("a", "b")))
    return graph.withColumn("at", place).where(F.col("at") <= LISTED_BY).select(F.col("b").alias("a"), F.col("a").alias("b"), "fresh")


def meetings(graph: DataFrame, nodes: DataFrame, neighbours: int) -> DataFrame:
    """(b, a, fresh, place, worst): who meets at each node a, with what they bring.

    A vector is sent to those that list it and a few that it lists, so the number of rows
    grows with that of the vectors, however these are grouped.
    """
    self = nodes.select(F.col("node").alias("a"), F.col("node").alias("b"), F.lit(False).alias("fresh"))
    met = graph.select("a", "b", "fresh").union(_listed_by(graph)).union(self)
    worst = graph.groupBy(F.col("a").alias("node")).agg(F.when(F.count("*") == neighbours, F.min("score")).alias("worst"))
    known = nodes.join(worst, "node", "left").select(
        F.col("node").alias("b"), "place", F.coalesce("worst", F.lit(-2.0)).cast("float").alias("worst"))
    return met.join(known, "b")


def neighbour_graph(nodes: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """(a, b, score, fresh): for each node about its nearest others, built by NN-descent."""
    graph, count = first_lists(nodes, neighbours), nodes.count()
    while True:
        found = meetings(graph, nodes, neighbours).groupBy(_home("a")).applyInArrow(_meet, "a bigint, b bigint, score float")
        graph = _nearest(graph.withColumn("fresh", F.lit(False)).union(found.withColumn("fresh", F.lit(True))), neighbours)
        if graph.where("fresh").count() <= CHANGED * count * neighbours:
            return graph


def _asked(queries: DataFrame, places: DataFrame) -> DataFrame:
    """(node, asked): the places of the queries a."""
    return (places.select("node", F.col("place").alias("asked"))
            .join(queries.select(F.col("a").alias("node")), "node", "left_semi").checkpoint())


def _products(pairs: DataFrame, asked: DataFrame, places: DataFrame, dtype: str, left_out: int = 0) -> DataFrame:
    """(a, b, score): inner products of pairs, each a among those ``asked``, without the last ``left_out`` components."""
    def multiply(pairs: pa.Table, queries: pa.Table) -> pa.Table:
        queries = queries.sort_by("node").combine_chunks()
        theirs, a = _dense(queries["asked"].combine_chunks(), dtype), np.searchsorted(queries["node"].to_numpy(), pairs["a"].to_numpy())
        scores = [np.zeros(0)]
        for k in range(0, len(a), 1 << 14):
            ours = _dense(pairs["place"].slice(k, 1 << 14).combine_chunks(), dtype)
            scores.append((ours.astype("<f8") * theirs[a[k:k + (1 << 14)]])[:, :ours.shape[1] - left_out].sum(axis=1))
        return pa.table({"a": pairs["a"], "b": pairs["b"], "score": np.concatenate(scores)})
    sent = pairs.join(places.select(F.col("node").alias("b"), "place"), "b")
    return sent.groupBy(_home("a")).cogroup(asked.groupBy(_home("node"))).applyInArrow(multiply, "a bigint, b bigint, score double")


def greedy_search(graph: DataFrame, nodes: DataFrame, starts: DataFrame, width: int) -> DataFrame:
    """(a, b): the ``width`` nearest nodes b found for every node a of ``starts``, itself included.

    All searches go on together: each round visits the neighbours of the nearest nodes that
    a search has found but not visited yet.
    """
    ways = (graph.select("a", "b").union(_listed_by(graph).select("a", "b")).distinct()
            .select(F.col("a").alias("via"), F.col("b").alias("next")).checkpoint())
    asked = _asked(starts, nodes)
    best = starts.select("a", F.col("a").alias("b"), F.lit(2.0).alias("score"), F.lit(True).alias("fresh"))
    while True:
        steps = (best.where("fresh").join(ways, F.col("b") == F.col("via")).select("a", F.col("next").alias("b")).distinct()
                 .join(best.select("a", "b"), ["a", "b"], "left_anti").checkpoint())
        if steps.isEmpty():
            return best.select("a", "b")
        # A query has no use for the component that makes up for length: only the others count.
        new = _products(steps, asked, nodes, "<f2", 1)
        best = _nearest(best.withColumn("fresh", F.lit(False)).union(new.withColumn("fresh", F.lit(True))), width)


def nearest_rows(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """For each row that ``is_query`` chooses, the k nearest other rows found: query_id, rank, vec_id, score.

    ``score`` is the inner product in double precision; equal scores are ranked by vec_id.
    Rows that can't be compared take no part (see ``searchable``). Ids must be unique, since
    a query leaves out only its own row by id; of rows without an id, none is a neighbour.
    """
    checkpoint_root(vectors.sparkSession)
    rows = searchable(vectors).where("vec_id IS NOT NULL")
    distinct = rows.groupBy("embedding").agg(F.min("vec_id").alias("first")).checkpoint()
    if distinct.isEmpty():
        return rows.where(is_query).select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    nodes = number_nodes(place_nodes(distinct))
    members = rows.join(nodes.select("node", "embedding"), "embedding").select("node", "vec_id").checkpoint()
    queries = members.where(is_query)
    starts = queries.select(F.col("node").alias("a")).distinct().checkpoint()
    found = greedy_search(neighbour_graph(nodes, max(NEIGHBOURS, k + 1)), nodes, starts, 3 * k)
    places = pack_vectors(nodes)
    exact = _products(found, _asked(starts, places), places, "<f8")

    # Of equal vectors, a list of k others and the query itself can only hold the first k + 1.
    order = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    copies = members.withColumn("at", order).where(F.col("at") <= k + 1).select(F.col("node").alias("b"), "vec_id")
    nearest = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("score"), "vec_id"))
    lists = (exact.join(copies, "b").withColumn("at", nearest).where(F.col("at") <= k + 1)
             .groupBy("a").agg(F.sort_array(F.collect_list(F.struct("at", "vec_id", "score"))).alias("near")))
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (queries.select(F.col("vec_id").alias("query_id"), F.col("node").alias("a")).join(lists, "a")
            .select("query_id", F.posexplode(others).alias("rank", "near"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "near.vec_id", "near.score"))
