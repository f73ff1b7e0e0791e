"""Near-duplicate vectors: an epsilon grid order join of all vectors by cosine similarity."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import label_components, local_roots
from vitrine.session import checkpoint_root

# Leading principal dimensions that order the vectors and bound the intervals.
GRID_DIMENSIONS = 6
# Vectors in one interval of the sequence, and in the smaller ones it is compared by.
INTERVAL = 2_048
SUB_INTERVAL = 256
# Intervals joined into one of the next level.
FAN_OUT = 8
# Intervals on either side of a tile, which one task compares at a time, at most (1 MB each for 64
# dimensions); with few intervals, tiles are smaller so that there are enough for all tasks.
TILE, TILES_PER_SIDE = 32, 8
# Room for rounding when distances between boxes are compared with the join distance.
ROUNDING = 1e-9


def _unit(vectors: pa.Array) -> np.ndarray:
    """Rows of length 1 in double precision."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """(embedding, id, copies) of the distinct vectors that can be compared.

    Vectors that are NULL, empty, all zero, or hold NULL or non-finite numbers are left out.
    """
    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    embedding = F.col("embedding").cast("array<double>")
    return (vectors.select("vec_id", embedding.alias("embedding"))
            .where(F.forall("embedding", usable) & F.exists("embedding", lambda x: x != 0))
            .groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))


def principal_dimensions(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """The directions in which the unit vectors spread most, one column each."""
    def moments(batches):
        total = None
        for batch in batches:
            if len(batch):
                unit = np.column_stack([_unit(batch.column("embedding")), np.ones(len(batch))])
                total = unit.T @ unit + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], names=["at", "sum"])

    sums = (vectors.select("embedding").mapInArrow(moments, "at bigint, sum double")
            .groupBy("at").agg(F.sum("sum").alias("sum")).toPandas().sort_values("at")["sum"].to_numpy())
    size = int(round(len(sums) ** 0.5))
    total = sums.reshape(size, size)
    mean = total[-1, :-1] / total[-1, -1]
    _, directions = np.linalg.eigh(total[:-1, :-1] / total[-1, -1] - np.outer(mean, mean))
    return directions[:, ::-1][:, :dimensions]


def grid_sequence(vectors: DataFrame, directions: np.ndarray, distance: float) -> DataFrame:
    """Intervals of the vectors in epsilon grid order, each with the box that holds its projections.

    The grid has cells of the join distance on each direction; vectors are sorted by cell.
    """
    def project(batches):
        for batch in batches:
            cells = np.floor(_unit(batch.column("embedding")) @ directions / distance).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(cells), pa.list_(pa.int32()))],
                                             names=[*batch.schema.names, "cell"])

    def cut(batches):
        place = 0
        for table in _regrouped(batches, INTERVAL):
            near = _unit(table.column("embedding").combine_chunks()) @ directions
            yield pa.RecordBatch.from_pydict({
                "place": [place], "low": [near.min(axis=0)], "high": [near.max(axis=0)],
                "ids": [table.column("id").to_numpy()], "copies": [table.column("copies").to_numpy()],
                "unit": [_unit(table.column("embedding").combine_chunks()).tobytes()]})
            place += 1

    ordered = (vectors.mapInArrow(project, "embedding array<double>, id bigint, copies bigint, cell array<int>")
               .repartitionByRange("cell", "id").sortWithinPartitions("cell", "id").drop("cell"))
    return ordered.mapInArrow(cut, "place bigint, low array<double>, high array<double>, ids array<bigint>, "
                                   "copies array<bigint>, unit binary").withColumn("part", F.spark_partition_id())


def _regrouped(batches, rows: int):
    """The rows of all batches as tables of exactly ``rows`` rows, but for the last."""
    waiting, n = [], 0
    for batch in batches:
        while len(batch):
            waiting.append(batch.slice(0, rows - n))
            n += len(waiting[-1])
            batch = batch.slice(len(waiting[-1]))
            if n == rows:
                yield pa.Table.from_batches(waiting)
                waiting, n = [], 0
    if n:
        yield pa.Table.from_batches(waiting)


def near_intervals(boxes: DataFrame, distance: float) -> DataFrame:
    """Pairs (a, b), a <= b, of intervals whose boxes are within the distance.

    ``boxes`` holds ``at`` (0, 1, 2, ... in sequence), ``low`` and ``high``. Neighbouring
    intervals are joined level by level into one that holds all; from there down, only the
    parts of pairs that are near enough are compared.
    """
    levels, count = [boxes], boxes.count()
    while count > 1:
        dimensions = range(GRID_DIMENSIONS)
        levels.append(levels[-1].groupBy(F.floor(F.col("at") / FAN_OUT).alias("at")).agg(
            F.array(*[F.min(F.col("low")[k]) for k in dimensions]).alias("low"),
            F.array(*[F.max(F.col("high")[k]) for k in dimensions]).alias("high")))
        count = -(-count // FAN_OUT)
    pairs = levels.pop().select(F.col("at").alias("a"), F.col("at").alias("b"))
    while levels:
        parts = levels.pop().withColumn("up", F.floor(F.col("at") / FAN_OUT))
        a, b = (parts.select(*[F.col(c).alias(f"{c}_{side}") for c in parts.columns]) for side in "ab")
        gaps = F.zip_with(F.zip_with("low_a", "high_b", lambda x, y: x - y), F.zip_with("low_b", "high_a", lambda x, y: x - y),
                          lambda x, y: F.greatest(x, y, F.lit(0.0)))
        apart = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
        pairs = (pairs.join(a, F.col("a") == F.col("up_a")).join(b, F.col("b") == F.col("up_b"))
                 .where((F.col("at_a") <= F.col("at_b")) & (apart <= distance * distance + ROUNDING))
                 .select(F.col("at_a").alias("a"), F.col("at_b").alias("b")))
    return pairs


def _compare(min_cosine: float, distance: float, directions: np.ndarray):
    """Links between the vectors of the pairs of one tile: for each linked vector its root and how many it meets."""
    def compare(pairs: pa.Table, data: pa.Table) -> pa.Table:
        blocks, size = {}, 0
        for k in range(len(data)):
            unit = np.frombuffer(data["unit"][k].as_buffer()).reshape(len(data["ids"][k]), -1)
            near = unit @ directions
            parts = [slice(at, min(at + SUB_INTERVAL, len(unit))) for at in range(0, len(unit), SUB_INTERVAL)]
            blocks[data["at"][k].as_py()] = size, unit, [(p, near[p].min(axis=0), near[p].max(axis=0)) for p in parts]
            size += len(unit)
        ids, copies = (np.concatenate([data[c][k].values.to_numpy() for k in range(len(data))]) for c in ("ids", "copies"))
        met, links = np.zeros(size, dtype=np.int64), [np.zeros((2, 0), dtype=np.int64)]
        for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist()):
            (start_a, unit_a, parts_a), (start_b, unit_b, parts_b) = blocks[a], blocks[b]
            found = [np.zeros((2, 0), dtype=np.int64)]
            for pa_, low_a, high_a in parts_a:
                for pb, low_b, high_b in parts_b:
                    gap = np.maximum(np.maximum(low_a - high_b, low_b - high_a), 0)
                    if gap @ gap > distance * distance + ROUNDING:
                        continue
                    linked = unit_a[pa_] @ unit_b[pb].T >= min_cosine
                    if a == b and pa_ == pb:
                        np.fill_diagonal(linked, False)
                    i, j = np.nonzero(linked)
                    if len(i):
                        in_a, in_b = slice(start_a + pa_.start, start_a + pa_.stop), slice(start_b + pb.start, start_b + pb.stop)
                        met[in_a] += linked @ copies[in_b]
                        if a != b:
                            met[in_b] += copies[in_a] @ linked
                        found.append(np.array([i + pa_.start, j + pb.start + (0 if a == b else len(unit_a))]))
            # What a pair of intervals links is kept as one link a vector, however many there are.
            place = np.arange(start_a, start_a + len(unit_a))
            if a != b:
                place = np.r_[place, np.arange(start_b, start_b + len(unit_b))]
            root = local_roots(len(place), *np.concatenate(found, axis=1))
            lower = np.flatnonzero(root != np.arange(len(root)))
            links.append(np.array([place[lower], place[root[lower]]]))
        root, at = local_roots(size, *np.concatenate(links, axis=1)), np.flatnonzero(met)
        return pa.table({"a": ids[at], "b": ids[root[at]], "n_links": met[at]})
    return compare


def tiled(pairs: DataFrame, intervals: int) -> DataFrame:
    """Pairs (a, b) of intervals with the ``tile`` that compares them, up to ``TILE`` intervals on either side.

    An interval is sent to each tile once, not once for each interval it is compared with.
    """
    side = max(1, min(TILE, intervals // TILES_PER_SIDE))
    return pairs.withColumn("tile", F.shiftleft(F.floor(F.col("a") / side), 31) + F.floor(F.col("b") / side))


def link_vectors(vectors: DataFrame, min_cosine: float = 0.95) -> DataFrame:
    """Per row: vec_id, n_links, component_id and kept, linking vectors of at least ``min_cosine``.

    ``n_links`` counts the other rows linked directly, copies included; ``component_id`` is
    the smallest vec_id that links lead to, and ``kept`` marks the row that bears it.
    Vectors that are NULL, zero, or hold NULL or non-finite numbers link with nothing.
    Equal vectors are compared once for all. All vectors must have the same length.
    """
    checkpoint_root(vectors.sparkSession)
    distance = float(np.sqrt(max(2 - 2 * min_cosine, 0))) or ROUNDING
    distinct = distinct_vectors(vectors).checkpoint()
    single = vectors.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    if distinct.isEmpty():
        return single.withColumn("kept", F.lit(True))
    directions = principal_dimensions(distinct, GRID_DIMENSIONS)
    parts = grid_sequence(distinct, directions, distance).checkpoint()
    sizes = sorted((row.part, row.n) for row in parts.groupBy("part").agg(F.count("*").alias("n")).collect())
    before = dict(zip([part for part, _ in sizes], accumulate([n for _, n in sizes], initial=0)))
    start = F.create_map(*[F.lit(x) for item in before.items() for x in item])
    intervals = parts.withColumn("at", start[F.col("part")] + F.col("place"))

    pairs = near_intervals(intervals.select("at", "low", "high"), distance)
    pairs = tiled(pairs, sum(n for _, n in sizes)).checkpoint()
    needed = pairs.select(F.col("tile").alias("to"), F.explode(F.array("a", "b")).alias("at")).distinct()
    data = needed.join(intervals.select("at", "ids", "copies", "unit"), "at")
    links = pairs.groupBy("tile").cogroup(data.groupBy("to")).applyInArrow(
        _compare(min_cosine, distance, directions), "a bigint, b bigint, n_links bigint").checkpoint()

    met = links.groupBy("a").agg(F.sum("n_links").alias("met")).withColumnRenamed("a", "id")
    groups = label_components(distinct.select(F.col("id").alias("node"), F.col("id").alias("value")), links.select("a", "b"))
    known = (distinct.join(met, "id", "left").join(groups.withColumnRenamed("node", "id"), "id")
             .select("embedding", (F.coalesce("met", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.col("component").alias("component_id")).checkpoint())
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    return rows.join(known, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))
