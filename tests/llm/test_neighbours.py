"""Nearest neighbours found by descent, against a comparison of all pairs."""

from collections import defaultdict

import numpy as np

from vitrine.llm import neighbours

DDL = "vec_id bigint, embedding array<float>, label int"


def nearest_of_all(rows, query, k):
    """(vec_id, score) of the k rows with the greatest inner product."""
    vectors = {i: np.array(v, dtype=np.float32).astype(float) for i, v in rows}
    scores = [(-(v * vectors[query]).sum(), i) for i, v in vectors.items() if i != query]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def found_by_query(df):
    found = defaultdict(list)
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        found[r.query_id].append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def test_recall_on_vectors_of_different_lengths(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(900, 16)) + 2 * rng.normal(size=(6, 16))[rng.integers(0, 6, 900)]
    rows = [(i, (v * rng.uniform(0.5, 2)).tolist()) for i, v in enumerate(x)]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], DDL).selectExpr("*", "1 AS node", "'x' AS place").repartition(5)
    found = found_by_query(neighbours.nearest_rows(df, df.vec_id % 20 == 0, 10))
    assert sorted(found) == list(range(0, 900, 20))
    hits = 0
    for query, near in found.items():
        want = nearest_of_all(rows, query, 10)
        assert len(near) == 10 and near == sorted(near, key=lambda x: (-x[1], x[0]))
        exact = dict(nearest_of_all(rows, query, len(rows)))
        assert all(abs(exact[i] - score) < 1e-9 for i, score in near)
        hits += len({i for i, _ in want} & {i for i, _ in near})
    assert hits >= 0.9 * 10 * len(found)


def test_copies_odd_rows_and_few_vectors(spark):
    # A third of all rows hold the same vector; few other vectors, so all must be found exactly.
    rows = [(i, [1.0, 0.0]) for i in range(30)] + [(100 + i, [0.5, float(i)]) for i in range(4)]
    odd = [(200, None), (220, []), (240, [0.0, 0.0]), (260, [None, 1.0]), (280, [float("nan"), 1.0]), (300, [1.0]),
           (None, [1.0, 1.0])]
    df = spark.createDataFrame([(i, v, None) for i, v in rows + odd], DDL)
    found = found_by_query(neighbours.nearest_rows(df, df.vec_id % 20 == 0, 20))
    assert sorted(found) == [0, 20, 100]
    for query, near in found.items():
        assert near == nearest_of_all(rows, query, 20)
    pair = df.where("vec_id IN (100, 101)")
    assert found_by_query(neighbours.nearest_rows(pair, pair.vec_id == 100, 20)) == {100: [(101, 0.25)]}
    alone = df.where("vec_id = 100")
    assert neighbours.nearest_rows(alone, alone.vec_id == 100, 20).count() == 0
    assert neighbours.nearest_rows(df.limit(0), df.vec_id == 1, 20).count() == 0


def test_vectors_are_sent_in_proportion_to_their_number(spark):
    rng = np.random.default_rng(3)
    for count in (200, 1600):
        df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(count, 8)))], "first bigint, embedding array<double>")
        nodes = neighbours.number_nodes(neighbours.place_nodes(df.repartition(8)))
        sent = neighbours.meetings(neighbours.first_lists(nodes, 10), nodes, 10)
        assert count * 10 < sent.count() <= count * (10 + neighbours.LISTED_BY + 1)
