"""Vector compression against a plain version in Python's own whole numbers."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from vitrine.llm import codes


def nearest(part, book):
    distances = [sum((x - y) ** 2 for x, y in zip(part, entry)) for entry in book]
    return distances.index(min(distances)), min(distances)


def plain_report(rows, parts, entries, rounds, scale):
    kept = [(i, label, [math.floor(scale * x) for x in v]) for i, v, label in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    size = len(kept[0][2]) // parts
    cut = {i: [v[k * size:(k + 1) * size] for k in range(parts)] for i, _, v in kept}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for v in cut.values():
                members[nearest(v[p], book)[0]].append(v[p])
            for e, found in members.items():
                book[e] = [sum(x) // len(found) for x in zip(*found)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    errors, by_label = {i: sum(d for _, d in f) for i, f in found.items()}, defaultdict(int)
    for i, label, _ in kept:
        by_label[label] += errors[i]
    return {(i, "".join(f"{e:02x}" for e, _ in found[i]), errors[i], by_label[label], digest) for i, label, _ in kept}


def test_transform_keeps_distances_and_orders_by_sign_changes():
    rows = np.random.default_rng(1).integers(-999, 999, (20, 6))
    changed = codes.hadamard(rows)
    assert changed.shape == (20, 8) and (changed[:, 0] == rows.sum(axis=1)).all()
    for a, b in zip(range(19), range(1, 20)):
        assert ((changed[a] - changed[b]) ** 2).sum() == 8 * ((rows[a] - rows[b]) ** 2).sum()
    signs = codes.hadamard(np.eye(8, dtype=int)).T
    assert [(np.diff(s) != 0).sum() for s in signs] == list(range(8))


@pytest.mark.parametrize("size", [1, 2, 5, 8, 16])
def test_nearest_entries_equal_brute_force(size):
    rng = np.random.default_rng(size)
    parts, entries = rng.integers(-4, 4, (300, size)), rng.integers(-4, 4, (16, size))
    found, distance = codes.nearest_entries(parts, entries)
    assert list(zip(found.tolist(), distance.tolist())) == [nearest(p, entries.tolist()) for p in parts.tolist()]


def test_report_equals_plain_version(spark):
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.normal(c, 0.1, (60, 24)) for c in (-0.3, 0.2, 0.5)]).astype(np.float32)
    rows = [(7 * k % 180, v.tolist(), k % 4 if k % 5 else None) for k, v in enumerate(vectors)]
    rows += [(-3, None, 1), (-2, [None] + [0.1] * 23, 1), (-1, [float("nan")] * 24, 2), (900, [float("inf")] * 24, 2),
             (901, [0.0] * 24, 3), (902, [0.0] * 24, 3), (903, [], 3)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").repartition(3)
    df = df.selectExpr("*", "1 AS code", "'x' AS whole")
    found = codes.compression_report(df, parts=8, entries=16, rounds=6, scale=4096)
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert {tuple(r) for r in found.collect()} == plain_report(rows, 8, 16, 6, 4096)


def test_few_odd_and_no_vectors(spark):
    ddl = "vec_id bigint, embedding array<double>, label string"
    few = spark.createDataFrame([(1, [1.0, 2.0, 3.0], "a"), (2, [1.0, 2.0, 3.0], "a"), (3, [5.0], None)], ddl)
    rows = codes.compression_report(few, parts=2, entries=16, rounds=2).collect()
    # A vector shorter than the others is left out; parts are padded to equal length.
    assert [(r.vec_id, r.code, r.error) for r in sorted(rows)] == [(1, "0000", 0), (2, "0000", 0)]
    assert codes.compression_report(few.limit(0)).count() == 0
    coded, books = codes.compress_vectors(few, parts=1, entries=4, rounds=1, scale=1)
    assert books.tolist() == [[[1, 2, 3], [1, 2, 3]]]
    assert {bytes(r.code) for r in coded.collect()} == {b"\0"}
