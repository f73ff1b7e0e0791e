"""Type-2 history: worked example, tiling properties, daily steps, neighbours."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from vitrine.operators.history import build_versions, current_versions, neighbor, scd2_daily_step, scd2_merge
from vitrine.specs import OPEN_END

STATES = "product_id bigint, name string, price bigint, update_ts timestamp_ntz, insertion_ts timestamp_ntz"


def D(day, h=0, m=0):
    return dt.datetime(2022, 8, day, h, m)


def test_worked_example(spark):
    rows = [(1, "a", 100, D(24), D(25)), (2, "b", 40, D(24), D(25)),
            (1, "a", 110, D(25, 9, 30), D(26)), (1, "a", 110, D(26, 12), D(27))]
    got = sorted(tuple(r) for r in build_versions(spark.createDataFrame(rows, STATES), "product_id", "update_ts",
                                                  ["price", "name"]).collect())
    assert got == [(1, "a", 100, D(24), D(25, 9, 30), D(25)), (1, "a", 110, D(25, 9, 30), D(26, 12), D(26)),
                   (1, "a", 110, D(26, 12), OPEN_END, D(27)), (2, "b", 40, D(24), OPEN_END, D(25))]


def test_same_instant_keeps_greatest_price_then_name(spark):
    rows = [(1, "b", 5, D(24), D(25)), (1, "a", 7, D(24), D(25)), (1, "z", None, D(24), D(25)), (1, "c", 7, D(24), D(25))]
    got = build_versions(spark.createDataFrame(rows, STATES), "product_id", "update_ts", ["price", "name"]).collect()
    assert [(r.name, r.price) for r in got] == [("c", 7)]


def run_daily_steps(spark, rows):
    """Apply the daily type-2 step batch by batch, in memory."""
    history = spark.createDataFrame([], "product_id bigint, name string, price bigint, record_start timestamp_ntz, "
                                        "record_end timestamp_ntz, insertion_ts timestamp_ntz")
    current = {}
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r[4], []).append(r[:4])
    for t in sorted(by_batch):
        batch = spark.createDataFrame(by_batch[t], "product_id bigint, name string, price bigint, update_ts timestamp_ntz")
        open_rows = current_versions(history)
        step = scd2_daily_step(open_rows, batch, "product_id", "update_ts", ["price", "name"], str(t)).collect()
        for r in step:
            current[(r.product_id, r.record_start)] = tuple(r)
        history = spark.createDataFrame(list(current.values()), history.schema)
    return sorted(current.values(), key=lambda v: (v[0], v[3]))


states = st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-5, 9)),
                            st.integers(0, 9 * 24 - 1)), min_size=1, max_size=25)


@settings(max_examples=8, deadline=None)
@given(states)
def test_versions_tile_time_and_daily_steps_agree(spark, raw):
    rows = []
    for pid, name, price, hour in raw:
        t = D(20) + dt.timedelta(hours=hour)
        rows.append((pid, name, price, t, dt.datetime.combine(t.date() + dt.timedelta(days=1), dt.time())))
    df = spark.createDataFrame(rows, STATES)
    versions = sorted((tuple(r) for r in build_versions(df, "product_id", "update_ts", ["price", "name"]).collect()),
                      key=lambda v: (v[0], v[3]))
    by_key = {}
    for v in versions:
        by_key.setdefault(v[0], []).append(v)
    for vs in by_key.values():
        vs.sort(key=lambda v: v[3])
        assert sum(1 for v in vs if v[4] == OPEN_END) == 1
        for a, b in zip(vs, vs[1:]):
            assert a[4] == b[3]
    assert run_daily_steps(spark, rows) == versions
    # Merging the batches in reverse order, each recomputing touched keys, gives the same history.
    empty = spark.createDataFrame([], "product_id bigint, name string, price bigint, record_start timestamp_ntz, "
                                      "record_end timestamp_ntz, insertion_ts timestamp_ntz")
    current = {}
    for t in sorted({r[4] for r in rows}, reverse=True):
        hist = spark.createDataFrame(list(current.values()), empty.schema) if current else empty
        batch = spark.createDataFrame([(r[0], r[1], r[2], r[3], r[4]) for r in rows if r[4] == t],
                                      "product_id bigint, name string, price bigint, record_start timestamp_ntz, "
                                      "insertion_ts timestamp_ntz")
        for r in scd2_merge(hist, batch, "product_id", ["price", "name"]).collect():
            current[(r.product_id, r.record_start)] = tuple(r)
    assert sorted(current.values(), key=lambda v: (v[0], v[3])) == versions


def test_neighbor_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(1, 4), D(1) + dt.timedelta(hours=h)) for h in rnd.sample(range(24 * 20), 120)]
    rows += [(None, D(2)), (None, D(5))]
    df = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(rows)], "k bigint, t timestamp_ntz, v int")
    for direction in ("next", "prev"):
        got = {(r.k, r.t): (r._nb.v if r._nb else None) for r in neighbor(df, ["k"], "t", ["v"], direction).collect()}
        want = {}
        for k in {r[0] for r in rows}:
            seq = sorted((t, i) for i, (kk, t) in enumerate(rows) if kk == k)
            for j, (t, _) in enumerate(seq):
                n = j + 1 if direction == "next" else j - 1
                want[(k, t)] = seq[n][1] if 0 <= n < len(seq) else None
        assert got == want
