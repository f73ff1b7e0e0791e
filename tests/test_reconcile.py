"""Reconciling two copies of a table by digests of key ranges."""

import random

from pyspark.sql import functions as F

from vitrine.operators.reconcile import differing_part, reconcile

DDL = "id bigint, day int, name string, amount double"


def compared(spark, source, target):
    a, b = spark.createDataFrame(source, DDL).repartition(3), spark.createDataFrame(target, DDL)
    return {(r.id, r.day): r.difference for r in reconcile(a, b, ["id", "day"]).collect()}


def test_planted_differences_are_found(spark):
    rng = random.Random(4)
    for size, planted in ((0, 0), (50, 5), (4_000, 3), (4_000, 900)):
        source = {(rng.randrange(10**9), rng.choice([1, 2, None])): ("x", 1.0) for _ in range(size)} | {(None, 1): (None, None)}
        target, want = dict(source), {}
        for key in rng.sample(sorted(source, key=str), planted):
            kind = want[key] = rng.choice(["missing", "changed", "deleted"])
            if kind == "missing":
                del target[key]
            elif kind == "deleted":
                del source[key]
            else:
                target[key] = (None, 1.0) if rng.random() < 0.5 else ("x", None)
        rows = [[(*k, *v) for k, v in table.items()] for table in (source, target)]
        assert compared(spark, *rows) == want


def test_swapped_nulls_and_rows_without_a_key_differ(spark):
    assert compared(spark, [(1, 1, None, 1.0), (None, 1, "a", None)], [(1, 1, "1.0", None), (None, 1, "b", None)]) == \
        {(1, 1): "changed", (None, 1): "changed"}
    assert compared(spark, [], []) == {}


def test_only_differing_ranges_are_read(spark, tmp_path):
    spark.range(0, 3_000_000, 3).write.parquet(f"{tmp_path}/a")
    spark.range(0, 3_000_000, 3).where("id NOT IN (1500, 2999997)").write.parquet(f"{tmp_path}/b")
    a, b = spark.read.parquet(f"{tmp_path}/a"), spark.read.parquet(f"{tmp_path}/b")
    part = a.where(differing_part(a, b, "id"))
    assert part.count() <= 4 and part.where(F.col("id").isin(1500, 2999997)).count() == 2
    scan = part._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(id" in scan
    assert differing_part(a, a, "id") is None
