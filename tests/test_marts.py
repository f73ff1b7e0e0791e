"""Marts against brute-force versions on small made-up rows."""

import datetime as dt
import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from vitrine.operators.history import build_versions
from vitrine.plans.marts import age_band, price_lines, whole_years

LINES = "order_id bigint, product_id bigint, product_quant int, creation_time timestamp_ntz"
STATES = "product_id bigint, name string, price bigint, update_ts timestamp_ntz, insertion_ts timestamp_ntz"


def T(day, h=0):
    return dt.datetime(2022, 8, day, h)


def test_price_lines_matches_brute_force(spark):
    rnd = random.Random(3)
    states = []
    for pid in (1, 2, 3):
        for _ in range(6):
            t = T(rnd.randint(2, 20), rnd.randint(0, 23))
            states.append((pid, "p", rnd.choice([None, 5, 10, -2]), t, t))
    lines = [(i, rnd.choice([1, 2, 3, 4]), rnd.choice([None, 1, 3]), T(rnd.randint(1, 25), rnd.randint(0, 23)))
             for i in range(200)]
    lines.append((999, 1, 1, None))
    history = build_versions(spark.createDataFrame(states, STATES), "product_id", "update_ts", ["price", "name"])
    versions = history.collect()
    got = Counter(tuple(r) for r in price_lines(spark.createDataFrame(lines, LINES), history).collect())
    want = Counter()
    for oid, pid, q, t in lines:
        if t is None:
            continue
        match = [v.price for v in versions if v.product_id == pid and v.record_start <= t < v.record_end]
        price = match[0] if match else None
        want[(oid, pid, q, t, price, None if price is None or q is None else price * q)] += 1
    assert got == want


def test_product_pairs_logic_matches_brute_force(spark, tmp_path):
    from vitrine.plans import marts
    rnd = random.Random(5)
    rows = [(o, rnd.choice(range(1, 8)), 1, T(1)) for o in range(60) for _ in range(rnd.randint(1, 5))]
    rows += [(1, 1, 1, T(1))] * 3
    folder = tmp_path / "tables"
    folder.mkdir()
    spark.createDataFrame(rows, LINES).write.parquet(str(folder / "order_lines.parquet"))
    got = {(r.product_a, r.product_b): r.orders for r in marts.product_pairs(spark, str(folder), 5).collect()}
    baskets = {}
    for o, p, _, _ in rows:
        baskets.setdefault(o, set()).add(p)
    counts = Counter(pair for b in baskets.values() for pair in itertools.combinations(sorted(b), 2))
    assert got == {k: v for k, v in counts.items() if v >= 5}


def test_whole_years_and_bands(spark):
    rows = [(dt.date(2000, 2, 29), dt.date(2018, 2, 28)), (dt.date(2000, 2, 29), dt.date(2018, 3, 1)),
            (dt.date(2050, 1, 1), dt.date(2022, 9, 1)), (None, dt.date(2022, 9, 1)), (dt.date(1950, 5, 5), dt.date(2022, 5, 5))]
    df = spark.createDataFrame(rows, "b date, d date")
    got = [(r[0], r[1]) for r in df.select(whole_years(F.col("b"), F.col("d")).alias("a"),
                                           age_band(whole_years(F.col("b"), F.col("d")))).collect()]
    assert got == [(17, "under_18"), (18, "18_24"), (-28, "unknown"), (None, "unknown"), (72, "65_plus")]


def test_salted_hot_baskets_give_the_same_pairs(spark):
    from vitrine.plans.marts import basket_pairs
    rnd = random.Random(11)
    # One huge made-up order next to many small ones.
    rows = [(0, p, 1, T(1)) for p in range(1, 40)]
    rows += [(o, rnd.randint(1, 39), 1, T(1)) for o in range(1, 200) for _ in range(rnd.randint(1, 6))]
    lines = spark.createDataFrame(rows, LINES)
    plain = {tuple(r) for r in basket_pairs(lines, 3, hot_basket=10_000).collect()}
    salted = {tuple(r) for r in basket_pairs(lines, 3, hot_basket=4).collect()}
    assert plain == salted and len(plain) > 0


def test_baskets_of_a_best_seller_are_not_gathered_by_product(spark):
    from vitrine.plans.marts import basket_pairs
    lines = spark.createDataFrame([(o, p, 1, T(1)) for o in range(9) for p in (17, o % 2)], LINES)
    pairs = basket_pairs(lines, 4)
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join LeftSemi" in line]
    assert joins and all("strategy=broadcast" in line for line in joins)
    assert {tuple(r) for r in pairs.collect()} == {(0, 17, 5), (1, 17, 4)}


def test_seller_sales_add_up_to_daily_sales(spark, small_dir):
    from vitrine.plans.marts import daily_sales, seller_sales_daily
    totals = [F.sum(c).alias(c) for c in ("lines", "units", "revenue")]
    by_seller = seller_sales_daily(spark, small_dir)
    want = daily_sales(spark, small_dir).groupBy("sale_date").agg(*totals).collect()
    assert sorted(by_seller.groupBy("sale_date").agg(*totals).collect()) == sorted(want)
    assert by_seller.where("seller_id IS NOT NULL AND risk_score IS NOT NULL").count() > 0


def test_product_names_match_without_their_outer_white_space(spark):
    from vitrine.plans.quality import duplicate_product_map
    catalog = spark.createDataFrame([(3, "\u00a0Tea 1 kg\t"), (2, "tea 1 kg"), (5, "tea  1 kg"), (6, None)],
                                    "product_id bigint, name string")
    assert [tuple(r) for r in duplicate_product_map(catalog).collect()] == [(3, 2)]
