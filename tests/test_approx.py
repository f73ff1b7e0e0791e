"""Approximate analytics stay inside their stated error bounds."""

import duckdb

from vitrine.plans import marts


def exact(sql):
    return duckdb.connect().execute(sql).fetchall()


def test_distinct_buyers_within_five_percent(spark, mid_dir):
    got = {r.day: r.buyers for r in marts.approx_distinct_buyers_daily(spark, mid_dir).collect()}
    want = dict(exact(f"SELECT CAST(action_time AS DATE), count(DISTINCT user_id) FROM '{mid_dir}/order_actions.parquet' "
                      "WHERE action = 'create_order' AND user_id IS NOT NULL GROUP BY 1"))
    assert got.keys() == want.keys()
    assert all(abs(got[d] - want[d]) <= 0.05 * want[d] for d in want)


def test_quantile_ranks_within_one_percent(spark, mid_dir):
    row = marts.approx_order_value_quantiles(spark, mid_dir).first()
    amounts = sorted(r.amount for r in marts.order_amounts(marts.priced_lines(spark, mid_dir)).collect()
                     if r.amount is not None)
    n = len(amounts)
    assert row.orders == n
    for q, v in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
        lo = sum(1 for a in amounts if a < v)
        hi = sum(1 for a in amounts if a <= v)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_hitters_bounds(spark, mid_dir):
    got = {r.product_id: r.lines_estimate for r in marts.heavy_hitter_products(spark, mid_dir).collect()}
    counts = dict(exact(f"SELECT product_id, count(*) FROM '{mid_dir}/order_lines.parquet' GROUP BY 1"))
    n = sum(counts.values())
    assert all(p in got for p, c in counts.items() if c >= 0.01 * n)
    assert all(counts[p] >= 0.009 * n and abs(got[p] - counts[p]) <= 0.001 * n for p in got)
