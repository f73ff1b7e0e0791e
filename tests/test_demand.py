"""Demand forecasts against a plain forecast, and exact ranks against sorting."""

import datetime as dt
import time

from pyspark.sql import functions as F

from vitrine.operators.ranking import score_in_parts, smallest_values
from vitrine.plans.demand import FORECAST_START, demand_forecast, price_change_effect
from vitrine.sources.files import OPERATIONAL_SCHEMAS, operational


def test_forecast_beats_the_mean_of_all_days(spark, mid_dir):
    got = {r.product_id: r.units_forecast for r in demand_forecast(spark, mid_dir).collect()}
    start = dt.datetime.fromisoformat(FORECAST_START)
    lines = [r for r in operational(spark, mid_dir, "order_lines").collect() if r.creation_time and r.product_quant]
    n_days = (start.date() - min(r.creation_time for r in lines).date()).days
    plain, sold = dict.fromkeys(got, 0.0), dict.fromkeys(got, 0)
    for r in lines:
        if r.creation_time < start:
            plain[r.product_id] += 7 * r.product_quant / n_days
        elif r.creation_time < start + dt.timedelta(days=7) and r.product_id in sold:
            sold[r.product_id] += r.product_quant
    assert all(value >= 0 for value in got.values())
    assert sum(abs(got[p] - sold[p]) for p in got) <= 0.8 * sum(abs(plain[p] - sold[p]) for p in got)


def test_forecast_of_little_or_no_history(spark, tmp_path):
    def forecast(name, rows):
        spark.createDataFrame(rows, OPERATIONAL_SCHEMAS["order_lines"]).write.parquet(f"{tmp_path}/{name}/order_lines.parquet")
        return {r.product_id: round(r.units_forecast, 6) for r in demand_forecast(spark, f"{tmp_path}/{name}").collect()}
    last_day, later = dt.datetime(2022, 10, 24, 23), dt.datetime(2022, 10, 25)
    assert forecast("none", []) == {}
    assert forecast("unsold", [(1, 1, None, last_day), (2, 2, 5, later), (3, 3, 5, None)]) == {1: 0.0}
    assert forecast("one_day", [(1, 1, 3, last_day), (1, 2, 1, last_day), (2, 2, 9, later)]) == {1: 21.0, 2: 7.0}


def test_ranks_equal_sorting(spark):
    values = [k * k % 1009 for k in range(3000)] + [7] * 2000
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v bigint")
    ranks = [1, 2, 1999, 2500, 5000]
    found = spark.range(1).select(F.array(*smallest_values(df, "v", ranks))).first()[0]
    assert found == [sorted(values)[rank - 1] for rank in ranks]
    full = df.where("v IS NOT NULL")
    scored = full.select("v", score_in_parts(full, "v", len(values)).alias("part")).distinct().collect()
    assert all(r.part == 1 + 5 * sum(v < r.v for v in values) // len(values) for r in scored)
    assert smallest_values(df.where("false"), "v", [1]) == []


def test_sales_around_price_changes_are_never_paired_with_them(spark, tmp_path):
    start, count = dt.datetime(2022, 9, 1), 30_000  # one product, with a sale and a new price every minute
    minute = F.lit(start).cast("timestamp_ntz") + F.make_dt_interval(mins=F.col("id").cast("int"))
    spark.range(count).select(F.lit(1).cast("bigint").alias("order_id"), F.lit(1).cast("bigint").alias("product_id"),
                              F.lit(2).alias("product_quant"), minute.alias("creation_time")).write.parquet(f"{tmp_path}/order_lines.parquet")
    spark.range(count).select(F.lit(1).cast("bigint").alias("product_id"), F.lit("x").alias("name"), F.col("id").alias("price"),
                              minute.alias("update_ts")).write.parquet(f"{tmp_path}/price_updates.parquet")
    began = time.monotonic()
    rows = price_change_effect(spark, str(tmp_path)).collect()
    assert time.monotonic() - began < 30  # pairing them takes minutes
    week = 7 * 24 * 60
    assert len(rows) == count - 1
    for r in rows:
        k = r.new_price
        assert (r.units_before, r.units_after) == (2 * min(k, week), 2 * min(count - k, week))
