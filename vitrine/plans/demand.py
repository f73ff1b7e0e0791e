"""What sells when: the effect of price changes, and the units to expect in the coming week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions import ntz
from vitrine.operators.keyed import snapshot
from vitrine.plans.prices import price_change_log
from vitrine.sources.files import operational

FORECAST_START = "2022-10-25 00:00:00"


def price_change_effect(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Units sold of a product in the ``days`` before and after each change of its price.

    Both spans are exact to the instant. They follow from the units sold before three instants
    (the change and both ends), which running totals give, so that a product with many sales
    and many changes never pairs them.
    """
    changes = snapshot(price_change_log(spark, tables_dir))
    span, change = F.make_dt_interval(F.lit(days)), F.col("changed_at")
    ends = changes.select("product_id", "changed_at", F.inline(F.array(*[
        F.struct(time.alias("time"), F.lit(before).alias("before"), F.lit(after).alias("after"))
        for time, before, after in ((change - span, -1, 0), (change, 1, -1), (change + span, 0, 1))])))
    sales = (operational(spark, tables_dir, "order_lines").where("creation_time IS NOT NULL AND product_quant IS NOT NULL")
             .select("product_id", F.col("creation_time").alias("time"), F.col("product_quant").cast("bigint").alias("units")))
    moments = sales.unionByName(ends, allowMissingColumns=True).withColumn("day", F.to_date("time"))
    # Totals run over a product's days, then within each day, so no task sorts all sales of a product.
    # Of equal times, ends come before sales: a sale counts from its own instant on.
    earlier_days = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    same_day = Window.partitionBy("product_id", "day").orderBy("time", F.col("units").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    by_day = (moments.groupBy("product_id", "day").agg(F.sum("units").alias("units"))
              .select("product_id", "day", F.sum("units").over(earlier_days).alias("earlier")))
    sold = (moments.withColumn("today", F.sum("units").over(same_day)).where("changed_at IS NOT NULL")
            .join(by_day, ["product_id", "day"])
            .withColumn("sold", F.coalesce("earlier", F.lit(0)) + F.coalesce("today", F.lit(0))))
    units = sold.groupBy("product_id", "changed_at").agg(
        F.sum(F.col("sold") * F.col("before")).alias("before"), F.sum(F.col("sold") * F.col("after")).alias("after"))
    return changes.join(units, ["product_id", "changed_at"], "left").select(
        "product_id", "changed_at", "old_price", "new_price",
        F.coalesce("before", F.lit(0)).alias("units_before"), F.coalesce("after", F.lit(0)).alias("units_after"))


def demand_forecast(spark: SparkSession, tables_dir: str, start: str = FORECAST_START, days: int = 7) -> DataFrame:
    """Units each product is expected to sell in the ``days`` from ``start``, learned from earlier sales.

    The shop's units per day follow a straight line over the calendar days so far, fitted
    by least squares and drawn on; each product gets its share of all units sold so far.
    """
    day = F.datediff(F.to_date("creation_time"), F.lit(start).cast("date"))  # -1 is the last day known
    sold = (operational(spark, tables_dir, "order_lines").where(F.col("creation_time") < ntz(start))
            .groupBy("product_id").agg(
                F.coalesce(F.sum("product_quant"), F.lit(0)).alias("units"),
                F.coalesce(F.sum(day * F.col("product_quant").cast("bigint")), F.lit(0)).alias("moment"),
                F.min(day).alias("first_day")))
    total = sold.agg(F.sum("units").alias("units"), F.sum("moment").alias("moment"), F.min("first_day").alias("day")).first()
    if not total.units or total.units < 0:
        return sold.select("product_id", F.lit(0.0).alias("units_forecast"))
    n = -total.day
    mean_day, mean_units = -(n + 1) / 2, total.units / n
    spread = n * (n * n - 1) / 12  # of n consecutive days around their mean
    slope = (total.moment - n * mean_day * mean_units) / spread if n > 1 else 0.0
    expected = sum(max(mean_units + slope * (ahead - mean_day), 0.0) for ahead in range(days))
    return sold.select("product_id", F.greatest(F.col("units") * F.lit(expected / total.units), F.lit(0.0))
                       .alias("units_forecast"))
