"""Customer segments: recency, frequency and value of each buyer's orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.keyed import snapshot
from vitrine.operators.ranking import score_in_parts
from vitrine.plans.marts import cancelled_orders, order_amounts, priced_lines
from vitrine.sources.files import operational


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per buyer the last order, number and value of orders not cancelled, each scored in fifths.

    5 marks the latest, the most and the largest. Buyers with equal values get equal scores.
    """
    actions = operational(spark, tables_dir, "order_actions")
    purchases = (actions.where("action = 'create_order' AND user_id IS NOT NULL AND order_id IS NOT NULL")
                 .groupBy("user_id", "order_id").agg(F.max("action_time").alias("last_order"))
                 .join(cancelled_orders(actions), "order_id", "left_anti"))
    amounts = order_amounts(priced_lines(spark, tables_dir)).select("order_id", "amount")
    buyers = snapshot(purchases.join(amounts, "order_id", "left").groupBy("user_id").agg(
        F.max("last_order").alias("last_order"), F.count("*").alias("orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("amount")))
    n = buyers.count()
    return buyers.select("*", score_in_parts(buyers, "last_order", n).alias("recency"),
                         score_in_parts(buyers, "orders", n).alias("frequency"),
                         score_in_parts(buyers, "amount", n).alias("monetary"))
