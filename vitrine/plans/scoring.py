"""Cancellation risk: score new orders by their chance of being cancelled.

Orders created before a cutoff form the training set, labelled by whether a
``cancel_order`` action for them came before the cutoff too; orders from the
cutoff on are scored. Nothing that happened later reaches a score.
Features are per order (size, value at prices in effect, basket breadth, hour
and weekday of creation) and per buyer (orders and cancellations before the
cutoff, so no label leaks from the scored period). Training is Spark MLlib's
distributed logistic regression; every feature is a grouped aggregate combined
map-side, so a buyer with a large share of orders adds one row per task.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import ntz
from vitrine.plans.marts import priced_lines
from vitrine.sources.files import operational

DEFAULT_CUTOFF = "2022-10-15 00:00:00"
FEATURES = ["lines", "units", "log_amount", "no_amount", "products", "hour", "weekday",
            "buyer_orders", "buyer_cancel_rate", "no_buyer"]


def order_features(spark: SparkSession, tables_dir: str, cutoff: str) -> DataFrame:
    """One row per order: features, its label as known at the cutoff, its outcome, and whether it is to be scored."""
    lines = priced_lines(spark, tables_dir)
    orders = lines.groupBy("order_id").agg(
        F.min("creation_time").alias("creation_time"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("product_quant"), F.lit(0)).alias("units"),
        F.sum("line_amount").alias("amount"),
        F.count_distinct("product_id").alias("products"))
    cut = ntz(cutoff)
    actions = operational(spark, tables_dir, "order_actions").where(F.col("order_id").isNotNull())
    cancelled = F.col("action") == "cancel_order"
    per_order = actions.groupBy("order_id").agg(
        F.max(F.when(F.col("action") == "create_order", F.col("user_id"))).alias("user_id"),
        F.max(F.when(cancelled & (F.col("action_time") < cut), 1).otherwise(0)).alias("label"),
        F.max(F.when(cancelled, 1).otherwise(0)).alias("outcome"))
    joined = orders.join(per_order, "order_id", "left").fillna(0, ["label", "outcome"])
    past = joined.where(F.col("creation_time") < cut).where(F.col("user_id").isNotNull())
    buyers = past.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("label").alias("_c"))
    feats = joined.join(buyers, "user_id", "left")
    # A training order's buyer history leaves the order itself out, so its own
    # label never becomes a feature; scored orders see the whole past.
    in_past = F.col("creation_time") < cut
    n = F.when(in_past, F.col("_n") - 1).otherwise(F.col("_n"))
    c = F.when(in_past, F.col("_c") - F.col("label")).otherwise(F.col("_c"))
    feats = feats.withColumn("buyer_orders", F.when(n > 0, n)).withColumn(
        "buyer_cancel_rate", F.when(n > 0, c / n))
    return feats.select(
        "order_id", "creation_time", "user_id",
        F.col("lines").cast("double"), F.col("units").cast("double"),
        F.log1p(F.greatest(F.coalesce(F.col("amount"), F.lit(0)), F.lit(0))).alias("log_amount"),
        F.col("amount").isNull().cast("double").alias("no_amount"),
        F.col("products").cast("double"),
        F.hour("creation_time").cast("double").alias("hour"),
        F.dayofweek("creation_time").cast("double").alias("weekday"),
        F.coalesce(F.col("buyer_orders"), F.lit(0)).cast("double").alias("buyer_orders"),
        F.coalesce(F.col("buyer_cancel_rate"), F.lit(0.0)).alias("buyer_cancel_rate"),
        F.col("buyer_orders").isNull().cast("double").alias("no_buyer"),
        F.col("label").cast("double").alias("label"), (F.col("outcome") > 0).alias("cancelled"),
        (F.col("creation_time") >= cut).alias("to_score"))


def train_cancel_model(train: DataFrame, reg: float = 0.01):
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50),
    ])
    return pipeline.fit(train)


def cancel_risk_scores(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """``(order_id, creation_time, user_id, cancel_score, cancelled)`` for orders from ``cutoff`` on.

    ``cancel_score`` is the model's probability of a cancellation;
    ``cancelled`` is the outcome known so far, kept for evaluation.
    """
    feats = order_features(spark, tables_dir, cutoff).cache()
    model = train_cancel_model(feats.where(~F.col("to_score")))
    scored = model.transform(feats.where(F.col("to_score")))
    return scored.select("order_id", "creation_time", "user_id",
                         vector_to_array("probability")[1].alias("cancel_score"), "cancelled")
