"""Daily sales as a ledger: what is learned late about a day is added as a correction, nothing is rebuilt.

Every run posts what it learned: order lines that it saw first, and lines of orders that
were cancelled since, with the opposite sign. A day's sales are the sum of its entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import batch_of, day_key
from vitrine.plans.marts import priced_lines
from vitrine.plans.reconciliation import captures
from vitrine.session import fresh_work_dir
from vitrine.sources.files import operational

ENTRY_COLUMNS = ["run_ts", "sale_date", "product_id", "lines", "units", "revenue"]


def seen_by(time: str, captured_at: str) -> Column:
    """The run that finds a row: the first midnight after its time by which it was captured."""
    return F.greatest(batch_of(time), batch_of(F.col(captured_at) - F.expr("INTERVAL 1 MICROSECOND")))


def cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(order_id, cancelled_ts): the first run that finds a cancellation of the order."""
    seen = captures(spark, tables_dir, "user_actions").select(F.col("row_id").alias("order_id"), F.col("row_time").alias("action_time"), "last")
    actions = (operational(spark, tables_dir, "order_actions").where("action = 'cancel_order' AND order_id IS NOT NULL")
               .select("order_id", "action_time").distinct())
    return (actions.join(seen, ["order_id", "action_time"], "left")
            .groupBy("order_id").agg(F.min(seen_by("action_time", "last")).alias("cancelled_ts")))


def ledger_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entries of all runs: signed sums of lines, units and revenue for each run, day and product."""
    seen = captures(spark, tables_dir, "order_items").select(F.col("row_id").alias("order_id"), F.col("row_time").alias("creation_time"), "last")
    lines = (priced_lines(spark, tables_dir).join(seen, ["order_id", "creation_time"], "left")
             .join(cancellations(spark, tables_dir), "order_id", "left")
             .withColumn("run_ts", seen_by("creation_time", "last")))
    booked = F.struct("run_ts", F.lit(1).alias("sign"))
    taken_back = F.struct(F.greatest("run_ts", "cancelled_ts").alias("run_ts"), F.lit(-1).alias("sign"))
    entries = lines.select("creation_time", "product_id", "product_quant", "line_amount", F.explode(
        F.when(F.col("cancelled_ts").isNull(), F.array(booked)).otherwise(F.array(booked, taken_back))).alias("entry"))

    def total(value: str) -> Column:
        return F.sum(F.coalesce(F.col(value), F.lit(0)) * F.col("entry.sign")).cast("bigint")

    return (entries.groupBy("entry.run_ts", F.to_date("creation_time").alias("sale_date"), "product_id")
            .agg(F.sum("entry.sign").cast("bigint").alias("lines"), total("product_quant").alias("units"),
                 total("line_amount").alias("revenue")))


def post(entries: DataFrame, ledger: str) -> None:
    """Write the entries of one or more runs into the ledger, a folder for each run.

    A repeated run replaces its own entries; those of other runs are never touched.
    """
    (entries.withColumn("run_day", day_key("run_ts")).repartition("run_day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_day").parquet(ledger))


def net_sales_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales net of cancellations by run, day and product, read back from the ledger after posting all runs."""
    ledger = f"{fresh_work_dir(spark, 'sales')}/ledger"
    post(ledger_entries(spark, tables_dir), ledger)
    return spark.read.parquet(ledger).select(ENTRY_COLUMNS)
