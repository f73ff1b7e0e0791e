"""Does the warehouse hold what the shop's database holds? Rows that were missed, changed since or dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import batch_of
from vitrine.operators.keyed import snapshot, stamp_daily_batches
from vitrine.operators.reconcile import reconcile
from vitrine.plans.users import current_user_rows
from vitrine.plans.warehouse import load_batch, new_warehouse
from vitrine.sources.files import operational


def captures(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """(row_id, row_time, loaded, last): when each saved state was last captured, and last before its day's run.

    ``loaded`` is NULL for states that came only after the run at the midnight that ends their day.
    """
    log = operational(spark, tables_dir, "capture_log").where((F.col("table_name") == table) & F.col("row_time").isNotNull())
    in_time = F.when(F.col("captured_at") <= batch_of("row_time"), F.col("captured_at"))
    return log.groupBy("row_id", "row_time").agg(F.max(in_time).alias("loaded"), F.max("captured_at").alias("last"))


def users_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved states of users that their day's run found."""
    in_time = captures(spark, tables_dir, "users").where("loaded IS NOT NULL")
    saves = operational(spark, tables_dir, "user_updates")
    return saves.join(in_time, (F.col("user_id") == F.col("row_id")) & (F.col("update_ts") == F.col("row_time")), "left_semi")


def reconcile_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user target as the daily runs left it, against the users as they are now."""
    warehouse = new_warehouse(spark, "reconcile")
    load_batch(warehouse, "users", stamp_daily_batches(users_in_time(spark, tables_dir), "update_ts"))
    target = warehouse.read_target("users").drop("insertion_ts").withColumn("birth_date", F.to_date("birth_date"))
    return reconcile(current_user_rows(spark, tables_dir), target, ["user_id", "reg_date"])


def reconcile_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders of which the daily runs found no line, or not all: their last capture is not the one that was loaded."""
    lines = operational(spark, tables_dir, "order_lines").where("creation_time IS NOT NULL").select("order_id", "creation_time").distinct()
    known = captures(spark, tables_dir, "order_items").withColumnsRenamed({"row_id": "order_id", "row_time": "creation_time"})
    orders = snapshot(lines.join(known, ["order_id", "creation_time"], "left"))
    source = orders.select("order_id", "creation_time", F.col("last").alias("captured_at"))
    target = orders.where("loaded IS NOT NULL").select("order_id", "creation_time", F.col("loaded").alias("captured_at"))
    return reconcile(source, target, ["order_id", "creation_time"])


def reconcile_source_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users and orders that the warehouse lacks, holds in an outdated state, or still holds after they were dropped."""
    users = reconcile_users(spark, tables_dir).select(
        F.lit("users").alias("table_name"), F.col("user_id").alias("id"), "reg_date",
        F.lit(None).cast("timestamp_ntz").alias("creation_time"), "difference")
    orders = reconcile_orders(spark, tables_dir).select(
        F.lit("orders").alias("table_name"), F.col("order_id").alias("id"), F.lit(None).cast("date").alias("reg_date"),
        "creation_time", "difference")
    return users.union(orders)
