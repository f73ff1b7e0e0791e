"""User dimension reads: the current snapshot and registration views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.keyed import latest_by_key
from vitrine.plans.warehouse import all_batches, latest_in_batch, users_rows
from vitrine.sources.files import operational


def current_user_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user with a saved state: the latest, ties by the greatest values."""
    saves = operational(spark, tables_dir, "user_updates").where(F.col("update_ts").isNotNull())
    return latest_by_key(saves, ["user_id"], ["update_ts", "reg_date", "birth_date", "gender"])


def current_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest known state of every user, the user dimension snapshot."""
    return current_user_rows(spark, tables_dir)


def registrations_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New users per registration date, by each user's latest registration date."""
    users = current_user_rows(spark, tables_dir).where(F.col("reg_date").isNotNull())
    return users.groupBy("reg_date").agg(F.count(F.lit(1)).alias("users"))


def user_target_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user target's rows (one per user and reg_date) without writing it."""
    return latest_in_batch("users", users_rows(all_batches(spark, tables_dir, "users")))


def users_split_by_reg_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users the target keeps as several rows because their reg_date changed."""
    rows = user_target_rows(spark, tables_dir)
    per_user = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sort_array(F.collect_list("reg_date")).alias("reg_dates"),
        F.max("update_ts").alias("latest_update"))
    return per_user.where(F.col("_rows") >= 2).select("user_id", "reg_dates", "latest_update")
