"""Data-quality reports over the operational tables.

The shop's database declares keys, foreign keys, domains and sizes; the
captured tables do not enforce them, so each report lists what breaks them.
Reports aggregate before they shuffle: violating values are counted map-side,
so a value that repeats in a large share of rows moves as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import parse_json_records
from vitrine.operators.checks import check_bounds, check_enum, check_foreign_key, out_of_range, too_long
from vitrine.operators.transform import cascade_key_update
from vitrine.session import fresh_work_dir
from vitrine.sources.files import archive, operational
from vitrine.specs import GENDERS, PRODUCT_NAME_MAX_CHARS, QUANTITY_RANGE, SELLER_RECORD_DDL, SELLER_STATUSES, \
    USER_ACTIONS


def _counted(df: DataFrame, col: str, label_name: str, label: str, value_type: str) -> DataFrame:
    return df.groupBy(F.col(col).cast(value_type).alias("value")).agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit(label).alias(label_name), "value", "rows")


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and actions whose order, product or user is unknown: ``(rule, value, rows)``."""
    lines = operational(spark, tables_dir, "order_lines")
    actions = operational(spark, tables_dir, "order_actions")
    headers = operational(spark, tables_dir, "order_headers")
    catalog = archive(spark, tables_dir, "product_catalog")
    users = operational(spark, tables_dir, "user_updates")
    # Count each child value first, so the anti join sees one row per value.
    line_orders = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("rows"))
    line_products = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("rows"))
    action_users = actions.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    action_orders = actions.groupBy("order_id").agg(F.count(F.lit(1)).alias("rows"))
    parts = [
        ("line_order", check_foreign_key(line_orders, headers, "order_id"), "order_id"),
        ("line_product", check_foreign_key(line_products, catalog, "product_id"), "product_id"),
        ("action_user", check_foreign_key(action_users, users, "user_id"), "user_id"),
        ("action_order", check_foreign_key(action_orders, headers, "order_id"), "order_id"),
    ]
    out = None
    for rule, df, col in parts:
        part = df.select(F.lit(rule).alias("rule"), F.col(col).alias("value"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def seller_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every object of every fetched seller body (all fetches, repeats kept)."""
    responses = operational(spark, tables_dir, "seller_responses")
    return responses.select(F.inline(parse_json_records("body", SELLER_RECORD_DDL)))


def domain_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside the gender, action and seller status domains, with counts."""
    users = operational(spark, tables_dir, "user_updates")
    actions = operational(spark, tables_dir, "order_actions")
    sellers = seller_objects(spark, tables_dir)
    parts = [
        _counted(check_enum(users, "gender", GENDERS), "gender", "column_name", "gender", "string"),
        _counted(check_enum(actions, "action", USER_ACTIONS), "action", "column_name", "action", "string"),
        _counted(check_enum(sellers, "status", SELLER_STATUSES), "status", "column_name", "status", "string"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def bounds_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose values do not fit declared sizes and ranges, per table and rule."""
    def named(table: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), "rule", "rows")

    product_rules = {
        "long_name": too_long("name", PRODUCT_NAME_MAX_CHARS),
        "negative_price": F.col("price") < 0,
    }
    catalog = archive(spark, tables_dir, "product_catalog")
    prices = operational(spark, tables_dir, "price_updates")
    lines = operational(spark, tables_dir, "order_lines")
    lo, hi = QUANTITY_RANGE
    return (named("product_catalog", check_bounds(catalog, product_rules))
            .unionByName(named("price_updates", check_bounds(prices, product_rules)))
            .unionByName(named("order_lines", check_bounds(lines, {"quantity_range": out_of_range("product_quant", lo, hi)}))))


def orders_without_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with a creation time that no order line refers to."""
    headers = operational(spark, tables_dir, "order_headers").where(F.col("creation_time").isNotNull())
    line_orders = operational(spark, tables_dir, "order_lines").select("order_id").distinct()
    return headers.join(line_orders, "order_id", "left_anti").select("order_id", "creation_time")


def action_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(order, minute)`` keys held by two or more different actions."""
    actions = operational(spark, tables_dir, "order_actions").distinct()
    grouped = actions.groupBy("order_id", "action_time").agg(
        F.count(F.lit(1)).alias("variants"),
        F.array_sort(F.collect_set("action")).alias("actions"))
    return grouped.where(F.col("variants") >= 2)


# White space of any kind around a text, no-break spaces included.
OUTER_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def duplicate_product_map(catalog: DataFrame) -> DataFrame:
    """``(old_id, new_id)`` for products whose trimmed, lower-cased names are equal.

    Each maps to the smallest id of its name group; NULL names never match.
    One row per catalog product, grouped by name (a dimension-sized shuffle).
    """
    named = catalog.where(F.col("name").isNotNull()).select(
        "product_id", F.lower(F.regexp_replace("name", OUTER_SPACE, "")).alias("_name"))
    smallest = named.groupBy("_name").agg(F.min("product_id").alias("new_id"))
    return named.join(smallest, "_name").select(F.col("product_id").alias("old_id"), "new_id") \
        .where(F.col("old_id") != F.col("new_id"))


def remap_products(spark: SparkSession, tables_dir: str, folder: str) -> dict[str, DataFrame]:
    """Write order lines and price updates to ``folder``, re-keyed to each product's surviving id.

    The written rows keep their first id as ``old_product_id``. Foreign keys are checked
    again on them: the job fails if a row was moved to a product that the catalog lacks.
    Rows whose product was unknown before keep their id and are not at fault here.
    """
    catalog = archive(spark, tables_dir, "product_catalog")
    mapping, written = duplicate_product_map(catalog), {}
    for table in ("order_lines", "price_updates"):
        cascade_key_update(operational(spark, tables_dir, table), "product_id", mapping,
                           keep_old_as="old_product_id").write.parquet(f"{folder}/{table}")
        written[table] = spark.read.parquet(f"{folder}/{table}")
        check_rekeyed(written[table], catalog, table)
    return written


def check_rekeyed(rows: DataFrame, catalog: DataFrame, table: str) -> None:
    """Fail if any row with a changed product id refers to a product that the catalog lacks."""
    moved = rows.where(F.col("product_id") != F.col("old_product_id"))
    lost = check_foreign_key(moved, catalog, "product_id").count()
    if lost:
        raise ValueError(f"{lost} rows of {table} were re-keyed to products that the catalog lacks")


def remap_duplicate_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines re-keyed so duplicate catalog products share one id, as prices are in the same run."""
    lines = remap_products(spark, tables_dir, fresh_work_dir(spark, "remapped-products"))["order_lines"]
    return lines.select("order_id", "product_id", "old_product_id", "product_quant", "creation_time")


def late_capture_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables and days of which rows were captured only after the day's extract had run, at the next midnight.

    Rerunning a day's extract at or after ``last_captured`` misses nothing.
    """
    log = operational(spark, tables_dir, "capture_log").where(F.col("row_time").isNotNull())
    day = F.to_date("row_time")
    late = F.col("captured_at") > F.date_add(day, 1).cast("timestamp_ntz")
    return (log.groupBy("table_name", day.alias("day"))
            .agg(F.sum("row_count").alias("rows"), F.sum(F.when(late, F.col("row_count"))).alias("late_rows"),
                 F.max(F.when(late, F.col("captured_at"))).alias("last_captured"))
            .where(F.col("last_captured").isNotNull()))
