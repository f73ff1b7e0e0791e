"""Marts over the operational tables: sales, orders, customers and cohorts.

Order lines are priced at the product price in effect when the order was
created, looked up in the type-2 price history. That lookup is a range join;
it is done as two equi-joins so no line is compared with every version of its
product:

- closed versions are expanded to the days they cover and joined on
  ``(product_id, day)``, then filtered to the one version containing the
  line's time (versions tile time, so at most one matches), broadcast after the
  same check as below;
- the open version (one per product) is joined on ``product_id`` alone,
  broadcast after a row-count check.

A product with most of the lines is then spread over its days instead of
landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions import ntz
from vitrine.operators.joins import join_dimension
from vitrine.operators.keyed import snapshot
from vitrine.plans.prices import price_history
from vitrine.plans.users import current_user_rows
from vitrine.sources.files import operational
from vitrine.specs import OPEN_END_TEXT

TOP_K = 10
MIN_PAIR_ORDERS = 5
# Age bands of the demographic mart, as (label, lowest age, highest age).
AGE_BANDS = (("under_18", 0, 17), ("18_24", 18, 24), ("25_34", 25, 34), ("35_44", 35, 44),
             ("45_54", 45, 54), ("55_64", 55, 64), ("65_plus", 65, None))


def price_lines(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Attach ``unit_price`` and ``line_amount`` to order lines with a time.

    ``unit_price`` is the price of the version with ``record_start <= time <
    record_end``; NULL when no version covers the time or its price is NULL.
    """
    lines = lines.where(F.col("creation_time").isNotNull())
    open_end = ntz(OPEN_END_TEXT)
    # Read three times below, and computed once.
    hist = snapshot(history.select("product_id", "price", "record_start", "record_end"))
    closed = hist.where(F.col("record_end") != open_end).select(
        F.col("product_id").alias("_cp"), F.col("price").alias("_cprice"),
        F.col("record_start").alias("_cs"), F.col("record_end").alias("_ce"),
        F.explode(F.sequence(F.to_date("record_start"),
                             F.to_date(F.col("record_end") - F.expr("INTERVAL 1 MICROSECOND")))).alias("_cd"))
    opened = hist.where(F.col("record_end") == open_end).select(
        F.col("product_id").alias("_op"), F.col("price").alias("_oprice"), F.col("record_start").alias("_os"))
    t = F.col("creation_time")
    # One open version per product: broadcast after a size check, so the
    # lines are not shuffled again by product (a best seller would skew it).
    with_open = join_dimension(lines, opened, (F.col("product_id") == F.col("_op")) & (F.col("_os") <= t))
    with_closed = join_dimension(
        with_open, closed,
        (F.col("product_id") == F.col("_cp")) & (F.to_date(t) == F.col("_cd"))
        & (F.col("_cs") <= t) & (t < F.col("_ce")))
    unit = F.coalesce(F.col("_cprice"), F.col("_oprice"))
    return with_closed.select(
        "order_id", "product_id", "product_quant", "creation_time",
        unit.alias("unit_price"), (unit * F.col("product_quant")).cast("bigint").alias("line_amount"))


def priced_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_lines(operational(spark, tables_dir, "order_lines"), price_history(spark, tables_dir))


def order_lines_priced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line with a time, priced at the price in effect then."""
    return priced_lines(spark, tables_dir)


def order_amounts(lines: DataFrame) -> DataFrame:
    """Per order: earliest line time, lines, units and value."""
    return lines.groupBy("order_id").agg(
        F.min("creation_time").alias("creation_time"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("product_quant"), F.lit(0)).cast("bigint").alias("units"),
        F.sum("line_amount").cast("bigint").alias("amount"))


def cancelled_orders(actions: DataFrame) -> DataFrame:
    """Distinct orders with an exact ``cancel_order`` action."""
    return actions.where((F.col("action") == "cancel_order") & F.col("order_id").isNotNull()) \
        .select("order_id").distinct()


def order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order: size, value at prices in effect, and cancellation."""
    orders = order_amounts(priced_lines(spark, tables_dir))
    cancels = cancelled_orders(operational(spark, tables_dir, "order_actions")).withColumn("_c", F.lit(True))
    return orders.join(cancels, "order_id", "left").select(
        "order_id", "creation_time", "lines", "units", "amount",
        F.coalesce(F.col("_c"), F.lit(False)).alias("cancelled"))


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, units and revenue per day and product."""
    lines = priced_lines(spark, tables_dir)
    return lines.groupBy(F.to_date("creation_time").alias("sale_date"), "product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("product_quant"), F.lit(0)).cast("bigint").alias("units"),
        F.sum("line_amount").cast("bigint").alias("revenue"))


def _valid_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operational(spark, tables_dir, "order_actions").where(F.col("action").isin("create_order", "cancel_order"))


def cancellation_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders created per day and how many of them were cancelled at any time."""
    actions = _valid_actions(spark, tables_dir).where(F.col("order_id").isNotNull())
    created = actions.where(F.col("action") == "create_order").select(
        F.to_date("action_time").alias("day"), "order_id").distinct()
    cancels = actions.where(F.col("action") == "cancel_order").select("order_id").distinct() \
        .withColumn("_c", F.lit(1))
    flagged = created.join(cancels, "order_id", "left")
    return flagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("created"),
        F.count("_c").alias("cancelled"),
    ).withColumn("rate", F.col("cancelled") / F.col("created"))


def user_order_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: orders placed and cancelled, first and last order time.

    Actions are first reduced to distinct ``(user, order, action)`` facts with
    their time range, then aggregated per user with a map-side partial
    aggregate, so a shared account holding a large share of the actions does
    not land in one task unreduced.
    """
    actions = _valid_actions(spark, tables_dir).where(F.col("user_id").isNotNull())
    facts = actions.groupBy("user_id", "order_id", "action").agg(
        F.min("action_time").alias("_first"), F.max("action_time").alias("_last"))
    is_create = F.col("action") == "create_order"
    return facts.groupBy("user_id").agg(
        F.count(F.when(is_create & F.col("order_id").isNotNull(), 1)).alias("orders"),
        F.count(F.when(~is_create & F.col("order_id").isNotNull(), 1)).alias("cancels"),
        F.min(F.when(is_create, F.col("_first"))).alias("first_order"),
        F.max(F.when(is_create, F.col("_last"))).alias("last_order"))


def top_products_daily(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` products with the most units on each day (ties: smaller id)."""
    lines = operational(spark, tables_dir, "order_lines").where(F.col("creation_time").isNotNull())
    units = lines.groupBy(F.to_date("creation_time").alias("day"), "product_id").agg(
        F.coalesce(F.sum("product_quant"), F.lit(0)).cast("bigint").alias("units"))
    w = Window.partitionBy("day").orderBy(F.col("units").desc(), F.col("product_id").asc())
    ranked = units.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("day", F.col("rank").cast("int"), "product_id", "units")


def weekly_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers per weekly cohort still ordering ``k`` weeks after their first week."""
    creates = operational(spark, tables_dir, "order_actions").where(
        (F.col("action") == "create_order") & F.col("user_id").isNotNull())
    weeks = creates.select("user_id", F.to_date(F.date_trunc("week", "action_time")).alias("week")).distinct()
    weeks = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    offsets = weeks.select("user_id", "cohort_week",
                           (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
    counts = offsets.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("users"))
    sizes = counts.where(F.col("week_offset") == 0).select("cohort_week", F.col("users").alias("cohort_size"))
    return counts.join(sizes, "cohort_week").select("cohort_week", "week_offset", "users", "cohort_size")


def age_band(age) -> F.Column:
    expr = None
    for label, lo, hi in AGE_BANDS:
        cond = (age >= lo) if hi is None else age.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(age.isNull() | (age < 0), "unknown").otherwise(expr)


def whole_years(born, on) -> F.Column:
    """Completed years from ``born`` to ``on`` (both dates)."""
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born)))
    return F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)


def buyer_age_gender_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and buyers by gender and age band at order time."""
    creates = operational(spark, tables_dir, "order_actions").where(
        (F.col("action") == "create_order") & F.col("user_id").isNotNull() & F.col("order_id").isNotNull())
    facts = creates.select("user_id", "order_id", F.to_date("action_time").alias("_day")).distinct()
    users = current_user_rows(spark, tables_dir).select("user_id", "birth_date", "gender")
    joined = facts.join(users, "user_id", "left")
    band = age_band(whole_years(F.col("birth_date"), F.col("_day")))
    return joined.groupBy("gender", band.alias("age_band")).agg(
        F.count_distinct("order_id").alias("orders"), F.count_distinct("user_id").alias("buyers"))


HOT_BASKET_PRODUCTS = 2000


def basket_pairs(lines: DataFrame, min_orders: int = MIN_PAIR_ORDERS,
                 hot_basket: int = HOT_BASKET_PRODUCTS) -> DataFrame:
    """Pair counts over baskets (distinct products per order), pairs in ``min_orders``+ baskets.

    Baskets are reduced to distinct ``(order, product)`` first, and only
    products that are themselves in ``min_orders`` baskets take part (a pair
    can never be more frequent than either product). The self-join on the
    order streams its pairs straight into a map-side partial count, so pairs
    are never shuffled one by one. The frequent products are broadcast when few
    enough, so a best seller's baskets are not gathered in one task.

    An order with more than ``hot_basket`` products is salted: its left side
    is split into ``ceil(size / hot_basket)`` parts by a hash of the product
    and its right side is replicated to each part, so no single task builds
    all pairs of a huge basket. Ordinary orders keep one part and are not
    replicated.
    """
    basket = lines.select("order_id", "product_id").distinct()
    frequent = snapshot(basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
                        .where(F.col("_n") >= min_orders).select("product_id"))
    basket = join_dimension(basket, frequent, "product_id", "left_semi")
    sizes = basket.groupBy("order_id").agg(F.count(F.lit(1)).alias("_size"))
    parts = F.greatest(F.lit(1), F.ceil(F.col("_size") / F.lit(hot_basket))).cast("int")
    sized = basket.join(sizes, "order_id").withColumn("_parts", parts)
    a = sized.select("order_id", F.col("product_id").alias("product_a"),
                     F.pmod(F.xxhash64("product_id"), F.col("_parts")).cast("int").alias("_salt"))
    b = sized.select("order_id", F.col("product_id").alias("product_b"),
                     F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_salt"))
    pairs = a.join(b, ["order_id", "_salt"]).where(F.col("product_a") < F.col("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    return counted.where(F.col("orders") >= min_orders)


def product_pairs(spark: SparkSession, tables_dir: str, min_orders: int = MIN_PAIR_ORDERS) -> DataFrame:
    """Pairs of products bought together in at least ``min_orders`` orders."""
    return basket_pairs(operational(spark, tables_dir, "order_lines"), min_orders)


# -- approximate analytics ---------------------------------------------------------

def approx_distinct_buyers_daily(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per day (HyperLogLog++, relative error ``rsd``)."""
    creates = operational(spark, tables_dir, "order_actions").where(
        (F.col("action") == "create_order") & F.col("user_id").isNotNull())
    return creates.groupBy(F.to_date("action_time").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("buyers"))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Median, 90th and 99th percentile of order value (rank error ``1/accuracy``)."""
    amounts = order_amounts(priced_lines(spark, tables_dir)).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return amounts.agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "orders", F.col("_q")[0].cast("bigint").alias("q50"), F.col("_q")[1].cast("bigint").alias("q90"),
        F.col("_q")[2].cast("bigint").alias("q99"))


def heavy_hitter_products(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all order lines, with their line counts.

    Per-product counts combine map-side into one small row per product and
    task, which is exact and cheaper than any sketch kept in Python; the total
    is the sum of those counts.
    """
    lines = operational(spark, tables_dir, "order_lines")
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines_estimate"))
    total = counts.agg(F.sum("lines_estimate")).first()[0] or 0
    return counts.where(F.col("lines_estimate") >= F.lit(share * total))


def seller_sales_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, units and revenue per day and supplying seller, with the seller's risk score at that day's end.

    Lines from the shop's own stock have no seller and form one group. A day's lines, units
    and revenue add up to those of ``daily_sales``.
    """
    from vitrine.plans.sellers import seller_snapshots
    sellers = operational(spark, tables_dir, "line_sellers").select("order_id", "product_id", "seller_id").distinct()
    sales = (priced_lines(spark, tables_dir).join(sellers, ["order_id", "product_id"], "left")
             .groupBy(F.to_date("creation_time").alias("sale_date"), "seller_id")
             .agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("product_quant"), F.lit(0)).alias("units"),
                  F.sum("line_amount").alias("revenue")))
    scores = seller_snapshots(spark, tables_dir).select("seller_id", "insertion_ts", "risk_score")
    # One row per day and seller meets the few snapshots of that seller, not the lines.
    scored = (sales.select("sale_date", "seller_id").join(scores, "seller_id")
              .where(F.col("insertion_ts") <= F.date_add("sale_date", 1).cast("timestamp_ntz"))
              .groupBy("sale_date", "seller_id")
              .agg(F.max(F.struct("insertion_ts", "risk_score")).alias("last")))
    return (sales.join(scored, ["sale_date", "seller_id"], "left")
            .select("sale_date", "seller_id", "lines", "units", "revenue", F.col("last.risk_score").alias("risk_score")))
