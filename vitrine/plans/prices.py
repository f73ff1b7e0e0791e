"""Type-2 price history of products and the reads built on it.

Each staged product state opens a version at its ``update_ts``; the version
ends where the product's next version starts, and the newest stays open until
2100-01-01. Even an unchanged re-save opens a version, as the daily load does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import ntz
from vitrine.operators.bitemporal import versions_as_known
from vitrine.operators.history import as_of, build_versions, current_versions, neighbor
from vitrine.operators.keyed import latest_by_key, stamp_daily_batches
from vitrine.sources.files import operational
from vitrine.specs import STAGE_PARTITION

DEFAULT_AS_OF = "2022-09-30 12:00:00"
# Among states sharing (product_id, update_ts), the greatest price, then name, wins.
STATE_PICK = ["price", "name"]


def price_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product state, stamped with the daily batch that stages it."""
    return stamp_daily_batches(operational(spark, tables_dir, "price_updates"), "update_ts")


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full type-2 history, computed from all states in one pass."""
    return build_versions(price_states(spark, tables_dir), "product_id", "update_ts", STATE_PICK)


def load_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product history target after staging and loading every batch.

    Versions of the staged states are appended to an empty target and read back latest per
    ``(product_id, record_start)``.
    """
    from vitrine.plans.warehouse import new_warehouse
    wh = new_warehouse(spark, "load-products")
    wh.stage_overwrite_days("products", price_states(spark, tables_dir), [])
    staged = wh.read("stage", "products").drop(STAGE_PARTITION)
    wh.append_target("products", build_versions(staged, "product_id", "update_ts", STATE_PICK))
    return wh.read_target("products")


def current_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The open version of every product: today's price list."""
    return current_versions(price_history(spark, tables_dir)).select("product_id", "name", "price", "record_start")


def prices_as_of(spark: SparkSession, tables_dir: str, instant: str = DEFAULT_AS_OF) -> DataFrame:
    """Name and price of every product in effect at ``instant``."""
    return as_of(price_history(spark, tables_dir), instant).select("product_id", "name", "price", "record_start")


def price_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive versions whose price differs (NULL differs from any number)."""
    h = price_history(spark, tables_dir).select("product_id", "record_start", "price")
    with_prev = neighbor(h, ["product_id"], "record_start", ["price"], "prev", out="_prev")
    changed = with_prev.where(F.col("_prev").isNotNull() & ~F.col("price").eqNullSafe(F.col("_prev.price")))
    return changed.select("product_id", F.col("record_start").alias("changed_at"),
                          F.col("_prev.price").alias("old_price"), F.col("price").alias("new_price"))


def products_daily_replay(spark: SparkSession, tables_dir: str, first: str | None = None,
                          last: str | None = None) -> DataFrame:
    """The history built by running the daily type-2 step batch by batch.

    Runs only the days whose batch has rows (an empty batch changes nothing),
    each step freezing the current versions before appending. Equals
    ``load_products`` for in-order batches.
    """
    from vitrine.plans.warehouse import load_products_step, new_warehouse
    from vitrine.sources.layers import day_of
    wh = new_warehouse(spark, "products-replay")
    states = price_states(spark, tables_dir)
    days = sorted(r[0].strftime("%Y-%m-%d %H:%M:%S") for r in states.select("insertion_ts").distinct().collect())
    if first:
        days = [d for d in days if d >= first]
    if last:
        days = [d for d in days if d <= last]
    if not days:
        return wh.read_target("products")
    wh.stage_overwrite_days("products", states, [day_of(d) for d in days])
    for t in days:
        load_products_step(wh, t, known_nonempty=True)
    return wh.read_target("products")


def reload_product_days(spark: SparkSession, tables_dir: str, last: str = "2022-10-15 00:00:00",
                        missed: str = "2022-09-24 00:00:00", repeated: str = "2022-08-25 00:00:00") -> DataFrame:
    """The history after daily loads up to ``last`` of which one is missed, then made up for, and one is rerun.

    Equals the history of loading every day once and in order.
    """
    from vitrine.plans.warehouse import load_products_step, new_warehouse
    wh = new_warehouse(spark, "products-reload")
    states = price_states(spark, tables_dir).where(F.col("insertion_ts") <= F.lit(last).cast("timestamp_ntz"))
    days = sorted(r[0].strftime("%Y-%m-%d %H:%M:%S") for r in states.select("insertion_ts").distinct().collect())
    for day in [*[d for d in days if d != missed], *[d for d in (missed, repeated) if d in days]]:
        wh.stage_overwrite("products", states.where(F.col("insertion_ts") == F.lit(day).cast("timestamp_ntz")), day)
        load_products_step(wh, day, known_nonempty=True)
    return wh.read_target("products")


def price_grid_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The version in effect at the end of each day, for every product.

    Days run from a product's first version to the last day on which any
    version starts. A version covers the ends of the days from its start's
    date to the day before its end's date (the open one, to that last day), so
    versions that start and end within one day cover none. Each version is
    expanded to its days on its own; nothing is joined or windowed per product.
    """
    from vitrine.specs import OPEN_END_TEXT
    states = price_states(spark, tables_dir)
    last_day = states.agg(F.max(F.to_date("update_ts"))).first()[0]
    h = price_history(spark, tables_dir)
    first = F.to_date("record_start")
    final = F.when(F.col("record_end") == F.lit(OPEN_END_TEXT).cast("timestamp_ntz"), F.lit(last_day)) \
        .otherwise(F.date_sub(F.to_date("record_end"), 1))
    spans = h.select("product_id", "name", "price", "record_start", first.alias("_a"), final.alias("_b")) \
        .where(F.col("_b") >= F.col("_a"))
    return spans.select(F.explode(F.sequence("_a", "_b")).alias("day"), "product_id", "name", "price", "record_start")


def history_as_known(states: DataFrame, made_up_for: dict[str, str]) -> DataFrame:
    """Price history with the runs between which each version was what the history said.

    ``states`` carry the batch they belong to as ``insertion_ts``. Every batch is loaded by its
    own run, except those in ``made_up_for``, which names the later run that loaded each.
    """
    run = F.col("insertion_ts")
    for batch, later in made_up_for.items():
        run = F.when(F.col("insertion_ts") == ntz(batch), ntz(later)).otherwise(run)
    one = latest_by_key(states, ["product_id", "update_ts"], [*STATE_PICK, "insertion_ts"])
    return versions_as_known(one.select("product_id", "name", "price", F.col("update_ts").alias("record_start"), run.alias("known")),
                             "product_id")


def price_history_as_known(spark: SparkSession, tables_dir: str, missed: str = "2022-09-24 00:00:00",
                           loaded_by: str = "2022-10-01 00:00:00") -> DataFrame:
    """The price history as every run knew it, one batch having been missed and loaded a week late.

    For any run R, the rows with known_from <= R < known_until are the history after that run,
    so that its price list can be repeated exactly.
    """
    return history_as_known(price_states(spark, tables_dir), {missed: loaded_by})
