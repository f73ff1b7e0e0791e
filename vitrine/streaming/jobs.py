"""Continuous loads with Structured Streaming.

The captured operational tables are read as file streams. Every query keeps
its progress in a checkpoint under the shared checkpoint root, and every sink
write is idempotent for a given micro-batch id, so a restart after a stop
neither loses nor repeats rows:

- file sinks commit through their own metadata log (exactly once);
- ``foreachBatch`` writers overwrite the partitions they own for that batch id
  and append target rows stamped with it, and targets are read latest-per-key.

``trigger(availableNow=True)`` drains what has arrived and stops, which suits
scheduled catch-up runs; the same queries run continuously with a processing
time trigger.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import batch_of, day_key, utc_instant
from vitrine.operators.keyed import latest_by_key
from vitrine.plans.sellers import decode_responses, latest_fetches, seller_rows
from vitrine.plans.warehouse import orders_rows
from vitrine.session import fresh_work_dir, limit_tasks, table_path
from vitrine.sources.files import OPERATIONAL_SCHEMAS
from vitrine.sources.layers import path_missing
from vitrine.specs import schema

ITEM_COLUMNS = ["order_id", "product_id", "product_quant", "creation_time", "insertion_ts"]


def table_stream(spark: SparkSession, location: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A captured operational table read as a stream of Parquet files.

    ``location`` is the table's folder, into which new files arrive. A table
    stored as a single local file is streamed from its folder with a file
    name filter.
    """
    limit_tasks(spark)
    reader = spark.readStream.schema(schema(OPERATIONAL_SCHEMAS[name]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in location and os.path.isfile(location):
        folder, file_name = os.path.split(location)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(location)


def _run(writer, available_now: bool = True):
    """Start a stream writer; with ``available_now`` drain the input and wait."""
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


class StreamLoad:
    """Folders of one streaming load: its checkpoint and its sink tables."""

    def __init__(self, spark: SparkSession, root: str | None = None, purpose: str = "stream"):
        self.spark = spark
        self.root = (root or fresh_work_dir(spark, purpose)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


# -- order lines into stage day partitions ---------------------------------------------

def start_items_to_stage(lines: DataFrame, load: StreamLoad, available_now: bool = True):
    """Land order lines in day partitions of the stage item table as they arrive.

    A late capture lands in its own day: the partition comes from the row's
    time, not from its arrival.
    """
    staged = (lines.where(F.col("creation_time").isNotNull())
              .withColumn("insertion_ts", batch_of("creation_time"))
              .withColumn("insertion_day", day_key(batch_of("creation_time"))))
    writer = (staged.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", load.path("_checkpoints/items"))
              .option("path", load.path("stage/order_items"))
              .partitionBy("insertion_day"))
    return _run(writer, available_now)


def read_stage_items(load: StreamLoad) -> DataFrame:
    return load.spark.read.parquet(load.path("stage/order_items")).select(*ITEM_COLUMNS)


def stream_order_items_to_stage(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                                load: StreamLoad | None = None) -> DataFrame:
    load = load or StreamLoad(spark, purpose="stream-items")
    start_items_to_stage(table_stream(spark, table_path(tables_dir, "order_lines"), "order_lines",
                                      max_files_per_trigger), load)
    return read_stage_items(load)


# -- array-valued orders kept current ----------------------------------------------------

def orders_upsert_batch(load: StreamLoad):
    """``foreachBatch`` function: stage the batch's lines, rebuild the orders they touch.

    Lines are staged under ``(insertion_day, epoch)`` (overwritten when a
    batch is replayed); the touched orders are rebuilt from every staged line
    of their days, and appended to the target stamped with the batch id.
    """
    def upsert(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.where(F.col("creation_time").isNotNull()).withColumn("insertion_ts", batch_of("creation_time"))
        lines = lines.withColumn("insertion_day", day_key("insertion_ts")).withColumn("epoch", F.lit(epoch_id)).persist()
        (lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("insertion_day", "epoch").parquet(load.path("stage/order_items")))
        days = [r[0] for r in lines.select("insertion_day").distinct().collect()]
        if not days:
            lines.unpersist()
            return
        touched = lines.select("order_id", "creation_time").distinct()
        staged = (spark.read.parquet(load.path("stage/order_items"))
                  .where(F.col("insertion_day").isin(days))
                  .join(touched, ["order_id", "creation_time"], "left_semi"))
        orders = orders_rows(staged.drop("insertion_day", "epoch"))
        orders.withColumn("_load_seq", F.lit(epoch_id).cast("bigint")).write.mode("append") \
            .parquet(load.path("target/orders"))
        lines.unpersist()
    return upsert


def read_orders_target(load: StreamLoad) -> DataFrame:
    rows = load.spark.read.parquet(load.path("target/orders"))
    return latest_by_key(rows, ["order_id", "creation_time"], ["insertion_ts", "_load_seq"]).drop("_load_seq")


def stream_orders_upsert(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                         load: StreamLoad | None = None) -> DataFrame:
    load = load or StreamLoad(spark, purpose="stream-orders")
    lines = table_stream(spark, table_path(tables_dir, "order_lines"), "order_lines", max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(orders_upsert_batch(load)) \
        .option("checkpointLocation", load.path("_checkpoints/orders"))
    _run(writer)
    return read_orders_target(load)


# -- user actions, deduplicated by key ---------------------------------------------------

ACTION_ORDER = ["insertion_ts", "user_action", "user_id"]


def actions_upsert_batch(load: StreamLoad):
    """``foreachBatch`` function: append each batch's per-key winners to the target.

    The winner of a key is the greatest ``(user_action, user_id)``, whichever
    batch it arrived in, so the target does not depend on arrival order.
    """
    def upsert(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.where(F.col("action_time").isNotNull()).select(
            "user_id", "order_id", F.col("action").alias("user_action"), "action_time",
            batch_of("action_time").alias("insertion_ts"))
        winners = latest_by_key(rows, ["order_id", "action_time"], ACTION_ORDER)
        (winners.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(load.path("target/user_actions")))
    return upsert


def read_actions_target(load: StreamLoad) -> DataFrame:
    rows = load.spark.read.parquet(load.path("target/user_actions")).drop("epoch")
    return latest_by_key(rows, ["order_id", "action_time"], ACTION_ORDER).select(
        "user_id", "order_id", "user_action", "action_time", "insertion_ts")


def stream_user_actions_dedup(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                              load: StreamLoad | None = None) -> DataFrame:
    load = load or StreamLoad(spark, purpose="stream-actions")
    actions = table_stream(spark, table_path(tables_dir, "order_actions"), "order_actions", max_files_per_trigger)
    writer = actions.writeStream.foreachBatch(actions_upsert_batch(load)) \
        .option("checkpointLocation", load.path("_checkpoints/actions"))
    _run(writer)
    return read_actions_target(load)


# -- seller feeds, a newer fetch replacing an older one ----------------------------------

SELLER_COLUMNS = "seller_id bigint, seller_status string, risk_score decimal(9,4), insertion_ts timestamp_ntz"


def sellers_upsert_batch(load: StreamLoad):
    """``foreachBatch`` function: log fetches, then rebuild the run days they touch.

    Every fetch is logged under its run's day and the batch id (overwritten on replay).
    A touched day's target partition is rebuilt from all fetches of that day, in whichever
    batch they came, just as the batch load does: the latest fetch of each feed and run
    counts, and a seller that several feeds list is one row. So an older fetch arriving
    late changes nothing, and sellers that a newer fetch no longer lists are retracted.
    """
    log, target = load.path("stage/seller_fetches"), load.path("target/sellers")

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        fetches = batch.select("feed", "run_ts", "fetched_at", "body", F.lit(epoch_id).alias("epoch"),
                               F.coalesce(day_key("run_ts"), F.lit(0)).alias("run_day")).persist()
        fetches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("run_day", "epoch").parquet(log)
        days = [r[0] for r in fetches.select("run_day").distinct().collect()]
        fetches.unpersist()
        if not days:
            return
        logged = spark.read.parquet(log).where(F.col("run_day").isin(days))
        rows = seller_rows(decode_responses(latest_fetches(logged))) \
            .withColumn("run_day", F.coalesce(day_key("insertion_ts"), F.lit(0))).persist()
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_day").parquet(target)
        filled = {r[0] for r in rows.select("run_day").distinct().collect()}
        rows.unpersist()
        for day in set(days) - filled:
            spark.createDataFrame([], SELLER_COLUMNS).write.mode("overwrite").parquet(f"{target}/run_day={day}")
    return upsert


def read_sellers_target(load: StreamLoad) -> DataFrame:
    target = load.path("target/sellers")
    rows = load.spark.read.schema(f"{SELLER_COLUMNS}, run_day int").option("basePath", target).parquet(target)
    return rows.drop("run_day")


def stream_sellers_flatten(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                           load: StreamLoad | None = None) -> DataFrame:
    load = load or StreamLoad(spark, purpose="stream-sellers")
    responses = table_stream(spark, table_path(tables_dir, "seller_responses"), "seller_responses",
                             max_files_per_trigger)
    writer = responses.writeStream.foreachBatch(sellers_upsert_batch(load)) \
        .option("checkpointLocation", load.path("_checkpoints/sellers"))
    _run(writer)
    return read_sellers_target(load)


# -- running daily totals ----------------------------------------------------------------

def start_daily_item_totals(lines: DataFrame, load: StreamLoad, available_now: bool = True):
    """Per-day line and unit totals kept in streaming state.

    Each batch emits the days it changed (update mode); the rows are appended
    with the batch id and read back latest per day.
    """
    totals = (lines.where(F.col("creation_time").isNotNull())
              .groupBy(F.to_date("creation_time").alias("day"))
              .agg(F.count(F.lit(1)).alias("lines"), F.sum("product_quant").alias("units")))

    def append(batch: DataFrame, epoch_id: int) -> None:
        (batch.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(load.path("target/daily_totals")))

    writer = totals.writeStream.outputMode("update").foreachBatch(append) \
        .option("checkpointLocation", load.path("_checkpoints/daily_totals"))
    return _run(writer, available_now)


def read_daily_totals(load: StreamLoad) -> DataFrame:
    rows = load.spark.read.parquet(load.path("target/daily_totals"))
    latest = latest_by_key(rows, ["day"], ["epoch"])
    return latest.select("day", F.col("lines").cast("bigint"),
                         F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"))


def stream_daily_item_totals(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                             load: StreamLoad | None = None) -> DataFrame:
    load = load or StreamLoad(spark, purpose="stream-totals")
    start_daily_item_totals(table_stream(spark, table_path(tables_dir, "order_lines"), "order_lines",
                                         max_files_per_trigger), load)
    return read_daily_totals(load)


# -- day counts closed by a watermark -----------------------------------------------------

DAY_CLOSE_DELAY = "2 days"


def start_watermarked_counts(actions: DataFrame, load: StreamLoad, delay: str = DAY_CLOSE_DELAY,
                             available_now: bool = True):
    """Orders created per day, each day emitted once when the watermark passes it.

    The watermark trails the latest action time seen by ``delay``; a create
    action arriving after its day closed is dropped, and repeated captures of
    one order are counted once. State is bounded by the open days.
    """
    # Watermarks need zoned timestamps: the wall time is read as UTC, so the
    # day windows (aligned to UTC midnights) are the wall-clock days whatever
    # the session's time zone; the output day comes from the zone-free time.
    creates = (actions.where((F.col("action") == "create_order") & F.col("order_id").isNotNull())
               .withColumn("_event", utc_instant("action_time"))
               .withWatermark("_event", delay)
               .dropDuplicatesWithinWatermark(["order_id"]))
    counts = creates.groupBy(F.window("_event", "1 day").alias("w"), F.to_date("action_time").alias("day")) \
        .agg(F.count(F.lit(1)).alias("orders"))
    out = counts.select("day", "orders")
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", load.path("_checkpoints/watermarked"))
              .option("path", load.path("target/daily_orders")))
    return _run(writer, available_now)


def read_watermarked_counts(load: StreamLoad) -> DataFrame:
    try:
        return load.spark.read.parquet(load.path("target/daily_orders"))
    except AnalysisException as e:
        if not path_missing(e):
            raise
        return load.spark.createDataFrame([], "day date, orders bigint")


def stream_watermarked_counts(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                              load: StreamLoad | None = None, delay: str = DAY_CLOSE_DELAY) -> DataFrame:
    load = load or StreamLoad(spark, purpose="stream-watermark")
    start_watermarked_counts(table_stream(spark, table_path(tables_dir, "order_actions"), "order_actions",
                                          max_files_per_trigger), load, delay)
    return read_watermarked_counts(load)
