"""Alerts from streams: user actions on orders whose lines never arrive."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import day_key, ntz
from vitrine.session import table_path
from vitrine.sources.layers import path_missing
from vitrine.streaming.jobs import StreamLoad, _run, table_stream

ALERTS = "target/actions_without_lines"
COLUMNS = "order_id bigint, action_time timestamp_ntz, captured_at timestamp_ntz"
CAPTURES, REACHED = "stage/captures", "stage/reached"
# Files that one batch writes for each day of captures, at most.
FILES_PER_DAY = 4


def _reached(load: StreamLoad, epoch_id: int) -> str | None:
    """The latest capture time that the stream had shown by the end of a batch."""
    if epoch_id < 0:
        return None
    row = load.spark.read.schema("captured_at string").parquet(load.path(f"{REACHED}/epoch={epoch_id}")).first()
    return row.captured_at


def alerts_batch(load: StreamLoad):
    """``foreachBatch`` function: store the batch's actions and lines, then judge the actions that fell due.

    An action is due once a capture more than a day younger has been seen. Each batch judges
    those between the day that the batch before had reached and its own, so each is judged
    once. Whatever a batch writes lies under its id and is replaced when the batch is replayed.
    """
    def judge(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(F.col("table_name").isin("user_actions", "order_items") & F.col("row_id").isNotNull()).select(
            F.col("row_id").alias("order_id"), F.col("row_time").alias("action_time"), "captured_at",
            (F.col("table_name") == "order_items").alias("is_line"), day_key("captured_at").alias("day"), F.lit(epoch_id).alias("epoch"))
        (rows.repartition("day", F.pmod(F.xxhash64("order_id"), F.lit(FILES_PER_DAY))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day", "epoch").parquet(load.path(CAPTURES)))
        before = _reached(load, epoch_id - 1)
        newest = batch.agg(F.max("captured_at").cast("string")).first()[0]
        now = max(filter(None, (before, newest)), default=None)
        spark.createDataFrame([(now,)], "captured_at string").coalesce(1).write.mode("overwrite").parquet(
            load.path(f"{REACHED}/epoch={epoch_id}"))

        stored = spark.read.schema(f"{COLUMNS}, is_line boolean, day int, epoch int").parquet(load.path(CAPTURES))
        due = stored.where(~F.col("is_line") & (F.col("captured_at") < ntz(now) - F.expr("INTERVAL 1 DAY")))
        lines = stored.where("is_line")
        if before:
            due = due.where((F.col("captured_at") >= ntz(before) - F.expr("INTERVAL 1 DAY"))
                            & (F.col("day") >= day_key(ntz(before) - F.expr("INTERVAL 1 DAY"))))
            lines = lines.where(F.col("day") >= day_key(ntz(before) - F.expr("INTERVAL 8 DAYS")))
        lines = lines.select(F.col("order_id").alias("line_of"), F.col("captured_at").alias("line_seen")).distinct()
        answered = F.expr("order_id = line_of AND line_seen BETWEEN captured_at - INTERVAL 7 DAYS AND captured_at + INTERVAL 1 DAY")
        (due.select("order_id", "action_time", "captured_at").distinct().join(lines, answered, "left_anti")
         .write.mode("overwrite").parquet(load.path(f"{ALERTS}/epoch={epoch_id}")))
    return judge


def start_actions_without_lines(actions_log: DataFrame, lines_log: DataFrame, load: StreamLoad, available_now: bool = True):
    """Report each user action once, a day after its capture, unless a line of its order was captured by then.

    Lines may come up to a week before their action. Both arguments stream the capture log.
    Captures are stored by day, and each batch reads only the days that it still needs; the
    alerts go to Parquet files, and a restart after a stop goes on from the checkpoint.
    """
    is_line = F.coalesce(F.col("table_name") == "order_items", F.lit(False))
    log = actions_log.where(~is_line).unionByName(lines_log.where(is_line))
    writer = log.writeStream.foreachBatch(alerts_batch(load)).option(
        "checkpointLocation", load.path("_checkpoints/actions_without_lines"))
    return _run(writer, available_now)


def read_alerts(load: StreamLoad) -> DataFrame:
    try:
        return load.spark.read.schema(COLUMNS).parquet(load.path(ALERTS)).drop("epoch")
    except AnalysisException as e:
        if not path_missing(e):
            raise
        return load.spark.createDataFrame([], COLUMNS)


def stream_actions_without_lines(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                                 load: StreamLoad | None = None) -> DataFrame:
    """User actions on orders of which no line was captured within a day; the most recent ones are still waited for."""
    load = load or StreamLoad(spark, purpose="stream-alerts")
    logs = [table_stream(spark, table_path(tables_dir, "capture_log"), "capture_log", max_files_per_trigger) for _ in range(2)]
    start_actions_without_lines(*logs, load)
    return read_alerts(load)
