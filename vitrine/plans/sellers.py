"""Seller feeds: from raw JSON responses to the seller snapshot target.

Each daily run fetches every seller feed once; a feed fetched again for the
same run replaces the earlier response. The response body is decoded with a
fixed schema (malformed JSON fails the job) and staged as one nested row per
feed and day; the target flattens it to one row per seller and run, so every
run's snapshot is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import day_key, ntz, parse_json_records
from vitrine.operators.history import neighbor
from vitrine.operators.keyed import latest_by_key
from vitrine.sources.files import operational
from vitrine.sources.layers import Warehouse, day_of
from vitrine.specs import SELLER_RECORD_DDL, STAGE, STAGE_PARTITION


def latest_fetches(responses: DataFrame) -> DataFrame:
    """One response per ``(feed, run_ts)``: the latest fetch (exact repeats are one)."""
    return latest_by_key(responses.select("feed", "run_ts", "fetched_at", "body"),
                         ["feed", "run_ts"], ["fetched_at", "body"])


def decode_responses(responses: DataFrame) -> DataFrame:
    """Typed seller records of each response, in body order.

    ``risk_score`` is decoded straight to ``decimal(9,4)``, rounding half away
    from zero; ``status`` is kept as given.
    """
    return responses.select("feed", parse_json_records("body", SELLER_RECORD_DDL).alias("seller_info"),
                            "fetched_at", F.col("run_ts").alias("insertion_ts"))


def decode_pages(pages: DataFrame) -> DataFrame:
    """Typed seller records of each page of a feed and run."""
    return pages.select("feed", "run_ts", "page", parse_json_records("body", SELLER_RECORD_DDL).alias("seller_info"))


def staged_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded latest response of every feed and run, as the stage holds them."""
    return decode_responses(latest_fetches(operational(spark, tables_dir, "seller_responses")))


def _stage_columns(df: DataFrame) -> DataFrame:
    spec = STAGE["sellers"]
    return df.withColumn(STAGE_PARTITION, day_key("insertion_ts")).select(
        *[F.col(c).cast(spec.schema[c].dataType) for c in spec.columns])


def stage_all_responses(wh: Warehouse, decoded: DataFrame) -> None:
    """Write decoded responses, replacing each ``(day, feed)`` partition they touch."""
    (_stage_columns(decoded).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(STAGE_PARTITION, "feed").parquet(wh.path("stage", "sellers")))


def stage_responses(wh: Warehouse, responses: DataFrame, job_time: str) -> None:
    """Stage the responses of run ``T``: the whole day partition is replaced."""
    todays = responses.where(F.col("run_ts") == ntz(job_time))
    decoded = _stage_columns(decode_responses(latest_fetches(todays))).drop(STAGE_PARTITION)
    decoded.write.mode("overwrite").partitionBy("feed").parquet(
        f"{wh.path('stage', 'sellers')}/{STAGE_PARTITION}={day_of(job_time)}")


def api_to_stage(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Land every feed's latest response as its day's nested stage row.

    Returns ``(feed, seller_info, insertion_ts)`` read back from the stage.
    """
    from vitrine.plans.warehouse import new_warehouse
    wh = warehouse or new_warehouse(spark, "sellers-stage")
    stage_all_responses(wh, staged_responses(spark, tables_dir))
    return wh.read("stage", "sellers").select("feed", "seller_info", "insertion_ts")


def seller_rows(staged: DataFrame) -> DataFrame:
    """Flatten staged responses: one row per seller and run.

    When a response lists a seller twice, the later element wins.
    """
    flat = staged.select("feed", "insertion_ts", F.posexplode("seller_info").alias("_pos", "_s"))
    flat = flat.select(F.col("_s.seller_id").alias("seller_id"), F.col("_s.status").alias("seller_status"),
                       F.col("_s.risk_score").alias("risk_score"), "insertion_ts", "feed", "_pos")
    latest = latest_by_key(flat, ["seller_id", "insertion_ts"], ["_pos", "feed"])
    return latest.select("seller_id", "seller_status", "risk_score", "insertion_ts")


def seller_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All seller snapshot rows, computed without writing a target."""
    return seller_rows(staged_responses(spark, tables_dir))


def load_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seller target after loading every run's staged responses."""
    from vitrine.plans.warehouse import new_warehouse
    wh = new_warehouse(spark, "load-sellers")
    stage_all_responses(wh, staged_responses(spark, tables_dir))
    wh.append_target("sellers", seller_rows(wh.read("stage", "sellers")))
    return wh.read_target("sellers")


def current_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every seller's snapshot from the most recent run that listed it."""
    snaps = seller_snapshots(spark, tables_dir)
    return latest_by_key(snaps, ["seller_id"], ["insertion_ts"])


def seller_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots whose status differs from the seller's previous snapshot."""
    snaps = seller_snapshots(spark, tables_dir).select("seller_id", "insertion_ts", "seller_status")
    with_prev = neighbor(snaps, ["seller_id"], "insertion_ts", ["seller_status"], "prev",
                         bucket=F.date_trunc("month", F.col("insertion_ts")), out="_prev")
    changed = with_prev.where(F.col("_prev").isNotNull()
                              & ~F.col("seller_status").eqNullSafe(F.col("_prev.seller_status")))
    return changed.select("seller_id", F.col("insertion_ts").alias("changed_at"),
                          F.col("_prev.seller_status").alias("old_status"),
                          F.col("seller_status").alias("new_status"))


def seller_risk_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: sellers listed, premium sellers and mean risk score."""
    snaps = seller_snapshots(spark, tables_dir)
    return snaps.groupBy("insertion_ts").agg(
        F.count(F.lit(1)).alias("sellers"),
        F.count_if(F.col("seller_status") == "premium").alias("premium"),
        F.avg(F.col("risk_score").cast("double")).alias("avg_risk"))
