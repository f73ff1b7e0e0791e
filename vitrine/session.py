"""Session helpers: a sensible default session and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, adaptive execution for
# runtime coalescing and skew splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "vitrine", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the warehouse jobs.

    On a cluster, leave ``master`` unset and let spark-submit decide. Locally,
    pass e.g. ``local[8]`` and a shuffle partition count near the core count.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). When
    neither is set, which only happens in ad-hoc local sessions, a folder under
    the SQL warehouse directory is used and registered as the checkpoint dir.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rsplit("/", 1)[0]
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_vitrine_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/vitrine/{purpose}-{uuid.uuid4().hex[:12]}"


def limit_tasks(spark: SparkSession) -> None:
    """Let each task take 16 MB of files or shuffled rows, unless the session sets its own sizes.

    The shop's tables are ids and times, stored in a few bytes a row. What Spark gives a task
    by default, 128 and 64 MB, grows to gigabytes there once it is hashed or sorted. So does
    the 256 MB of one value's rows up to which joins leave them in one task; 64 MB do here.
    """
    _replace_defaults(spark, ("spark.sql.files.maxPartitionBytes", "134217728b", "16m"),
                      ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "67108864b", "16m"),
                      ("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "268435456b", "64m"))


def limit_batches(spark: SparkSession) -> None:
    """Let each Arrow batch of rows hold 4 MB, unless the session sets its own size.

    By default a batch grows to 10,000 rows or 64 MB. Long texts reach that, and every task
    then holds several such batches at once, in the executor and in its Python worker.
    """
    _replace_defaults(spark, ("spark.sql.execution.arrow.maxBytesPerBatch", "67108864b", "4m"))


def _replace_defaults(spark: SparkSession, *settings: tuple[str, str, str]) -> None:
    for key, default, value in settings:
        if spark.conf.get(key) == default:
            spark.conf.set(key, value)


def table_path(tables_dir: str, name: str) -> str:
    """Path of one input table inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def run_concurrently(tasks, max_workers: int | None = None) -> list:
    """Run independent Spark actions from driver threads, so their jobs overlap.

    Each task is a no-argument callable (typically one write). All tasks run
    to the end; the first error is then raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=max_workers or len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        errors = [f.exception() for f in futures]
    for e in errors:
        if e is not None:
            raise e
    return [f.result() for f in futures]
