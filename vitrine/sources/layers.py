"""Storage of the source, stage and target layers as Parquet folders.

- stage tables are partitioned by ``insertion_day`` (``yyyyMMdd`` of the run
  time ``T``); a run replaces its day's partition wholly, also when its batch
  is empty, and leaves other days untouched, so reruns add no duplicates;
- target tables are append-only and read latest-per-key, so a load never
  deletes or rewrites existing files and a replayed older batch cannot undo a
  newer one;
- target tables are catalog tables bucketed by their key, so a latest-per-key
  read needs no shuffle;
- each layer is also registered as a namespace of catalog tables.
"""

from __future__ import annotations

import hashlib
import re
import threading
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import day_key, ntz
from vitrine.operators.keyed import LoadSequence, latest_by_key
from vitrine.specs import LOAD_SEQ, SOURCE, STAGE, STAGE_PARTITION, TARGET, TARGET_TIE_BREAK, TableSpec

LAYERS = {"source": SOURCE, "stage": STAGE, "target": TARGET}
# Buckets of a new target table; compaction sets their number anew by the size of the table.
TARGET_BUCKETS = 16
BUCKET_BYTES = 256 << 20
# Staged bytes for each bucket of a target whose first load is large.
LOAD_BUCKET_BYTES = 16 << 20


def day_of(job_time: str) -> int:
    """``yyyyMMdd`` of a ``YYYY-MM-DD ...`` run time."""
    return int(job_time[:10].replace("-", ""))


def path_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing was written there yet; all else is a real failure."""
    return error.getCondition() == "PATH_NOT_FOUND"


class Warehouse:
    """The three layers under one root folder.

    ``namespace_prefix`` isolates catalog names when several warehouses share
    one session (e.g. ``"test_"`` gives ``test_source``, ``test_stage``...).
    """

    def __init__(self, spark: SparkSession, root: str, namespace_prefix: str | None = None,
                 target_buckets: int = TARGET_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        # Catalog names derive from the root, so reopening a warehouse finds its tables again.
        self.prefix = namespace_prefix if namespace_prefix is not None else \
            "w" + hashlib.sha1(self.root.encode()).hexdigest()[:10] + "_"
        self.target_buckets = target_buckets
        self._target_locations: dict[str, str] = {}
        self._registered: set[str] = set()
        self._lock = threading.Lock()
        # Run days that left an open-version snapshot of the product history.
        self._open_snapshot_days: set[int] | None = None

    # -- locations ---------------------------------------------------------
    def path(self, layer: str, table: str) -> str:
        if layer == "target":
            if table not in self._target_locations:
                self._target_locations[table] = self._read_pointer(table) or f"{self.root}/target/{table}"
            return self._target_locations[table]
        return f"{self.root}/{layer}/{table}"

    def _pointer(self, table: str) -> str:
        return f"{self.root}/_pointers/target/{table}"

    def _read_pointer(self, table: str) -> str | None:
        try:
            row = self.spark.read.text(self._pointer(table)).first()
        except AnalysisException as e:
            if not path_missing(e):
                raise
            return None
        return row[0] if row else None

    def target_table(self, table: str) -> str:
        """Catalog name of a target, registered on first use as a bucketed table.

        Targets are bucketed by their key, so a latest-per-key read groups
        each bucket where it lies: no shuffle of the whole target. Loads are
        shuffled into buckets as they are written (only the batch moves).
        """
        name = f"`{self.namespace('target')}`.`{table}`"
        with self._lock:
            if table not in self._registered:
                self._create_target(name, table, self.path("target", table))
                self._registered.add(table)
        return name

    def _create_target(self, name: str, table: str, location: str) -> None:
        spec = self.spec("target", table)
        # A compacted target's folder name ends in its number of buckets, so a fresh catalog finds it again.
        counted = re.search(r"@\d+-(\d+)$", location)
        buckets = int(counted[1]) if counted else self.target_buckets
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.namespace('target')}`")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({spec.ddl}) USING parquet "
            f"CLUSTERED BY ({', '.join(spec.key)}) INTO {buckets} BUCKETS LOCATION '{location}'")

    def stored_bytes(self, layer: str, table: str) -> int:
        """Size of a table's files, from their listing."""
        return int(self.read(layer, table)._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())

    def expect_size(self, size: int) -> None:
        """Give targets created from now on enough buckets for a first load of about ``size`` bytes."""
        self.target_buckets = max(self.target_buckets, -(-size // LOAD_BUCKET_BYTES))

    def rewrite_target(self, table: str, rows: DataFrame) -> str:
        """Write ``rows`` as the target's new content in a new location; switch readers.

        The number of buckets follows from the size of the old files, about ``BUCKET_BYTES``
        each, so that reading one always fits a task. The old files are left where they
        are, so readers that planned against them keep working. Returns the new location.
        """
        spec = self.spec("target", table)
        seq = LoadSequence.next()
        stored = self.stored_bytes("target", table)
        location = f"{self.root}/target/{table}@{seq}-{max(self.target_buckets, -(-stored // BUCKET_BYTES))}"
        staging = f"`{self.namespace('target')}`.`{table}__{seq}`"
        self._create_target(staging, table, location)
        rows.select(*[F.col(c).cast(spec.schema[c].dataType) for c in spec.columns]).write.insertInto(staging)
        main = self.target_table(table)
        with self._lock:
            # Both tables are external: dropping a definition keeps its files.
            self.spark.sql(f"DROP TABLE IF EXISTS {main}")
            self.spark.sql(f"DROP TABLE IF EXISTS {staging}")
            self._create_target(main, table, location)
        self.spark.createDataFrame([(location,)], "value string").coalesce(1) \
            .write.mode("overwrite").text(self._pointer(table))
        self._target_locations[table] = location
        return location

    def spec(self, layer: str, table: str) -> TableSpec:
        return LAYERS[layer][table]

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    # -- creation ------------------------------------------------------------
    def create_layers(self, register: bool = True) -> list[tuple[str, str, str]]:
        """Create every layer table that is absent, empty but typed.

        Returns ``(namespace, table, location)`` for each table. Existing
        tables are left untouched, so this is safe to run before every job.
        """
        created = []
        for layer, specs in LAYERS.items():
            if register:
                self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.namespace(layer)}`")
            for name, spec in specs.items():
                loc = self.path(layer, name)
                if layer == "target":
                    self.target_table(name)
                    created.append((self.namespace(layer), name, loc))
                    continue
                if not self._exists(loc):
                    empty = self.spark.createDataFrame([], spec.schema)
                    writer = empty.write  # fails rather than replacing what is there
                    if spec.partition_cols:
                        writer = writer.partitionBy(*spec.partition_cols)
                    writer.parquet(loc)
                if register:
                    parts = f" PARTITIONED BY ({', '.join(spec.partition_cols)})" if spec.partition_cols else ""
                    self.spark.sql(
                        f"CREATE TABLE IF NOT EXISTS `{self.namespace(layer)}`.`{name}` ({spec.ddl}) "
                        f"USING parquet{parts} LOCATION '{loc}'")
                created.append((self.namespace(layer), name, loc))
        return created

    def _exists(self, loc: str) -> bool:
        """Whether a location exists. No file is opened: unreadable ones count, and are never replaced."""
        try:
            self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(loc)
            return True
        except AnalysisException as e:
            if not path_missing(e):
                raise
            return False

    # -- reads ---------------------------------------------------------------
    def read(self, layer: str, table: str) -> DataFrame:
        """Every stored row of a table (targets: all loads, not deduplicated)."""
        if layer == "target":
            return self.spark.table(self.target_table(table))
        spec = self.spec(layer, table)
        loc = self.path(layer, table)
        reader = self.spark.read.schema(spec.schema)
        if spec.partition_cols:
            reader = reader.option("basePath", loc)
        try:
            return reader.parquet(loc)
        except AnalysisException as e:
            if not path_missing(e):
                raise
            # A table nothing was written to yet reads as empty.
            return self.spark.createDataFrame([], spec.schema)

    def stage_batch(self, table: str, job_time: str) -> DataFrame:
        """Exactly one staged batch: ``insertion_ts = T``.

        Reads the folder of T's day alone, so the cost does not grow with the days stored.
        """
        spec, loc = self.spec("stage", table), self.path("stage", table)
        try:
            day = (self.spark.read.schema(spec.schema).option("basePath", loc)
                   .parquet(f"{loc}/{STAGE_PARTITION}={day_of(job_time)}"))
        except AnalysisException as e:
            if not path_missing(e):
                raise
            return self.spark.createDataFrame([], spec.schema)
        return day.where(F.col("insertion_ts") == ntz(job_time))

    def read_target(self, table: str) -> DataFrame:
        """A target read deduplicated: the latest load per key.

        Ordered by ``insertion_ts`` then ``_load_seq`` then the table's
        tie-breakers, so replaying an old batch cannot undo a newer one. The
        product history is ordered by load alone, since closed versions keep
        their original ``insertion_ts``.
        """
        spec = self.spec("target", table)
        rows = self.read("target", table)
        if table == "products":
            order = [LOAD_SEQ, *TARGET_TIE_BREAK[table]]
        else:
            order = ["insertion_ts", LOAD_SEQ, *TARGET_TIE_BREAK[table]]
        return latest_by_key(rows, spec.key, order).drop(LOAD_SEQ)

    # -- writes --------------------------------------------------------------
    def stage_overwrite(self, table: str, batch: DataFrame, job_time: str) -> None:
        """Replace the stage partition of ``T`` with ``batch`` (static overwrite).

        An empty batch still clears the day, so a rerun on emptied input does
        not leave stale rows; other days are never touched.
        """
        spec = self.spec("stage", table)
        cols = [c for c in spec.columns if c != STAGE_PARTITION]
        out = batch.withColumn("insertion_ts", ntz(job_time)).select(
            *[F.col(c).cast(spec.schema[c].dataType) for c in cols])
        out.write.mode("overwrite").parquet(f"{self.path('stage', table)}/{STAGE_PARTITION}={day_of(job_time)}")

    def stage_overwrite_days(self, table: str, batches: DataFrame, days: Iterable[int]) -> None:
        """Write many days in one job, replacing each written day's partition.

        ``batches`` carries its own ``insertion_ts``. Dynamic partition
        overwrite replaces only the days present in the data; days of ``days``
        that came out empty are cleared separately, and days outside are left
        untouched.
        """
        spec = self.spec("stage", table)
        out = batches.withColumn(STAGE_PARTITION, day_key("insertion_ts")).select(
            *[F.col(c).cast(spec.schema[c].dataType) for c in spec.columns])
        before = self.stored_files(table) if days else {}
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(STAGE_PARTITION).parquet(self.path("stage", table)))
        # A day that had files and still has the same ones got no rows in this write.
        if stale := set(days) & before.keys():
            after = self.stored_files(table)
            self.clear_stage_days(table, [d for d in stale if before[d] == after.get(d)])

    def stored_files(self, table: str) -> dict[int, set[str]]:
        """Files of each stored day of a stage table (from the file listing, no job)."""
        marker = f"/{STAGE_PARTITION}="
        days = {}
        for f in self.read("stage", table).inputFiles():
            if marker in f:
                days.setdefault(int(f.split(marker, 1)[1].split("/", 1)[0]), set()).add(f)
        return days

    def clear_stage_days(self, table: str, days: Iterable[int]) -> None:
        """Empty the given day partitions of a stage table (those holding files)."""
        stale = sorted(set(days) & self.stored_files(table).keys())
        empty = self.spark.createDataFrame([], self.spec("stage", table).schema).drop(STAGE_PARTITION)
        for day in stale:
            empty.write.mode("overwrite").parquet(f"{self.path('stage', table)}/{STAGE_PARTITION}={day}")

    def append_target(self, table: str, rows: DataFrame, load_seq: int | None = None) -> int:
        """Append one load to a target; never deletes or rewrites files."""
        spec = self.spec("target", table)
        seq = load_seq if load_seq is not None else LoadSequence.next()
        out = rows.withColumn(LOAD_SEQ, F.lit(seq).cast("bigint")).select(
            *[F.col(c).cast(spec.schema[c].dataType) for c in spec.columns])
        if self.target_buckets > TARGET_BUCKETS:
            # Many buckets: one file each, not one from every task.
            out = out.repartition(self.target_buckets, *spec.key)
        out.write.insertInto(self.target_table(table))
        return seq
