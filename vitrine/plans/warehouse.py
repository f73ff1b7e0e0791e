"""Source -> stage -> target: the daily warehouse loads.

A run at logical time ``T`` (a midnight) extracts each operational table's rows
with ``T - 1 day <= time < T`` into that day's stage partition, stamped with
``T``, then promotes the staged batch into the keyed targets. Stage writes
replace their partition, target writes only append, and targets are read
latest-per-key, so any run can be repeated or resumed without duplicates.

Backfills do many days in one job: each row's batch is the midnight after its
time's date, which is exactly the run that would have extracted it.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import batch_of, day_key, ntz
from vitrine.operators.keyed import LoadSequence, latest_by_key, snapshot, stamp_daily_batches
from vitrine.operators.transform import incremental_filter, nest_items
from vitrine.session import fresh_work_dir, run_concurrently
from vitrine.sources.files import operational
from vitrine.sources.layers import Warehouse, day_of, path_missing
from vitrine.specs import EXTRACTS, LOAD_SEQ, OPEN_END_TEXT, STAGE, STAGE_PARTITION, TARGET, TARGET_TIE_BREAK

DEFAULT_RUN = "2022-09-15 00:00:00"
BACKFILL_FIRST = "2022-08-02 00:00:00"
BACKFILL_LAST = "2022-11-01 00:00:00"

# Files that hold one day of a source table split by day, at most.
FILES_PER_DAY = 4

STAGE_TABLES = [t for t, _, _ in EXTRACTS]
SOURCE_OF = {t: (src, ts) for t, src, ts in EXTRACTS}

# A source reader maps an operational table name to a DataFrame: Parquet files
# by default, or a JDBC reader (``sources.jdbc.jdbc_source``).
SourceReader = Callable[[str], DataFrame]


def parquet_source(spark: SparkSession, tables_dir: str) -> SourceReader:
    return lambda name: operational(spark, tables_dir, name)


def shift(job_time: str, days: int) -> str:
    t = datetime.fromisoformat(job_time)
    return (t + timedelta(days=days)).strftime("%Y-%m-%d %H:%M:%S")


def run_times(first: str, last: str) -> list[str]:
    """Every midnight from ``first`` to ``last`` inclusive."""
    out, t = [], datetime.fromisoformat(first)
    end = datetime.fromisoformat(last)
    while t <= end:
        out.append(t.strftime("%Y-%m-%d %H:%M:%S"))
        t += timedelta(days=1)
    return out


def _staged(table: str, rows: DataFrame) -> DataFrame:
    """Rename source columns to the stage table's names (``action`` -> ``user_action``)."""
    for old, new in STAGE[table].renames.items():
        rows = rows.withColumnRenamed(old, new)
    return rows


def new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """A warehouse in a fresh folder under the shared checkpoint root.

    Tables come into existence with their first write; until then they read
    as empty, which is what a first run must see.
    """
    return Warehouse(spark, fresh_work_dir(spark, purpose))


# -- extracts into stage ----------------------------------------------------------

def extract_window(source: SourceReader, table: str, lo: str | None, hi: str) -> DataFrame:
    src, ts = SOURCE_OF[table]
    return _staged(table, incremental_filter(source(src), ts, lo, hi))


def stage_day(wh: Warehouse, source: SourceReader, job_time: str, tables=STAGE_TABLES) -> None:
    """Extract the look-back day before ``T`` of every table into T's partition."""
    lo = shift(job_time, -1)
    run_concurrently([
        (lambda t=t: wh.stage_overwrite(t, extract_window(source, t, lo, job_time), job_time)) for t in tables])


def staged_counts(wh: Warehouse, job_time: str, tables=STAGE_TABLES) -> DataFrame:
    """Rows staged for run ``T``, read back from the stage, one row per table."""
    parts = [wh.stage_batch(t, job_time).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(t).alias("table_name"), F.lit(day_of(job_time)).alias("insertion_day"), "rows")
             for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_to_stage(spark: SparkSession, tables_dir: str, run_time: str = DEFAULT_RUN,
                    warehouse: Warehouse | None = None, source: SourceReader | None = None) -> DataFrame:
    """Daily incremental extract of the five operational tables into stage.

    Returns ``(table_name, insertion_day, rows)`` for all five tables, read
    back from the written stage.
    """
    wh = warehouse or new_warehouse(spark, "stage")
    stage_day(wh, source or parquet_source(spark, tables_dir), run_time)
    return staged_counts(wh, run_time)


def initial_full_load(spark: SparkSession, tables_dir: str, run_time: str = DEFAULT_RUN,
                      warehouse: Warehouse | None = None, source: SourceReader | None = None) -> DataFrame:
    """First load: every source row before ``T`` staged as one batch ``T``.

    A following daily run at ``T + 1 day`` starts exactly where this ends.
    """
    wh = warehouse or new_warehouse(spark, "full-load")
    src = source or parquet_source(spark, tables_dir)
    run_concurrently([
        (lambda t=t: wh.stage_overwrite(t, extract_window(src, t, None, run_time), run_time)) for t in STAGE_TABLES])
    return staged_counts(wh, run_time).drop("insertion_day")


def _backfill_rows(source: SourceReader, table: str, first: str, last: str) -> DataFrame:
    src, ts = SOURCE_OF[table]
    rows = incremental_filter(source(src), ts, shift(first, -1), last)
    return _staged(table, rows.withColumn("insertion_ts", batch_of(ts)))


def backfill(wh: Warehouse, source: SourceReader, first: str, last: str, tables=STAGE_TABLES) -> None:
    """Stage every run day from ``first`` to ``last`` in one job per table."""
    days = [day_of(t) for t in run_times(first, last)]
    run_concurrently([
        (lambda t=t: wh.stage_overwrite_days(t, _backfill_rows(source, t, first, last), days)) for t in tables])


def stage_day_counts(wh: Warehouse, first: str, last: str, tables=STAGE_TABLES) -> DataFrame:
    """``(table_name, insertion_day, rows)`` for staged days in the range with rows."""
    lo, hi = day_of(first), day_of(last)
    parts = [wh.read("stage", t).where(F.col(STAGE_PARTITION).between(lo, hi))
             .groupBy(STAGE_PARTITION).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(t).alias("table_name"), F.col(STAGE_PARTITION).alias("insertion_day"), "rows")
             for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def backfill_stage(spark: SparkSession, tables_dir: str, first: str = BACKFILL_FIRST, last: str = BACKFILL_LAST,
                   warehouse: Warehouse | None = None, source: SourceReader | None = None) -> DataFrame:
    """Stage a range of past days in one job; equals a daily extract per day."""
    wh = warehouse or new_warehouse(spark, "backfill")
    backfill(wh, source or parquet_source(spark, tables_dir), first, last)
    return stage_day_counts(wh, first, last)


# -- resumable backfill ---------------------------------------------------------------

class BackfillProgress:
    """Finished ``(table_name, insertion_day)`` pairs of a backfill, kept as tables.

    A day is recorded only after its partition was written completely, so a
    day that was being written when the job stopped is rewritten wholly. Each
    stage table keeps its own record folder, so tables can progress
    concurrently.
    """

    def __init__(self, wh: Warehouse, name: str = "backfill"):
        self.wh = wh
        self.root = f"{wh.root}/_progress/{name}"

    def finished(self, table: str) -> set[int]:
        try:
            rows = self.wh.spark.read.schema("insertion_day int").parquet(f"{self.root}/{table}").collect()
        except AnalysisException as e:
            if not path_missing(e):
                raise
            return set()
        return {r[0] for r in rows}

    def record(self, table: str, days: list[int]) -> None:
        self.wh.spark.createDataFrame([(d,) for d in days], "insertion_day int") \
            .write.mode("append").parquet(f"{self.root}/{table}")


def resumable_backfill(wh: Warehouse, source: SourceReader, first: str, last: str, chunk_days: int = 31,
                       max_days: int | None = None, tables=STAGE_TABLES) -> bool:
    """Backfill in chunks of days, skipping days already recorded as finished.

    Each chunk is one job per table (the tables run concurrently) with dynamic
    partition overwrite, then recorded. ``max_days`` bounds how many run days
    one invocation handles (a budgeted run); returns True when the whole range
    is done.
    """
    progress = BackfillProgress(wh)
    done = {t: progress.finished(t) for t in tables}
    todo = [t for t in run_times(first, last) if any(day_of(t) not in done[x] for x in tables)]
    if max_days is not None:
        todo, rest = todo[:max_days], todo[max_days:]
    else:
        rest = []

    def write(table: str, runs: list[str]) -> None:
        runs = [r for r in runs if day_of(r) not in done[table]]
        if not runs:
            return
        wanted = [day_of(r) for r in runs]
        rows = _backfill_rows(source, table, runs[0], runs[-1]).where(day_key("insertion_ts").isin(wanted))
        wh.stage_overwrite_days(table, rows, wanted)
        progress.record(table, wanted)

    for i in range(0, len(todo), chunk_days):
        chunk = todo[i:i + chunk_days]
        run_concurrently([(lambda t=t: write(t, chunk)) for t in tables])
    return not rest


def resume_stopped_backfill(spark: SparkSession, tables_dir: str, first: str = BACKFILL_FIRST,
                            last: str = BACKFILL_LAST, stop_after_days: int = 40,
                            warehouse: Warehouse | None = None, source: SourceReader | None = None) -> DataFrame:
    """A backfill that stops after ``stop_after_days`` partitions, then resumes to the end.

    The result equals ``backfill_stage``: no day twice, none missing.
    """
    wh = warehouse or new_warehouse(spark, "resume")
    src = source or parquet_source(spark, tables_dir)
    resumable_backfill(wh, src, first, last, max_days=stop_after_days)
    resumable_backfill(wh, src, first, last)
    return stage_day_counts(wh, first, last)


# -- promotion into targets -----------------------------------------------------------

def users_rows(staged: DataFrame) -> DataFrame:
    """Staged users as target rows (``birth_date`` widened to a timestamp)."""
    return staged.select("user_id", F.col("birth_date").cast("timestamp_ntz").alias("birth_date"), "gender",
                         "reg_date", "update_ts", "insertion_ts")


def orders_rows(staged_items: DataFrame) -> DataFrame:
    """Array-valued orders from staged items, one row per order, time and batch."""
    nested = nest_items(staged_items, ["order_id", "creation_time", "insertion_ts"],
                        ["product_id", "product_quant"], ["product_ids", "product_quant"])
    return nested.select("order_id", "creation_time", "product_ids", "product_quant", "insertion_ts")


def latest_in_batch(table: str, rows: DataFrame) -> DataFrame:
    """One row per target key inside one load, by the table's tie-breakers."""
    return latest_by_key(rows, TARGET[table].key, ["insertion_ts", *TARGET_TIE_BREAK[table]])


def batch_rows(table: str, staged: DataFrame) -> DataFrame:
    """A staged users/user_actions/orders batch as target rows, one per key."""
    if table == "users":
        rows = users_rows(staged)
    elif table == "user_actions":
        rows = staged.select("user_id", "order_id", "user_action", "action_time", "insertion_ts")
    elif table == "orders":
        rows = orders_rows(staged)
    else:
        raise ValueError(table)
    return latest_in_batch(table, rows)


def load_batch(wh: Warehouse, table: str, staged: DataFrame) -> int:
    """Promote a staged users/user_actions/orders batch: append, read latest-per-key."""
    return wh.append_target(table, batch_rows(table, staged))


def all_batches(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Every row of a source as staged by its daily run (``insertion_ts`` = its batch)."""
    src, ts = SOURCE_OF[table]
    return _staged(table, stamp_daily_batches(operational(spark, tables_dir, src), ts))


def _load_all(spark: SparkSession, tables_dir: str, table: str, stage_table: str) -> DataFrame:
    """Stage every daily batch of a source and load what was staged into an empty target; read it back.

    All batches go in as one append that keeps them apart by ``insertion_ts``: since the
    target read orders loads by it first, this equals appending the batches one by one in
    order of ``T``.
    """
    wh = new_warehouse(spark, f"load-{table}")
    wh.stage_overwrite_days(stage_table, all_batches(spark, tables_dir, stage_table), [])
    wh.expect_size(wh.stored_bytes("stage", stage_table))
    load_batch(wh, table, wh.read("stage", stage_table))
    return wh.read_target(table)


def load_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user target after loading every daily batch: one row per (user, reg_date)."""
    return _load_all(spark, tables_dir, "users", "users")


def load_user_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The action target: one action per order and minute, latest load wins."""
    return _load_all(spark, tables_dir, "user_actions", "user_actions")


def load_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The array-valued order target rebuilt from staged order lines."""
    return _load_all(spark, tables_dir, "orders", "order_items")


def incremental_upsert_users(spark: SparkSession, tables_dir: str, run_time: str = DEFAULT_RUN) -> DataFrame:
    """Apply one more day of user changes to an existing user target.

    The existing target holds every batch before ``T``; the day's batch is
    appended as a new load and the target is read latest-per-key.
    """
    wh = new_warehouse(spark, "upsert-users")
    history = all_batches(spark, tables_dir, "users").where(F.col("insertion_ts") < ntz(run_time))
    load_batch(wh, "users", history)
    batch = extract_window(parquet_source(spark, tables_dir), "users", shift(run_time, -1), run_time)
    load_batch(wh, "users", batch.withColumn("insertion_ts", ntz(run_time)))
    return wh.read_target("users")


# -- one scheduled run and the replay of many -----------------------------------------

OPEN_SNAPSHOTS = "products_open"
HISTORY_COLUMNS = ["product_id", "name", "price", "record_start", "record_end", "insertion_ts"]


def open_versions_before(wh: Warehouse, day: int) -> DataFrame:
    """The open product versions as left by the latest run before ``day``.

    Each run writes its own snapshot folder and never touches older ones, so
    the snapshot read here is frozen: appending to the history cannot change
    it, and rerunning a day reads the same input again.
    """
    root = f"{wh.root}/target/{OPEN_SNAPSHOTS}"
    schema_ddl = ("product_id bigint, name string, price bigint, record_start timestamp_ntz, "
                  "record_end timestamp_ntz, insertion_ts timestamp_ntz")
    days = wh._open_snapshot_days
    if days is None:
        # Listed once per warehouse handle, then kept up to date by the writer.
        try:
            files = wh.spark.read.schema(schema_ddl).parquet(root).inputFiles()
        except AnalysisException as e:
            if not path_missing(e):
                raise
            files = []
        days = {int(f.split("/run_day=", 1)[1].split("/", 1)[0]) for f in files if "/run_day=" in f}
        wh._open_snapshot_days = days
    earlier = sorted(d for d in days if d < day)
    if not earlier:
        return wh.spark.createDataFrame([], schema_ddl)
    return wh.spark.read.schema(schema_ddl).parquet(f"{root}/run_day={earlier[-1]}")


def load_products_step(wh: Warehouse, job_time: str, known_nonempty: bool = False) -> None:
    """Type-2 step of one run: open the batch's versions, close the touched keys'.

    Reads only the previous run's open-version snapshot (one row per product)
    and the day's batch, never the whole history; appends the closed and new
    versions to the history and writes this run's snapshot. A day that is rerun or
    loaded late goes through ``reload_products`` instead.
    """
    from vitrine.operators.history import scd2_daily_step
    staged = wh.stage_batch("products", job_time)
    if not known_nonempty and staged.isEmpty():
        return
    day = day_of(job_time)
    previous = open_versions_before(wh, day)
    if any(d >= day for d in wh._open_snapshot_days):
        reload_products(wh, staged)
        return
    rows = scd2_daily_step(previous, staged.drop("insertion_ts", STAGE_PARTITION), "product_id", "update_ts",
                           ["price", "name"], job_time)
    rows = rows.select(*HISTORY_COLUMNS)
    opened = rows.where(F.col("record_end") == ntz(OPEN_END_TEXT))
    kept = previous.join(opened.select("product_id"), "product_id", "left_anti")
    # Both writes read only frozen inputs (the previous snapshot and the staged
    # batch), so they run as concurrent jobs.
    run_concurrently([
        lambda: wh.append_target("products", rows),
        lambda: kept.select(*HISTORY_COLUMNS).unionByName(opened).write.mode("overwrite")
        .parquet(f"{wh.root}/target/{OPEN_SNAPSHOTS}/run_day={day}"),
    ])
    open_versions_before(wh, day)
    wh._open_snapshot_days.add(day)


def reload_products(wh: Warehouse, staged: DataFrame) -> None:
    """Merge a batch into a product history that already holds this or a later day.

    The versions of the touched products are derived anew from all their states, so
    nothing newer is undone; other products stay as they are. The latest snapshot of
    open versions, from which the next run goes on, is brought up to date.
    """
    from vitrine.operators.history import build_versions, current_versions, scd2_merge
    pick = ["price", "name"]
    batch = build_versions(staged.drop(STAGE_PARTITION), "product_id", "update_ts", pick).select(*HISTORY_COLUMNS)
    merged = snapshot(scd2_merge(wh.read_target("products"), batch, "product_id", pick).select(*HISTORY_COLUMNS))
    latest = max(wh._open_snapshot_days)
    others = open_versions_before(wh, latest + 1).join(merged.select("product_id").distinct(), "product_id", "left_anti")
    opened = snapshot(others.select(*HISTORY_COLUMNS).unionByName(current_versions(merged)))
    wh.append_target("products", merged)
    opened.write.mode("overwrite").parquet(f"{wh.root}/target/{OPEN_SNAPSHOTS}/run_day={latest}")


def load_sellers_step(wh: Warehouse, job_time: str) -> None:
    from vitrine.plans.sellers import seller_rows
    staged = wh.stage_batch("sellers", job_time)
    wh.append_target("sellers", seller_rows(staged))


def warehouse_run(wh: Warehouse, source: SourceReader, responses: DataFrame, job_time: str) -> None:
    """Stage the day, then load users, actions, orders, products and sellers."""
    from vitrine.plans.sellers import stage_responses
    lo = shift(job_time, -1)
    # The six stage writes are independent, and so are the five target loads
    # once the stage is complete: each group runs as concurrent Spark jobs.
    run_concurrently(
        [(lambda t=t: wh.stage_overwrite(t, extract_window(source, t, lo, job_time), job_time)) for t in STAGE_TABLES]
        + [lambda: stage_responses(wh, responses, job_time)])
    def promote(table: str, stage_table: str) -> None:
        staged = wh.stage_batch(stage_table, job_time)
        if not staged.isEmpty():
            load_batch(wh, table, staged)

    run_concurrently(
        [(lambda t=t, s=s: promote(t, s))
         for t, s in (("users", "users"), ("user_actions", "user_actions"), ("orders", "order_items"))]
        + [lambda: load_products_step(wh, job_time), lambda: load_sellers_step(wh, job_time)])


def target_counts(wh: Warehouse) -> DataFrame:
    parts = [wh.read_target(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
             for t in ("users", "user_actions", "orders", "products", "sellers")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_warehouse_run(spark: SparkSession, tables_dir: str, run_time: str = DEFAULT_RUN,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """One scheduled run at ``T`` into empty targets; rows per target after it."""
    from vitrine.sources.files import operational as op
    wh = warehouse or new_warehouse(spark, "daily-run")
    warehouse_run(wh, parquet_source(spark, tables_dir), op(spark, tables_dir, "seller_responses"), run_time)
    return target_counts(wh)


class RunLog:
    """Finished run times of a scheduled job, kept as a table next to the layers."""

    def __init__(self, wh: Warehouse, name: str):
        self.wh = wh
        self.path = f"{wh.root}/_progress/{name}"

    def finished(self) -> set[str]:
        try:
            return {r[0] for r in self.wh.spark.read.schema("run_time string").parquet(self.path).collect()}
        except AnalysisException as e:
            if not path_missing(e):
                raise
            return set()

    def record(self, run_time: str) -> None:
        self.wh.spark.createDataFrame([(run_time,)], "run_time string").write.mode("append").parquet(self.path)


def split_by_day(wh: Warehouse, source: SourceReader, first: str, last: str) -> Callable[[str], SourceReader]:
    """Copy what the runs from ``first`` to ``last`` extract into a folder for each day; return each run's reader.

    So a run reads its own day alone, and many runs together read the source once.
    """
    root, schemas = f"{wh.root}/_days/{LoadSequence.next()}", {src: source(src).schema for src, _ in SOURCE_OF.values()}

    def split(src: str, ts: str) -> None:
        rows = incremental_filter(source(src), ts, shift(first, -1), last)
        (rows.withColumn("_day", day_key(ts)).repartition("_day", F.pmod(F.xxhash64(*rows.columns), F.lit(FILES_PER_DAY)))
         .write.partitionBy("_day").parquet(f"{root}/{src}"))

    def reader(job_time: str) -> SourceReader:
        def read(src: str) -> DataFrame:
            try:
                return wh.spark.read.schema(schemas[src]).parquet(f"{root}/{src}/_day={day_of(shift(job_time, -1))}")
            except AnalysisException as e:
                if not path_missing(e):
                    raise
                return wh.spark.createDataFrame([], schemas[src])
        return read

    run_concurrently([(lambda src=src, ts=ts: split(src, ts)) for src, ts in SOURCE_OF.values()])
    return reader


def replay_runs(wh: Warehouse, source: SourceReader, responses: DataFrame, first: str, last: str,
                stop_after: int | None = None) -> bool:
    """Run every day from ``first`` to ``last`` in order, skipping finished ones."""
    log = RunLog(wh, "daily-runs")
    done = log.finished()
    left = [t for t in run_times(first, last) if t not in done]
    todo = left[:stop_after]
    if todo:
        source_of = split_by_day(wh, source, todo[0], todo[-1])
    for t in todo:
        warehouse_run(wh, source_of(t), responses, t)
        log.record(t)
    return len(todo) == len(left)


def daily_runs_replay(spark: SparkSession, tables_dir: str, first: str = BACKFILL_FIRST,
                      last: str = BACKFILL_LAST) -> DataFrame:
    """The daily job for every day of the span, in order, targets accumulating."""
    from vitrine.sources.files import operational as op
    wh = new_warehouse(spark, "replay")
    responses = op(spark, tables_dir, "seller_responses")
    replay_runs(wh, parquet_source(spark, tables_dir), responses, first, last)
    return target_counts(wh)


# -- maintenance ----------------------------------------------------------------------

def compact(wh: Warehouse, table: str) -> tuple[str, str]:
    """Write a target's latest-per-key rows to a new location and switch to it.

    The old files are left in place (readers that already planned against
    them keep working); the returned pair is ``(old, new)`` location.
    """
    old = wh.path("target", table)
    latest = wh.read_target(table).withColumn(LOAD_SEQ, F.lit(0).cast("bigint"))
    new = wh.rewrite_target(table, latest)
    return old, new


def compact_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all five targets from every batch, compact each, and report sizes.

    Returns ``(table_name, stored_rows, compacted_rows, location)``.
    """
    from vitrine.plans.prices import price_states
    from vitrine.plans.sellers import seller_rows, staged_responses
    wh = new_warehouse(spark, "compact")
    from vitrine.operators.history import build_versions
    loads = {table: batch_rows(table, all_batches(spark, tables_dir, stage_table))
             for table, stage_table in (("users", "users"), ("user_actions", "user_actions"), ("orders", "order_items"))}
    loads["products"] = build_versions(price_states(spark, tables_dir), "product_id", "update_ts", ["price", "name"])
    loads["sellers"] = seller_rows(staged_responses(spark, tables_dir))
    # Two loads per table, so compaction has superseded rows to drop. Their rows are derived once.
    for table, rows in loads.items():
        derived = snapshot(rows)
        wh.append_target(table, derived)
        wh.append_target(table, derived)
    stored = {t: wh.read("target", t).count() for t in TARGET}
    parts = []
    for table in TARGET:
        _, new = compact(wh, table)
        parts.append(wh.read("target", table).agg(F.count(F.lit(1)).alias("compacted_rows"))
                     .select(F.lit(table).alias("table_name"), F.lit(stored[table]).cast("bigint").alias("stored_rows"),
                             "compacted_rows", F.lit(new).alias("location")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def create_layers(spark: SparkSession, tables_dir: str, namespace_prefix: str | None = None) -> DataFrame:
    """Create the three namespaces and their typed tables, and seed the source layer.

    Stage and target tables are created empty, as a first run must find them;
    the source tables receive the operational snapshot from ``tables_dir``
    (aligned by column name, then inserted through the catalog). Returns
    ``(namespace, table_name, partitioned_by, columns, rows)`` for every table.
    """
    import uuid

    from vitrine.operators.transform import conform
    from vitrine.specs import SOURCE
    prefix = namespace_prefix if namespace_prefix is not None else f"w{uuid.uuid4().hex[:8]}_"
    wh = Warehouse(spark, fresh_work_dir(spark, "layers"), namespace_prefix=prefix)
    created = wh.create_layers(register=True)
    run_concurrently([
        (lambda t=t, src=src: conform(operational(spark, tables_dir, src), SOURCE[t])
         .write.insertInto(f"`{wh.namespace('source')}`.`{t}`"))
        for t, src, _ in EXTRACTS])
    parts = []
    for ns, name, loc in created:
        spec = wh.spec(ns[len(wh.prefix):], name)
        parts.append(spark.table(f"`{ns}`.`{name}`").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(ns).alias("namespace"), F.lit(name).alias("table_name"),
            F.lit(", ".join(spec.partition_cols)).alias("partitioned_by"),
            F.lit(len(spec.columns)).alias("columns"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- audit ----------------------------------------------------------------------------

def batch_stats(table: str, rows: DataFrame, ts_col: str) -> DataFrame:
    """Rows, distinct rows and NULL first-column rows per daily batch of one table.

    Exact repeats are counted by grouping on the whole row first (combined
    map-side), then per batch; rows with a NULL time form their own batch.
    """
    first = rows.columns[0]
    batch = F.when(F.col(ts_col).isNotNull(), batch_of(ts_col))
    per_row = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n")).withColumn("_batch", batch)
    return per_row.groupBy("_batch").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col(first).isNull(), F.col("_n")).otherwise(0)).alias("null_keys"),
    ).select(F.lit(table).alias("table_name"), F.col("_batch").alias("insertion_ts"),
             F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint"), F.col("null_keys").cast("bigint"))


def load_audit_stats(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Quality statistics per table and batch, appended to the audit table.

    Returns this run's statistics as read back from the audit table.
    """
    wh = warehouse or new_warehouse(spark, "audit")
    run_id = LoadSequence.next()
    parts = [batch_stats(t, operational(spark, tables_dir, SOURCE_OF[t][0]), SOURCE_OF[t][1]) for t in STAGE_TABLES]
    stats = parts[0]
    for p in parts[1:]:
        stats = stats.unionByName(p)
    audit = f"{wh.root}/audit/load_stats"
    stats.withColumn("audit_run", F.lit(run_id).cast("bigint")).write.mode("append").parquet(audit)
    return spark.read.parquet(audit).where(F.col("audit_run") == run_id).drop("audit_run")

