"""Stage partitions, reruns, target upserts and the plans Spark chooses."""

import datetime as dt

from pyspark.sql import functions as F

from vitrine.operators.keyed import latest_by_key
from vitrine.operators.transform import incremental_filter
from vitrine.plans import warehouse as W
from vitrine.sources.layers import Warehouse

USERS = "user_id bigint, birth_date date, gender string, reg_date date, update_ts timestamp_ntz"


def users_source(spark, rows):
    df = spark.createDataFrame(rows, USERS)
    return lambda name: df


def test_latest_by_key_nulls_lowest_and_repeats(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, 5, None), (1, 5, "b"), (1, 5, "b"), (None, 1, "z"), (None, 2, None)],
                               "k int, v int, s string")
    got = sorted(latest_by_key(df, ["k"], ["v", "s"]).collect(), key=lambda r: str(r.k))
    assert [tuple(r) for r in got] == [(1, 5, "b"), (None, 2, None)]


def test_window_bounds(spark):
    times = [dt.datetime(2022, 8, 24, 0, 0, 0), dt.datetime(2022, 8, 24, 23, 59, 59), dt.datetime(2022, 8, 23, 23, 59, 59),
             dt.datetime(2022, 8, 25, 0, 0, 0), None]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    got = sorted(r.ts for r in incremental_filter(df, "ts", "2022-08-24 00:00:00", "2022-08-25 00:00:00").collect())
    assert got == times[:2]


def test_rerun_and_emptied_source(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    rows = [(1, None, "male", dt.date(2022, 8, 24), dt.datetime(2022, 8, 24, 10)),
            (2, None, "female", dt.date(2022, 8, 24), dt.datetime(2022, 8, 23, 10))]
    src = users_source(spark, rows)
    W.stage_day(wh, src, "2022-08-24 00:00:00", tables=["users"])
    W.stage_day(wh, src, "2022-08-25 00:00:00", tables=["users"])
    W.stage_day(wh, src, "2022-08-25 00:00:00", tables=["users"])
    assert wh.read("stage", "users").count() == 2
    W.load_batch(wh, "users", wh.stage_batch("users", "2022-08-25 00:00:00"))
    W.load_batch(wh, "users", wh.stage_batch("users", "2022-08-25 00:00:00"))
    assert wh.read_target("users").count() == 1
    # An emptied source clears day 20220825, keeps 20220824 and deletes nothing from the target.
    W.stage_day(wh, users_source(spark, []), "2022-08-25 00:00:00", tables=["users"])
    days = {r[0]: r[1] for r in wh.read("stage", "users").groupBy("insertion_day").count().collect()}
    assert days == {20220824: 1}
    assert wh.read_target("users").count() == 1


def test_replaying_an_older_batch_does_not_undo_a_newer_one(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    old = [(1, None, "male", dt.date(2022, 8, 24), dt.datetime(2022, 8, 24, 10))]
    new = [(1, None, "female", dt.date(2022, 8, 24), dt.datetime(2022, 8, 25, 10))]
    for rows, t in ((old, "2022-08-25 00:00:00"), (new, "2022-08-26 00:00:00"), (old, "2022-08-25 00:00:00")):
        W.stage_day(wh, users_source(spark, rows), t, tables=["users"])
        W.load_batch(wh, "users", wh.stage_batch("users", t))
    assert [r.gender for r in wh.read_target("users").collect()] == ["female"]


def test_backfill_equals_daily_runs(spark, small_dir):
    src = W.parquet_source(spark, small_dir)
    first, last = "2022-09-10 00:00:00", "2022-09-14 00:00:00"
    daily = Warehouse(spark, W.new_warehouse(spark, "t-daily").root)
    for t in W.run_times(first, last):
        W.stage_day(daily, src, t)
    bulk = W.new_warehouse(spark, "t-bulk")
    W.backfill(bulk, src, first, last)
    for table in W.STAGE_TABLES:
        a = sorted(map(tuple, daily.read("stage", table).collect()), key=repr)
        b = sorted(map(tuple, bulk.read("stage", table).collect()), key=repr)
        assert a == b, table


def test_resume_rewrites_a_partial_day(spark, small_dir):
    src = W.parquet_source(spark, small_dir)
    first, last = "2022-09-01 00:00:00", "2022-09-10 00:00:00"
    wh = W.new_warehouse(spark, "t-resume")
    assert not W.resumable_backfill(wh, src, first, last, chunk_days=3, max_days=4)
    # A stop mid-write leaves a stray file in the next, unrecorded day.
    stray = wh.read("stage", "orders").limit(1).drop("insertion_day")
    stray.write.mode("append").parquet(f"{wh.path('stage', 'orders')}/insertion_day=20220906")
    assert W.resumable_backfill(wh, src, first, last, chunk_days=3)
    whole = W.new_warehouse(spark, "t-whole")
    W.backfill(whole, src, first, last)
    for table in W.STAGE_TABLES:
        a = sorted(map(tuple, wh.read("stage", table).collect()), key=repr)
        b = sorted(map(tuple, whole.read("stage", table).collect()), key=repr)
        assert a == b, table


def test_filters_reach_the_scan(spark, small_dir):
    df = W.extract_window(W.parquet_source(spark, small_dir), "order_items", "2022-09-14 00:00:00",
                          "2022-09-15 00:00:00").select("order_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(creation_time), GreaterThanOrEqual(creation_time" in plan
    assert "ReadSchema: struct<order_id:bigint,creation_time:timestamp_ntz>" in plan


def test_stage_batch_prunes_partitions(spark, small_dir):
    wh = W.new_warehouse(spark, "t-prune")
    for day in ("2022-09-14 00:00:00", "2022-09-15 00:00:00"):
        W.stage_day(wh, W.parquet_source(spark, small_dir), day, tables=["orders"])
    files = wh.stage_batch("orders", "2022-09-15 00:00:00").inputFiles()
    assert files and all("/insertion_day=20220915/" in f for f in files)


def test_compaction_keeps_latest_rows_and_switches_readers(spark, small_dir):
    wh = W.new_warehouse(spark, "t-compact")
    batches = W.all_batches(spark, small_dir, "users")
    W.load_batch(wh, "users", batches)
    W.load_batch(wh, "users", batches)
    before = sorted(map(tuple, wh.read_target("users").collect()), key=repr)
    stored = wh.read("target", "users").count()
    old, new = W.compact(wh, "users")
    assert wh.path("target", "users") == new != old
    assert wh.read("target", "users").count() == len(before) < stored
    assert sorted(map(tuple, wh.read_target("users").collect()), key=repr) == before
    # A new handle on the same root finds the switched location.
    assert Warehouse(spark, wh.root).path("target", "users") == new


def test_create_layers_seeds_source_and_leaves_the_rest_empty(spark, small_dir):
    rows = {(r.namespace.split("_", 1)[1], r.table_name): r.rows for r in W.create_layers(spark, small_dir, "t_").collect()}
    assert rows[("source", "order_items")] == spark.read.parquet(f"{small_dir}/order_lines.parquet").count()
    assert rows[("source", "users")] == spark.read.parquet(f"{small_dir}/user_updates.parquet").count()
    assert all(n == 0 for (layer, _), n in rows.items() if layer != "source")
    assert len(rows) == 16


def test_daily_run_stopped_after_staging_then_rerun(spark, small_dir):
    src = W.parquet_source(spark, small_dir)
    responses = spark.read.parquet(f"{small_dir}/seller_responses.parquet")
    t = "2022-09-15 00:00:00"
    once = W.new_warehouse(spark, "t-once")
    W.warehouse_run(once, src, responses, t)
    stopped = W.new_warehouse(spark, "t-stopped")
    W.stage_day(stopped, src, t)
    W.warehouse_run(stopped, src, responses, t)
    W.warehouse_run(stopped, src, responses, t)
    for table in ("users", "user_actions", "orders", "products", "sellers"):
        a = sorted(map(tuple, once.read_target(table).collect()), key=repr)
        b = sorted(map(tuple, stopped.read_target(table).collect()), key=repr)
        assert a == b, table
    for table in W.STAGE_TABLES:
        assert once.read("stage", table).count() == stopped.read("stage", table).count()


def test_full_load_then_daily_run_has_no_gap_or_overlap(spark, small_dir):
    src = W.parquet_source(spark, small_dir)
    t = "2022-09-15 00:00:00"
    wh = W.new_warehouse(spark, "t-full")
    W.initial_full_load(spark, small_dir, t, warehouse=wh)
    W.stage_day(wh, src, W.shift(t, 1))
    for table, (name, ts) in W.SOURCE_OF.items():
        staged = wh.read("stage", table).drop("insertion_ts", "insertion_day")
        if table == "user_actions":
            staged = staged.withColumnRenamed("user_action", "action")
        source = spark.read.parquet(f"{small_dir}/{name}.parquet").where(F.col(ts) < "2022-09-16")
        assert sorted(map(tuple, staged.collect()), key=repr) == sorted(map(tuple, source.collect()), key=repr)


def test_audit_statistics_accumulate(spark, small_dir):
    wh = W.new_warehouse(spark, "t-audit")
    first = W.load_audit_stats(spark, small_dir, warehouse=wh).count()
    second = W.load_audit_stats(spark, small_dir, warehouse=wh).count()
    trail = spark.read.parquet(f"{wh.root}/audit/load_stats")
    assert first == second and trail.count() == 2 * first
    assert trail.select("audit_run").distinct().count() == 2


def test_latest_per_key_target_read_does_not_shuffle(spark, small_dir):
    wh = W.new_warehouse(spark, "t-bucketed")
    batches = W.all_batches(spark, small_dir, "order_items")
    W.load_batch(wh, "orders", batches)
    W.load_batch(wh, "orders", batches)
    plan = wh.read_target("orders")._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and "Exchange" not in plan


def test_create_layers_never_replaces_what_it_cannot_read(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), namespace_prefix="kept_")
    wh.create_layers(register=False)
    day = tmp_path / "wh" / "stage" / "users" / "insertion_day=20220825"
    day.mkdir(parents=True)
    (day / "part-0.parquet").write_text("not parquet")  # made up: a damaged file
    before = sorted(p for p in tmp_path.rglob("*.parquet"))
    wh.create_layers(register=False)
    assert sorted(p for p in tmp_path.rglob("*.parquet")) == before


def test_products_loaded_late_or_again_keep_one_history(spark, small_dir):
    from vitrine.plans.prices import price_history, reload_product_days
    last, missed, repeated = "2022-08-29 00:00:00", "2022-08-27 00:00:00", "2022-08-25 00:00:00"
    got = reload_product_days(spark, small_dir, last, missed, repeated)
    states = spark.read.parquet(f"{small_dir}/price_updates.parquet").where(F.col("update_ts") < F.lit(last))
    from vitrine.operators.history import build_versions
    from vitrine.operators.keyed import stamp_daily_batches
    want = build_versions(stamp_daily_batches(states, "update_ts"), "product_id", "update_ts", ["price", "name"])
    assert sorted(map(tuple, got.select(*want.columns).collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert price_history(spark, small_dir).count() > want.count()


def test_compaction_sizes_buckets_by_the_data(spark, tmp_path, monkeypatch):
    from vitrine.sources import layers
    wh = layers.Warehouse(spark, str(tmp_path / "wh"), target_buckets=2)
    rows = spark.range(5000).selectExpr(
        "id AS user_id", "timestamp_ntz'1990-01-01' AS birth_date", "'male' AS gender", "date'2022-09-01' AS reg_date",
        "timestamp_ntz'2022-09-01' AS update_ts", "timestamp_ntz'2022-09-02' AS insertion_ts")
    wh.append_target("users", rows)
    monkeypatch.setattr(layers, "BUCKET_BYTES", 4096)
    W.compact(wh, "users")
    # Opened again with an empty catalog, the table is read with the same buckets.
    again = layers.Warehouse(spark, wh.root, namespace_prefix="again_", target_buckets=2)
    for handle in (wh, again):
        described = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {handle.target_table('users')}").collect()}
        assert int(described["Num Buckets"]) > 2
        assert handle.read_target("users").count() == 5000
    W.compact(wh, "users")
    assert wh.read_target("users").count() == 5000


def test_targets_load_what_was_staged(spark, small_dir, tmp_path):
    from vitrine.sources.layers import Warehouse
    wh = Warehouse(spark, str(tmp_path / "wh"))
    states = W.all_batches(spark, small_dir, "users")
    wh.stage_overwrite_days("users", states.where("user_id % 2 = 0"), [])
    W.load_batch(wh, "users", wh.read("stage", "users"))
    assert {r[0] % 2 for r in wh.read_target("users").select("user_id").collect()} == {0}


def test_loads_after_a_compaction_read_the_same_as_without(spark, tmp_path):
    """Random loads, some repeated or older than what is stored, read the same with and without compaction."""
    import random

    from vitrine.sources.layers import Warehouse
    rng, ddl = random.Random(7), "user_id bigint, reg_date date, gender string, day int"
    plain, compacted = Warehouse(spark, str(tmp_path / "plain")), Warehouse(spark, str(tmp_path / "compacted"))
    for load in range(6):
        rows = {(rng.choice([None, *range(40)]), rng.choice([None, dt.date(2022, 9, 1), dt.date(2022, 9, 2)])): (rng.choice(["male", "female", None]), rng.randrange(1, 5))
                for _ in range(25)}
        batch = spark.createDataFrame([(*k, *v) for k, v in rows.items()], ddl).selectExpr(
            "user_id", "timestamp_ntz'1990-01-01' AS birth_date", "gender", "reg_date", "timestamp_ntz'2022-09-01' AS update_ts",
            "timestamp_ntz'2022-09-01' + make_dt_interval(day) AS insertion_ts")
        for wh in (plain, compacted):
            wh.append_target("users", batch)
        if load in (1, 3):
            W.compact(compacted, "users")
        found = [sorted(map(tuple, wh.read_target("users").collect()), key=repr) for wh in (plain, compacted)]
        assert found[0] == found[1]


def test_tasks_take_little_of_compact_tables(spark, small_dir):
    from vitrine.sources.files import operational
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3m")
    operational(session, small_dir, "order_lines")
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "3m"  # what a session sets itself stays
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"
    assert session.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes") == "64m"


def test_a_replay_reads_the_source_once_for_all_days(spark, small_dir, tmp_path):
    from vitrine.sources import layers
    reads, source = [], W.parquet_source(spark, small_dir)
    runs = W.run_times("2022-08-25 00:00:00", "2022-08-27 00:00:00")

    def counted(name):
        reads.append(name)
        return source(name)
    day = W.split_by_day(layers.Warehouse(spark, str(tmp_path)), counted, runs[0], runs[-1])
    before = len(reads)
    for t in runs:
        for table in W.STAGE_TABLES:
            want = W.extract_window(source, table, W.shift(t, -1), t).collect()
            assert sorted(map(repr, W.extract_window(day(t), table, W.shift(t, -1), t).collect())) == sorted(map(repr, want))
    assert len(reads) == before


def test_a_large_first_load_gets_more_buckets(spark, small_dir, tmp_path, monkeypatch):
    from vitrine.sources import layers
    monkeypatch.setattr(layers, "LOAD_BUCKET_BYTES", 1000)
    wh = layers.Warehouse(spark, str(tmp_path / "wh"))
    wh.expect_size(20_000)
    batches = W.all_batches(spark, small_dir, "order_items")
    W.load_batch(wh, "orders", batches)
    files = wh.read("target", "orders").inputFiles()
    assert layers.TARGET_BUCKETS < len(files) <= 20
    assert wh.read_target("orders").count() == W.latest_in_batch("orders", W.orders_rows(batches)).count()


def test_compaction_derives_orders_once(spark, small_dir, monkeypatch):
    derived, rows = [], W.orders_rows
    monkeypatch.setattr(W, "orders_rows", lambda staged: derived.append(1) or rows(staged))
    sizes = {r.table_name: (r.stored_rows, r.compacted_rows) for r in W.compact_targets(spark, small_dir).collect()}
    assert len(derived) == 1 and all(stored == 2 * compacted for stored, compacted in sizes.values())
