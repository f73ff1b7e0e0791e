"""Streaming loads: several micro-batches, restarts, late and out-of-order arrivals."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from rows import duckdb_rows, normalise
from vitrine.plans import reference_sql, sellers
from vitrine.streaming import jobs as S


def split_table(src: str, dest, parts: int, start: int = 0) -> list[str]:
    """Copy a table as ``parts`` files in capture order, with increasing file times."""
    os.makedirs(dest, exist_ok=True)
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{start + i:05d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + start + i, 1_700_000_000 + start + i))
        paths.append(path)
    return paths


def expected(name, tables_dir):
    rows, _ = duckdb_rows(reference_sql(name), tables_dir)
    return normalise(rows)


RESPONSES = "run_ts timestamp_ntz, feed string, fetched_at timestamp_ntz, body string"


def test_sellers_later_fetch_wins_and_replaced_sellers_retract(spark, tmp_path):
    d = dt.datetime(2022, 8, 25)
    # Made-up feed responses for one run, arriving out of fetch order.
    newer = '[{"seller_id": 1, "status": "basic", "risk_score": 0.5}]'
    older = ('[{"seller_id": 1, "status": "premium", "risk_score": 0.1}, '
             '{"seller_id": 2, "status": "basic", "risk_score": 0.2}]')
    other = '[{"seller_id": 3, "status": "basic", "risk_score": 0.3}]'
    batches = [[(d, "f", d + dt.timedelta(hours=1), older), (d, "g", d, other)],
               [(d, "f", d + dt.timedelta(hours=5), newer)],
               [(d, "f", d, older), (d, "g", d + dt.timedelta(hours=2), "[]")]]
    incoming = tmp_path / "in"
    load = S.StreamLoad(spark, str(tmp_path / "load"))
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, RESPONSES).coalesce(1).write.parquet(str(incoming / f"b{i}"))
        for root, _, names in os.walk(incoming / f"b{i}"):
            for n in names:
                if n.endswith(".parquet"):
                    os.rename(os.path.join(root, n), incoming / f"{i:03d}-{n}")
        stream = S.table_stream(spark, str(incoming), "seller_responses", 1)
        S._run(stream.writeStream.foreachBatch(S.sellers_upsert_batch(load))
               .option("checkpointLocation", load.path("_checkpoints/sellers")))
    got = sorted((r.seller_id, r.seller_status) for r in S.read_sellers_target(load).collect())
    assert got == [(1, "basic")]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_sellers_of_several_feeds_and_runs_equal_the_batch_load(spark, tmp_path, order):
    """Made-up responses: a seller in two feeds, and two runs on one day, each in a batch of its own."""
    day = dt.datetime(2022, 8, 25)
    body = '[{"seller_id": %d, "status": "%s", "risk_score": 0.5}]'
    batches = [[(day, "f", day, body % (1, "basic"))], [(day, "g", day, body % (1, "premium"))],
               [(day + dt.timedelta(hours=6), "f", day, body % (2, "basic"))]]
    os.makedirs(tmp_path / "all")
    pq.write_table(spark.createDataFrame(sum(batches, []), RESPONSES).toArrow(), tmp_path / "all/seller_responses.parquet")
    load = S.StreamLoad(spark, str(tmp_path / "load"))
    for epoch, i in enumerate(order):
        S.sellers_upsert_batch(load)(spark.createDataFrame(batches[i], RESPONSES), epoch)
    got = normalise(S.read_sellers_target(load).collect())
    assert len(got) == 2 and got == normalise(sellers.load_sellers(spark, str(tmp_path / "all")).collect())


def test_watermark_drops_a_day_after_it_closed(spark, tmp_path):
    t = dt.datetime(2022, 8, 1, 12)
    ACTIONS = "user_id bigint, order_id bigint, action string, action_time timestamp_ntz"
    first = [(1, i, "create_order", t + dt.timedelta(days=i)) for i in range(6)]
    late = [(1, 100, "create_order", t), (1, 0, "create_order", t)]
    incoming = tmp_path / "in"
    load = S.StreamLoad(spark, str(tmp_path / "load"))
    for i, rows in enumerate([first, late]):
        pq.write_table(spark.createDataFrame(rows, ACTIONS).toArrow(), str(incoming / f"{i:03d}.parquet")) \
            if incoming.exists() else (os.makedirs(incoming),
                                       pq.write_table(spark.createDataFrame(rows, ACTIONS).toArrow(),
                                                      str(incoming / f"{i:03d}.parquet")))
        S.start_watermarked_counts(S.table_stream(spark, str(incoming), "order_actions", 1), load, "1 day")
    got = {r.day: r.orders for r in S.read_watermarked_counts(load).collect()}
    assert got[dt.date(2022, 8, 1)] == 1
    assert dt.date(2022, 8, 6) not in got


def test_results_do_not_depend_on_the_session_time_zone(spark, small_dir, tmp_path):
    from vitrine.plans import marts, warehouse
    before = normalise(S.stream_watermarked_counts(spark, small_dir, load=S.StreamLoad(spark, str(tmp_path / "a")))
                       .collect())
    assert before
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = normalise(S.stream_watermarked_counts(spark, small_dir, load=S.StreamLoad(spark, str(tmp_path / "b")))
                          .collect())
        assert after == before
        for name, job in (("load_orders", warehouse.load_orders), ("daily_sales", marts.daily_sales)):
            assert normalise(job(spark, small_dir).collect()) == expected(name, small_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_streams_give_tasks_little_of_compact_tables(spark, small_dir):
    from vitrine.streaming.jobs import table_stream
    session = spark.newSession()
    table_stream(session, f"{small_dir}/order_lines.parquet", "order_lines")
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
