"""Unusual load days, and alerts on actions without order lines."""

import datetime as dt

from pyspark.sql import functions as F

from vitrine.plans import load_watch
from vitrine.streaming import alerts
from vitrine.streaming.jobs import StreamLoad, table_stream

LOG = "table_name string, row_id bigint, row_time timestamp_ntz, captured_at timestamp_ntz, row_count bigint"


def test_a_planted_bad_day_is_flagged_from_stored_figures(spark, tmp_path):
    counts = [100 + k % 7 for k in range(30)]
    counts[20] = 400  # a load that ran several times
    days = spark.createDataFrame([(k, n) for k, n in enumerate(counts)], "k int, n int")
    rows = days.select(F.explode(F.sequence(F.lit(1), "n")).alias("id"), F.expr("timestamp_ntz'2022-09-01' + make_dt_interval(k)").alias("t"))
    folder = str(tmp_path / "figures")
    first = rows.where("t < timestamp_ntz'2022-09-16'")
    load_watch.keep_figures(load_watch.day_figures(first, "sales", "t"), folder)
    early = {tuple(r) for r in load_watch.judge_days(spark.read.parquet(folder)).collect()}
    for later in (rows.subtract(first), rows.where("t >= timestamp_ntz'2022-09-28'")):  # the last days are loaded again
        load_watch.keep_figures(load_watch.day_figures(later, "sales", "t"), folder)
    judged = load_watch.judge_days(spark.read.parquet(folder)).collect()
    assert early <= {tuple(r) for r in judged}
    assert [(r.day, r.measure, r.value) for r in judged if r.unusual] == [(dt.date(2022, 9, 21), "rows", 400)]
    assert len(judged) == 3 * 23


def test_alerts_after_a_day_once_and_across_a_restart(spark, tmp_path):
    def at(hours):
        return dt.datetime(2022, 9, 1) + dt.timedelta(hours=hours)

    def action(order, hours):
        return ("user_actions", order, at(0), at(hours), 1)

    def line(order, hours):
        return ("order_items", order, at(0), at(hours), 2)

    batches = [
        [line(1, 1), action(1, 2), action(2, 2), action(2, 2), action(3, 3), action(None, 3)],
        [line(3, 27), ("users", 9, at(0), at(26), 1)],  # order 3's line comes exactly a day later
        [line(2, 40), action(4, 41), action(2, 2 + 24 * 9), ("products", 8, at(0), at(24 * 10 + 2), 1)],
        [("users", 9, at(0), at(24 * 10 + 3), 1)],
    ]
    load, folder = StreamLoad(spark, str(tmp_path / "load")), str(tmp_path / "log")
    seen = []
    for rows in batches:
        spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(folder)
        alerts.start_actions_without_lines(table_stream(spark, folder, "capture_log"), table_stream(spark, folder, "capture_log"), load)
        found = spark.read.schema(alerts.COLUMNS).parquet(load.path(alerts.ALERTS)).collect()
        seen.append(sorted((r.order_id, r.captured_at) for r in found))
    assert seen[0] == []
    assert seen[1] == [(2, at(2))]
    # An action exactly a day before the latest capture is still waited for.
    assert seen[2] == [(2, at(2)), (4, at(41))]
    assert seen[3] == [(2, at(2)), (2, at(2 + 24 * 9)), (4, at(41))]


def test_what_alerts_wait_for_is_kept_in_files(spark, tmp_path):
    load, folder = StreamLoad(spark, str(tmp_path / "load")), str(tmp_path / "log")
    seen = dt.datetime(2022, 9, 1)
    spark.createDataFrame([("order_items", k, seen, seen, 1) for k in range(9)], LOG).write.parquet(folder)
    alerts.start_actions_without_lines(table_stream(spark, folder, "capture_log"), table_stream(spark, folder, "capture_log"), load)
    assert not (tmp_path / "load/_checkpoints/actions_without_lines/state").exists()  # operators' state must fit memory
    assert alerts.read_alerts(load).isEmpty()
