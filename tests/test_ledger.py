"""Corrections by new entries, and a price history that remembers what was known when."""

import random

from pyspark.sql import functions as F

from rows import normalise
from vitrine.plans import ledger, marts, prices


def test_ledger_adds_up_to_daily_sales_and_repeats_add_nothing(spark, small_dir, tmp_path):
    entries, folder = ledger.ledger_entries(spark, small_dir).cache(), str(tmp_path / "ledger")
    runs = [r[0] for r in entries.select("run_ts").distinct().orderBy("run_ts").collect()]
    ledger.post(entries.where(F.col("run_ts") < runs[-2]), folder)
    before = set(spark.read.parquet(folder).inputFiles())
    for run in (runs[-2], runs[-1], runs[-2]):
        ledger.post(entries.where(F.col("run_ts") == run), folder)
    stored = spark.read.parquet(folder)
    assert before < set(stored.inputFiles())  # earlier runs' files were left as they are
    assert normalise(stored.select(ledger.ENTRY_COLUMNS).collect()) == normalise(entries.select(ledger.ENTRY_COLUMNS).collect())

    cancelled = ledger.cancellations(spark, small_dir)
    lines = marts.priced_lines(spark, small_dir).join(cancelled, "order_id", "left_anti")
    want = lines.groupBy(F.to_date("creation_time").alias("sale_date"), "product_id").agg(
        F.count("*"), F.coalesce(F.sum("product_quant"), F.lit(0)), F.coalesce(F.sum("line_amount"), F.lit(0)))
    found = stored.groupBy("sale_date", "product_id").agg(F.sum("lines").alias("n"), F.sum("units"), F.sum("revenue")).where("n <> 0")
    assert normalise(found.collect()) == normalise(want.collect())


def test_every_past_history_can_be_repeated(spark):
    """Several batches loaded late, in any order: the rows known at a run are the history of what was loaded by then."""
    rng = random.Random(3)
    rows = [(p, f"n{k}", k, day, hour) for k, (p, day, hour) in enumerate(
        {(rng.randrange(6), rng.randrange(1, 15), rng.choice([0, 9, 17])) for _ in range(150)})]
    states = spark.createDataFrame(rows, "product_id bigint, name string, price bigint, day int, hour int").selectExpr(
        "product_id", "name", "price", "make_timestamp_ntz(2022, 9, day, hour, 0, 0) AS update_ts",
        "make_timestamp_ntz(2022, 9, day + 1, 0, 0, 0) AS insertion_ts")
    late = {4: 9, 5: 7, 6: 12, 8: 9, 10: 11}
    known = prices.history_as_known(states, {f"2022-09-{b:02d}": f"2022-09-{r:02d}" for b, r in late.items()})
    found = [(r.product_id, r.price, r.record_start, r.record_end, r.known_from.day, r.known_until.day if r.known_until.year == 2022 else 99)
             for r in known.collect()]
    for run in range(2, 20):
        want = []
        for product in range(6):
            starts = sorted((day, hour, price) for p, _, price, day, hour in rows if p == product and late.get(day + 1, day + 1) <= run)
            ends = [(day, hour) for day, hour, _ in starts[1:]] + [(1, 0)]
            want += [(product, price, (day, hour), end) for (day, hour, price), end in zip(starts, ends)]
        assert sorted((p, price, (s.day, s.hour), (e.day, e.hour)) for p, price, s, e, a, b in found if a <= run < b) == sorted(want)
