"""Text parsers: formats, year pivot, and failure on malformed text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitrine.functions import batch_of, day_key, parse_int_list, parse_short_date, parse_short_timestamp


def one_col(spark, values, ddl="t string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_short_date_pivot_and_padding(spark):
    df = one_col(spark, ["30/01/91", "5/3/68", "05/03/69", "29/02/92", "1/1/00", None])
    got = [r[0] for r in df.select(parse_short_date("t")).collect()]
    assert got == [dt.date(1991, 1, 30), dt.date(2068, 3, 5), dt.date(1969, 3, 5), dt.date(1992, 2, 29),
                   dt.date(2000, 1, 1), None]


# Deliberately malformed dates, made up for the test.
@pytest.mark.parametrize("bad", ["31/02/91", "1991-01-30", "30/1/1991", "abc"])
def test_short_date_rejects_bad_text(spark, bad):
    with pytest.raises(Exception):
        one_col(spark, [bad]).select(parse_short_date("t")).collect()


def test_short_timestamp(spark):
    df = one_col(spark, ["01/08/22 00:01", "1/8/22 0:01", "31/12/99 23:59", None])
    got = [r[0] for r in df.select(parse_short_timestamp("t")).collect()]
    assert got == [dt.datetime(2022, 8, 1, 0, 1), dt.datetime(2022, 8, 1, 0, 1), dt.datetime(1999, 12, 31, 23, 59), None]


def test_short_timestamp_rejects_seconds(spark):
    with pytest.raises(Exception):
        one_col(spark, ["01/08/22 00:01:05"]).select(parse_short_timestamp("t")).collect()


def test_int_lists(spark):
    df = one_col(spark, ["[7, 3, 7]", '["7", "3", "7"]', "[]", "[ 12 ]", None])
    got = [r[0] for r in df.select(parse_int_list("t")).collect()]
    assert got == [[7, 3, 7], [7, 3, 7], [], [12], None]


# Deliberately malformed lists, made up for the test.
@pytest.mark.parametrize("bad", ["[7,, 3]", "7, 3", '["7", 3', "[a]", '[""]'])
def test_int_lists_reject_malformed(spark, bad):
    with pytest.raises(Exception):
        one_col(spark, [bad]).select(parse_int_list("t")).collect()


def test_day_key_and_batch(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 8, 24, 23, 59, 59),), (None,)], "t timestamp_ntz")
    got = df.select(day_key("t"), batch_of("t"), F.typeof(batch_of("t"))).collect()
    assert got[0][0] == 20220824 and got[0][1] == dt.datetime(2022, 8, 25) and got[0][2] == "timestamp_ntz"
    assert got[1][0] is None and got[1][1] is None


def test_window_bounds_per_row(spark):
    from vitrine.functions import window_bounds
    df = spark.createDataFrame([(dt.datetime(2022, 9, 15),)], "t timestamp_ntz")
    lo, hi = window_bounds(F.col("t"), 1)
    assert df.select(lo, hi).first() == (dt.datetime(2022, 9, 14), dt.datetime(2022, 9, 15))
    lo, hi = window_bounds("2022-09-15 00:00:00", 2)
    assert spark.range(1).select(lo).first()[0] == dt.datetime(2022, 9, 13)


def test_pack_then_flatten_round_trip(spark):
    from vitrine.operators.transform import flatten_nested, pack_records
    rows = [("a", 2, 20, "x"), ("a", 1, 10, None), ("b", 1, 5, "y")]
    df = spark.createDataFrame(rows, "g string, pos int, v int, s string")
    packed = pack_records(df, ["g"], ["pos", "v", "s"], "pos", out="recs")
    assert {r.g: [tuple(x) for x in r.recs] for r in packed.collect()} == {
        "a": [(1, 10, None), (2, 20, "x")], "b": [(1, 5, "y")]}
    flat = sorted(tuple(r) for r in flatten_nested(packed, "recs").collect())
    assert flat == sorted(rows, key=lambda r: (r[0], r[1]))


def test_bad_text_fails_without_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception):
            one_col(spark, ["31/02/91"]).select(parse_short_date("t")).collect()
        with pytest.raises(Exception):
            one_col(spark, ["1/8/22 25:01"]).select(parse_short_timestamp("t")).collect()
        assert one_col(spark, [None]).select(parse_short_date("t")).first()[0] is None
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_very_long_lists_parse(spark):
    from vitrine.functions.parsing import parse_int_list
    n = 50_000
    texts = ["[" + ", ".join(map(str, range(n))) + "]", "[" + ",".join(['"7"'] * n) + "]"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_int_list("t").alias("v"))
    assert [len(r.v) for r in df.collect()] == [n, n]
