"""Small operators: conforming, bounds, gap-fill guard, nesting order, checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from vitrine.operators.transform import conform, fill_key_gaps, nest_items, project_rename, zip_explode
from vitrine.specs import STAGE


def test_conform_by_position_renames_action(spark):
    df = spark.createDataFrame([(1, 2, "create_order", dt.datetime(2022, 8, 24), dt.datetime(2022, 8, 25))],
                               "user_id bigint, order_id bigint, action string, action_time timestamp_ntz, "
                               "insertion_ts timestamp_ntz")
    out = conform(df, STAGE["user_actions"], by="position", exclude=["insertion_day"])
    assert out.columns == ["user_id", "order_id", "user_action", "action_time", "insertion_ts"]
    assert out.first().user_action == "create_order"


def test_conform_keeps_nulls_unless_asked(spark):
    df = spark.createDataFrame([(None, None)], "order_id bigint, creation_time timestamp_ntz")
    spec = STAGE["orders"]
    assert conform(df, spec, exclude=["insertion_day"]).first().order_id is None
    assert conform(df, spec, null_as_default=True, exclude=["insertion_day"]).first().order_id == 0


def test_project_rename(spark):
    df = spark.createDataFrame([(1, "basic")], "seller_id bigint, status string")
    out = project_rename(df, {"seller_id": "seller_id", "seller_status": "status", "one": F.lit(1)})
    assert out.columns == ["seller_id", "seller_status", "one"] and tuple(out.first()) == (1, "basic", 1)


def test_gap_fill_guard_fails_instead_of_exploding(spark):
    df = spark.createDataFrame([(1, "a"), (1_000_000, "b")], "id bigint, v string")
    with pytest.raises(ValueError):
        fill_key_gaps(df, "id", max_placeholders=1000)
    assert fill_key_gaps(spark.createDataFrame([(2, "a")], "id bigint, v string"), "id").count() == 2


def test_nesting_sorts_by_product_then_quantity_nulls_first(spark):
    rows = [(1, 9, 2), (1, 3, None), (1, 3, 1), (1, 9, 2), (1, 3, 5)]
    df = spark.createDataFrame(rows, "order_id bigint, product_id bigint, product_quant int")
    r = nest_items(df, ["order_id"], ["product_id", "product_quant"]).first()
    assert r.product_id == [3, 3, 3, 9, 9] and r.product_quant == [None, 1, 5, 2, 2]


def test_zip_explode_pads_shorter_list(spark):
    df = spark.createDataFrame([(1, [1, 2, 3], [7]), (2, None, [4]), (3, None, None)],
                               "k int, a array<bigint>, b array<int>")
    got = sorted(tuple(r) for r in zip_explode(df, "a", "b").collect())
    assert got == [(1, 1, 1, 7), (1, 2, 2, None), (1, 3, 3, None), (2, 1, None, 4)]


def test_remapping_moves_every_table_and_checks_it_again(spark, small_dir, tmp_path):
    from vitrine.plans import quality
    catalog = spark.read.parquet(f"{small_dir}/product_catalog.parquet")
    mapping = {r.old_id: r.new_id for r in quality.duplicate_product_map(catalog).collect()}
    assert mapping and all(new < old for old, new in mapping.items())
    for table, rows in quality.remap_products(spark, small_dir, str(tmp_path)).items():
        ids = [(r.old_product_id, r.product_id) for r in rows.collect()]
        assert len(ids) == spark.read.parquet(f"{small_dir}/{table}.parquet").count()
        assert all(new == mapping.get(old, old) for old, new in ids)
    # One row keeps an id that was unknown before, the other was moved to an unknown one.
    rows = spark.createDataFrame([(-5, -5), (-6, 1)], "product_id bigint, old_product_id bigint")
    quality.check_rekeyed(rows.limit(1), catalog, "lines")
    with pytest.raises(ValueError, match="1 rows of lines"):
        quality.check_rekeyed(rows, catalog, "lines")
