"""Loading CSV exports with faulty rows set aside, and publishing tables all at once."""

import csv
import uuid

import pytest
from pyspark.sql import functions as F
from vitrine.sources.files import publish_tables, published

# Made-up exports; the comment names what is wrong with a row.
USERS = [("user_id", "birth_date", "gender"),
         ("1", "30/01/91", "male"), ("1", "30/01/91", "male"), ("2", "31/02/91", "male"),  # no such day
         ("3", "", "female"), ("3", "1/1/90", "female"),  # two rows share an id
         ("5", "1/1/90", "Male"), ("0", "", ""), ("", "", ""), ("x", "", "")]
ORDERS = [("order_id", "creation_time", "product_ids", "product_quant"),
          ("1", "1/8/22 0:01", "[1, 2, 3]", "[1, 1]"), ("3", "1/8/22 0:01", "[1, x]", "[1, 1]"),
          ("4", "1/8/22 0:01", "[1]", "[99999999999]"), ("5", "", '["1"]', "")]
ACTIONS = [("user_id", "order_id", "action", "action_time"),
           ("1", "1", "create_order", "1/8/22 0:01"), ("1", "1", "create_order", "1/8/22 0:01"),
           ("4", "2", "cancel_order", ""), ("", "", "", ""), ("9", "1", "create_order", ""),  # no user 9
           ("1", "9", "create_order", ""), ("1", "1", "refund", ""), ("1", "1", "create_order", "noon")]
PRODUCTS = [("product_id", "name", "price"), ("1", "milk", "10"), ("2", "x" * 51, "10"), ("4", "tea", "-1")]


def test_published_tables_change_together(spark, tmp_path):
    publish_tables(spark, str(tmp_path), {"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(Exception, match="broken"):
        publish_tables(spark, str(tmp_path), {
            "a": spark.range(5), "b": spark.range(1).select(F.raise_error(F.lit("broken")).cast("int").alias("id"))})
    assert published(spark, str(tmp_path), "a").count() == 1
    publish_tables(spark, str(tmp_path), {"a": spark.range(5), "b": spark.range(5)})
    assert published(spark, str(tmp_path), "a").count() == published(spark, str(tmp_path), "b").count() == 5
