"""Watching the daily loads: is a day's number of rows, repeats or missing values out of the ordinary?

Each day's figures are kept in a statistics table. Later days are judged from it alone, so no
old day is read again and nothing that comes later changes a judgement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.session import fresh_work_dir
from vitrine.sources.files import operational
from vitrine.specs import EXTRACTS

# Days before a day that it is judged by, at most, and the first day of a table that is judged.
DAYS_BEFORE, FIRST_JUDGED = 14, 8
# A value is unusual if it is further from the median than so many usual deviations, this share of it, and this much.
DEVIATIONS, SHARE, LEAST = 5, 0.5, 10


def day_figures(rows: DataFrame, table: str, time: str) -> DataFrame:
    """(table_name, day, rows, repeats, nulls) of each day's rows; rows without a time are left out."""
    nulls = sum((F.col(c).isNull().cast("int") for c in rows.columns), F.lit(0))
    different = rows.where(F.col(time).isNotNull()).groupBy(*rows.columns).agg(F.count("*").alias("_n"))
    return different.groupBy(F.lit(table).alias("table_name"), F.to_date(time).alias("day")).agg(
        F.sum("_n").alias("rows"), F.sum(F.col("_n") - 1).alias("repeats"), F.sum(F.col("_n") * nulls).alias("nulls"))


def keep_figures(figures: DataFrame, folder: str) -> None:
    """Store the figures of some days and tables; those of a day that is loaded again replace what was stored."""
    (figures.repartition("table_name").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("table_name", "day").parquet(folder))


def _median(values: Column) -> Column:
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def judge_days(figures: DataFrame) -> DataFrame:
    """For each table, day and measure: its value, what earlier days lead to expect, and whether it is unusual.

    Days without rows between a table's first and last one count as 0.
    """
    days = figures.groupBy("table_name").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    values = (days.join(figures, ["table_name", "day"], "left").fillna(0)
              .unpivot(["table_name", "day"], ["rows", "repeats", "nulls"], "measure", "value"))
    in_order = Window.partitionBy("table_name", "measure").orderBy("day")
    before = F.collect_list("value").over(in_order.rowsBetween(-DAYS_BEFORE, -1))
    judged = (values.select("*", before.alias("before"), F.row_number().over(in_order).alias("place"))
              .where(F.col("place") >= FIRST_JUDGED).withColumn("expected", _median(F.col("before")))
              .withColumn("spread", _median(F.transform("before", lambda v: F.abs(v - F.col("expected"))))))
    limit = F.greatest(DEVIATIONS * F.col("spread"), SHARE * F.col("expected"), F.lit(float(LEAST)))
    return judged.select("table_name", "day", "measure", "value", "expected", "spread",
                         (F.abs(F.col("value") - F.col("expected")) > limit).alias("unusual"))


def unusual_load_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The figures of all days of the five operational tables, each judged by the days before it."""
    folder = f"{fresh_work_dir(spark, 'load-watch')}/figures"
    for table, source, time in EXTRACTS:
        keep_figures(day_figures(operational(spark, tables_dir, source), table, time), folder)
    return judge_days(spark.read.schema("table_name string, day date, rows bigint, repeats bigint, nulls bigint").parquet(folder))
