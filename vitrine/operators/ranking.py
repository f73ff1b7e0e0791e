"""Exact order statistics without sorting a table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges of values that are sorted apart from each other.
RANGES = 200


def smallest_values(df: DataFrame, column: str, ranks: list[int]) -> list[Column]:
    """The values at the given ranks (1 is the smallest) of a column, repeats counted, as literals.

    Distinct values are counted first, so a value that most rows hold is one row. They are
    cut into ranges at approximate quantiles, and each range is summed up in its own task;
    the rank that a range starts at comes from the totals of the ranges before it.
    """
    kind = df.schema[column].dataType
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    cuts = counts.agg(F.percentile_approx("value", [k / RANGES for k in range(1, RANGES)], 10 * RANGES)).first()[0]
    if not cuts:
        return []
    bounds = F.array(*[F.lit(str(cut)).cast(kind) for cut in sorted(set(cuts))])
    placed = counts.withColumn("range", F.size(F.filter(bounds, lambda bound: bound < F.col("value"))))
    totals = placed.groupBy("range").agg(F.sum("n").alias("total"))  # at most RANGES rows
    starts = totals.select("range", (F.sum("total").over(Window.orderBy("range")) - F.col("total")).alias("before"))
    up_to = F.col("before") + F.sum("n").over(Window.partitionBy("range").orderBy("value"))
    ranked = placed.join(F.broadcast(starts), "range").withColumn("up_to", up_to)
    wanted = F.explode(F.array(*[F.lit(rank).cast("bigint") for rank in ranks]))
    found = (ranked.select("value", "n", "up_to", wanted.alias("rank"))
             .where((F.col("rank") > F.col("up_to") - F.col("n")) & (F.col("rank") <= F.col("up_to"))))
    return [F.lit(str(row.value)).cast(kind) for row in found.orderBy("rank").collect()]


def score_in_parts(df: DataFrame, column: str, n_rows: int, parts: int = 5) -> Column:
    """Which of ``parts`` equal parts of all rows a value lies in, from 1 (smallest) up.

    A value's part follows from the share of rows with a strictly smaller value, so equal
    values always share a part. NULL counts as the smallest part.
    """
    # A value is beyond the k-th part when at least k * n_rows / parts rows are smaller.
    edges = smallest_values(df, column, [-(-k * n_rows // parts) for k in range(1, parts)])
    return sum((F.when(F.col(column) > edge, 1).otherwise(0) for edge in edges), F.lit(1)).cast("int")
