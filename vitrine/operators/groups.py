"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.keyed import snapshot


def linked_groups(links: DataFrame) -> DataFrame:
    """(id, group): for every id in the links (a, b) the smallest id that links lead to.

    Each round an id takes the smallest group among its own and its neighbours', then the
    group of that id, so that long chains shrink quickly.
    """
    edges = snapshot(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    groups = snapshot(edges.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("group")))
    while True:
        known = groups.select(F.col("id").alias("b"), F.col("group").alias("theirs"))
        near = edges.join(known, "b").groupBy(F.col("a").alias("id")).agg(F.min("theirs").alias("theirs"))
        lower = groups.join(near, "id").select("id", "group", F.least("group", "theirs").alias("new"))
        further = groups.select(F.col("id").alias("new"), F.col("group").alias("on"))
        new = snapshot(lower.join(further, "new").select("id", F.col("on").alias("group"), (F.col("on") != F.col("group")).alias("moved")))
        if new.where("moved").isEmpty():
            return groups
        groups = new.drop("moved")
