"""Joins against dimension-sized tables.

A side is broadcast only after its row count was checked against a limit, so a
dimension that grows past the limit falls back to a shuffle join (where
adaptive execution still splits skewed partitions) instead of overwhelming
executors' memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows up to which a dimension side is broadcast (a few tens of MB for the
# narrow rows joined here).
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The count is one small aggregate; call this only on dimension-sized sides.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_dimension(facts: DataFrame, dim: DataFrame, on: Column | str | list, how: str = "left",
                   max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a large fact table to a dimension, broadcasting the dimension when checked small."""
    return facts.join(broadcast_if_small(dim, max_rows), on, how)
