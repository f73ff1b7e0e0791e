"""Keyed tables: latest-wins reads, upserts and incremental windows.

Target tables are append-only Parquet; a key's current row is the greatest by
``(insertion_ts, _load_seq, tie-breakers...)``. The dedup is a grouped
``max(struct(...))``: Spark combines it map-side before the shuffle, so a key
that holds a large share of the rows is reduced to one row per task before it
moves, instead of being sorted whole inside one window partition.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import batch_of


def latest_by_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` then by the remaining columns.

    NULLs rank lowest. Exact repeats collapse to one row. A NULL key value is
    one group, like any other value.
    """
    key = list(key)
    order = list(order)
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in rest])
    best = df.groupBy(*key).agg(F.max(packed).alias("_best"))
    names = {c: (f"_best._o{order.index(c)}" if c in order else f"_best.{c}") for c in df.columns if c not in key}
    return best.select([F.col(c) if c in key else F.col(names[c]).alias(c) for c in df.columns])


class LoadSequence:
    """Strictly increasing load numbers for one writer process.

    Targets assume a single writer per table; microseconds of the wall clock
    order loads across runs, and the in-process maximum keeps them strictly
    increasing within a run.
    """

    _last = 0

    @classmethod
    def next(cls) -> int:
        now = time.time_ns() // 1000
        cls._last = max(now, cls._last + 1)
        return cls._last


def stamp_daily_batches(df: DataFrame, ts_col: str, col: str = "insertion_ts") -> DataFrame:
    """Assign every row to its daily batch: the midnight after its time's date.

    NULL times belong to no batch and are dropped. This equals running the daily
    extract for every day at once.
    """
    return df.where(F.col(ts_col).isNotNull()).withColumn(col, batch_of(ts_col))


def snapshot(df: DataFrame) -> DataFrame:
    """Freeze a result so later writes to its inputs cannot change it.

    Written to the reliable checkpoint folder (``spark.checkpoint.dir``), which
    also cuts the lineage; survives the loss of any executor.
    """
    from vitrine.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
