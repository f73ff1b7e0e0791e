"""Type-2 history: versions that tile time per key, and neighbour lookups.

A version opens at its start and ends where the key's next version starts; the
newest version stays open until the ``OPEN_END`` sentinel. Ends are derived
from the data (``lead`` over the key's versions), so late, repeated or
out-of-order batches all converge to the same history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import ntz
from vitrine.operators.keyed import latest_by_key
from vitrine.specs import OPEN_END_TEXT


def neighbor(df: DataFrame, key: Sequence[str], order_col: str, fields: Sequence[str],
             direction: str = "next", bucket: Column | None = None, out: str = "_nb") -> DataFrame:
    """Attach the next (or previous) row of the same key as a struct column.

    The struct holds ``order_col`` and ``fields`` of the neighbour, or is NULL
    at the key's last (first) row. ``order_col`` must be unique within a key.

    Work is split in two levels so a key with a huge share of the rows is not
    sorted inside a single task: the window runs per ``(key, bucket)``, where
    the bucket is a coarse function of the order column (its date by default),
    and rows at a bucket's edge take their neighbour from a summary with one
    row per bucket, windowed per key.
    """
    key = list(key)
    b = bucket if bucket is not None else F.to_date(F.col(order_col))
    d = df.withColumn("_bk", b)
    rec = F.struct(F.col(order_col).alias(order_col), *[F.col(f) for f in fields])
    inner = Window.partitionBy(*key, "_bk").orderBy(order_col)
    outer = Window.partitionBy(*key).orderBy("_bk")
    if direction == "next":
        d = d.withColumn("_in", F.lead(rec).over(inner))
        edge = d.groupBy(*key, "_bk").agg(F.min(rec).alias("_edge"))
        cross = edge.select(*key, "_bk", F.lead("_edge").over(outer).alias("_cross"))
    elif direction == "prev":
        d = d.withColumn("_in", F.lag(rec).over(inner))
        edge = d.groupBy(*key, "_bk").agg(F.max(rec).alias("_edge"))
        cross = edge.select(*key, "_bk", F.lag("_edge").over(outer).alias("_cross"))
    else:
        raise ValueError("direction must be 'next' or 'prev'")
    cross = cross.select(*[F.col(k).alias(f"_c_{k}") for k in key], F.col("_bk").alias("_c_bk"), "_cross")
    cond = F.lit(True)
    for k in key:
        cond = cond & d[k].eqNullSafe(cross[f"_c_{k}"])
    cond = cond & (d["_bk"] == cross["_c_bk"])
    joined = d.join(cross, cond, "left")
    return joined.select(*df.columns, F.coalesce("_in", "_cross").alias(out))


def build_versions(rows: DataFrame, key: str, start: str, pick: Sequence[str],
                   batch_col: str = "insertion_ts", spans_days: bool = True) -> DataFrame:
    """Versions from staged states: one per ``(key, start)``, chained by start.

    When several states share ``(key, start)`` the greatest by ``pick`` wins
    (NULLs lowest). Output columns: the row's columns with ``start`` renamed
    ``record_start``, plus ``record_end`` (next start, or ``OPEN_END``).
    ``spans_days=False`` (states of a single day's batch) chains with a plain
    per-key ``lead``, since splitting by day cannot spread such a batch.
    """
    one = latest_by_key(rows, [key, start], list(pick) + [batch_col])
    one = one.withColumnRenamed(start, "record_start")
    if spans_days:
        with_next = neighbor(one, [key], "record_start", [], "next")
    else:
        nxt = F.lead(F.struct(F.col("record_start").alias("record_start"))).over(
            Window.partitionBy(key).orderBy("record_start"))
        with_next = one.withColumn("_nb", nxt)
    end = F.coalesce(F.col("_nb.record_start"), ntz(OPEN_END_TEXT))
    cols = [c for c in one.columns if c != batch_col]
    return with_next.select(*cols, end.alias("record_end"), F.col(batch_col))


def current_versions(history: DataFrame) -> DataFrame:
    """The open version of every key."""
    return history.where(F.col("record_end") == ntz(OPEN_END_TEXT))


def as_of(history: DataFrame, instant: str) -> DataFrame:
    """Versions in effect at ``instant``: ``record_start <= P < record_end``."""
    p = ntz(instant)
    return history.where((F.col("record_start") <= p) & (p < F.col("record_end")))


def changed_keys_semi_join(dim: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Dimension rows whose key occurs in the batch."""
    return dim.join(batch.select(key).distinct(), key, "left_semi")


def close_versions(open_rows: DataFrame, batch_starts: DataFrame, key: str) -> DataFrame:
    """Close open rows at the batch's earliest start for their key.

    Only versions starting before that instant are closed; a version the batch
    itself restates (same start) is replaced by the batch's row instead.
    ``batch_starts`` has ``(key, first_start)``. Closed rows keep every other
    column, their ``insertion_ts`` included.
    """
    joined = open_rows.join(batch_starts, key, "inner").where(F.col("record_start") < F.col("first_start"))
    return joined.withColumn("record_end", F.col("first_start")).drop("first_start")


def scd2_daily_step(open_rows: DataFrame, batch: DataFrame, key: str, start: str,
                    pick: Sequence[str], job_time: str) -> DataFrame:
    """Rows one daily run appends to a type-2 history.

    The batch's states open versions stamped with ``job_time`` and chain to
    each other; each touched key's current open version is closed at the
    batch's earliest start. ``open_rows`` must be a frozen snapshot when the
    result is appended to the same history it was read from.
    """
    staged = batch.withColumn("insertion_ts", ntz(job_time))
    opened = build_versions(staged, key, start, pick, spans_days=False)
    firsts = opened.groupBy(key).agg(F.min("record_start").alias("first_start"))
    closed = close_versions(open_rows.select(*opened.columns), firsts, key)
    return closed.unionByName(opened)


def scd2_merge(history: DataFrame, batch_versions: DataFrame, key: str, pick: Sequence[str]) -> DataFrame:
    """Recompute the versions of every key the batch touches.

    The touched keys' history and the batch's states are unioned, one row per
    ``(key, record_start)`` is kept and ends are re-derived, so batches may
    arrive in any order or twice. Returns only the touched keys' rows, which an
    append-only history appends; untouched keys are left as they are.
    """
    touched = changed_keys_semi_join(history, batch_versions, key)
    states = touched.select(*batch_versions.columns).unionByName(batch_versions)
    states = states.drop("record_end").withColumnRenamed("record_start", "_start")
    rebuilt = build_versions(states, key, "_start", pick)
    return rebuilt
