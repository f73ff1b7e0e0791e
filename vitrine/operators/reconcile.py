"""Finding the rows in which two copies of a table differ, without comparing all rows.

Both copies are summed up by key range: a count and two sums of row hashes for each range,
which Spark adds up before it shuffles anything. Where the digests agree, so do the rows.
Ranges that differ are cut into smaller ones and summed up again, as long as few are left,
and only their rows are then read and joined. The ranges are filters on the key, so they
reach the files or the database that the rows come from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Key ranges that the table, or later the differing part of it, is cut into.
RANGES = 1024
# Only so many differing ranges are cut further; beyond that their rows are joined at once.
FEW_RANGES = 64


def _digests(rows: DataFrame, key: str, width: int, side: str) -> DataFrame:
    """Per key range of the width: how many rows it holds, and sums over both halves of their hashes."""
    # A hash skips NULLs, so where they stand is hashed too.
    whole = F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns])
    return rows.groupBy(F.floor(F.col(key) / F.lit(width)).alias(f"{side}_range")).agg(F.struct(
        F.count("*"), F.sum(whole.bitwiseAND(0xFFFFFFFF)), F.sum(F.shiftright(whole, 32))).alias(f"{side}_digest"))


def _in_ranges(key: str, ranges: list[int | None], width: int) -> Column:
    """Whether a key lies in one of the ranges; the range None holds rows without a key."""
    known = sorted(r for r in ranges if r is not None)
    starts = [r for r in known if r - 1 not in set(known)]
    ends = [r for r in known if r + 1 not in set(known)]
    inside = F.col(key).isNull() if None in ranges else F.lit(False)
    if len(starts) > FEW_RANGES:
        return inside | F.floor(F.col(key) / F.lit(width)).isin(known)
    for a, b in zip(starts, ends):
        inside = inside | F.col(key).between(a * width, b * width + width - 1)
    return inside


def differing_part(source: DataFrame, target: DataFrame, key: str) -> Column | None:
    """A filter on the whole-numbered ``key`` that keeps all rows in which the two differ; None if none do."""
    span = source.select(key).union(target.select(key)).agg(F.min(key), F.max(key)).first()
    width = max(1, -(-(span[1] - span[0] + 1) // RANGES)) if span[0] is not None else 1
    part = F.lit(True)
    while True:
        a, b = _digests(source.where(part), key, width, "a"), _digests(target.where(part), key, width, "b")
        differ = a.join(b, F.col("a_range").eqNullSafe(F.col("b_range")), "full").where(
            ~F.col("a_digest").eqNullSafe(F.col("b_digest"))).select(F.coalesce("a_range", "b_range"))
        # At most RANGES rows at first, and as many for each of a few ranges later.
        ranges = [r[0] for r in differ.collect()]
        if not ranges:
            return None
        part = _in_ranges(key, ranges, width)
        if width == 1 or len(ranges) > FEW_RANGES:
            return part
        width = -(-width // RANGES)


def reconcile(source: DataFrame, target: DataFrame, identity: list[str]) -> DataFrame:
    """The ``identity`` columns of all rows that differ, and their ``difference``.

    ``missing`` rows are only in the source, ``deleted`` ones only in the target, and
    ``changed`` ones differ in other columns; NULL equals NULL. Both tables have the same
    columns and hold each identity once; its first column, a whole number, is the one that
    ranges are made of.
    """
    source, target = source.select(sorted(source.columns)), target.select(sorted(source.columns))
    part = differing_part(source, target, identity[0])
    if part is None:
        return source.select(*identity, F.lit("").alias("difference")).limit(0)
    values = [c for c in source.columns if c not in identity]
    a, b = (df.where(part).select(*[F.col(c).alias(f"{side}_{c}") for c in identity],
                                  F.struct(F.lit(1), *values).alias(f"{side}_values"))
            for df, side in ((source, "a"), (target, "b")))
    same = F.lit(True)
    for c in identity:
        same = same & F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
    difference = F.when(F.col("b_values").isNull(), "missing").when(F.col("a_values").isNull(), "deleted").otherwise("changed")
    return (a.join(b, same, "full").where(~F.col("a_values").eqNullSafe(F.col("b_values")))
            .select(*[F.coalesce(f"a_{c}", f"b_{c}").alias(c) for c in identity], difference.alias("difference")))
