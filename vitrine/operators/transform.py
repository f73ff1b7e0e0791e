"""Row-level and reshaping operators: DataFrame -> DataFrame.

Each is a thin composition of built-in Spark operators, so Catalyst can push
filters through it and prune the columns it does not need.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions import ntz
from vitrine.specs import TableSpec


def add_defaults(df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Add constant columns, e.g. a default registration date for archive rows."""
    return df.withColumns(dict(values))


def stamp_batch(df: DataFrame, job_time: str, col: str = "insertion_ts") -> DataFrame:
    """Stamp every row with the run's logical time ``T`` (never the wall clock)."""
    return df.withColumn(col, ntz(job_time))


def incremental_filter(df: DataFrame, ts_col: str, lo: str | None, hi: str) -> DataFrame:
    """Keep rows with ``lo <= ts < hi``; a NULL time never passes.

    The column is compared bare against literals so the predicate reaches the
    Parquet or JDBC scan. ``lo=None`` means no lower bound (a full load).
    """
    c = F.col(ts_col)
    cond = c < ntz(hi)
    if lo is not None:
        cond = (c >= ntz(lo)) & cond
    return df.where(cond)


def project_rename(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select and alias: ``{"new_name": "old_name" or Column}`` in output order."""
    return df.select([(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()])


def conform(df: DataFrame, spec: TableSpec, by: str = "name", null_as_default: bool = False,
            exclude: Iterable[str] = ()) -> DataFrame:
    """Align a frame with a table's schema, by column name or by position, and cast.

    With ``by="position"`` the frame's columns are renamed to the table's in
    order (how ``action`` becomes ``user_action``). NULLs are kept unless
    ``null_as_default`` asks for type defaults.
    """
    fields = [f for f in spec.schema.fields if f.name not in set(exclude)]
    if by == "position":
        df = df.toDF(*[f.name for f in fields][: len(df.columns)])
    out = []
    for f in fields:
        c = F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)
        if null_as_default:
            c = F.coalesce(c, _type_default(f.dataType))
        out.append(c.alias(f.name))
    return df.select(out)


def _type_default(dt: T.DataType) -> Column:
    if isinstance(dt, T.StringType):
        return F.lit("")
    if isinstance(dt, (T.IntegralType, T.DecimalType, T.FractionalType)):
        return F.lit(0).cast(dt)
    if isinstance(dt, T.DateType):
        return F.lit("1970-01-01").cast(dt)
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.lit("1970-01-01 00:00:00").cast(dt)
    if isinstance(dt, T.ArrayType):
        return F.array().cast(dt)
    return F.lit(None).cast(dt)


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.drop(*cols)


def nan_to_null(df: DataFrame) -> DataFrame:
    """NULL for NaN in every floating column; other columns pass through."""
    return df.select([
        F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name)
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)) else F.col(f.name)
        for f in df.schema.fields
    ])


def key_range(spark: SparkSession, start: int, stop: int, name: str = "id") -> DataFrame:
    """Dense inclusive id sequence ``start..stop``, generated in parallel."""
    if stop < start:
        return spark.range(0).select(F.col("id").alias(name))
    return spark.range(start, stop + 1).withColumnRenamed("id", name)


def max_key(df: DataFrame, key: str) -> int | None:
    """Greatest key value (one small aggregate brought back to the driver)."""
    return df.agg(F.max(key)).first()[0]


def fill_key_gaps(df: DataFrame, key: str, start: int = 1, max_placeholders: int | None = None,
                  last: int | None = None) -> DataFrame:
    """Keep rows with ``start <= key <= last`` and add an all-NULL row per missing id.

    ``last`` is the table's greatest key unless given.

    Rather than left-joining the whole table to the id range, only the distinct
    keys take part in an anti join against the range; the wide rows are never
    shuffled. Repeated rows and repeated ids are kept as they are.
    ``max_placeholders`` guards against a stray huge id: the job fails instead
    of generating an unexpected number of rows.
    """
    spark = df.sparkSession
    top = max_key(df, key) if last is None else last
    if top is None or top < start:
        return df.where(F.lit(False))
    kept = df.where((F.col(key) >= start) & (F.col(key) <= top))
    present = kept.select(key).distinct()
    missing = key_range(spark, start, top, key).join(present, key, "left_anti")
    if max_placeholders is not None:
        n = missing.count()
        if n > max_placeholders:
            raise ValueError(f"filling gaps in {key} would add {n} rows (limit {max_placeholders})")
    dtypes = dict(df.dtypes)
    placeholders = missing.select([
        F.col(key).cast(dtypes[key]).alias(key) if c == key else F.lit(None).cast(dtypes[c]).alias(c)
        for c in df.columns
    ])
    return kept.unionByName(placeholders)


def zip_explode(df: DataFrame, left: str, right: str, pos: str = "pos",
                keep: Iterable[str] | None = None) -> DataFrame:
    """One row per position of two parallel arrays, advancing in lockstep.

    The shorter array is padded with NULL; a NULL array counts as empty, so a
    row whose arrays are both empty or NULL gives no row. ``pos`` counts from 1.
    """
    keep = list(keep) if keep is not None else [c for c in df.columns if c not in (left, right)]
    left_type = df.schema[left].dataType.elementType
    right_type = df.schema[right].dataType.elementType
    zipped = F.arrays_zip(F.coalesce(F.col(left), F.array()).alias(left),
                          F.coalesce(F.col(right), F.array()).alias(right))
    return (df.select(*keep, F.posexplode(zipped).alias("_p", "_z"))
              .select(*keep, (F.col("_p") + 1).cast("int").alias(pos),
                      F.col(f"_z.{left}").cast(left_type).alias(left),
                      F.col(f"_z.{right}").cast(right_type).alias(right)))


def flatten_nested(df: DataFrame, col: str) -> DataFrame:
    """One row per element of an array of structs, other columns repeated.

    An empty or NULL array gives no row.
    """
    others = [c for c in df.columns if c != col]
    return df.select(*others, F.inline(col))


def nest_items(df: DataFrame, keys: list[str], cols: list[str], out_names: list[str] | None = None) -> DataFrame:
    """Collect items into aligned arrays per key, sorted by the item values.

    Identical items are first counted (a map-side partial aggregate), so the
    shuffle carries one row per distinct item and key rather than one per line;
    the arrays are expanded again after sorting. Elements are ordered by the
    item columns in order, NULL first, and duplicates are kept.
    """
    out_names = out_names or cols
    counted = df.groupBy(*keys, *cols).agg(F.count(F.lit(1)).alias("_n"))
    nested = counted.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in cols], F.col("_n")))).alias("_items"))
    expanded = F.flatten(F.transform(F.col("_items"), lambda x: F.array_repeat(x, x["_n"].cast("int"))))
    nested = nested.select(*keys, expanded.alias("_items"))
    return nested.select(*keys, *[F.transform(F.col("_items"), _field_getter(c)).alias(o)
                                  for c, o in zip(cols, out_names)])


def _field_getter(name: str):
    return lambda x: x[name]


def pack_records(df: DataFrame, group_cols: list[str], record_cols: list[str], order_col: str,
                 out: str = "records") -> DataFrame:
    """Pack flat rows back into one array of records per group, in ``order_col`` order."""
    packed = df.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(F.struct(F.col(order_col).alias("_order"), *[F.col(c) for c in record_cols])))
        .alias("_r"))
    return packed.select(*group_cols, F.transform("_r", lambda x: F.struct(*[x[c].alias(c) for c in record_cols])).alias(out))


def cascade_key_update(df: DataFrame, key: str, mapping: DataFrame, old: str = "old_id", new: str = "new_id",
                       keep_old_as: str | None = None) -> DataFrame:
    """Re-key rows through an ``(old, new)`` mapping; unmapped keys keep their value.

    The mapping has one row per old id (a dimension-sized table); it is
    broadcast after a row-count check, else shuffle-joined on the key.
    """
    from vitrine.operators.joins import broadcast_if_small
    m = broadcast_if_small(mapping.select(F.col(old).alias("_old"), F.col(new).alias("_new")))
    joined = df.join(m, df[key] == m["_old"], "left")
    cols = []
    for c in df.columns:
        if c == key:
            cols.append(F.coalesce(F.col("_new"), df[key]).alias(key))
            if keep_old_as:
                cols.append(df[key].alias(keep_old_as))
        else:
            cols.append(df[c])
    return joined.select(cols)
