"""File sources: the raw archives (CSV or Parquet) and the operational tables.

Every read names its schema explicitly; nothing is inferred, so a changed
export fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators.keyed import LoadSequence
from vitrine.session import limit_tasks, table_path
from vitrine.specs import schema

# Archive exports: ids are integers, everything else is text as exported.
ARCHIVE_SCHEMAS = {
    "user_archive": "user_id bigint, birth_date string, gender string",
    "order_archive": "order_id bigint, creation_time string, product_ids string, product_quant string",
    "action_archive": "user_id bigint, order_id bigint, action string, action_time string",
    "product_catalog": "product_id bigint, name string, price bigint",
}

# Captured changes of the shop's operational database.
OPERATIONAL_SCHEMAS = {
    "user_updates": "user_id bigint, birth_date date, gender string, reg_date date, update_ts timestamp_ntz",
    "order_headers": "order_id bigint, creation_time timestamp_ntz",
    "order_lines": "order_id bigint, product_id bigint, product_quant int, creation_time timestamp_ntz",
    "order_actions": "user_id bigint, order_id bigint, action string, action_time timestamp_ntz",
    "price_updates": "product_id bigint, name string, price bigint, update_ts timestamp_ntz",
    "line_sellers": "order_id bigint, product_id bigint, seller_id bigint",
    "capture_log": "table_name string, row_id bigint, row_time timestamp_ntz, captured_at timestamp_ntz, row_count bigint",
    "seller_responses": "run_ts timestamp_ntz, feed string, fetched_at timestamp_ntz, body string",
}


def csv_scan(spark: SparkSession, path: str, ddl: str | T.StructType) -> DataFrame:
    """Read header CSV with an explicit schema; empty fields are NULL.

    ``escape='"'`` reads doubled quotes inside quoted fields, which bracketed
    lists of quoted numbers use. Malformed lines fail the read.
    """
    sch = schema(ddl) if isinstance(ddl, str) else ddl
    return (spark.read.schema(sch)
            .option("header", True).option("escape", '"').option("mode", "FAILFAST")
            .option("encoding", "UTF-8")
            .csv(path))


def _text_schema(ddl: str) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema(ddl).fields])


def read_archive(spark: SparkSession, location: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read one archive export, as CSV text or as Parquet, into its typed schema.

    CSV is read all-text and the id columns are then cast (a non-numeric id
    fails the job). An empty text field counts as missing in CSV alone.
    ``location`` is the archive's file or folder; ``fmt`` defaults from its
    extension.
    """
    limit_tasks(spark)
    ddl = ARCHIVE_SCHEMAS[name]
    target = schema(ddl)
    fmt = fmt or ("csv" if location.endswith(".csv") else "parquet")
    if fmt == "csv":
        raw = csv_scan(spark, location, _text_schema(ddl))
    else:
        raw = spark.read.schema(target).parquet(location)
    cols = []
    for f in target.fields:
        c = F.col(f.name)
        if fmt == "csv" and isinstance(f.dataType, T.StringType):
            c = F.when(c != "", c)
        elif fmt == "csv":
            # A non-numeric id fails the read, also outside ANSI mode.
            typed = c.try_cast(f.dataType)
            c = F.when(c.isNotNull() & typed.isNull(),
                       F.raise_error(F.concat(F.lit(f"bad {f.name}: "), c))).otherwise(typed)
        cols.append(c.alias(f.name))
    return raw.select(cols)


def export_text(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A CSV export exactly as written, all columns as text; empty text is NULL.

    Lines with too few or too many fields come back whole in ``malformed``. Quoted text may
    hold line breaks, so each file is read by one task: keep large exports in many files.
    """
    columns = _text_schema(ARCHIVE_SCHEMAS[name])
    raw = (spark.read.schema(T.StructType([*columns.fields, T.StructField("malformed", T.StringType())]))
           .option("header", True).option("escape", '"').option("encoding", "UTF-8")
           .option("multiLine", True).option("lineSep", "\n")
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "malformed").csv(path))
    return raw.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in columns.names], "malformed")


def publish_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> str:
    """Write tables into a new folder under ``root`` and show them to readers all at once.

    Readers (``published``) see a load only once its last table is written; before that, or
    if the load fails, they see the previous one. Returns the new folder.
    """
    load = LoadSequence.next()
    for name, df in tables.items():
        df.write.parquet(f"{root}/load={load}/{name}")
    spark.createDataFrame([(load,)], "load bigint").coalesce(1).write.mode("append").parquet(f"{root}/finished")
    return f"{root}/load={load}"


def published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the latest finished load."""
    load = spark.read.schema("load bigint").parquet(f"{root}/finished").agg(F.max("load")).first()[0]
    return spark.read.parquet(f"{root}/load={load}/{name}")


def archive(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """An archive from a folder of Parquet tables."""
    return read_archive(spark, table_path(tables_dir, name), name, "parquet")


def operational(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """An operational table from a folder of Parquet tables, explicit schema."""
    limit_tasks(spark)
    return spark.read.schema(schema(OPERATIONAL_SCHEMAS[name])).parquet(table_path(tables_dir, name))
