"""Dropping lines that many documents share, such as menus, notices and footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.joins import broadcast_if_small
from vitrine.session import checkpoint_root

# The characters stripped around a line before it is compared.
WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case and all else as it is; pure ASCII takes the faster built-in function."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def line_hashes(text: Column, min_length: int) -> Column:
    """One hash per line of its stripped lower-case form; NULL for lines under ``min_length``."""
    def of_line(line: Column) -> Column:
        key = F.btrim(line, F.lit(WHITE_SPACE))
        return F.when(F.length(key) >= min_length, F.xxhash64(key))
    return F.transform(F.split(ascii_lower(text), "\n"), of_line)


def split_common_lines(docs: DataFrame, min_documents: int = 10, min_length: int = 1) -> DataFrame:
    """Tell the lines of each document that fewer than ``min_documents`` documents hold.

    Lines count as equal when they are so after stripping ASCII white space and
    lower-casing A-Z; within a document a line counts once. Every row is a document,
    repeated rows and NULL ids included; a NULL or empty text is one empty line.

    Returns ``doc`` (the row as it came, so that no column name can clash), ``kept`` (the
    lines that stay, in order), ``n_lines`` and ``n_dropped``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    hashes = line_hashes(text, min_length)
    checkpoint_root(docs.sparkSession)
    common = (docs.select(F.explode(F.array_distinct(hashes)).alias("line"))
              .where(F.col("line").isNotNull())
              .groupBy("line").agg(F.count("*").alias("documents"))
              .where(F.col("documents") >= min_documents).select("line").checkpoint())

    # Rows that share id and text share their dropped places too.
    copy = [F.col("doc_id").alias("id"), F.xxhash64(text).alias("text_hash")]
    dropped = (docs.select(*copy, F.posexplode(hashes).alias("place", "line"))
               .join(broadcast_if_small(common), "line")
               .groupBy("id", "text_hash").agg(F.sort_array(F.collect_set("place")).alias("places")))
    rows = docs.select(F.struct("*").alias("doc"), *copy).alias("rows")
    matched = rows.join(dropped.alias("dropped"), F.col("rows.id").eqNullSafe(F.col("dropped.id"))
                        & (F.col("rows.text_hash") == F.col("dropped.text_hash")), "left")

    lines = F.split(F.coalesce(F.col("doc.text"), F.lit("")), "\n")
    edges = F.concat(F.array(F.lit(-1)), F.col("places"), F.array(F.size("lines")))
    between = F.transform(F.sequence(F.lit(1), F.size("edges") - 1), lambda k: F.slice(
        "lines", F.element_at("edges", k) + 2, F.element_at("edges", k + 1) - F.element_at("edges", k) - 1))
    return (matched.select("doc", "places", lines.alias("lines"))
            .withColumn("edges", edges)
            .select("doc", F.when(F.col("places").isNull(), F.col("lines")).otherwise(F.flatten(between)).alias("kept"),
                    F.size("lines").cast("bigint").alias("n_lines"),
                    F.coalesce(F.size("places"), F.lit(0)).cast("bigint").alias("n_dropped")))


def drop_common_lines(docs: DataFrame, min_documents: int = 10, min_length: int = 1) -> DataFrame:
    """The documents, all their columns kept, with lines that many documents share taken out of ``text``."""
    split = split_common_lines(docs, min_documents, min_length)
    return split.select(*[F.concat_ws("\n", "kept").alias(c) if c == "text" else F.col(f"doc.`{c}`")
                          for c in docs.columns])


def line_dedup_report(docs: DataFrame, min_documents: int = 10, min_length: int = 1) -> DataFrame:
    """Per document: how many lines it had, how many were dropped, and a digest of the text that stays."""
    return split_common_lines(docs, min_documents, min_length).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2(F.concat_ws("\n", "kept"), 256).alias("kept_sha256"))
