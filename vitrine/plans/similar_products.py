"""Catalog products that are the same but for a typing error or the order of words in their name.

Names are never compared pair by pair. Each one is filed under every name pattern that it
fits: all its words, or all but one and that word with a character masked or two neighbours
in either order. Names filed together differ by one typing error at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.checks import check_foreign_key
from vitrine.operators.groups import linked_groups
from vitrine.operators.joins import broadcast_if_small
from vitrine.operators.keyed import snapshot
from vitrine.operators.transform import cascade_key_update
from vitrine.session import fresh_work_dir
from vitrine.sources.files import archive, operational

WHITE_SPACE = r"[\s\p{Z}\x1C-\x1F\x85]+"
# Shorter words, and words with a digit such as sizes, must be equal.
SHORTEST_WITH_ERROR = 5
REKEYED = ("order_lines", "price_updates", "line_sellers")


def _each_place(word: Column, count: Column, change) -> Column:
    """``change`` of the word's beginning up to place i, and i itself, for i = 1 to ``count``; none if it is 0."""
    return F.when(count > 0, F.transform(F.sequence(F.lit(1), count), lambda i: change(F.substr(word, F.lit(1), i - 1), i)))


def name_patterns(names: DataFrame) -> DataFrame:
    """(id, pattern) from (id, name): names that share a pattern are similar.

    ``name`` holds the sorted words, one space between them. A pattern is all words, or the
    others with a masked form of one of them behind a tab.
    """
    words = names.withColumn("words", F.split("name", " "))
    word = words.select("id", "words", F.posexplode("words").alias("at", "word")).where(
        (F.length("word") >= SHORTEST_WITH_ERROR) & ~F.col("word").rlike(r"\p{Nd}"))
    others = F.array_join(F.filter("words", lambda w, i: i != F.col("at")), " ")
    w, n = F.col("word"), F.length("word")

    def rest(i: Column) -> Column:
        return F.substr(w, i)

    replaced = _each_place(w, n, lambda head, i: F.concat(F.lit("\t?"), head, F.lit("\t"), rest(i + 1)))
    swapped = _each_place(w, n - 1, lambda head, i: F.concat(
        F.lit("\t~"), head, F.lit("\t"), F.array_join(F.array_sort(F.array(F.substr(w, i, F.lit(1)), F.substr(w, i + 1, F.lit(1)))), ""),
        F.lit("\t"), rest(i + 2)))
    masked = word.select("id", others.alias("others"), F.explode(F.concat(replaced, swapped)).alias("mask"))
    return names.select("id", F.col("name").alias("pattern")).union(masked.select("id", F.concat("others", "mask")))


def _one_character_less(names: DataFrame) -> DataFrame:
    """(a, b): names a of which a word without one of its characters gives name b."""
    word = names.select("id", F.split("name", " ").alias("words")).select("id", "words", F.posexplode("words").alias("at", "word")).where(
        (F.length("word") > SHORTEST_WITH_ERROR) & ~F.col("word").rlike(r"\p{Nd}"))
    w = F.col("word")
    shorter = word.select("id", "words", "at", F.explode(_each_place(w, F.length("word"), lambda head, i: F.concat(head, F.substr(w, i + 1)))).alias("less"))
    name = F.array_join(F.array_sort(F.transform("words", lambda x, i: F.when(i == F.col("at"), F.col("less")).otherwise(x))), " ")
    return (shorter.select(F.col("id").alias("a"), name.alias("name")).distinct()
            .join(names.select(F.col("id").alias("b"), "name"), "name").select("a", "b"))


def similar_product_map(catalog: DataFrame) -> DataFrame:
    """(product_id, kept_id) of all products that are merged into another, the one with the smallest id of their group."""
    words = F.array_sort(F.filter(F.split(F.lower("name"), WHITE_SPACE), lambda w: w != ""))
    named = catalog.select("product_id", F.array_join(words, " ").alias("name")).where("name <> ''")
    first = named.groupBy("name").agg(F.min("product_id").alias("id"))
    same = named.join(first, "name").select(F.col("product_id").alias("a"), F.col("id").alias("b"))
    patterns = name_patterns(first)
    hubs = patterns.groupBy("pattern").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
    near = patterns.join(hubs, "pattern").select(F.col("id").alias("a"), "b")
    groups = linked_groups(same.union(near).union(_one_character_less(first)))
    return groups.where("id <> group").select(F.col("id").alias("product_id"), F.col("group").alias("kept_id"))


def merge_products(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Write the tables that refer to products with merged ones re-keyed; return the merged products.

    Fails if any written row still refers to a product that was merged away.
    """
    merged = snapshot(similar_product_map(archive(spark, tables_dir, "product_catalog")))
    gone = merged.select("product_id")
    report = merged
    for table in REKEYED:
        rows = cascade_key_update(operational(spark, tables_dir, table), "product_id", merged, "product_id", "kept_id", "old_product_id")
        rows.write.parquet(f"{folder}/{table}")
        written = spark.read.parquet(f"{folder}/{table}")
        left = written.join(broadcast_if_small(gone), "product_id", "left_semi").count()
        if left:
            raise ValueError(f"{left} rows of {table} still refer to merged products")
        moved = written.where("old_product_id <> product_id").groupBy(F.col("old_product_id").alias("product_id")).agg(F.count("*").alias(table))
        report = report.join(broadcast_if_small(moved), "product_id", "left").fillna(0, [table])
    return report


def unknown_products(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """(table_name, product_id, rows) of re-keyed rows whose product the catalog doesn't have."""
    catalog, found = archive(spark, tables_dir, "product_catalog"), None
    for table in REKEYED:
        rows = check_foreign_key(spark.read.parquet(f"{folder}/{table}"), catalog, "product_id")
        counts = rows.groupBy(F.lit(table).alias("table_name"), "product_id").agg(F.count("*").alias("rows"))
        found = counts if found is None else found.union(counts)
    return found


def merge_similar_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products merged into another one, and how many rows of each table now refer to that."""
    return merge_products(spark, tables_dir, fresh_work_dir(spark, "merged-products"))
