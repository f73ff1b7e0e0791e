"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import label_components, local_roots
from vitrine.llm.line_dedup import ascii_lower
from vitrine.llm.texts import sliced
from vitrine.operators.joins import broadcast_if_small
from vitrine.session import checkpoint_root

HASH_SEED = 42
# Buckets up to this size are compared pair by pair; larger ones are split by further masks.
BUCKET_FINGERPRINTS = 1_000


def fingerprint(text: str, shingle_words: int) -> int:
    """The 64-bit SimHash of a text already in lower case, as a signed integer.

    A bit is set if it is set in over half of the shingles' hashes. A text shorter than a
    shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.encode().split()
    if not words:
        return 0
    data, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]).tolist()
    last = ends[min(shingle_words, len(words)) - 1:]
    digest, view = xxhash.xxh64_intdigest, memoryview(data)
    hashes = np.array([digest(view[a:b - 1], HASH_SEED) for a, b in zip([0, *ends], last)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_column: Column, shingle_words: int) -> DataFrame:
    """(id, fingerprint) of every row; NULL text counts as empty."""
    def compute(batches):
        for batch in sliced(batches):
            prints = [fingerprint(text, shingle_words) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints, pa.int64())],
                                             names=["id", "fingerprint"])

    text = ascii_lower(F.coalesce(F.col("text"), F.lit("")))
    return docs.select(id_column.alias("id"), text.alias("text")).mapInArrow(compute, "id bigint, fingerprint bigint")


def covering_masks(radius: int, level: int) -> list[int]:
    """Bit masks such that any ``radius`` bits are all left out by at least one of them.

    Every bit place gets a vector of radius + 1 random bits, and each non-zero vector v
    makes a mask of the places whose vector has an odd product with v. For any ``radius``
    places some v is orthogonal to all their vectors. Each mask holds about half the bits.
    """
    rng = random.Random(level)
    vectors = [rng.randrange(1 << (radius + 1)) for _ in range(64)]
    masks = [sum(1 << k for k, u in enumerate(vectors) if (u & v).bit_count() % 2) for v in range(1, 1 << (radius + 1))]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _links_in_buckets(radius: int):
    def link(batches):
        for batch in batches:
            lists = batch.column("members")
            prints = lists.flatten().to_numpy().astype(np.uint64)
            bucket = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            near = []
            for apart in range(1, BUCKET_FINGERPRINTS + 1):
                at = np.flatnonzero(bucket[apart:] == bucket[:-apart])
                if not len(at):
                    break
                near.append(at[np.bitwise_count(prints[at] ^ prints[at + apart]) <= radius] + [[0], [apart]])
            a, b = np.concatenate(near, axis=1) if near else np.zeros((2, 0), dtype=int)
            root = local_roots(len(prints), a, b)
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(prints[linked].astype(np.int64)),
                                              pa.array(prints[root[linked]].astype(np.int64))], names=["a", "b"])
    return link


def near_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``radius`` bits apart.

    Fingerprints equal under a covering mask share a bucket, so every near pair meets in
    some bucket. A bucket links its members by a spanning forest, not by all pairs. Buckets
    that are too large are split by the next level of masks, which keep half of the bits
    still free: no pair is lost, and after a few levels no bucket can be large.
    """
    checkpoint_root(distinct.sparkSession)
    rows, links = distinct.select("fingerprint", F.lit(0).cast("bigint").alias("mask")), None
    for level in range(6):
        masks = F.array(*[F.lit(m).cast("bigint") for m in covering_masks(radius, level)])
        rows = (rows.withColumn("more", F.explode(masks))
                .select("fingerprint", F.col("mask").bitwiseOR(F.col("more")).alias("mask"))
                .withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask"))))
        large = (rows.groupBy("mask", "key").agg(F.count("*").alias("n")).where(F.col("n") > BUCKET_FINGERPRINTS)
                 .select("mask", "key").checkpoint())
        known = broadcast_if_small(large)
        small = (rows.join(known, ["mask", "key"], "left_anti").groupBy("mask", "key")
                 .agg(F.collect_set("fingerprint").alias("members")).where(F.size("members") > 1).select("members"))
        found = small.mapInArrow(_links_in_buckets(radius), "a bigint, b bigint")
        links = found if links is None else links.union(found)
        if large.isEmpty():
            break
        rows = rows.join(known, ["mask", "key"], "left_semi").select("fingerprint", "mask")
    return links


def row_ids(docs: DataFrame) -> Column:
    """doc_id, or for rows without one a number beyond all usual ids, made from the text."""
    stand_in = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    return F.coalesce(F.col("doc_id").cast("bigint"), stand_in)


def simhash_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """(id, fingerprint, component) of every row: fingerprints at most ``radius`` bits apart are linked.

    ``component`` is the smallest id that links lead to. Words end at ASCII white space and
    A-Z are lower-cased. Texts without words, NULL included, share fingerprint 0 and are
    linked like any others. Repeated rows stay; rows without an id get one by ``row_ids``.
    """
    return _grouped(fingerprints(docs, row_ids(docs), shingle_words), radius)


def _grouped(rows: DataFrame, radius: int) -> DataFrame:
    """The rows (id, fingerprint) with their ``component``, the smallest id that links lead to."""
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint()
    distinct = rows.groupBy("fingerprint").agg(F.min("id").alias("value")).checkpoint()
    groups = label_components(distinct.withColumnRenamed("fingerprint", "node"), near_fingerprints(distinct, radius))
    return rows.join(groups.withColumnRenamed("node", "fingerprint").checkpoint(), "fingerprint")


def simhash_report(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the smallest id of its group."""
    stand_in = F.col("id") >= 1 << 62
    return simhash_groups(docs, shingle_words, radius).select(
        F.when(~stand_in, F.col("id")).alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """The document with the smallest id of each group, with all its columns; of repeated rows one stays.

    Rows that share an id but not their text are documents of their own.
    """
    own = docs.select(F.xxhash64(row_ids(docs), "text").alias("id"), row_ids(docs).alias("doc_id"), F.struct("*").alias("doc"))
    groups = _grouped(fingerprints(docs, F.xxhash64(row_ids(docs), "text"), shingle_words), radius)
    first = (groups.distinct().join(own.select("id", "doc_id").distinct(), "id")
             .groupBy("component").agg(F.min(F.struct("doc_id", "id")).alias("first")).select("first.id"))
    return own.join(first, "id", "left_semi").dropDuplicates(["id"]).select("doc.*")
