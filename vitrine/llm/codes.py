"""Vector compression: each part of a vector is replaced by the number of its nearest codebook entry.

Everything is done in whole numbers, so that codes and errors never depend on the order of
additions. Parts and entries go through a Walsh-Hadamard transform, which keeps distances
but for a known factor and gathers most of a difference in the coefficients with few sign
changes. Differences are added up in that order, and an entry is given up as soon as it
can't be the nearest any more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.joins import broadcast_if_small
from vitrine.session import checkpoint_root

# Components of this size or more are out of range: sums over all vectors would not fit 64 bits.
LARGEST = 1 << 13
# Parts that are compared with a codebook at once.
CHUNK = 1 << 14


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of every row, coefficients ordered by their number of sign changes.

    Rows are padded with zeros to a power of two. Squared distances between rows grow by
    exactly that length.
    """
    size = 1 << max(rows.shape[1] - 1, 0).bit_length()
    out, half = np.pad(rows, ((0, 0), (0, size - rows.shape[1]))), 1
    while half < size:
        pairs = out.reshape(len(out), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        out, half = np.stack([a + b, a - b], axis=2).reshape(len(out), -1), 2 * half
    return out[:, np.argsort([_sign_changes(k, size) for k in range(size)])]


def _sign_changes(k: int, size: int) -> int:
    """How often the k-th row of the Hadamard matrix changes its sign."""
    signs = [(k & i).bit_count() % 2 for i in range(size)]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every part the nearest entry (the first of equally near ones) and its squared distance."""
    best, distance = np.zeros(len(parts), dtype=np.int64), np.zeros(len(parts), dtype=np.int64)
    goals = hadamard(entries)
    for k in range(0, len(parts), CHUNK):
        best[k:k + CHUNK], distance[k:k + CHUNK] = _nearest(hadamard(parts[k:k + CHUNK]), goals)
    return best, distance // goals.shape[1]


def _nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same for transformed parts and entries, with the distances of the transforms."""
    row, entry = np.divmod(np.arange(len(parts) * len(entries)), len(entries))
    sums, done = np.zeros(len(row), dtype=np.int64), 0
    limit = None
    while done < parts.shape[1]:
        step = slice(done, max(1, 2 * done))
        sums += ((parts[row, step] - entries[entry, step]) ** 2).sum(axis=1)
        done = step.stop
        if limit is None:
            # The whole distance to the entry that looks nearest so far bounds that to the nearest.
            guess = sums.reshape(len(parts), -1).argmin(axis=1)
            limit = ((parts - entries[guess]) ** 2).sum(axis=1)
        left = sums <= limit[row]
        row, entry, sums = row[left], entry[left], sums[left]
    order = np.lexsort((entry, sums, row))
    first = order[np.flatnonzero(np.diff(row[order], prepend=-1))]
    return entry[first], sums[first]


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, whole) with each component x as the whole number floor(scale * x).

    Left out are vectors that are NULL or empty, that hold NULL or non-finite numbers or
    numbers of ``LARGEST`` or more in size, or that are not as long as most others are.
    """
    rows = (vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
            .where((F.size("embedding") > 0) & F.forall("embedding", lambda x: F.abs(x) < LARGEST)))
    usual = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("embedding") == (usual.length if usual else 0)).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x * scale)).alias("whole"))


def _cut(wholes: pa.Array, parts: int) -> np.ndarray:
    """(vector, part, component); vectors are padded with zeros so that all parts are equally long."""
    rows = wholes.flatten().to_numpy().reshape(len(wholes), -1)
    return np.pad(rows, ((0, 0), (0, -rows.shape[1] % parts))).reshape(len(rows), parts, -1)


def learn_codebooks(wholes: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray:
    """(part, entry, component): codebooks learned from all vectors.

    They start as the parts of the vectors with the smallest ids. Each round assigns all
    parts to their nearest entries and moves every entry to the mean of its parts, rounded
    down; entries without parts stay. Tasks add up their own parts first, so only one small
    row for each number of the codebooks is shuffled and read by the driver.
    """
    first = wholes.orderBy(F.asc_nulls_last("vec_id"), "whole").limit(entries).select("whole").toArrow().column(0).combine_chunks()
    books = _cut(first, parts).transpose(1, 0, 2)
    for _ in range(rounds):
        def add_up(batches, books=books):
            sums = np.zeros((*books.shape[:2], books.shape[2] + 1), dtype=np.int64)
            for batch in batches:
                if len(batch):
                    cut = _cut(batch.column("whole"), parts)
                    for part, book in enumerate(books):
                        nearest, _ = nearest_entries(cut[:, part], book)
                        np.add.at(sums[part], nearest, np.pad(cut[:, part], ((0, 0), (0, 1)), constant_values=1))
            yield pa.RecordBatch.from_arrays([pa.array(range(sums.size)), pa.array(sums.ravel())], names=["at", "sum"])

        added = (wholes.select("whole").mapInArrow(add_up, "at bigint, sum bigint")
                 .groupBy("at").agg(F.sum("sum").alias("sum")).toPandas().sort_values("at")["sum"].to_numpy())
        sums = added.reshape(*books.shape[:2], -1)
        used = sums[:, :, -1:]
        books = np.where(used > 0, sums[:, :, :-1] // np.maximum(used, 1), books)
    return books


def encode(wholes: DataFrame, books: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error): the entry of each part as a byte, and the squared distance to what they stand for."""
    def assign(batches):
        for batch in batches:
            if not len(batch):
                continue
            cut = _cut(batch.column("whole"), len(books))
            found = [nearest_entries(cut[:, part], book) for part, book in enumerate(books)]
            codes = np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array(sum(distance for _, distance in found))], names=["vec_id", "label", "code", "error"])

    kept = wholes.schema
    return wholes.mapInArrow(assign, f"vec_id {kept['vec_id'].dataType.simpleString()}, "
                                     f"label {kept['label'].dataType.simpleString()}, code binary, error bigint")


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
                     scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """The codes of all vectors (see ``encode``) and the codebooks they refer to.

    At most 256 entries fit a byte. Vectors that can't be compressed have no row (see
    ``whole_vectors``); rows with repeated ids are all kept. If there are fewer vectors
    than entries, the codebooks are as small.
    """
    checkpoint_root(vectors.sparkSession)
    wholes = whole_vectors(vectors, scale).checkpoint()
    if wholes.isEmpty():
        books = np.zeros((parts, 0, 0), dtype=np.int64)
        return wholes.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("bigint").alias("error")), books
    books = learn_codebooks(wholes, parts, entries, rounds)
    return encode(wholes, books), books


def compression_report(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> DataFrame:
    """Per vector: its code in hexadecimal, its error, the error of all vectors with its label, and a digest of the codebooks.

    Vectors without a label count as one label.
    """
    codes, books = compress_vectors(vectors, parts, entries, rounds, scale)
    codes = codes.checkpoint()
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    digest = F.sha2(F.lit(",".join(map(str, books.ravel().tolist()))), 256)
    return codes.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", digest.alias("codebooks_sha256"))
