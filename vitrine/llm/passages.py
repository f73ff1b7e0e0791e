"""Passages that several documents share, found by content-defined chunks."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.texts import map_texts, sliced, utf8
from vitrine.session import checkpoint_root

# A chunk ends where the upper bits of the rolling hash are 0, on average after so many bytes more than the least.
MEAN_BITS = 5
# The least length is also how far the hash looks back, so a cut never depends on an earlier text.
MIN_CHUNK = 32
# Shared chunks in a row make a passage from so many bytes on.
MIN_PASSAGE = 160

_random = random.Random(0)
GEAR = np.array([_random.getrandbits(32) for _ in range(256)], dtype=np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte: the hash before it, shifted by a bit, plus the byte's number.

    Thirty-two shifts push a byte out of the hash, so it depends on the last 32 bytes only.
    Sums over windows of 1, 2, 4, 8, 16 and 32 bytes build it for all bytes at once.
    """
    hashes = GEAR[data]
    for width in (1, 2, 4, 8, 16):
        hashes[width:] += hashes[:-width] << np.uint32(width)
    return hashes


def chunk_ends(data: np.ndarray, ends: np.ndarray) -> tuple[list[int], list[int]]:
    """Where the chunks of all texts end, and how many chunks each text has.

    Cuts depend on the bytes just before them, so they move along with an insertion. None
    falls inside a character.
    """
    at_start = np.r_[(data[1:] & 0xC0) != 0x80, True] if len(data) else np.zeros(0, dtype=bool)
    cuts = np.flatnonzero((gear_hashes(data) >> np.uint32(32 - MEAN_BITS) == 0) & at_start) + 1
    bounds = np.searchsorted(cuts, ends, side="right").tolist()
    cuts, found, counts = cuts.tolist(), [], []
    for text, (start, end) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
        before = len(found)
        for cut in cuts[bounds[text]:bounds[text + 1]]:
            if cut - start >= MIN_CHUNK:
                found.append(cut)
                start = cut
        if start < end:
            found.append(end)
        counts.append(len(found) - before)
    return found, counts


def chunks(docs: DataFrame) -> DataFrame:
    """The chunks of every document: its columns in ``doc``, and ``chunks`` (start, end, digest).

    Places are in code points, ends exclusive.
    """
    def cut(batches):
        for batch in sliced(batches):
            data, ends = utf8(batch.column("text"))
            found, counts = chunk_ends(data, ends)
            texts = np.repeat(ends[:-1], counts)
            starts = np.r_[0, found[:-1]].astype(np.int64) if found else np.zeros(0, dtype=np.int64)
            view, digest = memoryview(data), xxhash.xxh3_64_intdigest
            digests = np.array([digest(view[a:b]) for a, b in zip(starts.tolist(), found)], dtype=np.uint64)
            points = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
            spans = pa.StructArray.from_arrays(
                [pa.array((points[x] - points[texts]).astype(np.int32)) for x in (starts, np.array(found, dtype=np.int64))]
                + [pa.array(digests.view(np.int64))], names=["start", "end", "digest"])
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), spans)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), lists], names=["doc", "chunks"])

    return map_texts(docs, cut, "chunks array<struct<start:int,end:int,digest:bigint>>")


def shared_passages(docs: DataFrame, min_length: int = MIN_PASSAGE) -> DataFrame:
    """Passages of at least ``min_length`` characters that other documents hold too, one row each.

    Returns doc_id, start and length (in code points) and first_doc_id, the smallest id of
    a document with a part of the passage, where it can be kept; that document has a row as
    well. Where a document is the first to hold one part of a passage but not the next, the
    parts get rows of their own, which can be shorter. A passage is a row of chunks that at least two documents hold, so up to a chunk at
    either edge can be missing. Chunks repeated only within one document do not count.
    NULL and empty texts have no passages; rows without an id are left alone; rows that
    repeat an id count as one document.
    """
    checkpoint_root(docs.sparkSession)
    pieces = chunks(docs.where("doc_id IS NOT NULL")).select("doc.doc_id", F.explode("chunks").alias("chunk"))
    pieces = pieces.select("doc_id", "chunk.*")
    shared = (pieces.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"))
              .where("first_doc_id < last_doc_id").select("digest", "first_doc_id").checkpoint())
    found = (pieces.join(shared, "digest").groupBy("doc_id")
             .agg(F.collect_set(F.struct("start", "end", "first_doc_id")).alias("chunks")))

    def merge(batches):
        for batch in batches:
            lists = batch.column("chunks")
            start, end, first = (x.to_numpy() for x in lists.flatten().flatten())
            row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            order = np.lexsort((start, row))
            start, end, first, row = start[order], end[order], first[order], row[order]
            apart = np.r_[True, (start[1:] != end[:-1]) | (row[1:] != row[:-1])]
            passage = np.cumsum(apart) - 1
            length = np.add.reduceat(end - start, np.flatnonzero(apart))
            here = first == batch.column("doc_id").to_numpy()[row]
            opens = np.flatnonzero(apart | np.r_[True, here[1:] != here[:-1]])
            ends, first = end[np.r_[opens[1:], len(end)] - 1], np.minimum.reduceat(first, opens)
            long = length[passage[opens]] >= min_length
            opens, ends, first = opens[long], ends[long], first[long]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row[opens])), pa.array(start[opens]),
                 pa.array(ends - start[opens]), pa.array(first)],
                names=["doc_id", "start", "length", "first_doc_id"])

    return found.mapInArrow(merge, "doc_id bigint, start int, length int, first_doc_id bigint")


def drop_shared_passages(docs: DataFrame, min_length: int = MIN_PASSAGE) -> DataFrame:
    """The documents, all their columns kept, without passages that a document of smaller id keeps.

    Rows that share an id but not their text stay whole, since a passage can't be told to be in one of them.
    """
    text = F.xxhash64("text")
    one_text = docs.groupBy(F.col("doc_id").alias("id")).agg(F.min(text).alias("low"), F.max(text).alias("high")).where("low = high")
    spans = (shared_passages(docs, min_length).where("first_doc_id < doc_id").groupBy(F.col("doc_id").alias("id"))
             .agg(F.sort_array(F.collect_list(F.struct("start", "length"))).alias("spans"))
             .join(one_text, "id", "left_semi"))
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id")).join(spans, "id", "left")

    @F.pandas_udf("string")
    def without(texts, spans):
        return pd.Series([text if cut is None else _cut_out(text, cut) for text, cut in zip(texts, spans)])

    text = without(F.col("doc.text"), F.col("spans"))
    return rows.select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def _cut_out(text: str, spans) -> str:
    parts, done = [], 0
    for span in spans:
        parts.append(text[done:span["start"]])
        done = span["start"] + span["length"]
    return "".join([*parts, text[done:]])
