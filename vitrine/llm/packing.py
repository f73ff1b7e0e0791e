"""Tokenised documents packed into training sequences of fixed length."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.bins import pack
from vitrine.llm.texts import id_and_text, sliced, type_of
from vitrine.llm.tokens import byte_tokenizer
from vitrine.session import limit_batches

# Documents, and bytes of text, whose pieces one task packs together. Each task leaves at
# most one poorly filled sequence, so larger groups would save next to nothing.
DOCUMENTS_PER_TASK = 40_000
TEXT_PER_TASK = 64 << 20


def token_pieces(docs: DataFrame, max_tokens: int = 2048, end_id: int = 0,
                 tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document, ended by ``end_id`` and cut where longer than a sequence.

    Returns doc_id, piece (from 0), start (the document's ids before it), length and
    ids (binary, little-endian unsigned 32-bit). Only documents over ``max_tokens`` are
    cut: the first piece takes what does not fill a whole sequence. A NULL or empty text
    is one piece of ``end_id`` alone; repeated rows are each kept; other columns are
    ignored. ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches):
        tokenizer = byte_tokenizer(tokenizer_dir)
        for batch in sliced(batches):
            row, piece, start, ids = [], [], [], []
            for i, data in enumerate(tokenizer.encode(batch.column("text"))):
                data += end
                n = len(data) // 4
                edges = [0, *range(n % max_tokens or max_tokens, n + 1, max_tokens)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    row.append(i)
                    piece.append(k)
                    start.append(a)
                    ids.append(data[4 * a:4 * b])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int32())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array(ids, pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids"])

    schema = f"doc_id {type_of(docs, 'doc_id')}, piece int, start bigint, length bigint, ids binary"
    return id_and_text(docs).mapInArrow(cut, schema)


def fill_sequences(pieces: DataFrame, groups: int, max_tokens: int = 2048) -> DataFrame:
    """Join the pieces of ``token_pieces`` into sequences of at most ``max_tokens`` ids, one row each.

    Returns sequence_id, ids (binary, as in the pieces) and pieces: doc_id, piece, start,
    length and offset of each, gapless from offset 0. Pieces are dealt evenly into
    ``groups`` tasks, whatever their keys, and each task packs its own by local search.
    """
    limit_batches(pieces.sparkSession)

    def fill(batches):
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        # The ids, nearly all of a task's memory, stay in the batches that they came in.
        data_of = table.column("ids")
        table = table.drop_columns("ids").combine_chunks()
        length = table.column("length").to_numpy()
        bins = pack(length, max_tokens)
        order = np.argsort(bins, kind="stable")
        edges = np.r_[np.flatnonzero(np.diff(bins[order], prepend=-1)), len(order)]
        for k in range(0, len(edges) - 1, 1_000):
            first = edges[k:k + 1_001]
            members = order[first[0]:first[-1]]
            part = table.take(pa.array(members)).combine_chunks()
            ends = np.r_[0, np.cumsum(part.column("length").to_numpy())]
            first = first - first[0]
            offset = ends[:-1] - np.repeat(ends[first[:-1]], np.diff(first))
            # The ids of a sequence's pieces lie side by side, so they already are the sequence.
            data = b"".join(data_of[i].as_buffer() for i in members.tolist())
            ids = pa.BinaryArray.from_buffers(pa.binary(), len(first) - 1, [
                None, pa.py_buffer((4 * ends[first]).astype(np.int32)), pa.py_buffer(data)])
            names = ["doc_id", "piece", "start", "length"]
            places = pa.StructArray.from_arrays(
                [*(part.column(name).combine_chunks() for name in names), pa.array(offset)], names=[*names, "offset"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(k, k + len(ids))), ids, pa.ListArray.from_arrays(pa.array(first, pa.int32()), places)],
                names=["sequence_id", "ids", "pieces"])

    place = f"doc_id:{type_of(pieces, 'doc_id')},piece:int,start:bigint,length:bigint,offset:bigint"
    filled = pieces.repartition(groups).mapInArrow(fill, f"sequence_id bigint, ids binary, pieces array<struct<{place}>>")
    of_task = F.shiftleft(F.spark_partition_id().cast("bigint"), 32)
    return filled.withColumn("sequence_id", of_task + F.col("sequence_id"))


def pack_documents(docs: DataFrame, max_tokens: int = 2048, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as training sequences, as few as the search finds; see ``fill_sequences`` for the columns.

    An empty table gives no rows; see ``token_pieces`` for NULL and empty texts and
    repeated rows.
    """
    size = docs.agg(F.count("*").alias("rows"), F.sum(F.octet_length(F.col("text").cast("string"))).alias("bytes")).first()
    groups = max(size.rows // DOCUMENTS_PER_TASK, (size.bytes or 0) // TEXT_PER_TASK) + 1
    return fill_sequences(token_pieces(docs, max_tokens, tokenizer_dir=tokenizer_dir), groups, max_tokens)


def packing_report(docs: DataFrame, max_tokens: int = 2048, tokenizer_dir: str | None = None) -> DataFrame:
    """Per piece of a document: where it lies in the sequences, and a checksum of its ids."""
    packed = pack_documents(docs, max_tokens, tokenizer_dir).select("sequence_id", "ids", F.explode("pieces").alias("at"))
    ids = F.substring("ids", 4 * F.col("at.offset").cast("int") + 1, 4 * F.col("at.length").cast("int"))
    return packed.select("at.doc_id", "at.piece", "at.start", "at.length", F.crc32(ids).alias("ids_crc32"),
                         "sequence_id", "at.offset")
