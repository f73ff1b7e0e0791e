"""Quality rules: text statistics, and a likelihood ratio of trusted text against the whole corpus."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.texts import id_and_text, map_texts, sliced, utf8

SYMBOLS = b"#*$%&|<>"
ASCII_SPACE = " \t\n\x0b\x0c\r"

# Hashed n-grams of this many bytes are counted in so many buckets.
NGRAM_BYTES = 4
BUCKETS = 1 << 16
# At most so many labelled rows say which documents are trusted, taken by hashed id.
TRUSTED_ROWS = 50_000
# Mean log-likelihood ratio per n-gram under which a text is rejected.
MIN_SCORE = -0.3
# Ratios are kept as integers of this size, so that sums do not depend on their order.
SCORE_UNIT = 1 << 16

REPORT_COLUMNS = {"n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint",
                  "n_repeat_words": "bigint", "base_failed": "boolean", "kept": "boolean", "score": "double"}


def text_statistics(text: str) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and words in repeated three-word windows."""
    data = text.encode()
    words = data.split()
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    found = Counter(windows)
    if len(found) < len(windows):
        covered = 0  # words before this one are counted already
        for start, window in enumerate(windows):
            if found[window] > 1:
                repeated += start + 3 - max(start, covered)
                covered = start + 3
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text) - sum(map(text.count, ASCII_SPACE)),
            len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated)


def ngram_buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the n-gram that starts at each byte but the last few."""
    n = max(len(data) - NGRAM_BYTES + 1, 0)
    gram = np.zeros(n, dtype=np.uint32)
    for k in range(NGRAM_BYTES):
        gram = (gram << np.uint32(8)) | data[k:k + n]
    gram *= np.uint32(2654435761)  # a multiplicative hash: its upper bits depend on all bytes
    return gram >> np.uint32(32 - BUCKETS.bit_length() + 1)


def _ngram_ranges(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First n-gram of each text and the one after its last; none crosses into the next text."""
    return ends[:-1], np.maximum(ends[1:] - NGRAM_BYTES + 1, ends[:-1])


def likelihood_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log ratio of each n-gram bucket's share in trusted documents to its share in all documents.

    ``trusted`` holds doc_id of at most ``TRUSTED_ROWS`` documents. Counts of all documents
    are summed on the executors; one number for each bucket and side reaches the driver.
    """
    def count(batches):
        totals = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in sliced(batches):
            data, ends = utf8(batch.column("text"))
            buckets = ngram_buckets(data)
            first, last = _ngram_ranges(ends)
            is_trusted = batch.column("trusted").to_numpy(zero_copy_only=False)
            for side, rows in enumerate((np.ones(len(batch), dtype=bool), is_trusted)):
                step = np.zeros(len(buckets) + 1, dtype=np.int32)
                np.add.at(step, np.minimum(first[rows], len(buckets)), 1)
                np.add.at(step, np.minimum(last[rows], len(buckets)), -1)
                totals[side] += np.bincount(buckets[np.cumsum(step[:-1]) > 0], minlength=BUCKETS)
        seen = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[0][seen]), pa.array(totals[1][seen])],
                                         names=["bucket", "in_all", "in_trusted"])

    marked = id_and_text(docs).join(F.broadcast(trusted.withColumn("trusted", F.lit(True))), "doc_id", "left")
    counts = (marked.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
              .mapInArrow(count, "bucket bigint, in_all bigint, in_trusted bigint")
              .groupBy("bucket").agg(F.sum("in_all"), F.sum("in_trusted")).toPandas().to_numpy(dtype=np.int64))
    shares = np.ones((2, BUCKETS))
    shares[:, counts[:, 0]] += counts[:, 1:].T
    if not counts[:, 2].sum():
        return np.zeros(BUCKETS, dtype=np.int64)
    shares /= shares.sum(axis=1, keepdims=True)
    return np.rint(np.log(shares[1] / shares[0]) * SCORE_UNIT).astype(np.int64)


def judge_quality(docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE, min_words: int = 50,
                  max_repeated_percent: int = 50, carried: list[str] | None = None) -> DataFrame:
    """Statistics, score and verdict of every document, beside its ``carried`` columns in ``doc``.

    A document fails the base rules with fewer than ``min_words`` words, or with more
    than ``max_repeated_percent`` of its words in three-word windows that occur again.
    Otherwise it is kept if its score, the mean log-likelihood ratio of its n-grams
    between trusted documents (``labels.quality`` 1) and all documents, reaches
    ``min_score``. The same text always gets the same verdict.

    NULL texts have no words; repeated rows are scored alike; with no trusted documents
    all scores are 0, so the base rules alone decide.
    """
    trusted = (labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
               .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_ROWS))
    ratios = likelihood_ratios(docs, trusted)

    def judge(batches):
        for batch in sliced(batches):
            data, ends = utf8(batch.column("text"))
            sums = np.concatenate([[0], np.cumsum(ratios[ngram_buckets(data)])])
            first, last = (np.minimum(x, len(sums) - 1) for x in _ngram_ranges(ends))
            score = (sums[last] - sums[first]) / np.maximum(last - first, 1) / SCORE_UNIT
            stats = np.array([text_statistics(t) for t in batch.column("text").to_pylist()], dtype=np.int64)
            failed = (stats[:, 0] < min_words) | (100 * stats[:, 4] > max_repeated_percent * stats[:, 0])
            columns = [*stats.T, failed, ~failed & (score >= min_score), score]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *map(pa.array, columns)],
                                             names=["doc", *REPORT_COLUMNS])

    return map_texts(docs, judge, ", ".join(f"{k} {v}" for k, v in REPORT_COLUMNS.items()), carried)


def quality_report(docs: DataFrame, labels: DataFrame, **rules) -> DataFrame:
    """``judge_quality`` by doc_id: one flat row per document."""
    return judge_quality(docs, labels, **rules).select("doc.doc_id", *REPORT_COLUMNS)


def keep_good_documents(docs: DataFrame, labels: DataFrame, **rules) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns."""
    return judge_quality(docs, labels, **rules, carried=docs.columns).where("kept").select("doc.*")
