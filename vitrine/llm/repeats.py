"""Periodic runs of words: stretches of a text that say the same phrase over and over.

Runs are found by block convolution. A run that repeats after q words holds a block of up
to (q + 1) / 2 words that stands again q words later. So texts are cut into blocks of 2, 4,
8, ... words, and each block is compared with all places that follow it at the distances of
its scale: the sums of squared differences between block and text come from one exact
convolution over the integers modulo a prime. A sum of zero is a distance at which the text
may repeat, and is extended to both sides word by word.
"""

from __future__ import annotations

from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.texts import map_texts, sliced

# A prime with roots of unity of every order 2**k up to 2**27, and a generator of its group.
PRIME = 15 * 2**27 + 1
GENERATOR = 31
# Numbers that are transformed at once, besides a single longer row.
CHUNK = 1 << 18


@lru_cache(maxsize=None)
def _twiddles(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size * (-1 if inverse else 1), PRIME)
    powers = np.ones(1, dtype=np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % PRIME])
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every row, its values in bit-reversed order."""
    half = rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(a + b) % PRIME, (a + (PRIME - b)) * _twiddles(2 * half, False) % PRIME], axis=2)
        rows, half = rows.reshape(len(rows), -1), half // 2
    return rows


def transform_back(rows: np.ndarray) -> np.ndarray:
    """The rows whose ``transform`` is given."""
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * _twiddles(2 * half, True) % PRIME
        rows, half = np.stack([(a + b) % PRIME, (a + (PRIME - b)) % PRIME], axis=2).reshape(len(rows), -1), 2 * half
    return rows * np.uint64(pow(size, -1, PRIME)) % PRIME


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """For every row: the sum of squared differences between its block and each place in its window.

    Exact as long as the sums stay below the prime.
    """
    length, places = blocks.shape[1], windows.shape[1] - blocks.shape[1] + 1
    size = 1 << (blocks.shape[1] + windows.shape[1] - 2).bit_length()
    padded = np.zeros((2, len(blocks), size), dtype=np.uint64)
    padded[0, :, :length], padded[1, :, :windows.shape[1]] = blocks[:, ::-1], windows
    changed = transform(padded.reshape(-1, size))
    products = transform_back(changed[:len(blocks)] * changed[len(blocks):] % PRIME)[:, length - 1:length - 1 + places]
    sums = np.cumsum(np.pad(windows * windows, ((0, 0), (1, 0))), axis=1)
    return (blocks * blocks).sum(axis=1, keepdims=True) + sums[:, length:] - sums[:, :-length] - 2 * products


def _zero_places(words: np.ndarray, starts: np.ndarray, block: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, distance) of blocks that seem to stand again ``low`` to ``high`` words later.

    Words are folded to as many numbers as keep the sums exact, so different words can look
    equal here; equal ones never look different.
    """
    kinds = isqrt((PRIME - 1) // block)
    folded = np.concatenate([words % kinds, np.full(high + block, kinds)]).astype(np.uint64)
    window = high - low + block
    found = [np.zeros((2, 0), dtype=np.int64)]
    step = max(1, CHUNK // (window + block))
    for k in range(0, len(starts), step):
        at = starts[k:k + step, None]
        sums = squared_differences(folded[at + np.arange(block)], folded[at + low + np.arange(window)])
        row, place = np.nonzero(sums == 0)
        found.append(np.array([at[row, 0], place + low]))
    return tuple(np.concatenate(found, axis=1))


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many words from the start on are the same in both."""
    at, step = 0, 16
    while at < len(a):
        differs = a[at:at + step] != b[at:at + step]
        first = int(differs.argmax())
        if differs[first]:
            return at + first
        at, step = at + len(differs), 4 * step
    return at


def _next_distances(words: np.ndarray) -> np.ndarray:
    """For every word, how far on it stands again; the text's length if it never does."""
    order = np.argsort(words, kind="stable")
    again = words[order[1:]] == words[order[:-1]]
    distances = np.full(len(words), len(words))
    distances[order[:-1][again]] = np.diff(order)[again]
    return distances


def find_runs(words: np.ndarray, min_length: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a text given as numbers, by start and period.

    A run is a stretch with smallest period q, at least 2 * q and ``min_length`` long, that
    can't be made longer on either side while words q apart stay the same.
    """
    n, block, low, runs = len(words), 1, 1, {}
    if n < max(2, min_length):
        return []
    while 4 * block - 1 <= -(-min_length // 2):  # a short period's run is long enough for larger blocks
        block *= 2
    distances = _next_distances(words)
    farthest = distances[:n // block * block].reshape(-1, block).max(axis=1)
    inside_until, inside_period = np.zeros(n, dtype=np.int64), np.ones(n, dtype=np.int64)
    while low <= n // 2:
        high = 4 * block - 2
        # A block can only stand again if each of its words does.
        starts = np.flatnonzero(farthest <= high) * block
        # A block as long as the period of a known run stands again in it only at multiples of that period.
        known = (np.minimum(starts + high + block, n) <= inside_until[starts]) & (inside_period[starts] <= block)
        starts = starts[~known]
        if len(starts):
            at, distance = _zero_places(words, starts, block, low, high)
            # Within a known run, multiples of its period say nothing new.
            new = (at + block + distance > inside_until[at]) | (distance % inside_period[at] != 0)
            at, distance = at[new], distance[new]
            order, last, until = np.lexsort((at, distance)), 0, 0
            for start, period in zip(at[order].tolist(), distance[order].tolist()):
                if period == last and start < until:
                    continue
                after = _agreeing(words[start:n - period], words[start + period:])
                if after < block:
                    continue
                before = _agreeing(words[:start][::-1], words[period:start + period][::-1])
                last, until = period, start + after
                begin, end = start - before, until + period
                if end - begin >= max(min_length, 2 * period) and (begin, end) not in runs:
                    runs[begin, end] = period
                    inside_until[begin:end], inside_period[begin:end] = end, period
        farthest = farthest[:len(farthest) // 2 * 2].reshape(-1, 2).max(axis=1)
        low, block = high + 1, 2 * block
    return sorted((begin, end - begin, period) for (begin, end), period in runs.items())


def _repeats(min_length: int):
    def find(batches):
        for batch in sliced(batches):
            all_runs, texts = [], []
            for text in batch.column("text").to_pylist():
                words, numbers = text.encode().split(), {}
                runs = find_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64), min_length)
                kept = np.ones(len(words), dtype=bool)
                for start, length, period in runs:
                    kept[start + period:start + length] = False
                all_runs.append(runs)
                texts.append(b" ".join([words[k] for k in np.flatnonzero(kept)] if runs else words).decode())
            values = np.array([run for runs in all_runs for run in runs], dtype=np.int64).reshape(-1, 3)
            records = pa.StructArray.from_arrays([pa.array(v) for v in values.T], names=["start", "length", "period"])
            ends = np.cumsum([0] + [len(runs) for runs in all_runs])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), records), pa.array(texts, pa.string())],
                names=["doc", "runs", "collapsed"])
    return find


def collapse_repeats(docs: DataFrame, min_length: int = 12, carried: list[str] | None = None) -> DataFrame:
    """Per row: ``doc`` (doc_id, or the ``carried`` columns), ``runs`` and the ``collapsed`` text.

    ``runs`` lists start, length and period, in words, of every periodic run (see
    ``find_runs``), by start and period; words end at ASCII white space. ``collapsed`` says
    each phrase once: the words of a run after its first period are left out, the others are
    joined by one space. NULL and empty texts have no runs and an empty collapsed text.
    Repeated rows stay; rows without an id are treated like others.
    """
    return map_texts(docs, _repeats(min_length),
                     "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string", carried)


def repeats_report(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Per document: how many runs it has, its longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period. Documents
    without runs have NULL there.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("short"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_repeats(docs, min_length).select(
        "doc.doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select("doc_id", "n_runs", (-F.col("longest.back")).alias("start"), "longest.length",
             (-F.col("longest.short")).alias("period"),
             F.expr("1000 * longest.length div -longest.short").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
