"""Periodic runs of words against a brute-force search."""

import hashlib

import numpy as np
import pytest

from vitrine.llm import repeats


def runs_by_trying_all(words, min_length=12):
    """Every period at every place, without blocks or convolution."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(min_length, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_squared_differences_are_exact():
    rng = np.random.default_rng(0)
    blocks = rng.integers(0, 5_000, (7, 16)).astype(np.uint64)
    windows = rng.integers(0, 5_000, (7, 47)).astype(np.uint64)
    found = repeats.squared_differences(blocks, windows)
    for b, w, sums in zip(blocks.astype(int), windows.astype(int), found.astype(int)):
        assert sums.tolist() == [((w[k:k + 16] - b) ** 2).sum() for k in range(32)]
    assert (repeats.transform_back(repeats.transform(windows[:, :32])) == windows[:, :32]).all()


@pytest.mark.parametrize("min_length", [2, 5, 12, 14, 30])
def test_runs_equal_brute_force(min_length):
    rng = np.random.default_rng(min_length)
    texts = [rng.integers(0, kinds, n) for kinds in (1, 2, 3, 20) for n in (0, 1, 2, 11, 12, 13, 60, 150)]
    for _ in range(60):  # phrases that repeat, some of them within a longer repeat, with odd words between
        parts = [np.tile(rng.integers(0, 4, rng.integers(1, 40)), rng.integers(1, 6)) for _ in range(rng.integers(1, 5))]
        text = np.tile(np.concatenate(parts), rng.integers(1, 4))
        text[rng.integers(0, len(text), rng.integers(0, 3))] = 9
        texts.append(text)
    for text in texts:
        assert repeats.find_runs(text, min_length) == runs_by_trying_all(text.tolist(), min_length)


def test_long_repeats_take_no_longer_than_their_length():
    same = np.zeros(40_000, dtype=np.int64)
    assert repeats.find_runs(same) == [(0, 40_000, 1)]
    same[20_000] = 1
    assert repeats.find_runs(same) == [(0, 20_000, 1), (20_001, 19_999, 1)]


def test_report_and_collapsed_texts(make_docs, odd_rows):
    # Made-up texts that repeat a phrase.
    more = [(20, "start " + "buy this now " * 5 + "end"), (21, "a b\n" * 6), (21, "a b\n" * 6), (22, "x" * 9 + " y" * 12)]
    docs = make_docs(odd_rows + more, runs=1, collapsed="x", doc="y")
    rows = repeats.repeats_report(docs).collect()
    assert len(rows) == len(odd_rows + more)
    by_id = {r.doc_id: r for r in rows}
    for i, text in odd_rows[:4] + odd_rows[5:6] + odd_rows[-1:] + more:
        words = (text or "").encode().split()
        numbers = {w: k for k, w in enumerate(dict.fromkeys(words))}
        runs = runs_by_trying_all([numbers[w] for w in words]) if len(words) < 1_000 else \
            repeats.find_runs(np.array([numbers[w] for w in words]))
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        text = b" ".join(w for k, w in enumerate(words) if k not in dropped)
        r = by_id[i]
        assert r.n_runs == len(runs)
        assert r.collapsed_sha256 == hashlib.sha256(text).hexdigest()
        assert r.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        longest = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=(None,) * 3)
        assert (r.start, r.length, r.period) == longest
        assert r.exponent_milli == (1000 * r.length // r.period if runs else None)
    assert (by_id[20].start, by_id[20].length, by_id[20].period, by_id[20].exponent_milli) == (1, 15, 3, 5000)
    assert repeats.repeats_report(docs.limit(0)).count() == 0
    carried = repeats.collapse_repeats(docs.where("doc_id = 20"), carried=["doc_id", "lang"]).first()
    assert carried.collapsed == "start buy this now end" and carried.doc.asDict() == {"doc_id": 20, "lang": None}
