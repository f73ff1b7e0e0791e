"""Operators across documents: packing, segmenting, grouping and scoring, against brute force."""

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from vitrine.llm import bins, components, packing, passages, simhash, subwords, tokens, toxicity, vectors

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not Path(TOKENIZERS, "byte_bpe_50k.json").exists(),
                                      reason="TOKENIZER_DIR names no tokenizer files")


def smallest_reachable(nodes, pairs):
    up = {n: n for n in nodes}

    def find(x):
        while up[x] != x:
            up[x] = up[up[x]]
            x = up[x]
        return x
    for a, b in pairs:
        a, b = find(a), find(b)
        up[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


# Packing

@pytest.mark.parametrize("low, high", [(1, 100), (20, 45), (15, 55), (34, 35), (100, 101)])
def test_bins_hold_all_pieces_within_capacity(low, high):
    sizes = np.random.default_rng(low).integers(low, high, 400)
    placed = bins.pack(sizes, 100)
    fills = np.bincount(placed, weights=sizes)
    assert fills.max() <= 100
    plain = bins.best_fit_decreasing(sizes, 100)
    assert (fills > 0).sum() <= plain.max() + 1


def test_exchange_empties_a_bin_that_moves_alone_cannot():
    # 6+3 and 5+4 leave no room for the 2; exchanging the 3 for the 4 makes it.
    sizes = np.array([6, 3, 5, 4, 2])
    search = bins._Search(sizes, np.array([0, 0, 1, 1, 2]), 10)
    while search.improve():
        pass
    assert sorted(search.fills) == [0, 10, 10]
    assert np.bincount(search.bins, weights=sizes, minlength=3).tolist() == search.fills.tolist()
    assert len(bins.pack(np.zeros(0, dtype=int), 10)) == 0


def fewest_bins(sizes, capacity):
    """By trying every way to place the pieces."""
    def place(rest, fills):
        nonlocal best
        if len(fills) >= best:
            return
        if not rest:
            best = len(fills)
            return
        for fill in {f for f in fills if f + rest[0] <= capacity}:
            others = list(fills)
            others.remove(fill)
            place(rest[1:], [*others, fill + rest[0]])
        place(rest[1:], [*fills, rest[0]])
    best = len(sizes) + 1
    place(sorted(sizes, reverse=True), [])
    return best


def test_search_packs_better_than_best_fit():
    rng = np.random.default_rng(0)
    over = {"best fit": 0, "search": 0}
    for _ in range(150):
        capacity = int(rng.integers(10, 40))
        sizes = rng.integers(1, capacity * 2 // 3 + 1, rng.integers(6, 11))
        fewest = fewest_bins(sizes.tolist(), capacity)
        over["best fit"] += len(set(bins.best_fit_decreasing(sizes, capacity))) - fewest
        over["search"] += len(set(bins.pack(sizes, capacity))) - fewest
    assert over["search"] < over["best fit"] and over["search"] <= 1
    sizes = rng.integers(400, 900, 5_000)
    assert len(set(bins.pack(sizes, 2048))) < len(set(bins.best_fit_decreasing(sizes, 2048)))


@needs_tokenizers
def test_packed_sequences(make_docs, odd_rows, corpus):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    library.encode_special_tokens = True
    some = [(1_000 + i, t) for i, t in list(corpus[1].items())[:60]]
    docs = make_docs(odd_rows + some, piece=1, sequence_id="x")
    rows = packing.packing_report(docs, 256, TOKENIZERS).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in some + [(1, ""), (2, ""), (5, dict(odd_rows)[5]), (6, dict(odd_rows)[6])]:
        ids = np.array(library.encode(text, add_special_tokens=False).ids + [0], dtype="<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
        assert sum(r.length for r in own) == len(ids) and all(r.length == 256 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own)
    assert len(pieces[4]) == 2 and len(pieces[None]) == 2  # repeated rows and rows without an id stay
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0] + [n for _, n in places])[:-1].tolist()
        assert sum(n for _, n in places) <= 256
    assert len(sequences) <= -(-sum(r.length for r in rows) // 256) + 1
    assert packing.packing_report(make_docs(odd_rows).limit(0), 256, TOKENIZERS).count() == 0


@needs_tokenizers
def test_sequences_hold_the_texts(make_docs, corpus):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    some = dict(list(corpus[1].items())[:60])
    pieces = defaultdict(dict)
    for row in packing.pack_documents(make_docs(some.items()), 256, TOKENIZERS).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == sum(p.length for p in row.pieces) <= 256
        for p in row.pieces:
            pieces[p.doc_id][p.piece] = ids[p.offset:p.offset + p.length]
    whole = {i: [x for k in sorted(own) for x in own[k]] for i, own in pieces.items()}
    assert {i: library.decode(ids[:-1]) for i, ids in whole.items()} == some


@needs_tokenizers
def test_token_ids_are_the_librarys():
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    library.encode_special_tokens = True
    odd = ["", " ", "  a", "a  b   c", "\n\n x\t\ty  ", "it's  l'eau x　 y\x1cz\x85 q", "a" * 3000 + " b", "\r\n\r\n z",
           "<|endoftext|> a", "a ", " a", "\na b", "\n\na\n", "x\n\n", "x\x1c y", "don't we'll"]
    got = tokens.ByteTokenizer(TOKENIZERS).encode(pa.array(["left out", *odd]).slice(1))
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == \
        [library.encode(x, add_special_tokens=False).ids for x in odd]


# Subwords

@needs_tokenizers
def test_segmentations_vary_and_decode_exactly(corpus):
    from sentencepiece import SentencePieceProcessor
    model_file = f"{TOKENIZERS}/piece_bpe_32k.model"
    model = subwords.MergeModel(model_file)
    texts = ["", " ", "a ", "x▁y ▁", "日本語 ☃ \U0001F600", "a" * 200, "é" * 70 + "\n", *list(corpus[1].values())[:100]]
    arrow, keys = pa.array(texts), np.arange(len(texts), dtype=np.uint64)
    runs = [subwords.encode_texts(model, arrow, keys, seed, rate) for seed, rate in ((1, 0.1), (1, 0.1), (2, 0.1), (1, 1.0))]
    assert all(subwords.decode_ids(model, ids) == texts for ids in runs)
    assert runs[0].equals(runs[1]) and not runs[0].equals(runs[2])
    assert len(runs[3].flatten()) > len(runs[0].flatten())
    plain = subwords.encode_texts(model, arrow[7:], keys[7:], 1, 0.0).to_pylist()
    assert plain == SentencePieceProcessor(model_file=model_file).encode(texts[7:])


@needs_tokenizers
def test_plain_segmentation_is_the_models_own():
    """Made-up texts: runs of spaces, an address, text without spaces, long words."""
    from sentencepiece import SentencePieceProcessor
    model_file = f"{TOKENIZERS}/piece_bpe_32k.model"
    texts = ["a  b   c    indented", "  two before and after  ", " " * 40 + "x", "https://example.org/" + "path7/" * 32,
             "今天天气很好我们去公园玩吧" * 30, "a" * 5_000 + " b", "x\n\ty"]
    ids = subwords.encode_texts(subwords.MergeModel(model_file), pa.array(texts), np.zeros(len(texts), np.uint64), 1, 0.0)
    assert ids.to_pylist() == SentencePieceProcessor(model_file=model_file).encode(texts)


@needs_tokenizers
def test_shared_segmentations_equal_those_of_single_words(corpus, monkeypatch):
    """One word after another, one merge after another, with the same skips."""
    model = subwords.merge_model(f"{TOKENIZERS}/piece_bpe_32k.model")
    dropout = 0.2

    def merged(letters, key):
        symbols = [(i, int(k)) for i, k in enumerate(model.letter_ids[letters])]
        while True:
            best = None
            for i, ((at, left), (_, right)) in enumerate(zip(symbols, symbols[1:])):
                piece = int(model.merge_of(np.array([left]), np.array([right]))[0])
                if piece >= 0 and not subwords.skipped(key, np.array([at * model.size + piece]), dropout)[0]:
                    best = min(best or (model.size, 0, 0), (int(model.order[piece]), i, piece))
            if best is None:
                return [k for _, k in symbols]
            symbols[best[1]:best[1] + 2] = [(symbols[best[1]][0], best[2])]

    calls = []
    real = subwords.segment

    def watched(model, letters, first, keys, rate, seen):
        ids, ends = real(model, letters, first, keys, rate, seen)
        if rate:
            calls.append((letters, first, keys, ids, ends))
        return ids, ends

    texts = pa.array([*list(corpus[1].values())[:12], "internationalisation " * 50, "ab" * 90])
    keys = np.arange(len(texts), dtype=np.uint64)
    shared = subwords.encode_texts(model, texts, keys, 1, dropout)
    monkeypatch.setattr(subwords, "SHARED_LEVELS", 1)  # every word that skips a merge is cut on its own
    monkeypatch.setattr(subwords, "segment", watched)
    assert subwords.encode_texts(model, texts, keys, 1, dropout).equals(shared)
    letters, first, own, ids, ends = calls[0]
    for w in [*range(0, len(first), max(len(first) // 300, 1)), len(first) - 1]:
        word = letters[first[w]:first[w + 1] if w + 1 < len(first) else None]
        if (model.letter_ids[word] >= 0).all():
            assert ids[ends[w]:ends[w + 1]].tolist() == merged(word, own[w:w + 1])


@needs_tokenizers
def test_each_occurrence_of_a_word_is_cut_on_its_own(make_docs):
    docs = make_docs([(i, "international " * 200) for i in range(3)])
    rows = subwords.encode_pieces(docs, f"{TOKENIZERS}/piece_bpe_32k.model", seed=1, dropout=0.1).collect()
    assert len({tuple(r.ids) for r in rows}) == 3
    model = subwords.merge_model(f"{TOKENIZERS}/piece_bpe_32k.model")
    spelled = [[model.surface[k].as_py() for k in r.ids] for r in rows]
    cuts = ["|".join(p.decode() for p in pieces).split("| ") for pieces in spelled]
    assert all(len(set(words)) > 10 for words in cuts)
    plain = max(set(cuts[0]), key=cuts[0].count)
    assert 0.1 < np.mean([word == plain for words in cuts for word in words]) < 0.9


@needs_tokenizers
def test_segmentation_of_odd_rows(make_docs, odd_rows):
    docs = make_docs(odd_rows, ids=1, decoded=2)
    rows = subwords.segmentation_report(docs, f"{TOKENIZERS}/piece_bpe_32k.model").collect()
    assert len(rows) == len(odd_rows) and all(r.lossless for r in rows)
    assert {r.n_pieces for r in rows if r.doc_id in (1, 2)} == {0}


# Components and fingerprints

@pytest.mark.parametrize("shape", ["chain", "star", "random", "none"])
def test_components(spark, shape):
    rng = random.Random(3)
    nodes = list(range(300))
    pairs = {"chain": [(k, k + 1) for k in range(200)], "star": [(250, k) for k in range(0, 240, 2)],
             "random": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(180)], "none": []}[shape]
    links = spark.createDataFrame(pairs, "a bigint, b bigint")
    table = spark.createDataFrame([(n, n) for n in nodes], "node bigint, value bigint")
    got = {r.node: r.component for r in components.label_components(table, links).collect()}
    assert got == smallest_reachable(nodes, pairs)
    roots = components.local_roots(300, *np.array(pairs, dtype=int).reshape(-1, 2).T)
    assert roots.tolist() == [got[n] for n in nodes]


def plain_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_brute_force(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    prints = {r.doc_id: plain_fingerprint(r.text or "") for r in docs.collect()}
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    want = smallest_reachable(prints, near)
    got = simhash.simhash_report(docs).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got} == {i: (prints[i], want[i]) for i in prints}
    assert near
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


@pytest.mark.parametrize("bucket", [1_000, 5])
def test_no_near_fingerprint_is_missed(spark, monkeypatch, bucket):
    """Also when most buckets are too large and must be split by further masks."""
    monkeypatch.setattr(simhash, "BUCKET_FINGERPRINTS", bucket)
    rng = random.Random(1)
    prints = {0, (1 << 64) - 1}
    for centre in (rng.getrandbits(64), rng.getrandbits(64)):
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(60)}
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    links = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint"), 3).collect()
    assert smallest_reachable(signed, links) == smallest_reachable(signed, near)


@pytest.mark.parametrize("radius, level", [(1, 0), (2, 1), (3, 0), (3, 2)])
def test_masks_cover_every_choice_of_bits(radius, level):
    masks, rng = simhash.covering_masks(radius, level), random.Random(9)
    for _ in range(2_000):
        changed = sum(1 << b for b in rng.sample(range(64), radius))
        assert any(m & changed == 0 for m in masks)


def test_near_duplicates_of_odd_rows(make_docs, odd_rows):
    docs = make_docs([*odd_rows, (None, "No id at all")], id=1, component="x", doc=2)
    report = simhash.simhash_report(docs).collect()
    assert len(report) == len(odd_rows) + 1
    assert {r.component_id for r in report if r.doc_id in (1, 2, 3)} == {1}
    kept = sorted((r.doc_id or 0, r.text) for r in simhash.drop_near_duplicates(docs).collect() if r.doc_id != 5)
    assert kept == [(0, "No id at all"), (1, None), (4, "Plain text here"), (6, dict(odd_rows)[6])]
    assert simhash.simhash_report(docs.limit(0)).count() == 0


# Passages

def test_shared_passages(make_docs, odd_rows):
    rng = random.Random(5)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefghijklmnoprstuvé", k=rng.randint(2, 9))) for _ in range(n))
    shared = prose(70)
    rows = [(100 + k, prose(80 + 7 * k) + " " + (shared if k < 4 else "") + prose(60)) for k in range(8)]
    found = passages.shared_passages(make_docs([*rows, *odd_rows], start=1, chunks="x")).collect()
    assert {r.doc_id for r in found} == {100, 101, 102, 103} and {r.first_doc_id for r in found} == {100}
    texts = dict(rows)
    assert all(texts[r.doc_id][r.start:r.start + r.length].strip() in shared for r in found)
    kept = {r.doc_id: r.text for r in passages.drop_shared_passages(make_docs(rows, spans=1)).collect()}
    assert kept[100] == texts[100] and kept[107] == texts[107]
    assert len(kept[101]) < len(texts[101]) - passages.MIN_PASSAGE
    assert passages.shared_passages(make_docs(rows).limit(0)).count() == 0


def test_every_passage_is_kept_once(make_docs):
    rng = random.Random(6)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefghijklmnoprstuv", k=rng.randint(2, 9))) for _ in range(n))
    x, y = prose(150), prose(150)
    rows = [(3, f"{prose(40)} {x} {prose(40)}"), (5, f"{prose(40)} {x} {y} {prose(40)}"), (9, f"{prose(40)} {y} {prose(40)}")]
    kept = {r.doc_id: r.text for r in passages.drop_shared_passages(make_docs(rows)).collect()}
    assert x in kept[3] and y in kept[5]
    assert x[200:-200] not in kept[5] and y[200:-200] not in kept[9]


def test_chunks_do_not_depend_on_texts_before():
    rng = np.random.default_rng(2)
    text = rng.integers(97, 120, 5_000).astype(np.uint8)
    alone, _ = passages.chunk_ends(text, np.array([0, len(text)]))
    for n in (1, 17, 900):
        both, counts = passages.chunk_ends(np.r_[rng.integers(97, 120, n).astype(np.uint8), text], np.array([0, n, n + len(text)]))
        assert [x - n for x in both[counts[0]:]] == alone


# Vectors

def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "INTERVAL", 32)
    monkeypatch.setattr(vectors, "SUB_INTERVAL", 8)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    rows = [(centres[k % 12] + rng.normal(size=16) * rng.choice([0.05, 0.2, 1.0])).astype(np.float32) for k in range(400)]
    rows += [rows[0]] * 30 + [rows[1] * 2]
    odd = [None, [0.0] * 16, [1.0] * 15 + [None], [float("nan")] * 16, [float("inf")] + [0.0] * 15]
    table = [(k, None if r is None else [x if x is None else float(x) for x in r]) for k, r in enumerate([*rows, *odd])]
    got = vectors.link_vectors(spark.createDataFrame(table, "vec_id bigint, embedding array<float>")).collect()
    unit = np.array(rows, dtype=float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    want = smallest_reachable(range(len(table)), zip(*np.nonzero(linked)))
    count = np.r_[linked.sum(axis=1), np.zeros(len(odd), dtype=int)]
    assert sorted(map(tuple, got)) == [(k, count[k], want[k], want[k] == k) for k in range(len(table))]


def test_intervals_are_sent_to_few_tiles(spark):
    n = 320  # intervals, all near each other: 51,360 pairs
    pairs = spark.range(n * n).selectExpr("id DIV 320 AS a", "id % 320 AS b").where("a <= b")
    tiles = vectors.tiled(pairs, n)
    assert tiles.count() == n * (n + 1) // 2
    sent = tiles.selectExpr("tile", "explode(array(a, b)) AS at").distinct().count()
    assert sent == n * 10  # once to each of ten tiles


def test_vectors_that_link_with_nothing(spark):
    table = spark.createDataFrame([(1, None), (2, [0.0, 0.0]), (2, [0.0, 0.0])], "vec_id bigint, embedding array<float>")
    assert sorted(map(tuple, vectors.link_vectors(table).collect())) == [(1, 0, 1, True), (2, 0, 2, True), (2, 0, 2, True)]
    assert vectors.link_vectors(table.limit(0)).count() == 0


# Toxicity

def test_toxicity_on_held_out_documents(spark):
    """Made-up corpus in two languages; one has an insult that no list knows."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    docs, labels = [], []
    for i in range(1_500):
        text, toxic = rng.choices(words, k=40), int(rng.random() < 0.15)
        if toxic:
            text[rng.randrange(40)] = rng.choice(["idiot", "scum"]) if i % 2 else "zorkw" + rng.choice("aeiou")
        docs.append((i, " ".join(text)))
        labels.append((i, toxic))
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    known = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    rows = toxicity.score_toxicity(table, known).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    right = [r.predicted == dict(labels)[r.doc_id] for r in rows if r.held_out]
    assert len(right) > 200 and np.mean(right) > 0.97
    # Labels of held-out documents change nothing.
    from pyspark.sql import functions as F
    turned = known.withColumn("toxic", F.when(toxicity.is_held_out(F.col("doc_id")), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    again = toxicity.score_toxicity(table, turned).collect()
    assert {r.doc_id: round(r.score, 9) for r in again} == {r.doc_id: round(r.score, 9) for r in rows}


def test_few_labels_in_a_large_corpus_all_count(spark, monkeypatch):
    """Made-up corpus of which one document in twenty has a label."""
    monkeypatch.setattr(toxicity, "TRAINING_ROWS", 300)
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    toxic = {i: int(i % 3 == 0) for i in range(6_000)}
    docs = [(i, " ".join(rng.choices(words, k=30) + ["zorkwa"] * toxic[i])) for i in toxic]
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, toxic[i]) for i in range(0, 6_000, 20)], "doc_id bigint, toxic int")
    known = toxicity.training_sample(table, labels).where("toxic IS NOT NULL").count()
    assert known == labels.where(~toxicity.is_held_out(labels.doc_id)).count()
    rows = toxicity.score_toxicity(table, labels).where("held_out").collect()
    assert np.mean([r.predicted == toxic[r.doc_id] for r in rows]) > 0.97


def test_toxicity_of_odd_rows(spark, make_docs, odd_rows):
    labels = spark.createDataFrame([(4, None, None), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    rows = toxicity.score_toxicity(make_docs(odd_rows, toxic=3, score="x"), labels).collect()
    assert len(rows) == len(odd_rows) and all(0 <= r.score < 0.5 and r.predicted == 0 for r in rows)


def test_texts_that_share_an_id_are_kept_apart(make_docs):
    rng = random.Random(8)
    shared, own = (" ".join(f"w{rng.randrange(5000)}" for _ in range(250)) for _ in range(2))
    rows = [(1, shared), (2, shared), (2, own), (3, own + " more"), (3, None)]
    kept = sorted((r.doc_id, r.text or "") for r in simhash.drop_near_duplicates(make_docs(rows)).collect())
    assert kept == sorted([(1, shared), (2, own), (3, "")])
    cut = [(r.doc_id, r.text or "") for r in passages.drop_shared_passages(make_docs(rows)).collect()]
    assert (2, own) in cut and (2, shared) in cut


def test_training_sample_is_bounded_without_ids(spark, make_docs, monkeypatch):
    monkeypatch.setattr(toxicity, "TRAINING_ROWS", 50)
    docs = make_docs([(None, f"text {k}") for k in range(3_000)])
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id bigint, quality int, toxic int")
    assert toxicity.training_sample(docs, labels).count() < 120
