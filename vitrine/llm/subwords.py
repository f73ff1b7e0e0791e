"""Varied subword segmentations: byte-pair merges of a SentencePiece model, some of them skipped."""

from __future__ import annotations

import sys
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vitrine.llm.texts import map_texts, sliced, utf8

SPACE = "▁"  # how the model writes a space
# Words up to this length are merged together, one merge a round; longer ones each with a heap.
ROUNDS = 64
# Levels on which words that skip the same merges share a segmentation; what is left is cut one by one.
SHARED_LEVELS = 2
# Text segmented at once; merging takes some hundred times as much memory.
TOKENISED_BYTES = 1 << 20
_NEVER = np.iinfo(np.int64).max


class NumberTable:
    """Values of distinct whole numbers of at least 0, found in an array of hashed slots."""

    def __init__(self, numbers: np.ndarray, values: np.ndarray):
        self.last = (4 << len(numbers).bit_length()) - 1  # at least three of four slots stay free
        self.numbers, self.values = np.full(self.last + 1, -1), np.full(self.last + 1, -1)
        slot = self.slot_of(numbers)
        while len(numbers):
            _, winners = np.unique(slot, return_index=True)
            winners = winners[self.numbers[slot[winners]] < 0]
            self.numbers[slot[winners]], self.values[slot[winners]] = numbers[winners], values[winners]
            numbers, values, slot = (np.delete(x, winners) for x in (numbers, values, slot))
            slot = (slot + 1) & self.last

    def slot_of(self, numbers: np.ndarray) -> np.ndarray:
        return (numbers * 0x9E3779B1 >> 15) & self.last

    def get(self, numbers: np.ndarray) -> np.ndarray:
        """The value of each number, or -1; numbers below 0 have none."""
        slot = self.slot_of(numbers)
        there = self.numbers[slot]
        found = np.where(there == numbers, self.values[slot], -1)
        open_ = np.flatnonzero((there != numbers) & (there >= 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & self.last
            there = self.numbers[slot[open_]]
            hit = there == numbers[open_]
            found[open_[hit]] = self.values[slot[open_[hit]]]
            open_ = open_[~hit & (there >= 0)]
        return found


class MergeModel:
    """The vocabulary of a model file as arrays: which symbols merge into which piece, and how early."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=model_file)
        size = model.vocab_size()
        pieces = {model.id_to_piece(k): k for k in range(size)
                  if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k))}
        self.first_byte = model.piece_to_id("<0x00>")
        self.surface = [b""] * size
        for piece, k in pieces.items():
            self.surface[k] = piece.replace(SPACE, " ").encode()
        for byte in range(256):
            self.surface[self.first_byte + byte] = bytes([byte])
        self.surface = pa.array(self.surface, pa.large_binary())
        self.ranked = np.array([-model.get_score(k) for k in range(size)]).argsort(kind="stable")  # best piece first
        self.order = self.ranked.argsort()

        spelled = {piece.replace(SPACE, " "): k for piece, k in pieces.items()}
        letters = {ord(piece): k for piece, k in spelled.items() if len(piece) == 1}
        self.letter_ids = np.full(sys.maxunicode + 1, -1)
        self.letter_ids[list(letters)] = list(letters.values())
        beside = np.array(sorted({ord(p[i]) << 21 | ord(p[i + 1]) for p in spelled for i in range(len(p) - 1)}))
        self.beside = NumberTable(beside, np.ones(len(beside), dtype=np.int64))
        merges = {spelled[p[:i]] * size + spelled[p[i:]]: k for p, k in spelled.items()
                  for i in range(1, len(p)) if p[:i] in spelled and p[i:] in spelled}
        self.size, self.merges = size, NumberTable(np.array(list(merges)), np.array(list(merges.values())))

    def may_join(self, letters: np.ndarray) -> np.ndarray:
        """Whether each letter but the first stands beside the one before it in any piece."""
        return self.beside.get(letters[:-1] << 21 | letters[1:]) > 0

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that two symbols merge into, or -1."""
        return self.merges.get(np.where((left < 0) | (right < 0), -1, left * self.size + right))


@lru_cache(maxsize=1)
def merge_model(model_file: str) -> MergeModel:
    """Loaded once for each Python worker."""
    return MergeModel(model_file)


def _mixed(x: np.ndarray) -> np.ndarray:
    """64 well-mixed bits of each number."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def skipped(keys: np.ndarray, merges: np.ndarray, dropout: float) -> np.ndarray:
    """Whether the words with these keys skip these merges (a place and a piece, as one number)."""
    skip_below = np.uint64(min(int(dropout * 2.0 ** 64), (1 << 64) - 1))
    return _mixed(keys + _mixed(merges.astype(np.uint64))) < skip_below


def _merge_by_heap(model: MergeModel, symbols: np.ndarray, ranks: np.ndarray, start: int, word: int, width: int,
                   candidates) -> tuple[np.ndarray, np.ndarray]:
    """Places and pieces of one long word; its time grows in proportion to its length, nearly."""
    symbol, rank, size = symbols.tolist(), ranks.tolist(), len(symbols)
    before, after = list(range(-1, size - 1)), list(range(1, size + 1))
    agenda = [r for r in rank if r < _NEVER]
    heapify(agenda)
    while agenda:
        best = heappop(agenda)
        a = best % width - start
        if rank[a] != best:  # one of the two symbols has merged since
            continue
        gone, symbol[a] = after[a], int(model.ranked[best // width])
        after[a], rank[a], rank[gone], symbol[gone] = after[gone], _NEVER, _NEVER, None
        if after[a] < size:
            before[after[a]] = a
        pairs = [i for i in (before[a], a) if i >= 0 and after[i] < size]
        if not pairs:
            continue
        new = candidates(np.array([symbol[i] for i in pairs]), np.array([symbol[after[i]] for i in pairs]),
                         np.full(len(pairs), word), np.array(pairs) + start)
        for i, r in zip(pairs, new.tolist()):
            rank[i] = r
            if r < _NEVER:
                heappush(agenda, r)
    left = [i for i in range(size) if symbol[i] is not None]
    return np.array(left) + start, np.array([symbol[i] for i in left])


def segment(model: MergeModel, letters: np.ndarray, first: np.ndarray, keys: np.ndarray, dropout: float,
            seen: list) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words, one after another, and the n + 1 places where words begin and end.

    ``letters`` holds the code points of the words, which begin at ``first``. All words take
    their best merge at once, round by round, until none is left. A candidate merge is
    skipped for good if the hash of the word's key, the place of its first character and
    the piece says so. Characters outside the vocabulary become bytes, and so does the
    model's own sign for a space where a text holds it. ``seen`` collects the candidates,
    as arrays of words and of merges.
    """
    symbol = model.letter_ids[letters]
    length = np.diff(first, append=len(letters))
    word, place = np.repeat(np.arange(len(first)), length), np.arange(len(letters))

    def candidates(left, right, word, place):
        piece = model.merge_of(left, right)
        merge, valid = (place - first[word]) * model.size + piece, piece >= 0
        seen.append((word[valid], merge[valid]))
        if dropout:
            valid &= ~skipped(keys[word], merge, dropout)
        return np.where(valid, model.order[piece] * len(letters) + place, _NEVER)

    rank = np.full(len(symbol), _NEVER)
    inside = np.flatnonzero(word[1:] == word[:-1])
    rank[inside] = candidates(symbol[inside], symbol[inside + 1], word[inside], place[inside])
    done = []
    for w in np.flatnonzero(length > ROUNDS).tolist():
        own = slice(first[w], first[w] + length[w])
        done.append(_merge_by_heap(model, symbol[own], rank[own], int(first[w]), w, len(letters), candidates))
    short = length[word] <= ROUNDS
    symbol, word, place, rank = symbol[short], word[short], place[short], rank[short]
    while len(symbol):
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        best = np.minimum.reduceat(rank, starts)
        active = np.repeat(best < _NEVER, np.diff(starts, append=len(symbol)))
        done.append((place[~active], symbol[~active]))
        best = np.repeat(best, np.diff(starts, append=len(symbol)))[active]
        symbol, word, place, rank = symbol[active], word[active], place[active], rank[active]
        left = np.flatnonzero(rank == best)
        if not len(left):
            break
        symbol[left] = model.merge_of(symbol[left], symbol[left + 1])
        keep = np.ones(len(symbol), dtype=bool)
        keep[left + 1] = False
        left -= np.arange(len(left))  # one symbol before each of the others has gone
        symbol, word, place, rank = symbol[keep], word[keep], place[keep], rank[keep]
        for pair in (left, left[left > 0] - 1):  # only pairs with a new symbol change
            inside = pair[pair < len(symbol) - 1]
            rank[pair] = _NEVER
            same = inside[word[inside] == word[inside + 1]]
            rank[same] = candidates(symbol[same], symbol[same + 1], word[same], place[same])

    place, symbol = (np.concatenate(x) for x in zip(*done)) if done else (place, symbol)
    order = np.argsort(place)
    place, symbol = place[order], symbol[order]
    unknown = np.flatnonzero(symbol < 0)
    as_bytes = [chr(c).encode() for c in letters[place[unknown]].tolist()]
    width = np.ones(len(symbol), dtype=np.int64)
    width[unknown] = [len(b) for b in as_bytes]
    ids = np.repeat(symbol, width)
    ids[ids < 0] = np.frombuffer(b"".join(as_bytes), dtype=np.uint8).astype(np.int64) + model.first_byte
    return ids, np.r_[0, np.cumsum(width)][np.searchsorted(place, np.r_[first, len(letters)])]


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one range after another."""
    return np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of all texts, the number of each word in them, and the words in each text.

    A word begins with the spaces before it; the model adds one space before a text.
    """
    data, ends = utf8(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")))
    begins = data == ord(" ")
    begins[1:] &= data[:-1] != ord(" ")
    begins[ends[:-1][np.diff(ends) > 0]] = True
    begins = np.flatnonzero(begins)
    words = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(np.r_[begins, len(data)]), pa.py_buffer(data))
    coded = words.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy().astype(np.int64), np.diff(np.searchsorted(begins, ends))


def encode_texts(model: MergeModel, texts: pa.Array, keys: np.ndarray, seed: int, dropout: float) -> pa.Array:
    """Piece ids of every text, as lists; merges are skipped by the text's key and the word's place in it.

    A word's segmentation follows from which of the merges tried in it are skipped. Each
    distinct word is segmented once without skipping. Occurrences that skip any merge
    tried there are grouped by what they skip, and one of each group is segmented with
    its own skips. That may try new merges; occurrences that decide on these as it did
    share its result, and the others are grouped again.
    """
    spelled, code, count = split_words(texts)
    letters = np.frombuffer("".join(spelled.to_pylist()).encode("utf-32-le"), dtype="<u4").astype(np.int64)
    length = pc.utf8_length(spelled).to_numpy().astype(np.int64)

    # Words are cut where no piece holds both letters, so no merge can reach across. A part is what is merged.
    word_first, cut = np.cumsum(length) - length, np.ones(len(letters), dtype=bool)
    cut[1:] = ~model.may_join(letters)
    cut[word_first] = True
    first = np.flatnonzero(cut)
    size, part_of = np.diff(first, append=len(letters)), np.searchsorted(first, word_first)
    parts = np.diff(part_of, append=len(first))
    part = _ranges(part_of[code], parts[code])  # of every word in the texts, in order
    of_text = np.r_[0, np.cumsum(parts[code])][np.r_[0, np.cumsum(count)]]
    place = _ranges(np.zeros(len(count), dtype=np.int64), np.diff(of_text))
    key = _mixed(np.repeat(keys.astype(np.uint64), np.diff(of_text)) + _mixed((place + (seed << 40)).astype(np.uint64)))

    seen, own_key = [], np.zeros(len(first), dtype=np.uint64)
    results = [segment(model, letters, first, own_key, 0.0, seen)]
    cut_as, known = part.copy(), 0  # which result each occurrence takes; results of earlier levels
    open_, skips = np.arange(len(part) if dropout else 0), False
    for level in range(SHARED_LEVELS + 1):
        tried, merges = (np.concatenate(x) for x in zip(*seen))
        merges, n_tried = merges[np.argsort(tried, kind="stable")], np.bincount(tried, minlength=len(own_key))
        from_tried = np.cumsum(n_tried) - n_tried
        model_of = cut_as[open_] - known
        n = n_tried[model_of]
        which, merge_at = np.repeat(open_, n), _ranges(from_tried[model_of], n)
        mine = skipped(key[which], merges[merge_at], dropout)
        theirs = skips and skipped(np.repeat(own_key, n_tried), merges, dropout)[merge_at]
        ends = np.r_[0, np.cumsum(n)]
        differ = np.diff(np.r_[0, np.cumsum(mine != theirs)][ends]) > 0
        signs = np.cumsum(np.r_[np.uint64(0), np.where(mine, _mixed(merges[merge_at].astype(np.uint64)), np.uint64(0))])
        open_, model_of, sign = open_[differ], model_of[differ], np.diff(signs[ends])[differ]
        if not len(open_):
            break
        if level == SHARED_LEVELS - 1:
            sign = np.arange(len(open_))
        order = np.lexsort((sign, model_of))
        new = np.diff(model_of[order], prepend=-1) != 0
        new[1:] |= sign[order][1:] != sign[order][:-1]
        chosen = open_[order[new]]
        known += len(own_key)
        cut_as[open_[order]] = known + np.cumsum(new) - 1
        own_key, seen, skips = key[chosen], [], True
        alone = part[chosen]
        results.append(segment(model, letters[_ranges(first[alone], size[alone])], np.cumsum(size[alone]) - size[alone],
                               own_key, dropout, seen))

    offsets = np.cumsum([0] + [len(ids) for ids, _ in results])
    pieces = pa.LargeListArray.from_arrays(
        pa.array(np.r_[0, np.concatenate([ends[1:] + o for (_, ends), o in zip(results, offsets)])]),
        pa.array(np.concatenate([ids for ids, _ in results]), pa.int32())).take(pa.array(cut_as))
    return pa.ListArray.from_arrays(pa.array(pieces.offsets.to_numpy()[of_text], pa.int32()), pieces.values)


def decode_ids(model: MergeModel, ids: pa.Array) -> list[str]:
    """The text of every list of piece ids."""
    _, ends, data = model.surface.take(ids.flatten()).buffers()
    ends = np.frombuffer(ends, dtype=np.int64)[np.r_[0, np.cumsum(ids.value_lengths().to_numpy())]].tolist()
    data = memoryview(data) if data is not None else b""
    return [bytes(data[a + 1:b]).decode() for a, b in zip(ends, ends[1:])]  # the first byte is the added space


def encode_pieces(docs: DataFrame, model_file: str, seed: int = 0, dropout: float = 0.1,
                  carried: list[str] | None = None) -> DataFrame:
    """``ids`` of every document: byte-pair merges in which candidates are skipped at the rate ``dropout``.

    The same seed always gives the same ids, whatever the partitioning. Another seed gives
    another segmentation, and every word of every document is cut on its own, by the
    document's id and text and the word's place. Every segmentation decodes to the exact
    text. With ``dropout`` 0 the ids are the model's own; only the sign that the model
    writes for a space becomes bytes where a text holds it, so that it can be told apart.
    NULL and empty texts have no ids. The ``carried`` columns, doc_id among them, are in ``doc``.
    """
    def encode(batches):
        model = merge_model(model_file)
        for batch in sliced(batches, max_bytes=TOKENISED_BYTES):
            texts = batch.column("text")
            keys = np.array([xxhash.xxh3_64_intdigest(f"{i} {t}") for i, t in zip(
                batch.column("doc").field("doc_id").to_pylist(), texts.to_pylist())], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), encode_texts(model, texts, keys, seed, dropout)],
                                             names=["doc", "ids"])

    return map_texts(docs, encode, "ids array<int>", carried)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text of ``ids``; all other columns are kept."""
    def decode(batches):
        model = merge_model(model_file)
        for batch in batches:
            for start in range(0, len(batch), 1_000):
                part = batch.slice(start, 1_000)
                texts = pa.array(decode_ids(model, part.column("ids")), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*part.schema.names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField("decoded", StringType())]))


def segmentation_report(docs: DataFrame, model_file: str, seed: int = 0, dropout: float = 0.1) -> DataFrame:
    """Per document: its piece ids, how many there are, and whether they decode to the exact text."""
    encoded = encode_pieces(docs, model_file, seed, dropout, carried=["doc_id", "text"])
    same = F.col("decoded") == F.coalesce("doc.text", F.lit(""))
    return decode_pieces(encoded, model_file).select("doc.doc_id", F.size("ids").alias("n_pieces"), "ids",
                                                     same.alias("lossless"))
