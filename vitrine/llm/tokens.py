"""Byte-level token ids of many texts at once, encoding each distinct word only once."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# How the byte-level vocabulary cuts text before merging bytes.
PIECE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space beside other white space; only there can a token reach over a space from the left.
_WHITE = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
SPACE_BESIDE_SPACE = f"{_WHITE} | {_WHITE}"


class ByteTokenizer:
    """Encodes texts with the byte-level vocabulary in a folder of tokenizer files."""

    def __init__(self, tokenizer_dir: str):
        import tiktoken
        with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.token_bytes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self.token_bytes[rank] = len(token)
        self._encode = tiktoken.Encoding("byte_bpe_50k", pat_str=PIECE_PATTERN, mergeable_ranks=ranks,
                                         special_tokens={}).encode_ordinary

    def ids(self, text: str) -> np.ndarray:
        return np.array(self._encode(text), dtype="<u4")

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of every text (no nulls), as little-endian unsigned 32-bit integers.

        Texts are cut before each space, where a new token always starts, and each
        distinct word is encoded once, in one call for all. The few texts with a space
        beside other white space are encoded whole.
        """
        whole = pc.match_substring_regex(texts, SPACE_BESIDE_SPACE)
        words = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        first = words.offsets.to_numpy()
        words = words.flatten()
        opening = np.zeros(len(words), dtype=bool)
        opening[first[:-1]] = True
        coded = pc.if_else(pa.array(opening), "", words).dictionary_encode()

        distinct = pa.LargeListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary)
        ids = self.ids(" " + pc.binary_join(distinct, " ")[0].as_py())
        word_ends = np.cumsum(pc.binary_length(coded.dictionary).to_numpy() + 1)
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), word_ends, side="right")
        openers = [self.ids(word) for word in words.take(pa.array(first[:-1])).to_pylist()]
        ends = np.concatenate([[0], ends, len(ids) + np.cumsum([len(x) for x in openers], dtype=np.int64)])

        at = coded.indices.to_numpy().astype(np.int64)
        at[first[:-1]] = np.arange(len(coded.dictionary), len(coded.dictionary) + len(texts))
        encoded = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(ends) - 1,
            [None, pa.py_buffer((4 * ends).astype(np.int64)), pa.py_buffer(np.concatenate([ids, *openers]))])
        _, ends, data = encoded.take(pa.array(at)).buffers()
        ends = np.frombuffer(ends, dtype=np.int64)[first].tolist()
        data = memoryview(data) if data is not None else b""
        out = [bytes(data[a:b]) for a, b in zip(ends, ends[1:])]
        for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)).tolist():
            out[i] = self.ids(texts[i].as_py()).tobytes()
        return out


@lru_cache(maxsize=1)
def byte_tokenizer(tokenizer_dir: str) -> ByteTokenizer:
    """Loaded once for each Python worker."""
    return ByteTokenizer(tokenizer_dir)
