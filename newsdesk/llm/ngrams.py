"""Hashed text features, computed with numpy for a whole block of texts at once.

A block is the UTF-8 bytes of some texts laid end to end, with the offsets at
which each text starts. Character n-grams are taken over bytes. Words are runs
without ASCII white space; a word pair is hashed by the difference of its
words' hashes, so every word that follows itself falls into one bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_POWERS = np.cumprod(np.full(64, 0x100000001B3, np.uint64), dtype=np.uint64)


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (bytes, offsets) blocks of whole texts, about ``block_bytes`` each; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Spread 64-bit hashes over ``buckets``, a power of two."""
    return ((hashes * _MIX) >> np.uint64(64 - (buckets.bit_length() - 1))).astype(np.int64)


def char_ngrams(data: np.ndarray, offsets: np.ndarray, n: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of every byte n-gram that lies inside one text."""
    if len(data) < n:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.full(len(data) - n + 1, n, np.uint64)
    for k in range(n):
        codes = (codes << np.uint64(8)) | data[k:len(data) - n + 1 + k]
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = owner[:len(codes)] == owner[n - 1:]
    return owner[:len(codes)][inside], _bucket(codes[inside], buckets)


def words_and_pairs(data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of every word and of every pair of neighbouring words in one text."""
    solid = ~_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = offsets[1:-1]
    edges = edges[edges < len(data)]
    begins[edges] |= solid[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    parts = _BYTE_CODES[data[starts[0]:]] * _POWERS[place & 63] * solid[starts[0]:]
    words = np.add.reduceat(parts, starts - starts[0])
    owner = np.searchsorted(offsets, starts, "right") - 1
    paired = owner[1:] == owner[:-1]
    pairs = (words[1:] - words[:-1])[paired] + np.uint64(1)
    return np.concatenate([owner, owner[1:][paired]]), _bucket(np.concatenate([words, pairs]), buckets)


def features(data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of all three-byte n-grams, words and word pairs of a block."""
    grams, words = char_ngrams(data, offsets, 3, buckets), words_and_pairs(data, offsets, buckets)
    return np.concatenate([grams[0], words[0]]), np.concatenate([grams[1], words[1]])


def mean_weight(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Mean weight of each text's features; 0 for a text without features."""
    owner, bucket = features(data, offsets, len(weights))
    texts = len(offsets) - 1
    total = np.bincount(owner, weights[bucket], texts)
    return total / np.maximum(np.bincount(owner, minlength=texts), 1)
