"""Encoding of whole texts through a bounded cache of word encodings.

Subword tokenizers split a text before white space that follows other
characters, and between a letter and a stop or comma, and encode the parts on
their own. Most parts repeat, so each is encoded once and looked up from then
on, which gives the same ids as encoding the text in one go. Parts are found
and their ids laid out with numpy and Arrow for a block of texts at a time;
Python only sees the block's distinct parts.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from newsdesk.llm.ngrams import text_blocks

GENERATION = 400_000
LONGEST_KEPT = 100
BLOCK_BYTES = 1 << 22
ID_BYTES = 4
JOINED_PARTS = 100
WHITE_SPACE = b" \t\n\v\f\r"
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_LETTER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_STOP = np.isin(np.arange(256), list(b".,"))
#: Byte-level vocabularies write a white space byte as the character 256 places on.
_NO_SPACE = {256 + byte: None for byte in WHITE_SPACE}
_OTHER_SPACE = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in map(chr, range(0x3001)) if c.isspace() and c not in " \t\n\v\f\r") + "]"


class WordCache(dict):
    """A dict that computes missing values; it keeps the last ``limit`` to twice ``limit`` keys it was asked for."""

    def __init__(self, compute: Callable, limit: int = GENERATION):
        super().__init__()
        self._compute, self._limit, self._older = compute, limit, {}

    def __missing__(self, key):
        if len(self) >= self._limit:
            self._older = dict(self)
            self.clear()
        value = self._older.get(key)
        if value is None:
            value = self._compute(key)
        self[key] = value
        return value

    def look_up(self, keys: list, compute_all: Callable[[list], list]) -> list:
        """The values of distinct ``keys``; those that are unknown are computed in one call."""
        values = list(map(self.get, keys))
        missing = [place for place, value in enumerate(values) if value is None]
        if missing:
            if len(self) >= self._limit:
                self._older = dict(self)
                self.clear()
            known = self._older
            new = [keys[place] for place in missing if keys[place] not in known]
            computed = dict(zip(new, compute_all(new)))
            for place in missing:
                key = keys[place]
                self[key] = values[place] = computed[key] if key in computed else known[key]
        return values


class Encoder:
    """Texts to ids of one tokenizer file, without special tokens; their strings in a text are ordinary text."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._words = WordCache(lambda part: self._part_ids([part])[0])
        end = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        self._solid = np.zeros(self._tokenizer.get_vocab_size(), np.int64)
        for token, i in self._tokenizer.get_vocab().items():
            self._solid[i] = len(token.removesuffix(end).translate(_NO_SPACE))
        self._as_is = self._tokenizer.normalizer is None

    def _part_ids(self, parts: list[bytes]) -> list[bytes]:
        """The packed ids of each part.

        Encoding a few parts laid end to end is faster than encoding each, and
        gives the same ids when they begin with white space and end without. Each
        token's number of other bytes then tells where one part's ids end. If
        these don't add up, the parts are encoded one by one.
        """
        found: dict[bytes, bytes] = {}
        joined = [part for part in parts if part[0] in WHITE_SPACE and part[-1] not in WHITE_SPACE and (self._as_is or part.isascii())]
        groups = [joined[k:k + JOINED_PARTS] for k in range(0, len(joined), JOINED_PARTS)]
        for group, one in zip(groups, self._ids([b"".join(group) for group in groups])):
            ids = np.array(one, "<u4")
            reached = np.cumsum(self._solid[ids])
            ends = np.cumsum([len(part.translate(None, WHITE_SPACE)) for part in group])
            places = np.searchsorted(reached, ends)
            if len(ids) and places[-1] == len(ids) - 1 and (reached[places] == ends).all():
                packed, edges = ids.tobytes(), [0, *((places + 1) * ID_BYTES).tolist()]
                found.update(zip(group, map(packed.__getitem__, map(slice, edges, edges[1:]))))
        rest = [part for part in parts if part not in found]
        found.update((part, pack(f"<{len(ids)}I", *ids)) for part, ids in zip(rest, self._ids(rest)))
        return [found[part] for part in parts]

    def _ids(self, texts: list[bytes]) -> Iterator[list[int]]:
        # The fast variant leaves out character offsets, which nobody asks for here.
        return (one.ids for one in self._tokenizer.encode_batch_fast([text.decode() for text in texts], add_special_tokens=False))

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (ids, bounds) for blocks of ``texts``: text k of a block has the ids from bounds[k] to bounds[k + 1].

        ``end_id`` follows the ids of every text; a null text counts as empty.
        """
        first = 0
        for data, offsets in text_blocks(texts, BLOCK_BYTES):
            own = texts.slice(first, len(offsets) - 1)
            first += len(own)
            whole = pc.fill_null(pc.match_substring_regex(own, _OTHER_SPACE), False).to_numpy(zero_copy_only=False)
            yield self._encode_block(data, offsets, _part_starts(data, offsets, whole), end_id)

    def _encode_block(self, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        edges = np.append(starts, len(data))
        parts = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(data)]).dictionary_encode()
        distinct = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        if max(map(len, distinct), default=0) <= LONGEST_KEPT:
            known = self._words.look_up(distinct, self._part_ids)
        else:
            known = [self._words[part] if len(part) <= LONGEST_KEPT else self._part_ids([part])[0] for part in distinct]
        ids, bounds = lay_out(known, parts.indices.to_numpy(), np.searchsorted(starts, offsets))
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


def lay_out(known: list[bytes], index: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The packed ids ``known[k]`` of each k in ``index``, end to end, and where they stand for each of ``bounds`` in ``index``."""
    pool = np.frombuffer(b"".join(known), "<u4")
    sizes = np.fromiter(map(len, known), np.int64, len(known)) // ID_BYTES
    ends = np.concatenate([[0], np.cumsum(sizes[index])])
    shift = (np.cumsum(sizes) - sizes)[index] - ends[:-1]
    return pool[np.arange(ends[-1]) + np.repeat(shift, sizes[index])], ends[bounds]


def _part_starts(data: np.ndarray, offsets: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Where the parts of a block's texts start; the texts marked ``whole`` are one part each.

    Those hold white space beyond ASCII, which may join with ASCII white space.
    """
    space = _SPACE[data]
    begins = np.zeros(len(data), bool)
    begins[1:] = (space[1:] & ~space[:-1]) | (_STOP[data[1:]] & _LETTER[data[:-1]])
    for k in np.flatnonzero(whole):
        begins[offsets[k]:offsets[k + 1]] = False
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(begins)


def as_binary(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each text's ids as little-endian unsigned 32-bit integers."""
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds * ID_BYTES), pa.py_buffer(ids)]).cast(pa.binary())


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each file and Python worker, so its cache serves all tasks of the worker."""
    return Encoder(path)
