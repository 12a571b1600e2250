"""A wavelet matrix: a sequence of token ids as bit-planes with rank and select.

The first plane holds every id's highest bit. Ids with a 0 there go to the front
and ids with a 1 behind them, each in order, and the next plane holds the next
bit of that arrangement. A token is found, counted or located by following one
place through the planes, without decoding the sequence.

File: the magic word, then for each section its length and its bytes
(Zstandard): a JSON header, then per plane the bits and the running counts of
ones before each block of ``BLOCK`` bits, then the named extra arrays.
"""

from __future__ import annotations

import json
import struct
from dataclasses import dataclass, field

import numpy as np
import zstandard

MAGIC = b"WVMX0001"
BLOCK = 512


@dataclass
class WaveletMatrix:
    length: int
    zeros: list[int]
    planes: list[np.ndarray]
    counts: list[np.ndarray]
    extra: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def build(cls, ids: np.ndarray, **extra: np.ndarray) -> WaveletMatrix:
        """The matrix of ``ids`` (unsigned 32-bit), with as many planes as the largest id needs."""
        levels = max(1, int(ids.max(initial=0)).bit_length())
        now = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        zeros, planes, counts = [], [], []
        for level in reversed(range(levels)):
            ones = (now >> level & 1).astype(bool)
            packed = np.packbits(ones)
            planes.append(packed)
            counts.append(_counts(packed))
            front = np.compress(~ones, now)
            zeros.append(len(front))
            now = np.concatenate([front, np.compress(ones, now)])
        return cls(len(ids), zeros, planes, counts, extra)

    def _ones(self, level: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        block = end // BLOCK
        rest = np.unpackbits(self.planes[level][block * BLOCK // 8:(end + 7) // 8])[:end - block * BLOCK]
        return int(self.counts[level][block]) + int(rest.sum())

    def access(self, place: int) -> int:
        """The id at ``place``."""
        if not 0 <= place < self.length:
            raise IndexError(place)
        value = 0
        for level, zeros in enumerate(self.zeros):
            bit = int(self.planes[level][place >> 3]) >> (7 - (place & 7)) & 1
            ones = self._ones(level, place)
            value, place = value << 1 | bit, zeros + ones if bit else place - ones
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences among the first ``end`` ids lie after the last plane."""
        if token >> len(self.zeros):
            return 0, 0
        low, high = 0, end
        for level, zeros in enumerate(self.zeros):
            ones_low, ones_high = self._ones(level, low), self._ones(level, high)
            if token >> (len(self.zeros) - 1 - level) & 1:
                low, high = zeros + ones_low, zeros + ones_high
            else:
                low, high = low - ones_low, high - ones_high
        return low, high

    def rank(self, token: int, end: int | None = None) -> int:
        """How often ``token`` stands among the first ``end`` ids (all by default)."""
        low, high = self._range(token, self.length if end is None else end)
        return high - low

    def select(self, token: int, nth: int) -> int:
        """Place of the ``nth`` occurrence of ``token``, counted from 0."""
        low, high = self._range(token, self.length)
        if not 0 <= nth < high - low:
            raise IndexError(nth)
        place = low + nth
        for level in reversed(range(len(self.zeros))):
            one = place >= self.zeros[level]
            place = self._find(level, place - self.zeros[level] if one else place, one)
        return place

    def _find(self, level: int, nth: int, one: bool) -> int:
        """Place of the ``nth`` one or zero of a plane."""
        ones = self.counts[level].astype(np.int64)
        before = ones if one else np.minimum(np.arange(len(ones)) * BLOCK, self.length) - ones
        block = int(np.searchsorted(before, nth, "right")) - 1
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8:(block + 1) * BLOCK // 8])
        return block * BLOCK + int(np.flatnonzero(bits == one)[nth - int(before[block])])

    def decode(self) -> np.ndarray:
        """All ids in order, as unsigned 32-bit integers."""
        now = np.zeros(self.length, np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for level in reversed(range(len(self.zeros))):
            ones = np.unpackbits(self.planes[level], count=self.length).astype(bool)
            before = np.empty_like(now)
            before[np.flatnonzero(~ones)], before[np.flatnonzero(ones)] = now[:self.zeros[level]], now[self.zeros[level]:]
            now = before | ones.astype(now.dtype) << (len(self.zeros) - 1 - level)
        return now.astype(np.uint32)

    def to_bytes(self) -> bytes:
        header = {"length": self.length, "zeros": self.zeros, "extra": [[name, array.dtype.str] for name, array in self.extra.items()]}
        arrays = [array for plane in zip(self.planes, self.counts) for array in plane] + list(self.extra.values())
        pack = zstandard.ZstdCompressor(level=1).compress
        sections = [pack(json.dumps(header).encode()), *(pack(array.tobytes()) for array in arrays)]
        return MAGIC + b"".join(struct.pack("<Q", len(section)) + section for section in sections)

    @classmethod
    def from_bytes(cls, content: bytes) -> WaveletMatrix:
        if content[:len(MAGIC)] != MAGIC:
            raise ValueError("not a wavelet matrix file")
        unpack, sections, at = zstandard.ZstdDecompressor().decompress, [], len(MAGIC)
        while at < len(content):
            size, = struct.unpack_from("<Q", content, at)
            sections.append(unpack(content[at + 8:at + 8 + size]))
            at += 8 + size
        header, levels = json.loads(sections[0]), len(json.loads(sections[0])["zeros"])
        planes = [np.frombuffer(s, np.uint8) for s in sections[1:1 + 2 * levels:2]]
        counts = [np.frombuffer(s, np.uint32) for s in sections[2:2 + 2 * levels:2]]
        extra = {name: np.frombuffer(s, kind) for (name, kind), s in zip(header["extra"], sections[1 + 2 * levels:])}
        return cls(header["length"], header["zeros"], planes, counts, extra)


def _counts(packed: np.ndarray) -> np.ndarray:
    """Ones before each block, and one more entry for the end."""
    per_byte = np.bitwise_count(packed)
    padded = np.zeros((len(packed) * 8 // BLOCK + 1) * BLOCK // 8, np.uint8)
    padded[:len(per_byte)] = per_byte
    return np.concatenate([[0], np.cumsum(padded.reshape(-1, BLOCK // 8).sum(1, dtype=np.int64))]).astype(np.uint32)
