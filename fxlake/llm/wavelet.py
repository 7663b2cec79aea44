"""Wavelet matrix: a sequence of numbers as bit planes that can be searched.

Plane by plane, from the highest bit, the numbers are split in those with a 0
and those with a 1 there, each in their order. Counting the ones up to a place
then leads from plane to plane, so a number, its count in a range and its k-th
place are found without restoring the sequence.
"""

from __future__ import annotations

import struct

import numpy as np
import zstandard

MAGIC = b"WVM1"
_HEAD = struct.Struct("<4sQII")
_BLOCK = 64


class WaveletMatrix:
    def __init__(self, planes: np.ndarray, size: int):
        self.planes, self.size = planes, size
        counts = np.bitwise_count(planes.reshape(len(planes), -1, _BLOCK)).sum(axis=2, dtype=np.int64)
        self.ones = np.concatenate([np.zeros((len(planes), 1), np.int64), np.cumsum(counts, axis=1)], axis=1)

    @classmethod
    def build(cls, values: np.ndarray, bits: int | None = None) -> WaveletMatrix:
        """Index numbers of 0 or more; bits is how many each has at most."""
        bits = bits or max(1, int(values.max(initial=0)).bit_length())
        width = -(-max(1, len(values)) // (8 * _BLOCK)) * _BLOCK
        planes = np.zeros((bits, width), np.uint8)
        values = values.astype(np.uint16 if bits <= 16 else np.uint32)
        for plane, bit in enumerate(range(bits - 1, -1, -1)):
            one = ((values >> bit) & 1).astype(bool)
            packed = np.packbits(one)
            planes[plane, : len(packed)] = packed
            values = np.concatenate([values[~one], values[one]])
        return cls(planes, len(values))

    def to_bytes(self) -> bytes:
        head = _HEAD.pack(MAGIC, self.size, *self.planes.shape)
        return head + zstandard.ZstdCompressor(level=1).compress(self.planes.tobytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, size, bits, width = _HEAD.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a wavelet matrix")
        flat = zstandard.ZstdDecompressor().decompress(data[_HEAD.size :])
        return cls(np.frombuffer(flat, np.uint8).reshape(bits, width), size)

    def __len__(self) -> int:
        return self.size

    def _ones_to(self, plane: int, place: int) -> int:
        """How many ones the plane has before a place."""
        block, rest = divmod(place, 8 * _BLOCK)
        part = np.unpackbits(self.planes[plane, block * _BLOCK : block * _BLOCK + -(-rest // 8)])[:rest]
        return int(self.ones[plane, block]) + int(part.sum())

    def _zeros(self, plane: int) -> int:
        return self.size - int(self.ones[plane, -1])

    def __getitem__(self, place: int) -> int:
        if not 0 <= place < self.size:
            raise IndexError(place)
        value = 0
        for plane in range(len(self.planes)):
            one = (int(self.planes[plane, place >> 3]) >> (7 - (place & 7))) & 1
            before = self._ones_to(plane, place)
            place = self._zeros(plane) + before if one else place - before
            value = value << 1 | one
        return value

    def _descend(self, value: int, start: int, end: int) -> tuple[int, int]:
        for plane in range(len(self.planes)):
            low, high = self._ones_to(plane, start), self._ones_to(plane, end)
            if (value >> (len(self.planes) - 1 - plane)) & 1:
                start, end = self._zeros(plane) + low, self._zeros(plane) + high
            else:
                start, end = start - low, end - high
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often a number occurs in a range of places."""
        if value >> len(self.planes):
            return 0
        low, high = self._descend(value, start, self.size if end is None else end)
        return high - low

    def _select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Where a plane has its ones (or zeros) of the given ranks; only their blocks are unpacked."""
        width = 8 * _BLOCK
        before = self.ones[plane] if bit else np.arange(self.ones.shape[1]) * width - self.ones[plane]
        block = np.searchsorted(before, ranks, "right") - 1
        used, which = np.unique(block, return_inverse=True)
        same = np.unpackbits(self.planes[plane].reshape(-1, _BLOCK)[used], axis=1) == bit
        first = np.cumsum(same.sum(axis=1)) - same.sum(axis=1)
        found = np.flatnonzero(same)[first[which] + ranks - before[block]]
        return used[found // width] * width + found % width

    def places(self, value: int, first: int = 0, last: int | None = None) -> np.ndarray:
        """The places of a number's occurrences in order, or of those from first up to before last."""
        if value >> len(self.planes):
            return np.zeros(0, np.int64)
        at = np.arange(*self._descend(value, 0, self.size))[first:last]
        for plane in range(len(self.planes) - 1, -1, -1):
            bit = (value >> (len(self.planes) - 1 - plane)) & 1
            at = self._select(plane, bit, at - self._zeros(plane) * bit)
        return at

    def place(self, value: int, k: int) -> int:
        """The place of the k-th occurrence of a number, from 0."""
        if not 0 <= k < self.count(value):
            raise IndexError(k)
        return int(self.places(value, k, k + 1)[0])

    def values(self) -> np.ndarray:
        """The whole sequence, restored from the lowest plane up."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        out = np.zeros(self.size, kind)
        for plane in range(len(self.planes) - 1, -1, -1):
            one = np.unpackbits(self.planes[plane], count=self.size).astype(bool)
            above, zeros = np.empty_like(out), self._zeros(plane)
            above[~one] = out[:zeros]
            above[one] = out[zeros:] | kind(1 << (len(self.planes) - 1 - plane))
            out = above
        return out
