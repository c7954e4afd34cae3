"""A wavelet matrix: token ids as bit planes that can be searched without unpacking them.

Plane by plane, from the highest bit down, the ids with a 0 move to the front and
those with a 1 behind them, in their old order.  With counts of ones at regular
places, the planes alone tell the id at a place, how often an id occurs in a range,
and where.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BITS = 16
BLOCK = 256  # bytes of a plane between two counts


@dataclass
class WaveletMatrix:
    length: int
    planes: np.ndarray  # one row of packed bits for each bit of an id, the highest first
    ones: np.ndarray  # for each plane, the ones before every block, and their total

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        """Planes of ids below 2 ** BITS."""
        ids = ids.astype(np.uint16)
        planes = np.zeros((BITS, -(-len(ids) // 8)), np.uint8)
        for plane, bit in enumerate(reversed(range(BITS))):
            one = (ids >> bit & 1).astype(bool)
            planes[plane] = np.packbits(one, bitorder="little")
            # Moving by places is several times faster than by a mask.
            ids = np.concatenate([ids.take(np.flatnonzero(~one)), ids.take(np.flatnonzero(one))])
        return cls(len(ids), planes, _count_ones(planes))

    def to_bytes(self) -> tuple[bytes, bytes]:
        """The planes and the counts, as they are stored."""
        return self.planes.tobytes(), self.ones.astype("<u4").tobytes()

    @classmethod
    def from_bytes(cls, length: int, planes: bytes, ones: bytes) -> WaveletMatrix:
        return cls(length, np.frombuffer(planes, np.uint8).reshape(BITS, -1), np.frombuffer(ones, "<u4").astype(np.int64).reshape(BITS, -1))

    def _rank(self, plane: int, place: int) -> int:
        """Ones of a plane before ``place``."""
        byte, rest = divmod(place, 8)
        block = byte // BLOCK
        ones = int(self.ones[plane, block]) + int(np.bitwise_count(self.planes[plane, block * BLOCK : byte]).sum(dtype=np.int64))
        return ones + (int(self.planes[plane, byte]) & ((1 << rest) - 1)).bit_count() if rest else ones

    def _select(self, plane: int, bit: int, number: int) -> int:
        """Place of the ``number``-th (from 0) one or zero of a plane."""
        before = self.ones[plane] if bit else np.minimum(np.arange(self.ones.shape[1]) * BLOCK * 8, self.length) - self.ones[plane]
        block = int(np.searchsorted(before, number, side="right")) - 1
        bits = np.unpackbits(self.planes[plane, block * BLOCK : (block + 1) * BLOCK], bitorder="little")
        return block * BLOCK * 8 + int(np.flatnonzero(bits == bit)[number - int(before[block])])

    def _zeros(self, plane: int) -> int:
        return self.length - int(self.ones[plane, -1])

    def __getitem__(self, place: int) -> int:
        """The id at a place."""
        value = 0
        for plane in range(BITS):
            one = self.planes[plane, place // 8] >> (place % 8) & 1
            ones = self._rank(plane, place)
            place = self._zeros(plane) + ones if one else place - ones
            value = value << 1 | int(one)
        return value

    def _range(self, token: int, start: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of an id in ``[start, stop)`` lie after the last plane."""
        for plane, bit in enumerate(reversed(range(BITS))):
            low, high = self._rank(plane, start), self._rank(plane, stop)
            if token >> bit & 1:
                start, stop = self._zeros(plane) + low, self._zeros(plane) + high
            else:
                start, stop = start - low, stop - high
        return start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often an id occurs in ``[start, stop)``."""
        low, high = self._range(token, start, self.length if stop is None else stop)
        return high - low

    def places(self, token: int, start: int = 0, stop: int | None = None) -> list[int]:
        """All places of an id in ``[start, stop)``, in order."""
        found = []
        for place in range(*self._range(token, start, self.length if stop is None else stop)):
            for plane in reversed(range(BITS)):
                zeros = self._zeros(plane)
                place = self._select(plane, 1, place - zeros) if place >= zeros else self._select(plane, 0, place)
            found.append(place)
        return found

    def ids(self) -> np.ndarray:
        """All ids in order: the planes' moves, undone from the last to the first."""
        ids = np.zeros(self.length, np.uint16)
        for plane in reversed(range(BITS)):
            one = np.unpackbits(self.planes[plane], count=self.length, bitorder="little").view(bool)
            zeros, moved = self._zeros(plane), ids
            ids = np.empty_like(moved)
            ids[np.flatnonzero(~one)] = moved[:zeros]
            ids[np.flatnonzero(one)] = moved[zeros:] | np.uint16(1 << (BITS - 1 - plane))
        return ids


def _count_ones(planes: np.ndarray) -> np.ndarray:
    """Ones before every block of each plane, and in the whole plane."""
    blocks = -(-planes.shape[1] // BLOCK)
    counts = np.zeros((len(planes), blocks + 1), np.int64)
    if blocks:
        starts = np.arange(blocks) * BLOCK
        counts[:, 1:] = np.cumsum(np.add.reduceat(np.bitwise_count(planes), starts, axis=1, dtype=np.int64), axis=1)
    return counts
