"""Sorted numbers in little more than the bits their gaps need, searched without unpacking them."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_U64 = np.uint64


def _words(bits: np.ndarray) -> np.ndarray:
    """Bits in 64-bit words, lowest first, with at least two words to spare."""
    packed = np.packbits(bits, bitorder="little")
    return np.append(packed, np.zeros(16 + -len(packed) % 8, np.uint8)).view("<u8")


class EliasFano(NamedTuple):
    """A rising sequence: ``low`` bits of each number are stored as they are, the rest as unary gaps in ``high``.

    ``ones`` counts the set bits before each word of ``high``.
    """

    size: int
    width: int
    low: np.ndarray
    high: np.ndarray
    ones: np.ndarray

    @classmethod
    def pack(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype="<u8")
        n = len(values)
        width = max(int(values[-1] // _U64(n)).bit_length() - 1, 0) if n else 0
        bits = np.unpackbits(values.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")[:, :width]
        place = (values >> _U64(width)).astype(np.int64) + np.arange(n)
        gaps = np.zeros(int(place[-1]) + 1 if n else 0, dtype=np.uint8)
        gaps[place] = 1
        high = _words(gaps)
        return cls(n, width, _words(bits.ravel()), high, np.append(0, np.cumsum(np.bitwise_count(high), dtype=np.int64)))

    def _select(self, rank: np.ndarray, bit: int) -> np.ndarray:
        """Places in ``high`` of the set or clear bits with these numbers."""
        before = self.ones if bit else 64 * np.arange(len(self.ones)) - self.ones
        word = np.searchsorted(before, rank, "right") - 1
        rest, bits = rank - before[word], self.high[word] if bit else ~self.high[word]
        place = 64 * word
        for half in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(bits & _U64((1 << half) - 1)).astype(np.int64)
            above = rest >= count
            rest = rest - count * above
            bits = np.where(above, bits >> _U64(half), bits)
            place = place + half * above
        return place

    def _low(self, i: np.ndarray) -> np.ndarray:
        word, shift = np.divmod(i * self.width, 64)
        shift = shift.astype(np.uint64)
        both = (self.low[word] >> shift) | (self.low[word + 1] << (_U64(63) - shift) << _U64(1))
        return both & _U64((1 << self.width) - 1)

    def at(self, i: np.ndarray) -> np.ndarray:
        """The numbers at these places."""
        return ((self._select(i, 1) - i).astype(np.uint64) << _U64(self.width)) | self._low(i)

    def _smaller(self, top: np.ndarray) -> np.ndarray:
        """How many numbers have upper bits below ``top``."""
        gap = np.clip(top - 1, 0, 64 * len(self.high) - self.size - 1)
        return np.where(top > 0, self._select(gap, 0) - gap, 0)

    def successor(self, values: np.ndarray, begin: np.ndarray | int = 0, end: np.ndarray | int | None = None) -> np.ndarray:
        """Places of the first numbers from ``begin`` on that are not below ``values``, or ``end``."""
        end = self.size if end is None else end
        top = np.minimum(values >> _U64(self.width), _U64(2**62)).astype(np.int64)
        # Numbers with the same upper bits stand together; their lower bits decide.
        first, last = np.clip(self._smaller(top), begin, end), np.clip(self._smaller(top + 1), begin, end)
        wanted = values & _U64((1 << self.width) - 1)
        while (left := np.flatnonzero(first < last)).size:
            middle = (first[left] + last[left]) // 2
            below = self._low(middle) < wanted[left]
            first[left] = np.where(below, middle + 1, first[left])
            last[left] = np.where(below, last[left], middle)
        return first

    def unpack(self) -> np.ndarray:
        return self.at(np.arange(self.size))
