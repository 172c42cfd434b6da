"""Elias-Fano coding of sorted integers, with batched access and successor search.

n sorted integers below u take about 2 + log2(u / n) bits each. The low bits are
packed side by side. The high parts are written in unary into a bit vector: a one
for each integer, a zero for each step to the next high part. Everything is an array
of 64-bit words, so a sequence can lie in a memory-mapped file and is never decoded
as a whole.
"""

from __future__ import annotations

import numpy as np

WORD = np.uint64(64)
ONE = np.uint64(1)


def _below(width: int) -> np.uint64:
    return np.uint64((1 << width) - 1)


class EliasFano:
    """A sorted sequence of unsigned 64-bit integers."""

    def __init__(self, size: int, width: int, low: np.ndarray, high: np.ndarray):
        self.size, self.width, self.low, self.high = size, width, low, high
        ones = np.bitwise_count(high).astype(np.int64)
        #: Zeros before each word of the high bits.
        self.zeros = np.concatenate([[0], np.cumsum(64 - ones)])

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        n = len(values)
        width = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        low = np.zeros(n * width // 64 + 2, np.uint64)
        if width:
            at = np.arange(n, dtype=np.uint64) * np.uint64(width)
            word, shift, part = (at // WORD).astype(np.int64), at % WORD, values & _below(width)
            _merge(low, word, part << shift)
            over = shift + np.uint64(width) > WORD
            _merge(low, word[over] + 1, part[over] >> (WORD - shift[over]))
        ones = (values >> np.uint64(width)) + np.arange(n, dtype=np.uint64)
        high = np.zeros((int(ones[-1]) if n else 0) // 64 + 2, np.uint64)
        _merge(high, (ones // WORD).astype(np.int64), ONE << (ones % WORD))
        return cls(n, width, low, high)

    def arrays(self) -> list[np.ndarray]:
        return [np.array([self.size, self.width], np.uint64), self.low, self.high]

    @classmethod
    def from_arrays(cls, head: np.ndarray, low: np.ndarray, high: np.ndarray) -> EliasFano:
        return cls(int(head[0]), int(head[1]), low, high)

    def _low_bits(self, at: np.ndarray) -> np.ndarray:
        if not self.width:
            return np.zeros(len(at), np.uint64)
        bit = at.astype(np.uint64) * np.uint64(self.width)
        word, shift = (bit // WORD).astype(np.int64), bit % WORD
        # Shifting by 64 is undefined, so the next word is shifted in two steps.
        rest = (self.low[word + 1] << (WORD - ONE - shift)) << ONE
        return ((self.low[word] >> shift) | rest) & _below(self.width)

    def _elements_below(self, high_part: np.ndarray) -> np.ndarray:
        """How many elements have a high part under the given one."""
        rank = high_part.astype(np.int64) - 1
        found = (rank >= 0) & (rank < self.zeros[-1])
        safe = np.where(found, rank, 0)
        word = np.searchsorted(self.zeros, safe, side="right") - 1
        left = (safe - self.zeros[word]).astype(np.uint64)
        bits, spot = ~self.high[word], np.zeros(len(safe), np.uint64)
        for step in (32, 16, 8, 4, 2, 1):
            zeros = np.bitwise_count((bits >> spot) & _below(step)).astype(np.uint64)
            skip = zeros <= left
            left -= np.where(skip, zeros, np.uint64(0))
            spot += np.where(skip, np.uint64(step), np.uint64(0))
        count = word * 64 + spot.astype(np.int64) - safe
        return np.where(found, np.minimum(count, self.size), np.where(rank < 0, 0, self.size))

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Index of the first element that is not below each value; ``size`` if there is none."""
        values = values.astype(np.uint64)
        part = np.minimum(values >> np.uint64(self.width), np.uint64(int(self.zeros[-1]) + 1))
        start, end = self._elements_below(part), self._elements_below(part + ONE)
        wanted = values & _below(self.width)
        open_ = np.flatnonzero(start < end)
        while len(open_):
            middle = (start[open_] + end[open_]) // 2
            less = self._low_bits(middle) < wanted[open_]
            start[open_] = np.where(less, middle + 1, start[open_])
            end[open_] = np.where(less, end[open_], middle)
            open_ = open_[start[open_] < end[open_]]
        return start

    def holds(self, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Whether the element at each index equals the value, for indexes found by :meth:`successor`."""
        values = values.astype(np.uint64)
        inside = at < self.size
        safe = np.where(inside, at, 0)
        part = values >> np.uint64(self.width)
        same_part = (self._elements_below(part + ONE) > at) & inside
        return same_part & (self._low_bits(safe) == (values & _below(self.width)))

    def access(self, at: np.ndarray) -> np.ndarray:
        """The elements at the given indexes."""
        ones = np.arange(len(self.zeros), dtype=np.int64) * 64 - self.zeros
        word = np.searchsorted(ones, at, side="right") - 1
        left = (at - ones[word]).astype(np.uint64)
        bits, spot = self.high[word], np.zeros(len(at), np.uint64)
        for step in (32, 16, 8, 4, 2, 1):
            found = np.bitwise_count((bits >> spot) & _below(step)).astype(np.uint64)
            skip = found <= left
            left -= np.where(skip, found, np.uint64(0))
            spot += np.where(skip, np.uint64(step), np.uint64(0))
        high = (word * 64 - at).astype(np.uint64) + spot
        return (high << np.uint64(self.width)) | self._low_bits(at)


def _merge(words: np.ndarray, at: np.ndarray, parts: np.ndarray) -> None:
    """OR parts into words; ``at`` is sorted."""
    if len(at):
        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        words[at[first]] |= np.bitwise_or.reduceat(parts, first)
