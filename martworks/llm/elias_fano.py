"""Elias-Fano coding of sorted integers, searched for many values at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class EliasFano:
    """A sorted sequence of integers: low bits as they are, high bits as steps in a bit map.

    The ``i``-th value sets bit ``(value >> low_bits) + i`` of the map, so the values
    that share their high bits stand between two zeros.  About two bits a value are
    spent on the map.
    """

    low_bits: int
    lows: np.ndarray
    steps: np.ndarray
    zeros_before: np.ndarray
    size: int

    @classmethod
    def build(cls, values: np.ndarray, universe: int) -> EliasFano:
        low_bits = min(32, max(0, (universe // max(len(values), 1)).bit_length() - 1))
        kind = np.uint8 if low_bits <= 8 else np.uint16 if low_bits <= 16 else np.uint32
        lows = (values & np.uint64((1 << low_bits) - 1)).astype(kind)
        at = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(values))
        length = (universe >> low_bits) + len(values) + 2
        bits = np.zeros(-(-length // 64) * 64, np.uint8)
        bits[at] = 1
        steps = np.packbits(bits, bitorder="little").view(np.uint64)
        zeros = np.cumsum(64 - np.bitwise_count(steps).astype(np.int64))
        return cls(low_bits, lows, steps, np.concatenate(([0], zeros)), len(values))

    def _zero(self, number: np.ndarray) -> np.ndarray:
        """The place of the zero with this number, from 0."""
        word = np.searchsorted(self.zeros_before, number, side="right") - 1
        left, rest, place = number - self.zeros_before[word], ~self.steps[word], word * 64
        for width in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(rest & np.uint64((1 << width) - 1))
            over = left >= below
            left = np.where(over, left - below, left)
            rest = np.where(over, rest >> np.uint64(width), rest)
            place = np.where(over, place + width, place)
        return place

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each value, the position of the first one stored that is no smaller, and whether it is equal."""
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        low = (values & np.uint64((1 << self.low_bits) - 1)).astype(self.lows.dtype)
        first = np.where(high > 0, self._zero(np.maximum(high - 1, 0)) - high + 1, 0)
        last = stop = self._zero(high) - high
        open_ = np.flatnonzero(first < last)
        first, last = first.copy(), last.copy()
        while len(open_):
            middle = (first[open_] + last[open_]) >> 1
            less = self.lows[middle] < low[open_]
            first[open_] = np.where(less, middle + 1, first[open_])
            last[open_] = np.where(less, last[open_], middle)
            open_ = open_[first[open_] < last[open_]]
        inside = first < stop
        equal = inside.copy()
        equal[inside] = self.lows[first[inside]] == low[inside]
        return first, equal
