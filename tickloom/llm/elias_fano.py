"""Bit-packed integers and Elias-Fano sequences with vectorized random access to the encoded data."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tickloom.llm.arrays import lengths_to_offsets


def _low_bits(values: np.ndarray, width: int) -> np.ndarray:
    words = values.astype("<u4" if width <= 32 else "<u8")
    return (
        np.unpackbits(words.view(np.uint8), bitorder="little")
        .reshape(-1, 8 * words.itemsize)[:, :width]
        .ravel()
    )


@dataclass(frozen=True)
class PackedInts:
    """Integers stored as ``width``-bit offsets from ``floor``, padded to whole 64-bit words plus one extra word."""

    data: np.ndarray
    width: int
    floor: int = 0

    @classmethod
    def of_bits(cls, bits: np.ndarray, width: int = 1, floor: int = 0) -> "PackedInts":
        data = np.packbits(bits, bitorder="little")
        return cls(np.pad(data, (0, 16 - len(data) % 8)), width, floor)

    @classmethod
    def encode(cls, values: np.ndarray) -> "PackedInts":
        floor = int(values.min(initial=0))
        width = (int(values.max(initial=0)) - floor).bit_length()
        return cls.of_bits(_low_bits(values - floor, width), width, floor)

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        if self.width == 0:
            return np.full(len(positions), self.floor)
        words = self.data.view("<u8")
        bit_offsets = positions * self.width
        word_idx = bit_offsets >> 6
        shift = (bit_offsets & 63).view(np.uint64)
        values = words.take(word_idx) >> shift | words[1:].take(word_idx) << 1 << (
            63 - shift
        )
        return (values.view(np.int64) & ((1 << self.width) - 1)) + self.floor


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of n values up to u, encoded in about 2 + log2(u / n) bits per value.

    The ``low`` bits are stored verbatim, and the gaps between the ``high`` parts are unary-coded.
    The select indexes over the unary bits are not stored; they are built lazily on first use.
    """

    low: PackedInts
    high: PackedInts

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        set_bit_positions = (values >> width) + np.arange(len(values))
        unary = np.zeros(set_bit_positions[-1] + 1, dtype=bool)
        unary[set_bit_positions] = True
        return cls(
            PackedInts.of_bits(_low_bits(values, width), width),
            PackedInts.of_bits(unary),
        )

    @cached_property
    def _high_parts(self) -> np.ndarray:
        set_bit_positions = np.flatnonzero(
            np.unpackbits(self.high.data, bitorder="little").view(bool)
        )
        return (set_bit_positions - np.arange(len(set_bit_positions))).astype(np.uint32)

    @cached_property
    def _first_with_high_part(self) -> np.ndarray:
        return lengths_to_offsets(np.bincount(self._high_parts)).astype(np.uint32)

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._high_parts.take(positions).astype(np.int64) << self.low.width
            | self.low[positions]
        )

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the position of the first value >= each target, or the sequence length if there is none."""
        high, low = targets >> self.low.width, targets & ((1 << self.low.width) - 1)
        positions, end = (
            self._first_with_high_part.take(high + step, mode="clip").astype(np.int64)
            for step in (0, 1)
        )
        pending = np.flatnonzero(positions < end)
        start, end, low = positions[pending], end[pending], low[pending]
        while len(pending):
            middle = (start + end) >> 1
            is_below = self.low[middle] < low
            start, end = np.where(is_below, middle + 1, start), np.where(
                is_below, end, middle
            )
            positions[pending] = start
            active_idx = np.flatnonzero(start < end)
            pending, start, end, low = (
                array.take(active_idx) for array in (pending, start, end, low)
            )
        return positions
