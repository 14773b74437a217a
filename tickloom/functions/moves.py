"""Exact searches for price moves in arrays of integer cents, vectorised over start positions."""

from fractions import Fraction

import numpy as np


def min_move_cents(cents: np.ndarray | int, fraction: Fraction) -> np.ndarray | int:
    """Return ``fraction`` of a price, rounded up to whole cents, without intermediate overflow."""
    numerator, denominator = fraction.as_integer_ratio()
    quotient, remainder = divmod(cents, denominator)
    return (
        quotient * numerator + (remainder * numerator + denominator - 1) // denominator
    )


def build_sparse_tables(cents: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Build range maximum and minimum sparse tables. Entry ``[level][i]`` covers 2**level prices from index i."""
    highs, lows = [cents], [cents]
    while (width := 2 ** (len(highs) - 1)) < len(cents):
        right_idx = np.minimum(np.arange(len(cents)) + width, len(cents) - 1)
        highs.append(np.maximum(highs[-1], highs[-1][right_idx]))
        lows.append(np.minimum(lows[-1], lows[-1][right_idx]))
    return highs, lows


def find_range_breaches(cents: np.ndarray, fraction: Fraction) -> np.ndarray:
    """For each starting price, find the first index where the high-low range reaches ``fraction`` of that price.

    The result is ``len(cents)`` where the threshold is never reached.
    """
    highs, lows = build_sparse_tables(cents)
    threshold = min_move_cents(cents, fraction)
    position = np.arange(len(cents))
    high = cents
    low = cents
    for level in reversed(range(len(highs))):
        idx = np.minimum(position, len(cents) - 1)
        new_high = np.maximum(high, highs[level][idx])
        new_low = np.minimum(low, lows[level][idx])
        skip = new_high - new_low < threshold
        position = position + skip * 2**level
        high = np.where(skip, new_high, high)
        low = np.where(skip, new_low, low)
    return np.minimum(position, len(cents))


def find_first_crossing(
    highs: np.ndarray,
    lows: np.ndarray,
    starts: np.ndarray,
    upper: np.ndarray,
    lower: np.ndarray,
) -> np.ndarray:
    """Return the first index from each start where high >= ``upper`` or low <= ``lower``, else ``len(highs)``.

    Each search ascends a min/max segment tree, skipping nodes that stay within the bounds, then descends
    into the first node that contains a crossing.
    """
    padding = (0, 2 ** len(highs).bit_length() - len(highs))
    levels = [
        (
            np.pad(highs, padding, constant_values=np.iinfo(np.int64).max),
            np.pad(lows, padding),
        )
    ]
    while len((child := levels[-1])[0]) > 1:
        levels.append(
            (
                np.maximum(child[0][::2], child[0][1::2]),
                np.minimum(child[1][::2], child[1][1::2]),
            )
        )

    position = starts
    ascent = [(level, 2 ** (level + 1)) for level in range(len(levels))]
    descent = [(level, 2**level) for level in reversed(range(len(levels)))]
    for level, alignment in ascent + descent:
        high, low = (extrema[position >> level] for extrema in levels[level])
        next_position = position + 2**level
        position = np.where(
            (next_position % alignment == 0) & (high < upper) & (low > lower),
            next_position,
            position,
        )
    return position
