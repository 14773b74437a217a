"""Vectorised NumPy helpers for code that runs in Python workers."""

from collections.abc import Callable, Sequence

import numpy as np

_CACHED_ROWS = 4096


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the list index and position within that list for each element of a flattened ragged array."""
    list_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        list_indices,
        np.arange(len(list_indices)) - lengths_to_offsets(lengths)[list_indices],
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.zeros(len(columns[0]), dtype=bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def stable_argsort(*columns: np.ndarray) -> np.ndarray:
    """Return a stable argsort over non-negative integer columns, most significant column first.

    Sorting values is much faster than argsort, so as many columns as fit are packed into a 64-bit key
    with the row index in the low bits.
    """
    num_rows = len(columns[0])
    key = np.arange(num_rows, dtype=np.uint64)
    used_bits = num_rows.bit_length()
    pending = list(columns)
    while (
        pending
        and used_bits + (column_bits := int(pending[-1].max(initial=0)).bit_length())
        <= 64
    ):
        key |= pending.pop().astype(np.uint64) << used_bits
        used_bits += column_bits
    if len(pending) == len(columns):
        return np.lexsort(columns[::-1])
    key.sort()
    order = key.view(np.int64) & ((1 << num_rows.bit_length()) - 1)
    return (
        order.take(stable_argsort(*(column.take(order) for column in pending)))
        if pending
        else order
    )


def stack_columns(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Stack columns into a row-major array, so reordering costs one cache miss per row rather than per value."""
    rows = np.empty((len(columns[0]), len(columns)), np.int64)
    for start in range(0, len(rows), _CACHED_ROWS):
        for col_idx, column in enumerate(columns):
            rows[start : start + _CACHED_ROWS, col_idx] = column[
                start : start + _CACHED_ROWS
            ]
    return rows


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    values ^= values >> 31
    return values


def chain(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each sequence hash with its next value."""
    return splitmix64(hashes) + values.astype(np.uint64, copy=False)


def hash_to_bucket(values: np.ndarray, buckets: int) -> np.ndarray:
    """Hash integers uniformly to bucket indices in ``[0, buckets)``."""
    return ((splitmix64(values) >> 32) * np.uint64(buckets) >> 32).view(np.int64)


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeated doubling. A window's two halves may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values
