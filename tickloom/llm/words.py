"""Vectorised text splitting and hashing that avoids creating a Python object per word."""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.arrays import (
    lengths_to_offsets,
    ragged_indices,
    run_starts,
    splitmix64,
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], dtype=np.uint64
)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``size`` bytes in ``column`` to bound memory use."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[
            :-1
        ]
        starts = run_starts(byte_offsets // size)
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch[start:end]


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack numeric lists into binary values so Spark can transfer them without per-element processing."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary_lists(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = raw_bytes(column)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace. The words of text ``i`` are ``words[offsets[i]:offsets[i + 1]]``."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), lengths_to_offsets(
        pc.list_value_length(word_lists).fill_null(0).to_numpy()
    )


def hash_slices(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[offsets[i]:offsets[i + 1]]``, eight bytes at a time."""
    starts, lengths = offsets[:-1], np.diff(offsets)
    uint64_view = np.ndarray(
        len(data) + 1, dtype="<u8", buffer=np.pad(data, (0, 8)), strides=(1,)
    )
    hashes = splitmix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_rows = np.flatnonzero(lengths > 8)
    rows, block_indices = ragged_indices((lengths[long_rows] - 1) // 8)
    rows = long_rows[rows]
    block_offsets = 8 * block_indices + 8
    blocks = (
        uint64_view[starts[rows] + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[rows] - block_offsets, 8)]
    )
    np.add.at(
        hashes, rows, splitmix64(splitmix64(blocks) + block_offsets.view(np.uint64))
    )
    return hashes


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`split_words`, with a hash in place of each word."""
    words, offsets = split_words(texts)
    return hash_slices(*raw_bytes(words)), offsets


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`hash_words`, after lowercasing and replacing ASCII punctuation with spaces."""
    data, offsets = raw_bytes(pc.utf8_lower(texts))
    normalised = np.frombuffer(
        data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8
    )
    return hash_words(pack_binary_lists(normalised, offsets).view(pa.string()))
