"""The two document feature views used for co-training: text content and page metadata."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, col, lit, xxhash64

from tickloom.llm.arrays import hash_to_bucket, run_starts
from tickloom.llm.linear import FEATURE_BITS, encode_rows
from tickloom.llm.words import hash_terms, raw_bytes

VIEWS = ("content", "metadata")


def content_view(texts: pa.Array) -> pa.Array:
    """Encode each text as the square roots of its hashed terms' relative frequencies."""
    hashes, offsets = hash_terms(texts)
    n_terms = np.diff(offsets)
    keys = np.sort(
        np.repeat(np.arange(len(texts)), n_terms) << FEATURE_BITS
        | hash_to_bucket(hashes, 1 << FEATURE_BITS)
    )
    starts = run_starts(keys)
    rows, features = np.divmod(keys[starts], 1 << FEATURE_BITS)
    frequencies = np.diff(starts, append=len(keys)) / n_terms[rows]
    return encode_rows(
        np.bincount(rows, minlength=len(texts)), features, np.sqrt(frequencies)
    )


def hash_page_metadata(columns: Sequence[str]) -> Column:
    """Hash each metadata column's name together with its value, which may be null."""
    return array(*(xxhash64(lit(column), col(column)) for column in columns)).cast(
        "array<long>"
    )


def _page_layout_features(texts: pa.Array) -> np.ndarray:
    """Compute each page's size and its newline, space, uppercase, digit, markup and compression ratios."""
    data, offsets = raw_bytes(texts)
    sizes = np.diff(offsets)

    def count_bytes(*char_ranges: str) -> np.ndarray:
        mask = np.logical_or.reduce(
            [(data >= ord(span[0])) & (data <= ord(span[-1])) for span in char_ranges]
        )
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    lz4_sizes = np.array(
        [
            len(pa.compress(data[start:end], "lz4_raw"))
            for start, end in zip(offsets, offsets[1:])
        ]
    )
    counts = [
        count_bytes("\n"),
        count_bytes(" "),
        count_bytes("A-Z"),
        count_bytes("0-9"),
        count_bytes("!-+", "<->", "{-~"),
    ]
    return np.column_stack(
        [sizes + 1, *((count + 1) / (sizes + 1) for count in (*counts, lz4_sizes))]
    )


def metadata_view(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
    """Encode page metadata and log-binned layout features (two bins per doubling). No word features are used."""
    bins = np.floor(2 * np.log2(_page_layout_features(texts))).astype(np.int64)
    hashes = metadata_hashes.flatten().to_numpy().reshape(len(texts), -1)
    features = hash_to_bucket(
        np.hstack([hashes, bins * bins.shape[1] + np.arange(bins.shape[1])]),
        1 << FEATURE_BITS,
    )
    return encode_rows(np.full(len(texts), features.shape[1]), features.ravel(), 1.0)


def build_views(pages: pa.RecordBatch) -> dict[str, pa.Array]:
    return {
        "content": content_view(pages["text"]),
        "metadata": metadata_view(pages["text"], pages["facts"]),
    }
