"""Represent documents as sets of shingles (word n-grams), sorted by 64-bit hash and split into hash-range fragments."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from tickloom.llm import parcels
from tickloom.llm.arrays import (
    hash_to_bucket,
    chain,
    lengths_to_offsets,
    ragged_indices,
    run_starts,
    sliding_reduce,
)
from tickloom.llm.documents import DOC_KEY, hint_shuffle_hash
from tickloom.llm.scratch import ScratchSpace
from tickloom.llm.words import iter_chunks, hash_words

# Number of 64-bit words in a set's parity bitmap. A bit is set if its hash bucket has an odd number of shingles.
PARITY_WORDS = 8

# Bytes of text per bucket. A task holds one bucket's shingles in memory at a time, at most one per two bytes.
_BUCKET_BYTES = 6 << 20

_SHINGLE_SETS_SCHEMA = "doc_id long, text_key long, size long, digest binary, parity array<long>, segments array<array<long>>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``ngram``) and minimum Jaccard similarity (``threshold``). ``fragments`` only affects speed."""

    ngram: int = 5
    threshold: float = 0.8
    fragments: int = 8

    def __post_init__(self) -> None:
        if self.ngram < 1 or self.fragments < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "ngram and fragments must be at least 1, and threshold above 0 and at most 1"
            )

    def reached[T](self, intersection_size: T, union_size: T) -> T:
        """Check whether Jaccard similarity meets the threshold. Takes integer columns or arrays and avoids rounding."""
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )


def _hash_shingles(texts: pa.Array, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each shingle, including duplicates.

    A text with at least one word but fewer than ``ngram`` is padded to produce one shingle.
    """
    hashes, offsets = hash_words(pc.ascii_lower(texts))
    word_counts = np.diff(offsets)
    padding = np.where(word_counts > 0, np.maximum(ngram - word_counts, 0), 0)
    hashes = np.insert(hashes, np.repeat(offsets[1:], padding), 1)
    rows, starts = ragged_indices(np.maximum(word_counts + padding - ngram + 1, 0))
    return rows, sliding_reduce(hashes, ngram, chain)[
        lengths_to_offsets(word_counts + padding)[rows] + starts
    ].view(np.int64)


def _build_postings(
    batches: parcels.Batches, ngram: int, buckets: int
) -> Iterator[parcels.Records]:
    """Emit one posting per distinct shingle in each chunk, with one document id and a document count capped at 2."""
    for chunk in iter_chunks(batches, size=3 << 20):
        rows, shingles = _hash_shingles(chunk["text"], ngram)
        order = np.argsort(shingles)
        runs = run_starts(shingles[order])
        first = np.minimum.reduceat(order, runs)
        last = np.maximum.reduceat(order, runs)
        doc_counts = np.zeros(len(rows), np.int8)
        doc_counts[first] = 1 + (rows[first] != rows[last])
        indices = np.flatnonzero(doc_counts)
        yield hash_to_bucket(shingles[indices], buckets), shingles[indices], chunk[
            "doc_id"
        ].to_numpy()[rows[indices]], doc_counts[indices]


def _count_unshared_shingles(batches: parcels.Batches) -> Iterator[parcels.Records]:
    for _, (_, shingles, doc_ids, doc_counts) in parcels.receive(batches):
        order = np.argsort(shingles)
        duplicate_indices = np.flatnonzero(np.diff(shingles[order]) == 0)
        is_unshared = doc_counts == 1
        is_unshared[order[duplicate_indices]] = is_unshared[
            order[duplicate_indices + 1]
        ] = False
        yield doc_ids, is_unshared


def _unshared_counts_per_doc(texts: DataFrame, ngram: int) -> DataFrame:
    """Count the shingles unique to each document. Ids with multiple rows are excluded."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(
        total_bytes // _BUCKET_BYTES + 1,
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    postings = parcels.send(
        texts.select("doc_id", "text"),
        partial(_build_postings, ngram=ngram, buckets=buckets),
        buckets,
    )
    counts = parcels.sum_by_key(
        parcels.partition_by_bucket(postings), _count_unshared_shingles, buckets
    ).toDF("doc_id", "own")
    return counts.join(
        texts.groupBy("doc_id").count().filter(col("count") > 1), "doc_id", "left_anti"
    )


def _build_set_batches(
    batches: parcels.Batches, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    fragments = similarity.fragments
    parity_bits = 64 * PARITY_WORDS
    for chunk in iter_chunks(batches):
        num_rows = chunk.num_rows
        rows, shingles = _hash_shingles(chunk["text"], similarity.ngram)
        for doc_shingles in np.split(shingles, run_starts(rows)):
            doc_shingles.sort()
        distinct_indices = run_starts(rows, shingles)
        sizes = np.bincount(rows[distinct_indices], minlength=num_rows)
        is_candidate = (sizes > 0) & similarity.reached(
            sizes - chunk["own"].to_numpy(), sizes
        )

        candidate_indices = distinct_indices[is_candidate[rows[distinct_indices]]]
        rows = rows[candidate_indices]
        shingles = shingles[candidate_indices]
        segments = rows * fragments + (((shingles >> 32) + (1 << 31)) * fragments >> 32)
        segments = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(segments, minlength=num_rows * fragments)),
            shingles,
        )
        parity = np.zeros(num_rows * PARITY_WORDS, np.int64)
        np.bitwise_xor.at(
            parity,
            (rows * parity_bits + shingles % parity_bits) // 64,
            1 << shingles % 64,
        )
        shingle_sets = np.split(
            shingles, lengths_to_offsets(sizes * is_candidate)[1:-1]
        )
        digests = [
            hashlib.blake2b(hashes, digest_size=16).digest() if len(hashes) else None
            for hashes in shingle_sets
        ]
        yield pa.record_batch(
            {
                **{name: chunk[name] for name in DOC_KEY},
                "size": sizes,
                "digest": pa.array(digests, pa.binary()),
                "parity": pa.ListArray.from_arrays(
                    np.arange(num_rows + 1) * PARITY_WORDS, parity
                ),
                "segments": pa.ListArray.from_arrays(
                    np.arange(num_rows + 1) * fragments, segments
                ),
            }
        )


def build_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Build each keyed text's shingle set: its ``size``, ``segments`` (one per fragment), ``parity`` and ``digest``.

    Most documents have too many unshared shingles to meet the threshold with any other document. These are
    pruned, along with documents that have no words: they get a null digest and empty segments.
    """
    unshared_counts = scratch.table(_unshared_counts_per_doc(texts, similarity.ngram))
    with_counts = texts.join(
        hint_shuffle_hash(unshared_counts), "doc_id", "left"
    ).fillna({"own": 0})
    return scratch.table(
        with_counts.mapInArrow(
            partial(_build_set_batches, similarity=similarity), _SHINGLE_SETS_SCHEMA
        )
    )
