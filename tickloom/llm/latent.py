"""A latent semantic space for short passages, from a distributed randomised SVD (Halko et al., 2011).

The matrix has a row for every passage of the corpus and a TF-IDF column for each hashed term. It is never
formed: every task multiplies its own passages with a thin matrix, and only the thin products are summed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm.arrays import ragged_indices, run_starts, stable_argsort
from tickloom.llm.parcels import Batches, tree_aggregate
from tickloom.llm.words import iter_chunks, unpack_binary_lists

NUM_FEATURES = 1 << 15

_OVERSAMPLING = 8


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to length 1; rows of zeros stay so."""
    return (
        vectors
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-30)[:, None]
    )


def embed(passages: np.ndarray, term_vectors: np.ndarray) -> np.ndarray:
    """The sum of the vectors of each passage's terms."""
    first, *others = passages.T % NUM_FEATURES
    sums = term_vectors.take(first, axis=0)
    for features in others:
        sums += term_vectors.take(features, axis=0)
    return sums


@dataclass(frozen=True)
class Passages:
    """Runs of ``words`` terms, ``stride`` apart. A text's last passage is moved back to end with the text."""

    words: int
    stride: int

    def cut(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each passage's text, its start in that text, and its terms."""
        last = np.diff(offsets) - self.words
        rows, steps = ragged_indices(np.where(last < 0, 0, -(-last // self.stride) + 1))
        starts = np.minimum(steps * self.stride, last[rows])
        return (
            rows,
            starts,
            terms[np.arange(self.words)[:, None] + (offsets[rows] + starts)].T,
        )


def iter_term_chunks(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Small runs of documents with the 32-bit hashes in their ``terms`` column and the offsets of these."""
    for chunk in iter_chunks(batches, "terms", 1 << 19):
        yield chunk, *unpack_binary_lists(chunk["terms"], np.uint32)


def _count_passages_per_feature(passages: np.ndarray) -> np.ndarray:
    """How many passages hold each feature, followed by the number of passages."""
    features = np.sort(passages % NUM_FEATURES, axis=1)
    features[:, 1:][features[:, 1:] == features[:, :-1]] = NUM_FEATURES
    return np.append(
        np.bincount(features.ravel(), minlength=NUM_FEATURES + 1)[:NUM_FEATURES],
        len(passages),
    )


def _multiply_by_gram(passages: np.ndarray, thin: np.ndarray) -> np.ndarray:
    features = (passages.T % NUM_FEATURES).astype(np.int64).ravel()
    projected = embed(passages, thin).T.astype(float, "C")
    return np.array(
        [
            np.bincount(features, np.tile(row, passages.shape[1]), NUM_FEATURES)
            for row in projected
        ],
        np.float32,
    )


def _projected_gram(passages: np.ndarray, thin: np.ndarray) -> np.ndarray:
    projected = embed(passages, thin)
    return (projected.T @ projected).astype(float)


def fit_term_vectors(
    corpus: DataFrame, passages: Passages, rank: int, power_iterations: int, seed: int
) -> np.ndarray:
    """A vector for each feature, from the leading right singular vectors over all passages of ``corpus``.

    Truncation shrinks the vectors of rare terms to almost nothing, although these say most about a passage.
    So each vector is scaled to the length of its IDF (Husbands, Simon and Ding, 2005).
    """

    def total(of_passages: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        def in_partition(batches: Batches) -> np.ndarray:
            summed = of_passages(np.zeros((0, passages.words), np.uint32))
            for _, terms, offsets in iter_term_chunks(batches):
                summed += of_passages(passages.cut(terms, offsets)[2])
            return summed

        return tree_aggregate(corpus.select("terms"), in_partition, np.add)

    def through_corpus(
        product: Callable[[np.ndarray, np.ndarray], np.ndarray], basis: np.ndarray
    ) -> np.ndarray:
        thin = np.ascontiguousarray(idf * basis, np.float32)
        return total(lambda cut: product(cut, thin))

    counts = total(_count_passages_per_feature)
    idf = np.log((counts[-1] + 1) / (counts[:-1, None] + 1)) + 1
    random = np.random.default_rng(seed).standard_normal(
        (NUM_FEATURES, rank + _OVERSAMPLING)
    )
    basis = random
    for _ in range(power_iterations + 1):
        basis = np.linalg.qr(idf * through_corpus(_multiply_by_gram, basis).T).Q
    directions = (
        basis
        @ np.linalg.eigh(through_corpus(_projected_gram, basis)).eigenvectors[:, -rank:]
    )
    unseen = counts[:-1, None] == 0
    return (
        idf * normalize_rows(np.where(unseen, random[:, :rank], directions))
    ).astype(np.float32)


class CosineIndex:
    """Unit vectors filed under their nearest few centroids; a query is compared with those of its nearest one.

    A query that equals a stored vector always finds it. With ``filings`` of ``None`` the search is exhaustive.
    """

    def __init__(self, vectors: np.ndarray, filings: int | None, seed: int):
        cells = (
            min(int(np.sqrt(len(vectors) * filings)), len(vectors)) if filings else 1
        )
        self._centroids = np.random.default_rng(seed).choice(
            vectors, cells, replace=False
        )
        for _ in range(3):
            np.add.at(self._centroids, self._nearest(vectors, 1).ravel(), vectors)
            self._centroids = normalize_rows(self._centroids)
        filed = self._nearest(vectors, min(filings or 1, cells))
        members = stable_argsort(filed.ravel()) // filed.shape[1]
        self._members = np.split(
            members, np.cumsum(np.bincount(filed.ravel(), minlength=cells))[:-1]
        )
        self._vectors = [vectors[members] for members in self._members]

    def _nearest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        def best(cosines: np.ndarray) -> np.ndarray:
            return (
                cosines.argmax(axis=1)[:, None]
                if count == 1
                else np.argsort(-cosines, axis=1)[:, :count].copy()
            )

        return np.vstack(
            [
                best(part @ self._centroids.T)
                for part in np.array_split(vectors, len(vectors) // 1024 + 1)
            ]
        )

    def search(
        self, queries: np.ndarray, min_cosine: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The numbers of the queries and of the stored vectors that are near them, a few queries at a time."""
        cells = self._nearest(queries, 1).ravel()
        order = stable_argsort(cells)
        for asking in np.split(
            order, run_starts(cells[order], np.arange(len(order)) >> 10)
        )[1:]:
            cell = cells[asking[0]]
            near, asked = np.divmod(
                np.flatnonzero(self._vectors[cell] @ queries[asking].T >= min_cosine),
                len(asking),
            )
            if len(near):
                yield asking[asked], self._members[cell][near]
