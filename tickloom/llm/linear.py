"""Logistic regression on hashed features, fitted on a bounded sample and applied to any number of rows."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tickloom.llm.arrays import lengths_to_offsets
from tickloom.llm.words import pack_binary_lists, unpack_binary_lists

# Each sparse row entry is packed into 32 bits: the feature index, then its quantised value in [0, 1].
FEATURE_BITS = 20
_VALUE_BITS = 32 - FEATURE_BITS
_MAX_QUANTIZED_VALUE = (1 << _VALUE_BITS) - 1

# Significance threshold, in standard errors. With this many features, weaker correlations are likely spurious.
_STANDARD_ERRORS = 4


def encode_rows(
    lengths: np.ndarray, features: np.ndarray, values: np.ndarray | float
) -> pa.Array:
    entries = features.astype(np.uint32) << _VALUE_BITS | np.ceil(
        values * _MAX_QUANTIZED_VALUE
    ).astype(np.uint32)
    return pack_binary_lists(entries, lengths_to_offsets(lengths))


def _decode_rows(rows: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, feature index and value of every entry (COO format)."""
    entries, offsets = unpack_binary_lists(rows, np.uint32)
    row_indices = np.repeat(np.arange(len(rows), dtype=np.int32), np.diff(offsets))
    return (
        row_indices,
        entries >> _VALUE_BITS,
        (entries & _MAX_QUANTIZED_VALUE).astype(np.float32) / _MAX_QUANTIZED_VALUE,
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def fit_logistic(
    inputs: np.ndarray, targets: np.ndarray, l2_penalty: float = 1.0
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised logistic regression with Newton-CG and return the weights and bias.

    The bias is also lightly regularised so that it stays finite on single-class or empty input.
    """
    means = inputs.sum(axis=0) / max(len(inputs), 1)
    design = np.ones((len(inputs), len(means) + 1), np.float32)
    design[:, :-1] = inputs - means
    ridge = np.append(np.full(len(means), l2_penalty), 0.1).astype(np.float32)
    weights = np.zeros(len(ridge), np.float32)
    for _ in range(25):
        probs = sigmoid(design @ weights)
        direction = residual = (
            targets.astype(np.float32) - probs
        ) @ design - ridge * weights
        initial_error = error = residual @ residual
        if error < 1e-6 * (len(inputs) + 1):
            break
        for _ in range(len(weights)):
            hessian_product = (
                probs * (1 - probs) * (design @ direction)
            ) @ design + ridge * direction
            step = error / (direction @ hessian_product)
            weights = weights + step * direction
            residual = residual - step * hessian_product
            prev_error = error
            if (error := residual @ residual) < initial_error / 100:
                break
            direction = residual + error / prev_error * direction
    return weights[:-1], float(weights[-1] - weights[:-1] @ means)


@dataclass(frozen=True)
class LinearModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, rows: pa.Array, targets: np.ndarray, size: int) -> "LinearModel":
        """Fit on the features significantly correlated with the targets, keeping at most the top ``size``."""
        row_indices, features, values = _decode_rows(rows)

        def sum_by_feature(entry_values: np.ndarray | float) -> np.ndarray:
            sums = np.zeros(1 << FEATURE_BITS, np.float32)
            np.add.at(sums, features, entry_values)
            return sums

        num_rows = max(len(rows), 1)
        sum_squares = sum_by_feature(values**2)
        positive_rate = targets.sum() / num_rows
        covariance = sum_by_feature(
            values * (targets - positive_rate).astype(np.float32)[row_indices]
        )
        feature_scores = covariance**2 / (
            1.01 * sum_squares - sum_by_feature(values) ** 2 / num_rows + 1e-12
        )
        significant = np.flatnonzero(
            feature_scores > _STANDARD_ERRORS**2 * positive_rate * (1 - positive_rate)
        )
        selected = significant[
            np.argsort(-feature_scores[significant], kind="stable")[:size]
        ]
        rms_scale = np.sqrt(
            sum_squares[selected] / sum_by_feature(np.float32(1))[selected]
        )

        feature_to_column = np.full(1 << FEATURE_BITS, -1, np.int32)
        feature_to_column[selected] = np.arange(len(selected))
        entry_indices = np.flatnonzero(feature_to_column[features] >= 0)
        inputs = np.zeros((len(rows), len(selected)), np.float32)
        np.add.at(
            inputs,
            (row_indices[entry_indices], feature_to_column[features[entry_indices]]),
            values[entry_indices],
        )
        weights, bias = fit_logistic(np.divide(inputs, rms_scale, out=inputs), targets)
        return cls(selected, weights / rms_scale, bias)

    def logits(self, rows: pa.Array) -> np.ndarray:
        row_indices, features, values = _decode_rows(rows)
        dense_weights = np.zeros(1 << FEATURE_BITS, np.float32)
        dense_weights[self.features] = self.weights
        return (
            np.bincount(row_indices, dense_weights[features] * values, len(rows))
            + self.bias
        )

    def calibrated(self, rows: pa.Array, targets: np.ndarray) -> "LinearModel":
        """Return a model calibrated with Platt scaling on held-out examples."""
        (slope,), intercept = fit_logistic(self.logits(rows)[:, None], targets)
        return LinearModel(
            self.features, slope * self.weights, float(slope * self.bias + intercept)
        )
