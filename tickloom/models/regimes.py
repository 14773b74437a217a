"""Calm and turbulent regimes: a two-state hidden Markov model of each market's hourly returns.

Returns follow a Laplace distribution whose scale depends on the hidden regime. Spark aggregates the
ticks to at most 8,784 returns per market and year, and fits the markets in parallel.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tickloom.analytics.returns import compute_bucket_returns
from tickloom.functions.clock import HOUR_MS

MAX_ITERATIONS = 100
_TOLERANCE = 1e-5

# Transition pseudo-counts that favour regimes lasting a day or more.
_PRIOR_TRANSITIONS = np.array([[48.0, 1.0], [1.0, 48.0]])

# A return above this multiple of the median absolute return is a bad print if it reverts in the next hour.
_BAD_PRINT_MEDIANS = 10
_CAPPED_SHARE = 0.01

# Lower bound on the calm scale, as a fraction of the mean absolute return, since many returns may be exactly zero.
_MIN_SCALE = 0.05

_LABELS_SCHEMA = (
    "market_id string, start_ms bigint, hourly_return double, regime string, "
    "turbulent_probability double, regime_volatility double, expected_hours double, converged boolean"
)


class RegimeFit(NamedTuple):
    """Hourly turbulence probabilities, and each regime's scale and self-transition probability (calm first)."""

    turbulent: np.ndarray
    scales: np.ndarray
    staying: np.ndarray
    converged: bool = True


def _cumulative_matrix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute prefix products of 2 x 2 matrices, up to a scale factor, by recursive doubling on the last axis."""
    products = matrices.copy()
    stride = 1
    while stride < products.shape[-1]:
        combined = np.einsum(
            "ijt,jkt->ikt", products[..., :-stride], products[..., stride:]
        )
        products[..., stride:] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return products


def smooth_regimes(
    abs_returns: np.ndarray, scales: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run forward-backward and return the hourly posteriors, expected transition counts and log-likelihood."""
    log_emissions = -abs_returns / scales[:, None] - np.log(2 * scales[:, None])
    emissions = np.exp(log_emissions - log_emissions.max(axis=0))
    steps = transitions[:, :, None] * emissions
    steps[..., 0] = emissions[:, 0] / 2

    forward = _cumulative_matrix_products(steps)[0]
    forward /= forward.sum(axis=0)
    backward = _cumulative_matrix_products(steps[..., :0:-1].transpose(1, 0, 2)).sum(
        axis=0
    )[:, ::-1]

    joint = forward[:, None, :-1] * steps[..., 1:]
    log_likelihood = (
        np.log(steps[0, :, 0].sum())
        + np.log(joint.sum(axis=(0, 1))).sum()
        + log_emissions.max(axis=0).sum()
    )
    joint[..., :-1] *= backward[:, 1:]
    joint /= joint.sum(axis=(0, 1))
    return (
        np.column_stack([joint.sum(axis=1), forward[:, -1]]),
        joint.sum(axis=-1),
        log_likelihood,
    )


def _clean_absolute_returns(returns: np.ndarray) -> np.ndarray:
    """Return absolute returns with bad prints netted out and outliers capped, so neither is fitted as a regime."""
    abs_returns = np.abs(returns)
    if not abs_returns.any():
        return abs_returns
    pair_net = np.abs(returns[:-1] + returns[1:])
    pair_min = np.minimum(abs_returns[:-1], abs_returns[1:])
    bad_prints = np.flatnonzero(
        (pair_min > _BAD_PRINT_MEDIANS * np.median(abs_returns[abs_returns > 0]))
        & (pair_net < pair_min / 2)
    )
    abs_returns[bad_prints] = abs_returns[bad_prints + 1] = pair_net[
        bad_prints
    ] / np.sqrt(2)
    return (
        np.minimum(
            abs_returns, np.quantile(abs_returns[abs_returns > 0], 1 - _CAPPED_SHARE)
        )
        if abs_returns.any()
        else abs_returns
    )


def fit_regimes(returns: np.ndarray, max_iterations: int = MAX_ITERATIONS) -> RegimeFit:
    """Fit the model with Baum-Welch, falling back to a single calm regime if two do not improve the BIC."""
    abs_returns = _clean_absolute_returns(returns)
    mean = abs_returns.mean()
    single_regime_fit = RegimeFit(
        np.zeros(len(abs_returns)), np.array([mean, np.nan]), np.full(2, np.nan)
    )
    if mean == 0 or len(abs_returns) < 2:
        return single_regime_fit

    scales = mean * np.array([0.5, 2.0])
    transitions = _PRIOR_TRANSITIONS / _PRIOR_TRANSITIONS.sum(axis=1, keepdims=True)
    prev_log_likelihood = -np.inf
    for _ in range(max_iterations):
        posteriors, expected_counts, log_likelihood = smooth_regimes(
            abs_returns, scales, transitions
        )
        if converged := bool(
            log_likelihood - prev_log_likelihood < _TOLERANCE * len(abs_returns)
        ):
            break
        prev_log_likelihood = log_likelihood
        scales = np.maximum(
            (posteriors @ abs_returns + mean) / (posteriors.sum(axis=1) + 1),
            _MIN_SCALE * mean,
        )
        counts = expected_counts + _PRIOR_TRANSITIONS
        transitions = counts / counts.sum(axis=1, keepdims=True)

    single_regime_log_likelihood = -len(abs_returns) * (np.log(2 * mean) + 1)
    if log_likelihood - single_regime_log_likelihood <= 1.5 * np.log(len(abs_returns)):
        return single_regime_fit._replace(converged=converged)
    order = np.argsort(scales)
    return RegimeFit(
        posteriors[order[1]].clip(0, 1),
        scales[order],
        np.diag(transitions)[order],
        converged,
    )


def _label_market(
    key: tuple, hourly_returns: pd.DataFrame, max_iterations: int
) -> pd.DataFrame:
    hourly_returns = hourly_returns.sort_values("step")
    fit = fit_regimes(hourly_returns["value"].to_numpy(), max_iterations)
    regime = (fit.turbulent > 0.5).astype(int)
    return pd.DataFrame(
        {
            "market_id": key[0],
            "start_ms": hourly_returns["step"] * HOUR_MS,
            "hourly_return": hourly_returns["value"],
            "regime": np.array(["calm", "turbulent"])[regime],
            "turbulent_probability": fit.turbulent,
            "regime_volatility": np.sqrt(2) * fit.scales[regime],
            "expected_hours": 1 / (1 - fit.staying[regime]),
            "converged": fit.converged,
        }
    )


def label_regimes(ticks: DataFrame, max_iterations: int = MAX_ITERATIONS) -> DataFrame:
    """Label every hour with a return as ``calm`` or ``turbulent``, using both earlier and later returns.

    ``regime_volatility`` is the standard deviation of hourly returns in that regime, and
    ``expected_hours`` is its expected duration, null for a market with only one regime. ``converged``
    is false for a market whose fit was still improving after ``max_iterations``.
    """
    if max_iterations < 1:
        raise ValueError("at least one iteration is needed")
    num_partitions = ticks.sparkSession.sparkContext.defaultParallelism
    returns = compute_bucket_returns(ticks, HOUR_MS).repartition(
        num_partitions, "market_id"
    )
    by_market = returns.groupBy("market_id")
    return by_market.applyInPandas(
        lambda key, pdf: _label_market(key, pdf, max_iterations), _LABELS_SCHEMA
    )
