"""Volatility clustering: a GARCH(1,1) model with variance targeting for each market.

Spark aggregates the ticks to daily returns and fits the markets in parallel, one group per market.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tickloom.analytics.returns import compute_daily_returns
from tickloom.functions.clock import NEW_YORK

MAX_PERSISTENCE = 0.999

_GRID_STEP = 0.02
_REFINEMENTS = 4
_FIT_COLUMN_TYPES = {
    "market_id": "string",
    "return_count": "bigint",
    "mean_square": "double",
    "alpha": "double",
    "beta": "double",
    "log_likelihood": "double",
    "next_variance": "double",
}


def _grid_search(
    squared_returns: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> tuple[float, float, float, float]:
    """Evaluate all feasible (alpha, beta) pairs in one vectorized pass and return the maximum-likelihood fit."""
    alpha, beta = (grid.ravel() for grid in np.meshgrid(alphas, betas))
    is_feasible = (alpha >= 0) & (beta >= 0) & (alpha + beta <= MAX_PERSISTENCE)
    alpha = alpha[is_feasible]
    beta = beta[is_feasible]

    variance = np.full(len(alpha), squared_returns.mean())
    omega = variance * (1 - alpha - beta)
    log_likelihood = np.zeros(len(alpha))
    for squared_return in squared_returns:
        log_likelihood -= (np.log(variance) + squared_return / variance) / 2
        variance = omega + alpha * squared_return + beta * variance
    best_idx = log_likelihood.argmax()
    return alpha[best_idx], beta[best_idx], log_likelihood[best_idx], variance[best_idx]


def fit_garch(squared_returns: np.ndarray) -> tuple[float, float, float, float]:
    """Fit squared returns in date order and return alpha, beta, the log-likelihood and the next variance.

    The likelihood often has several local maxima, so a coarse search of all pairs precedes local refinement.
    """
    grid = np.arange(0, 1, _GRID_STEP)
    best_fit = _grid_search(squared_returns, grid, grid)
    for refinement in range(1, _REFINEMENTS + 1):
        offsets = np.arange(-6, 7) * _GRID_STEP / 4**refinement
        best_fit = _grid_search(
            squared_returns, best_fit[0] + offsets, best_fit[1] + offsets
        )
    return best_fit


def fit_volatility_models(
    ticks: DataFrame, min_returns: int = 60, zone: str = NEW_YORK
) -> DataFrame:
    """Fit each market with at least ``min_returns`` daily returns, not all zero, and forecast its next variance."""

    def fit_market(key: tuple, returns: pd.DataFrame) -> pd.DataFrame:
        squared_returns = returns.sort_values("step")["value"].to_numpy() ** 2
        can_fit = len(squared_returns) >= min_returns and squared_returns.any()
        rows = (
            [
                (
                    *key,
                    len(squared_returns),
                    squared_returns.mean(),
                    *fit_garch(squared_returns),
                )
            ]
            if can_fit
            else []
        )
        return pd.DataFrame(rows, columns=list(_FIT_COLUMN_TYPES))

    # Fitting is CPU-heavy on very little data, so set the partition count rather than let data size decide it.
    daily_returns = compute_daily_returns(ticks, zone).repartition(
        ticks.sparkSession.sparkContext.defaultParallelism, "market_id"
    )
    return daily_returns.groupBy("market_id").applyInPandas(
        fit_market, ", ".join(map(" ".join, _FIT_COLUMN_TYPES.items()))
    )
