"""Pairwise return correlations and correlation-based market grouping.

A self-join on returns would produce one row per market pair and time step. Instead, markets are
hash-partitioned into panels, and each pair of panels (a tile) is correlated by matrix multiplication.
A tile holds at most one return per market and hour, and emits only the pairs that pass the filters.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    zeroifnull,
)

from tickloom.analytics.returns import compute_bucket_returns, compute_daily_returns
from tickloom.functions.clock import HOUR_MS, NEW_YORK
from tickloom.operators.bars import fixed_width_bars
from tickloom.operators.graph import connected_components
from tickloom.operators.ticks import filter_positive_prices
from tickloom.runtime import materialize

MARKETS_PER_PANEL = 128

_PAIRS_SCHEMA = (
    "series int, market_a string, market_b string, shared bigint, correlation double"
)


def _correlate_tile(
    key: tuple, tile: pd.DataFrame, min_periods: int, at_least: float | None
) -> pd.DataFrame:
    series, first_panel, second_panel = key
    market_indices, markets = pd.factorize(tile["market_id"], sort=True)
    step_indices, steps = pd.factorize(tile["step"], sort=True)
    returns = np.full((len(steps), len(markets)), np.nan)
    returns[step_indices, market_indices] = tile["value"]
    present = ~np.isnan(returns)
    values = np.nan_to_num(returns)
    weights = present.astype(float)

    # Entry [a, b] of each matrix is a statistic for market a over the time steps it shares with market b.
    counts = weights.T @ weights
    sums = values.T @ weights
    means = sums / np.maximum(counts, 1)
    sum_squared_deviations = (values * values).T @ weights - sums * means
    varies = np.column_stack(
        [
            np.fmin.reduce(returns[mask]) < np.fmax.reduce(returns[mask])
            for mask in present.T
        ]
    )
    norms = np.sqrt(
        np.where(varies & (sum_squared_deviations > 0), sum_squared_deviations, np.nan)
    )
    correlations = np.clip(
        (values.T @ values - sums * means.T) / norms / norms.T, -1, 1
    )

    panel_ids = np.empty(len(markets), dtype=int)
    panel_ids[market_indices] = tile["panel"]
    pair_mask = ((panel_ids[:, None] != panel_ids) | (first_panel == second_panel)) & (
        counts >= max(min_periods, 1)
    )
    if at_least is not None:
        pair_mask &= correlations >= at_least
    a, b = np.nonzero(np.triu(pair_mask, 1))
    pairs = {
        "market_a": markets[a],
        "market_b": markets[b],
        "shared": counts[a, b].astype(np.int64),
    }
    return pd.DataFrame({"series": series, **pairs, "correlation": correlations[a, b]})


def compute_pairwise_correlations(
    returns: DataFrame,
    min_periods: int,
    markets_per_panel: int = MARKETS_PER_PANEL,
    at_least: float | None = None,
) -> DataFrame:
    """Compute the Pearson correlation of each market pair over their shared time steps.

    The correlation is null if either market is constant over those steps. ``returns`` must have one
    ``value`` per ``series``, ``market_id`` and ``step``; each series is processed independently.
    If ``at_least`` is set, pairs with a lower correlation are filtered out before output rows are built.
    """
    returns = materialize(returns.select("series", "market_id", "step", "value"))
    num_panels = max(
        1, math.ceil(returns.select("market_id").distinct().count() / markets_per_panel)
    )
    return (
        returns.withColumn("panel", pmod(F.hash("market_id"), lit(num_panels)))
        .withColumn("partner", explode(sequence(lit(0), lit(num_panels - 1))))
        .groupBy("series", least("panel", "partner"), greatest("panel", "partner"))
        .applyInPandas(
            lambda key, tile: _correlate_tile(key, tile, min_periods, at_least),
            _PAIRS_SCHEMA,
        )
    )


def correlate_returns(
    ticks: DataFrame, widths_hours: Sequence[int] = (1, 24), min_periods: int = 10
) -> DataFrame:
    """Compute pairwise market return correlations for each bucket width."""
    hourly_closes = fixed_width_bars(filter_positive_prices(ticks), HOUR_MS).select(
        "market_id", col("start_ms").alias("time_raw"), col("close").alias("price")
    )
    returns_by_width = [
        compute_bucket_returns(hourly_closes, hours * HOUR_MS).withColumn(
            "series", lit(hours)
        )
        for hours in set(widths_hours)
    ]
    return compute_pairwise_correlations(
        reduce(DataFrame.unionByName, returns_by_width), min_periods
    ).select(
        col("series").alias("width_hours"),
        "market_a",
        "market_b",
        col("shared").alias("shared_buckets"),
        F.round("correlation", 9).alias("correlation"),
    )


def find_connected_markets(
    returns: DataFrame, min_correlation: float, min_periods: int
) -> DataFrame:
    """Find the connected components of the return correlation graph.

    ``group_id`` is the smallest market ID in each component. That market has no row of its own.
    """
    pairs = compute_pairwise_correlations(
        returns.withColumn("series", lit(0)),
        min_periods,
        at_least=min_correlation - 1e-6,
    )
    edges = pairs.where(F.round("correlation", 6) >= min_correlation)
    return connected_components(edges, "market_a", "market_b").toDF(
        "market_id", "group_id"
    )


def with_group_id(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``group_id`` from :func:`find_connected_markets`, defaulting to ``market_id`` for unmatched markets."""
    return df.join(components, "market_id", "left").withColumn(
        "group_id", coalesce("group_id", "market_id")
    )


def group_markets(
    ticks: DataFrame,
    min_correlation: float = 0.7,
    min_days: int = 30,
    zone: str = NEW_YORK,
) -> DataFrame:
    """Group markets into connected components by daily return correlation. An isolated market is its own group."""
    components = find_connected_markets(
        compute_daily_returns(ticks, zone), min_correlation, min_days
    )
    return (
        with_group_id(ticks.select("market_id").distinct(), components)
        .join(
            components.groupBy("group_id").agg(count("*").alias("others")),
            "group_id",
            "left",
        )
        .select("market_id", "group_id", (zeroifnull("others") + 1).alias("group_size"))
    )
