"""Approximate aggregates from mergeable sketches, using a single scan and fixed memory per group."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    regexp_replace,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from tickloom.functions.clock import NEW_YORK, local_month
from tickloom.functions.numbers import from_cents, to_cents
from tickloom.operators.frames import feed_ticks
from tickloom.operators.ticks import dated, priced
from tickloom.schemas import TICK_KEY

PRICE_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
DELAY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# A theta sketch of 2**14 hashes is exact up to that many keys and has a standard error of 0.8% above that.
_THETA_LOG_SIZE = 14


def _build_kll_sketch(values: Column, rank_error: float) -> Column:
    """Build a KLL sketch that stores bigints exactly, sized so ``rank_error`` is about eight standard errors."""
    return kll_sketch_agg_bigint(values, int(10 / rank_error)).alias("sketch")


def _quantiles(ranks: Mapping[str, float]) -> dict[str, Column]:
    return {
        name: kll_sketch_get_quantile_bigint("sketch", lit(rank))
        for name, rank in ranks.items()
    }


def estimate_monthly_price_quantiles(
    ticks: DataFrame, rank_error: float = 0.005, zone: str = NEW_YORK
) -> DataFrame:
    """Estimate price quantiles per market and month; each estimate is a price observed in that group."""
    return (
        dated(priced(ticks))
        .groupBy("market_id", local_month("time_raw", zone).alias("local_month"))
        .agg(
            count("*").alias("priced_ticks"),
            _build_kll_sketch(to_cents("price"), rank_error),
        )
        .withColumns(
            {
                name: from_cents(cents)
                for name, cents in _quantiles(PRICE_QUANTILES).items()
            }
        )
        .drop("sketch")
    )


def estimate_delay_quantiles(frames: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate median and tail latency from a tick's event time to its arrival, per market."""
    return (
        feed_ticks(frames)
        .groupBy("market_id")
        .agg(count("*").alias("ticks"), _build_kll_sketch(col("delay_ms"), rank_error))
        .withColumns(_quantiles(DELAY_QUANTILES))
        .drop("sketch")
    )


def estimate_distinct_ticks(*sources: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """Estimate the distinct tick count across sources per market and month, plus an ``ALL`` total per market.

    A theta sketch depends only on the set of keys, so row order and duplicates do not affect an estimate.
    Months are disjoint, so a market's total is the sum of its monthly estimates plus its undated ticks.
    """
    keys = reduce(DataFrame.unionByName, (ticks.select(*TICK_KEY) for ticks in sources))
    monthly_counts = (
        keys.filter(col("time_raw").isNotNull())
        .groupBy("market_id", local_month("time_raw", zone).alias("month"))
        .agg(
            count("*").alias("rows"),
            theta_sketch_estimate(theta_sketch_agg("time_raw", _THETA_LOG_SIZE)).alias(
                "estimate"
            ),
        )
    )
    labels = array_compact(
        array(regexp_replace(col("month").cast("string"), "-01$", ""), lit("ALL"))
    )
    return (
        monthly_counts.withColumn("month_label", explode(labels))
        .groupBy("market_id", "month_label")
        .agg(
            F.sum("rows").alias("source_rows"),
            F.sum("estimate").alias("distinct_ticks"),
        )
    )
