"""Returns, volatility and drawdowns, computed from positive prices only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    lag,
    least,
    lit,
    rank,
    sqrt,
    struct,
    unix_date,
    when,
)

from tickloom.functions.clock import (
    MINUTE_MS,
    NEW_YORK,
    local_date,
    in_calendar_range,
    previous_period_start,
)
from tickloom.functions.numbers import log_return, integer_divide, ratio, to_cents
from tickloom.operators.bars import calendar_bars, daily_bars, fixed_width_bars
from tickloom.operators.series import (
    BLOCK_KEY,
    before_current,
    assign_blocks,
    up_to_current,
)
from tickloom.operators.ticks import filter_positive_prices
from tickloom.runtime import broadcast_if_small

# Allows for floating-point error when selecting candidates, which are then compared exactly.
_TOLERANCE_FACTOR = 1 + 1e-12


def _compute_adjacent_returns(closes: DataFrame) -> DataFrame:
    market_window = Window.partitionBy("market_id").orderBy("step")
    is_adjacent = lag("step").over(market_window) == col("step") - 1
    step_return = when(
        is_adjacent, log_return("close", lag("close").over(market_window))
    )
    return closes.select("market_id", "step", step_return.alias("value")).filter(
        col("value").isNotNull()
    )


def compute_bucket_returns(ticks: DataFrame, width_ms: int) -> DataFrame:
    """Compute log returns (``value``) between adjacent buckets; ``step`` counts buckets since the Unix epoch."""
    bars = fixed_width_bars(filter_positive_prices(ticks), width_ms)
    return _compute_adjacent_returns(
        bars.withColumn("step", integer_divide(col("start_ms"), width_ms))
    )


def compute_daily_returns(ticks: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """Compute log returns (``value``) between consecutive local days; ``step`` counts days since the Unix epoch."""
    return _compute_adjacent_returns(
        daily_bars(filter_positive_prices(ticks), zone).withColumn(
            "step", unix_date("period_date")
        )
    )


def rank_period_returns(ticks: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """Rank the markets by close-to-close return in every day, week and month; ties share a rank."""
    market_window = Window.partitionBy("market_id", "period_type").orderBy(
        "period_date"
    )
    is_adjacent = lag("period_date").over(market_window) == previous_period_start(
        "period_date", "period_type"
    )
    rank_window = Window.partitionBy("period_type", "period_date").orderBy(
        F.round("period_return", 10).desc()
    )
    return (
        calendar_bars(filter_positive_prices(ticks), zone=zone)
        .select("market_id", "period_date", "period_type", "close")
        .withColumn(
            "previous_close", when(is_adjacent, lag("close").over(market_window))
        )
        .filter(col("previous_close").isNotNull())
        .withColumn(
            "period_return",
            ratio(col("close") - col("previous_close"), "previous_close"),
        )
        .withColumn("return_rank", rank().over(rank_window))
    )


def compute_daily_volatility(
    ticks: DataFrame, width_ms: int = 5 * MINUTE_MS, zone: str = NEW_YORK
) -> DataFrame:
    """Compute realised volatility (not annualised) from the returns between each day's non-empty buckets."""
    day_key = ["market_id", "local_date"]
    previous_close = lag("close").over(Window.partitionBy(*day_key).orderBy("start_ms"))
    return (
        fixed_width_bars(filter_positive_prices(ticks), width_ms)
        .filter(in_calendar_range("start_ms"))
        .withColumn("local_date", local_date("start_ms", zone))
        .withColumn("value", log_return("close", previous_close))
        .filter(col("value").isNotNull())
        .groupBy(*day_key)
        .agg(
            count("*").alias("return_count"),
            sqrt(F.sum(col("value") * col("value"))).alias("volatility"),
        )
    )


def _decimal_ratio(numerator: str, denominator: str) -> Column:
    """Divide two prices to 36 decimal places, enough to distinguish any two unequal ratios."""
    scale = 10**18
    scaled = to_cents(numerator).cast("decimal(18,0)") * scale
    divisor = to_cents(denominator)
    return array(
        integer_divide(scaled, divisor),
        integer_divide((scaled % divisor).cast("decimal(18,0)") * scale, divisor),
    )


def _find_candidate_blocks(ticks: DataFrame) -> DataFrame:
    """Return the blocks that may contain their market's maximum drawdown, each with its ``earlier_peak``.

    The drawdown at a block's low is bounded below using the earlier peak, and above using the
    greater of that peak and the block's own high.
    """
    market_window = Window.partitionBy("market_id")
    min_confirmed_ratio = F.min(ratio("low", "earlier_peak")).over(market_window)
    return (
        ticks.groupBy(*BLOCK_KEY)
        .agg(F.max("price").alias("high"), F.min("price").alias("low"))
        .withColumn(
            "earlier_peak",
            F.max("high").over(before_current(market_window.orderBy("block"))),
        )
        .withColumn("share_to_beat", least(min_confirmed_ratio, lit(1.0)))
        .filter(
            ratio("low", greatest("high", "earlier_peak"))
            <= col("share_to_beat") * _TOLERANCE_FACTOR
        )
        .select(*BLOCK_KEY, "earlier_peak")
    )


def compute_max_drawdowns(ticks: DataFrame) -> DataFrame:
    """Compute each market's maximum drawdown and the time the price first recovers to the peak.

    Hourly highs and lows are used to prune all but a few blocks, so only their ticks are sorted.
    """
    ticks = assign_blocks(filter_positive_prices(ticks))
    block_window = Window.partitionBy(*BLOCK_KEY)
    block_peak = F.max("price").over(up_to_current(block_window.orderBy("time_raw")))
    ratio_to_peak = ratio("price", "peak_price")
    candidates = (
        ticks.join(broadcast_if_small(_find_candidate_blocks(ticks)), BLOCK_KEY)
        .withColumn("peak_price", greatest("earlier_peak", block_peak))
        .withColumn("least_share", F.min(ratio_to_peak).over(block_window))
        .filter(ratio_to_peak <= col("least_share") * _TOLERANCE_FACTOR)
        .groupBy(*BLOCK_KEY, "peak_price", col("price").alias("trough_price"))
        .agg(F.min("time_raw").alias("trough_time_raw"))
    )
    sort_key = struct(
        _decimal_ratio("trough_price", "peak_price"),
        "trough_time_raw",
        "trough_price",
        "peak_price",
    )
    troughs = (
        candidates.groupBy("market_id")
        .agg(F.min(sort_key).alias("deepest"))
        .select(
            "market_id",
            "deepest.peak_price",
            "deepest.trough_time_raw",
            "deepest.trough_price",
        )
    )

    time = col("time_raw")
    return (
        ticks.join(broadcast_if_small(troughs), "market_id")
        .filter(col("price") >= col("peak_price"))
        .groupBy(*troughs.columns)
        .agg(
            F.min(time).alias("peak_time_raw"),
            F.min(when(time > col("trough_time_raw"), time)).alias("recovery_time_raw"),
        )
        .select(
            "market_id",
            "peak_time_raw",
            "peak_price",
            "trough_time_raw",
            "trough_price",
            ratio(col("peak_price") - col("trough_price"), "peak_price").alias(
                "drawdown"
            ),
            "recovery_time_raw",
        )
    )
