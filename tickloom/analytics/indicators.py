"""Technical indicators on daily closes. Each market has one row per day, so its history fits in one task."""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    date_from_unix_date,
    stddev_pop,
    unix_date,
    when,
)

from tickloom.functions.clock import NEW_YORK
from tickloom.operators.bars import daily_bars
from tickloom.operators.ticks import priced
from tickloom.schemas import PRICE


def compute_moving_bands(
    ticks: DataFrame, num_bars: int = 20, num_std: float = 2.0, zone: str = NEW_YORK
) -> DataFrame:
    """Compute a moving average of daily closes, Bollinger Bands and a Donchian channel.

    The indicators are null until the window contains ``num_bars`` daily bars.
    """
    window = (
        Window.partitionBy("market_id")
        .orderBy("period_date")
        .rowsBetween(1 - num_bars, Window.currentRow)
    )

    def aggregate_full_window(agg_expr: Column) -> Column:
        return when(count("*").over(window) == num_bars, agg_expr.over(window))

    average = aggregate_full_window(F.sum("close")).cast("double") / num_bars
    band_offset = num_std * aggregate_full_window(stddev_pop("close"))
    return daily_bars(priced(ticks), zone).select(
        "market_id",
        "period_date",
        "close",
        average.alias("moving_average"),
        (average + band_offset).alias("upper_band"),
        (average - band_offset).alias("lower_band"),
        aggregate_full_window(F.max("high")).alias("channel_high"),
        aggregate_full_window(F.min("low")).alias("channel_low"),
    )


def compute_trend_indicators(
    ticks: DataFrame,
    fast_span: int = 12,
    slow_span: int = 26,
    rsi_period: int = 14,
    zone: str = NEW_YORK,
) -> DataFrame:
    """Compute fast and slow exponential moving averages and the relative strength index of daily closes.

    Each indicator column is suffixed with its period, e.g. ``ema_12`` or ``rsi_14``.
    """

    def add_indicators(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("period_date")
        close = pdf["close"].astype(float)
        change = pdf["close"].diff().astype(float)
        gain, loss = (
            move.clip(lower=0).ewm(alpha=1 / rsi_period, adjust=False).mean()
            for move in (change, -change)
        )
        for span in (fast_span, slow_span):
            pdf[f"ema_{span}"] = close.ewm(span=span, adjust=False).mean()
        pdf[f"rsi_{rsi_period}"] = 100 * (
            gain / (gain + loss).where(lambda total: total > 0)
        )
        return pdf

    schema = (
        f"market_id string, period_date int, close {PRICE}, "
        f"ema_{fast_span} double, ema_{slow_span} double, rsi_{rsi_period} double"
    )
    # Pass dates to the UDF as epoch days because Python dates do not support years after 9999.
    epoch_day = unix_date("period_date").alias("period_date")
    closes = (
        daily_bars(priced(ticks), zone)
        .select("market_id", epoch_day, "close")
        .groupBy("market_id")
    )
    return closes.applyInPandas(add_indicators, schema).withColumn(
        "period_date", date_from_unix_date("period_date")
    )
