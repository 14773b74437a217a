"""Tick activity and price range statistics computed from hourly bars."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, hour, row_number, weekday

from tickloom.functions.clock import HOUR_MS, NEW_YORK, local_time
from tickloom.functions.numbers import ratio
from tickloom.operators.bars import fixed_width_bars
from tickloom.operators.ticks import dated, filter_positive_prices, priced


def rank_widest_hours(ticks: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each market's ``top_n`` hours by price range, breaking ties by earliest start time."""
    rank_window = Window.partitionBy("market_id").orderBy(
        desc("price_range"), "start_ms"
    )
    return (
        fixed_width_bars(priced(ticks), HOUR_MS)
        .withColumn("price_range", col("high") - col("low"))
        .withColumn("hour_rank", row_number().over(rank_window))
        .filter(col("hour_rank") <= top_n)
        .select("market_id", "hour_rank", "start_ms", "high", "low", "price_range")
    )


def compute_weekly_profile(ticks: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """Compute tick count and mean relative range per market and local hour of the week. Monday is day 1."""
    return (
        fixed_width_bars(dated(filter_positive_prices(ticks)), HOUR_MS)
        .withColumn("start", local_time("start_ms", zone))
        .groupBy(
            "market_id",
            (weekday("start") + 1).alias("day_of_week"),
            hour("start").alias("hour_of_day"),
        )
        .agg(
            count("*").alias("hour_count"),
            F.sum("ticks").alias("ticks"),
            avg(ratio(col("high") - col("low"), "low")).alias("mean_range"),
        )
    )
