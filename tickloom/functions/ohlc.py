"""Open, high, low and close (OHLC) aggregates with constant-size buffers.

They support map-side partial aggregation, so building bars never shuffles raw ticks. The optimizer
prunes any aggregates that a query does not use.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, min_by


def ohlc_from_ticks(
    sort_key: Column | str, price: Column | str = "price"
) -> list[Column]:
    """Return OHLC aggregates over ticks. Open and close preserve null prices; high and low ignore them."""
    return [
        min_by(price, sort_key).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        max_by(price, sort_key).alias("close"),
        count("*").alias("ticks"),
        F.min(sort_key).alias("open_order"),
        F.max(sort_key).alias("close_order"),
    ]


def ohlc_from_bars(
    open_order: str = "open_order", close_order: str = "close_order"
) -> list[Column]:
    """Return aggregates that roll up finer-grained bars, equivalent to aggregating their ticks directly."""
    return [
        min_by("open", open_order).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", close_order).alias("close"),
        F.sum("ticks").alias("ticks"),
        F.min(open_order).alias("open_order"),
        F.max(close_order).alias("close_order"),
    ]
