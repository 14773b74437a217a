"""Aggregation and upsert of OHLC bars for local calendar periods or fixed-width intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    min_by,
    struct,
)

from tickloom.functions import clock
from tickloom.functions.clock import DAILY, MINUTE_MS, NEW_YORK, PERIOD_TYPES
from tickloom.functions.ohlc import ohlc_from_bars, ohlc_from_ticks
from tickloom.operators.series import up_to_current
from tickloom.operators.ticks import dated
from tickloom.schemas import BAR_COLUMNS, BAR_KEY, BAR_PRICES


def _bars_by_wall_date(ticks: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        dated(ticks)
        .withColumns(
            {
                "period_date": clock.wall_clock_date("wall_ms"),
                "order": clock.wall_clock_sort_key("wall_ms", "time_raw"),
            }
        )
        .groupBy(*keys, "period_date")
        .agg(*ohlc_from_ticks("order"))
    )


def daily_bars(ticks: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """Aggregate ticks into one bar per market and local day, keeping the sort keys needed for roll-ups.

    Ticks are ordered by wall-clock time and then by epoch time, so in the hour repeated when DST ends,
    01:15 standard time sorts before 01:45 daylight time.
    """
    return _bars_by_wall_date(
        ticks.withColumn("wall_ms", clock.wall_clock_ms("time_raw", zone)),
        ["market_id"],
    )


def daily_bars_by_zone(ticks: DataFrame, zones: Sequence[str]) -> DataFrame:
    """Compute daily bars for several time zones in a single scan of the ticks."""
    local_times = [
        struct(
            lit(zone).alias("time_zone"),
            clock.wall_clock_ms("time_raw", zone).alias("wall_ms"),
        )
        for zone in dict.fromkeys(zones)
    ]
    bars = _bars_by_wall_date(
        ticks.select("*", inline(array(*local_times))), ["market_id", "time_zone"]
    )
    return bars.select("market_id", "time_zone", "period_date", *BAR_PRICES, "ticks")


def roll_up(daily: DataFrame, period_types: Sequence[str] = PERIOD_TYPES) -> DataFrame:
    """Roll up newly computed :func:`daily_bars` to each period type with a single shuffle of the bars."""
    periods = [
        struct(
            clock.period_start("day", period_type).alias("period_date"),
            lit(period_type).alias("period_type"),
        )
        for period_type in dict.fromkeys(period_types)
    ]
    exploded = daily.withColumnRenamed("period_date", "day").select(
        "*", inline(array(*periods))
    )
    return exploded.groupBy(*BAR_KEY).agg(*ohlc_from_bars())


def calendar_bars(
    ticks: DataFrame, period_types: Sequence[str] = PERIOD_TYPES, zone: str = NEW_YORK
) -> DataFrame:
    """Compute daily, weekly (from Monday) and monthly bars for all periods with ticks, including incomplete ones."""
    daily = daily_bars(ticks, zone)
    is_daily_only = set(period_types) == {DAILY}
    bars = (
        daily.withColumn("period_type", lit(DAILY))
        if is_daily_only
        else roll_up(daily, period_types)
    )
    return bars.select(*BAR_COLUMNS)


def upsert_bars(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the existing bars.

    New keys are inserted. A matched bar keeps its open, which has been published and may come
    from history older than the ticks, and takes every other value from the update. Whole rows are
    coalesced rather than individual columns, since null is a valid price.
    """
    value_columns = [name for name in existing.columns if name not in BAR_KEY]
    joined = existing.select(*BAR_KEY, struct(*value_columns).alias("stored")).join(
        updates.select(*BAR_KEY, struct(*value_columns).alias("fresh")), BAR_KEY, "full"
    )

    def merge_column(name: str) -> Column:
        source_row = (
            coalesce("stored", "fresh")
            if name == "open"
            else coalesce("fresh", "stored")
        )
        return source_row[name].alias(name)

    return joined.select(*BAR_KEY, *map(merge_column, value_columns))


def fixed_width_bars(ticks: DataFrame, width_ms: int) -> DataFrame:
    """Aggregate ticks into bars aligned to multiples of ``width_ms``, with epoch times as the sort keys."""
    start = clock.floor_to("time_raw", width_ms).alias("start_ms")
    return ticks.groupBy("market_id", start).agg(*ohlc_from_ticks("time_raw"))


def intraday_bars(
    ticks: DataFrame, widths_minutes: Sequence[int] = (1, 5, 60)
) -> DataFrame:
    """Compute bars of several widths, rolling each up from the largest smaller width that divides it."""
    bars_by_width: dict[int, DataFrame] = {}
    result = None
    for width in sorted(set(widths_minutes)):
        divisor = max(
            (candidate for candidate in bars_by_width if width % candidate == 0),
            default=None,
        )
        if divisor is None:
            bars = fixed_width_bars(ticks, width * MINUTE_MS)
        else:
            start = clock.floor_to("part_ms", width * MINUTE_MS).alias("start_ms")
            source_bars = bars_by_width[divisor].withColumnRenamed(
                "start_ms", "part_ms"
            )
            bars = source_bars.groupBy("market_id", start).agg(
                *ohlc_from_bars("part_ms", "part_ms")
            )
        bars = bars.select(
            "market_id",
            lit(width).alias("width_minutes"),
            "start_ms",
            *BAR_PRICES,
            "ticks"
        )
        bars_by_width[width] = bars
        result = bars if result is None else result.unionByName(bars)
    if result is None:
        raise ValueError("at least one bar width is required")
    return result


def running_daily_bars(ticks: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """Return a snapshot of each daily bar as of the end of every minute with ticks, without look-ahead."""

    def to_sort_key(time_column: str) -> Column:
        return clock.wall_clock_sort_key(
            col(time_column) + col("offset_ms"), time_column
        )

    minute_bars = (
        fixed_width_bars(dated(ticks), MINUTE_MS)
        .withColumn(
            "offset_ms", clock.wall_clock_ms("start_ms", zone) - col("start_ms")
        )
        .withColumns(
            {
                "period_date": clock.wall_clock_date(
                    col("start_ms") + col("offset_ms")
                ),
                "open_order": to_sort_key("open_order"),
                "close_order": to_sort_key("close_order"),
            }
        )
    )
    running_window = up_to_current(
        Window.partitionBy("market_id", "period_date").orderBy("start_ms")
    )
    return minute_bars.select(
        "market_id",
        col("start_ms").alias("minute_ms"),
        "period_date",
        min_by("open", "open_order").over(running_window).alias("open"),
        F.max("high").over(running_window).alias("high"),
        F.min("low").over(running_window).alias("low"),
        max_by("close", "close_order").over(running_window).alias("close"),
        F.sum("ticks").over(running_window).alias("ticks"),
    )
