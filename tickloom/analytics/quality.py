"""Data quality checks: bar mismatches, daily coverage, price spikes and frozen prices."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    try_subtract,
    unix_date,
    when,
)

from tickloom.functions.clock import (
    MINUTE_MS,
    NEW_YORK,
    day_start_ms,
    floor_to,
    local_date,
)
from tickloom.functions.numbers import integer_divide
from tickloom.operators.bars import calendar_bars
from tickloom.operators.series import assign_blocks, up_to_current, with_neighbours
from tickloom.operators.ticks import dated, priced
from tickloom.schemas import BAR_KEY, BAR_PRICES, TICK_COLUMNS

# One bad timestamp can create a gap of millions of days, so date sequences are generated in chunks of this size.
_RUN_DAYS = 4096


def audit_bars(
    stored_bars: DataFrame, ticks: DataFrame, zone: str = NEW_YORK
) -> DataFrame:
    """Compare stored bars with bars recomputed from ticks. A refresh does not fix ``open_differs`` mismatches."""

    def nest_prices(bars: DataFrame, name: str) -> DataFrame:
        return bars.select(*BAR_KEY, struct(*BAR_PRICES).alias(name))

    stored = col("stored")
    recomputed = col("fresh")

    def differs(field: str) -> Column:
        return ~stored[field].eqNullSafe(recomputed[field])

    status = (
        when(stored.isNull(), "missing")
        .when(recomputed.isNull(), "no_ticks")
        .when(differs("high") | differs("low") | differs("close"), "stale")
        .when(differs("open"), "open_differs")
        .otherwise("equal")
    )
    above_high = (
        greatest(stored["open"], stored["close"], stored["low"]) > stored["high"]
    )
    below_low = least(stored["open"], stored["close"]) < stored["low"]
    return (
        nest_prices(stored_bars, "stored")
        .join(nest_prices(calendar_bars(ticks, zone=zone), "fresh"), BAR_KEY, "full")
        .select(
            *BAR_KEY,
            status.alias("status"),
            stored["open"].alias("stored_open"),
            recomputed["open"].alias("fresh_open"),
            coalesce(above_high | below_low, lit(False)).alias("out_of_range"),
        )
    )


def compute_daily_coverage(ticks: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """Count the minutes with a price per market and day, for every day from the market's first to its last."""
    minute_counts = (
        dated(ticks)
        .groupBy("market_id", floor_to("time_raw", MINUTE_MS).alias("minute_ms"))
        .agg(count("*").alias("ticks"), count("price").alias("prices"))
    )
    daily_counts = minute_counts.groupBy(
        "market_id", local_date("minute_ms", zone).alias("active_day")
    ).agg(
        F.sum("ticks").alias("ticks"),
        F.sum(col("ticks") - col("prices")).alias("null_prices"),
        count_if(col("prices") > 0).alias("covered_minutes"),
    )
    next_active_day = lead("active_day").over(
        Window.partitionBy("market_id").orderBy("active_day")
    )
    day_length_ms = day_start_ms(date_add("local_date", 1), zone) - day_start_ms(
        "local_date", zone
    )
    is_active = col("local_date") == col("active_day")
    return (
        daily_counts.withColumn(
            "until", coalesce(date_sub(next_active_day, 1), "active_day")
        )
        .withColumn(
            "run",
            explode(
                sequence(unix_date("active_day"), unix_date("until"), lit(_RUN_DAYS))
            ),
        )
        .withColumn(
            "day",
            explode(
                sequence("run", least(col("run") + _RUN_DAYS - 1, unix_date("until")))
            ),
        )
        .withColumn("local_date", date_from_unix_date("day"))
        .select(
            "market_id",
            "local_date",
            integer_divide(day_length_ms, MINUTE_MS).cast("int").alias("day_minutes"),
            *(
                when(is_active, col(name)).otherwise(0).alias(name)
                for name in daily_counts.columns[2:]
            ),
        )
    )


def find_spikes(
    ticks: DataFrame,
    min_share: Decimal = Decimal("0.05"),
    min_step: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Return ticks that deviate from their centred five-tick median.

    The deviation must exceed both ``min_step`` and ``min_share`` times the absolute median.
    """
    offsets = {
        "before_2": ("price", -2),
        "before_1": ("price", -1),
        "after_1": ("price", 1),
        "after_2": ("price", 2),
    }
    # The middle two of the four neighbours, in either order; the median is the price clamped between them.
    middle_a = greatest(least("before_2", "before_1"), least("after_1", "after_2"))
    middle_b = least(greatest("before_2", "before_1"), greatest("after_1", "after_2"))
    median = greatest(
        least(middle_a, middle_b), least(greatest(middle_a, middle_b), "price")
    )
    deviation = F.abs(col("price") - col("local_median"))
    return (
        with_neighbours(assign_blocks(priced(ticks)), offsets)
        .filter(col("before_2").isNotNull() & col("after_2").isNotNull())
        .select(*TICK_COLUMNS, median.alias("local_median"))
        .filter(
            (deviation > min_step) & (deviation > F.abs("local_median") * min_share)
        )
    )


def _find_runs_within_blocks(ticks: DataFrame) -> DataFrame:
    block_window = Window.partitionBy("market_id", "block").orderBy("time_raw")
    price = col("price")

    def get_run_start_value(column: str) -> Column:
        return F.max(when(~price.eqNullSafe(col("before")), col(column))).over(
            up_to_current(block_window)
        )

    return (
        assign_blocks(ticks)
        .withColumns(
            {
                "position": row_number().over(block_window),
                "before": lag(price).over(block_window),
                "after": lead(price).over(block_window),
            }
        )
        .withColumns(
            {
                "first_time_raw": get_run_start_value("time_raw"),
                "first_position": get_run_start_value("position"),
            }
        )
        .filter(~price.eqNullSafe(col("after")))
        .select(
            "market_id",
            "first_time_raw",
            col("time_raw").alias("last_time_raw"),
            "price",
            (col("position") - col("first_position") + 1).alias("ticks"),
            (col("first_position") == 1).alias("opens_block"),
            col("after").isNull().alias("closes_block"),
        )
    )


def find_frozen_runs(
    ticks: DataFrame, min_ticks: int = 3, min_duration_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Find each market's runs of consecutive ticks with an unchanged price.

    Runs are first detected within hourly blocks. Only those that already meet the thresholds or
    touch a block boundary are passed to the per-market window that merges them across blocks.
    """
    duration_ms = try_subtract("last_time_raw", "first_time_raw")
    is_frozen = (col("ticks") >= min_ticks) & (
        duration_ms.isNull() | (duration_ms >= min_duration_ms)
    )
    market_window = Window.partitionBy("market_id").orderBy("first_time_raw")
    continues_run = col("opens_block") & col("price").eqNullSafe(
        lag("price").over(market_window)
    )
    return (
        _find_runs_within_blocks(priced(ticks))
        .filter(col("opens_block") | col("closes_block") | is_frozen)
        .withColumn("starts_run", ~continues_run)
        .withColumn("run", count_if("starts_run").over(up_to_current(market_window)))
        .groupBy("market_id", "run")
        .agg(
            F.min("first_time_raw").alias("first_time_raw"),
            F.max("last_time_raw").alias("last_time_raw"),
            F.min("price").alias("price"),
            F.sum("ticks").alias("ticks"),
        )
        .filter(is_frozen)
        .drop("run")
    )
