"""Resample irregular ticks onto a regular time grid or another market's timestamps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    inline,
    last,
    least,
    lit,
    max_by,
    sequence,
    struct,
    try_add,
    when,
)

from tickloom.functions import clock
from tickloom.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, NEW_YORK
from tickloom.functions.numbers import integer_divide, ratio, to_cents
from tickloom.operators.bars import daily_bars
from tickloom.operators.series import assign_blocks, up_to_current
from tickloom.operators.ticks import dated, filter_positive_prices, priced
from tickloom.schemas import BAR_PRICES


def resample_prices(
    ticks: DataFrame, step_ms: int = HOUR_MS, max_age_ms: int = DAY_MS
) -> DataFrame:
    """Forward-fill each market's price to every multiple of ``step_ms`` while its age is below ``max_age_ms``."""
    latest_ticks = (
        priced(ticks)
        .groupBy("market_id", clock.ceil_to("time_raw", step_ms).alias("first_point"))
        .agg(
            F.max("time_raw").alias("time_raw"),
            max_by("price", "time_raw").alias("price"),
        )
    )
    superseded_at = F.lead("first_point").over(
        Window.partitionBy("market_id").orderBy("first_point")
    )
    return (
        latest_ticks.withColumn(
            "end_ms", least(superseded_at, try_add("time_raw", lit(max_age_ms)))
        )
        .filter(col("first_point") < col("end_ms"))
        .withColumn(
            "grid_ms", explode(sequence("first_point", col("end_ms") - 1, lit(step_ms)))
        )
        .select(
            "market_id",
            "grid_ms",
            "price",
            (col("grid_ms") - col("time_raw")).alias("age_ms"),
        )
    )


def compute_time_weighted_prices(
    ticks: DataFrame, max_hold_ms: int = HOUR_MS, zone: str = NEW_YORK
) -> DataFrame:
    """Compute the daily time-weighted average price (TWAP), holding each price for at most ``max_hold_ms``."""
    if not 0 < max_hold_ms <= DAY_MS // 2:
        raise ValueError("a price may be held for at most half a day")
    # Block width equals the maximum hold, so the only outside tick that can truncate a hold is the next block's first.
    block_ticks = assign_blocks(dated(priced(ticks)), block_ms=max_hold_ms)
    sentinel_rows = block_ticks.groupBy(
        "market_id", (col("block") - max_hold_ms).alias("block")
    ).agg(F.min("time_raw").alias("time_raw"))
    start = col("time_raw")
    end = col("end_ms")
    midnight = col("midnight_ms")
    next_time = F.lead(start).over(
        Window.partitionBy("market_id", "block").orderBy(start)
    )
    hold_intervals = (
        block_ticks.unionByName(sentinel_rows, allowMissingColumns=True)
        .withColumn("end_ms", least(next_time, start + max_hold_ms))
        .filter(col("price").isNotNull())
        .withColumn("day", clock.local_date(start, zone))
        .withColumn("midnight_ms", clock.day_start_ms(date_add("day", 1), zone))
    )
    durations_by_day = array(
        struct(
            col("day").alias("local_date"),
            (least(end, midnight) - start).alias("held_ms"),
        ),
        struct(
            date_add("day", 1).alias("local_date"), (end - midnight).alias("held_ms")
        ),
    )
    daily_totals = (
        hold_intervals.select("market_id", "price", inline(durations_by_day))
        .filter(col("held_ms") > 0)
        .groupBy("market_id", "local_date")
        .agg(
            F.sum("held_ms").alias("covered_ms"),
            F.sum(
                to_cents("price").cast("decimal(18,0)") * col("held_ms").cast("int")
            ).alias("cent_ms"),
        )
    )
    # Integer division keeps whole cents exact, so rounding cannot push the mean outside the input price range.
    weighted_sum = col("cent_ms")
    covered_ms = col("covered_ms")
    average = (
        integer_divide(weighted_sum, covered_ms)
        + ratio(weighted_sum % covered_ms, covered_ms)
    ) / 100
    return daily_totals.select(
        "market_id", "local_date", "covered_ms", average.alias("average_price")
    )


def compute_cross_rates(
    ticks: DataFrame, lead: str, max_age_ms: int = HOUR_MS
) -> DataFrame:
    """Divide other markets' prices by the lead market's as-of price, where that is at most ``max_age_ms`` old.

    All markets share one window partition per minute, seeded with the lead's last known
    price, so the lead's ticks are not replicated for every market.
    """
    ticks = filter_positive_prices(ticks)
    is_lead = col("market_id") == lead
    lead_seed_rows = resample_prices(
        ticks.filter(is_lead), MINUTE_MS, max_age_ms + 1
    ).select(
        "market_id",
        (col("grid_ms") - col("age_ms")).alias("time_raw"),
        "price",
        col("grid_ms").alias("block"),
    )
    running_window = up_to_current(
        Window.partitionBy("block").orderBy("time_raw", ~is_lead)
    )
    return (
        assign_blocks(ticks, block_ms=MINUTE_MS)
        .unionByName(lead_seed_rows)
        .withColumns(
            {
                f"lead_{name}": last(when(is_lead, col(name)), ignorenulls=True).over(
                    running_window
                )
                for name in ("time_raw", "price")
            }
        )
        .filter(~is_lead & (col("time_raw") - col("lead_time_raw") <= max_age_ms))
        .select("market_id", "time_raw", ratio("price", "lead_price").alias("price"))
    )


def build_daily_rate_bars(
    ticks: DataFrame, lead: str, max_age_ms: int = HOUR_MS, zone: str = NEW_YORK
) -> DataFrame:
    """Aggregate the output of :func:`compute_cross_rates` into daily bars."""
    bars = daily_bars(compute_cross_rates(ticks, lead, max_age_ms), zone)
    return bars.select("market_id", "period_date", *BAR_PRICES, "ticks")
