"""Tick normalization, validation and deduplication. Ticks are keyed by market and millisecond timestamp."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnan,
    lit,
    max_by,
    min_by,
    try_subtract,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType, NumericType, StructType

from tickloom.functions.clock import NEW_YORK, local_time, in_calendar_range
from tickloom.operators.series import assign_blocks, with_running_aggregates
from tickloom.schemas import PRICE, TICK_COLUMNS, TICK_JOIN_KEY, TICK_KEY


class ArchiveLayoutError(ValueError):
    """Raised when a required archive column is missing or has an unsupported type."""


def priced(ticks: DataFrame) -> DataFrame:
    return ticks.select(*TICK_COLUMNS).filter(col("price").isNotNull())


def filter_positive_prices(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a positive price, as required for ratios and logarithms."""
    return ticks.select(*TICK_COLUMNS).filter(col("price") > 0)


def dated(ticks: DataFrame) -> DataFrame:
    """Keep ticks within the date range that calendar reports support. :func:`count_undated` counts the rest."""
    return ticks.filter(in_calendar_range("time_raw"))


def count_undated(ticks: DataFrame) -> DataFrame:
    """Count each market's total ticks and those outside the calendar range, such as nanosecond timestamps."""
    undated_count = count_if(~in_calendar_range("time_raw"))
    return ticks.groupBy("market_id").agg(
        count("*").alias("ticks"), undated_count.alias("undated")
    )


def with_local_time(ticks: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """Add ``time_est``, each tick's local time adjusted for daylight saving."""
    return ticks.withColumn("time_est", local_time("time_raw", zone))


def check_archive_layout(schema: StructType) -> None:
    """Validate the ``time_raw`` and ``price`` columns. Unlike in Spark, names are matched case-sensitively."""
    for name, expected_type in (("time_raw", IntegralType), ("price", NumericType)):
        if name not in schema.names:
            raise ArchiveLayoutError(
                f"column {name} is missing; found {', '.join(schema.names)}"
            )
        if not isinstance(schema[name].dataType, expected_type):
            raise ArchiveLayoutError(
                f"column {name} has the type {schema[name].dataType.simpleString()}"
            )


def normalize_archive(archive: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Cast raw archive rows to the storage types and add a ``status``: ok, null_time or bad_price.

    Prices are rounded to cents from their shortest decimal representation, with ties away from zero. NaN
    is treated as a missing price; infinite or overflowing prices are invalid. ``raw_price`` preserves the
    input value. Other columns are dropped unless listed in ``passthrough_cols``.
    """
    check_archive_layout(archive.schema)
    price = col("price").try_cast(PRICE)
    raw_price = col("price").cast("double")
    status = (
        when(col("time_raw").isNull(), "null_time")
        .when(price.isNull() & raw_price.isNotNull() & ~isnan(raw_price), "bad_price")
        .otherwise("ok")
    )
    return archive.select(
        "market_id",
        col("time_raw").cast("bigint").alias("time_raw"),
        price.alias("price"),
        status.alias("status"),
        raw_price.alias("raw_price"),
        *passthrough_cols,
    )


def find_key_violations(archive: DataFrame) -> DataFrame:
    """Return the null and duplicate keys in a raw archive, with their distinct price counts."""
    check_archive_layout(archive.schema)
    price = when(~isnan("price"), col("price"))
    is_null_key = col("time_raw").isNull()
    return (
        archive.groupBy(*TICK_KEY, price.alias("price"))
        .agg(count("*").alias("copies"))
        .groupBy(*TICK_KEY)
        .agg(
            F.sum("copies").alias("row_count"), count("price").alias("distinct_prices")
        )
        .filter(is_null_key | (col("row_count") > 1))
        .withColumn("problem", when(is_null_key, "null_key").otherwise("repeated_key"))
        .select(*TICK_KEY, "problem", "row_count", "distinct_prices")
    )


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Keep the tick with the lowest ``seq`` for each key, even if its price is null."""
    return ticks.groupBy(*TICK_KEY).agg(
        min_by("price", "seq").alias("price"), F.min("seq").alias("seq")
    )


def filter_new_ticks(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming ticks whose key is not already stored."""
    return incoming.join(stored.select(*TICK_KEY), TICK_JOIN_KEY, "left_anti").select(
        *incoming.columns
    )


def count_per_market(**tables: DataFrame) -> DataFrame:
    """Return row counts for several tables, with one column per table and one row per market."""
    labelled = [
        df.select("market_id", lit(name).alias("counted_as"))
        for name, df in tables.items()
    ]
    counts = [count_if(col("counted_as") == name).alias(name) for name in tables]
    return reduce(DataFrame.unionByName, labelled).groupBy("market_id").agg(*counts)


def in_time_order(ticks: DataFrame) -> DataFrame:
    """Number each market's ticks by timestamp and add the elapsed time and price change since the previous tick."""
    seeded = assign_blocks(ticks.select(*TICK_COLUMNS)).withColumns(
        {
            "earlier": lit(1).cast("bigint"),
            "previous_time": col("time_raw"),
            "previous_price": col("price"),
        }
    )
    aggregates = {
        "earlier": F.sum("earlier"),
        "previous_time": F.max("previous_time"),
        "previous_price": max_by("previous_price", "previous_time"),
    }
    return with_running_aggregates(seeded, aggregates, include_current=False).select(
        *TICK_COLUMNS,
        (zeroifnull("earlier") + 1).alias("tick_no"),
        try_subtract("time_raw", "previous_time").alias("elapsed_ms"),
        (col("price") - col("previous_price")).alias("price_change"),
    )


def summarize_markets(markets: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return tick counts, time range and latest price for each listed market, including those without ticks."""
    tick_stats = ticks.groupBy("market_id").agg(
        count("*").alias("ticks"),
        count_if(col("price").isNull()).alias("null_prices"),
        F.min("time_raw").alias("first_time_raw"),
        F.max("time_raw").alias("last_time_raw"),
        max_by("price", when(col("price").isNotNull(), col("time_raw"))).alias(
            "latest_price"
        ),
    )
    return markets.join(tick_stats, "market_id", "left").select(
        "market_id",
        col("ticks").isNotNull().alias("has_ticks"),
        zeroifnull("ticks").alias("ticks"),
        zeroifnull("null_prices").alias("null_prices"),
        "first_time_raw",
        "last_time_raw",
        "latest_price",
    )
