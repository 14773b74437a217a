"""Market settings: which markets to collect, where their history is stored and which to aggregate into bars.

Settings remain a DataFrame of arbitrary size with ``schemas.MARKETS_SCHEMA`` and are applied to ticks only
through joins. Rows are collected to the driver only when each identifies a file or database table to process.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, count_distinct

from tickloom.runtime import MAX_BROADCAST_ROWS


def require_unique(markets: DataFrame, *columns: str) -> None:
    """Raise ``ValueError`` if any of ``columns`` contains duplicate or null values."""
    row_count, *distinct_counts = markets.agg(
        count("*"), *map(count_distinct, columns)
    ).first()
    for column, distinct_count in zip(columns, distinct_counts):
        if distinct_count < row_count:
            raise ValueError(f"every market needs a {column} of its own")


def filter_aggregation_enabled(markets: DataFrame) -> DataFrame:
    """Return markets whose ``run_aggregation`` is ``true`` (case-insensitive; whitespace is not trimmed)."""
    return markets.filter(col("run_aggregation").rlike(r"(?i)\Atrue\z"))


def filter_with_archive(markets: DataFrame) -> DataFrame:
    return markets.filter(col("parquet_file") != "")


def market_ids(markets: DataFrame) -> DataFrame:
    """Return market IDs for joining with ticks. Runs a count and adds a broadcast hint if it is within the limit."""
    ids = markets.select("market_id")
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_ROWS else ids
