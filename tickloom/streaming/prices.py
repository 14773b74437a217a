"""Streaming price views: minute bars, latest prices and cross rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, struct

from tickloom.functions.clock import MINUTE_MS, floor_to
from tickloom.functions.numbers import ratio
from tickloom.operators.bars import fixed_width_bars
from tickloom.operators.frames import feed_ticks
from tickloom.operators.spans import Footprint
from tickloom.operators.ticks import deduplicate_ticks
from tickloom.runtime import cached
from tickloom.schemas import OHLC_SCHEMA, PRICE, TICKS_SCHEMA
from tickloom.sources.stores import TickTable
from tickloom.sources.table import MergeOnReadTable, Table
from tickloom.streaming.job import FeedJob

_MINUTE_KEY = ["market_id", "start_ms"]


def _with_minute_start(ticks_df: DataFrame) -> DataFrame:
    return ticks_df.withColumn("start_ms", floor_to("time_raw", MINUTE_MS))


def _get_latest_ticks(ticks_df: DataFrame, *keys: str) -> DataFrame:
    """Return the latest tick per group by event time, breaking ties by earliest arrival."""
    sort_key = struct("time_raw", bitwise_not("seq").alias("earliness"), "price", "seq")
    latest_df = ticks_df.groupBy(*keys).agg(F.max(sort_key).alias("newest"))
    return latest_df.select(*keys, "newest.time_raw", "newest.price", "newest.seq")


class MinuteBars(FeedJob):
    """Maintain one-minute bars, including incomplete ones. Late ticks update their bar; duplicates are ignored."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = TickTable(spark, f"{folder}/seen")
        schema = f"market_id string, start_ms bigint, {OHLC_SCHEMA}, ticks bigint"
        self.output = MergeOnReadTable(
            spark, f"{folder}/output", schema, _MINUTE_KEY, "start_ms"
        )

    def transform(self, frames_df: DataFrame) -> DataFrame:
        return feed_ticks(frames_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            footprint = Footprint.of_batch(batch_df)
            self.seen.insert_absent(deduplicate_ticks(batch_df), footprint)
            self.output.upsert(
                fixed_width_bars(self.seen.read(footprint), MINUTE_MS), batch_id
            )


class LatestPrices(FeedJob):
    """Track each market's latest price. State is one row per market, which older ticks cannot overwrite."""

    state_partitions = 4

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.output = MergeOnReadTable(
            spark, f"{folder}/output", f"{TICKS_SCHEMA}, seq bigint", ["market_id"]
        )

    def transform(self, frames_df: DataFrame) -> DataFrame:
        return _get_latest_ticks(
            feed_ticks(frames_df).filter(col("price").isNotNull()), "market_id"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.upsert(batch_df, batch_id)


class _MinuteCloseTable(Table):
    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, f"{TICKS_SCHEMA}, seq bigint, start_ms bigint", "start_ms"
        )

    def resolve(self, df: DataFrame) -> DataFrame:
        return _get_latest_ticks(df, *_MINUTE_KEY)


class CrossRates(FeedJob):
    """Compute each market's price in units of ``lead`` for every minute in which both have an on-time tick.

    Both sides are aggregated to one closing price per minute before the join. A rate is recomputed
    when either side's close for that minute changes.
    """

    def __init__(
        self, spark: SparkSession, folder: str, lead: str, max_delay_ms: int = MINUTE_MS
    ):
        super().__init__(spark, folder)
        if lead is None:
            raise ValueError("cross rates need a lead market")
        self.lead = lead
        self.max_delay_ms = max_delay_ms
        self.closes = _MinuteCloseTable(spark, f"{folder}/closes")
        schema = f"market_id string, start_ms bigint, price {PRICE}, lead_price {PRICE}, rate double"
        self.output = MergeOnReadTable(
            spark, f"{folder}/output", schema, _MINUTE_KEY, "start_ms"
        )

    def transform(self, frames_df: DataFrame) -> DataFrame:
        is_on_time = col("delay_ms").between(-self.max_delay_ms, self.max_delay_ms)
        return _with_minute_start(
            feed_ticks(frames_df).filter(is_on_time & (col("price") > 0))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_lead = col("market_id") == self.lead
        with cached(_get_latest_ticks(batch_df, *_MINUTE_KEY)) as batch_closes_df:
            self.closes.append(batch_closes_df, batch_id)
            closes_df = self.closes.read(
                Footprint.of_batch(batch_closes_df, keys=(), time="start_ms")
            )
            lead_df = closes_df.filter(is_lead).select(
                "start_ms", col("price").alias("lead_price")
            )
            rates_df = (
                closes_df.filter(~is_lead)
                .join(lead_df, "start_ms")
                .withColumn("rate", ratio("price", "lead_price"))
            )
            self.output.upsert(rates_df, batch_id)
