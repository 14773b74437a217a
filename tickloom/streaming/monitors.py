"""Streaming feed monitors: health metrics, sessions, late ticks and price amendments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_subtract, unix_millis

from tickloom.functions.clock import HOUR_MS, MINUTE_MS, floor_to
from tickloom.operators.arrivals import assign_arrival_blocks, with_max_prior_time
from tickloom.operators.frames import (
    MALFORMED,
    TICK,
    arrival_delay,
    classify_frames,
    feed_ticks,
)
from tickloom.operators.series import merge_intervals
from tickloom.operators.spans import Footprint
from tickloom.operators.ticks import deduplicate_ticks
from tickloom.runtime import cached
from tickloom.schemas import PRICE, TICK_KEY, TICKS_SCHEMA
from tickloom.sources.stores import TickTable
from tickloom.sources.table import Table
from tickloom.streaming.job import FeedJob

_HOUR_KEY = ["market_id", "hour_ms"]
_HEALTH_COUNTS = ["frames", "ticks", "null_prices", "malformed"]


class _HourlyHealthTable(Table):
    def __init__(self, spark: SparkSession, path: str):
        count_fields = ", ".join(f"{name} bigint" for name in _HEALTH_COUNTS)
        super().__init__(
            spark,
            path,
            f"market_id string, hour_ms bigint, {count_fields}, max_delay_ms bigint",
            "hour_ms",
        )

    def resolve(self, df: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in _HEALTH_COUNTS)
        return df.groupBy(*_HOUR_KEY).agg(
            *sum_exprs, F.max("max_delay_ms").alias("max_delay_ms")
        )


class FeedHealth(FeedJob):
    """Aggregate feed health metrics per connection and arrival hour.

    Tracks the maximum delay and counts of frames, valid ticks, null prices and malformed frames.
    Each batch appends partial aggregates that are merged on read, so the stream is stateless
    and every frame is counted regardless of how late it arrives.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.output = _HourlyHealthTable(spark, f"{folder}/output")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_tick = col("outcome") == TICK
        arrival_hour = floor_to(unix_millis("received_at"), HOUR_MS)
        hourly_groups = classify_frames(batch_df).groupBy(
            "market_id", arrival_hour.alias("hour_ms")
        )
        metrics_df = hourly_groups.agg(
            count("*").alias("frames"),
            count_if(is_tick).alias("ticks"),
            count_if(is_tick & col("price").isNull()).alias("null_prices"),
            count_if(col("outcome").isin(*MALFORMED)).alias("malformed"),
            F.max(arrival_delay()).alias("max_delay_ms"),
        )
        self.output.append(metrics_df, batch_id)


class _SessionTable(Table):
    def __init__(self, spark: SparkSession, path: str, max_pause_ms: int):
        super().__init__(
            spark,
            path,
            "market_id string, first_ms bigint, last_ms bigint, frames bigint",
            "first_ms",
        )
        self.max_pause_ms = max_pause_ms

    def resolve(self, df: DataFrame) -> DataFrame:
        return merge_intervals(
            df, "first_ms", "last_ms", self.max_pause_ms, sums=["frames"]
        )


class FeedSessions(FeedJob):
    """Sessionize all frames of each connection, including the session that is still open.

    Frames are pre-aggregated into time buckets of width ``max_pause_ms``, so no gap within a
    bucket can split a session. Each batch appends its sessions without reading the stored ones.
    Sessions within the gap threshold are merged on read, regardless of arrival order.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_pause_ms: int = 30 * MINUTE_MS
    ):
        super().__init__(spark, folder)
        self.max_pause_ms = max_pause_ms
        self.output = _SessionTable(spark, f"{folder}/output", max_pause_ms)

    def transform(self, frames_df: DataFrame) -> DataFrame:
        return frames_df.select(
            "market_id", unix_millis("received_at").alias("arrival_ms")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        buckets_df = batch_df.groupBy(
            "market_id", floor_to("arrival_ms", self.max_pause_ms)
        ).agg(
            F.min("arrival_ms").alias("first_ms"),
            F.max("arrival_ms").alias("last_ms"),
            count("*").alias("frames"),
        )
        self.output.append(self.output.resolve(buckets_df), batch_id)


class LateTicks(FeedJob):
    """Detect ticks more than ``tolerance_ms`` behind the maximum event time previously seen for their market."""

    def __init__(self, spark: SparkSession, folder: str, tolerance_ms: int = MINUTE_MS):
        super().__init__(spark, folder)
        self.tolerance_ms = tolerance_ms
        self.newest = Table(
            spark, f"{folder}/newest", "market_id string, newest_time_raw bigint"
        )
        schema = "seq bigint, market_id string, time_raw bigint, newest_time_raw bigint, behind_ms bigint"
        self.output = Table(spark, f"{folder}/output", schema)

    def transform(self, frames_df: DataFrame) -> DataFrame:
        return feed_ticks(frames_df).select("seq", *TICK_KEY)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # State is committed last, so a retried batch either sees unchanged state or is already complete.
        snapshot = self.newest.snapshot()
        if snapshot.holds_batch(batch_id):
            return
        state_df = self.newest.scan(snapshot.parts)
        with cached(batch_df):
            ticks_df = with_max_prior_time(assign_arrival_blocks(batch_df), state_df)
            late_df = ticks_df.filter(
                col("time_raw")
                < try_subtract("newest_time_raw", lit(self.tolerance_ms))
            )
            self.output.append(
                late_df.withColumn(
                    "behind_ms", try_subtract("newest_time_raw", "time_raw")
                ),
                batch_id,
            )

            times_df = batch_df.select(
                "market_id", col("time_raw").alias("newest_time_raw")
            ).unionByName(state_df)
            new_state_df = times_df.groupBy("market_id").agg(
                F.max("newest_time_raw").alias("newest_time_raw")
            )
            self.newest.overwrite(new_state_df, snapshot, batch=batch_id)


class PriceAmendments(FeedJob):
    """Detect duplicate ticks whose price differs from the first tick for their key. The store ignores these."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = TickTable(
            spark, f"{folder}/seen", schema=f"{TICKS_SCHEMA}, seq bigint"
        )
        price_fields = f"kept_price {PRICE}, ignored_price {PRICE}"
        schema = f"seq bigint, market_id string, time_raw bigint, first_seq bigint, {price_fields}"
        self.output = Table(spark, f"{folder}/output", schema)

    def transform(self, frames_df: DataFrame) -> DataFrame:
        return feed_ticks(frames_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            footprint = Footprint.of_batch(batch_df)
            self.seen.insert_absent(deduplicate_ticks(batch_df), footprint)
            stored_df = self.seen.read(footprint).withColumnsRenamed(
                {"seq": "first_seq", "price": "kept_price"}
            )
            joined_df = batch_df.withColumnRenamed("price", "ignored_price").join(
                stored_df, TICK_KEY
            )
            self.output.append(
                joined_df.filter(~col("ignored_price").eqNullSafe(col("kept_price"))),
                batch_id,
            )
