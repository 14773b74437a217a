"""Streaming alerts for large price moves."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from tickloom.functions.numbers import from_cents, to_cents
from tickloom.operators.anchors import anchor_moves, block_anchors
from tickloom.operators.arrivals import (
    EARLIER_BLOCK,
    assign_arrival_blocks,
    with_max_prior_time,
)
from tickloom.operators.frames import feed_ticks
from tickloom.runtime import cached
from tickloom.schemas import PRICE, TICK_KEY, TICKS_SCHEMA
from tickloom.sources.table import Table
from tickloom.streaming.job import FeedJob


def _get_advancing_tick_blocks(ticks: DataFrame, state: DataFrame) -> DataFrame:
    """Return ticks that advance their market's event time, in arrival blocks preceded by a seed row from ``state``."""
    advances_event_time = col("newest_time_raw").isNull() | (
        col("time_raw") > col("newest_time_raw")
    )
    seed_rows = state.withColumnRenamed("newest_time_raw", "time_raw").withColumns(
        {"block": lit(EARLIER_BLOCK), "seq": lit(0).cast("bigint")}
    )
    ticks_with_prior_time = with_max_prior_time(assign_arrival_blocks(ticks), state)
    return (
        ticks_with_prior_time.filter(advances_event_time)
        .drop("newest_time_raw")
        .unionByName(seed_rows)
    )


def _compute_next_state(ticks: DataFrame, anchors: DataFrame) -> DataFrame:
    latest_times = ticks.groupBy("market_id").agg(
        F.max("time_raw").alias("newest_time_raw")
    )
    return latest_times.join(
        anchors.groupBy("market_id").agg(max_by("exit_cents", "block").alias("cents")),
        "market_id",
    )


class PriceAlerts(FeedJob):
    """Emit an alert when a market's price moves by at least ``threshold`` from its last alert price.

    Only ticks that advance a market's event time are considered, so late and replayed ticks never alert.
    A market's first price initializes the anchor without emitting an alert.
    """

    def __init__(
        self, spark: SparkSession, folder: str, threshold: Fraction = Fraction(2, 100)
    ):
        super().__init__(spark, folder)
        self.threshold = threshold
        self.state = Table(
            spark,
            f"{folder}/anchors",
            "market_id string, newest_time_raw bigint, cents bigint",
        )
        self.output = Table(
            spark,
            f"{folder}/output",
            f"seq bigint, {TICKS_SCHEMA}, anchor_price {PRICE}",
        )

    def transform(self, frames: DataFrame) -> DataFrame:
        return (
            feed_ticks(frames)
            .filter(col("price") > 0)
            .select("seq", *TICK_KEY, to_cents("price").alias("cents"))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # State is committed last, so a replayed batch either sees unchanged state or is already complete.
        snapshot = self.state.snapshot()
        if snapshot.holds_batch(batch_id):
            return
        with (
            cached(batch_df),
            cached(
                _get_advancing_tick_blocks(batch_df, self.state.scan(snapshot.parts))
            ) as ticks,
            cached(block_anchors(ticks, self.threshold)) as anchors,
        ):
            price_cols = {
                "price": from_cents("cents"),
                "anchor_price": from_cents("anchor_cents"),
            }
            self.output.append(
                anchor_moves(ticks, anchors, self.threshold).withColumns(price_cols),
                batch_id,
            )
            self.state.overwrite(
                _compute_next_state(ticks, anchors), snapshot, batch=batch_id
            )
