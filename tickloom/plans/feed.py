"""Plans that process a recorded feed as a batch table."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics.sketches import estimate_delay_quantiles
from tickloom.functions.numbers import parse_price, parse_bigint
from tickloom.operators.frames import (
    decode_frames,
    feed_ticks,
    triage_frames,
    filter_value_updates,
)
from tickloom.operators.ticks import deduplicate_ticks
from tickloom.plans import sql_parts as sql
from tickloom.sources.dataset import Dataset


def feed_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the shape and top-level fields of every frame, including heartbeats and errors."""
    return decode_frames(Dataset(spark, data_dir)["feed_frames"]).select(
        "seq",
        "market_id",
        "shape",
        "frame_type",
        "frame_id",
        parse_bigint("time_text").alias("time_raw"),
        parse_price("value_text").alias("price"),
    )


FEED_DECODE_SQL = f"""
    SELECT seq, market_id, shape, frame_type, frame_id,
        try_cast({sql.parse_decimal("time_text", "DECIMAL(38, 0)")} AS BIGINT) AS time_raw,
        {sql.parse_decimal("value_text", "DECIMAL(18, 2)")} AS price
    FROM {sql.DECODED_FRAMES}"""


def feed_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw frames that are value updates for their connection's subscribed market."""
    return filter_value_updates(Dataset(spark, data_dir)["feed_frames"]).select(
        "seq", "market_id", "frame"
    )


FEED_FILTER_SQL = f"""
    SELECT seq, market_id, frame FROM feed_frames
    WHERE seq IN (SELECT seq FROM {sql.DECODED_FRAMES} WHERE frame_type = 'value' AND frame_id = market_id)"""


def feed_frame_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each frame as an accepted tick or with its rejection reason."""
    return triage_frames(Dataset(spark, data_dir)["feed_frames"])


FEED_FRAME_TRIAGE_SQL = f"""
    SELECT seq, market_id,
        CASE WHEN outcome <> 'tick' THEN outcome
             WHEN seq = min(seq) OVER (PARTITION BY market_id, time_raw) THEN 'accepted' ELSE 'repeat' END AS outcome,
        time_raw, price
    FROM {sql.CLASSIFIED_FRAMES}"""


def tick_dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed's ticks, keeping the first to arrive for each key."""
    return deduplicate_ticks(feed_ticks(Dataset(spark, data_dir)["feed_frames"]))


TICK_DEDUP_FIRST_SQL = (
    f"SELECT market_id, time_raw, price, seq FROM {sql.DEDUPLICATED_FEED_TICKS}"
)


def feed_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each market's median and tail arrival latency, with a rank error of at most 0.2%."""
    return estimate_delay_quantiles(Dataset(spark, data_dir)["feed_frames"])
