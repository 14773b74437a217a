"""Operators on ticks in arrival order (``seq``), using blocks to spread a high-volume market across tasks."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickloom.operators.series import with_running_aggregates

TICKS_PER_BLOCK = 250_000

# Block ID for seed rows that carry state from earlier batches.
EARLIER_BLOCK = -1


def assign_arrival_blocks(
    ticks: DataFrame, ticks_per_block: int = TICKS_PER_BLOCK
) -> DataFrame:
    """Add ``block``, which increases with ``seq`` and splits the ticks into roughly equal-sized groups.

    Sequence numbers can have arbitrary gaps, so block boundaries are their quantiles. These are
    computed eagerly, so a tick gets the same block whenever it is recomputed.
    """
    num_blocks = max(
        math.ceil(ticks.count() / ticks_per_block),
        ticks.sparkSession.sparkContext.defaultParallelism,
        2,
    )
    boundaries = ticks.approxQuantile(
        "seq", [block / num_blocks for block in range(1, num_blocks)], 0.1 / num_blocks
    )
    splits = [-math.inf, *(sorted(set(boundaries)) or [0.0]), math.inf]
    bucketed = Bucketizer(splits=splits, inputCol="seq", outputCol="block").transform(
        ticks
    )
    return bucketed.withColumn("block", col("block").cast("int"))


def with_max_prior_time(ticks: DataFrame, prior_state: DataFrame) -> DataFrame:
    """Add ``newest_time_raw``: the maximum event time among the market's earlier arrivals.

    ``prior_state`` holds that column for each market, covering everything that arrived before ``ticks``.
    """
    seeds = prior_state.select(
        "market_id", "newest_time_raw", lit(EARLIER_BLOCK).alias("block")
    )
    rows = ticks.withColumn("newest_time_raw", col("time_raw")).unionByName(
        seeds, allowMissingColumns=True
    )
    return with_running_aggregates(
        rows,
        {"newest_time_raw": F.max("newest_time_raw")},
        order=["seq"],
        include_current=False,
    )
