"""Gap detection in a tick series, and matching of another series' ticks to those gaps.

Both use time buckets (``cell``) as wide as the longest allowed pause. No gap fits inside a bucket,
so only each bucket's first and last ticks are needed. Each window partition holds one block of
buckets, about a month at the default width, plus one row summarizing all earlier blocks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lag,
    lit,
    struct,
    try_subtract,
)

from tickloom.functions.clock import MINUTE_MS, floor_to
from tickloom.operators.series import BY_MARKET, assign_blocks, with_running_aggregates
from tickloom.runtime import broadcast_if_small

MAX_PAUSE_MS = 30 * MINUTE_MS
GAP_BOUND_COLUMNS = ["last_before_ms", "first_after_ms"]

_CELLS_PER_BLOCK = 1440


def _max_over_prior_cells(
    cells: DataFrame, columns: Sequence[str], cell_ms: int, keys: Sequence[str]
) -> DataFrame:
    """Replace each of ``columns`` with its maximum over the preceding cells of the same key."""
    blocks = assign_blocks(cells, "cell", _CELLS_PER_BLOCK * cell_ms)
    return with_running_aggregates(
        blocks,
        {name: F.max(name) for name in columns},
        ["cell"],
        keys,
        include_current=False,
    )


def find_gaps(
    ticks: DataFrame, max_pause_ms: int = MAX_PAUSE_MS, keys: Sequence[str] = BY_MARKET
) -> DataFrame:
    """Return the pairs of consecutive timestamps more than ``max_pause_ms`` apart, per key."""
    cells = ticks.groupBy(*keys, floor_to("time_raw", max_pause_ms).alias("cell")).agg(
        F.min("time_raw").alias("first_after_ms"),
        F.max("time_raw").alias("last_before_ms"),
    )
    return (
        _max_over_prior_cells(cells, ["last_before_ms"], max_pause_ms, keys)
        .filter(
            try_subtract("first_after_ms", lit(max_pause_ms)) > col("last_before_ms")
        )
        .select(*keys, *GAP_BOUND_COLUMNS)
    )


def ticks_in_gaps(
    ticks: DataFrame,
    gaps: DataFrame,
    max_pause_ms: int = MAX_PAUSE_MS,
    keys: Sequence[str] = BY_MARKET,
) -> DataFrame:
    """Return the ticks strictly inside a gap from :func:`find_gaps`, each with that gap's bounds.

    A cell can only overlap the gap that starts in it and the last one that started before it. These
    are looked up for the cells that contain ticks, so the cost does not depend on the gap's length.
    """
    ticks = ticks.withColumn("cell", floor_to("time_raw", max_pause_ms))
    prior_bounds = {f"earlier_{bound}": bound for bound in GAP_BOUND_COLUMNS}
    cells = (
        gaps.withColumn("cell", floor_to("last_before_ms", max_pause_ms))
        .unionByName(ticks.select(*keys, "cell"), allowMissingColumns=True)
        .groupBy(*keys, "cell")
        .agg(*(F.max(bound).alias(bound) for bound in GAP_BOUND_COLUMNS))
        .withColumns({name: col(bound) for name, bound in prior_bounds.items()})
    )
    candidates = (
        _max_over_prior_cells(cells, list(prior_bounds), max_pause_ms, keys)
        .withColumn(
            "earlier_gap",
            struct(*(col(name).alias(bound) for name, bound in prior_bounds.items())),
        )
        .select(*keys, "cell", inline(array(struct(*GAP_BOUND_COLUMNS), "earlier_gap")))
        .filter(col("first_after_ms") > col("cell"))
    )
    is_in_gap = (col("time_raw") > col("last_before_ms")) & (
        col("time_raw") < col("first_after_ms")
    )
    return (
        ticks.join(broadcast_if_small(candidates), [*keys, "cell"])
        .filter(is_in_gap)
        .drop("cell")
    )


def remaining_pauses(gaps: DataFrame, backfill_ticks: DataFrame) -> DataFrame:
    """Count the :func:`ticks_in_gaps` for each market and gap, and find the longest remaining pause."""
    gap_key = ["market_id", *GAP_BOUND_COLUMNS]
    block_window = Window.partitionBy(*gap_key, "block").orderBy("time_raw")
    block_stats = (
        assign_blocks(backfill_ticks)
        .withColumn("pause", col("time_raw") - lag("time_raw").over(block_window))
        .groupBy(*gap_key, "block")
        .agg(
            count("*").alias("ticks"),
            F.min("time_raw").alias("first"),
            F.max("time_raw").alias("last"),
            F.max("pause").alias("pause"),
        )
    )
    gap_ends = gaps.select(
        *gap_key, lit(0).alias("ticks"), col("first_after_ms").alias("first")
    )
    prev_time = coalesce(
        lag("last").over(Window.partitionBy(*gap_key).orderBy("first")),
        "last_before_ms",
    )
    return (
        block_stats.unionByName(gap_ends, allowMissingColumns=True)
        .withColumn("pause", greatest("pause", try_subtract("first", prev_time)))
        .groupBy(*gap_key)
        .agg(
            F.sum("ticks").alias("ticks_added"), F.max("pause").alias("longest_left_ms")
        )
    )
