"""Skew-resistant window calculations over a market's full history.

A window partitioned by market alone would send a third of a table to a single core. These
operators split each series into time blocks, process the blocks in parallel and propagate only a few
rows per block across the series. A market has at most one tick per millisecond, so a one-hour
block never exceeds 3.6 million ticks, and a year has fewer than 8,800 blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count_if, lag, lead

from tickloom.functions.clock import HOUR_MS, floor_to

BY_MARKET = ("market_id",)
BLOCK_KEY = ["market_id", "block"]


def assign_blocks(
    df: DataFrame, time_col: str = "time_raw", block_ms: int = HOUR_MS
) -> DataFrame:
    """Add the ``block`` column that the other operators in this module partition by."""
    return df.withColumn("block", floor_to(time_col, block_ms))


def up_to_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_running_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, Column],
    order: Sequence[str] = ("time_raw",),
    keys: Sequence[str] = BY_MARKET,
    include_current: bool = True,
    wanted_blocks: DataFrame | None = None,
) -> DataFrame:
    """Replace each column named in ``aggregates`` with its running aggregate over the series.

    Each aggregate must give the same result when applied to its own partial results, as ``sum``, ``max``
    and ``max_by`` do, because each block is seeded with one carry-in row that summarizes all earlier blocks.
    ``block`` must be non-decreasing in ``order``, and the ``order`` columns must not be null. If
    ``wanted_blocks`` is given, other blocks contribute to the aggregates but are neither shuffled nor returned.
    """
    summaries = df.groupBy(*keys, "block").agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    preceding_blocks = before_current(Window.partitionBy(*keys).orderBy("block"))
    carry_in = summaries.withColumns(
        {name: agg.over(preceding_blocks) for name, agg in aggregates.items()}
    )
    df = df.unionByName(carry_in, allowMissingColumns=True)
    if wanted_blocks is not None:
        df = df.join(wanted_blocks, [*keys, "block"])

    block_window = Window.partitionBy(*keys, "block").orderBy(
        *map(asc_nulls_first, order)
    )
    frame = (
        up_to_current(block_window) if include_current else before_current(block_window)
    )
    is_input_row = col(order[0]).isNotNull()
    return df.withColumns(
        {name: agg.over(frame) for name, agg in aggregates.items()}
    ).filter(is_input_row)


def with_neighbours(
    df: DataFrame,
    neighbours: Mapping[str, tuple[str, int]],
    order: str = "time_raw",
    keys: Sequence[str] = BY_MARKET,
) -> DataFrame:
    """Add lag and lead columns over the series, regardless of the time gap between rows.

    ``neighbours`` maps each new column to a source column and a row offset, negative for preceding
    rows. Most rows are resolved within their own block. Rows near a block boundary are resolved
    in a second window that contains only boundary rows.
    """
    max_offset = max(abs(offset) for _, offset in neighbours.values())
    block_window = Window.partitionBy(*keys, "block").orderBy(order)
    boundary_window = Window.partitionBy(*keys).orderBy(order)

    def is_near_boundary(distance: int) -> Column:
        return (
            lag(order, distance).over(block_window).isNull()
            | lead(order, distance).over(block_window).isNull()
        )

    def shift_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: lead(source, offset).over(window)
            for name, (source, offset) in neighbours.items()
        }

    interior_rows = df.withColumns(
        {"at_edge": is_near_boundary(max_offset), **shift_columns(block_window)}
    ).filter(~col("at_edge"))
    boundary_rows = (
        df.withColumns(
            {
                "at_edge": is_near_boundary(max_offset),
                "seen_from_edge": is_near_boundary(2 * max_offset),
            }
        )
        .filter("seen_from_edge")
        .drop("seen_from_edge")
        .withColumns(shift_columns(boundary_window))
        .filter("at_edge")
    )
    return interior_rows.unionByName(boundary_rows).drop("at_edge")


def merge_intervals(
    intervals: DataFrame,
    start_col: str,
    end_col: str,
    max_gap: int,
    keys: Sequence[str] = BY_MARKET,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Merge closed time or date intervals that overlap or are at most ``max_gap`` apart.

    The columns in ``sums`` are summed. All intervals of a key are processed in one task, so pass
    a bounded number of intervals, such as one per day, rather than individual ticks.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    previous_max_end = F.max(end_col).over(before_current(window))
    return (
        intervals.withColumn("starts_run", col(start_col) > previous_max_end + max_gap)
        .withColumn("run", count_if("starts_run").over(window))
        .groupBy(*keys, "run")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *(F.sum(name).alias(name) for name in sums)
        )
        .drop("run")
    )
