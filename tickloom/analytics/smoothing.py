"""Per-tick trailing window statistics and exponential moving averages."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    desc,
    exp,
    greatest,
    inline,
    lag,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    try_add,
    try_divide,
    when,
    zeroifnull,
)

from tickloom.functions.clock import HOUR_MS, MINUTE_MS, floor_to
from tickloom.operators.groups import map_sorted_groups
from tickloom.operators.series import BLOCK_KEY, assign_blocks, up_to_current
from tickloom.operators.ticks import priced
from tickloom.schemas import TICK_KEY

# The trailing window sorts use about 400 bytes per tick, or roughly 200 MB per task.
TICKS_PER_TASK = 500_000


def _expand_to_window_cells(
    ticks: DataFrame, window_ms: int, ticks_per_task: int
) -> DataFrame:
    """Emit each tick twice: as a head row in its own ``cell`` and as a tail row in the next cell.

    Rows are shuffled by block and duplicated afterwards, so only a block's last cell is shuffled twice.
    The partition count is based on the row count, since Spark would use the compressed size, which is
    far smaller than the data being sorted.
    """
    num_partitions = max(
        math.ceil(ticks.count() / ticks_per_task),
        ticks.sparkSession.sparkContext.defaultParallelism,
        2,
    )
    # A market has at most one tick per millisecond, so a block's width bounds its row count even in a burst.
    block_ms = window_ms * max(1, min(HOUR_MS, ticks_per_task) // window_ms)
    cell = floor_to("time_raw", window_ms)
    next_cell = try_add(cell, lit(window_ms))
    # Inline market_id with the block: Spark would drop a constant market_id from the window keys and shuffle again.
    block_keys = [
        struct("market_id", floor_to(start, block_ms).alias("block"))
        for start in (cell, next_cell)
    ]
    cell_assignments = array(
        struct(cell.alias("cell"), lit(True).alias("is_head")),
        struct(next_cell.alias("cell"), lit(False).alias("is_head")),
    )
    return (
        ticks.select(inline(array_distinct(array(*block_keys))), "time_raw", "price")
        .repartition(num_partitions, *BLOCK_KEY)
        .select(
            "*",
            pmod("time_raw", lit(window_ms)).alias("offset"),
            inline(cell_assignments),
        )
        .filter(floor_to("cell", block_ms).eqNullSafe(col("block")))
    )


def compute_trailing_stats(
    ticks: DataFrame, window_ms: int = MINUTE_MS, ticks_per_task: int = TICKS_PER_TASK
) -> DataFrame:
    """Compute the count, mean, high and low of the prices in the ``window_ms`` up to and including each tick.

    Spark recomputes a sliding frame for every row, which is quadratic in a burst. Instead, time
    is bucketed into cells of the window's width. A window is then the head of its tick's cell plus
    the tail of the previous cell, and both are plain running aggregates.

    Triggers an eager count so that each task gets about ``ticks_per_task`` ticks regardless of input size.
    """

    def build_running_aggs(
        prefix: str, condition: Column, window: WindowSpec
    ) -> dict[str, Column]:
        price = when(condition, col("price"))
        aggregates = {
            "count": F.count(price),
            "sum": F.sum(price),
            "high": F.max(price),
            "low": F.min(price),
        }
        return {
            f"{prefix}_{name}": agg.over(up_to_current(window))
            for name, agg in aggregates.items()
        }

    cell_window = Window.partitionBy("cell", *BLOCK_KEY)
    is_head = col("is_head")
    count = col("head_count") + col("tail_count")
    total = zeroifnull("head_sum") + zeroifnull("tail_sum")
    return (
        _expand_to_window_cells(ticks, window_ms, ticks_per_task)
        .withColumns(
            build_running_aggs(
                "tail", ~is_head, cell_window.orderBy(desc("offset"), desc("is_head"))
            )
        )
        .filter(is_head)
        .withColumns(build_running_aggs("head", is_head, cell_window.orderBy("offset")))
        .select(
            *TICK_KEY,
            count.alias("window_ticks"),
            try_divide(total.cast("double"), count).alias("mean_price"),
            greatest("head_high", "tail_high").alias("high"),
            least("head_low", "tail_low").alias("low"),
        )
    )


def _propagate_decayed_changes(
    half_life_ms: int, blocks: pa.Table, offsets: np.ndarray
) -> pa.Table:
    """Sum the price changes up to each block's first tick, decayed to the start of the block."""
    block_start, first_price, last_price, changes, last_growth = (
        blocks[name].to_numpy()
        for name in ("block", "first_price", "last_price", "changes", "last_growth")
    )
    contributions = (
        changes[:-1] + (first_price[1:] - last_price[:-1]) * last_growth[:-1]
    )
    decay = np.exp2(-np.abs(np.diff(block_start.astype(float))) / half_life_ms)
    # Reset the accumulated state at market boundaries.
    decay[offsets[1:-1] - 1] = 0
    earlier_changes = [0.0]
    for contribution, factor in zip(contributions.tolist(), decay.tolist()):
        earlier_changes.append((earlier_changes[-1] + contribution) * factor)
    return blocks.select(BLOCK_KEY).append_column("earlier_changes", [earlier_changes])


def decayed_average(ticks: DataFrame, half_life_ms: int = HOUR_MS) -> DataFrame:
    """Compute an exponential moving average with half-life ``half_life_ms`` at every priced tick.

    The average equals the price minus the sum of all price changes so far, each decayed by its
    age. Within a block that is a running sum. Only one value per block, the sum at its first tick,
    is propagated across a market's blocks. A constant price therefore yields exactly that price.
    """
    block_ms = min(HOUR_MS, 16 * half_life_ms)
    block_window = Window.partitionBy(*BLOCK_KEY).orderBy("time_raw")

    def compute_weight(time: Column) -> Column:
        """Return the weight of a change at ``time`` relative to one at the start of its block."""
        return exp((time - col("block")) * (np.log(2) / half_life_ms))

    change = (col("price") - lag("price").over(block_window)) * compute_weight(
        lag("time_raw").over(block_window)
    )
    # The final join implies non-null keys. Filtering explicitly here lets both branches reuse one shuffle.
    block_ticks = (
        assign_blocks(priced(ticks), block_ms=block_ms)
        .filter(
            col("market_id").isNotNull()
            & col("time_raw").isNotNull()
            & col("block").isNotNull()
        )
        .withColumn("price", col("price").cast("double"))
        .withColumn("change", coalesce(change, lit(0.0)))
        .withColumn("changes", F.sum("change").over(up_to_current(block_window)))
    )
    summaries = block_ticks.groupBy(*BLOCK_KEY).agg(
        min_by("price", "time_raw").alias("first_price"),
        max_by("price", "time_raw").alias("last_price"),
        max_by("changes", "time_raw").alias("changes"),
        compute_weight(F.max("time_raw")).alias("last_growth"),
    )

    schema = "market_id string, block bigint, earlier_changes double"
    initial_states = map_sorted_groups(
        summaries,
        ["market_id"],
        "block",
        partial(_propagate_decayed_changes, half_life_ms),
        schema,
    )
    decayed_changes = (col("earlier_changes") + col("changes")) / compute_weight(
        col("time_raw")
    )
    return block_ticks.join(initial_states, BLOCK_KEY).select(
        *TICK_KEY, (col("price") - decayed_changes).alias("decayed_average")
    )
