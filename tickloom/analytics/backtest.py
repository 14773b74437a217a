"""Backtest trades at tick level, since a bar does not show whether its high or low came first.

To avoid a range join between trades and ticks, hourly highs and lows are used to find the first hour after
the entry hour that reaches the target or stop. Only that hour and the entry hour are searched tick by tick.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tickloom.functions.moves import find_first_crossing, min_move_cents
from tickloom.functions.numbers import from_cents, to_cents
from tickloom.operators.groups import map_sorted_groups
from tickloom.operators.ranges import bars_of_ranges
from tickloom.operators.series import BLOCK_KEY, assign_blocks
from tickloom.operators.ticks import filter_positive_prices
from tickloom.runtime import broadcast_if_small, materialize

_ENTRY_KEY = ["market_id", "entry_time_raw", "entry_cents"]
_CROSSINGS_SCHEMA = "market_id string, entry_time_raw bigint, entry_cents bigint, time_raw bigint, high bigint"


@dataclass(frozen=True)
class _ExitFinder:
    target: Fraction
    stop: Fraction
    entries_per_task: int

    def _search(self, rows: pa.Table, offsets: np.ndarray) -> pa.Table:
        """Search forward from each entry for the first target or stop crossing in its group.

        Entry rows are interleaved with price rows. Their null highs and lows are filled with sentinels
        that never trigger a crossing.
        """
        entry_indices = np.flatnonzero(rows["entry_cents"].is_valid().to_numpy())
        entries = rows.select(_ENTRY_KEY).take(entry_indices)
        cents = entries["entry_cents"].to_numpy()
        highs = rows["high"].fill_null(0).to_numpy()
        lows = rows["low"].fill_null(np.iinfo(np.int64).max).to_numpy()
        upper = cents + min_move_cents(cents, self.target)
        lower = cents - min_move_cents(cents, self.stop)
        crossing_indices = find_first_crossing(highs, lows, entry_indices, upper, lower)
        in_group = (
            crossing_indices
            < offsets[np.searchsorted(offsets, entry_indices, side="right")]
        )
        crossings = rows.take(crossing_indices[in_group])
        entries = entries.filter(in_group)
        return entries.append_column("time_raw", crossings["time_raw"]).append_column(
            "high", crossings["high"]
        )

    def _first_crossings(
        self, prices: DataFrame, entries: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Find each entry's first crossing at or after its ``time_raw`` among prices with the same key.

        To mitigate skew, entries for hot keys are salted across tasks and their prices are replicated to each task.
        """
        entries = materialize(entries)
        num_tasks = ceil(count("*") / self.entries_per_task)
        task_counts = broadcast_if_small(
            entries.groupBy(*keys).agg(num_tasks.alias("tasks"))
        )
        salted = entries.join(task_counts, keys).withColumn(
            "task", pmod(xxhash64("entry_time_raw"), "tasks")
        )
        replicated = prices.join(task_counts, keys).withColumn(
            "task", explode(sequence(lit(0), col("tasks") - 1))
        )
        rows = salted.unionByName(replicated, allowMissingColumns=True).drop("tasks")
        return map_sorted_groups(
            rows, [*keys, "task"], "time_raw", self._search, _CROSSINGS_SCHEMA
        )

    def find(self, ticks: DataFrame, entries: DataFrame) -> DataFrame:
        """Return the first tick, if any, that reaches each entry's target or stop, ignoring trade expiry."""
        cents = to_cents("price")
        prices = assign_blocks(
            ticks.select(
                "market_id", "time_raw", cents.alias("high"), cents.alias("low")
            )
        )
        hourly_bars = prices.groupBy("market_id", col("block").alias("time_raw"))
        hourly_bars = hourly_bars.agg(
            F.max("high").alias("high"), F.min("low").alias("low")
        )

        entry_hours = assign_blocks(entries, "entry_time_raw")
        next_hours = entry_hours.select(
            *_ENTRY_KEY, (col("block") + 1).alias("time_raw")
        )
        crossing_hours = self._first_crossings(hourly_bars, next_hours, ["market_id"])
        crossing_hours = crossing_hours.select(
            *_ENTRY_KEY, col("time_raw").alias("block")
        )
        candidate_hours = entry_hours.unionByName(crossing_hours).withColumn(
            "time_raw", col("entry_time_raw")
        )
        crossings = self._first_crossings(prices, candidate_hours, BLOCK_KEY).groupBy(
            *_ENTRY_KEY
        )
        return crossings.agg(
            F.min("time_raw").alias("crossed_at"),
            min_by("high", "time_raw").alias("crossed_cents"),
        )


def backtest_trades(
    ticks: DataFrame,
    ranges: DataFrame,
    target: Fraction = Fraction(2, 100),
    stop: Fraction = Fraction(1, 100),
    entries_per_task: int = 500_000,
) -> DataFrame:
    """Simulate one long trade per range, with a take-profit at ``target`` and a stop-loss at ``stop``.

    Each trade enters at the range's first positive price. The ``outcome`` is target, stop, expired (closed
    at the range's last tick) or no_trade. Prices are compared exactly, and exits use the exit tick's
    actual time and price.
    """
    if not (0 < target <= 1 and 0 < stop <= 1):
        raise ValueError("target and stop must be above 0 and at most 1")
    ticks = filter_positive_prices(ticks)
    bars = bars_of_ranges(ticks, ranges).withColumnsRenamed(
        {"open_order": "entry_time_raw", "open": "entry_price"}
    )
    trades = materialize(bars.withColumn("entry_cents", to_cents("entry_price")))
    exits = _ExitFinder(target, stop, entries_per_task).find(
        ticks, trades.select(*_ENTRY_KEY).distinct()
    )

    in_range = col("crossed_at") <= col("close_order")
    is_gain = col("crossed_cents") > col("entry_cents")
    outcome = (
        when(in_range & is_gain, "target")
        .when(in_range, "stop")
        .when(col("ticks") > 0, "expired")
    )
    trades_with_exits = trades.join(broadcast_if_small(exits), _ENTRY_KEY, "left")
    return ranges.join(trades_with_exits, "range_id", "left").select(
        "range_id",
        outcome.otherwise("no_trade").alias("outcome"),
        "entry_time_raw",
        "entry_price",
        when(in_range, col("crossed_at"))
        .otherwise(col("close_order"))
        .alias("exit_time_raw"),
        when(in_range, from_cents("crossed_cents"))
        .otherwise(col("close"))
        .alias("exit_price"),
    )
