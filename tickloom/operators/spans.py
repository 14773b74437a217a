"""Short lists of time ranges that can be pushed down into a file scan or a database query."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, expr, when

from tickloom.functions.clock import (
    DAY_MS,
    EARLIEST_MS,
    LATEST_MS,
    MINUTE_MS,
    floor_to,
    in_four_digit_years,
)
from tickloom.runtime import MAX_BROADCAST_ROWS

# Dozens of comparisons in one filter make the generated method too large for the JVM to JIT-compile.
PUSHDOWN_SPANS = 8

_MAX_GRID_CELLS = 20_000


def _collect_daily_bounds(df: DataFrame, time: str, *aggregates: Column) -> list[Row]:
    """Collect each day's ``first`` and ``last`` time. Times before year 1 and after 9999 form one group each."""
    day = when(in_four_digit_years(time), floor_to(time, DAY_MS))
    bounds = F.min(time).alias("first"), F.max(time).alias("last")
    return df.groupBy(day, col(time) < 0).agg(*bounds, *aggregates).collect()


@dataclass(frozen=True)
class TimeSpans:
    """Sorted, disjoint, non-adjacent ``[start, end)`` ranges in epoch milliseconds."""

    spans: tuple[tuple[int, int], ...]

    @staticmethod
    def of(ranges: Iterable[Sequence[int]]) -> "TimeSpans":
        """Merge overlapping or adjacent ranges, dropping empty and reversed ones."""
        merged: list[tuple[int, int]] = []
        for start, end in sorted(
            (max(start, EARLIEST_MS), min(end, LATEST_MS + 1)) for start, end in ranges
        ):
            if end <= start:
                continue
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        return TimeSpans(tuple(merged))

    @staticmethod
    def of_days(df: DataFrame, time: str = "time_raw") -> "TimeSpans":
        """Build spans from the earliest to the latest timestamp of each day in ``df``."""
        return TimeSpans.of(
            (day.first, day.last + 1) for day in _collect_daily_bounds(df, time)
        )

    def overlapping(self, start: int, end: int) -> "TimeSpans":
        return TimeSpans(
            tuple(span for span in self.spans if span[0] < end and start < span[1])
        )

    def coarsened(self, max_spans: int = PUSHDOWN_SPANS) -> "TimeSpans":
        """Return at most ``max_spans`` covering spans by merging across the smallest gaps."""
        if len(self.spans) <= max_spans:
            return self
        starts, ends = zip(*self.spans)
        gaps = sorted(zip(ends, starts[1:]), key=lambda gap: gap[0] - gap[1])
        bounds = [
            starts[0],
            *sorted(bound for gap in gaps[: max_spans - 1] for bound in gap),
            ends[-1],
        ]
        return TimeSpans(tuple(zip(bounds[::2], bounds[1::2])))

    def holds(self, time: str = "time_raw") -> Column:
        """Build an exact predicate for rows within the spans. Only the coarsened spans are pushed down."""
        coarse = self.coarsened()
        predicate = " OR ".join(
            f"`{time}` >= {start}L AND `{time}` <= {end - 1}L"
            for start, end in coarse.spans
        )
        return (
            expr(predicate or "false")
            if coarse is self
            else expr(f"({predicate}) AND {self._exact_test(time)}")
        )

    def keep(self, df: DataFrame, time: str = "time_raw") -> DataFrame:
        return df.filter(self.holds(time))

    def _exact_test(self, time: str) -> str:
        """Build a SQL predicate: a hash set lookup for grid-aligned spans (e.g. whole days), else a linear search."""
        grid_ms = math.gcd(*(bound for span in self.spans for bound in span))
        if sum(end - start for start, end in self.spans) <= grid_ms * _MAX_GRID_CELLS:
            cells = ", ".join(
                f"{cell}L"
                for start, end in self.spans
                for cell in range(start, end, grid_ms)
            )
            return f"`{time}` - pmod(`{time}`, {grid_ms}L) IN ({cells})"
        spans = ", ".join(f"array({start}L, {end - 1}L)" for start, end in self.spans)
        return f"exists(array({spans}), span -> `{time}` >= span[0] AND `{time}` <= span[1])"


@dataclass(frozen=True)
class Footprint(TimeSpans):
    """The minutes affected by a streaming micro-batch, usable wherever ``TimeSpans`` is accepted.

    Late-arriving ticks can spread a batch over months. Its spans and the ``key_bounds`` of its markets let a scan
    skip files and pages, and a join on its minutes filters out unaffected stored rows before any shuffle.
    """

    rows: int
    minutes: DataFrame = field(compare=False)
    key_bounds: dict[str, tuple] = field(compare=False)

    @staticmethod
    def of_batch(
        df: DataFrame, keys: Sequence[str] = ("market_id",), time: str = "time_raw"
    ) -> "Footprint":
        key_ranges = (array(F.min(key), F.max(key)).alias(key) for key in keys)
        days = _collect_daily_bounds(df, time, count("*").alias("rows"), *key_ranges)
        minute_aligned = TimeSpans.of(
            (
                day.first // MINUTE_MS * MINUTE_MS,
                (day.last // MINUTE_MS + 1) * MINUTE_MS,
            )
            for day in days
        )
        minutes = df.select(*keys, floor_to(time, MINUTE_MS).alias("minute")).distinct()
        row_count = sum(day.rows for day in days)
        if row_count <= MAX_BROADCAST_ROWS or minutes.count() <= MAX_BROADCAST_ROWS:
            minutes = broadcast(minutes)
        bounds = {
            key: (min(day[key][0] for day in days), max(day[key][1] for day in days))
            for key in keys
            if days
        }
        return Footprint(minute_aligned.spans, row_count, minutes, bounds)

    def keep(self, df: DataFrame, time: str = "time_raw") -> DataFrame:
        for key, bounds in self.key_bounds.items():
            df = df.filter(col(key).between(*bounds))
        # Use an inner join: a semi join would be pushed into every scan of a union, recomputing the minutes for each.
        matched = df.withColumn("minute", floor_to(time, MINUTE_MS)).join(
            self.minutes, self.minutes.columns
        )
        return matched.select(*df.columns)
