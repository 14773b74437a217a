"""Tick and bar tables, and the protocols that other tick stores must implement."""

from collections.abc import Collection
from dataclasses import dataclass
from threading import Thread
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc, when, year

from tickloom.functions.clock import NEW_YORK
from tickloom.operators.spans import Footprint, TimeSpans
from tickloom.operators.ticks import filter_new_ticks, with_local_time
from tickloom.runtime import materialize
from tickloom.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    BARS,
    TICK_COLUMNS,
    TICK_KEY,
    TICKS_SCHEMA,
)
from tickloom.sources.table import Table, find_parts_to_compact
from tickloom.sources.versions import (
    DEFAULT_PARTITION,
    Part,
    Snapshot,
    WriteConflictError,
)


class TickSource(Protocol):
    """A source of ticks with one row per key. ``repeatable`` is true if its DataFrames give repeatable reads."""

    repeatable: ClassVar[bool]
    spark: SparkSession

    def read(self, time_spans: TimeSpans | None = None) -> DataFrame: ...


class TickStore(TickSource, Protocol):
    def insert_absent(
        self, ticks: DataFrame, time_spans: TimeSpans | None = None
    ) -> DataFrame: ...


def read_snapshot(source: TickSource, time_spans: TimeSpans | None = None) -> DataFrame:
    """Read a snapshot of ticks that is safe to reuse. Non-repeatable sources are materialized once."""
    ticks = source.read(time_spans).select(*TICK_COLUMNS)
    return ticks if source.repeatable else materialize(ticks)


@dataclass(frozen=True)
class ParquetTicks:
    """A read-only tick source backed by plain Parquet files."""

    repeatable: ClassVar[bool] = True
    spark: SparkSession
    path: str

    def read(self, time_spans: TimeSpans | None = None) -> DataFrame:
        ticks = self.spark.read.schema(TICKS_SCHEMA).parquet(self.path)
        return ticks if time_spans is None else ticks.filter(time_spans.holds())


class TickTable(Table):
    """An insert-only table of ticks for all markets. The first write of a key wins.

    The local time ``time_est`` is derived from ``time_raw`` on read, so it adds no storage or
    shuffle overhead.
    """

    repeatable: ClassVar[bool] = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        zone: str = NEW_YORK,
        schema: str = TICKS_SCHEMA,
    ):
        super().__init__(spark, path, schema, "time_raw", zone)
        self.merging: Thread | None = None

    def _merge_aside(self, snapshot: Snapshot) -> None:
        """Compact small parts in the background, one compaction at a time, to avoid blocking micro-batches."""
        if find_parts_to_compact(snapshot) and not (
            self.merging and self.merging.is_alive()
        ):
            self.merging = Thread(target=self.merge_small_parts, args=[snapshot])
            self.merging.start()

    def read(self, time_spans: TimeSpans | None = None) -> DataFrame:
        return with_local_time(super().read(time_spans), self.zone)

    def insert_absent(
        self, ticks: DataFrame, time_spans: TimeSpans | None = None
    ) -> DataFrame:
        """Insert the ticks, one per key, that are not already in the table, and return the written rows.

        ``time_spans`` must cover all of ``ticks``; only those ranges are scanned for existing keys.
        """
        snapshot = self.snapshot()
        is_small_write = (
            isinstance(time_spans, Footprint)
            and time_spans.rows <= self.max_month_folder_rows
        )
        by_day = () if is_small_write else self.large_months(ticks)
        return self.insert_new(
            filter_new_ticks(ticks, self.scan(snapshot.parts, time_spans)),
            snapshot,
            by_day,
        )

    def insert_new(
        self,
        ticks: DataFrame,
        snapshot: Snapshot,
        by_day: Collection[str] | None = None,
    ) -> DataFrame:
        """Insert ticks known to be absent from ``snapshot``. On conflict, drop concurrently inserted keys and retry."""
        staged_parts = self.stage(ticks, by_day)
        while staged_parts:
            try:
                self._merge_aside(self.publish(snapshot, staged_parts))
                break
            except WriteConflictError:
                checked_version, snapshot = snapshot.version, self.snapshot()
                staged_ticks, concurrent_ticks = self.scan(staged_parts), self.scan(
                    snapshot.parts_after(checked_version)
                )
                if not staged_ticks.join(
                    concurrent_ticks, TICK_KEY, "left_semi"
                ).isEmpty():
                    staged_parts = self.stage(
                        filter_new_ticks(staged_ticks, concurrent_ticks)
                    )
        return with_local_time(self.scan(staged_parts), self.zone)

    def without_ticks(self, markets: DataFrame, snapshot: Snapshot) -> DataFrame:
        """Return the IDs of the ``markets`` that have no ticks in ``snapshot``.

        The newest part is scanned first, which rules out actively collected markets. Older parts are scanned in
        exponentially growing groups, only while unmatched markets remain, and filtered to their ID range.
        """
        unmatched = markets.select("market_id")
        group_size = 1
        parts = sorted(
            snapshot.parts,
            key=lambda part: (part.bounds[0], part.size_bytes or 0),
            reverse=True,
        )
        while (
            parts
            and (
                id_range := unmatched.agg(
                    F.min("market_id"), F.max("market_id")
                ).first()
            )[0]
            is not None
        ):
            seen_ids = (
                self.scan(parts[:group_size])
                .select("market_id")
                .filter(col("market_id").between(*id_range))
                .distinct()
            )
            unmatched = unmatched.join(seen_ids, "market_id", "left_anti")
            parts = parts[group_size:]
            group_size = 8 * group_size
            unmatched = materialize(unmatched) if parts else unmatched
        return unmatched


class BarTable(Table):
    """Daily, weekly and monthly bars, partitioned by month. All period types in a write commit atomically.

    Bars built from ticks also store ``close_order``, the sort position of the closing tick, so that
    new ticks can be merged incrementally without rereading earlier ones.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, f"{BARS}, close_order bigint")

    def folder_month(self) -> Column:
        return when(year("period_date").between(1, 9999), trunc("period_date", "month"))

    def parts_for(self, bars: DataFrame, snapshot: Snapshot) -> list[Part]:
        """Return the parts of ``snapshot`` that may contain any of the keys in ``bars``."""
        months = {
            str(month or DEFAULT_PARTITION)
            for (month,) in bars.select(self.folder_month()).distinct().collect()
        }
        return [
            part for part in snapshot.parts if months and part.month in {None, *months}
        ]

    def read(self) -> DataFrame:
        return super().read().select(*BAR_COLUMNS)

    def insert_absent(self, bars: DataFrame) -> None:
        """Seed the table with external bars, one per key. Existing bars are left unchanged."""
        snapshot = self.snapshot()
        new_bars = bars.join(self.scan(snapshot.parts), BAR_KEY, "left_anti")
        self.publish(
            snapshot, self.stage(new_bars.withColumn("close_order", lit(None)))
        )
