"""Versioned Parquet tables with atomic commits.

Each write is staged in a new directory under ``data/``, then committed by a numbered manifest under
``versions/`` that lists the table's directories. A job that stops before the commit leaves the
table unchanged, and a DataFrame always reads the snapshot it was created from.
Files are never overwritten or deleted; :meth:`Table.unused_folders` lists candidates for cleanup.
"""

import math
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import date
from functools import reduce
from itertools import batched
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, when
from pyspark.sql.types import StructType

from tickloom.functions.clock import (
    DAY_MS,
    NEW_YORK,
    floor_to,
    in_four_digit_years,
    local_month,
)
from tickloom.functions.numbers import integer_divide
from tickloom.operators.spans import PUSHDOWN_SPANS, TimeSpans
from tickloom.runtime import settings_frame
from tickloom.sources.files import Location
from tickloom.sources.versions import (
    DEFAULT_PARTITION,
    Part,
    Snapshot,
    VersionLog,
    WriteConflictError,
)

MONTH = "local_month"
DAY = "utc_day"

# Every micro-batch adds a part. A month or day partition is compacted once it has this many small parts.
SMALL_PART_BYTES = 64 * 2**20
SMALL_PARTS_PER_MONTH = 24

_MAX_SCANS = 12


def _group_parts_by_time_filter(
    parts: Iterable[Part], time_spans: TimeSpans
) -> Iterator[tuple[list[Part], TimeSpans]]:
    """Yield the parts overlapping ``time_spans`` in a few groups of months, each with a filter small enough to push down.

    A single filter for all months would also have to cover the gaps between sparse spans, which is
    only acceptable for a small table.
    """
    parts_by_bounds = defaultdict(list)
    for part in parts:
        if time_spans.overlapping(*part.bounds).spans:
            parts_by_bounds[part.bounds].append(part)
    total_bytes = sum(
        part.size_bytes or 0
        for partition_parts in parts_by_bounds.values()
        for part in partition_parts
    )
    num_scans = (
        1
        if len(time_spans.spans) <= PUSHDOWN_SPANS
        else min(1 + total_bytes // SMALL_PART_BYTES, _MAX_SCANS)
    )
    for group in batched(
        sorted(parts_by_bounds), math.ceil(len(parts_by_bounds) / num_scans) or 1
    ):
        group_spans = TimeSpans.of(
            span for bounds in group for span in time_spans.overlapping(*bounds).spans
        )
        yield [
            part for bounds in group for part in parts_by_bounds[bounds]
        ], group_spans.coarsened()


def find_parts_to_compact(snapshot: Snapshot) -> list[Part]:
    """Return the small parts of each month or day partition that has reached the compaction threshold."""
    small_parts_by_partition = defaultdict(list)
    for part in snapshot.parts:
        if (
            not part.compacted
            and part.size_bytes is not None
            and part.size_bytes < SMALL_PART_BYTES
        ):
            small_parts_by_partition[part.month, part.day].append(part)
    return [
        part
        for parts in small_parts_by_partition.values()
        if len(parts) >= SMALL_PARTS_PER_MONTH
        for part in parts
    ]


class Table:
    """A versioned table at ``path``, partitioned by month and day if given a ``time`` column of epoch milliseconds."""

    # A month with more rows than this in one write is partitioned by day, which keeps multi-day parts small.
    max_month_folder_rows = 1_000_000

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time: str | None = None,
        zone: str = NEW_YORK,
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.time = time
        self.zone = zone
        self._versions = VersionLog(self.root / "versions")

    def snapshot(self) -> Snapshot:
        return self._versions.latest()

    def scan(
        self, parts: Iterable[Part], time_spans: TimeSpans | None = None
    ) -> DataFrame:
        """Read the stored rows of ``parts``. Partitions outside ``time_spans`` are pruned before file listing."""
        if time_spans is not None:
            scans = [
                self.scan(group).filter(spans.holds(self.time))
                for group, spans in _group_parts_by_time_filter(parts, time_spans)
            ]
            return time_spans.keep(
                reduce(DataFrame.union, scans or [self.scan([])]), self.time
            )
        paths = [self.root.resolve(part.folder) for part in parts]
        if not paths:
            return settings_frame(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self, time_spans: TimeSpans | None = None) -> DataFrame:
        return self.resolve(self.scan(self.snapshot().parts, time_spans))

    def resolve(self, df: DataFrame) -> DataFrame:
        """Resolve stored rows to current records. A no-op here; tables that store revisions override it."""
        return df

    def create(self, initial_data_path: str | None = None) -> Self:
        """Create the table if it does not exist.

        ``initial_data_path`` points to unpartitioned Parquet data to register in place as the table's
        initial content. It is never copied or modified and must remain at that path.
        """
        if self.snapshot().version == 0:
            initial_parts = (
                [Part(Location(self.spark, initial_data_path).absolute())]
                if initial_data_path
                else []
            )
            self.publish(Snapshot(), initial_parts)
        return self

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append rows. Streaming writers pass their ``batch`` ID to make replays idempotent.

        Micro-batches skip the row count, so daily partitioning is deferred until compaction.
        """
        snapshot = self.snapshot()
        if not snapshot.holds_batch(batch):
            self.merge_small_parts(
                self.publish(
                    snapshot, self.stage(df, None if batch is None else ()), batch=batch
                )
            )

    def overwrite(self, df: DataFrame, snapshot: Snapshot, **metadata: object) -> None:
        """Replace the table's contents with ``df``, which was computed from ``snapshot``."""
        self.publish(snapshot, self.stage(df), snapshot.parts, **metadata)

    def stage(self, df: DataFrame, by_day: Collection[str] | None = None) -> list[Part]:
        """Write rows without committing them. Adaptive query execution splits large partitions across tasks.

        ``by_day`` lists the months to partition by day; by default they are chosen by counting rows.
        """
        df = df.select(*self.columns).to(StructType.fromDDL(self.schema))
        if self.folder_month() is None:
            return self.write_parts(df)
        df = self.with_folders(df, self.large_months(df) if by_day is None else by_day)
        return self.write_parts(df.hint("rebalance", *df.drop(*self.columns).columns))

    def with_month(self, df: DataFrame) -> DataFrame:
        return df.withColumn(MONTH, local_month(self.time, self.zone))

    def folder_month(self) -> Column | None:
        """Return the month partition expression. Times outside the years 1 to 9999 go to the null partition."""
        return (
            None
            if self.time is None
            else when(in_four_digit_years(self.time), local_month(self.time, self.zone))
        )

    def large_months(self, df: DataFrame) -> list[str]:
        if self.time is None:
            return []
        month_counts = df.groupBy(self.folder_month().alias(MONTH)).count()
        month_counts = month_counts.filter(col("count") > self.max_month_folder_rows)
        return [month.isoformat() for month, _ in month_counts.dropna().collect()]

    def with_folders(self, df: DataFrame, by_day: Collection[str]) -> DataFrame:
        df = df.withColumn(MONTH, self.folder_month())
        if not by_day:
            return df
        in_large_month = col(MONTH).isin(
            [date.fromisoformat(month) for month in by_day]
        )
        return df.withColumn(
            DAY,
            when(in_large_month, integer_divide(floor_to(self.time, DAY_MS), DAY_MS)),
        )

    def _leaves(self, folder: str) -> list[str]:
        """List the leaf directories that hold a write's data files."""
        children = [] if f"/{DAY}=" in folder else (self.root / folder).names()
        children = [
            name for name in children if name.startswith((f"{MONTH}=", f"{DAY}="))
        ]
        return [
            leaf for name in children for leaf in self._leaves(f"{folder}/{name}")
        ] or [folder]

    def write_parts(self, df: DataFrame) -> list[Part]:
        """Write rows to a new directory without repartitioning. Partitioned output is sorted by market and time."""
        write_dir = f"data/{uuid.uuid4().hex}"
        partition_cols = df.drop(*self.columns).columns
        if partition_cols:
            df = df.sortWithinPartitions(
                *partition_cols, "market_id", self.time or self.columns[1]
            )
        df.write.partitionBy(*partition_cols).parquet(self.root.resolve(write_dir))

        def build_part(leaf: str) -> Part:
            partition_values = dict(
                segment.split("=") for segment in leaf.split("/")[2:]
            )
            day = (
                None
                if partition_values.get(DAY, DEFAULT_PARTITION) == DEFAULT_PARTITION
                else int(partition_values[DAY])
            )
            return Part(
                leaf,
                partition_values.get(MONTH),
                size_bytes=(self.root / leaf).size(),
                day=day,
            )

        return [
            build_part(leaf)
            for leaf in self._leaves(write_dir)
            if leaf != write_dir or not partition_cols
        ]

    def publish(
        self,
        snapshot: Snapshot,
        added: Sequence[Part],
        removed: Iterable[Part] = (),
        **metadata: object,
    ) -> Snapshot:
        """Commit the version after ``snapshot``. Raises ``WriteConflictError`` if another writer committed first."""
        version = snapshot.version + 1
        removed = set(removed)
        parts = [part for part in snapshot.parts if part not in removed]
        parts += [replace(part, version=part.version or version) for part in added]
        new_metadata = {
            key: value for key, value in metadata.items() if value is not None
        }
        new_snapshot = Snapshot(
            version,
            tuple(parts),
            {"table_id": uuid.uuid4().hex, **snapshot.marks, **new_metadata},
        )
        self._versions.add(new_snapshot)
        return new_snapshot

    def swap(self, old: Sequence[Part], new: Sequence[Part]) -> bool:
        """Replace parts with equivalent ones. Retries after concurrent appends; returns False on a conflicting rewrite."""
        max_version = max(part.version for part in old)
        while set(old) <= set((snapshot := self.snapshot()).parts):
            with suppress(WriteConflictError):
                self.publish(
                    snapshot, [replace(part, version=max_version) for part in new], old
                )
                return True
        return False

    def merge_small_parts(self, snapshot: Snapshot) -> None:
        """Compact small parts to limit the number of directories per partition under frequent appends."""
        if small_parts := find_parts_to_compact(snapshot):
            self.swap(small_parts, self.stage(self.resolve(self.scan(small_parts))))

    def unused_folders(self) -> list[str]:
        """List old versions and data directories outside the current snapshot: replaced, abandoned or still being written."""
        data_dir = self.root / "data"
        referenced_dirs = {part.folder for part in self.snapshot().parts}
        unused_dirs = []
        for write_id in data_dir.names() if data_dir.exists() else []:
            leaf_dirs = self._leaves(f"data/{write_id}")
            candidates = (
                leaf_dirs
                if referenced_dirs.intersection(leaf_dirs)
                else [f"data/{write_id}"]
            )
            unused_dirs += [
                self.root.resolve(folder)
                for folder in candidates
                if folder not in referenced_dirs
            ]
        return unused_dirs + self._versions.outdated()


class MergeOnReadTable(Table):
    """A merge-on-read table for streaming output: updates are appended and reads return the latest revision per key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        time: str | None = None,
    ):
        super().__init__(spark, path, f"{schema}, revision bigint", time)
        self.key = key

    def resolve(self, df: DataFrame) -> DataFrame:
        latest_values = (
            max_by(name, "revision").alias(name)
            for name in self.columns
            if name not in self.key
        )
        return df.groupBy(*self.key).agg(*latest_values).select(*self.columns)

    def read(self, time_spans: TimeSpans | None = None) -> DataFrame:
        return super().read(time_spans).drop("revision")

    def upsert(self, df: DataFrame, batch: int) -> None:
        """Upsert a micro-batch. A replay appends identical rows, which are deduplicated on read."""
        staged_parts = self.stage(df.withColumn("revision", lit(batch)), by_day=())
        self.merge_small_parts(self.publish(self.snapshot(), staged_parts))
