"""Compact the small files left by frequent appends to a tick table into fewer, time-ordered files."""

import logging
import math
from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, input_file_name, least, zeroifnull

from tickloom.functions.numbers import integer_divide
from tickloom.operators.series import before_current, assign_blocks
from tickloom.runtime import broadcast_if_small, materialize
from tickloom.sources.stores import TickTable
from tickloom.sources.table import DAY, MONTH
from tickloom.sources.versions import Part

log = logging.getLogger(__name__)

TICKS_PER_FILE = 16_000_000

_GROUP_KEY = ["market_id", MONTH]


def _compute_file_stats(table: TickTable, parts: Iterable[Part]) -> DataFrame:
    return (
        table.with_month(table.scan(parts))
        .withColumn("file", input_file_name())
        .groupBy(*_GROUP_KEY, "file")
        .agg(count("*").alias("ticks"), F.sum("price").alias("price_sum"))
        .groupBy(*_GROUP_KEY)
        .agg(
            F.sum("ticks").alias("ticks"),
            F.sum("price_sum").cast("decimal(38,2)").alias("price_sum"),
            count("*").alias("files"),
        )
    )


def _with_slice(
    ticks: DataFrame, file_stats: DataFrame, ticks_per_file: int
) -> DataFrame:
    """Split large (market, month) groups on hour boundaries into slices with roughly equal tick counts.

    The number of slices in a group is capped at its current file count.
    """
    large_groups = file_stats.filter(col("ticks") > ticks_per_file).select(
        *_GROUP_KEY,
        "ticks",
        least("files", ceil(col("ticks") / ticks_per_file)).alias("slices"),
    )
    preceding_count = F.sum("count").over(
        before_current(Window.partitionBy(*_GROUP_KEY).orderBy("block"))
    )
    hourly_counts = (
        assign_blocks(ticks)
        .groupBy(*_GROUP_KEY, "block")
        .count()
        .join(large_groups, _GROUP_KEY)
    )
    slice_id = integer_divide(zeroifnull(preceding_count) * col("slices"), col("ticks"))
    slices = hourly_counts.select(*_GROUP_KEY, "block", slice_id.alias("slice"))
    return assign_blocks(ticks).join(
        broadcast_if_small(slices), [*_GROUP_KEY, "block"], "left"
    )


def _rewrite(
    table: TickTable, parts: Sequence[Part], file_stats: DataFrame, ticks_per_file: int
) -> list[Part]:
    """Range-partition ticks by market and slice and write them sorted. A slice is never split across partitions."""
    total_ticks, max_group_ticks = file_stats.agg(
        F.sum("ticks"), F.max("ticks")
    ).first()
    if not total_ticks:
        return []
    ticks, keys = table.with_month(table.scan(parts)), ["market_id"]
    if max_group_ticks > ticks_per_file:
        ticks, keys = _with_slice(ticks, file_stats, ticks_per_file), [*keys, "slice"]
    ticks = table.with_folders(
        ticks, by_day={part.month for part in parts if part.day is not None}
    )
    partition_cols = [name for name in (MONTH, DAY) if name in ticks.columns]
    num_dirs = len({(part.month, part.day) for part in parts})
    partitioned = ticks.repartitionByRange(
        max(math.ceil(total_ticks / ticks_per_file), num_dirs), *partition_cols, *keys
    )
    written_parts = table.write_parts(
        partitioned.select(*table.columns, *partition_cols)
    )
    return [replace(part, compacted=True) for part in written_parts]


def compact(table: TickTable, ticks_per_file: int = TICKS_PER_FILE) -> DataFrame:
    """Rewrite the month partitions modified since their last compaction, without changing the data.

    Afterwards, the files for each market and month are time-ordered and non-overlapping, and each file
    covers a narrow range of markets. Months partitioned by day keep that layout. Each month's files
    are replaced atomically. Concurrent appends are safe; a month that a stream rewrites first is
    skipped until the next run. Returns the tick count, price sum, and file counts before and after
    compaction for each market and month.
    """
    parts = table.snapshot().parts
    months = {part.month for part in parts if not part.compacted}
    if None in months:
        # The table's initial files are not partitioned by month, so all months are replaced together.
        months = {None}

    def filter_by_month(candidates: Sequence[Part], month: str | None) -> list[Part]:
        return [part for part in candidates if month in (None, part.month)]

    old_parts = [part for month in months for part in filter_by_month(parts, month)]
    file_stats = materialize(_compute_file_stats(table, old_parts))
    new_parts = _rewrite(table, old_parts, file_stats, ticks_per_file)
    for month in months:
        if not table.swap(
            filter_by_month(old_parts, month), filter_by_month(new_parts, month)
        ):
            log.warning(
                "%s was rewritten by another job and stays as it is",
                month or table.root.path,
            )

    stats_before = file_stats.unionByName(
        _compute_file_stats(table, set(parts).difference(old_parts))
    )
    return (
        _compute_file_stats(table, table.snapshot().parts)
        .join(
            stats_before.select(*_GROUP_KEY, col("files").alias("files_before")),
            _GROUP_KEY,
        )
        .select(
            *_GROUP_KEY,
            "ticks",
            "price_sum",
            "files_before",
            col("files").alias("files_after"),
        )
    )
