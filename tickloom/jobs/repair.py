"""Jobs that backfill and consolidate a tick series from other sources."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bit_count,
    bit_or,
    col,
    expr,
    get,
    lit,
    when,
)

from tickloom.operators.gaps import (
    MAX_PAUSE_MS,
    find_gaps,
    remaining_pauses,
    ticks_in_gaps,
)
from tickloom.operators.ticks import normalize_archive
from tickloom.runtime import materialize
from tickloom.schemas import TICK_COLUMNS, TICK_KEY, TICKS_SCHEMA
from tickloom.sources.stores import TickTable
from tickloom.sources.table import Table

# Consolidation sources, highest priority first.
SOURCES = ("local", "remote", "archive")


def backfill_gaps(
    table: TickTable, remote: DataFrame, max_pause_ms: int = MAX_PAUSE_MS
) -> DataFrame:
    """Backfill each market's gaps with remote ticks and return a report of every gap found.

    Ticks inside a gap cannot already be in the table, so no key lookup is needed.
    """
    snapshot = table.snapshot()
    gaps = materialize(find_gaps(table.scan(snapshot.parts), max_pause_ms))
    backfill_ticks = materialize(
        ticks_in_gaps(remote.select(*TICK_COLUMNS), gaps, max_pause_ms)
    )
    table.insert_new(backfill_ticks, snapshot)
    return remaining_pauses(gaps, backfill_ticks)


def consolidated_table(spark: SparkSession, path: str) -> Table:
    return Table(
        spark,
        path,
        f"{TICKS_SCHEMA}, source string, sources int, disputed boolean",
        "time_raw",
    )


def dropped_rows_table(spark: SparkSession, path: str) -> Table:
    return Table(
        spark,
        path,
        "market_id string, time_raw bigint, raw_price double, reason string",
    )


def merge_sources(local: DataFrame, remote: DataFrame, archive: DataFrame) -> DataFrame:
    """Merge the sources into one row per key, using the price from the highest-priority source with that key.

    Duplicate keys within a source count once and use the lowest price. A single aggregation
    avoids two outer joins.
    """
    source_dfs = (local, remote, archive)
    ranked_dfs = [
        df.select(*TICK_COLUMNS, lit(rank).alias("rank"))
        for rank, df in enumerate(source_dfs)
    ]

    def get_source_price(rank: int) -> Column:
        return F.min(when(col("rank") == rank, col("price")))

    prices_by_key = (
        reduce(DataFrame.unionByName, ranked_dfs)
        .groupBy(*TICK_KEY)
        .agg(
            F.min("rank").alias("best"),
            bit_or(expr("shiftleft(1, rank)")).alias("holders"),
            array(*map(get_source_price, range(len(source_dfs)))).alias("prices"),
        )
    )
    return prices_by_key.select(
        *TICK_KEY,
        get("prices", "best").alias("price"),
        get(lit(list(SOURCES)), "best").alias("source"),
        bit_count("holders").alias("sources"),
        (~array_min("prices").eqNullSafe(array_max("prices"))).alias("disputed"),
    )


def consolidate(
    local: DataFrame,
    remote: DataFrame,
    archive: DataFrame,
    merged: Table,
    dropped: Table,
) -> None:
    """Rebuild ``merged`` from two stores and raw archive rows, writing invalid archive rows to ``dropped``."""
    normalized = normalize_archive(archive)
    is_valid = col("status") == "ok"
    dropped.overwrite(
        normalized.filter(~is_valid).withColumnRenamed("status", "reason"),
        dropped.snapshot(),
    )
    merged.overwrite(
        merge_sources(local, remote, normalized.filter(is_valid)), merged.snapshot()
    )
