"""Operators that match ticks to a table of time ranges, which may be as large as the tick table.

A range has ``range_id``, ``market_id``, ``start_ms`` (inclusive) and ``end_ms`` (exclusive). Ticks
are never joined to every range that contains them, so overlapping ranges cause no row explosion.
"""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    inline,
    lead,
    length,
    lit,
    max_by,
    sequence,
    struct,
    try_subtract,
    when,
    zeroifnull,
)

from tickloom.functions.clock import DAY_MS, HOUR_MS, floor_to, in_four_digit_years
from tickloom.functions.ohlc import ohlc_from_bars, ohlc_from_ticks
from tickloom.operators.series import (
    BLOCK_KEY,
    before_current,
    assign_blocks,
    with_running_aggregates,
    up_to_current,
)
from tickloom.operators.spans import TimeSpans
from tickloom.operators.ticks import priced
from tickloom.runtime import MAX_BROADCAST_ROWS, broadcast_if_small, materialize
from tickloom.schemas import BAR_PRICES, TICK_COLUMNS, TICK_KEY

_LONG_SEGMENT_MS = 366 * DAY_MS


def _filter_valid_ranges(ranges: DataFrame) -> DataFrame:
    return ranges.filter(
        col("market_id").isNotNull() & (col("start_ms") < col("end_ms"))
    )


def _segment_bounds(ranges: DataFrame) -> DataFrame:
    """Split each market's timeline into disjoint segments at every range start and end.

    Each row has the segment's start time, its ``segment`` number and its exclusive end time
    ``until``, which is null if no range covers the segment.
    """
    events = array(
        struct(col("start_ms").alias("time_raw"), lit(1).alias("open")),
        struct(col("end_ms").alias("time_raw"), lit(-1).alias("open")),
    )
    bounds = (
        _filter_valid_ranges(ranges)
        .select("market_id", inline(events))
        .groupBy(*TICK_KEY)
        .agg(F.sum("open").alias("open"))
    )
    bounds = assign_blocks(bounds).withColumn("segment", lit(1).cast("bigint"))
    sums = {name: F.sum(name) for name in ("open", "segment")}

    market_window = Window.partitionBy("market_id").orderBy("block")
    block_window = Window.partitionBy(*BLOCK_KEY).orderBy("time_raw")
    totals = (total.alias(name) for name, total in sums.items())
    blocks = bounds.groupBy(*BLOCK_KEY).agg(*totals, F.min("time_raw").alias("first"))
    offsets = (
        zeroifnull(sums[name].over(before_current(market_window))).alias(
            f"earlier_{name}"
        )
        for name in sums
    )
    block_offsets = blocks.select(
        *BLOCK_KEY, *offsets, lead("first").over(market_window).alias("next_first")
    )
    open_count, segment = (
        col(f"earlier_{name}") + sums[name].over(up_to_current(block_window))
        for name in sums
    )
    until = when(
        open_count > 0, coalesce(lead("time_raw").over(block_window), "next_first")
    )
    segments = bounds.join(block_offsets, BLOCK_KEY).select(
        *TICK_KEY, segment.alias("segment"), until.alias("until")
    )
    return materialize(segments)


def _join_short_segments(
    ticks: DataFrame, segments: DataFrame, block_count: int
) -> DataFrame:
    """Match ticks to segments by exploding the segments into blocks and sorting them with each block's ticks.

    ``block_count`` is the estimated number of exploded rows, which determines whether to broadcast their keys.
    """
    first_block = floor_to("time_raw", HOUR_MS)
    last_block = floor_to(col("until") - 1, HOUR_MS)
    block_starts = array_union(
        array(first_block), sequence(last_block, first_block, lit(-HOUR_MS))
    )
    segment_blocks = segments.withColumn("block", explode(block_starts))
    ticks = assign_blocks(ticks)
    if block_count <= MAX_BROADCAST_ROWS:
        ticks = ticks.join(
            broadcast(segment_blocks.select(*BLOCK_KEY)), BLOCK_KEY, "left_semi"
        )
    running_window = up_to_current(
        Window.partitionBy(*BLOCK_KEY).orderBy("time_raw", "is_tick")
    )
    return (
        segment_blocks.unionByName(
            ticks.withColumn("is_tick", lit(True)), allowMissingColumns=True
        )
        .withColumns(
            {name: F.max(name).over(running_window) for name in ("segment", "until")}
        )
        .filter(col("is_tick") & (col("time_raw") < col("until")))
    )


def _join_long_segments(ticks: DataFrame, segments: DataFrame) -> DataFrame:
    """Match ticks to segments longer than a year by joining on market and filtering on time.

    Segments do not overlap, so a market has at most one of these per year and the join fan-out is small.
    """
    joined = ticks.join(
        broadcast_if_small(segments.withColumnRenamed("time_raw", "since")), "market_id"
    )
    return joined.filter(
        (col("since") <= col("time_raw")) & (col("time_raw") < col("until"))
    )


def _with_segment(ticks: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return the ticks that fall within any range, with their ``segment`` number.

    Segment bounds are collected per day and pushed down into a single scan, and the remaining ticks
    are shuffled once. A second scan is needed only if there are segments longer than a year.
    """
    segments = bounds.filter(col("until").isNotNull())
    duration = col("until").cast("double") - col("time_raw")
    is_long = duration > _LONG_SEGMENT_MS
    day = when(in_four_digit_years("time_raw"), floor_to("time_raw", DAY_MS))
    block_count = F.sum(duration / HOUR_MS + 2).alias("blocks")
    aggregates = (
        F.min("time_raw").alias("start"),
        F.max("until").alias("end"),
        block_count,
    )
    stats = segments.groupBy(is_long.alias("is_long"), day).agg(*aggregates).collect()
    short_stats = [row for row in stats if not row.is_long]
    long_stats = [row for row in stats if row.is_long]

    def scan_ticks(rows: list[Row]) -> DataFrame:
        return ticks.select(*TICK_COLUMNS).filter(
            TimeSpans.of((row.start, row.end) for row in rows).coarsened().holds()
        )

    matched = _join_short_segments(
        scan_ticks(short_stats),
        segments.filter(~is_long),
        sum(row.blocks for row in short_stats),
    )
    matched = matched.select(*TICK_COLUMNS, "segment")
    return (
        matched.union(
            _join_long_segments(
                scan_ticks(long_stats), segments.filter(is_long)
            ).select(*matched.columns)
        )
        if long_stats
        else matched
    )


def ticks_in_ranges(ticks: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return each tick that falls within a range of its market, once even if ranges overlap."""
    return _with_segment(ticks, _segment_bounds(ranges)).drop("segment")


def _segment_tree_node(segment: Column) -> Column:
    return call_function("shiftright", segment, col("level"))


def _covering_nodes(spans: DataFrame) -> DataFrame:
    """Cover segments ``first`` to ``end - 1`` with segment tree nodes of size 2**level, at most two per level."""
    low = _segment_tree_node(col("first") - 1) + 1
    high = _segment_tree_node(col("end"))
    levels = sequence(lit(0), length(F.bin(col("end") - col("first"))) - 1)
    boundary_nodes = array(when(low % 2 == 1, low), when(high % 2 == 1, high - 1))
    return (
        spans.withColumn("level", explode(levels))
        .filter(low < high)
        .select("range_id", "market_id", "level", explode(boundary_nodes).alias("node"))
        .filter(col("node").isNotNull())
    )


def bars_of_ranges(ticks: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute an OHLC bar for each range that has ticks, with the first and last tick times as its sort keys.

    Ticks are aggregated once into one bar per segment. These bars are rolled up into a segment
    tree, so a range of any length can be computed from a few dozen rows.
    """
    bounds = _segment_bounds(ranges)
    depth = (bounds.agg(F.max("segment")).first()[0] or 1).bit_length()

    def build_segment_lookup(time_col: str, segment_col: str) -> DataFrame:
        return bounds.select(*TICK_KEY, "segment").toDF(
            "market_id", time_col, segment_col
        )

    spans = (
        _filter_valid_ranges(ranges)
        .join(build_segment_lookup("start_ms", "first"), ["market_id", "start_ms"])
        .join(build_segment_lookup("end_ms", "end"), ["market_id", "end_ms"])
    )
    node_bars = (
        _with_segment(ticks, bounds)
        .groupBy("market_id", "segment")
        .agg(*ohlc_from_ticks("time_raw"))
        .withColumn("level", explode(sequence(lit(0), lit(depth - 1))))
        .groupBy("market_id", "level", _segment_tree_node(col("segment")).alias("node"))
        .agg(*ohlc_from_bars())
    )
    covering_bars = _covering_nodes(spans).join(
        node_bars, ["market_id", "level", "node"]
    )
    return covering_bars.groupBy("range_id", "market_id").agg(*ohlc_from_bars())


def range_bars(ticks: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute every range's OHLC bar in epoch time order. Ranges without ticks get a count of 0 and null prices."""
    return (
        ranges.select("range_id")
        .join(bars_of_ranges(ticks, ranges), "range_id", "left")
        .select("range_id", zeroifnull("ticks").alias("ticks"), *BAR_PRICES)
    )


def prices_as_of(ticks: DataFrame, probes: DataFrame, time_col: str) -> DataFrame:
    """As-of join each probe to its market's latest priced tick at or before ``time_col``, with no lookback limit.

    Probes are deduplicated before the lookup so that a hot timestamp does not skew its block. Blocks
    without probes contribute only their last tick.
    """
    probe_keys = assign_blocks(probes.select("market_id", time_col).dropna(), time_col)
    priced_ticks = assign_blocks(priced(ticks)).withColumns(
        {time_col: col("time_raw"), "is_probe": lit(False)}
    )
    matches = with_running_aggregates(
        priced_ticks.unionByName(
            probe_keys.distinct().withColumn("is_probe", lit(True)),
            allowMissingColumns=True,
        ),
        {"time_raw": F.max("time_raw"), "price": max_by("price", "time_raw")},
        order=(time_col, "is_probe"),
        wanted_blocks=broadcast_if_small(probe_keys.select(*BLOCK_KEY).distinct()),
    )
    matches = matches.filter("is_probe").drop("is_probe", "block")
    return probes.join(matches, ["market_id", time_col], "left").withColumn(
        "age_ms", try_subtract(time_col, "time_raw")
    )
