"""Reduce tick series for charting with M4 downsampling and range bars."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    inline,
    max_by,
    min_by,
    struct,
    try_subtract,
    when,
)

from tickloom.functions.clock import NEW_YORK, local_date
from tickloom.functions.moves import find_range_breaches
from tickloom.functions.numbers import from_cents, integer_divide, to_cents
from tickloom.operators.groups import group_starts
from tickloom.operators.ticks import dated, filter_positive_prices, priced
from tickloom.runtime import broadcast_if_small
from tickloom.schemas import BAR_PRICES

_DAY_KEY = ["market_id", "local_date"]


def downsample(ticks: DataFrame, pixels: int = 1000) -> DataFrame:
    """Keep the first, last, lowest and highest tick of each pixel column (M4; Jugel et al., VLDB 2014)."""
    ticks = priced(ticks)
    time_bounds = ticks.groupBy("market_id").agg(
        F.min("time_raw").alias("first"), F.max("time_raw").alias("last")
    )

    def compute_pixel_index(data_type: str) -> Column:
        time, first, last = (
            col(name).cast(data_type) for name in ("time_raw", "first", "last")
        )
        return integer_divide((time - first) * pixels, last - first + 1)

    fits_bigint = try_subtract("last", "first") < 2**62 // pixels
    pixel = (
        when(fits_bigint, compute_pixel_index("bigint"))
        .otherwise(compute_pixel_index("decimal(20,0)"))
        .cast("int")
    )

    def get_first_time_at_min(sort_key: Column) -> Column:
        return F.min(struct(sort_key, "time_raw"))["time_raw"]

    aggregates = [
        (F.min("time_raw"), min_by("price", "time_raw")),
        (F.max("time_raw"), max_by("price", "time_raw")),
        (get_first_time_at_min(col("price")), F.min("price")),
        (get_first_time_at_min(-col("price")), F.max("price")),
    ]
    points = array(
        *(
            struct(time.alias("time_raw"), price.alias("price"))
            for time, price in aggregates
        )
    )
    return (
        ticks.join(broadcast_if_small(time_bounds), "market_id")
        .groupBy("market_id", pixel.alias("pixel"))
        .agg(array_distinct(points).alias("kept"))
        .select("market_id", "pixel", inline("kept"))
        .select("market_id", "time_raw", "pixel", "price")
    )


def _build_bars(
    rows: pa.RecordBatch, threshold: Fraction
) -> tuple[pa.RecordBatch, int]:
    """Aggregate sorted rows into range bars and return them with the last bar's start index.

    The ``ticks`` column holds the number of ticks that each input row represents.
    """
    cents = rows["cents"].to_numpy()
    day_offsets = np.append(group_starts(rows, _DAY_KEY), len(rows))
    day_ends = np.repeat(day_offsets[1:], np.diff(day_offsets))
    breach_indices = find_range_breaches(cents, threshold)
    next_start = np.minimum(breach_indices + 1, day_ends)
    bar_offsets = [0]
    while bar_offsets[-1] < len(rows):
        bar_offsets.append(next_start[bar_offsets[-1]])
    first = np.array(bar_offsets[:-1])
    last = np.array(bar_offsets[1:]) - 1
    first_bar_of_day = np.searchsorted(day_ends[first], day_ends[first])
    bars = {
        **{name: rows[name].take(first) for name in _DAY_KEY},
        "bar_no": rows["bar_no"].to_numpy()[first[first_bar_of_day]]
        + np.arange(len(first))
        - first_bar_of_day,
        "first_time_raw": rows["time_raw"].take(first),
        "last_time_raw": rows["time_raw"].take(last),
        "open": cents[first],
        "high": np.maximum.reduceat(cents, first),
        "low": np.minimum.reduceat(cents, first),
        "close": cents[last],
        "ticks": np.add.reduceat(rows["ticks"].to_numpy(), first),
        "complete": breach_indices[first] < day_ends[first],
    }
    return pa.record_batch(bars), first[-1]


def _stream_bars(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield range bars from sorted batches.

    A batch's last bar may be incomplete, so its open, high, low and close ticks are carried into the next batch.
    """

    def add_bar_columns(
        ticks: pa.RecordBatch, counts: np.ndarray, bar_no: int
    ) -> pa.RecordBatch:
        return ticks.append_column("ticks", counts).append_column(
            "bar_no", np.full(len(ticks), bar_no)
        )

    carryover, last_bar = [], None
    for batch in batches:
        rows = pa.concat_batches(
            [*carryover, add_bar_columns(batch, np.ones(len(batch), np.int64), 1)]
        )
        bars, last_bar_start = _build_bars(rows, threshold)
        yield bars[:-1]
        last_bar = bars[-1:]
        cents = rows["cents"].to_numpy()[last_bar_start:]
        ohlc_indices = last_bar_start + np.unique(
            [0, cents.argmax(), cents.argmin(), len(cents) - 1]
        )
        counts = np.pad(last_bar["ticks"].to_numpy(), (0, len(ohlc_indices) - 1))
        carryover = [
            add_bar_columns(
                rows.select(batch.schema.names).take(ohlc_indices),
                counts,
                last_bar["bar_no"][0].as_py(),
            )
        ]
    if last_bar is not None:
        yield last_bar


def build_movement_bars(
    ticks: DataFrame, threshold: Fraction = Fraction(5, 1000), zone: str = NEW_YORK
) -> DataFrame:
    """Build range bars per market and day, closing each when its range reaches ``threshold`` times its open.

    Each bar's end depends on all earlier bars that day, so a day's sorted ticks are streamed through one
    task in constant memory. Candidate bar ends for all starting ticks are computed in one vectorized step.
    """
    sorted_ticks = (
        dated(filter_positive_prices(ticks))
        .withColumn("local_date", local_date("time_raw", zone))
        .select(*_DAY_KEY, "time_raw", to_cents("price").alias("cents"))
        .repartition(*_DAY_KEY)
        .sortWithinPartitions(*_DAY_KEY, "time_raw")
    )
    bigint_columns = "bar_no", "first_time_raw", "last_time_raw", *BAR_PRICES, "ticks"
    bigint_ddl = ", ".join(f"{name} bigint" for name in bigint_columns)
    schema = f"market_id string, local_date date, {bigint_ddl}, complete boolean"
    bars = sorted_ticks.mapInArrow(partial(_stream_bars, threshold), schema)
    return bars.withColumns({price: from_cents(price) for price in BAR_PRICES})
