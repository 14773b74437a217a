"""Downsample a series to its turning points with Douglas-Peucker (1973), using exact integer arithmetic.

A segment is the range between two retained ticks of one market and day. Its farthest tick is the one
with the largest *area*: the price distance from the line between the endpoints, times the segment's duration.
"""

import math
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tickloom.functions.clock import NEW_YORK, local_date
from tickloom.functions.numbers import from_cents, to_cents
from tickloom.operators.groups import map_sorted_groups
from tickloom.operators.ticks import dated, priced
from tickloom.runtime import broadcast_if_small, materialize

TICKS_PER_TASK = 1_000_000

# A segment oscillating between two prices shrinks by one tick per split, which is not worth a distributed pass.
_MIN_PROGRESS = 0.001

_RUN_TICKS = 1024

_DAY_KEY = ["market_id", "day"]
_SEGMENT_KEY = [*_DAY_KEY, "segment"]


class _Segment:
    """Farthest-tick search. Each chunk's bounding box limits its areas, so few chunks need to be scanned."""

    def __init__(self, times: np.ndarray, cents: np.ndarray):
        exact_dtype = (
            np.int64 if int(np.ptp(cents)) * int(np.ptp(times)) < 2**62 else object
        )
        self.times = times.astype(exact_dtype)
        self.cents = cents.astype(exact_dtype)
        starts = np.arange(0, len(cents), _RUN_TICKS)
        ends = np.minimum(starts + _RUN_TICKS, len(cents)) - 1
        high = np.maximum.reduceat(self.cents, starts)
        low = np.minimum.reduceat(self.cents, starts)
        self.corners = self.times[np.array([starts, starts, ends, ends])], np.array(
            [high, low, high, low]
        )

    def farthest(self, first: int, last: int) -> tuple[int, int]:
        """Return the largest area between two tick indices and the index of the earliest tick with that area."""
        duration = self.times[last] - self.times[first]
        price_change = self.cents[last] - self.cents[first]

        def compute_areas(times: np.ndarray, cents: np.ndarray) -> np.ndarray:
            return np.abs(
                (cents - self.cents[first]) * duration
                - price_change * (times - self.times[first])
            )

        chunks = slice(first // _RUN_TICKS, last // _RUN_TICKS + 1)
        upper_bounds = compute_areas(
            *(corner[:, chunks] for corner in self.corners)
        ).max(axis=0)
        best = (0, -first)
        for chunk in np.argsort(-upper_bounds, kind="stable"):
            start = (chunks.start + int(chunk)) * _RUN_TICKS
            if (upper_bounds[chunk], -start) <= best:
                break
            scan_range = slice(max(start, first), min(start + _RUN_TICKS, last + 1))
            areas = compute_areas(self.times[scan_range], self.cents[scan_range])
            best = max(
                best, (int(areas.max()), -scan_range.start - int(areas.argmax()))
            )
        return best[0], -best[1]


def find_turning_points(
    times: np.ndarray, cents: np.ndarray, tolerance: Fraction
) -> set[int]:
    """Return the indices of the ticks to retain in one segment."""
    segment = _Segment(times, cents)
    retained_indices = {0, len(cents) - 1}
    stack = [(0, len(cents) - 1)]
    while stack:
        first, last = stack.pop()
        area, split_index = segment.farthest(first, last)
        if area * tolerance.denominator > tolerance.numerator * int(
            times[last] - times[first]
        ):
            retained_indices.add(split_index)
            stack += [
                (start, end)
                for start, end in ((first, split_index), (split_index, last))
                if end - start > 1
            ]
    return retained_indices


def _simplify_segments(
    share: Fraction, rows: pa.Table, offsets: np.ndarray
) -> pa.Table:
    times, cents, day_spreads = (
        rows[name].to_numpy() for name in ("time_raw", "cents", "day_spread")
    )
    retained_indices = []
    for start, end in pairwise(offsets.tolist()):
        tolerance = share * int(max(np.ptp(cents[start:end]), day_spreads[start]))
        retained_indices += [
            start + i
            for i in find_turning_points(times[start:end], cents[start:end], tolerance)
        ]
    return rows.select(["market_id", "time_raw", "cents"]).take(retained_indices)


def _find_oversized_segments(points: DataFrame, ticks_per_task: int) -> DataFrame:
    """Return the line parameters and daily price range of every segment that is too large for one task."""
    segment_stats = points.groupBy(*_SEGMENT_KEY).agg(
        count("*").alias("ticks"),
        F.min("time_raw").alias("first_time"),
        min_by("cents", "time_raw").alias("first_cents"),
        (F.max("time_raw") - F.min("time_raw")).cast("decimal(10,0)").alias("duration"),
        (max_by("cents", "time_raw") - min_by("cents", "time_raw"))
        .cast("decimal(20,0)")
        .alias("rise"),
        greatest(F.max("cents") - F.min("cents"), F.max("day_spread")).alias("spread"),
    )
    return broadcast_if_small(segment_stats.filter(col("ticks") > ticks_per_task))


def _split_once(points: DataFrame, segments: DataFrame, share: Fraction) -> DataFrame:
    """Split each segment at its farthest tick, which is included in both halves.

    Segments already within tolerance are reduced to their endpoints.
    """
    time = col("time_raw")
    elapsed = col("time_raw") - col("first_time")
    area = F.abs(
        (col("cents") - col("first_cents")) * col("duration")
        - col("rise") * elapsed.cast("int")
    )
    segment_points = points.join(segments, _SEGMENT_KEY)
    split_points = (
        segment_points.filter(
            area * share.denominator > col("spread") * col("duration") * share.numerator
        )
        .groupBy(*_SEGMENT_KEY)
        .agg(min_by(time, struct(-area, time)).alias("turn"))
    )
    split_time = col("turn")
    is_endpoint = (elapsed == 0) | (elapsed == col("duration"))
    segment_ids = array(
        when(coalesce(time <= split_time, is_endpoint), col("first_time")),
        when(time >= split_time, split_time),
    )
    return segment_points.join(
        broadcast_if_small(split_points), _SEGMENT_KEY, "left"
    ).select(
        *_DAY_KEY,
        explode(array_compact(segment_ids)).alias("segment"),
        time,
        "cents",
        col("spread").alias("day_spread"),
    )


def simplify_series(
    ticks: DataFrame,
    share: Fraction = Fraction(1, 10),
    zone: str = NEW_YORK,
    ticks_per_task: int = TICKS_PER_TASK,
) -> DataFrame:
    """Downsample ticks so that linear interpolation recovers every price to within ``share`` of its day's range.

    Days of up to ``ticks_per_task`` ticks are each processed in a single task. Larger days are first
    split in distributed passes, at the same ticks a single task would choose, until the segments fit
    or stop shrinking. A segment spans at most one day (90 million milliseconds).
    """
    points = dated(priced(ticks)).select(
        "market_id",
        local_date("time_raw", zone).alias("day"),
        lit(0).cast("bigint").alias("segment"),
        "time_raw",
        to_cents("price").alias("cents"),
        lit(0).cast("bigint").alias("day_spread"),
    )
    small_segment_dfs, previous_cost = [], math.inf
    while True:
        oversized_segments = _find_oversized_segments(points, ticks_per_task)
        cost = oversized_segments.agg(F.sum(F.pow("ticks", 2))).first()[0]
        if cost is None or cost > previous_cost * (1 - _MIN_PROGRESS):
            break
        previous_cost = cost
        small_segment_dfs.append(
            points.join(oversized_segments, _SEGMENT_KEY, "left_anti")
        )
        points = materialize(_split_once(points, oversized_segments, share))
    for segment_df in small_segment_dfs:
        points = points.unionByName(segment_df)

    schema = "market_id string, time_raw bigint, cents bigint"
    simplified = map_sorted_groups(
        points, _SEGMENT_KEY, "time_raw", partial(_simplify_segments, share), schema
    )
    return (simplified.distinct() if small_segment_dfs else simplified).select(
        "market_id", "time_raw", from_cents("cents").alias("price")
    )
