"""K-means clustering of daily bars by the position of their open and close within their range.

Shapes lie in the unit square, so Spark first bins them on a fixed grid. Centroids fitted to the
grid are a close approximation, refined in a pass or two over the bars themselves. All sums use
integer arithmetic, so the clusters do not depend on how the bars are partitioned.
"""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    desc,
    floor,
    greatest,
    lit,
    struct,
)

from tickloom.functions.clock import NEW_YORK
from tickloom.functions.numbers import ratio
from tickloom.operators.bars import daily_bars
from tickloom.operators.ticks import priced
from tickloom.runtime import materialize

log = logging.getLogger(__name__)

_POSITION_COLUMNS = ["open_position", "close_position"]
_GRID_CELLS = 64
_GRID_STARTS = 8
_SUM_SCALE = 2**30
_GRID_STEPS = 100


def _collect_group_means(shapes: DataFrame, *group_keys: Column) -> np.ndarray:
    """Collect each group's keys, row count and mean open and close positions, sorted by key."""

    def mean(column: str) -> Column:
        average = (
            F.sum((col(column) * _SUM_SCALE).cast("bigint")) / count("*") / _SUM_SCALE
        )
        return greatest(average, F.min(column))

    return np.array(
        sorted(
            shapes.groupBy(*group_keys)
            .agg(count("*"), *map(mean, _POSITION_COLUMNS))
            .collect()
        ),
        dtype=float,
    )


def _fit_grid(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ and Lloyd's algorithm on the grid cells, returning the cost and centroids."""
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    centroids = points[[weights.argmax()]]
    while len(centroids) < min(num_clusters, len(points)):
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
    for _ in range(_GRID_STEPS):
        labels = squared_distances(centroids).argmin(axis=1)
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        centroids, prev_centroids = (
            member_weights @ points / member_weights.sum(axis=1, keepdims=True),
            centroids,
        )
        if np.array_equal(centroids, prev_centroids):
            break
    return weights @ squared_distances(centroids).min(axis=1), centroids


def _nearest(centroids: np.ndarray) -> Column:
    """Return a struct with the nearest centroid's squared distance, cluster ID and coordinates."""
    candidates = []
    for cluster_id, (centre_open, centre_close) in enumerate(centroids.tolist()):
        open_diff = col("open_position") - centre_open
        close_diff = col("close_position") - centre_close
        candidates.append(
            struct(
                (open_diff * open_diff + close_diff * close_diff).alias("distance"),
                lit(cluster_id).alias("cluster_id"),
                lit(centre_open).alias("centre_open"),
                lit(centre_close).alias("centre_close"),
            )
        )
    return array_min(array(*candidates))


def _fit_centres(
    shapes: DataFrame, num_clusters: int, tolerance: float, max_passes: int
) -> np.ndarray:
    cells = _collect_group_means(
        shapes, *(floor(col(column) * _GRID_CELLS) for column in _POSITION_COLUMNS)
    )
    if not len(cells):
        return np.zeros((1, 2))
    fits = (
        _fit_grid(cells[:, -2:], cells[:, -3], num_clusters, seed)
        for seed in range(_GRID_STARTS)
    )
    centroids = np.unique(min(fits, key=lambda fit: fit[0])[1], axis=0)

    for _ in range(max_passes):
        nearest = _nearest(centroids)
        if len(centroids) < num_clusters:
            candidates = shapes.select(
                nearest["distance"].alias("distance"), *_POSITION_COLUMNS
            ).filter("distance > 0")
            farthest = candidates.orderBy(desc("distance"), *_POSITION_COLUMNS).first()
            if farthest is not None:
                centroids = np.vstack([centroids, farthest[1:]])
                continue
        means = _collect_group_means(shapes, nearest["cluster_id"])[:, -2:]
        if (
            len(means) == len(centroids)
            and np.linalg.norm(means - centroids, axis=1).max() <= tolerance
        ):
            return centroids
        centroids = means
    log.warning(
        "the clusters did not settle within %d passes; using the last centres",
        max_passes,
    )
    return centroids


def cluster_bar_shapes(
    ticks: DataFrame,
    num_clusters: int = 6,
    tolerance: float = 0.005,
    zone: str = NEW_YORK,
    max_passes: int = 100,
) -> DataFrame:
    """Assign each daily bar with a non-zero range to its nearest centroid.

    Logs a warning if the centroids are not within ``tolerance`` of their cluster means after ``max_passes``.
    """
    price_range = col("high") - col("low")
    shapes = materialize(
        daily_bars(priced(ticks), zone)
        .filter(price_range > 0)
        .select(
            "market_id",
            "period_date",
            ratio(col("open") - col("low"), price_range).alias("open_position"),
            ratio(col("close") - col("low"), price_range).alias("close_position"),
        )
    )
    labelled = shapes.withColumn(
        "nearest", _nearest(_fit_centres(shapes, num_clusters, tolerance, max_passes))
    )
    return labelled.select(
        *shapes.columns,
        "nearest.cluster_id",
        "nearest.centre_open",
        "nearest.centre_close"
    )
