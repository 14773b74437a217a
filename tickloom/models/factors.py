"""Common factors of daily market returns, extracted by truncated SVD.

The distributed matrix has one row per market and one column per day. Only the daily factor values
are held in memory, so memory does not limit the number of markets.
"""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    avg,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    flatten,
    lag,
    lit,
    min_by,
    posexplode,
    signum,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from tickloom.analytics.returns import compute_daily_returns
from tickloom.functions.clock import NEW_YORK
from tickloom.runtime import (
    broadcast_if_small,
    cached,
    lookup_table,
    materialize,
    settings_frame,
)

# Singular values below this fraction of the largest are treated as rounding noise.
_NEGLIGIBLE_THRESHOLD = 1e-6

_LOADINGS_SCHEMA = (
    "market_id string, factor_no int, loading double, explained_share double"
)


def _standardise_returns(df: DataFrame, min_returns: int) -> DataFrame:
    market_window = Window.partitionBy("market_id")
    has_variance = F.min("value").over(market_window) < F.max("value").over(
        market_window
    )
    z_score = (col("value") - avg("value").over(market_window)) / stddev_pop(
        "value"
    ).over(market_window)
    is_valid = has_variance & (F.count("*").over(market_window) >= min_returns)
    return df.select(
        "market_id", "step", when(is_valid, z_score).alias("score")
    ).filter(col("score").isNotNull())


def _market_vectors(scores_df: DataFrame, days: list[int]) -> DataFrame:
    """Build a dense vector of daily z-scores for each market, filling missing days with 0."""
    day_index_df = lookup_table(
        scores_df.sparkSession, enumerate(days), "place int, step int"
    )

    def zeros(count: Column) -> Column:
        return array_repeat(lit(0.0), count)

    gap_days = (
        col("place")
        - lag("place", default=-1).over(
            Window.partitionBy("market_id").orderBy("place")
        )
        - 1
    )
    padded_df = scores_df.join(day_index_df, "step").withColumn(
        "piece", array_append(zeros(gap_days), col("score"))
    )
    dense_scores = flatten(sort_array(collect_list(struct("place", "piece")))["piece"])
    vector = array_to_vector(
        concat(dense_scores, zeros(len(days) - 1 - F.max("place")))
    )
    return padded_df.groupBy("market_id").agg(vector.alias("scores")).select("scores")


def _compute_loadings(
    scores_df: DataFrame, counts_by_day: dict[int, int], n_factors: int
) -> tuple[DataFrame, int]:
    """Return the loadings on the leading factors with non-zero variance, and the number of such factors."""
    days = sorted(counts_by_day)
    with cached(
        MLUtils.convertVectorColumnsFromML(_market_vectors(scores_df, days))
    ) as vectors_df:
        svd = RowMatrix(vectors_df).computeSVD(
            min(n_factors, len(days)), rCond=_NEGLIGIBLE_THRESHOLD
        )
        sigma = svd.s.toArray()
        right_vectors = svd.V.toArray()
    variance_ratios = lit((sigma**2 / sum(counts_by_day.values())).tolist())
    weights_df = lookup_table(
        scores_df.sparkSession,
        zip(days, right_vectors / sigma),
        "step int, weights array<double>",
    )
    loadings_df = (
        scores_df.join(weights_df, "step")
        .select("market_id", "score", posexplode("weights").alias("index", "weight"))
        .groupBy("market_id", (col("index") + 1).alias("factor_no"))
        .agg(F.sum(col("score") * col("weight")).alias("loading"))
    )
    return materialize(
        loadings_df.withColumn(
            "explained_share", element_at(variance_ratios, col("factor_no"))
        )
    ), len(sigma)


def _zero_variance_loadings(
    loadings_df: DataFrame, rank: int, n_factors: int
) -> DataFrame:
    """Build the remaining factors from the first few markets. Any basis orthogonal to the fitted factors is valid."""
    first_rows = loadings_df.orderBy("market_id", "factor_no").take(rank * n_factors)
    null_basis = np.linalg.svd(
        np.reshape([row.loading for row in first_rows], (-1, rank))
    ).U[:, rank:]
    market_ids = [row.market_id for row in first_rows[::rank]]
    rows = [
        (market_ids[i], rank + 1 + j, loading)
        for (i, j), loading in np.ndenumerate(null_basis)
    ]
    basis_df = lookup_table(
        loadings_df.sparkSession,
        rows,
        "market_id string, factor_no int, loading double",
    )
    factor_nos = lit(list(range(rank + 1, len(null_basis) + 1))).cast("array<int>")
    keys_df = loadings_df.filter(col("factor_no") == 1).select(
        "market_id", explode(factor_nos).alias("factor_no")
    )
    filled_df = keys_df.join(basis_df, ["market_id", "factor_no"], "left").fillna(0.0)
    return filled_df.withColumn("explained_share", lit(0.0))


def extract_factors(
    ticks_df: DataFrame, n_factors: int = 3, min_returns: int = 30, zone: str = NEW_YORK
) -> DataFrame:
    """Compute each market's loadings on the leading factors of standardised daily returns.

    Each factor is signed so that its largest-magnitude loading is positive; ``explained_share`` is its explained
    variance ratio. Markets with constant returns or fewer than ``min_returns`` returns are excluded.
    """
    scores_df = materialize(
        _standardise_returns(compute_daily_returns(ticks_df, zone), min_returns)
    )
    counts_by_day = dict(scores_df.groupBy("step").count().collect())
    if not counts_by_day:
        return settings_frame(ticks_df.sparkSession, [], _LOADINGS_SCHEMA)

    loadings_df, rank = _compute_loadings(scores_df, counts_by_day, n_factors)
    if rank < n_factors:
        loadings_df = loadings_df.unionByName(
            _zero_variance_loadings(loadings_df, rank, n_factors)
        )
    dominant_loading = min_by("loading", struct(-F.abs("loading"), "market_id"))
    signs_df = broadcast_if_small(
        loadings_df.groupBy("factor_no").agg(signum(dominant_loading).alias("sign"))
    )
    signed_df = loadings_df.join(signs_df, "factor_no").withColumn(
        "loading", col("loading") * col("sign")
    )
    return signed_df.select(*loadings_df.columns)
