"""Unsupervised anomaly scores for every tick, from empirical tail probabilities (Li et al., TKDE 2022).

Several signals are computed for each tick, and a histogram is fitted per market and signal. A tick
is scored by the surprisal of its values: the negative log of the fraction of the market's ticks
that are at least as extreme. This avoids a global threshold that has to suit all markets.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    log,
    log2,
    map_from_entries,
    median,
    nullif,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    try_subtract,
    when,
    zeroifnull,
)

from tickloom.analytics.comovement import find_connected_markets, with_group_id
from tickloom.functions.clock import HOUR_MS, MINUTE_MS
from tickloom.functions.numbers import clamp, integer_divide, ratio
from tickloom.operators.series import assign_blocks, with_neighbours
from tickloom.operators.ticks import priced
from tickloom.runtime import broadcast_if_small, materialize
from tickloom.schemas import TICK_COLUMNS

# jump: change from the previous tick, scaled by elapsed time. reversal: how much of that change the next
# tick reverses. silence and haste: a long or short inter-arrival time. disagreement: deviation from the
# price implied by correlated markets. missing: the price is null.
SIGNALS = ("jump", "reversal", "silence", "haste", "disagreement", "missing")

# Genuine price moves follow an inverse cubic power law (Gopikrishnan et al., 1998). In the tail of a market's
# distribution this law sets a lower bound on surprisal, so bad ticks score high even when they are frequent.
_PRICE_SIGNALS = ("jump", "reversal", "disagreement")
_TAIL_EXPONENT = 3
_TAIL_SHARE = 0.1

_BINS = 128
_BINS_PER_DOUBLING = 2
_MAX_STANDARD_MOVE = 4.0
_MIN_SHARED_HOURS = 24
_MAX_BROADCAST_MARKETS = 5_000


def _relative_move(price: Column, base: Column) -> Column:
    """Return the symmetric relative change, which is also defined for zero and negative prices."""
    price = price.cast("double")
    base = base.cast("double")
    return when(price == base, 0.0).otherwise(
        2 * (price - base) / (F.abs(price) + F.abs(base))
    )


def _hourly_moves(ticks_df: DataFrame) -> DataFrame:
    """Compute each hour's standardised move (``value``) from the previous hour's price (``base``).

    Moves are scaled by the market's median non-zero absolute move (``usual``). Hourly prices are trimmed means
    that drop the highest and lowest tick, and moves are clipped, so that anomalies do not bias the model.
    """
    count, total = F.count("*"), F.sum("price")
    trimmed_mean = ratio(total - F.max("price") - F.min("price"), count - 2)
    market_window = Window.partitionBy("market_id")
    ordered_window = market_window.orderBy("step")
    is_consecutive = lag("step").over(ordered_window) == col("step") - 1
    standardised_move = clamp(
        col("move") / col("usual"), -_MAX_STANDARD_MOVE, _MAX_STANDARD_MOVE
    )
    return (
        ticks_df.groupBy("market_id", "block")
        .agg(
            when(count > 2, trimmed_mean).otherwise(ratio(total, count)).alias("level")
        )
        .withColumn("step", integer_divide(col("block"), HOUR_MS))
        .withColumn("base", when(is_consecutive, lag("level").over(ordered_window)))
        .filter(col("base").isNotNull())
        .withColumn("move", _relative_move(col("level"), col("base")))
        .withColumn(
            "usual", median(nullif(F.abs("move"), lit(0.0))).over(market_window)
        )
        .select(
            "market_id",
            "block",
            "step",
            "base",
            "usual",
            zeroifnull(standardised_move).alias("value"),
        )
    )


def _expected_prices(ticks_df: DataFrame, min_correlation: float) -> DataFrame:
    """Estimate each market's hourly price from its previous price and the mean move of its correlated peers."""
    hourly_df = materialize(_hourly_moves(ticks_df))
    move, peer_move = col("value"), col("others")

    def with_unbounded_frame(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    peer_window = with_unbounded_frame(
        Window.partitionBy("group_id", "step").orderBy("market_id")
    )
    market_window = with_unbounded_frame(
        Window.partitionBy("market_id").orderBy("step")
    )
    peer_mean = try_divide(
        F.sum(move).over(peer_window) - move, F.count("*").over(peer_window) - 1
    )
    beta = try_divide(
        F.sum(move * peer_move).over(market_window),
        F.sum(peer_move * peer_move).over(market_window),
    )
    expected_price = col("base") + F.abs("base") * beta * peer_move * col("usual")
    return (
        with_group_id(
            hourly_df,
            find_connected_markets(hourly_df, min_correlation, _MIN_SHARED_HOURS),
        )
        .withColumn("others", peer_mean)
        .filter(peer_move.isNotNull())
        .select("market_id", "block", expected_price.alias("expected"))
    )


def _bin_signals(ticks_df: DataFrame, min_correlation: float) -> DataFrame:
    """Return every tick with a histogram bin for each applicable signal."""
    priced_df = assign_blocks(priced(ticks_df))
    neighbour_specs = {
        "time_before": ("time_raw", -1),
        "price_before": ("price", -1),
        "price_after": ("price", 1),
    }
    enriched_df = (
        with_neighbours(priced_df, neighbour_specs)
        .join(
            broadcast_if_small(_expected_prices(priced_df, min_correlation)),
            ["market_id", "block"],
            "left",
        )
        .unionByName(
            ticks_df.select(*TICK_COLUMNS).filter(col("price").isNull()),
            allowMissingColumns=True,
        )
    )
    price = col("price")
    move = _relative_move(price, col("price_before"))
    move_vs_next = _relative_move(price, col("price_after"))
    gap_minutes = try_subtract("time_raw", "time_before") / MINUTE_MS
    signals = {
        "jump": F.abs(move) / sqrt(1 + gap_minutes),
        "reversal": when(
            move * move_vs_next > 0, least(F.abs(move), F.abs(move_vs_next))
        ).otherwise(0.0),
        "silence": gap_minutes,
        "haste": 1 / gap_minutes,
        "disagreement": F.abs(_relative_move(price, col("expected"))),
        "missing": price.isNull().cast("double"),
    }

    def to_bin(signal: Column) -> Column:
        bin_index = floor(log2(signal + 1e-300) * _BINS_PER_DOUBLING) + _BINS // 2
        return when(
            signal.isNotNull(), least(greatest(bin_index, lit(0)), lit(_BINS - 1))
        ).cast("tinyint")

    return enriched_df.withColumns(signals).select(
        *TICK_COLUMNS, *(to_bin(col(name)).alias(name) for name in SIGNALS)
    )


def _fit_bin_surprisals(binned_df: DataFrame) -> DataFrame:
    """Return one row per market, with an array of per-bin surprisals for each signal."""
    counts_df = (
        binned_df.unpivot("market_id", list(SIGNALS), "signal", "bin")
        .filter(col("bin").isNotNull())
        .groupBy("market_id", "signal", col("bin").cast("int").alias("bin"))
        .count()
    )
    signal_window = Window.partitionBy("market_id", "signal")
    tail_counts_df = counts_df.repartition("market_id").withColumns(
        {
            "all": F.sum("count").over(signal_window),
            "above_zero": F.sum(when(col("bin") > 0, col("count"))).over(signal_window),
            "as_extreme": F.sum("count").over(signal_window.orderBy(desc("bin"))),
        }
    )
    empirical = log(col("all") / col("as_extreme"))

    def get_at_tail_start(value: Column) -> Column:
        return F.max(
            when(col("as_extreme") >= _TAIL_SHARE * col("above_zero"), value)
        ).over(signal_window)

    doublings = (col("bin") - get_at_tail_start(col("bin"))) / _BINS_PER_DOUBLING
    power_law_floor = get_at_tail_start(empirical) + doublings * (
        _TAIL_EXPONENT * math.log(2)
    )
    surprisal = greatest(
        empirical,
        when(col("signal").isin(*_PRICE_SIGNALS) & (doublings > 0), power_law_floor),
    )
    surprisal_maps = (
        map_from_entries(
            collect_list(when(col("signal") == name, struct("bin", "surprise")))
        ).alias(name)
        for name in SIGNALS
    )

    def to_array(name: str) -> Column:
        return transform(
            sequence(lit(0), lit(_BINS - 1)), lambda index: try_element_at(name, index)
        )

    return (
        tail_counts_df.withColumn("surprise", surprisal)
        .groupBy("market_id")
        .agg(*surprisal_maps)
        .select(
            "market_id",
            *(to_array(name).alias(f"{name}_surprises") for name in SIGNALS),
        )
    )


def score_ticks(ticks_df: DataFrame, min_correlation: float = 0.5) -> DataFrame:
    """Score every tick per signal, adding the total ``anomaly_score`` and the top-scoring ``main_signal``.

    Peer groups are the connected components of markets whose hourly moves correlate by at least ``min_correlation``.
    """
    binned_df = materialize(_bin_signals(ticks_df, min_correlation))
    surprisals_df = broadcast_if_small(
        _fit_bin_surprisals(binned_df), _MAX_BROADCAST_MARKETS
    )
    scored_df = binned_df.join(surprisals_df, "market_id").select(
        *TICK_COLUMNS,
        *(
            coalesce(get(f"{name}_surprises", col(name)), lit(0.0)).alias(
                f"{name}_score"
            )
            for name in SIGNALS
        ),
    )
    scores = [col(f"{name}_score") for name in SIGNALS]
    main_signal = coalesce(
        *(
            when(score == greatest(*scores), name)
            for score, name in zip(scores, SIGNALS)
        )
    )
    return scored_df.withColumns(
        {"anomaly_score": sum(scores[1:], scores[0]), "main_signal": main_signal}
    )
