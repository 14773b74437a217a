"""Test analytics that cannot be expressed in SQL against reference implementations and exact counts."""

import random
from fractions import Fraction
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support import (
    assert_same_rows,
    connect_duckdb,
    group_rows,
    make_ticks,
    money,
    new_york_date,
    collect_rows,
    collect_ticks,
)
from tickloom.analytics.backtest import backtest_trades
from tickloom.analytics.charts import downsample, build_movement_bars
from tickloom.analytics.comovement import compute_pairwise_correlations
from tickloom.analytics.returns import compute_max_drawdowns
from tickloom.analytics.simplify import simplify_series, find_turning_points
from tickloom.analytics.sketches import (
    estimate_distinct_ticks,
    estimate_monthly_price_quantiles,
)
from tickloom.analytics.smoothing import decayed_average, compute_trailing_stats
from tickloom.functions.clock import HOUR_MS, MINUTE_MS
from tickloom.operators.graph import connected_components
from tickloom.plans import sql_parts
from tickloom.plans.analysis import STOP_TARGET_BACKTEST_SQL, price_quantiles_approx
from tickloom.plans.feed import feed_delay_quantiles_approx
from tickloom.plans.quality import distinct_ticks_approx
from tickloom.plans.series import (
    PRICE_RANGE_BARS_SQL,
    series_simplify,
    tick_decayed_average,
)
from tickloom.runtime import settings_frame
from tickloom.sources.dataset import Dataset


@pytest.fixture(scope="module")
def ticks(spark, awkward_folder):
    return Dataset(spark, awkward_folder)["local_ticks"]


@pytest.fixture(scope="module")
def priced_rows(ticks) -> list[tuple]:
    return [row for row in collect_ticks(ticks) if row[2] is not None]


def reference_trailing_stats(rows, window_ms):
    for series in group_rows(rows, lambda row: row[0]).values():
        for market, end, _ in series:
            prices = [
                price
                for _, time, price in series
                if end - window_ms < time <= end and price is not None
            ]
            stats = (
                (float(sum(prices)) / len(prices), max(prices), min(prices))
                if prices
                else (None, None, None)
            )
            yield market, end, len(prices), *stats


def test_trailing_stats_partition_skewed_data_and_preserve_windows(spark):
    rng = random.Random(3)
    prices = [
        None if 300 <= time < 400 else rng.randrange(-500, 500) / 100
        for time in range(2_000)
    ]
    burst_ticks = make_ticks(
        spark, [("A", time - 100, price) for time, price in enumerate(prices)]
    )
    rows = collect_rows(
        compute_trailing_stats(
            burst_ticks, window_ms=30, ticks_per_task=100
        ).withColumn("task", spark_partition_id())
    )
    assert_same_rows(
        [row[:-1] for row in rows],
        reference_trailing_stats(collect_ticks(burst_ticks), 30),
    )
    assert max(map(len, group_rows(rows, lambda row: row[-1]).values())) <= 500


def reference_decayed_averages(rows, half_life_ms):
    for series in group_rows(rows, lambda row: row[0]).values():
        _, previous_time, average = series[0]
        for market, time, price in series:
            weight = 0.5 ** ((time - previous_time) / half_life_ms)
            previous_time = time
            average = weight * float(average) + (1 - weight) * float(price)
            yield market, time, average


def test_decayed_average_matches_reference(
    spark, awkward_folder, ticks, priced_rows, tiny_arrow_batches
):
    assert_same_rows(
        collect_rows(tick_decayed_average(spark, awkward_folder)),
        reference_decayed_averages(priced_rows, HOUR_MS),
    )
    assert_same_rows(
        collect_rows(decayed_average(ticks, MINUTE_MS)),
        reference_decayed_averages(priced_rows, MINUTE_MS),
    )


def test_decayed_average_preserves_constant_price(spark):
    ticks = make_ticks(spark, [("A", step * 700_001, "0.07") for step in range(60)])
    assert set(collect_rows(decayed_average(ticks), "decayed_average")) == {(0.07,)}


def reference_simplified_series(rows):
    def simplify_interior(segment, tolerance):
        (_, start, first_price), (_, end, last_price) = segment[0], segment[-1]
        distances = [
            abs(
                Fraction(price - first_price)
                - Fraction(last_price - first_price)
                * Fraction(time - start, end - start)
            )
            for _, time, price in segment[1:-1]
        ]
        if not distances or max(distances) <= tolerance:
            return []
        split_index = distances.index(max(distances)) + 1
        return [
            *simplify_interior(segment[: split_index + 1], tolerance),
            segment[split_index],
            *simplify_interior(segment[split_index:], tolerance),
        ]

    retained_ticks = set()
    for day_ticks in group_rows(
        rows, lambda row: (row[0], new_york_date(row[1]))
    ).values():
        prices = [price for *_, price in day_ticks]
        retained_ticks |= {
            day_ticks[0],
            day_ticks[-1],
            *simplify_interior(day_ticks, Fraction(max(prices) - min(prices)) / 10),
        }
    return sorted(retained_ticks)


def test_simplification_matches_reference(
    spark, awkward_folder, priced_rows, tiny_arrow_batches
):
    assert collect_rows(
        series_simplify(spark, awkward_folder)
    ) == reference_simplified_series(priced_rows)


@given(
    st.dictionaries(st.integers(0, 40), st.integers(-3, 12), min_size=1),
    st.integers(1, 9),
)
def test_pruning_tick_runs_preserves_turning_points(prices, run_ticks):
    times, cents = zip(*sorted(prices.items()))
    with patch("tickloom.analytics.simplify._RUN_TICKS", run_ticks):
        retained_indices = find_turning_points(
            np.array(times), np.array(cents), Fraction(max(cents) - min(cents), 10)
        )
    rows = [("A", *tick) for tick in zip(times, cents)]
    assert [
        rows[index] for index in sorted(retained_indices)
    ] == reference_simplified_series(rows)


def test_simplification_matches_reference_when_days_are_split_across_tasks(
    ticks, priced_rows
):
    assert collect_rows(
        simplify_series(ticks, ticks_per_task=45)
    ) == reference_simplified_series(priced_rows)


def test_movement_bars_preserve_state_across_arrow_batches(
    ticks, awkward_folder, tiny_arrow_batches
):
    with connect_duckdb(awkward_folder) as connection:
        assert_same_rows(
            collect_rows(build_movement_bars(ticks)),
            connection.sql(PRICE_RANGE_BARS_SQL).fetchall(),
        )


def test_backtest_matches_sql_when_markets_are_split_across_tasks(
    spark, ticks, awkward_folder, tiny_arrow_batches
):
    trades = backtest_trades(
        ticks, Dataset(spark, awkward_folder)["time_ranges"], entries_per_task=3
    )
    with connect_duckdb(awkward_folder) as connection:
        assert_same_rows(
            collect_rows(trades), connection.sql(STOP_TARGET_BACKTEST_SQL).fetchall()
        )


def test_drawdowns_are_compared_beyond_float_precision(spark):
    prices = [
        "9000000000000000.00",
        "4500000000000000.00",
        "9000000000000000.01",
        "4500000000000000.00",
    ]
    ties = [10, 5, 20, 10]
    rows = [
        *(("close", *tick) for tick in enumerate(prices)),
        *(("tie", *tick) for tick in enumerate(ties)),
    ]
    troughs = collect_rows(
        compute_max_drawdowns(make_ticks(spark, rows)),
        "market_id",
        "trough_time_raw",
        "recovery_time_raw",
    )
    assert troughs == [("close", 3, None), ("tie", 1, 2)]


def test_downsample_handles_full_int64_time_range(spark):
    ticks = make_ticks(spark, [("A", -(2**63), 1), ("A", 0, 1), ("A", 2**63 - 1, 1)])
    assert collect_rows(downsample(ticks), "pixel") == [(0,), (500,), (999,)]


def test_correlations_are_independent_of_panel_size(spark):
    rng = np.random.default_rng(3)
    returns_pdf = pd.DataFrame(
        rng.normal(size=(2500, 1)) + rng.normal(size=(2500, 7)),
        columns=list("ABCDEé価"),
    )
    returns_pdf["steady"] = np.where(returns_pdf["A"] > 0, 0.1, returns_pdf["A"])
    returns_pdf["rising"] = returns_pdf["A"].where(returns_pdf["A"] > 0)
    returns_pdf = returns_pdf.mask(rng.random(returns_pdf.shape) < 0.3)
    rows = [
        (0, market, step, value)
        for (step, market), value in returns_pdf.stack().items()
    ]
    returns_df = settings_frame(
        spark, rows, "series int, market_id string, step bigint, value double"
    )

    expected = [
        (
            0,
            a,
            b,
            len(returns_pdf[[a, b]].dropna()),
            (
                None
                if (a, b) == ("rising", "steady")
                else returns_pdf[a].corr(returns_pdf[b])
            ),
        )
        for a in returns_pdf
        for b in returns_pdf
        if a < b
    ]
    for markets_per_panel in (2, 100):
        assert_same_rows(
            collect_rows(
                compute_pairwise_correlations(returns_df, 10, markets_per_panel)
            ),
            expected,
        )


def test_connected_components_handle_chains_stars_and_cycles(spark):
    nodes = random.Random(1).sample(range(1000), 180)
    chain = nodes[:100]
    star = nodes[100:170]
    cycle = nodes[170:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(cycle, [*cycle[1:], cycle[0]]),
    ]
    components = connected_components(
        settings_frame(spark, edges * 2, "a int, b int"), "a", "b"
    )
    expected = [
        (node, min(group))
        for group in (chain, star, cycle)
        for node in group
        if node != min(group)
    ]
    assert collect_rows(components) == sorted(expected)


def assert_within_rank_error(values, count, estimates, ranks, rank_error):
    assert count == len(values)
    assert list(estimates) == sorted(estimates)
    for estimate, rank in zip(estimates, ranks, strict=True):
        assert estimate in values
        assert (
            sum(value < estimate for value in values) <= (rank + rank_error) * count + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (rank - rank_error) * count - 1
        )


def test_monthly_price_quantiles_are_within_rank_error(
    spark, awkward_folder, priced_rows
):
    monthly_ticks = group_rows(
        priced_rows, lambda row: (row[0], new_york_date(row[1]).replace(day=1))
    )
    result = collect_rows(price_quantiles_approx(spark, awkward_folder))
    assert {row[:2] for row in result} == set(monthly_ticks)
    for market, month, count, *estimates in result:
        prices = [price for *_, price in monthly_ticks[market, month]]
        assert_within_rank_error(
            prices, count, estimates, (0.05, 0.25, 0.5, 0.75, 0.95), 0.005
        )


def test_price_quantiles_are_within_rank_error_for_large_group(spark):
    ticks = spark.range(200_000).select(
        lit("A").alias("market_id"),
        col("id").alias("time_raw"),
        col("id").cast("decimal(18,2)").alias("price"),
    )
    ((_, _, count, *estimates),) = collect_rows(estimate_monthly_price_quantiles(ticks))
    assert_within_rank_error(
        list(map(money, range(200_000))),
        count,
        estimates,
        (0.05, 0.25, 0.5, 0.75, 0.95),
        0.005,
    )


def test_delay_quantiles_per_market_are_within_rank_error(spark, awkward_folder):
    with connect_duckdb(awkward_folder) as connection:
        query = f"SELECT market_id, list(arrival_ms - time_raw) FROM {sql_parts.FEED_TICKS} GROUP BY 1"
        delays = dict(connection.sql(query).fetchall())
    result = collect_rows(feed_delay_quantiles_approx(spark, awkward_folder))
    assert {row[0] for row in result} == set(delays)
    for market, count, *estimates in result:
        assert_within_rank_error(
            delays[market], count, estimates, (0.5, 0.95, 0.99), 0.002
        )


def test_distinct_tick_estimate_is_exact_at_low_cardinality(spark, awkward_folder):
    tables = ("local_ticks", "remote_ticks", "archive_ticks")
    sources = " UNION ALL ".join(
        f"SELECT market_id, time_raw FROM {table}" for table in tables
    )
    query = f"""
        SELECT market_id, label, count(*), count(DISTINCT time_raw)
        FROM (SELECT *, unnest([strftime({sql_parts.LOCAL_DATE}, '%Y-%m'), 'ALL']) AS label FROM ({sources}))
        WHERE time_raw IS NOT NULL GROUP BY 1, 2"""
    with connect_duckdb(awkward_folder) as connection:
        assert_same_rows(
            collect_rows(distinct_ticks_approx(spark, awkward_folder)),
            connection.sql(query).fetchall(),
        )


def test_high_cardinality_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    ticks = spark.range(300_000).select(
        lit("A").alias("market_id"), col("id").alias("time_raw")
    )
    baseline = collect_rows(
        estimate_distinct_ticks(ticks.coalesce(1)), "distinct_ticks"
    )
    assert (
        collect_rows(
            estimate_distinct_ticks(ticks.repartition(5), ticks.limit(999)),
            "distinct_ticks",
        )
        == baseline
    )
    assert baseline[0][0] == pytest.approx(300_000, rel=0.05)
