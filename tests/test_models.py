import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, when

from tests.support import (
    assert_same_rows,
    new_york_ms,
    get_data_dir,
    connect_duckdb,
    make_ticks,
    collect_rows,
    collect_ticks,
)
from tickloom.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from tickloom.models.anomalies import score_ticks
from tickloom.models.factors import extract_factors
from tickloom.models.forecasts import forecast_daily_ranges, predict_hourly_direction
from tickloom.models.regimes import fit_regimes, label_regimes, smooth_regimes
from tickloom.models.shapes import cluster_bar_shapes
from tickloom.plans import learning, sql_parts
from tickloom.plans.learning import BACKTEST_START, BACKTEST_START_MS
from tickloom.sources.dataset import Dataset

START = new_york_ms("2025-01-06 00:00")

DAILY_RANGES_SQL = f"""
    SELECT market_id, period_date, ln(high::DOUBLE / low::DOUBLE) AS actual, lag(actual) OVER w
    FROM {sql_parts.daily_bars(sql_parts.POSITIVE_TICKS)}
    WINDOW w AS (PARTITION BY market_id ORDER BY period_date)
    QUALIFY row_number() OVER w > 30 AND period_date >= '{BACKTEST_START}'"""

HOURLY_CASES_SQL = f"""
    WITH closes AS (
        SELECT market_id, {sql_parts.floor_to("time_raw", HOUR_MS)} AS start_ms, last(price ORDER BY time_raw) AS close
        FROM {sql_parts.POSITIVE_TICKS} GROUP BY 1, 2)
    SELECT c.market_id, c.start_ms, c.close > p.close
    FROM closes c JOIN closes p ON p.market_id = c.market_id AND p.start_ms = c.start_ms - {HOUR_MS}"""


@pytest.fixture(scope="module")
def folder() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def ticks(spark, folder):
    return Dataset(spark, folder)["local_ticks"]


@pytest.fixture(scope="module")
def daily_returns(folder) -> pd.DataFrame:
    returns = pd.DataFrame(
        query(folder, f"SELECT * FROM {sql_parts.DAILY_RETURNS}"),
        columns=["market", "day", "value"],
    )
    return returns.pivot(index="day", columns="market", values="value")


def query(folder, statement) -> list[tuple]:
    with connect_duckdb(folder) as connection:
        return connection.sql(statement).fetchall()


def perturb_future_prices(ticks, cutoff_ms):
    factor = when(col("time_raw") < cutoff_ms, 1).otherwise(1 + col("time_raw") % 3)
    return ticks.withColumn(
        "price", (col("price") * factor).cast("decimal(18,2)")
    ).repartition(5)


def test_range_forecast_beats_naive_baseline_without_lookahead(spark, folder, ticks):
    result = collect_rows(learning.daily_range_forecast(spark, folder))
    assert_same_rows([row[:4] for row in result], query(folder, DAILY_RANGES_SQL))
    actual, previous, forecast = np.array([row[2:] for row in result]).T
    assert forecast.min() >= 0
    assert np.mean((forecast - actual) ** 2) < np.mean((previous - actual) ** 2)

    perturbed_df = forecast_daily_ranges(
        perturb_future_prices(ticks, new_york_ms("2025-02-20 00:00")), BACKTEST_START
    )
    through_cutoff_df = perturbed_df.where("local_date <= '2025-02-20'")
    expected = [
        (row[0], row[1], row[4]) for row in result if str(row[1]) <= "2025-02-20"
    ]
    assert (
        collect_rows(through_cutoff_df, "market_id", "local_date", "forecast_range")
        == expected
    )


def test_direction_model_beats_base_rate_without_lookahead(spark, folder, ticks):
    samples = query(folder, HOURLY_CASES_SQL)
    result = collect_rows(learning.hourly_direction_model(spark, folder))
    assert_same_rows(
        [row[:3] for row in result],
        [sample for sample in samples if sample[1] >= BACKTEST_START_MS],
    )
    went_up, probability = np.array([row[2:] for row in result]).T
    base_rate = np.mean(
        [sample[2] for sample in samples if sample[1] < BACKTEST_START_MS]
    )

    def log_loss(up_probability):
        return -np.mean(np.log(np.where(went_up, up_probability, 1 - up_probability)))

    assert 0 < probability.min() < probability.max() < 1
    assert log_loss(probability) < log_loss(base_rate)

    cutoff_ms = new_york_ms("2025-02-20 15:00")
    perturbed_df = predict_hourly_direction(
        perturb_future_prices(ticks, cutoff_ms), BACKTEST_START_MS
    )
    expected = [(row[0], row[1], row[3]) for row in result if row[1] <= cutoff_ms]
    assert (
        collect_rows(
            perturbed_df.where(f"start_ms <= {cutoff_ms}"),
            "market_id",
            "start_ms",
            "up_probability",
        )
        == expected
    )


def test_forecasts_fall_back_to_baseline_without_training_data(spark):
    ticks = make_ticks(
        spark,
        [
            ("A", BACKTEST_START_MS + hour * HOUR_MS, 100 + hour % 29)
            for hour in range(24 * 33)
        ],
    )
    ranges = collect_rows(
        forecast_daily_ranges(ticks, BACKTEST_START), "previous_range", "forecast_range"
    )
    assert len(ranges) == 3
    assert all(previous == forecast for previous, forecast in ranges)
    assert set(
        collect_rows(
            predict_hourly_direction(ticks, BACKTEST_START_MS), "up_probability"
        )
    ) == {(0.5,)}


def test_forecasts_handle_constant_price(spark):
    ticks = make_ticks(
        spark,
        [("A", BACKTEST_START_MS + hour * HOUR_MS, 1) for hour in range(-24 * 31, 30)],
    )
    assert collect_rows(
        forecast_daily_ranges(ticks, BACKTEST_START), "forecast_range"
    ) == [(0.0,), (0.0,)]
    probabilities = collect_rows(
        predict_hourly_direction(ticks, BACKTEST_START_MS), "up_probability"
    )
    assert all(0 < probability < 0.01 for (probability,) in probabilities)


def reference_garch(returns, alpha, beta):
    variance = mean_square = sum(value**2 for value in returns) / len(returns)
    log_likelihood = 0.0
    for value in returns:
        log_likelihood -= (math.log(variance) + value**2 / variance) / 2
        variance = mean_square * (1 - alpha - beta) + alpha * value**2 + beta * variance
    return log_likelihood, variance, mean_square


def test_garch_fits_match_reference_and_are_no_worse_than_grid_search(
    spark, folder, daily_returns
):
    fits = learning.volatility_model_fit(spark, folder).collect()
    returns_by_market = {
        market: values.dropna().tolist() for market, values in daily_returns.items()
    }
    eligible_markets = {
        market
        for market, values in returns_by_market.items()
        if len(values) >= 60 and any(values)
    }
    assert {fit.market_id for fit in fits} == eligible_markets
    param_grid = [
        (alpha / 50, beta / 50) for alpha in range(50) for beta in range(50 - alpha)
    ]
    for fit in fits:
        returns = returns_by_market[fit.market_id]
        assert fit.return_count == len(returns)
        assert min(fit.alpha, fit.beta) >= 0
        assert fit.alpha + fit.beta <= 0.999
        expected = reference_garch(returns, fit.alpha, fit.beta)
        assert (
            fit.log_likelihood,
            fit.next_variance,
            fit.mean_square,
        ) == pytest.approx(expected, rel=1e-9)
        assert (
            fit.log_likelihood
            >= max(reference_garch(returns, *params)[0] for params in param_grid) - 1e-9
        )


def test_factors_beyond_rank_are_orthonormal_with_zero_explained_variance(spark):
    ticks = make_ticks(
        spark,
        [
            (market, START + day * DAY_MS, 1 + day % 3)
            for market in "ABCD"
            for day in range(40)
        ],
    )
    factors = (
        extract_factors(ticks).toPandas().pivot(index="market_id", columns="factor_no")
    )
    assert (factors["loading"].T @ factors["loading"]).to_numpy() == pytest.approx(
        np.eye(3)
    )
    assert factors["explained_share"].to_numpy() == pytest.approx(
        np.array([[1, 0, 0]] * 4)
    )


@pytest.mark.parametrize("markets", [None, ["VORQA_USD", "ZELQA_USD"], ["VORQA_USD"]])
def test_factors_are_the_leading_eigenvectors(ticks, daily_returns, markets):
    returns = daily_returns.loc[
        :, (daily_returns.count() >= 30) & (daily_returns.nunique() > 1)
    ]
    if markets:
        ticks = ticks.where(col("market_id").isin(markets))
        returns = returns[markets]
    z_scores = ((returns - returns.mean()) / returns.std(ddof=0)).fillna(0)
    gram_matrix = (z_scores.T @ z_scores).to_numpy()
    eigenvalues = np.linalg.eigvalsh(gram_matrix)[::-1]

    result = extract_factors(ticks)
    factors = result.toPandas().sort_values("market_id").groupby("factor_no")
    assert list(factors.groups) == list(range(1, min(3, len(gram_matrix)) + 1))
    for (_, factor), eigenvalue in zip(factors, eigenvalues):
        loadings = factor["loading"].to_numpy()
        assert list(factor["market_id"]) == list(returns.columns)
        assert gram_matrix @ loadings == pytest.approx(eigenvalue * loadings, abs=1e-8)
        assert loadings @ loadings == pytest.approx(1)
        assert max(loadings, key=abs) > 0
        assert factor["explained_share"].to_numpy() == pytest.approx(
            eigenvalue / eigenvalues.sum()
        )


def assert_clusters_converged(rows, num_clusters):
    points, labels, centroids = np.split(
        np.array([row[2:] for row in rows]), [2, 3], axis=1
    )
    assert set(labels.ravel()) == set(range(num_clusters))
    distances = np.linalg.norm(points[:, None] - np.unique(centroids, axis=0), axis=2)
    assert np.linalg.norm(points - centroids, axis=1) == pytest.approx(
        distances.min(axis=1), abs=1e-12
    )
    for cluster_mask in (labels.ravel() == label for label in range(num_clusters)):
        assert (
            np.linalg.norm(
                points[cluster_mask].mean(axis=0) - centroids[cluster_mask], axis=1
            ).max()
            <= 0.01
        )


def test_shape_clustering_converges_and_is_deterministic(spark, folder, ticks):
    rows = collect_rows(learning.daily_bar_shape_clusters(spark, folder))
    features_sql = f"""
        SELECT market_id, period_date, (open - low)::DOUBLE / (high - low), (close - low)::DOUBLE / (high - low)
        FROM {sql_parts.daily_bars(sql_parts.PRICED_TICKS)} WHERE high > low"""
    assert_same_rows([row[:4] for row in rows], query(folder, features_sql))
    assert_clusters_converged(rows, 6)
    assert collect_rows(cluster_bar_shapes(ticks.repartition(7))) == rows


@pytest.mark.parametrize(
    ("opens", "clusters"), [([1000, 1000, 1000, 2000, 2999], 3), (range(1000, 1008), 6)]
)
def test_clustering_handles_few_or_near_identical_shapes(spark, opens, clusters):
    days = [
        (day * DAY_MS, [open_price, 0, 3000, 1000])
        for day, open_price in enumerate(opens)
    ]
    rows = [
        ("A", START + offset_ms + step, price)
        for offset_ms, prices in days
        for step, price in enumerate(prices)
    ]
    assert_clusters_converged(
        collect_rows(cluster_bar_shapes(make_ticks(spark, rows))), clusters
    )


def test_regime_posteriors_match_brute_force_path_enumeration():
    abs_returns = np.array([0.1, 2.0, 0.0, 3.0, 1.5, 0.2, 0.1])
    scales = np.array([0.3, 1.5])
    transitions = np.array([[0.9, 0.1], [0.3, 0.7]])
    paths = np.array(list(itertools.product((0, 1), repeat=len(abs_returns))))
    weights = (np.exp(-abs_returns / scales[paths]) / (2 * scales[paths])).prod(
        axis=1
    ) / 2
    weights *= transitions[paths[:, :-1], paths[:, 1:]].prod(axis=1)

    posteriors, transition_counts, log_likelihood = smooth_regimes(
        abs_returns, scales, transitions
    )
    assert log_likelihood == pytest.approx(np.log(weights.sum()))
    assert posteriors[1] == pytest.approx(weights @ paths / weights.sum())
    assert transition_counts[0, 1] == pytest.approx(
        weights @ (np.diff(paths) == 1).sum(axis=1) / weights.sum()
    )


def test_synthetic_regimes_are_recovered_despite_price_outliers(spark):
    rng = np.random.default_rng(5)
    turbulent = np.repeat(rng.random(20) < 0.35, 100)
    prices = 50_000 * np.exp(
        np.cumsum(rng.normal(size=len(turbulent)) * np.where(turbulent, 0.012, 0.003))
    )
    prices[20::40] *= 10
    rows = [("A", START + hour * HOUR_MS, price) for hour, price in enumerate(prices)]
    labels = collect_rows(label_regimes(make_ticks(spark, rows)), "start_ms", "regime")
    assert (
        np.mean([regime == "turbulent" for _, regime in labels] == turbulent[1:]) > 0.95
    )


@pytest.mark.parametrize(
    "returns",
    [np.zeros(50), np.array([0.1]), np.random.default_rng(1).normal(size=2000)],
)
def test_single_regime_series_is_labeled_calm(returns):
    assert not fit_regimes(returns).turbulent.any()


def test_fits_report_non_convergence_at_iteration_limit(ticks, caplog):
    returns = np.random.default_rng(2).laplace(size=900) * np.repeat([1, 5, 1], 300)
    assert (
        fit_regimes(returns).converged
        and not fit_regimes(returns, max_iterations=1).converged
    )
    cluster_bar_shapes(ticks, tolerance=0, max_passes=1)
    assert "did not settle within 1 passes" in caplog.text


def test_injected_anomalies_get_highest_scores(spark):
    rng = np.random.default_rng(9)
    common_factor = np.cumsum(rng.normal(scale=0.002, size=1500))
    times = (
        START + np.arange(1500) * 10 * MINUTE_MS + rng.integers(0, 5 * MINUTE_MS, 1500)
    )
    prices = {
        market: 1000 * np.exp(common_factor + rng.normal(scale=0.0003, size=1500))
        for market in "ABCD"
    }
    prices["A"][500] *= 10
    prices["B"][900:] *= np.minimum(1 + 0.01 * np.arange(1, 601), 1.06)
    rows = [
        (market, int(time), None if (market, step) == ("D", 700) else price)
        for market in prices
        for step, (time, price) in enumerate(zip(times, prices[market]))
        if not (market == "C" and 300 <= step < 400)
    ]
    scores = score_ticks(make_ticks(spark, rows)).toPandas()

    def get_top_anomaly(market, score_col):
        return scores.loc[scores[scores["market_id"] == market][score_col].idxmax()]

    assert get_top_anomaly("A", "anomaly_score")["time_raw"] == times[500]
    assert (
        times[900]
        <= get_top_anomaly("B", "disagreement_score")["time_raw"]
        <= times[905]
    )
    assert get_top_anomaly("C", "silence_score")["time_raw"] == times[400]
    assert list(get_top_anomaly("D", "missing_score")[["time_raw", "main_signal"]]) == [
        times[700],
        "missing",
    ]


def test_price_outliers_score_highest_even_when_frequent(spark):
    rng = np.random.default_rng(2)
    prices = {
        market: 1000 * np.exp(np.cumsum(rng.normal(scale=0.002, size=2000)))
        for market in ("clean", "faulty")
    }
    prices["faulty"][10::40] /= 10
    rows = [
        (market, step * MINUTE_MS, price)
        for market in prices
        for step, price in enumerate(prices[market])
    ]
    top_anomalies = (
        score_ticks(make_ticks(spark, rows)).orderBy(desc("anomaly_score")).limit(50)
    )
    assert collect_rows(top_anomalies, "market_id", "time_raw") == [
        ("faulty", step * MINUTE_MS) for step in range(10, 2000, 40)
    ]


def test_anomaly_and_regime_models_handle_edge_case_ticks(spark, awkward_folder):
    scores = learning.tick_anomaly_scores(spark, awkward_folder)
    assert collect_ticks(scores) == collect_ticks(
        Dataset(spark, awkward_folder)["local_ticks"]
    )
    assert all(
        0 <= score < math.inf for (score,) in collect_rows(scores, "anomaly_score")
    )
    probabilities = collect_rows(
        learning.volatility_regimes(spark, awkward_folder), "turbulent_probability"
    )
    assert probabilities
    assert all(0 <= probability <= 1 for (probability,) in probabilities)
