"""Plans that train models on the local ticks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.models.anomalies import score_ticks
from tickloom.models.factors import extract_factors
from tickloom.models.forecasts import forecast_daily_ranges, predict_hourly_direction
from tickloom.models.regimes import label_regimes
from tickloom.models.shapes import cluster_bar_shapes
from tickloom.models.volatility import fit_volatility_models
from tickloom.sources.dataset import Dataset

# Train/test cutoff, at midnight New York time. Forecasts are trained on earlier data and scored on the rest.
BACKTEST_START = date(2025, 2, 1)
BACKTEST_START_MS = 1_738_386_000_000


def volatility_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a volatility clustering model to each market's daily returns and forecast the next day's variance."""
    return fit_volatility_models(Dataset(spark, data_dir)["local_ticks"])


def daily_range_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_START
) -> DataFrame:
    """Backtest forecasts of each daily bar's high-low range."""
    return forecast_daily_ranges(Dataset(spark, data_dir)["local_ticks"], cutoff)


def hourly_direction_model(
    spark: SparkSession, data_dir: str, cutoff_ms: int = BACKTEST_START_MS
) -> DataFrame:
    """Backtest the predicted probability that a market closes higher in the next hour."""
    return predict_hourly_direction(Dataset(spark, data_dir)["local_ticks"], cutoff_ms)


def daily_bar_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each daily bar to one of six shape clusters."""
    return cluster_bar_shapes(Dataset(spark, data_dir)["local_ticks"])


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's exposure to the three factors that explain the most variance in daily returns."""
    return extract_factors(Dataset(spark, data_dir)["local_ticks"])


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each market's hours by volatility regime: calm or turbulent."""
    return label_regimes(Dataset(spark, data_dir)["local_ticks"])


def tick_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's anomaly score from its price jump, timing and divergence from related markets."""
    return score_ticks(Dataset(spark, data_dir)["local_ticks"])
