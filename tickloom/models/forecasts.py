"""Forecast models trained before a cutoff and scored after it, using features free of look-ahead bias."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expm1,
    greatest,
    lag,
    least,
    lit,
    log,
    log1p,
    row_number,
    tanh,
    try_divide,
    try_subtract,
    when,
)

from tickloom.functions.clock import HOUR_MS, NEW_YORK
from tickloom.functions.numbers import clamp, log_return
from tickloom.operators.bars import daily_bars, fixed_width_bars
from tickloom.operators.ticks import filter_positive_prices
from tickloom.runtime import materialize

# Partial sums merge in nondeterministic order. Rounding off the floating-point noise makes reruns bit-identical.
_COEFFICIENT_PLACES = 6
_MAX_LOG_ODDS = 12.0


def _trailing_window(order_col: str, n_rows: int) -> WindowSpec:
    return Window.partitionBy("market_id").orderBy(order_col).rowsBetween(-n_rows, -1)


def _fit_linear_score(
    estimator: Estimator, train_df: DataFrame, feature_cols: Sequence[str]
) -> Column:
    """Fit a linear model on the estimator's label column and return its linear predictor as a column expression."""
    model = estimator.fit(
        VectorAssembler(inputCols=list(feature_cols), outputCol="features").transform(
            train_df
        )
    )
    weights = (
        round(float(weight), _COEFFICIENT_PLACES) for weight in model.coefficients
    )
    intercept = lit(round(model.intercept, _COEFFICIENT_PLACES))
    return sum(
        (col(name) * weight for name, weight in zip(feature_cols, weights)), intercept
    )


def forecast_daily_ranges(
    ticks_df: DataFrame, cutoff: date, min_history: int = 30, zone: str = NEW_YORK
) -> DataFrame:
    """Forecast the log range for each day on or after ``cutoff`` with at least ``min_history`` prior days.

    A single ridge regression is pooled across markets, with daily, weekly and monthly features (Corsi, 2009).
    A bad tick inflates a day's range but has little predictive value, so recent ranges are capped
    at a multiple of the market's typical range. Only the long-term mean uses uncapped values.
    """
    typical_range = (
        expm1(
            avg(log1p(col("actual_range") * 100)).over(
                _trailing_window("local_date", 30)
            )
        )
        / 100
    )
    features = {
        "last_day": avg("capped").over(_trailing_window("local_date", 1)),
        "last_week": avg("capped").over(_trailing_window("local_date", 7)),
        "last_month": avg("capped").over(_trailing_window("local_date", 30)),
        "long_mean": avg("actual_range").over(_trailing_window("local_date", 90)),
    }
    market_window = Window.partitionBy("market_id").orderBy("local_date")
    daily_df = materialize(
        daily_bars(filter_positive_prices(ticks_df), zone)
        .select(
            "market_id",
            col("period_date").alias("local_date"),
            log_return("high", "low").alias("actual_range"),
        )
        .withColumns(
            {
                "previous_range": lag("actual_range").over(market_window),
                "earlier_days": row_number().over(market_window) - 1,
                "capped": least("actual_range", 3 * typical_range),
            }
        )
        .withColumns(features)
    )

    train_df = daily_df.filter((col("local_date") < cutoff) & (col("earlier_days") > 0))
    if train_df.isEmpty():
        forecast = col("previous_range")
    else:
        regression = LinearRegression(
            labelCol="actual_range", solver="normal", regParam=1e-3
        )
        forecast = greatest(_fit_linear_score(regression, train_df, features), lit(0.0))
    return daily_df.filter(
        (col("local_date") >= cutoff) & (col("earlier_days") >= min_history)
    ).select(
        "market_id",
        "local_date",
        "actual_range",
        "previous_range",
        forecast.alias("forecast_range"),
    )


def predict_hourly_direction(ticks_df: DataFrame, cutoff_ms: int) -> DataFrame:
    """Predict the probability of a higher close for each hour from ``cutoff_ms`` whose previous hour has a bar.

    A single logistic regression is pooled across markets. Its features are volatility-scaled recent returns
    and the rate of non-zero returns, since a pegged market rarely closes higher.
    """
    market_window = Window.partitionBy("market_id").orderBy("start_ms")
    is_consecutive = lag("start_ms").over(market_window) == try_subtract(
        "start_ms", lit(HOUR_MS)
    )
    week_window = _trailing_window("start_ms", 168)

    def compute_momentum(hours: int) -> Column:
        scaled_return = (
            F.sum("value").over(_trailing_window("start_ms", hours)) / hours**0.5
        )
        mean_abs_return = avg(F.abs("value")).over(_trailing_window("start_ms", 24))
        return coalesce(tanh(try_divide(scaled_return, mean_abs_return) / 2), lit(0.0))

    features = {
        **{f"momentum_{hours}": compute_momentum(hours) for hours in (1, 3, 24)},
        "log_move_rate": log(
            (count_if(col("value") != 0).over(week_window) + 1)
            / (count("value").over(week_window) + 1)
        ),
    }
    hourly_df = materialize(
        fixed_width_bars(filter_positive_prices(ticks_df), HOUR_MS)
        .withColumn("previous", when(is_consecutive, lag("close").over(market_window)))
        .filter(col("previous").isNotNull())
        .select(
            "market_id",
            "start_ms",
            (col("close") > col("previous")).alias("went_up"),
            log_return("close", "previous").alias("value"),
        )
        .withColumns(features)
    )

    train_df = hourly_df.filter(col("start_ms") < cutoff_ms).withColumn(
        "label", col("went_up").cast("double")
    )
    if train_df.isEmpty():
        log_odds = lit(0.0)
    else:
        log_odds = _fit_linear_score(
            LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4),
            train_df,
            features,
        )
    probability = 1 / (1 + exp(-clamp(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)))
    return hourly_df.filter(col("start_ms") >= cutoff_ms).select(
        "market_id", "start_ms", "went_up", probability.alias("up_probability")
    )
