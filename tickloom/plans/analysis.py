"""Plans that compute returns, risk metrics, indicators and co-movement from the local ticks."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics.activity import rank_widest_hours, compute_weekly_profile
from tickloom.analytics.backtest import backtest_trades
from tickloom.analytics.comovement import correlate_returns, group_markets
from tickloom.analytics.indicators import compute_moving_bands, compute_trend_indicators
from tickloom.analytics.returns import (
    compute_daily_volatility,
    compute_max_drawdowns,
    rank_period_returns,
)
from tickloom.analytics.sketches import estimate_monthly_price_quantiles
from tickloom.plans import sql_parts as sql
from tickloom.sources.dataset import Dataset


def period_return_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank markets by close-to-close return for each day, week and month."""
    return rank_period_returns(Dataset(spark, data_dir)["local_ticks"])


PERIOD_RETURN_RANKING_SQL = f"""
    WITH bars AS {sql.calendar_bars(sql.POSITIVE_TICKS)},
    returns AS (
        SELECT market_id, c.period_date, period_type, c.close, p.close AS previous_close,
            CAST(c.close - p.close AS DOUBLE) / CAST(p.close AS DOUBLE) AS period_return
        FROM bars c JOIN bars p USING (market_id, period_type)
        WHERE c.period_date = p.period_date
            + CASE period_type WHEN 'DAILY' THEN INTERVAL 1 DAY WHEN 'WEEKLY' THEN INTERVAL 7 DAY
              ELSE INTERVAL 1 MONTH END)
    SELECT *, CAST(rank() OVER w AS INTEGER) AS return_rank
    FROM returns
    WINDOW w AS (PARTITION BY period_type, period_date ORDER BY round(period_return, 10) DESC)"""


def bar_moving_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-day moving average with Bollinger Bands and a high-low channel."""
    return compute_moving_bands(Dataset(spark, data_dir)["local_ticks"])


BAR_MOVING_BANDS_SQL = f"""
    SELECT market_id, period_date, close,
        if(count(*) OVER w = 20, avg(close) OVER w, NULL) AS moving_average,
        moving_average + 2 * stddev_pop(close) OVER w AS upper_band,
        moving_average - 2 * stddev_pop(close) OVER w AS lower_band,
        if(count(*) OVER w = 20, max(high) OVER w, NULL) AS channel_high,
        if(count(*) OVER w = 20, min(low) OVER w, NULL) AS channel_low
    FROM {sql.daily_bars(sql.PRICED_TICKS)}
    WINDOW w AS (PARTITION BY market_id ORDER BY period_date ROWS 19 PRECEDING)"""


def bar_trend_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-day exponential moving averages and the 14-day relative strength index."""
    return compute_trend_indicators(Dataset(spark, data_dir)["local_ticks"])


BAR_TREND_INDICATORS_SQL = f"""
    WITH RECURSIVE days AS MATERIALIZED (
        SELECT market_id, period_date, close, row_number() OVER w AS n,
            CAST(CAST(close AS DECIMAL(19, 2)) - lag(close) OVER w AS DOUBLE) AS change
        FROM {sql.daily_bars(sql.PRICED_TICKS)} WINDOW w AS (PARTITION BY market_id ORDER BY period_date)),
    walk AS (
        SELECT *, close::DOUBLE AS ema_12, close::DOUBLE AS ema_26, 0::DOUBLE AS gain, 0::DOUBLE AS loss
        FROM days WHERE n = 1
        UNION ALL
        SELECT d.*, ema_12 + (d.close - ema_12) * 2 / 13, ema_26 + (d.close - ema_26) * 2 / 27,
            gain + (greatest(d.change, 0) - gain) / if(d.n = 2, 1, 14),
            loss + (greatest(-d.change, 0) - loss) / if(d.n = 2, 1, 14)
        FROM walk w JOIN days d ON d.market_id = w.market_id AND d.n = w.n + 1)
    SELECT market_id, period_date, close, ema_12, ema_26, 100 * gain / nullif(gain + loss, 0) AS rsi_14 FROM walk"""


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's daily realized volatility from five-minute returns."""
    return compute_daily_volatility(Dataset(spark, data_dir)["local_ticks"])


REALIZED_VOLATILITY_SQL = f"""
    WITH buckets AS (
        SELECT market_id, {sql.LOCAL_DATE} AS local_date, {sql.floor_to("time_raw", 300000)} AS start_ms,
            CAST(last(price ORDER BY time_raw) AS DOUBLE) AS price
        FROM {sql.POSITIVE_TICKS} GROUP BY 1, 2, 3)
    SELECT market_id, local_date, count(value) AS return_count, sqrt(sum(value * value)) AS volatility
    FROM (SELECT *, ln(price / lag(price) OVER (PARTITION BY market_id, local_date ORDER BY start_ms)) AS value
          FROM buckets)
    GROUP BY 1, 2
    HAVING return_count > 0"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's maximum drawdown and recovery time."""
    return compute_max_drawdowns(Dataset(spark, data_dir)["local_ticks"])


MAX_DRAWDOWN_SQL = f"""
    WITH troughs AS (
        SELECT market_id, peak_price, time_raw AS trough_time_raw, price AS trough_price,
            CAST(peak_price - price AS DOUBLE) / CAST(peak_price AS DOUBLE) AS drawdown
        FROM (SELECT *, max(price) OVER (PARTITION BY market_id ORDER BY time_raw) AS peak_price
              FROM {sql.POSITIVE_TICKS})
        QUALIFY 1 = row_number() OVER (PARTITION BY market_id ORDER BY
            (price::DECIMAL(22, 2) * 100)::HUGEINT * {10**20} // (peak_price::DECIMAL(22, 2) * 100)::HUGEINT, time_raw))
    SELECT market_id, min(time_raw) AS peak_time_raw, peak_price, trough_time_raw, trough_price, drawdown,
        min(time_raw) FILTER (time_raw > trough_time_raw) AS recovery_time_raw
    FROM troughs JOIN local_ticks USING (market_id)
    WHERE price >= peak_price
    GROUP BY ALL"""


def widest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's top ten hours by price range."""
    return rank_widest_hours(Dataset(spark, data_dir)["local_ticks"])


WIDEST_HOURS_SQL = f"""
    WITH hours AS (
        SELECT market_id, {sql.floor_to("time_raw", 3600000)} AS start_ms, max(price) AS high, min(price) AS low,
            CAST(high AS DECIMAL(19, 2)) - low AS price_range
        FROM {sql.PRICED_TICKS} GROUP BY 1, 2)
    SELECT market_id, CAST(row_number() OVER (PARTITION BY market_id ORDER BY price_range DESC, start_ms) AS INTEGER)
        AS hour_rank, start_ms, high, low, price_range
    FROM hours
    QUALIFY hour_rank <= 10"""


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's tick count and mean relative price range by hour of week, in New York time."""
    return compute_weekly_profile(Dataset(spark, data_dir)["local_ticks"])


HOUR_OF_WEEK_PROFILE_SQL = f"""
    WITH hours AS (
        SELECT market_id, {sql.floor_to("time_raw", 3600000)} AS start_ms, count(*) AS ticks,
            CAST(max(price) - min(price) AS DOUBLE) / CAST(min(price) AS DOUBLE) AS relative_range
        FROM {sql.POSITIVE_TICKS} GROUP BY 1, 2)
    SELECT market_id, CAST(isodow({sql.wall_clock("start_ms")}) AS INTEGER) AS day_of_week,
        CAST(hour({sql.wall_clock("start_ms")}) AS INTEGER) AS hour_of_day,
        count(*) AS hour_count, CAST(sum(ticks) AS BIGINT) AS ticks, avg(relative_range) AS mean_range
    FROM hours
    GROUP BY 1, 2, 3"""


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each market's monthly price quantiles, with a rank error of at most 0.5%."""
    return estimate_monthly_price_quantiles(Dataset(spark, data_dir)["local_ticks"])


_CORRELATION = "if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL)"


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly and daily return correlations for each pair of markets."""
    return correlate_returns(Dataset(spark, data_dir)["local_ticks"])


RETURN_CORRELATION_SQL = f"""
    WITH buckets AS (
        SELECT market_id, width_hours, {sql.floor_to("time_raw", "(width_hours * 3600000)")} AS start_ms,
            CAST(last(price ORDER BY time_raw) AS DOUBLE) AS price
        FROM (SELECT *, unnest([1, 24]) AS width_hours FROM {sql.POSITIVE_TICKS}) GROUP BY 1, 2, 3),
    returns AS (
        SELECT c.market_id, c.width_hours, c.start_ms, ln(c.price / p.price) AS value
        FROM buckets c JOIN buckets p ON p.market_id = c.market_id AND p.width_hours = c.width_hours
            AND p.start_ms = c.start_ms - c.width_hours * 3600000)
    SELECT width_hours, a.market_id AS market_a, b.market_id AS market_b, count(*) AS shared_buckets,
        round({_CORRELATION}, 9) AS correlation
    FROM returns a JOIN returns b USING (width_hours, start_ms)
    WHERE a.market_id < b.market_id
    GROUP BY 1, 2, 3
    HAVING count(*) >= 10"""


def market_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group markets into the connected components of their return correlation graph."""
    return group_markets(Dataset(spark, data_dir)["local_ticks"])


MARKET_GROUPS_SQL = f"""
    WITH RECURSIVE returns AS {sql.DAILY_RETURNS},
    links AS MATERIALIZED (
        SELECT a.market_id AS one, b.market_id AS other FROM returns a JOIN returns b USING (period_date)
        GROUP BY 1, 2 HAVING count(*) >= 30 AND round({_CORRELATION}, 6) >= 0.7),
    reach AS (
        SELECT DISTINCT market_id, market_id AS member FROM local_ticks
        UNION SELECT market_id, other FROM reach JOIN links ON one = member)
    SELECT market_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY market_id"""


def stop_target_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each time range as a trade with a 2% profit target and a 1% stop-loss, reporting which is hit first."""
    dataset = Dataset(spark, data_dir)
    return backtest_trades(dataset["local_ticks"], dataset["time_ranges"])


STOP_TARGET_BACKTEST_SQL = f"""
    WITH held AS (
        SELECT range_id, time_raw, price, first(time_raw) OVER w AS entry_time_raw, first(price) OVER w AS entry_price,
            CASE WHEN CAST(price AS DECIMAL(24, 2)) * 100 >= CAST(entry_price AS DECIMAL(24, 2)) * 102 THEN 'target'
                 WHEN CAST(price AS DECIMAL(24, 2)) * 100 <= CAST(entry_price AS DECIMAL(24, 2)) * 99 THEN 'stop'
                 WHEN lead(time_raw) OVER w IS NULL THEN 'expired' END AS outcome
        FROM time_ranges JOIN {sql.POSITIVE_TICKS} USING (market_id)
        WHERE time_raw >= start_ms AND time_raw < end_ms
        WINDOW w AS (PARTITION BY range_id ORDER BY time_raw)),
    sold AS (SELECT DISTINCT ON (range_id) * FROM held WHERE outcome IS NOT NULL ORDER BY time_raw)
    SELECT range_id, coalesce(outcome, 'no_trade') AS outcome, entry_time_raw, entry_price,
        time_raw AS exit_time_raw, price AS exit_price
    FROM time_ranges LEFT JOIN sold USING (range_id)"""
