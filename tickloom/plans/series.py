"""Plans that resample, smooth and downsample the local ticks."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics.charts import downsample, build_movement_bars
from tickloom.analytics.resampling import (
    build_daily_rate_bars,
    resample_prices,
    compute_time_weighted_prices,
)
from tickloom.analytics.simplify import simplify_series
from tickloom.analytics.smoothing import decayed_average, compute_trailing_stats
from tickloom.plans import sql_parts as sql
from tickloom.plans.workspace import LEAD_MARKET
from tickloom.sources.dataset import Dataset


def price_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each market's prices to an hourly grid, forward-filling prices less than a day old."""
    return resample_prices(Dataset(spark, data_dir)["local_ticks"])


PRICE_GRID_FILL_SQL = f"""
    WITH points AS (
        SELECT DISTINCT market_id, {sql.floor_to("time_raw", 3600000)} + unnest(range(25)) * 3600000 AS grid_ms
        FROM local_ticks)
    SELECT p.market_id, grid_ms, price, grid_ms - time_raw AS age_ms
    FROM points p ASOF JOIN {sql.PRICED_TICKS} t ON t.market_id = p.market_id AND p.grid_ms >= t.time_raw
    WHERE age_ms < 86400000"""


def daily_time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily time-weighted average price (TWAP), capping each tick's duration at one hour."""
    return compute_time_weighted_prices(Dataset(spark, data_dir)["local_ticks"])


DAILY_TIME_WEIGHTED_PRICE_SQL = f"""
    WITH holds AS (
        SELECT *, {sql.LOCAL_DATE} AS day,
            least(lead(time_raw) OVER (PARTITION BY market_id ORDER BY time_raw), time_raw + 3600000) AS end_ms,
            epoch_ms(timezone('America/New_York', CAST(day + 1 AS TIMESTAMP))) AS midnight_ms
        FROM {sql.PRICED_TICKS}),
    pieces AS (
        SELECT market_id, price, day AS local_date, least(end_ms, midnight_ms) - time_raw AS held_ms FROM holds
        UNION ALL SELECT market_id, price, day + 1, end_ms - midnight_ms FROM holds WHERE end_ms > midnight_ms)
    SELECT market_id, local_date, CAST(sum(held_ms) AS BIGINT) AS covered_ms,
        CAST(sum(CAST(price AS DECIMAL(20, 2)) * CAST(held_ms AS INTEGER)) AS DOUBLE) / covered_ms AS average_price
    FROM pieces
    GROUP BY 1, 2"""


def trailing_minute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, high and low over a trailing 60-second window at each tick."""
    return compute_trailing_stats(Dataset(spark, data_dir)["local_ticks"])


TRAILING_MINUTE_STATS_SQL = """
    SELECT market_id, time_raw, count(price) OVER w AS window_ticks, avg(price) OVER w AS mean_price,
        max(price) OVER w AS high, min(price) OVER w AS low
    FROM local_ticks
    WINDOW w AS (PARTITION BY market_id ORDER BY time_raw RANGE BETWEEN 59999 PRECEDING AND CURRENT ROW)"""


def cross_rate_bars(
    spark: SparkSession, data_dir: str, lead: str = LEAD_MARKET
) -> DataFrame:
    """Build daily bars of each market's cross rate against the lead market."""
    return build_daily_rate_bars(Dataset(spark, data_dir)["local_ticks"], lead)


CROSS_RATE_BARS_SQL = f"""
    WITH rates AS (
        SELECT t.market_id, t.time_raw, CAST(t.price AS DOUBLE) / CAST(l.price AS DOUBLE) AS price
        FROM {sql.POSITIVE_TICKS} t
        ASOF JOIN (SELECT * FROM {sql.POSITIVE_TICKS} WHERE market_id = '{LEAD_MARKET}') l ON t.time_raw >= l.time_raw
        WHERE t.market_id <> l.market_id AND t.time_raw - l.time_raw <= 3600000)
    SELECT * FROM {sql.daily_bars("rates")}"""


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each market's full history to the ticks needed for an accurate 1,000-pixel-wide chart."""
    return downsample(Dataset(spark, data_dir)["local_ticks"])


CHART_DOWNSAMPLE_SQL = f"""
    SELECT * FROM (
        SELECT market_id, time_raw,
            CAST((time_raw - min(time_raw) OVER m) * 1000
                 // (max(time_raw) OVER m - min(time_raw) OVER m + 1) AS INTEGER) AS pixel,
            price
        FROM {sql.PRICED_TICKS} WINDOW m AS (PARTITION BY market_id))
    WINDOW p AS (PARTITION BY market_id, pixel)
    QUALIFY 1 IN (
        row_number() OVER (p ORDER BY time_raw), row_number() OVER (p ORDER BY time_raw DESC),
        row_number() OVER (p ORDER BY price, time_raw), row_number() OVER (p ORDER BY price DESC, time_raw))"""


def tick_decayed_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exponentially weighted moving average with a one-hour half-life at each tick."""
    return decayed_average(Dataset(spark, data_dir)["local_ticks"])


def price_range_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build range bars per market and day, closing each bar when its range reaches 0.5% of its open."""
    return build_movement_bars(Dataset(spark, data_dir)["local_ticks"])


PRICE_RANGE_BARS_SQL = f"""
    WITH RECURSIVE ticks AS MATERIALIZED (
        SELECT *, {sql.LOCAL_DATE} AS local_date,
            row_number() OVER (PARTITION BY market_id, local_date ORDER BY time_raw) AS n
        FROM {sql.POSITIVE_TICKS}),
    walk AS (
        SELECT *, CAST(1 AS BIGINT) AS bar_no, price AS bar_open, price AS top, price AS bottom, false AS done
        FROM ticks WHERE n = 1
        UNION ALL
        SELECT t.*, bar_no + if(done, 1, 0), if(done, t.price, bar_open),
            if(done, t.price, greatest(top, t.price)), if(done, t.price, least(bottom, t.price)),
            NOT done AND CAST(greatest(top, t.price) - least(bottom, t.price) AS DECIMAL(24, 2)) * 200 >= bar_open
        FROM walk w JOIN ticks t ON t.market_id = w.market_id AND t.local_date = w.local_date AND t.n = w.n + 1)
    SELECT market_id, local_date, bar_no, min(time_raw) AS first_time_raw, max(time_raw) AS last_time_raw,
        {sql.ohlc("time_raw")}, count(*) AS ticks, bool_or(done) AS complete
    FROM walk
    GROUP BY 1, 2, 3"""


def series_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each price series, keeping the linear interpolation error within 10% of the day's price range."""
    return simplify_series(Dataset(spark, data_dir)["local_ticks"])
