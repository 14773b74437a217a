"""Plans that compute OHLC bars from the local ticks."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import DAILY, MONTHLY, WEEKLY
from tickloom.operators.bars import (
    calendar_bars,
    daily_bars_by_zone,
    intraday_bars,
    running_daily_bars,
    upsert_bars,
)
from tickloom.operators.ranges import range_bars
from tickloom.plans import sql_parts as sql
from tickloom.schemas import BAR_KEY
from tickloom.sources.dataset import Dataset
from tickloom.sql import register_bars

TRADING_CENTRES = ("UTC", "Europe/London", "Asia/Kolkata")


def ohlc_all_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's daily, weekly and monthly bars and register them for SQL queries under this name."""
    return register_bars(Dataset(spark, data_dir)["local_ticks"], "ohlc_all_periods")


OHLC_ALL_PERIODS_SQL = f"SELECT * FROM {sql.calendar_bars('local_ticks')}"


def ohlc_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one bar per market and New York calendar day."""
    return calendar_bars(Dataset(spark, data_dir)["local_ticks"], [DAILY])


OHLC_DAILY_SQL = f"{OHLC_ALL_PERIODS_SQL} WHERE period_type = 'DAILY'"


def ohlc_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one bar per market and week, dated Monday."""
    return calendar_bars(Dataset(spark, data_dir)["local_ticks"], [WEEKLY])


OHLC_WEEKLY_SQL = f"{OHLC_ALL_PERIODS_SQL} WHERE period_type = 'WEEKLY'"


def ohlc_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one bar per market and month, dated the first of the month."""
    return calendar_bars(Dataset(spark, data_dir)["local_ticks"], [MONTHLY])


OHLC_MONTHLY_SQL = f"{OHLC_ALL_PERIODS_SQL} WHERE period_type = 'MONTHLY'"


def period_open_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period's open and close prices by local time, even if they are null."""
    return calendar_bars(Dataset(spark, data_dir)["local_ticks"]).select(
        *BAR_KEY, "open", "close"
    )


PERIOD_OPEN_CLOSE_SQL = (
    f"SELECT * EXCLUDE (high, low) FROM {sql.calendar_bars('local_ticks')}"
)


def period_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period's high and low prices."""
    return calendar_bars(Dataset(spark, data_dir)["local_ticks"]).select(
        *BAR_KEY, "high", "low"
    )


PERIOD_HIGH_LOW_SQL = (
    f"SELECT * EXCLUDE (open, close) FROM {sql.calendar_bars('local_ticks')}"
)


def bar_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the bar refresh, returning the upserted table without writing it."""
    dataset = Dataset(spark, data_dir)
    return upsert_bars(dataset["stored_bars"], calendar_bars(dataset["local_ticks"]))


BAR_UPSERT_SQL = sql.upserted_bars("stored_bars", sql.calendar_bars("local_ticks"))


def ohlc_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-, 5- and 60-minute bars."""
    return intraday_bars(Dataset(spark, data_dir)["local_ticks"])


OHLC_INTRADAY_SQL = f"""
    SELECT market_id, width_minutes, {sql.floor_to("time_raw", "(width_minutes * 60000)")} AS start_ms,
        {sql.ohlc("time_raw")}, count(*) AS ticks
    FROM (SELECT *, unnest([1, 5, 60]) AS width_minutes FROM local_ticks)
    GROUP BY 1, 2, 3"""


def ohlc_by_time_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily bars in the time zones of other trading centres."""
    return daily_bars_by_zone(Dataset(spark, data_dir)["local_ticks"], TRADING_CENTRES)


OHLC_BY_TIME_ZONE_SQL = f"""
    SELECT market_id, time_zone, CAST(wall AS DATE) AS period_date, {sql.ohlc("wall, time_raw")}, count(*) AS ticks
    FROM (SELECT *, {sql.wall_clock(zone="time_zone")} AS wall
          FROM (SELECT *, unnest({list(TRADING_CENTRES)}) AS time_zone FROM local_ticks))
    GROUP BY 1, 2, 3"""


def ohlc_for_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one bar for each user-requested time range."""
    dataset = Dataset(spark, data_dir)
    return range_bars(dataset["local_ticks"], dataset["time_ranges"])


OHLC_FOR_RANGES_SQL = f"""
    SELECT range_id, count(time_raw) AS ticks, {sql.ohlc("time_raw")}
    FROM time_ranges r
    LEFT JOIN local_ticks t ON t.market_id = r.market_id AND time_raw >= start_ms AND time_raw < end_ms
    GROUP BY range_id"""


def ohlc_running_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time snapshots of each daily bar after every minute with ticks, for backtesting."""
    return running_daily_bars(Dataset(spark, data_dir)["local_ticks"])


OHLC_RUNNING_SNAPSHOTS_SQL = f"""
    WITH ticks AS (SELECT *, {sql.WALL_CLOCK} AS wall, CAST(wall AS DATE) AS period_date FROM local_ticks),
    minutes AS (SELECT DISTINCT market_id, period_date, {sql.floor_to("time_raw", 60000)} AS minute_ms FROM ticks)
    SELECT market_id, minute_ms, period_date, {sql.ohlc("wall, time_raw")}, count(*) AS ticks
    FROM minutes JOIN ticks USING (market_id, period_date)
    WHERE time_raw < minute_ms + 60000
    GROUP BY 1, 2, 3"""
