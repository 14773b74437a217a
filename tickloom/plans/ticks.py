"""Plans that inspect, validate and filter ticks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.operators.days import review_requests, selected_spans
from tickloom.operators.ranges import prices_as_of, ticks_in_ranges
from tickloom.operators.ticks import (
    filter_new_ticks,
    in_time_order,
    summarize_markets,
    find_key_violations,
    normalize_archive,
    with_local_time,
)
from tickloom.plans import sql_parts as sql
from tickloom.plans.workspace import Workspace
from tickloom.schemas import TICK_COLUMNS
from tickloom.sources.dataset import Dataset


def archive_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw archive rows to the tick schema and flag those that cannot be stored."""
    normalized_df = normalize_archive(Dataset(spark, data_dir)["archive_ticks"])
    return with_local_time(normalized_df).select(*TICK_COLUMNS, "time_est", "status")


ARCHIVE_NORMALIZE_SQL = f"""
    SELECT market_id, time_raw, price, {sql.WALL_CLOCK} AS time_est, status FROM {sql.NORMALIZED_ARCHIVE}"""


def archive_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys that would cause an archive load to fail."""
    return find_key_violations(Dataset(spark, data_dir)["archive_ticks"])


ARCHIVE_KEY_CHECK_SQL = """
    SELECT market_id, time_raw, if(time_raw IS NULL, 'null_key', 'repeated_key') AS problem, count(*) AS row_count,
        count(DISTINCT price) FILTER (NOT isnan(price)) AS distinct_prices
    FROM archive_ticks
    GROUP BY market_id, time_raw
    HAVING time_raw IS NULL OR count(*) > 1"""


def tick_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored tick with its New York local time."""
    return with_local_time(Dataset(spark, data_dir)["local_ticks"])


TICK_LOCAL_TIME_SQL = sql.with_wall_clock("local_ticks")


def tick_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each market's ticks in time order and add the elapsed time and price change since the previous tick."""
    return in_time_order(Dataset(spark, data_dir)["local_ticks"])


TICK_TIME_ORDER_SQL = """
    SELECT *, row_number() OVER w AS tick_no, time_raw - lag(time_raw) OVER w AS elapsed_ms,
        CAST(price AS DECIMAL(19, 2)) - lag(price) OVER w AS price_change
    FROM local_ticks
    WINDOW w AS (PARTITION BY market_id ORDER BY time_raw)"""


def market_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored ticks for each configured market."""
    data = Dataset(spark, data_dir)
    return summarize_markets(data["markets"], data["local_ticks"])


MARKET_INVENTORY_SQL = """
    SELECT market_id, count(time_raw) > 0 AS has_ticks, count(time_raw) AS ticks,
        count(time_raw) - count(price) AS null_prices, min(time_raw) AS first_time_raw, max(time_raw) AS last_time_raw,
        last(price ORDER BY time_raw) FILTER (price IS NOT NULL) AS latest_price
    FROM markets LEFT JOIN local_ticks USING (market_id)
    GROUP BY market_id"""


def market_has_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each configured market has ticks, which makes it ineligible for a history load."""
    ws = Workspace(spark, data_dir, "stock")
    table = ws.tick_table("local_ticks")
    markets_df = ws.data["markets"].select("market_id")
    empty_markets_df = table.without_ticks(markets_df, table.snapshot()).withColumn(
        "has_ticks", lit(False)
    )
    return markets_df.join(empty_markets_df, "market_id", "left").fillna(True)


MARKET_HAS_TICKS_SQL = "SELECT market_id, market_id IN (SELECT market_id FROM local_ticks) AS has_ticks FROM markets"


def tick_insert_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a full sync and return the remote ticks it would insert into the local store."""
    data = Dataset(spark, data_dir)
    return filter_new_ticks(data["remote_ticks"], data["local_ticks"])


TICK_INSERT_ABSENT_SQL = (
    "SELECT * FROM remote_ticks ANTI JOIN local_ticks USING (market_id, time_raw)"
)


def time_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks within any of the time ranges, without duplicates."""
    data = Dataset(spark, data_dir)
    return ticks_in_ranges(data["local_ticks"], data["time_ranges"])


TIME_RANGE_FILTER_SQL = """
    SELECT * FROM local_ticks t
    SEMI JOIN time_ranges r ON r.market_id = t.market_id AND time_raw >= start_ms AND time_raw < end_ms"""


def calendar_day_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remote ticks whose New York date is covered by a valid sync request."""
    data = Dataset(spark, data_dir)
    return data["remote_ticks"].filter(
        selected_spans(review_requests(data["sync_requests"])).holds()
    )


CALENDAR_DAY_FILTER_SQL = f"SELECT * FROM {sql.SELECTED_TICKS}"


def price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known price as of the start of each time range."""
    data = Dataset(spark, data_dir)
    prices_df = prices_as_of(data["local_ticks"], data["time_ranges"], "start_ms")
    return prices_df.select("range_id", "time_raw", "price", "age_ms")


PRICE_AS_OF_SQL = f"""
    SELECT range_id, time_raw, price, start_ms - time_raw AS age_ms
    FROM time_ranges r ASOF LEFT JOIN {sql.PRICED_TICKS} t ON t.market_id = r.market_id AND r.start_ms >= t.time_raw"""
