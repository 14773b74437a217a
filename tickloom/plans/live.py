"""Plans that run the streaming jobs over a replay of the recorded feed and return the final output table."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import sql_parts as sql
from tickloom.plans.workspace import LEAD_MARKET, Workspace
from tickloom.streaming.alerts import PriceAlerts
from tickloom.streaming.ingest import Ingest, keep_bars_current
from tickloom.streaming.monitors import (
    FeedHealth,
    FeedSessions,
    LateTicks,
    PriceAmendments,
)
from tickloom.streaming.prices import CrossRates, LatestPrices, MinuteBars


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed's ticks into the local store and return the updated table."""
    ws = Workspace(spark, data_dir, "ingest")
    return Ingest(ws.tick_table("local_ticks"), ws.path("feed")).catch_up(ws.feed())


STREAM_INGEST_SQL = sql.with_wall_clock(
    sql.merged_ticks("local_ticks", sql.DEDUPLICATED_FEED_TICKS)
)


def stream_ohlc_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed while refreshing bars for markets with aggregation enabled, and return the bar table."""
    ws = Workspace(spark, data_dir, "live-bars")
    ticks = ws.tick_table("local_ticks")
    bars = ws.bar_table("stored_bars")
    keep_bars_current(
        Ingest(ticks, ws.path("feed")).start(ws.feed()), ticks, bars, ws.data["markets"]
    )
    return bars.read()


# A bar's open is never updated after insert. This query assumes the replay ends before the first periodic refresh;
# in a longer replay, a new bar may keep its original open even after a late tick with an earlier timestamp arrives.
STREAM_OHLC_REFRESH_SQL = f"""
    WITH ticks AS (
        SELECT * FROM {sql.merged_ticks("local_ticks", sql.DEDUPLICATED_FEED_TICKS)}
        WHERE market_id IN (SELECT market_id FROM markets WHERE lower(run_aggregation) = 'true'))
    {sql.upserted_bars("stored_bars", sql.calendar_bars("ticks"))}"""


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed into one-minute OHLC bars, updating them as late ticks arrive."""
    ws = Workspace(spark, data_dir, "minute-bars")
    return MinuteBars(spark, ws.folder).catch_up(ws.feed())


STREAM_MINUTE_BARS_SQL = f"""
    SELECT market_id, {sql.floor_to("time_raw", 60000)} AS start_ms, {sql.ohlc("time_raw")}, count(*) AS ticks
    FROM {sql.DEDUPLICATED_FEED_TICKS}
    GROUP BY 1, 2"""


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price for each market in the feed."""
    ws = Workspace(spark, data_dir, "latest-prices")
    return LatestPrices(spark, ws.folder).catch_up(ws.feed())


STREAM_LATEST_PRICE_SQL = f"""
    SELECT market_id, time_raw, price, seq FROM {sql.FEED_TICKS}
    WHERE price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY time_raw DESC, seq) = 1"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly counts and the maximum delay for each feed connection."""
    ws = Workspace(spark, data_dir, "feed-health")
    return FeedHealth(spark, ws.folder).catch_up(ws.feed())


STREAM_FEED_HEALTH_SQL = f"""
    SELECT market_id, {sql.floor_to("arrival_ms", 3600000)} AS hour_ms, count(*) AS frames, count(time_raw) AS ticks,
        count(time_raw) - count(price) AS null_prices,
        count(*) FILTER (outcome IN ('bad_json', 'not_object')) AS malformed, max(arrival_ms - time_raw) AS max_delay_ms
    FROM {sql.CLASSIFIED_FRAMES}
    GROUP BY 1, 2"""


def stream_late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks that arrived more than one minute behind their market's latest event time."""
    ws = Workspace(spark, data_dir, "late-ticks")
    return LateTicks(spark, ws.folder).catch_up(ws.feed())


STREAM_LATE_TICKS_SQL = f"""
    SELECT seq, market_id, time_raw, max(time_raw) OVER (PARTITION BY market_id ORDER BY seq) AS newest_time_raw,
        newest_time_raw - time_raw AS behind_ms
    FROM {sql.FEED_TICKS}
    QUALIFY behind_ms > 60000"""


def stream_price_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ticks whose price differs from the stored price."""
    ws = Workspace(spark, data_dir, "amendments")
    return PriceAmendments(spark, ws.folder).catch_up(ws.feed())


STREAM_PRICE_AMENDMENTS_SQL = f"""
    SELECT seq, market_id, time_raw, min(seq) OVER w AS first_seq, first_value(price) OVER w AS kept_price,
        price AS ignored_price
    FROM {sql.FEED_TICKS}
    WINDOW w AS (PARTITION BY market_id, time_raw ORDER BY seq)
    QUALIFY kept_price IS DISTINCT FROM ignored_price"""


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each connection's frames, starting a new session after a gap of more than 30 minutes."""
    ws = Workspace(spark, data_dir, "sessions")
    return FeedSessions(spark, ws.folder).catch_up(ws.feed())


STREAM_FEED_SESSIONS_SQL = """
    WITH arrivals AS (
        SELECT market_id, epoch_ms(received_at) AS arrival_ms, count(*) AS frames FROM feed_frames GROUP BY 1, 2),
    pauses AS (
        SELECT *, arrival_ms - lag(arrival_ms) OVER (PARTITION BY market_id ORDER BY arrival_ms) AS pause FROM arrivals)
    SELECT market_id, min(arrival_ms) AS first_ms, max(arrival_ms) AS last_ms, CAST(sum(frames) AS BIGINT) AS frames
    FROM (SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY market_id ORDER BY arrival_ms) AS session
          FROM pauses)
    GROUP BY market_id, session"""


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a market's price has moved at least 2% since its last alert."""
    ws = Workspace(spark, data_dir, "alerts")
    return PriceAlerts(spark, ws.folder).catch_up(ws.feed())


STREAM_PRICE_ALERTS_SQL = f"""
    WITH RECURSIVE advancing AS (
        SELECT seq, market_id, time_raw, price FROM {sql.FEED_TICKS} WHERE price > 0
        QUALIFY coalesce(time_raw > max(time_raw) OVER (
            PARTITION BY market_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)),
    ticks AS MATERIALIZED (SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY seq) AS n FROM advancing),
    walk AS (
        SELECT *, price AS anchor_price, false AS alert FROM ticks WHERE n = 1
        UNION ALL
        SELECT t.*, if(w.alert, w.price, w.anchor_price) AS anchor,
            abs(CAST(t.price AS DECIMAL(24, 2)) - anchor) * 50 >= anchor
        FROM walk w JOIN ticks t ON t.market_id = w.market_id AND t.n = w.n + 1)
    SELECT seq, market_id, time_raw, price, anchor_price FROM walk WHERE alert"""


def stream_cross_rate(
    spark: SparkSession, data_dir: str, lead: str = LEAD_MARKET
) -> DataFrame:
    """Compute each market's per-minute cross rate against the lead market."""
    ws = Workspace(spark, data_dir, "cross-rates")
    return CrossRates(spark, ws.folder, lead).catch_up(ws.feed())


STREAM_CROSS_RATE_SQL = f"""
    WITH closes AS (
        SELECT market_id, {sql.floor_to("time_raw", 60000)} AS start_ms, last(price ORDER BY time_raw) AS price
        FROM (SELECT * FROM {sql.FEED_TICKS} WHERE price > 0 AND abs(arrival_ms - time_raw) <= 60000 {sql.QUALIFY_FIRST_PER_KEY})
        GROUP BY 1, 2)
    SELECT c.market_id, start_ms, c.price, l.price AS lead_price,
        CAST(c.price AS DOUBLE) / CAST(l.price AS DOUBLE) AS rate
    FROM closes c JOIN closes l USING (start_ms)
    WHERE l.market_id = '{LEAD_MARKET}' AND c.market_id <> l.market_id"""
