"""Data quality reports on the completeness and correctness of the stored data."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics.quality import (
    audit_bars,
    compute_daily_coverage,
    find_frozen_runs,
    find_spikes,
)
from tickloom.analytics.replicas import (
    find_outages,
    plan_sync_days,
    preview_requests,
    reconcile,
)
from tickloom.analytics.sketches import estimate_distinct_ticks
from tickloom.functions.clock import MAX_CALENDAR_MS
from tickloom.operators.ticks import count_undated
from tickloom.plans import sql_parts as sql
from tickloom.sources.dataset import Dataset


def sync_transfer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each sync request, reporting its validity and tick counts per configured market."""
    data = Dataset(spark, data_dir)
    return preview_requests(
        data["sync_requests"],
        data["markets"],
        data["local_ticks"],
        data["remote_ticks"],
    )


SYNC_TRANSFER_COUNTS_SQL = f"""
    WITH fetched AS (
        SELECT r.*,
            l.time_raw IS NULL AND request_id = min(request_id) OVER (PARTITION BY market_id, time_raw) AS is_new
        FROM {sql.REQUESTED_TICKS} r LEFT JOIN local_ticks l USING (market_id, time_raw)),
    lines AS (SELECT request_id, unnest((SELECT list(market_id) FROM markets)) AS market_id FROM sync_requests)
    SELECT request_id, market_id, request_id IN (SELECT request_id FROM {sql.VALID_REQUEST_RANGES}) AS valid,
        count(time_raw) AS fetched, count(*) FILTER (is_new) AS inserted
    FROM lines LEFT JOIN fetched USING (request_id, market_id)
    GROUP BY request_id, market_id"""


def replica_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the local and remote stores by market and day."""
    data = Dataset(spark, data_dir)
    return reconcile(data["local_ticks"], data["remote_ticks"])


REPLICA_RECONCILE_SQL = f"""
    SELECT market_id, {sql.LOCAL_DATE} AS local_date,
        count(*) FILTER (r.time_raw IS NULL) AS only_local, count(*) FILTER (l.time_raw IS NULL) AS only_remote,
        count(*) FILTER (l.time_raw = r.time_raw AND l.price IS NOT DISTINCT FROM r.price) AS same_price,
        count(*) FILTER (l.time_raw = r.time_raw AND l.price IS DISTINCT FROM r.price) AS other_price,
        max(abs(CAST(l.price AS DECIMAL(19, 2)) - r.price)) AS max_difference
    FROM local_ticks l FULL JOIN remote_ticks r USING (market_id, time_raw)
    GROUP BY 1, 2"""


def sync_day_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges each market must sync to fetch all remote ticks that are missing locally."""
    data = Dataset(spark, data_dir)
    return plan_sync_days(data["local_ticks"], data["remote_ticks"])


SYNC_DAY_PLAN_SQL = f"""
    WITH missing AS (
        SELECT market_id, {sql.LOCAL_DATE} AS day FROM remote_ticks ANTI JOIN local_ticks USING (market_id, time_raw))
    SELECT market_id, min(day) AS first_day, max(day) AS last_day, count(*) AS missing_ticks,
        if(first_day = last_day, CAST(first_day AS VARCHAR), concat(first_day, ':', last_day)) AS days_input
    FROM (SELECT *, day - CAST(dense_rank() OVER (PARTITION BY market_id ORDER BY day) AS INTEGER) AS run FROM missing)
    GROUP BY market_id, run"""


def collector_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals with no local ticks for any market and count the remote ticks and markets in each."""
    data = Dataset(spark, data_dir)
    return find_outages(data["local_ticks"], data["remote_ticks"])


COLLECTOR_OUTAGES_SQL = """
    WITH silences AS (
        SELECT lag(time_raw) OVER (ORDER BY time_raw) AS last_before_ms, time_raw AS first_after_ms,
            first_after_ms - last_before_ms AS silent_ms
        FROM local_ticks QUALIFY silent_ms > 1800000)
    SELECT silences.*, count(time_raw) AS remote_count, count(DISTINCT market_id) AS remote_markets
    FROM silences LEFT JOIN remote_ticks ON time_raw > last_before_ms AND time_raw < first_after_ms
    GROUP BY 1, 2, 3"""


def bar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored bars against bars recomputed from the ticks."""
    data = Dataset(spark, data_dir)
    return audit_bars(data["stored_bars"], data["local_ticks"])


BAR_AUDIT_SQL = f"""
    SELECT market_id, period_date, period_type,
        CASE WHEN s.market_id IS NULL THEN 'missing'
             WHEN f.market_id IS NULL THEN 'no_ticks'
             WHEN [s.high, s.low, s.close] IS DISTINCT FROM [f.high, f.low, f.close] THEN 'stale'
             WHEN s.open IS DISTINCT FROM f.open THEN 'open_differs' ELSE 'equal' END AS status,
        s.open AS stored_open, f.open AS fresh_open,
        (s.open > s.high OR s.close > s.high OR s.low > s.high OR s.open < s.low OR s.close < s.low) IS TRUE
            AS out_of_range
    FROM stored_bars s FULL JOIN {sql.calendar_bars("local_ticks")} f USING (market_id, period_date, period_type)"""


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily tick coverage per market, including days with no ticks."""
    return compute_daily_coverage(Dataset(spark, data_dir)["local_ticks"])


DAILY_COVERAGE_SQL = f"""
    WITH ticks AS (SELECT *, {sql.LOCAL_DATE} AS local_date FROM local_ticks),
    days AS (
        SELECT market_id,
            CAST(unnest(generate_series(min(local_date), max(local_date), INTERVAL 1 DAY)) AS DATE) AS local_date
        FROM ticks GROUP BY market_id)
    SELECT market_id, local_date,
        CAST((epoch(timezone('America/New_York', CAST(local_date + 1 AS TIMESTAMP)))
              - epoch(timezone('America/New_York', CAST(local_date AS TIMESTAMP)))) / 60 AS INTEGER) AS day_minutes,
        count(time_raw) AS ticks, count(time_raw) - count(price) AS null_prices,
        count(DISTINCT {sql.floor_to("time_raw", 60000)}) FILTER (price IS NOT NULL) AS covered_minutes
    FROM days LEFT JOIN ticks USING (market_id, local_date)
    GROUP BY 1, 2"""


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated price outliers that would distort a bar's high or low."""
    return find_spikes(Dataset(spark, data_dir)["local_ticks"])


PRICE_SPIKES_SQL = f"""
    SELECT *, list_sort(list(price) OVER w)[3] AS local_median
    FROM {sql.PRICED_TICKS}
    WINDOW w AS (PARTITION BY market_id ORDER BY time_raw ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
    QUALIFY count(*) OVER w = 5
        AND abs(CAST(price AS DECIMAL(24, 2)) - local_median) * 20 > greatest(0.20, abs(local_median))"""


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive ticks in which a market's price is unchanged for at least 10 minutes."""
    return find_frozen_runs(Dataset(spark, data_dir)["local_ticks"])


FROZEN_PRICE_RUNS_SQL = f"""
    SELECT market_id, min(time_raw) AS first_time_raw, max(time_raw) AS last_time_raw, price, count(*) AS ticks
    FROM (SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY time_raw)
              - row_number() OVER (PARTITION BY market_id, price ORDER BY time_raw) AS run
          FROM {sql.PRICED_TICKS})
    GROUP BY market_id, price, run
    HAVING ticks >= 3 AND last_time_raw - first_time_raw >= 600000"""


def distinct_ticks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct tick count across the local store, the remote store and the archives."""
    data = Dataset(spark, data_dir)
    return estimate_distinct_ticks(
        data["local_ticks"], data["remote_ticks"], data["archive_ticks"]
    )


def undated_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each market's ticks outside the supported date range; bars and calendar reports exclude them."""
    return count_undated(Dataset(spark, data_dir)["local_ticks"])


UNDATED_TICKS_SQL = f"""
    SELECT market_id, count(*) AS ticks,
        count(*) FILTER (time_raw NOT BETWEEN -{MAX_CALENDAR_MS} AND {MAX_CALENDAR_MS}) AS undated
    FROM local_ticks GROUP BY 1"""
