"""Plans that run the batch jobs: refresh, sync, migration, import, export, backup and repair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tickloom.jobs.export import back_up, export_ticks, restore, verify_copy
from tickloom.jobs.history import import_history, rejected_lines_table
from tickloom.jobs.refresh import run_routine
from tickloom.jobs.repair import (
    backfill_gaps,
    consolidate,
    consolidated_table,
    dropped_rows_table,
)
from tickloom.jobs.sync import migrate, sync_and_refresh, sync_requests
from tickloom.operators.ticks import dated
from tickloom.plans import sql_parts as sql
from tickloom.plans.workspace import Workspace

BACKFILL_DAYS = (
    "2024-11-03, 2024-11-20:2024-11-22, 2024-12-31, 2025-02-01, 2025-03-19:2025-03-21"
)


def ohlc_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all bars from the ticks, upsert them and return the bar table."""
    ws = Workspace(spark, data_dir, "refresh")
    bars = ws.bar_table("stored_bars")
    run_routine(ws.tick_table("local_ticks"), bars, "recompute_bars")
    return bars.read()


OHLC_REFRESH_SQL = sql.upserted_bars("stored_bars", sql.calendar_bars("local_ticks"))


def ohlc_refresh_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the bars, copy in the remote ticks, refresh incrementally from those ticks and return the bar table."""
    ws = Workspace(spark, data_dir, "refresh")
    ticks = ws.tick_table("local_ticks")
    bars = ws.bar_table("stored_bars")
    run_routine(ticks, bars)
    migrate(ws.source("remote_ticks"), ticks)
    run_routine(ticks, bars)
    return bars.read()


OHLC_REFRESH_INCREMENTAL_SQL = sql.upserted_bars(
    f"({OHLC_REFRESH_SQL})",
    sql.calendar_bars(sql.merged_ticks("local_ticks", "remote_ticks")),
)


def range_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy remote ticks for the days in all valid sync requests and return the updated local table."""
    ws = Workspace(spark, data_dir, "sync")
    ticks = ws.tick_table("local_ticks")
    sync_requests(ws.source("remote_ticks"), ticks, ws.data["sync_requests"])
    return ticks.read()


RANGE_SYNC_SQL = sql.with_wall_clock(
    sql.merged_ticks("local_ticks", sql.SELECTED_TICKS)
)


def table_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate all local ticks into the remote store and return the updated remote table."""
    ws = Workspace(spark, data_dir, "migrate")
    target = ws.tick_table("remote_ticks")
    migrate(ws.source("local_ticks"), target)
    return target.read()


TABLE_MIGRATE_SQL = sql.with_wall_clock(sql.merged_ticks("remote_ticks", "local_ticks"))


def transfer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy all remote ticks into the local store and return the fetched and inserted row counts per market."""
    ws = Workspace(spark, data_dir, "transfer")
    return migrate(ws.source("remote_ticks"), ws.tick_table("local_ticks")).counts


TRANSFER_COUNTS_SQL = """
    SELECT market_id, count(*) AS fetched, count(*) - count(l.time_raw) AS inserted
    FROM remote_ticks r LEFT JOIN local_ticks l USING (market_id, time_raw)
    GROUP BY market_id"""


def sync_then_refresh(
    spark: SparkSession, data_dir: str, days: str = BACKFILL_DAYS
) -> DataFrame:
    """Backfill the given days, refresh only the affected bars and return the bar table."""
    ws = Workspace(spark, data_dir, "backfill")
    bars = ws.bar_table("stored_bars")
    sync_and_refresh(
        ws.source("remote_ticks"), ws.tick_table("local_ticks"), bars, days
    )
    return bars.read()


SYNC_THEN_REFRESH_SQL = f"""
    WITH chosen AS (SELECT string_split(unnest(string_split('{BACKFILL_DAYS}', ', ')), ':')::DATE[] AS ends),
    fetched AS (SELECT * FROM remote_ticks SEMI JOIN chosen ON {sql.LOCAL_DATE} BETWEEN ends[1] AND ends[-1]),
    touched AS (
        SELECT * FROM {sql.calendar_bars(sql.merged_ticks("local_ticks", "fetched"))}
        SEMI JOIN {sql.calendar_bars("fetched")} USING (market_id, period_date, period_type))
    {sql.upserted_bars("stored_bars", "touched")}"""


def bar_history_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import historical bars from CSV and return the updated bar table."""
    ws = Workspace(spark, data_dir, "history")
    bars = ws.bar_table("stored_bars")
    import_history(
        ws.data["bar_history_lines"],
        bars,
        rejected_lines_table(spark, ws.path("rejected")),
    )
    return bars.read()


BAR_HISTORY_IMPORT_SQL = f"""
    SELECT * FROM stored_bars
    UNION ALL
    SELECT * FROM {sql.HISTORY_BARS} ANTI JOIN stored_bars USING (market_id, period_date, period_type)"""


def history_import_then_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the CSV history into a new bar table, upsert bars computed from the ticks and return the table."""
    ws = Workspace(spark, data_dir, "history")
    bars = ws.bar_table()
    import_history(
        ws.data["bar_history_lines"],
        bars,
        rejected_lines_table(spark, ws.path("rejected")),
    )
    run_routine(ws.tick_table("local_ticks"), bars)
    return bars.read()


HISTORY_IMPORT_THEN_REFRESH_SQL = sql.upserted_bars(
    sql.HISTORY_BARS, sql.calendar_bars("local_ticks")
)


def _export_and_read_back(
    spark: SparkSession, data_dir: str, file_format: str
) -> DataFrame:
    ws = Workspace(spark, data_dir, "export")
    return export_ticks(
        ws.data["local_ticks"], ws.data["markets"], ws.folder, file_format
    ).rows


def export_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each market's ticks to Parquet in time order and read them back."""
    return _export_and_read_back(spark, data_dir, "parquet")


EXPORT_PARQUET_SQL = """
    SELECT table_name || '.parquet' AS export_name, time_raw, price FROM markets JOIN local_ticks USING (market_id)"""


def export_csv_gzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each market's ticks to gzipped CSV in time order and read them back."""
    return _export_and_read_back(spark, data_dir, "csv")


EXPORT_CSV_GZIP_SQL = """
    SELECT table_name || '.csv.gz' AS export_name, time_raw, price FROM markets JOIN local_ticks USING (market_id)"""


def backup_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the remote store, restore it to a new table, verify the copy and return its monthly totals."""
    ws = Workspace(spark, data_dir, "restore")
    source_df = ws.data["remote_ticks"]
    restored_table = ws.tick_table()
    back_up(source_df, ws.path("backup"))
    restore(ws.path("backup"), restored_table)
    verify_copy(source_df, restored_table.read())
    return (
        restored_table.with_month(dated(restored_table.read()))
        .groupBy("market_id", "local_month")
        .agg(
            count("*").alias("ticks"),
            count_if(col("price").isNull()).alias("null_prices"),
            F.sum("price").cast("decimal(38,2)").alias("price_sum"),
            F.min("time_raw").alias("first_time_raw"),
            F.max("time_raw").alias("last_time_raw"),
        )
    )


BACKUP_RESTORE_SQL = f"""
    SELECT market_id, {sql.LOCAL_MONTH} AS local_month, count(*) AS ticks, count(*) - count(price) AS null_prices,
        sum(price) AS price_sum, min(time_raw) AS first_time_raw, max(time_raw) AS last_time_raw
    FROM remote_ticks
    GROUP BY 1, 2"""


def tick_source_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge local, remote and valid archive ticks into one series, recording the source of each tick."""
    ws = Workspace(spark, data_dir, "consolidate")
    merged = consolidated_table(spark, ws.path("ticks"))
    dropped = dropped_rows_table(spark, ws.path("dropped"))
    consolidate(
        ws.data["local_ticks"],
        ws.data["remote_ticks"],
        ws.data["archive_ticks"],
        merged,
        dropped,
    )
    return merged.read()


TICK_SOURCE_CONSOLIDATE_SQL = f"""
    SELECT market_id, time_raw, first(price ORDER BY rank) AS price, first(source ORDER BY rank) AS source,
        CAST(count(*) AS INTEGER) AS sources, count(DISTINCT price) > 1 AS disputed
    FROM (SELECT market_id, time_raw, price, 'local' AS source, 1 AS rank FROM local_ticks
          UNION ALL SELECT market_id, time_raw, price, 'remote', 2 FROM remote_ticks
          UNION ALL SELECT market_id, time_raw, min(price), 'archive', 3
                    FROM {sql.NORMALIZED_ARCHIVE} WHERE status = 'ok' GROUP BY 1, 2)
    GROUP BY 1, 2"""


def gap_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each local gap from the remote store and report the ticks added and the longest remaining gap."""
    ws = Workspace(spark, data_dir, "gaps")
    return backfill_gaps(ws.tick_table("local_ticks"), ws.data["remote_ticks"])


GAP_BACKFILL_SQL = """
    WITH gaps AS (
        SELECT market_id, lag(time_raw) OVER (PARTITION BY market_id ORDER BY time_raw) AS last_before_ms,
            time_raw AS first_after_ms
        FROM local_ticks QUALIFY first_after_ms - last_before_ms > 1800000),
    times AS (
        SELECT gaps.*, time_raw FROM gaps JOIN remote_ticks USING (market_id)
        WHERE time_raw > last_before_ms AND time_raw < first_after_ms
        UNION ALL SELECT *, first_after_ms FROM gaps)
    SELECT market_id, last_before_ms, first_after_ms, count(*) - 1 AS ticks_added, max(pause) AS longest_left_ms
    FROM (SELECT *, time_raw - coalesce(lag(time_raw) OVER w, last_before_ms) AS pause
          FROM times WINDOW w AS (PARTITION BY market_id, last_before_ms ORDER BY time_raw))
    GROUP BY 1, 2, 3"""
