"""End-to-end collector: backfill history, then ingest the live feed and refresh bars."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from tickloom.functions.clock import NEW_YORK
from tickloom.jobs.load import FAILED, SKIPPED, load_archives
from tickloom.jobs.refresh import DEFAULT_ROUTINE, Routine, find_routine
from tickloom.operators.ticks import count_per_market
from tickloom.sources.markets import require_unique
from tickloom.sources.stores import BarTable, TickTable
from tickloom.streaming.ingest import REFRESH_SECONDS, Ingest, keep_bars_current

log = logging.getLogger(__name__)


class Collector:
    """Manage the ``ticks`` and ``bars`` tables and the feed's streaming state under ``home``."""

    def __init__(
        self, spark: SparkSession, home: str, markets: DataFrame, zone: str = NEW_YORK
    ):
        if not home:
            raise ValueError("a home folder is required")
        require_unique(markets, "market_id")
        self.markets = markets
        self.ticks = TickTable(spark, f"{home}/ticks", zone)
        self.bars = BarTable(spark, f"{home}/bars")
        self.ingest = Ingest(self.ticks, f"{home}/feed", markets)

    def boot(
        self,
        archive_root: str,
        frames: DataFrame,
        trigger_interval: str | None = None,
        routine: str | Routine = DEFAULT_ROUTINE,
        refresh_seconds: float = REFRESH_SECONDS,
    ) -> DataFrame:
        """Create missing tables, backfill markets that have no ticks, then ingest the feed.

        Ingestion starts even if an import fails, since live ticks cannot be fetched again. With
        ``trigger_interval`` it runs until stopped; otherwise, until all available frames are stored.
        Returns each market's import status, tick counts for this run, latest tick time and bar count.
        """
        if not archive_root:
            raise ValueError("an archive folder is required")
        refresh_routine = find_routine(routine)
        self.ticks.create()
        self.bars.create()
        import_results = self._import_history(archive_root)
        ticks_before_feed = self.ticks.read()

        query = self.ingest.start(frames, trigger_interval)
        try:
            keep_bars_current(
                query,
                self.ticks,
                self.bars,
                self.markets,
                refresh_routine,
                refresh_seconds,
            )
        finally:
            query.stop()
        return self._report(import_results, ticks_before_feed)

    def _import_history(self, archive_root: str) -> DataFrame:
        try:
            report = load_archives(self.ticks, self.markets, archive_root).report
            import_results = report.select("market_id", "status", "rows_loaded")
        except Exception:
            log.exception(
                "the history import failed as a whole; starting the feed without it"
            )
            status = when(col("parquet_file") != "", FAILED).otherwise(SKIPPED)
            import_results = self.markets.select(
                "market_id", status, lit(0).cast("bigint")
            )
        return import_results.toDF("market_id", "import_status", "imported")

    def _report(
        self, import_results: DataFrame, ticks_before_feed: DataFrame
    ) -> DataFrame:
        ticks = self.ticks.read()
        tick_stats = ticks.groupBy("market_id").agg(
            count("*").alias("ticks"), F.max("time_raw").alias("last")
        )
        counts = count_per_market(before_feed=ticks_before_feed, bars=self.bars.read())
        return (
            import_results.join(tick_stats, "market_id", "left")
            .join(counts, "market_id", "left")
            .select(
                *import_results.columns,
                (zeroifnull("ticks") - zeroifnull("before_feed")).alias("streamed"),
                col("last").alias("last_time_raw"),
                zeroifnull("bars").alias("bars"),
            )
        )
