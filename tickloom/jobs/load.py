"""Initial load of each market's historical archive into the tick table."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when, zeroifnull

from tickloom.jobs.reporting import log_report
from tickloom.operators.ticks import count_per_market
from tickloom.runtime import (
    SPARK_ERRORS,
    run_with_retries,
    session_settings,
    settings_frame,
    parallel_map,
)
from tickloom.schemas import TICK_KEY
from tickloom.sources.archives import (
    UNREADABLE,
    Archive,
    find_archives,
    open_archives,
    read_archives,
)
from tickloom.sources.markets import require_unique
from tickloom.sources.stores import TickTable

log = logging.getLogger(__name__)

LOADED = "loaded"
SKIPPED = "skipped"
FAILED = "failed"

# An extra column's name may differ from a required column's only by case.
EXACT_COLUMN_NAMES = {"spark.sql.caseSensitive": "true"}


class ArchiveOutcome(NamedTuple):
    market_id: str
    status: str
    reason: str | None = None
    rows_read: int | None = None


@dataclass(frozen=True)
class LoadResult:
    """The report from :func:`build_load_report` and the ticks loaded by this run, read back from the table."""

    report: DataFrame
    loaded: DataFrame


def _validate_rows(
    spark: SparkSession, archives: Sequence[Archive], skip_damage: bool
) -> list[ArchiveOutcome]:
    failure_reason = (
        when(bool_or(col("time_raw").isNull()), "null_key")
        .when(F.max("copies") > 1, "repeated_key")
        .when(bool_or("bad_price"), "bad_price")
    )
    market_stats = (
        read_archives(spark, archives, skip_damage)
        .filter(col("values") >= 0)
        .groupBy(*TICK_KEY)
        .agg(
            count("*").alias("copies"),
            bool_or(col("status") == "bad_price").alias("bad_price"),
        )
        .groupBy("market_id")
        .agg(failure_reason, F.sum("copies"))
    )
    stats_by_market = {market_id: stats for market_id, *stats in market_stats.collect()}

    def build_outcome(archive: Archive) -> ArchiveOutcome:
        reason, rows = stats_by_market.get(archive.market_id, (None, 0))
        reason = archive.fault or reason
        return ArchiveOutcome(
            archive.market_id,
            FAILED if reason else LOADED,
            reason,
            None if reason == UNREADABLE else rows,
        )

    return list(map(build_outcome, archives))


def validate_archives(
    spark: SparkSession, archives: Sequence[Archive]
) -> list[ArchiveOutcome]:
    """Decode and validate all archives in a single job that skips corrupt data.

    An archive that yields fewer rows than its Parquet footers report is reread on its own. It is marked
    unreadable only if Spark fails to decode it on every attempt; any other persistent error is raised.
    """

    def verify_outcome(result: tuple[Archive, ArchiveOutcome]) -> ArchiveOutcome:
        archive, outcome = result
        if outcome.rows_read in (None, archive.rows):
            return outcome
        try:
            return run_with_retries(
                lambda: _validate_rows(spark, [archive], skip_damage=False), attempts=2
            )[0]
        except SPARK_ERRORS as error:
            if "[FAILED_READ_FILE." not in str(error) or "FILE_NOT_EXIST" in str(error):
                raise
            return ArchiveOutcome(archive.market_id, FAILED, UNREADABLE)

    outcomes = (
        run_with_retries(lambda: _validate_rows(spark, archives, skip_damage=True))
        if archives
        else []
    )
    return parallel_map(spark, verify_outcome, zip(archives, outcomes))


def build_load_report(
    markets: DataFrame, outcomes: Iterable[ArchiveOutcome], counts: DataFrame
) -> DataFrame:
    """Report each market's ``status``, ``reason``, ``rows_read`` and ``rows_loaded`` (taken from ``counts``).

    Skip reasons are not_configured, missing_file and not_empty. Failure reasons are unreadable, bad_columns,
    null_key, repeated_key and bad_price. The first applicable reason is reported.
    """
    outcomes = list(outcomes)
    for outcome in outcomes:
        if outcome.status == FAILED:
            log.warning(
                "the archive of %s was not loaded: %s",
                outcome.market_id,
                outcome.reason,
            )
    schema = "market_id string, status string, reason string, rows_read bigint"
    outcomes_df = settings_frame(markets.sparkSession, outcomes, schema)
    skip_reason = when(col("parquet_file") != "", "missing_file").otherwise(
        "not_configured"
    )
    report = (
        markets.select("market_id", "parquet_file")
        .join(outcomes_df, "market_id", "left")
        .join(counts, "market_id", "left")
        .select(
            "market_id",
            coalesce("status", lit(SKIPPED)).alias("status"),
            when(col("status").isNull(), skip_reason)
            .otherwise(col("reason"))
            .alias("reason"),
            "rows_read",
            zeroifnull("rows_loaded").alias("rows_loaded"),
        )
    )
    return log_report(log, "archive", report)


def load_archives(
    table: TickTable, markets: DataFrame, archive_root: str
) -> LoadResult:
    """Load the archive of every market with no ticks yet, resolving ``parquet_file`` against ``archive_root``.

    Missing archives are skipped. A schema mismatch, null or duplicate timestamp, or price that cannot be
    stored fails that entire market without affecting the others. All valid markets are committed
    atomically, so an interrupted load cannot leave a partially loaded market that a later run would skip.
    Failures unrelated to the archives are retried, then raised.
    """
    spark = table.spark
    require_unique(markets, "market_id")
    locations = find_archives(markets, archive_root)
    snapshot = table.snapshot()
    candidates = settings_frame(
        spark, [(market_id,) for market_id in locations], "market_id string"
    )
    empty_ids = {
        row.market_id
        for row in run_with_retries(
            lambda: table.without_ticks(candidates, snapshot).collect()
        )
    }

    archives = open_archives(
        spark, {market_id: locations[market_id] for market_id in empty_ids}
    )
    with session_settings(spark, EXACT_COLUMN_NAMES):
        outcomes = validate_archives(spark, archives)
        valid_archives = [
            archive
            for archive, outcome in zip(archives, outcomes)
            if outcome.status == LOADED
        ]
        by_day = (
            ()
            if sum(archive.rows for archive in valid_archives)
            <= table.max_month_folder_rows
            else None
        )
        loaded = run_with_retries(
            lambda: table.insert_new(
                read_archives(spark, valid_archives), snapshot, by_day
            )
        )
    outcomes += [
        ArchiveOutcome(market_id, SKIPPED, "not_empty")
        for market_id in locations.keys() - empty_ids
    ]
    return LoadResult(
        build_load_report(markets, outcomes, count_per_market(rows_loaded=loaded)),
        loaded,
    )
