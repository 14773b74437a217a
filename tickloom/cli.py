"""Collect, copy, repair and analyse market price ticks on Spark.

A STORE is a tick table directory, a read-only path of raw ticks ending in .parquet, or a .json
file with a database URL and connection settings. If that file does not specify a table, the
database is expected to have one table per market in --markets.
"""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.functions.clock import NEW_YORK
from tickloom.jobs.compact import compact
from tickloom.jobs.databases import (
    export_tables,
    load_tables,
    refresh_table_bars,
    sync_tables,
)
from tickloom.jobs.export import back_up, export_ticks, restore, verify_copy
from tickloom.jobs.history import import_history, rejected_lines_table
from tickloom.jobs.load import FAILED, load_archives
from tickloom.jobs.refresh import DEFAULT_ROUTINE, Routine, find_routine
from tickloom.jobs.repair import (
    backfill_gaps,
    consolidate,
    consolidated_table,
    dropped_rows_table,
)
from tickloom.jobs.reporting import JobFailed, raise_on_failures
from tickloom.jobs.sync import migrate, sync_and_refresh, sync_days
from tickloom.plans.catalog import PLANS
from tickloom.runtime import build_session
from tickloom.schemas import MARKETS_SCHEMA
from tickloom.sources.database import DatabaseBars, DatabaseTicks, MarketTables
from tickloom.sources.exports import FORMATS
from tickloom.sources.feed import read_frames
from tickloom.sources.history import read_history_lines
from tickloom.sources.jdbc import Database
from tickloom.sources.markets import filter_aggregation_enabled
from tickloom.sources.stores import (
    BarTable,
    ParquetTicks,
    TickSource,
    TickStore,
    TickTable,
    read_snapshot,
)
from tickloom.sources.table import Table
from tickloom.sources.versions import WriteConflictError
from tickloom.sql import register_bars
from tickloom.streaming.alerts import PriceAlerts
from tickloom.streaming.collector import Collector
from tickloom.streaming.ingest import REFRESH_SECONDS, Ingest, keep_bars_current
from tickloom.streaming.monitors import (
    FeedHealth,
    FeedSessions,
    LateTicks,
    PriceAmendments,
)
from tickloom.streaming.prices import CrossRates, LatestPrices, MinuteBars

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

WATCHERS = {
    "minute-bars": MinuteBars,
    "latest-prices": LatestPrices,
    "cross-rates": CrossRates,
    "alerts": PriceAlerts,
    "health": FeedHealth,
    "sessions": FeedSessions,
    "late-ticks": LateTicks,
    "amendments": PriceAmendments,
}

OPTIONS = {
    "home": {"help": "folder of the installation's tables"},
    "ticks": {
        "help": "folder of the tick table; load and refresh also take a database with a table per market"
    },
    "bars": {
        "help": "folder of the bar table or, for ticks in a database, its name there"
    },
    "markets": {"help": "market settings as a .parquet, .json or .csv file"},
    "archives": {"help": "folder from which each market's parquet_file is found"},
    "archive-rows": {"help": "Parquet archive rows with a market_id column"},
    "feed": {"help": "folder into which frame files are dropped"},
    "feed-format": {"default": "parquet", "choices": ["parquet", "json"]},
    "files-per-batch": {"type": int, "help": "frame files in one batch at most"},
    "every": {
        "help": 'batch interval, such as "5 seconds"; without it the job ends once it has caught up'
    },
    "state": {"help": "folder for the stream's checkpoint and its own tables"},
    "view": {"choices": WATCHERS},
    "lead": {"help": "market in whose units cross rates are stated"},
    "routine": {
        "default": DEFAULT_ROUTINE,
        "help": "refresh_bars, recompute_bars or package.module:function",
    },
    "refresh-seconds": {"type": float, "default": REFRESH_SECONDS},
    "source": {"metavar": "STORE"},
    "target": {"metavar": "STORE"},
    "days": {"help": 'such as "2025-01-31, 2025-02-03:today"; today by default'},
    "folder": {"help": "folder to write to or read from"},
    "format": {"default": "parquet", "choices": FORMATS},
    "zone": {"default": NEW_YORK, "help": "time zone of the calendar"},
    "query": {"help": "Spark SQL over ticks, ohlc_all_periods and, with --bars, bars"},
    "name": {"choices": PLANS, "metavar": "PLAN", "help": ", ".join(PLANS)},
    "data": {"help": "data folder with one <table>.parquet for each table"},
    "output": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
}


def _require_table[T: Table](table: T) -> T:
    if table.snapshot().version == 0:
        raise ValueError(f"there is no table at {table.root.path}")
    return table


def _read_markets(spark: SparkSession, path: str | None) -> DataFrame | None:
    return (
        spark.read.load(
            path, Path(path).suffix.lstrip("."), MARKETS_SCHEMA, header=True
        )
        if path
        else None
    )


def _open_target(
    spark: SparkSession, store_path: str, args: argparse.Namespace
) -> TickStore:
    if store_path.endswith(".parquet"):
        raise ValueError(f"{store_path} can only be read")
    if not store_path.endswith(".json"):
        return TickTable(spark, store_path, args.zone)
    settings = json.loads(Path(store_path).read_text())
    table = settings.pop("table", None)
    market = settings.pop("market", None)
    if table is not None:
        return DatabaseTicks(Database(spark, **settings), table, market)
    if not args.markets:
        raise ValueError(f"{store_path} names no table, so --markets is required")
    return MarketTables(
        Database(spark, **settings), _read_markets(spark, args.markets), args.zone
    )


def _open_source(
    spark: SparkSession, store_path: str, args: argparse.Namespace
) -> TickSource:
    if store_path.endswith(".parquet"):
        return ParquetTicks(spark, store_path)
    source = _open_target(spark, store_path, args)
    return _require_table(source) if isinstance(source, Table) else source


def _resolve_bar_store(
    ticks: TickSource, args: argparse.Namespace
) -> tuple[BarTable | DatabaseBars, Routine]:
    """Return the bar table and refresh routine for a tick store."""
    if isinstance(ticks, TickTable):
        return BarTable(ticks.spark, args.bars), find_routine(args.routine)
    if not isinstance(ticks, MarketTables):
        raise ValueError(
            "bars need a tick table, or a database with a table per market"
        )
    routine = (
        refresh_table_bars
        if args.routine == DEFAULT_ROUTINE
        else find_routine(args.routine)
    )
    return DatabaseBars(ticks.database, args.bars), routine


def _read_feed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_frames(spark, args.feed, args.feed_format, args.files_per_batch)


def _collect(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Import history for empty markets, then ingest the feed and keep bars up to date."""
    collector = Collector(
        spark, args.home, _read_markets(spark, args.markets), args.zone
    )
    return collector.boot(
        args.archives,
        _read_feed(spark, args),
        args.every,
        args.routine,
        args.refresh_seconds,
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest the feed into a tick table or database; with --bars, keep the bars for --markets up to date."""
    if args.bars and not args.markets:
        raise ValueError("--bars needs --markets, which turns bars on")
    ticks = _open_target(spark, args.target, args)
    markets = _read_markets(spark, args.markets)
    bars, routine = _resolve_bar_store(ticks, args) if args.bars else (None, None)
    query = Ingest(ticks, args.state, markets).start(
        _read_feed(spark, args), args.every
    )
    if args.bars:
        keep_bars_current(query, ticks, bars, markets, routine, args.refresh_seconds)
    query.awaitTermination()


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Maintain a live view of the feed."""
    job_cls = WATCHERS[args.view]
    job = (
        CrossRates(spark, args.state, args.lead)
        if job_cls is CrossRates
        else job_cls(spark, args.state)
    )
    job.start(_read_feed(spark, args), args.every).awaitTermination()
    return job.output.read()


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Atomically load the archive of each market that has no ticks yet."""
    ticks = _open_target(spark, args.ticks, args)
    markets = _read_markets(spark, args.markets)
    if isinstance(ticks, MarketTables):
        report = load_tables(ticks, args.archives)
    elif isinstance(ticks, TickTable):
        report = load_archives(ticks.create(), markets, args.archives).report
    else:
        raise ValueError(
            "archives need a tick table, or a database with a table per market"
        )
    if args.output:
        report.write.parquet(args.output)
    raise_on_failures(report, col("status") == FAILED, "reason")


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh daily, weekly and monthly bars; with --markets, only for markets with aggregation enabled."""
    ticks = _open_source(spark, args.ticks, args)
    markets = _read_markets(spark, args.markets)
    bars, routine = _resolve_bar_store(ticks, args)
    routine(
        ticks, bars, None if markets is None else filter_aggregation_enabled(markets)
    )


def _sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy selected days between stores; with --bars, refresh the affected bars."""
    source = _open_source(spark, args.source, args)
    target = _open_target(spark, args.target, args)
    if (
        not args.bars
        and isinstance(source, MarketTables)
        and isinstance(target, MarketTables)
    ):
        raise_on_failures(
            sync_tables(source, target, args.days), col("error").isNotNull(), "error"
        )
    elif not args.bars:
        sync_days(source, target, args.days, args.zone)
    elif isinstance(target, TickTable):
        sync_and_refresh(source, target, BarTable(spark, args.bars), args.days)
    else:
        raise ValueError(
            "bars in a database are brought up to date by the refresh command"
        )


def _migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy an entire store into another, keeping existing target rows on key conflicts."""
    migrate(
        _open_source(spark, args.source, args), _open_target(spark, args.target, args)
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export each market in time order as Parquet or gzip CSV."""
    source = _open_source(spark, args.source, args)
    if isinstance(source, MarketTables):
        raise_on_failures(
            export_tables(source, args.folder, args.format).counts,
            col("error").isNotNull(),
            "error",
        )
    else:
        export_ticks(
            read_snapshot(source),
            _read_markets(spark, args.markets),
            args.folder,
            args.format,
        )


def _import_history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Import bars from <market>/daily.csv, weekly.csv and monthly.csv, and list the rejected lines."""
    rejected_table = rejected_lines_table(spark, f"{args.bars}/rejected_lines")
    import_history(
        read_history_lines(spark, args.folder),
        BarTable(spark, args.bars),
        rejected_table,
    )
    return rejected_table.read()


def _backup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Back up every market in a store under its market ID."""
    back_up(read_snapshot(_open_source(spark, args.source, args)), args.folder)


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore a backup into a tick table; with --source, verify it row by row against that store."""
    table = TickTable(spark, args.ticks, args.zone).create()
    restore(args.folder, table)
    if args.source:
        verify_copy(_open_source(spark, args.source, args).read(), table.read())


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill gaps in a tick table from another store and report the remaining gaps."""
    remote = read_snapshot(_open_source(spark, args.source, args))
    return backfill_gaps(
        _require_table(TickTable(spark, args.ticks, args.zone)), remote
    )


def _consolidate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a tick table, another store and archive rows into one series that records each tick's source."""
    local = _require_table(TickTable(spark, args.ticks, args.zone))
    remote = _open_source(spark, args.source, args)
    merged = consolidated_table(spark, f"{args.folder}/ticks")
    dropped = dropped_rows_table(spark, f"{args.folder}/dropped")
    consolidate(
        local.read(),
        remote.read(),
        spark.read.parquet(args.archive_rows),
        merged,
        dropped,
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact a fragmented tick table into fewer, time-ordered files."""
    return compact(_require_table(TickTable(spark, args.ticks, args.zone)))


def _list_unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the data directories that a table no longer references."""
    for folder in _require_table(
        Table(spark, args.folder, "market_id string")
    ).unused_folders():
        print(folder)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL query over a tick table and its bars."""
    ticks = _require_table(TickTable(spark, args.ticks, args.zone)).read()
    ticks.createOrReplaceTempView("ticks")
    register_bars(ticks, zone=args.zone)
    if args.bars:
        _require_table(BarTable(spark, args.bars)).read().createOrReplaceTempView(
            "bars"
        )
    return spark.sql(args.query)


def _plan(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined report or trial run against a data directory."""
    return PLANS[args.name](spark, args.data)


_STREAM_OPTIONS = "feed-format files-per-batch every"

# Command name -> (handler, required options, optional options).
COMMANDS: dict[str, tuple[Command, str, str]] = {
    "collect": (
        _collect,
        "home markets archives feed",
        f"{_STREAM_OPTIONS} routine refresh-seconds zone output",
    ),
    "ingest": (
        _ingest,
        "feed target state",
        f"markets bars {_STREAM_OPTIONS} routine refresh-seconds zone",
    ),
    "watch": (_watch, "view feed state", f"lead {_STREAM_OPTIONS} output"),
    "load": (_load, "ticks markets archives", "zone output"),
    "refresh": (_refresh, "ticks bars", "markets routine zone"),
    "sync": (_sync, "source target", "days bars markets zone"),
    "migrate": (_migrate, "source target", "markets zone"),
    "export": (_export, "source markets folder", "format zone"),
    "import-history": (_import_history, "folder bars", "output"),
    "backup": (_backup, "source folder", "markets zone"),
    "restore": (_restore, "folder ticks", "source zone"),
    "backfill": (_backfill, "ticks source", "zone output"),
    "consolidate": (_consolidate, "ticks source archive-rows folder", "zone"),
    "compact": (_compact, "ticks", "zone output"),
    "unused": (_list_unused, "folder", ""),
    "sql": (_sql, "ticks query", "bars zone output"),
    "plan": (_plan, "name data", "output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, required, optional) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, output=None, markets=None)
        for option in required.split():
            subparser.add_argument(f"--{option}", required=True, **OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    try:
        result = args.command(SparkSession.getActiveSession() or build_session(), args)
    except (ValueError, JobFailed, WriteConflictError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(100, truncate=False)
    return 0
