"""Shared test data builders and assertion helpers."""

import math
import os
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch
from zoneinfo import ZoneInfo

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date

from tickloom import schemas
from tickloom.operators.spans import TimeSpans
from tickloom.runtime import settings_frame
from tickloom.sources.dataset import TABLE_SCHEMAS
from tickloom.sources.table import Table
from tickloom.sources.versions import Part

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def new_york_ms(new_york_time: str, fold: int = 0) -> int:
    """Convert New York local time to epoch milliseconds; ``fold=1`` picks the later instant in a DST overlap."""
    local_dt = datetime.fromisoformat(new_york_time).replace(
        tzinfo=ZoneInfo("America/New_York"), fold=fold
    )
    return (local_dt - EPOCH) // timedelta(milliseconds=1)


def to_utc_datetime(epoch_ms: int) -> datetime:
    return EPOCH + timedelta(milliseconds=epoch_ms)


def money(value: object) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def make_ticks(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return settings_frame(
        spark,
        [(market, time, money(price)) for market, time, price in rows],
        schemas.TICKS_SCHEMA,
    )


class Market(NamedTuple):
    market_id: str
    table_name: str
    parquet_file: str | None = None
    run_aggregation: str | None = None


def make_markets(spark: SparkSession, *markets: Market | str) -> DataFrame:
    """Build the market settings DataFrame. A bare market ID gets an archive of that name and bar aggregation enabled."""
    rows = [
        (
            Market(market, market, f"{market}.parquet", "true")
            if isinstance(market, str)
            else market
        )
        for market in markets
    ]
    return settings_frame(spark, rows, schemas.MARKETS_SCHEMA)


def arrow_to_rows(table: pa.Table) -> list[tuple]:
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return arrow_to_rows((df.select(*columns) if columns else df).toArrow())


def with_collectable_dates(df: DataFrame) -> DataFrame:
    """Convert dates to epoch days and ``timestamp_ntz`` values to strings, as Python dates stop at year 9999."""
    converters = {
        "date": unix_date,
        "timestamp_ntz": lambda name: col(name).cast("string"),
    }
    return df.withColumns(
        {
            name: converters[dtype](name)
            for name, dtype in df.dtypes
            if dtype in converters
        }
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first, ignoring floating-point values."""

    def sort_key(row: tuple) -> list[tuple]:
        return [
            () if value is None or isinstance(value, float) else (value,)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(
                left, right, rel_tol=tolerance, abs_tol=tolerance / 1000
            )
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(values_match, actual_row, expected_row))
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(expected)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(folder) / f"{table}.parquet"
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_matches_sql(result: DataFrame, query: str, folder: str) -> None:
    with connect_duckdb(folder) as connection:
        expected = connection.sql(query)
        assert result.columns == expected.columns
        assert_same_rows(collect_rows(result), expected.fetchall())


def make_bars(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return settings_frame(spark, [make_bar(*row) for row in rows], schemas.BARS)


def make_bar(market: str, day: str, period_type: str, *prices: object) -> tuple:
    return (market, date.fromisoformat(day), period_type, *map(money, prices))


def collect_ticks(ticks: DataFrame) -> list[tuple]:
    return collect_rows(ticks, *schemas.TICK_COLUMNS)


def new_york_date(epoch_ms: int) -> date:
    return to_utc_datetime(epoch_ms).astimezone(ZoneInfo("America/New_York")).date()


def group_rows(
    rows: Iterable[tuple], key: Callable[[tuple], Hashable]
) -> dict[Hashable, list[tuple]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, check: Callable[[Hashable], None]
) -> Iterator[dict[Hashable, Future]]:
    """Run ``check`` concurrently for the ``case`` of every selected test that uses the requesting fixture.

    A single job on small tables would leave most cores idle.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    try:
        yield {
            case: pool.submit(check, case)
            for case in (test.callspec.params["case"] for test in tests)
        }
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def scanned_parts(table: Table) -> Iterator[set[Part]]:
    """Record the table parts scanned without a time filter inside the ``with`` block."""
    scanned, original_scan = set(), table.scan

    def scan_spy(parts: Sequence[Part], within: TimeSpans | None = None) -> DataFrame:
        scanned.update(parts if within is None else ())
        return original_scan(parts, within)

    with patch.object(table, "scan", scan_spy):
        yield scanned


class SimulatedCrash(RuntimeError):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(
    target: object, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a crash just before or after the given call to a method, and assert that the block raises it."""
    original = getattr(target, method)
    call_counter = count(1)

    def inject_crash(*args: object, **kwargs: object) -> object:
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped on purpose")

    with patch.object(target, method, inject_crash), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
