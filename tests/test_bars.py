import pytest

from tests.support import new_york_ms, make_bar, make_bars, make_ticks, collect_rows
from tickloom.functions.clock import DAILY
from tickloom.operators.bars import calendar_bars, intraday_bars, upsert_bars
from tickloom.sql import register_bars

CALENDAR_BOUNDARY_TICKS = [
    ("A", new_york_ms("2023-12-31 23:59:59.999"), 100),
    ("A", new_york_ms("2024-01-01 00:00"), 101),
    ("A", new_york_ms("2024-01-01 09:30"), 105.5),
    ("A", new_york_ms("2024-01-01 12:00"), 99.25),
    ("A", new_york_ms("2024-01-01 23:59:59.999"), 102),
    ("A", new_york_ms("2024-01-07 12:00"), 110),
    ("A", new_york_ms("2024-01-31 23:00"), 90),
    ("A", new_york_ms("2024-02-01 00:00"), 95),
]


def collect_daily_ohlc(spark, ticks) -> list[tuple]:
    return collect_rows(
        calendar_bars(make_ticks(spark, ticks), [DAILY]), "open", "high", "low", "close"
    )


def test_periods_follow_new_york_calendar(spark):
    assert set(
        collect_rows(calendar_bars(make_ticks(spark, CALENDAR_BOUNDARY_TICKS)))
    ) == {
        make_bar("A", "2023-12-31", "DAILY", 100, 100, 100, 100),
        make_bar("A", "2024-01-01", "DAILY", 101, 105.5, 99.25, 102),
        make_bar("A", "2024-01-07", "DAILY", 110, 110, 110, 110),
        make_bar("A", "2024-01-31", "DAILY", 90, 90, 90, 90),
        make_bar("A", "2024-02-01", "DAILY", 95, 95, 95, 95),
        make_bar("A", "2023-12-25", "WEEKLY", 100, 100, 100, 100),
        make_bar("A", "2024-01-01", "WEEKLY", 101, 110, 99.25, 110),
        make_bar("A", "2024-01-29", "WEEKLY", 90, 95, 90, 95),
        make_bar("A", "2023-12-01", "MONTHLY", 100, 100, 100, 100),
        make_bar("A", "2024-01-01", "MONTHLY", 101, 110, 90, 90),
        make_bar("A", "2024-02-01", "MONTHLY", 95, 95, 95, 95),
    }


def test_dst_overlap_is_ordered_by_local_time_then_epoch_time(spark):
    ticks = [
        ("A", new_york_ms("2024-11-03 01:30"), 10),
        ("A", new_york_ms("2024-11-03 01:45"), 20),
        ("A", new_york_ms("2024-11-03 01:15", fold=1), 30),
        ("A", new_york_ms("2024-11-03 01:30", fold=1), 40),
    ]
    assert collect_daily_ohlc(spark, ticks) == [(30, 40, 10, 20)]
    assert collect_daily_ohlc(spark, [ticks[3], ticks[0]]) == [(10, 40, 10, 40)]


def test_open_and_close_preserve_null_prices(spark):
    assert collect_daily_ohlc(
        spark, [("A", 1, None), ("A", 2, 5), ("A", 3, 7), ("A", 4, None)]
    ) == [(None, 7, 5, None)]
    assert collect_daily_ohlc(spark, [("A", 1, None)]) == [(None, None, None, None)]


def test_excludes_out_of_range_timestamps(spark):
    assert collect_daily_ohlc(
        spark, [("A", 1, 5), ("A", 2**63 - 1, 9), ("A", -(2**63), 1)]
    ) == [(5, 5, 5, 5)]


def test_intraday_widths_need_not_divide_each_other(spark):
    ticks = make_ticks(spark, [("A", minute * 60_000, minute) for minute in range(6)])
    assert collect_rows(
        intraday_bars(ticks, [6, 3, 2]), "width_minutes", "open", "close", "ticks"
    ) == [
        (2, 0, 1, 2),
        (2, 2, 3, 2),
        (2, 4, 5, 2),
        (3, 0, 2, 3),
        (3, 3, 5, 3),
        (6, 0, 5, 6),
    ]


def test_upsert_preserves_existing_open_and_overwrites_other_prices(spark):
    cases = {
        "earlier tick": ((10, 12, 9, 11), (8, 12, 8, 11), (10, 12, 8, 11)),
        "narrower": ((50, 90, 40, 60), (70, 75, 65, 72), (50, 75, 65, 72)),
        "null open stays": ((None, 5, 5, 5), (4, 5, 4, 5), (None, 5, 4, 5)),
        "nulls replace": (
            (5, 5, 5, 5),
            (None, None, None, None),
            (5, None, None, None),
        ),
        "no ticks": ((1, 2, 1, 2), None, (1, 2, 1, 2)),
        "new": (None, (3, 4, 3, 4), (3, 4, 3, 4)),
    }
    existing, updates, expected = (
        make_bars(
            spark,
            [
                (name, "2024-01-01", "DAILY", *bars[index])
                for name, bars in cases.items()
                if bars[index]
            ],
        )
        for index in range(3)
    )
    assert collect_rows(upsert_bars(existing, updates)) == collect_rows(expected)


def test_bars_can_be_queried_from_sql(spark):
    register_bars(
        make_ticks(spark, [*CALENDAR_BOUNDARY_TICKS, ("B", 0, 1)]), "test_bars"
    )
    assert (
        spark.sql("SELECT * FROM test_bars").count()
        == spark.sql("SELECT * FROM test_bars()").count()
        == 14
    )
    assert collect_rows(
        spark.sql("SELECT close FROM test_bars('A', period => 'MONTHLY')")
    ) == [(90,), (95,), (100,)]
