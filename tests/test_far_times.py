"""Epoch microseconds read as milliseconds fall tens of thousands of years ahead and must be processed normally."""

import pytest

from tests.awkward import write_dataset
from tests.support import money, collect_rows, with_collectable_dates
from tickloom.plans.catalog import PLANS

TIMES = [1741475876505, 1741475876505000, 1741485876505000]
DAYS = [20155, 20155970, 20156086]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    local_ticks = [
        ("A", time, money(price)) for price, time in enumerate([*TIMES, 2**62], start=1)
    ]
    remote_ticks = [("A", TIMES[1] + 1, money(9))]
    return write_dataset(
        tmp_path_factory.mktemp("far"),
        {"local_ticks": local_ticks, "remote_ticks": remote_ticks},
    )


@pytest.mark.parametrize(
    ("name", "rows", "day"),
    [
        ("ohlc_all_periods", "period_type = 'DAILY'", "period_date"),
        ("ohlc_refresh", "period_type = 'DAILY'", "period_date"),
        ("ohlc_by_time_zone", "time_zone = 'UTC'", "period_date"),
        ("ohlc_running_snapshots", "true", "period_date"),
        ("price_range_bars", "true", "local_date"),
        ("replica_reconcile", "true", "local_date"),
    ],
)
def test_far_future_ticks_map_to_distinct_dates(spark, folder, name, rows, day):
    assert collect_rows(
        with_collectable_dates(PLANS[name](spark, folder)).filter(rows), day
    ) == [(day,) for day in DAYS]


def test_far_future_periods_are_not_merged(spark, folder):
    plan_names = (
        "series_simplify",
        "price_quantiles_approx",
        "hour_of_week_profile",
        "realized_volatility",
    )
    assert [PLANS[name](spark, folder).count() for name in plan_names] == [3, 3, 3, 0]


def test_tick_outside_date_range_is_counted_as_undated(spark, folder):
    assert collect_rows(PLANS["undated_ticks"](spark, folder)) == [("A", 4, 1)]
