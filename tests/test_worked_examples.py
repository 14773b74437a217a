"""Test plans on small synthetic edge-case datasets against hand-calculated results."""

from datetime import date, timedelta
from math import hypot, log, sqrt

import pytest

from tests.awkward import write_dataset
from tests.support import (
    assert_same_rows,
    new_york_ms,
    make_bar,
    to_utc_datetime,
    money,
    collect_rows,
    side_by_side,
)
from tickloom.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from tickloom.plans.catalog import PLANS
from tickloom.plans.workspace import LEAD_MARKET

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
NOON = new_york_ms("2025-01-06 12:00")
MIDNIGHT = new_york_ms("2025-01-07 00:00")
HALF_HOUR = 30 * MINUTE_MS


def make_series(market: str, prices: dict[int, object], start: int = 0) -> list[tuple]:
    return [
        (market, start + offset_ms, money(price)) for offset_ms, price in prices.items()
    ]


def every(step_ms: int, market: str, prices: list, start: int = NOON) -> list[tuple]:
    return make_series(
        market, {step * step_ms: price for step, price in enumerate(prices)}, start
    )


def with_row_ids(*rows: tuple) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def make_market_rows(*markets: str) -> list[tuple]:
    return [(market, market, None, None) for market in markets]


FOUR_TICKS = make_series("A", {10: 1, 20: None, HOUR_MS: 5, 500 * DAY_MS: 2})
FIRST_PASS = new_york_ms("2024-11-03 01:45")
SECOND_PASS = new_york_ms("2024-11-03 01:15", fold=1)

# Maps each plan name to its input tables and expected rows.
EXAMPLES = {
    "time_range_filter": (
        {
            "local_ticks": FOUR_TICKS
            + make_series("B", {10: 7, 400 * DAY_MS: 8, 500 * DAY_MS: 9}),
            "time_ranges": with_row_ids(
                ("A", 10, 20),
                ("A", 5, 11),
                ("A", 21, HOUR_MS + 1),
                ("A", 30, 0),
                ("B", 11, 500 * DAY_MS),
            ),
        },
        [("A", 10, 1), ("A", HOUR_MS, 5), ("B", 400 * DAY_MS, 8)],
    ),
    "ohlc_for_ranges": (
        {
            "local_ticks": FOUR_TICKS,
            "time_ranges": with_row_ids(
                ("A", 10, HOUR_MS), ("A", 20, 2**62), ("A", 10, 10), (None, 0, 99)
            ),
        },
        [
            (0, 2, 1, 1, 1, None),
            (1, 3, None, 5, 2, 2),
            (2, 0, None, None, None, None),
            (3, 0, None, None, None, None),
        ],
    ),
    "price_as_of": (
        {
            "local_ticks": FOUR_TICKS,
            "time_ranges": with_row_ids(
                ("A", 9, 0), ("A", 10, 0), ("A", 25, 0), ("A", DAY_MS, None)
            ),
        },
        [
            (0, None, None, None),
            (1, 10, 1, 0),
            (2, 10, 1, 15),
            (3, HOUR_MS, 5, 23 * HOUR_MS),
        ],
    ),
    "stop_target_backtest": (
        {
            "local_ticks": make_series(
                "A",
                {0: 100, 1: 101.99, 2: 99.01, 3: -5, DAY_MS: 102, DAY_MS + 1: 100.98},
            ),
            "time_ranges": with_row_ids(
                ("A", 0, 2 * DAY_MS),
                ("A", 0, DAY_MS),
                ("A", 3, 2 * DAY_MS),
                ("A", 3, 4),
                ("A", 1, 2),
            ),
        },
        [
            (0, "target", 0, 100, DAY_MS, 102),
            (1, "expired", 0, 100, 2, money(99.01)),
            (2, "stop", DAY_MS, 102, DAY_MS + 1, money(100.98)),
            (3, "no_trade", None, None, None, None),
            (4, "expired", 1, money(101.99), 1, money(101.99)),
        ],
    ),
    "tick_time_order": (
        {"local_ticks": FOUR_TICKS},
        [
            ("A", 10, 1, 1, None, None),
            ("A", 20, None, 2, 10, None),
            ("A", HOUR_MS, 5, 3, HOUR_MS - 20, None),
            ("A", 500 * DAY_MS, 2, 4, 500 * DAY_MS - HOUR_MS, -3),
        ],
    ),
    "market_inventory": (
        {
            "markets": make_market_rows("A", "B"),
            "local_ticks": FOUR_TICKS[:2] + make_series("a", {1: 1}),
        },
        [("A", True, 2, 1, 10, 20, 1), ("B", False, 0, 0, None, None, None)],
    ),
    "archive_key_check": (
        {
            "archive_ticks": [
                *(
                    ("A", 1, price, None)
                    for price in (1.001, 1.002, 1.002, float("nan"), None)
                ),
                ("B", 1, 1.0, None),
                ("B", None, 1.0, None),
            ]
        },
        [("A", 1, "repeated_key", 5, 2), ("B", None, "null_key", 1, 1)],
    ),
    "ohlc_by_time_zone": (
        {
            "local_ticks": make_series(
                "A",
                {
                    new_york_ms("2025-07-01 14:29"): 1,
                    new_york_ms("2025-07-01 14:30"): 2,
                    new_york_ms("2025-07-01 19:00"): 3,
                },
            )
        },
        [
            ("A", "UTC", date(2025, 7, 1), 1, 3, 1, 3, 3),
            ("A", "Europe/London", date(2025, 7, 1), 1, 2, 1, 2, 2),
            ("A", "Europe/London", date(2025, 7, 2), 3, 3, 3, 3, 1),
            ("A", "Asia/Kolkata", date(2025, 7, 1), 1, 1, 1, 1, 1),
            ("A", "Asia/Kolkata", date(2025, 7, 2), 2, 3, 2, 3, 2),
        ],
    ),
    "ohlc_running_snapshots": (
        {
            "local_ticks": make_series(
                "A", {FIRST_PASS: None, FIRST_PASS + 59_999: 2, SECOND_PASS: 3}
            )
        },
        [
            ("A", FIRST_PASS, date(2024, 11, 3), None, 2, 2, 2, 2),
            ("A", SECOND_PASS, date(2024, 11, 3), 3, 3, 2, 2, 3),
        ],
    ),
    "price_grid_fill": (
        {"local_ticks": make_series("A", {0: 1, 5: None})},
        [("A", hour * HOUR_MS, 1, hour * HOUR_MS) for hour in range(24)],
    ),
    "daily_time_weighted_price": (
        {
            "local_ticks": make_series(
                "A", {-3 * HOUR_MS: 10, -HALF_HOUR: 40, -1: None}, MIDNIGHT
            )
        },
        [("A", MONDAY, 3 * HALF_HOUR, 20.0), ("A", TUESDAY, HALF_HOUR, 40.0)],
    ),
    "trailing_minute_stats": (
        {"local_ticks": make_series("A", {-1: 1, 59_998: 2, 59_999: 4, 119_999: None})},
        [
            ("A", -1, 1, 1.0, 1, 1),
            ("A", 59_998, 2, 1.5, 2, 1),
            ("A", 59_999, 2, 3.0, 4, 2),
            ("A", 119_999, 0, None, None, None),
        ],
    ),
    "cross_rate_bars": (
        {
            "local_ticks": make_series(LEAD_MARKET, {0: 4}, NOON)
            + make_series("A", {-1: 9, 0: 1, HOUR_MS: 2, HOUR_MS + 1: 9}, NOON)
        },
        [("A", MONDAY, 0.25, 0.5, 0.25, 0.5, 2)],
    ),
    "daily_coverage": (
        {
            "local_ticks": make_series(
                "A",
                {0: 1, 59_999: 1, MINUTE_MS: None, 2 * DAY_MS: 1},
                new_york_ms("2025-03-08 12:00"),
            )
        },
        [
            ("A", date(2025, 3, 8), 1440, 3, 1, 1),
            ("A", date(2025, 3, 9), 1380, 0, 0, 0),
            ("A", date(2025, 3, 10), 1440, 1, 0, 1),
        ],
    ),
    "bar_audit": (
        {
            "local_ticks": every(DAY_MS, "A", [2, 2]),
            "stored_bars": [
                make_bar("A", "2025-01-06", "DAILY", 2, 2, 2, 2),
                make_bar("A", "2025-01-06", "WEEKLY", 3, 2, 2, 2),
                make_bar("A", "2025-01-01", "MONTHLY", 2, None, 2, 2),
                make_bar("A", "2025-01-07", "daily", 2, 2, 2, 2),
            ],
        },
        [
            ("A", MONDAY, "DAILY", "equal", 2, 2, False),
            ("A", MONDAY, "WEEKLY", "open_differs", 3, 2, True),
            ("A", date(2025, 1, 1), "MONTHLY", "stale", 2, 2, False),
            ("A", TUESDAY, "daily", "no_ticks", 2, None, False),
            ("A", TUESDAY, "DAILY", "missing", None, 2, False),
        ],
    ),
    "price_spikes": (
        {
            "local_ticks": every(
                HOUR_MS, "A", [900, 100, 100, 105, 100, 100, 105.01, 100, 100, 900], 0
            )
        },
        [("A", 6 * HOUR_MS, money(105.01), 100)],
    ),
    "frozen_price_runs": (
        {
            "local_ticks": make_series(
                "A",
                {
                    -1: 1,
                    0: None,
                    5: 1,
                    599_999: 1,
                    600_000: 2,
                    600_001: 2,
                    1_199_999: 2,
                },
            )
        },
        [("A", -1, 599_999, 1, 3)],
    ),
    "replica_reconcile": (
        {
            "local_ticks": make_series("A", {0: None, 1: None, 2: 5, 3: 1}, NOON),
            "remote_ticks": make_series(
                "A", {0: None, 1: 9, 2: 3, 12 * HOUR_MS: 1}, NOON
            ),
        },
        [("A", MONDAY, 1, 0, 1, 2, 2), ("A", TUESDAY, 0, 1, 0, 0, None)],
    ),
    "sync_transfer_counts": (
        {
            "markets": make_market_rows("A"),
            "local_ticks": make_series("A", {NOON: None}),
            "remote_ticks": make_series("A", {NOON: 1, MIDNIGHT - 1: 1, MIDNIGHT: 1}),
            "sync_requests": with_row_ids(
                *(
                    (to_utc_datetime(NOON), days)
                    for days in (
                        "today, soon",
                        "",
                        "2025-1-6:2025-1-7",
                        "2025-01-07:2025-01-06",
                    )
                )
            ),
        },
        [
            (0, "A", False, 0, 0),
            (1, "A", True, 2, 1),
            (2, "A", True, 3, 1),
            (3, "A", True, 0, 0),
        ],
    ),
    "collector_outages": (
        {
            "local_ticks": make_series("A", {0: 1, HOUR_MS + 1: None})
            + make_series("B", {HALF_HOUR: 1, 99 * DAY_MS: 1}),
            "remote_ticks": make_series(
                "A", {HALF_HOUR: 1, DAY_MS: 1, 50 * DAY_MS: None}
            ),
        },
        [
            (HALF_HOUR, HOUR_MS + 1, HALF_HOUR + 1, 0, 0),
            (HOUR_MS + 1, 99 * DAY_MS, 99 * DAY_MS - HOUR_MS - 1, 2, 1),
        ],
    ),
    "period_return_ranking": (
        {
            "local_ticks": every(DAY_MS, "A", [1, 2])
            + every(DAY_MS, "B", [3, 6])
            + every(DAY_MS, "C", [4, 3, None, 9])
        },
        [
            ("A", TUESDAY, "DAILY", 2, 1, 1.0, 1),
            ("B", TUESDAY, "DAILY", 6, 3, 1.0, 1),
            ("C", TUESDAY, "DAILY", 3, 4, -0.25, 3),
        ],
    ),
    "bar_moving_bands": (
        {"local_ticks": every(2 * DAY_MS, "A", [1] * 19 + [21])},
        [
            *(
                ("A", MONDAY + timedelta(2 * step), 1, None, None, None, None, None)
                for step in range(19)
            ),
            (
                "A",
                MONDAY + timedelta(38),
                21,
                2.0,
                2 + 2 * sqrt(19),
                2 - 2 * sqrt(19),
                21,
                1,
            ),
        ],
    ),
    "bar_trend_indicators": (
        {"local_ticks": every(DAY_MS, "A", [0, 351, 0])},
        [
            ("A", MONDAY, 0, 0.0, 0.0, None),
            ("A", TUESDAY, 351, 54.0, 26.0, 100.0),
            ("A", date(2025, 1, 8), 0, 54 * 11 / 13, 26 * 25 / 27, 100 * 13 / 14),
        ],
    ),
    "realized_volatility": (
        {
            "local_ticks": make_series(
                "A", {0: 9, 299_999: 1, 300_000: 2, HOUR_MS: 6, 12 * HOUR_MS: 50}, NOON
            )
        },
        [("A", MONDAY, 2, hypot(log(2), log(3)))],
    ),
    "widest_hours": (
        {
            "local_ticks": every(HOUR_MS, "A", [1] * 12, 0)
            + make_series("A", {12 * HOUR_MS - 1: -1})
        },
        [
            ("A", 1, 11 * HOUR_MS, 1, -1, 2),
            *(("A", hour + 2, hour * HOUR_MS, 1, 1, 0) for hour in range(9)),
        ],
    ),
    "hour_of_week_profile": (
        {
            "local_ticks": make_series(
                "A",
                {FIRST_PASS: 2, FIRST_PASS + 1: 3, SECOND_PASS: 9, SECOND_PASS + 1: 0},
            )
        },
        [("A", 7, 1, 2, 3, 0.25)],
    ),
    "market_groups": (
        {
            "local_ticks": [
                *every(DAY_MS, "b", [1, 2] * 15 + [1]),
                *every(DAY_MS, "Z", [3, 6] * 15 + [3]),
                *every(DAY_MS, "one day short", [1, 2] * 15),
                *every(DAY_MS, "constant", [1] * 31),
            ]
        },
        [
            ("Z", "Z", 2),
            ("b", "Z", 2),
            ("constant", "constant", 1),
            ("one day short", "one day short", 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def worked_examples(request, spark, tmp_path_factory):
    folders = {
        name: write_dataset(tmp_path_factory.mktemp(name), tables)
        for name, (tables, _) in EXAMPLES.items()
    }

    def check_example(case):
        assert_same_rows(
            collect_rows(PLANS[case](spark, folders[case])), EXAMPLES[case][1]
        )

    with side_by_side(request, check_example) as futures:
        yield futures


@pytest.mark.parametrize("case", EXAMPLES)
def test_worked_example(worked_examples, case):
    worked_examples[case].result()
