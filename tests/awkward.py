"""A small synthetic dataset of edge cases for block-wise algorithms.

It covers skew (one market has a third of the ticks), bursts around minute, hour, day and DST
boundaries, pre-epoch ticks, extreme and null prices, and names that are unsafe in file paths.
"""

import json
import random
from collections.abc import Iterator
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import new_york_ms, to_utc_datetime
from tickloom.functions.clock import DAY_MS, EARLIEST_MS, HOUR_MS, LATEST_MS, MINUTE_MS
from tickloom.plans.workspace import LEAD_MARKET
from tickloom.sources.dataset import TABLE_SCHEMAS

# Market -> (initial price in cents, step size in cents, relative tick count).
MARKET_PROFILES = {
    LEAD_MARKET: (5_000_000, 30_000, 4),
    "A/B:C": (12_000, 150, 1),
    ".peg 100%+": (100, 1, 2),
    "spread": (0, 40, 1),
    "5": (999_999_999_999_000_000, 10**16, 1),
    "é価": (2, 1, 1),
    "": (700, 9, 1),
    "unlisted": (300, 3, 1),
}
MAX_CENTS = 10**18 - 1
ARCHIVE_SCHEMA = "market_id string, time_raw bigint, price double, origin string"

BOUNDARY_TIMES = [
    new_york_ms("2024-11-03 00:00"),
    new_york_ms("2024-11-03 01:00", fold=1),
    new_york_ms("2024-11-03 01:30"),
    new_york_ms("2024-11-03 01:30", fold=1),
    new_york_ms("2024-11-21 00:00"),
    new_york_ms("2025-01-01 00:00"),
    new_york_ms("2025-02-01 00:00"),
    new_york_ms("2025-03-09 03:00"),
    new_york_ms("2025-03-10 00:00"),
]
BOUNDARY_INTERVALS_MS = [
    0,
    1,
    MINUTE_MS,
    30 * MINUTE_MS,
    30 * MINUTE_MS + 1,
    HOUR_MS,
    HOUR_MS + 1,
    DAY_MS,
]


def _generate_times(rng: random.Random, weight: int) -> list[int]:
    times = {
        rng.randrange(new_york_ms("2024-10-20"), new_york_ms("2024-12-10"))
        for _ in range(200 * weight)
    }
    for boundary in BOUNDARY_TIMES:
        times |= {
            boundary + rng.choice((-1, 1)) * offset
            for offset in rng.sample(BOUNDARY_INTERVALS_MS, 4)
        }
        times |= {
            boundary + rng.randint(-jitter, jitter)
            for jitter in (20, 90_000, 2 * HOUR_MS)
            for _ in range(5 * weight)
        }
    return sorted(times)


def _generate_ticks(rng: random.Random) -> Iterator[tuple]:
    for market, (cents, step, weight) in MARKET_PROFILES.items():
        for time in _generate_times(rng, weight):
            if rng.random() < (0.1 if step == 1 else 0.8):
                cents = min(cents + rng.randint(-step, step), MAX_CENTS)
            draw = rng.random()
            yield market, time, (
                None
                if draw < 0.05
                else Decimal(cents // 10 if draw < 0.07 else cents).scaleb(-2)
            )
    for time in (
        -DAY_MS - 1,
        -HOUR_MS,
        -60_001,
        -1,
        0,
        1,
        5 * HOUR_MS - 1,
        5 * HOUR_MS,
    ):
        yield "old", time, Decimal(rng.randint(100, 200))
    yield "lonely", new_york_ms("2024-11-21 12:00"), Decimal(1)
    yield "unpriced", new_york_ms("2024-11-21 12:00"), None


def _generate_frames(rng: random.Random, ticks: list[tuple]) -> Iterator[tuple]:
    # Synthetic frames that are intentionally invalid.
    invalid_frames = [
        None,
        "",
        "pong",
        "[1]",
        "null",
        '{"type":"heartbeat"}',
        '{"type":"value"',
        "{}{}",
        "{'type':'value'}",
    ]
    replays = [
        (market, time, rng.choice([price, None, Decimal("1.005")]))
        for market, time, price in ticks[::9]
    ]
    delays = [0, 5, 300, MINUTE_MS, MINUTE_MS + 1, -MINUTE_MS, 3 * DAY_MS]
    arrivals = [
        (tick[1] + rng.choice(delays), *tick)
        for tick in [*ticks, *replays, *[ticks[40]] * 300]
    ]
    seq = -5
    for arrival_ms, market, time, price in sorted(
        arrivals, key=lambda row: row[0] + rng.randint(0, HOUR_MS)
    ):
        seq += rng.choice((1, 1, 10**12))
        fields = {
            "type": "value",
            "id": market,
            "value": None if price is None else str(price),
            "time": time,
        }
        if rng.random() < 0.05:
            malformed_fields = [
                {"id": 5},
                {"time": None},
                {"time": f"{time}.5"},
                {"value": "n/a"},
                {"type": "Value"},
            ]
            fields |= rng.choice(malformed_fields)
        frame = json.dumps(fields, separators=rng.choice([(",", ":"), (", ", ": ")]))
        yield seq, market, to_utc_datetime(arrival_ms), (
            rng.choice(invalid_frames) if rng.random() < 0.05 else frame
        )


def _generate_ranges(rng: random.Random, ticks: list[tuple]) -> Iterator[tuple]:
    for _ in range(200):
        start_index = rng.randrange(len(ticks))
        market, start, _ = ticks[start_index]
        end = ticks[min(start_index + rng.choice((0, 1, 2, 30, 300)), len(ticks) - 1)][
            1
        ]
        yield market, start + rng.randint(-1, 1), end + rng.randint(-1, 1)
    yield from [(LEAD_MARKET, BOUNDARY_TIMES[0], BOUNDARY_TIMES[3])] * 100
    yield from [
        (None, 0, 2**50),
        ("old", None, 5),
        ("old", -5, None),
        ("old", -(2**60), 2**60),
        ("nowhere", 0, 2**50),
    ]


def _generate_history_lines() -> Iterator[tuple]:
    # Synthetic CSV lines with intentional errors.
    lines = [
        "\ufeffdate,open,high,low,close",
        "2024-11-04,1,n/a,1,2",
        '"2024-11-04","1.005","",-1.005,2e1',
        "2024-11-04,9,9,9,9",
        "",
        "2024-11-01,,,,",
        "2023-02-30,1,2,3,4",
        "2023-2-3,1,2,3,4",
        "2023-02-03, 1,2,3,4",
        "2023-02-04,1,2,3",
        "2023-02-05,1,2,3,4,",
        "2023-02-06,1,9999999999999999.995,3,4",
        "2023-02-07,1,9999999999999999.994,3,4",
    ]
    for market in (LEAD_MARKET, "A/B:C", "history only"):
        for file_name in ("daily.csv", "weekly.csv", "monthly.csv", "Daily.csv"):
            yield from (
                (market, file_name, line_number, line)
                for line_number, line in enumerate(lines, start=1)
            )


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    ticks = list(_generate_ticks(rng))
    local_ticks = [
        tick for tick in ticks if tick[0] not in MARKET_PROFILES or rng.random() < 0.85
    ]
    remote_ticks = [
        (market, time, price if rng.random() < 0.9 else rng.choice([None, Decimal(3)]))
        for market, time, price in [
            *ticks,
            *(("remote only", time, Decimal(4)) for time in BOUNDARY_TIMES),
        ]
        if rng.random() < 0.8
    ]
    archive_ticks = [
        (market, time, None if price is None else float(price) / 2, "dump")
        for market, time, price in ticks[::7]
    ]
    archive_cases = {
        "sound": [(1, 1.005), (2, -1.005), (3, float("nan")), (4, None), (-4, 2.675)],
        "repeats": [(1, 1.0)] * 200
        + [(2, 0.0), (2, -0.0), (2, 3.0), (2, float("nan"))],
        "no time": [(None, 1.0), (1, 1.0)],
        "too large": [(1, 1e16), (2, 1.0)],
        "infinite": [(1, float("-inf"))],
    }
    archive_ticks += [
        (market, *row, None) for market, rows in archive_cases.items() for row in rows
    ]

    def sample_price() -> Decimal | None:
        return rng.choice([None, Decimal(1), Decimal(2), Decimal(50_000)])

    date_selections = [
        None,
        "",
        " ",
        "TODAY:2024-11-5",
        "2024-11-03,\t2024-11-20 : 2024-11-22,,",
    ]
    date_selections += ["2024-11-21", "2025-03-09"]
    date_selections += [
        "2024-12-02:2024-12-01",
        "2024-12-03:2024-12-01, 2024-12-05",
        "2024-11-31",
        "1969-12-31",
        "a:b:c",
    ]
    date_selections.append(
        ", ".join(str(date(2024, 10, 1) + timedelta(3 * step)) for step in range(30))
    )
    requested_at = to_utc_datetime(new_york_ms("2024-11-02 23:30"))
    listed_markets = [
        *(market for market in MARKET_PROFILES if market != "unlisted"),
        *archive_cases,
        "old",
        "unpriced",
        "no data",
    ]
    return {
        "markets": [
            (
                market,
                f"{market}_prices",
                "" if market == "spread" else "some.parquet",
                flag,
            )
            for market, flag in zip(
                listed_markets, ["true", "TRUE", " true", None, "True"] * 4
            )
        ],
        "local_ticks": local_ticks,
        "remote_ticks": remote_ticks,
        "archive_ticks": archive_ticks,
        "feed_frames": list(_generate_frames(rng, ticks[::2])),
        "stored_bars": [
            (
                market,
                date(2024, 11, day),
                bar_type,
                sample_price(),
                sample_price(),
                sample_price(),
                sample_price(),
            )
            for market in (LEAD_MARKET, "A/B:C", "spread", "lonely")
            for day in (1, 3, 4, 18, 21)
            for bar_type in ("DAILY", "WEEKLY", "MONTHLY", "daily")
        ],
        "bar_history_lines": list(_generate_history_lines()),
        "sync_requests": [
            (50 - i, requested_at, selection)
            for i, selection in enumerate(date_selections)
        ],
        "time_ranges": [
            (range_id, *bounds)
            for range_id, bounds in enumerate(_generate_ranges(rng, local_ticks))
        ],
    }


def write_dataset(folder: Path, tables: dict[str, list[tuple]]) -> str:
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl or ARCHIVE_SCHEMA))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        random.Random(0).shuffle(rows)
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def write_edge_case_dataset(folder: Path) -> str:
    return write_dataset(folder, make_edge_case_tables())


def write_overflow_dataset(folder: Path) -> str:
    """Write the edge-case tables plus timestamps at and near both bigint limits, where arithmetic overflows."""
    tables = make_edge_case_tables()
    times = [
        EARLIEST_MS,
        EARLIEST_MS + 1,
        EARLIEST_MS + DAY_MS,
        -(10**17),
        10**15,
        LATEST_MS - 1,
        LATEST_MS,
    ]
    prices = [
        Decimal(cents).scaleb(-2)
        for cents in (MAX_CENTS, 1, 1, -MAX_CENTS, 1, MAX_CENTS, 1)
    ]
    ticks = [
        (market, time, price)
        for market in (LEAD_MARKET, "spread", "far")
        for time, price in zip(times, prices)
    ]
    ticks += [
        ("both ends", EARLIEST_MS, Decimal(1)),
        ("both ends", LATEST_MS, Decimal(1)),
    ]
    tables["local_ticks"] += ticks
    tables["remote_ticks"] += [
        (market, time - (time > 0) + (time < 0), price) for market, time, price in ticks
    ]
    tables["archive_ticks"] += [(market, time, 1.0, None) for market, time, _ in ticks]
    for i, (market, time, price) in enumerate(reversed(ticks)):
        frame = json.dumps(
            {"type": "value", "id": market, "value": str(price), "time": time}
        )
        tables["feed_frames"].append(
            (LATEST_MS - len(ticks) + 1 + i, market, to_utc_datetime(0), frame)
        )
        tables["time_ranges"].append((-1 - i, market, time, LATEST_MS))
    return write_dataset(folder, tables)


def write_empty_dataset(folder: Path) -> str:
    return write_dataset(folder, {})
