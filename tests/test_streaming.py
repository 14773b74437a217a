import json
import logging
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import (
    Market,
    new_york_ms,
    get_data_dir,
    group_rows,
    to_utc_datetime,
    make_markets,
    make_ticks,
    collect_rows,
    scanned_parts,
    stopped_at,
)
from tickloom.operators.anchors import anchor_moves, block_anchors, find_next_moves
from tickloom.operators.arrivals import assign_arrival_blocks
from tickloom.runtime import settings_frame
from tickloom.schemas import FRAMES_SCHEMA
from tickloom.sources.dataset import Dataset
from tickloom.sources.feed import read_frames, replay_frames
from tickloom.streaming.collector import Collector
from tickloom.streaming.monitors import FeedHealth, FeedSessions


class LandingZone:
    """Simulate a feed client by appending frames to a landing directory."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = str(folder)
        self.seq = 0

    def drop(self, *ticks):
        frames = []
        for market, time, value in ticks:
            self.seq += 1
            frame = json.dumps(
                {"type": "value", "id": market, "time": time, "value": value}
            )
            frames.append((self.seq, market, to_utc_datetime(self.seq), frame))
        settings_frame(self.spark, frames, FRAMES_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(self.folder)

    def frames(self):
        return read_frames(self.spark, self.folder)


@pytest.mark.parametrize("make_job", [FeedHealth, FeedSessions])
def test_monitors_are_stateless_and_do_not_scan_previous_output(
    spark, tmp_path, make_job
):
    job = make_job(spark, f"{tmp_path}/job")
    with scanned_parts(job.output) as parts_read:
        stream = job.start(
            replay_frames(
                Dataset(spark, get_data_dir("sf0.001"))["feed_frames"],
                f"{tmp_path}/replay",
            )
        )
        stream.awaitTermination()
    assert job.output.snapshot().version > 1
    assert not parts_read and not stream.lastProgress.stateOperators


def test_replay_delivers_batches_in_arrival_order(spark, awkward_folder, tmp_path):
    frames = Dataset(spark, awkward_folder)["feed_frames"]
    batches = []
    writer = replay_frames(
        frames, f"{tmp_path}/replay", min_batches=5
    ).writeStream.trigger(availableNow=True)
    writer = writer.foreachBatch(
        lambda batch_df, _: batches.append(collect_rows(batch_df, "seq"))
    )
    writer.start(checkpointLocation=f"{tmp_path}/checkpoint").awaitTermination()
    assert len(batches) == 5
    assert sum(batches, []) == collect_rows(frames, "seq")


def test_collector_bootstraps_recovers_and_updates_bars_for_late_ticks(spark, tmp_path):
    pq.write_table(
        pa.table({"time_raw": [new_york_ms("2024-01-01 09:30")], "price": [10.0]}),
        tmp_path / "a.parquet",
    )
    pq.write_table(
        pa.table({"time_raw": [1, 1], "price": [1.0, 1.0]}), tmp_path / "b.parquet"
    )
    markets = make_markets(
        spark, Market("A", "a", "a.parquet", "TRUE"), Market("B", "b", "b.parquet")
    )
    landing = LandingZone(spark, tmp_path / "landing")
    collector = Collector(spark, f"{tmp_path}/home", markets)
    noon_ms = new_york_ms("2024-01-01 12:00")
    next_month_ms = new_york_ms("2024-02-01 00:00")

    def run_collector():
        return collect_rows(collector.boot(str(tmp_path), landing.frames()))

    def read_first_daily_bar():
        bars = collector.bars.read().filter(
            "period_date = '2024-01-01' AND period_type = 'DAILY'"
        )
        return collect_rows(bars, "open", "high", "low", "close")

    landing.drop(
        ("A", noon_ms, 12),
        ("A", next_month_ms, 50),
        ("B", 5, 1),
        ("B", None, 1),
        ("unlisted", 5, 1),
    )
    assert run_collector() == [
        ("A", "loaded", 1, 2, next_month_ms, 6),
        ("B", "failed", 0, 1, 5, 0),
    ]
    assert collect_rows(collector.ingest.rejected.read(), "seq", "reason") == [
        (4, "bad_time")
    ]

    landing.drop(("A", new_york_ms("2024-01-01 00:00"), 8), ("A", noon_ms, 99))
    with stopped_at(collector.bars, "publish"):
        run_collector()
    assert (collector.ticks.read().count(), read_first_daily_bar()) == (
        5,
        [(10, 12, 10, 12)],
    )
    assert run_collector() == [
        ("A", "skipped", 0, 0, next_month_ms, 6),
        ("B", "skipped", 0, 0, 5, 0),
    ]
    assert read_first_daily_bar() == [(10, 12, 8, 12)]

    snapshots = collector.ticks.snapshot(), collector.bars.snapshot()
    run_collector()
    assert (collector.ticks.snapshot(), collector.bars.snapshot()) == snapshots


def reference_price_moves(prices, threshold):
    anchor = prices[0]
    for index, price in enumerate(prices):
        if abs(price - anchor) >= threshold * anchor:
            yield index, anchor
            anchor = price


@given(
    st.lists(
        st.one_of(st.integers(95, 105), st.integers(1, 10**18 - 1)),
        min_size=1,
        max_size=70,
    )
)
def test_find_next_moves_matches_sequential_scan(prices):
    threshold = Fraction(2, 100)
    for start, next_index in enumerate(find_next_moves(np.array(prices), threshold)):
        move_indices = [
            start + index
            for index, _ in reference_price_moves(prices[start:], threshold)
        ]
        assert next_index == min(move_indices, default=len(prices))


@pytest.mark.parametrize("block_size", [1, 9, 200])
def test_blockwise_moves_match_sequential_scan(spark, tiny_arrow_batches, block_size):
    rng = random.Random(block_size)
    threshold = Fraction(3, 100)
    series = {
        "walk": np.cumsum(
            [10_000, *(rng.randint(-90, 90) for _ in range(500))]
        ).tolist(),
        "ramp": list(range(1000, 1500)),
        "zigzag": [100, 103, 100, 97] * 60,
        "flat": [7] * 50,
    }
    rows = [
        (market, seq // block_size, seq, seq, cents)
        for market in series
        for seq, cents in enumerate(series[market])
    ]
    ticks = settings_frame(
        spark,
        rows,
        "market_id string, block int, seq bigint, time_raw bigint, cents bigint",
    )
    moves = anchor_moves(ticks, block_anchors(ticks, threshold), threshold)
    expected = sorted(
        (market, *move)
        for market in series
        for move in reference_price_moves(series[market], threshold)
    )
    assert collect_rows(moves, "market_id", "seq", "anchor_cents") == expected


def test_arrival_blocks_are_balanced_despite_sequence_gaps(spark):
    ticks = make_ticks(
        spark,
        [
            ("A", seq, 1)
            for seq in (*range(1990), *(10**power for power in range(9, 19)))
        ],
    )
    blocks = collect_rows(
        assign_arrival_blocks(ticks.withColumnRenamed("time_raw", "seq"), 100),
        "seq",
        "block",
    )
    assert [block for _, block in blocks] == sorted(block for _, block in blocks)
    assert max(map(len, group_rows(blocks, lambda row: row[1]).values())) <= 125
