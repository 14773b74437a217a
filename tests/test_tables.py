from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path
from threading import Event
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.support import (
    new_york_ms,
    group_rows,
    make_ticks,
    get_physical_plan,
    collect_rows,
    stopped_at,
    arrow_to_rows,
    collect_ticks,
)
from tickloom.functions.clock import DAY_MS, EARLIEST_MS, HOUR_MS, LATEST_MS, MINUTE_MS
from tickloom.jobs.compact import compact
from tickloom.operators.spans import Footprint, TimeSpans
from tickloom.runtime import broadcast_if_small, session_settings, shared_folder
from tickloom.schemas import TICK_KEY, TICKS_SCHEMA
from tickloom.sources import table as table_module
from tickloom.sources.stores import TickTable
from tickloom.sources.table import MergeOnReadTable, Table
from tickloom.sources.versions import Part, WriteConflictError


@pytest.fixture
def ticks(spark, tmp_path) -> TickTable:
    return TickTable(spark, f"{tmp_path}/ticks")


@pytest.fixture
def fragmented(spark, ticks) -> TickTable:
    start = new_york_ms("2025-01-25 00:00")
    hours = {"hot": range(300), "B": range(0, 300, 7)}
    rows = [
        (market, start + hour * HOUR_MS, hour)
        for market in hours
        for hour in hours[market]
    ]
    for batch_index in range(3):
        ticks.insert_absent(
            make_ticks(spark, [*rows[batch_index::3], ("once", start, None)])
        )
    return ticks


def test_insert_absent_keeps_first_write_even_if_null(spark, ticks):
    ticks.insert_absent(make_ticks(spark, [("A", 1, 10), ("A", 2, None)]))
    incoming = make_ticks(
        spark, [("A", 1, 99), ("A", 2, 20), ("A", 3, 30), ("B", 1, 40)]
    )
    assert collect_ticks(ticks.insert_absent(incoming)) == [("A", 3, 30), ("B", 1, 40)]
    assert (
        collect_ticks(ticks.insert_absent(incoming, Footprint.of_batch(incoming))) == []
    )
    assert collect_ticks(ticks.read()) == [
        ("A", 1, 10),
        ("A", 2, None),
        ("A", 3, 30),
        ("B", 1, 40),
    ]


def test_read_prunes_month_partitions(spark, ticks):
    times = [new_york_ms(f"2025-0{month}-15 12:00") for month in (1, 2, 3)]
    ticks.insert_absent(make_ticks(spark, [("A", time, 1) for time in times]))
    february = ticks.read(TimeSpans.of([(times[1], times[1] + 1)]))
    assert [Path(file).parent.name for file in february.inputFiles()] == [
        "local_month=2025-02-01"
    ]


def test_one_minute_batch_reads_single_day_partition_of_large_table(spark, ticks):
    ticks.max_month_folder_rows = 500
    hours = [
        new_york_ms("2025-01-27 00:00") + hour * HOUR_MS for hour in range(0, 240, 3)
    ]
    rows = [(f"M{market:02}", time, 1) for market in range(20) for time in hours] + [
        ("M00", new_york_ms("2024-06-01"), 1)
    ]
    ticks.insert_absent(make_ticks(spark, rows))
    footprint = Footprint.of_batch(make_ticks(spark, [("M07", hours[60] + 5, 2)]))
    for _ in ("as written", "compacted"):
        stored = ticks.read(footprint)
        assert {Path(file).parent.name for file in stored.inputFiles()} == {
            f"utc_day={hours[60] // DAY_MS}"
        }
        assert "GreaterThanOrEqual(market_id,M07)" in get_physical_plan(stored)
        assert (collect_ticks(stored), collect_ticks(ticks.read())) == (
            [("M07", hours[60], 1)],
            sorted(rows),
        )
        compact(ticks)
    assert not any(
        part.folder in folder
        for part in ticks.snapshot().parts
        for folder in ticks.unused_folders()
    )


def test_sparse_batch_reads_only_matching_minutes(spark, ticks, monkeypatch):
    minutes = [
        new_york_ms("2024-01-01 00:00") + step * 13 * DAY_MS for step in range(40)
    ]
    boundary_rows = [("A", EARLIEST_MS, 1), ("A", -1, 1), ("A", LATEST_MS, 1)]
    expected = [
        *boundary_rows,
        *(
            ("A", start + offset, 1)
            for start in minutes
            for offset in (0, MINUTE_MS - 1)
        ),
    ]
    excluded = [
        (market, start + offset, 1)
        for start in minutes
        for market, offset in (("A", -1), ("B", 0))
    ]
    ticks.insert_absent(make_ticks(spark, expected + excluded))
    batch = make_ticks(
        spark, [*boundary_rows, *(("A", start + 5, 1) for start in minutes)]
    )
    assert collect_ticks(ticks.read(Footprint.of_batch(batch))) == sorted(expected)

    monkeypatch.setattr(table_module, "SMALL_PART_BYTES", 1)
    large_table_result = ticks.read(Footprint.of_batch(batch))
    assert get_physical_plan(large_table_result).count("FileScan") > 1
    assert collect_ticks(large_table_result) == sorted(expected)


def test_timestamp_outside_calendar_range_is_stored_and_deduplicated(spark, ticks):
    max_time_tick = make_ticks(spark, [("A", LATEST_MS, 1)])
    for _ in range(2):
        ticks.insert_absent(max_time_tick, Footprint.of_batch(max_time_tick))
    assert collect_rows(ticks.read()) == [("A", LATEST_MS, 1, None)]


def test_table_created_from_existing_files_does_not_modify_them(spark, ticks, tmp_path):
    make_ticks(spark, [("A", 1, 1)]).write.parquet(f"{tmp_path}/old")
    before = {path: path.read_bytes() for path in (tmp_path / "old").iterdir()}
    ticks.create(f"{tmp_path}/old").insert_absent(
        make_ticks(spark, [("A", 1, 9), ("A", 2, 2)])
    )
    compact(ticks.create(f"{tmp_path}/old"))
    assert collect_ticks(ticks.read()) == [("A", 1, 1), ("A", 2, 2)]
    assert {path: path.read_bytes() for path in (tmp_path / "old").iterdir()} == before


def test_insert_from_stale_snapshot_does_not_duplicate_keys(spark, ticks):
    stale_snapshot = ticks.snapshot()
    ticks.insert_absent(make_ticks(spark, [("A", 1, 1)]))
    assert collect_ticks(
        ticks.insert_new(make_ticks(spark, [("A", 1, 9), ("A", 2, 2)]), stale_snapshot)
    ) == [("A", 2, 2)]
    assert collect_ticks(ticks.read()) == [("A", 1, 1), ("A", 2, 2)]


def test_overwrite_from_stale_snapshot_raises_write_conflict(spark, tmp_path):
    table = Table(spark, str(tmp_path), TICKS_SCHEMA)
    stale_snapshot = table.snapshot()
    table.append(make_ticks(spark, [("A", 1, 1)]))
    with pytest.raises(WriteConflictError):
        table.overwrite(make_ticks(spark, []), stale_snapshot)
    assert table.read().count() == 1


def test_concurrent_writers_do_not_lose_commits(spark, tmp_path):
    def publish_versions(writer_id):
        table = Table(spark, str(tmp_path), TICKS_SCHEMA)
        published = 0
        while published < 10:
            with suppress(WriteConflictError):
                table.publish(table.snapshot(), [Part(f"{writer_id}-{published}")])
                published += 1

    with ThreadPoolExecutor() as pool:
        list(pool.map(publish_versions, range(6)))
    latest = Table(spark, str(tmp_path), TICKS_SCHEMA).snapshot()
    assert latest.version == len(set(latest.parts)) == 60


def test_append_is_idempotent_for_replayed_batches(spark, tmp_path):
    table = Table(spark, str(tmp_path), TICKS_SCHEMA)
    for batch_id in (0, 0, 1, 1):
        table.append(make_ticks(spark, [("A", batch_id, 1)]), batch_id)
    assert collect_rows(table.read(), "time_raw") == [(0,), (1,)]


def test_upsert_merges_small_parts_and_keeps_latest_revision(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "SMALL_PARTS_PER_MONTH", 3)
    table = MergeOnReadTable(spark, str(tmp_path), TICKS_SCHEMA, TICK_KEY, "time_raw")
    for batch_id in range(6):
        table.upsert(
            make_ticks(spark, [("A", 0, batch_id), ("B", batch_id, None)]), batch_id
        )
        assert len(table.snapshot().parts) < 3
    assert collect_rows(table.read()) == [
        ("A", 0, 5),
        *(("B", batch_id, None) for batch_id in range(6)),
    ]


def test_background_merge_does_not_block_inserts(spark, ticks, monkeypatch):
    monkeypatch.setattr(table_module, "SMALL_PARTS_PER_MONTH", 2)
    original_swap, resume_merge = ticks.swap, Event()
    monkeypatch.setattr(
        ticks,
        "swap",
        lambda old, new: resume_merge.wait(60) and original_swap(old, new),
    )
    for time in range(3):
        ticks.insert_absent(make_ticks(spark, [("A", time, 1)]))
    assert len(ticks.snapshot().parts) == 3
    resume_merge.set()
    ticks.merging.join()
    assert (len(ticks.snapshot().parts), ticks.read().count()) == (2, 3)


def test_compaction_sorts_files_and_preserves_ticks(fragmented):
    before = collect_ticks(fragmented.read())
    report = compact(fragmented, ticks_per_file=40).collect()
    assert collect_ticks(fragmented.read()) == before
    assert sum(row.ticks for row in report) == len(before)
    assert all(1 <= row.files_after <= row.files_before for row in report)
    assert sum(row.files_after for row in report) < sum(
        row.files_before for row in report
    )
    assert max(row.files_after for row in report if row.market_id == "hot") > 1

    files = sorted(
        Path(file.removeprefix("file://")) for file in fragmented.read().inputFiles()
    )
    stored_keys = [
        row
        for file in files
        for row in zip(*pq.read_table(file, columns=TICK_KEY).to_pydict().values())
    ]
    for market_keys in group_rows(stored_keys, lambda row: row[0]).values():
        assert market_keys == sorted(market_keys)


def test_compaction_rewrites_only_months_with_new_ticks(spark, fragmented):
    compact(fragmented)
    january_parts = {
        part for part in fragmented.snapshot().parts if part.month == "2025-01-01"
    }
    fragmented.insert_absent(
        make_ticks(spark, [("hot", new_york_ms("2025-02-02 00:01"), 1)])
    )
    report = compact(fragmented)
    assert january_parts <= set(fragmented.snapshot().parts)
    assert collect_rows(
        report.filter(col("market_id") == "hot"), "files_before", "files_after"
    ) == [(1, 1), (2, 1)]


def test_interrupted_compaction_preserves_data_and_completes_on_retry(fragmented):
    before = collect_ticks(fragmented.read())
    with stopped_at(fragmented, "publish"):
        compact(fragmented)
    assert collect_ticks(fragmented.read()) == before
    assert {row.files_after for row in compact(fragmented).collect()} == {1}
    assert collect_ticks(fragmented.read()) == before


def test_compaction_skips_month_rewritten_by_concurrent_stream(
    spark, fragmented, monkeypatch
):
    stream_table = TickTable(spark, fragmented.root.path)
    original_write_parts = fragmented.write_parts
    live_tick = ("hot", new_york_ms("2025-02-02 00:01"), 1)
    expected = sorted([*collect_ticks(fragmented.read()), live_tick])

    def write_parts_after_stream_merge(rows):
        stream_table.insert_absent(make_ticks(spark, [live_tick]))
        stream_table.merging.join()
        return original_write_parts(rows)

    monkeypatch.setattr(table_module, "SMALL_PARTS_PER_MONTH", 4)
    monkeypatch.setattr(fragmented, "write_parts", write_parts_after_stream_merge)
    compact(fragmented)
    assert collect_ticks(fragmented.read()) == expected
    assert [part.month for part in fragmented.snapshot().parts if part.compacted] == [
        "2025-01-01"
    ]


def test_unused_folders_cover_exactly_the_unreferenced_files(fragmented):
    compact(fragmented)
    unused = tuple(fragmented.unused_folders())
    active_files = [
        file
        for file in Path(fragmented.root.path).rglob("*.parquet")
        if not str(file).startswith(unused)
    ]
    assert arrow_to_rows(
        pq.read_table(active_files, partitioning=None)
    ) == collect_ticks(fragmented.read())


def test_broadcast_if_small_respects_row_limit(spark):
    lookups = [broadcast_if_small(spark.range(size), max_rows=10) for size in (10, 11)]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans = [
            get_physical_plan(spark.range(50).join(lookup, "id")) for lookup in lookups
        ]
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared/"}
            )
        )
        == "/shared"
    )
