"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from tests.support import get_data_dir, get_physical_plan
from tickloom.analytics.smoothing import compute_trailing_stats
from tickloom.plans.catalog import PLANS

PRE_AGGREGATED_PLANS = [
    "ohlc_all_periods",
    "ohlc_by_time_zone",
    "market_inventory",
    "widest_hours",
]
BLOCK_SORTED_PLANS = [
    "tick_time_order",
    "time_range_filter",
    "price_as_of",
    "price_spikes",
    "frozen_price_runs",
    "daily_time_weighted_price",
    "trailing_minute_stats",
    "cross_rate_bars",
]


def explain_plan(spark, name: str) -> str:
    return get_physical_plan(PLANS[name](spark, get_data_dir("sf0.001")))


def test_ohlc_all_periods_uses_single_scan_and_hash_aggregation(spark):
    plan = explain_plan(spark, "ohlc_all_periods")
    assert (
        plan.count("FileScan"),
        plan.count("Exchange"),
        plan.count("SortAggregate"),
    ) == (1, 2, 0)


@pytest.mark.parametrize("name", PRE_AGGREGATED_PLANS)
def test_ticks_are_partially_aggregated_before_shuffle(spark, name):
    plan_above_scan = explain_plan(spark, name).split("local_ticks")[0]
    assert "partial_" in plan_above_scan.rsplit("Exchange", 1)[1]


@pytest.mark.parametrize("name", BLOCK_SORTED_PLANS)
def test_ticks_are_only_shuffled_by_time_block_and_stay_in_the_jvm(spark, name):
    plan = explain_plan(spark, name)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition", plan
    )
    for plan_above_scan in plan.split("local_ticks")[:-1]:
        _, exchange, first_shuffle = plan_above_scan.rpartition("- Exchange")
        assert (
            not exchange
            or "partial_" in first_shuffle
            or re.match(r" hashpartitioning\([^)]*block#", first_shuffle)
        )


@pytest.mark.parametrize("count", [50_000_000, 500_000_000])
def test_trailing_stats_partition_count_scales_with_input_size(spark, count):
    ticks = spark.range(count).selectExpr(
        "'A' AS market_id", "id AS time_raw", "1.25 AS price"
    )
    plan = get_physical_plan(compute_trailing_stats(ticks))
    ((num_partitions, shuffle_origin),) = re.findall(
        r"Exchange hashpartitioning.*, (\d+)\), (\w+)", plan
    )
    assert count / int(num_partitions) <= 500_000
    # With any other shuffle origin, adaptive query execution would coalesce the partitions.
    assert shuffle_origin == "REPARTITION_BY_NUM"


def test_day_filter_is_pushed_down_to_scan(spark):
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(time_raw",
        explain_plan(spark, "calendar_day_filter"),
    )


@pytest.mark.parametrize("name", ["time_range_filter", "ohlc_for_ranges"])
def test_range_queries_use_single_scan_with_predicate_pushdown(
    spark, monkeypatch, name
):
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    plans.append(explain_plan(spark, name))
    (scan,) = re.findall(r"FileScan.*local_ticks.*", "\n".join(plans))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(time_raw", scan)


def test_sync_day_plan_prunes_price_column(spark):
    assert "price" not in explain_plan(spark, "sync_day_plan")


def test_filters_do_not_duplicate_json_parsing(spark):
    assert [
        explain_plan(spark, name).count("from_json")
        for name in ("feed_decode", "tick_dedup_first")
    ] == [2, 2]
