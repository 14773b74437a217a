"""Check that plans match their DuckDB SQL, return no rows for empty input, and keep invariants at extreme timestamps."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from tests.support import assert_matches_sql, get_data_dir, side_by_side
from tickloom.operators.ticks import dated, filter_positive_prices, priced
from tickloom.plans.catalog import PLANS, expected_sql
from tickloom.sources.dataset import Dataset

CASES = [
    *(
        (dataset, name)
        for dataset in ("sample", "awkward")
        for name in PLANS
        if expected_sql(name)
    ),
    *((dataset, name) for dataset in ("empty", "extreme") for name in PLANS),
]

# A result's unique key is whichever of these columns it contains. Ranges and frames use range_id or seq alone.
KEY_COLUMNS = """
    market_id market_a market_b export_name request_id time_raw first_time_raw period_date period_type time_zone
    local_date local_month month_label first_day day_of_week hour_of_day width_minutes width_hours factor_no
    start_ms minute_ms hour_ms grid_ms first_ms last_before_ms""".split()
PLANS_WITHOUT_KEY = {"archive_normalize", "archive_key_check"}

# Plan name -> (tick count expression, filter selecting the local ticks that the summed counts must match).
TICK_COUNTS = {
    "ohlc_intraday": ("if(width_minutes = 5, ticks, 0)", lambda ticks: ticks),
    "ohlc_by_time_zone": ("if(time_zone = 'Europe/London', ticks, 0)", dated),
    "daily_coverage": ("ticks", dated),
    "replica_reconcile": ("only_local + same_price + other_price", dated),
    "undated_ticks": ("ticks - undated", dated),
    "price_quantiles_approx": ("priced_ticks", lambda ticks: dated(priced(ticks))),
    "price_range_bars": ("ticks", lambda ticks: dated(filter_positive_prices(ticks))),
    "hour_of_week_profile": (
        "ticks",
        lambda ticks: dated(filter_positive_prices(ticks)),
    ),
    "tick_decayed_average": ("1", priced),
    **dict.fromkeys(
        ["tick_time_order", "trailing_minute_stats", "tick_anomaly_scores"],
        ("1", lambda ticks: ticks),
    ),
}


def assert_plan_invariants(name: str, result: DataFrame, ticks: DataFrame) -> None:
    """Assert that all columns evaluate, the key is unique and non-null, and tick counts reconcile with the input."""
    columns = {"market_id"} if name == "market_inventory" else set(result.columns)
    key_cols = columns & {"range_id", "seq"} or columns & set(KEY_COLUMNS)
    count_expr, tick_filter = TICK_COUNTS.get(name, ("0", None))
    max_row_hash = F.max(F.hash(*result.columns))
    row_count, key_count, tick_count, _ = result.agg(
        count("*"), count_distinct(*key_cols), F.sum(expr(count_expr)), max_row_hash
    ).first()
    assert name in PLANS_WITHOUT_KEY or key_count == row_count
    assert tick_filter is None or tick_count == tick_filter(ticks).count()


@pytest.fixture(scope="module")
def plan_checks(request, spark, awkward_folder, empty_folder, extreme_folder):
    data_dirs = {"sample": get_data_dir("sf0.001"), "awkward": awkward_folder}

    def check_plan(case):
        dataset, name = case
        if dataset == "empty":
            assert PLANS[name](spark, empty_folder).collect() == []
        elif dataset == "extreme":
            assert_plan_invariants(
                name,
                PLANS[name](spark, extreme_folder),
                Dataset(spark, extreme_folder)["local_ticks"],
            )
        else:
            assert_matches_sql(
                PLANS[name](spark, data_dirs[dataset]),
                expected_sql(name),
                data_dirs[dataset],
            )

    with side_by_side(request, check_plan) as futures:
        yield futures


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_plan(plan_checks, case):
    plan_checks[case].result()
