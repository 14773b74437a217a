from datetime import date, datetime

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import date_add

from tests.support import make_ticks, money, collect_rows
from tickloom.functions import clock
from tickloom.functions.clock import EARLIEST_MS, HOUR_MS, LATEST_MS, NEW_YORK
from tickloom.functions.numbers import from_cents, parse_price, parse_bigint, to_cents
from tickloom.operators.spans import TimeSpans
from tickloom.runtime import settings_frame

range_lists = st.lists(
    st.tuples(st.integers(-60, 60), st.integers(-60, 60)), max_size=12
)


def evaluate(spark, data_type, inputs, expression) -> dict:
    input_df = settings_frame(spark, [(value,) for value in inputs], f"x {data_type}")
    return dict(collect_rows(input_df.select("x", expression)))


def expand_ranges(spans) -> set[int]:
    return {time for start, end in spans for time in range(start, end)}


def test_local_time_handles_dst_and_returns_null_out_of_range(spark):
    expected = {
        1730611800000: datetime(2024, 11, 3, 1, 30),
        1730615400000: datetime(2024, 11, 3, 1, 30),
        1741503599999: datetime(2025, 3, 9, 1, 59, 59, 999000),
        1741503600000: datetime(2025, 3, 9, 3),
        -1: datetime(1969, 12, 31, 18, 59, 59, 999000),
        LATEST_MS: None,
        EARLIEST_MS: None,
        None: None,
    }
    assert (
        evaluate(spark, "bigint", expected, clock.local_time("x", NEW_YORK)) == expected
    )


def test_local_time_is_exact_at_timestamp_bounds(spark):
    max_ms = LATEST_MS // 1000
    est_offset = 5 * HOUR_MS
    lmt_offset = 17_762_000
    expected = {
        -max_ms + lmt_offset - 1: None,
        -max_ms + lmt_offset: -max_ms,
        max_ms + est_offset: max_ms,
        max_ms + est_offset + 1: None,
    }
    times = settings_frame(spark, [(time,) for time in expected], "x bigint")
    micros = (
        times.select(clock.local_time("x", NEW_YORK))
        .toArrow()[0]
        .cast("int64")
        .to_pylist()
    )
    assert micros == [local_ms and 1000 * local_ms for local_ms in expected.values()]


def test_day_length_reflects_dst_transitions(spark):
    hours = (
        clock.day_start_ms(date_add("x", 1), NEW_YORK)
        - clock.day_start_ms("x", NEW_YORK)
    ) / HOUR_MS
    expected = {date(2024, 3, 10): 23, date(2024, 6, 1): 24, date(2024, 11, 3): 25}
    assert evaluate(spark, "date", expected, hours) == expected


def test_floor_and_ceil_handle_negative_epoch_times(spark):
    assert evaluate(spark, "bigint", [-11, -10, 9], clock.floor_to("x", 10)) == {
        -11: -20,
        -10: -10,
        9: 0,
    }
    assert evaluate(spark, "bigint", [-11, -10, 9], clock.ceil_to("x", 10)) == {
        -11: -10,
        -10: -10,
        9: 10,
    }


def test_parse_price_rounds_half_up_and_returns_null_for_invalid_input(spark):
    expected = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "+.5": "0.50",
        "1.2690000e+01": "12.69",
        "9999999999999999.994": "9999999999999999.99",
        "1e-999999999": "0",
        "0e999999999": "0",
    }
    invalid = [
        "9999999999999999.995",
        "1e2147483647",
        "NaN",
        "Infinity",
        "",
        " 1",
        "1\n",
        "1d",
        "0x1",
        "1,5",
        None,
    ]
    assert evaluate(spark, "string", [*expected, *invalid], parse_price("x")) == {
        text: money(expected.get(text)) for text in [*expected, *invalid]
    }


def test_parse_bigint_rounds_half_up_and_returns_null_for_invalid_input(spark):
    expected = {
        "2.5": 3,
        "-2.5": -3,
        "1e3": 1000,
        f"{LATEST_MS}.4": LATEST_MS,
        f"{LATEST_MS}.5": None,
        "soon": None,
    }
    assert evaluate(spark, "string", expected, parse_bigint("x")) == expected


def test_cents_round_trip_is_lossless(spark):
    prices = [money("9999999999999999.99"), money("-0.01"), None]
    assert evaluate(spark, "decimal(18,2)", prices, from_cents(to_cents("x"))) == dict(
        zip(prices, prices)
    )


@given(range_lists)
def test_merged_spans_preserve_coverage_and_are_not_adjacent(bounds):
    spans = TimeSpans.of(bounds).spans
    assert expand_ranges(spans) == expand_ranges(bounds)
    assert all(previous[1] < current[0] for previous, current in zip(spans, spans[1:]))


@given(range_lists, st.integers(1, 5))
def test_coarsened_spans_respect_limit_and_cover_input(bounds, limit):
    spans = TimeSpans.of(bounds)
    assert len(spans.coarsened(limit).spans) <= limit
    assert expand_ranges(spans.coarsened(limit).spans) >= expand_ranges(bounds)


def test_span_predicate_is_exact_for_few_many_and_irregular_spans(spark):
    ticks = make_ticks(spark, [("A", time, 1) for time in range(-300, 300)])
    aligned_spans = [(start, start + 10) for start in range(-290, 290, 30)]
    for bounds in (
        [],
        [(-5, 3), (0, 9)],
        aligned_spans,
        [*aligned_spans, (295, 10**30)],
        [(-(10**30), 10**30)],
    ):
        expected = [
            (time,)
            for time in range(-300, 300)
            if any(start <= time < end for start, end in bounds)
        ]
        assert (
            collect_rows(ticks.filter(TimeSpans.of(bounds).holds()), "time_raw")
            == expected
        )
