import json
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from tests.support import to_utc_datetime, money, collect_rows
from tickloom.operators.frames import classify_frames, triage_frames
from tickloom.runtime import settings_frame
from tickloom.schemas import FRAMES_SCHEMA
from tickloom.sources.feed import frames_from_kafka

FRAME_PREFIX = '{"type":"value","id":"7"'

# Synthetic frames for market "7" in arrival order; many are deliberately malformed.
CLASSIFICATION_CASES = [
    (FRAME_PREFIX + ',"value":"1.005","time":1}', "accepted", 1, "1.01"),
    (FRAME_PREFIX + ',"time":"2","value":42000.125,"x":0}', "accepted", 2, "42000.13"),
    (FRAME_PREFIX + ',"time":3}', "accepted", 3, None),
    (FRAME_PREFIX + ',"value":"9","time":3}', "repeat", 3, "9"),
    (FRAME_PREFIX + ',"value":null,"time":3.5}', "accepted", 4, None),
    (
        FRAME_PREFIX + ',"value":9999999999999999.99,"time":5e0}',
        "accepted",
        5,
        "9999999999999999.99",
    ),
    (FRAME_PREFIX + ',"value":1,"value":2,"time":6}', "accepted", 6, "2"),
    (
        FRAME_PREFIX + ',"Value":1,"time":9223372036854775807}',
        "accepted",
        2**63 - 1,
        None,
    ),
    (
        ' \n{"meta":{"time":0},"\\u0074ype":"value","id":"\\u0037","time":-8}\r\n',
        "accepted",
        -8,
        None,
    ),
    (FRAME_PREFIX + ',"pad":"' + "x" * 60_000 + '","time":9}', "accepted", 9, None),
    (FRAME_PREFIX + ',"seal":"not ours","time":13}', "accepted", 13, None),
    (FRAME_PREFIX + ',"value":"9"}', "bad_time"),
    (FRAME_PREFIX + ',"value":"n/a","time":null}', "bad_time"),
    (FRAME_PREFIX + ',"value":"9","time":9223372036854775808}', "bad_time"),
    (FRAME_PREFIX + ',"value":"9","time":[1]}', "bad_time"),
    (FRAME_PREFIX + ',"value":"","time":10}', "bad_value"),
    (FRAME_PREFIX + ',"value":"NaN","time":10}', "bad_value"),
    (FRAME_PREFIX + ',"value":"1e2147483647","time":10}', "bad_value"),
    (FRAME_PREFIX + ',"value":"10000000000000000","time":10}', "bad_value"),
    (FRAME_PREFIX + ',"value":true,"time":10}', "bad_value"),
    (FRAME_PREFIX + ',"value":{"a":1,"a":2},"time":10}', "bad_value"),
    ('{"type":"value","id":7,"value":"1","time":11}', "other_market"),
    ('{"type":"value","id":"7 ","value":"1","time":11}', "other_market"),
    ('{"type":"value","time":11}', "other_market"),
    ('{"type":"Value","id":"7","time":11}', "other_type"),
    ('{"seal":"not ours"}', "other_type"),
    ("{}", "other_type"),
    ("[" + FRAME_PREFIX + ',"time":12}]', "not_object"),
    ("null", "not_object"),
    ('"text"', "not_object"),
    (" 12 ", "not_object"),
    (FRAME_PREFIX + ',"value":"1","time":12}{}', "bad_json"),
    (FRAME_PREFIX + ',"value":"1","time":12},{}', "bad_json"),
    (FRAME_PREFIX + ',"value":"1","time":12}]}', "bad_json"),
    (FRAME_PREFIX + ',"value":"1","time":012}', "bad_json"),
    (FRAME_PREFIX + ',"value":NaN,"time":12}', "bad_json"),
    (FRAME_PREFIX + ',"value":"1\t","time":12}', "bad_json"),
    (FRAME_PREFIX + ',"time":12,}', "bad_json"),
    (FRAME_PREFIX, "bad_json"),
    ("{'type':'value'}", "bad_json"),
    ("1 2", "bad_json"),
    ("", "bad_json"),
    (None, "bad_json"),
]


def test_triage_assigns_expected_outcome_to_each_frame(spark):
    frames = settings_frame(
        spark,
        [
            (seq, "7", to_utc_datetime(0), case[0])
            for seq, case in enumerate(CLASSIFICATION_CASES)
        ],
        FRAMES_SCHEMA,
    )
    for (frame, outcome, *tick), row in zip(
        CLASSIFICATION_CASES, collect_rows(triage_frames(frames)), strict=True
    ):
        time, price = tick or (None, None)
        assert row[2:] == (outcome, time, money(price)), frame


def test_quoted_and_unquoted_numbers_parse_without_precision_loss(spark):
    numbers = [
        ("value", "1.234567890123456789e15", (1, money("1234567890123456.79"))),
        ("value", "1.00499999999999999e0", (1, money("1.00"))),
        ("va\\u006Cue", "9.99999999999999999e15", (1, money("9999999999999999.99"))),
        ("value", "1.004" + "9" * 60, (1, money("1.00"))),
        ("time", "1.7414758765054999e12", (1741475876505, None)),
        ("time", "9.223372036854775807e18", (2**63 - 1, None)),
    ]
    cases = [
        (f'{FRAME_PREFIX},"time":1, "{key}" : {quote}{text}{quote} }}', tick)
        for key, text, tick in numbers
        for quote in ("", '"')
    ]
    frames = settings_frame(
        spark,
        [(seq, "7", to_utc_datetime(0), frame) for seq, (frame, _) in enumerate(cases)],
        FRAMES_SCHEMA,
    )
    decoded = collect_rows(classify_frames(frames), "seq", "time_raw", "price")
    assert [row[1:] for row in decoded] == [tick for _, tick in cases]


def refuse(constant: str) -> None:
    raise ValueError(constant)


def parse_number(value: object, precision: str, limit: int) -> Decimal | None:
    if isinstance(value, str) and re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value
    ):
        value = Decimal(value)
    if not isinstance(value, Decimal) or value.copy_abs() > limit:
        return None
    rounded = value.quantize(Decimal(precision), ROUND_HALF_UP)
    return rounded if abs(rounded) < limit else None


def reference_classify_frame(frame: str) -> tuple:
    try:
        fields = json.loads(
            frame, parse_int=Decimal, parse_float=Decimal, parse_constant=refuse
        )
    except ValueError:
        return "bad_json", None, None
    if not isinstance(fields, dict):
        return "not_object", None, None
    time = parse_number(fields.get("time"), "1", 2**63)
    price = parse_number(fields.get("value"), "0.01", 10**16)
    rejection_checks = {
        "other_type": fields.get("type") != "value",
        "other_market": fields.get("id") != "7",
        "bad_time": time is None,
        "bad_value": price is None and fields.get("value") is not None,
    }
    return next(
        ((reason, None, None) for reason, failed in rejection_checks.items() if failed),
        ("tick", time, price),
    )


def test_fuzzed_frame_classification_matches_strict_parser(spark):
    rng = random.Random(11)
    seed_frames = [
        frame for frame, *_ in CLASSIFICATION_CASES if frame and len(frame) < 200
    ]
    fuzz_tokens = [
        "",
        *'{}[]",:\\ \t\n\f\0\ufeff/e.+-019',
        "null",
        "true",
        '"time":',
        '{"a":1,"a":2}',
        "\\u00",
    ]
    frames = []
    for frame in rng.choices(seed_frames, k=20_000):
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(frame))
            frame = (
                frame[:position]
                + rng.choice(fuzz_tokens)
                + frame[position + rng.randint(0, 1) :]
            )
        frames.append(frame)

    frames_df = settings_frame(
        spark,
        [(seq, "7", to_utc_datetime(0), frame) for seq, frame in enumerate(frames)],
        FRAMES_SCHEMA,
    )
    results = collect_rows(
        classify_frames(frames_df), "frame", "outcome", "time_raw", "price"
    )
    assert [row for row in results if row[1:] != reference_classify_frame(row[0])] == []


def test_kafka_frames_preserve_offset_order_per_market(spark):
    records = [
        (b"A", b"second", 3, 8, to_utc_datetime(0)),
        (b"A", b"first", 3, 7, to_utc_datetime(1)),
        (b"B", None, 0, 7, to_utc_datetime(2)),
    ]
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    frames = collect_rows(
        frames_from_kafka(settings_frame(spark, records, schema)),
        "seq",
        "market_id",
        "frame",
    )
    assert [frame[1:] for frame in frames] == [
        ("B", None),
        ("A", "first"),
        ("A", "second"),
    ]
    assert len({frame[0] for frame in frames}) == 3
