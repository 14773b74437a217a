"""Decoding of the feed's JSON frames. Invalid frames are tagged with a reason and never fail the job.

Every function expects the columns ``seq``, ``market_id``, ``received_at`` and ``frame``, and all
but :func:`triage_frames` also support streaming DataFrames.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    inline,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    substring_index,
    try_subtract,
    unix_millis,
    when,
    xxhash64,
)

from tickloom.functions.clock import LATEST_MS
from tickloom.functions.numbers import parse_price, parse_bigint
from tickloom.operators.ticks import deduplicate_ticks
from tickloom.runtime import materialize

# Outcomes for frames that yield a tick and for frames that are not JSON objects.
TICK = "tick"
MALFORMED = ("bad_json", "not_object")

# About 90% of frames have exactly this form. Substring extraction is several times faster than parsing them.
_UNESCAPED_JSON_STRING = r'"[^"\\\x00-\x1f]*"'
_CANONICAL_FRAME_PATTERN = rf'\A\{{"type":"value","id":{_UNESCAPED_JSON_STRING},"value":{_UNESCAPED_JSON_STRING},"time":[1-9]\d{{0,17}}\}}\z'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
# Variants distinguish the string "5" from the number 5.
_FIELDS_SCHEMA = (
    "struct<type: string, id: variant, time: variant, value: variant, seal: string>"
)


def _quote_numbers(frame: Column) -> Column:
    """Quote numeric time and value fields, as the JSON reader would round long numbers or those with an exponent.

    Only well-formed numbers after an exact key match, escaped or not, are quoted, so the rewrite
    never changes whether a frame is valid JSON.
    """
    key_pattern = "|".join(
        "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in key)
        for key in ("time", "value")
    )
    number_pattern = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
    return regexp_replace(
        frame,
        rf'([{{,]\s*+"(?:{key_pattern})"\s*+:\s*+)({number_pattern})(?=\s*+[,}}])',
        '$1"$2"',
    )


def _digest(frame: Column) -> Column:
    return xxhash64(frame).cast("string")


def _checksum_sentinel(frame: Column) -> Column:
    return concat(lit('{"seal":'), _digest(frame), lit("}"))


def _parse_with_sentinel(frame: Column, item_type: str) -> Column:
    """Parse a frame as the first of two array items, followed by a checksum sentinel.

    Spark's JSON reader stops after one value and ignores trailing content. The sentinel holds the
    frame's hash and is only parsed as the second item if the frame is exactly one JSON value.
    """
    document = concat(
        lit('{"items":['),
        _quote_numbers(frame),
        lit(","),
        _checksum_sentinel(frame),
        lit("]}"),
    )
    return from_json(
        document, f"items array<{item_type}>, unreadable string", _STRICT_JSON_OPTIONS
    )


def _with_pushdown_barrier(
    frames: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns through a generator to block predicate pushdown, which would repeat the parsing."""
    generator = inline(array(struct(*columns)))
    return frames.withColumns(dict(columns)).select(
        "seq", "market_id", "received_at", "frame", generator
    )


def _extract_canonical_fields(frame: Column) -> dict[str, Column]:
    """Extract the fields of a canonical frame without parsing it as JSON."""

    def extract_before_quote(quote_number: int) -> Column:
        return substring_index(substring_index(frame, '"', quote_number), '"', -1)

    return {
        "frame_type": lit("value"),
        "frame_id": extract_before_quote(8),
        "time_text": substring_index(substring_index(frame, ":", -1), "}", 1),
        "value_text": extract_before_quote(12),
    }


def _classify_shape(frame: Column, parsed: Column) -> Column:
    """Classify a frame as object, not_object or bad_json, reparsing only if parsing it as an object failed.

    Spark's reader continues past an invalid field and only reports the whole record as corrupt.
    """
    is_parsed = parsed["unreadable"].isNull() & (
        get(parsed["items"], 1)["seal"] == _digest(frame)
    )
    is_json = exists(
        array(_parse_with_sentinel(frame, "string")),
        lambda reparsed: reparsed["unreadable"].isNull()
        & (get(reparsed["items"], 1) == _checksum_sentinel(frame)),
    )
    shape = when(frame.rlike(r"\A\s*\{"), "object").otherwise("not_object")
    return when(is_parsed | is_json, shape).otherwise("bad_json")


def _extract_parsed_fields(parsed: Column) -> dict[str, Column]:
    """Extract the fields of a non-canonical frame from its parsed JSON object."""
    fields = get(parsed["items"], 0)
    # An object with duplicate keys cannot become a variant; it must not be mistaken for a missing value.
    corrupt_placeholder = when(parsed["unreadable"].isNotNull(), "{}")
    return {
        "frame_type": fields["type"],
        "frame_id": when(
            schema_of_variant(fields["id"]) == "STRING", fields["id"].try_cast("string")
        ),
        "time_text": fields["time"].try_cast("string"),
        "value_text": coalesce(fields["value"].try_cast("string"), corrupt_placeholder),
    }


def decode_frames(frames: DataFrame) -> DataFrame:
    """Add each frame's ``shape`` (object, not_object or bad_json) and its top-level fields as strings."""
    frame, is_canonical, parsed, shape = map(col, ("frame", "usual", "parsed", "shape"))
    with_shape = (
        frames.withColumn("usual", frame.rlike(_CANONICAL_FRAME_PATTERN))
        .withColumn(
            "parsed", when(~is_canonical, _parse_with_sentinel(frame, _FIELDS_SCHEMA))
        )
        .withColumn(
            "shape",
            when(is_canonical, "object").otherwise(_classify_shape(frame, parsed)),
        )
    )
    canonical_fields = _extract_canonical_fields(frame)
    parsed_fields = _extract_parsed_fields(parsed)
    fields = {
        name: when(is_canonical, canonical_fields[name]).when(
            shape == "object", parsed_fields[name]
        )
        for name in canonical_fields
    }
    return _with_pushdown_barrier(with_shape, {"shape": shape, **fields})


def filter_value_updates(frames: DataFrame) -> DataFrame:
    """Return the decoded value updates for the subscribed market, including invalid ones."""
    return decode_frames(frames).filter(
        (col("frame_type") == "value") & (col("frame_id") == col("market_id"))
    )


def classify_frames(frames: DataFrame) -> DataFrame:
    """Add ``outcome`` (``tick`` or the first validation failure), plus the time and price of each tick."""
    typed = decode_frames(frames).withColumns(
        {"time": parse_bigint("time_text"), "value": parse_price("value_text")}
    )
    outcome = (
        when(col("shape") != "object", col("shape"))
        .when(~col("frame_type").eqNullSafe("value"), "other_type")
        .when(~col("frame_id").eqNullSafe(col("market_id")), "other_market")
        .when(col("time").isNull(), "bad_time")
        .when(col("value").isNull() & col("value_text").isNotNull(), "bad_value")
        .otherwise(TICK)
    )
    is_tick = col("outcome") == TICK
    return _with_pushdown_barrier(
        typed.withColumn("outcome", outcome),
        {
            "outcome": col("outcome"),
            "time_raw": when(is_tick, col("time")),
            "price": when(is_tick, col("value")),
        },
    )


def extract_ticks(classified: DataFrame) -> DataFrame:
    """Select the ticks from classified frames, including duplicates, with their arrival delay."""
    return classified.filter(col("outcome") == TICK).select(
        "seq", "market_id", "time_raw", "price", arrival_delay().alias("delay_ms")
    )


def arrival_delay() -> Column:
    """Return milliseconds from a tick's event time to its arrival, capped at the bigint maximum; null for non-ticks."""
    delay = try_subtract(unix_millis("received_at"), "time_raw")
    return when(col("time_raw").isNotNull(), coalesce(delay, lit(LATEST_MS)))


def feed_ticks(frames: DataFrame) -> DataFrame:
    return extract_ticks(classify_frames(frames))


def triage_frames(frames: DataFrame) -> DataFrame:
    """Classify a recorded feed, marking the first tick per key as ``accepted`` and duplicates as ``repeat``.

    First arrivals are joined back on ``seq``, so a heavily replayed tick does not skew the join.
    """
    classified = materialize(
        classify_frames(frames).select(
            "seq", "market_id", "outcome", "time_raw", "price"
        )
    )
    is_tick = col("outcome") == TICK
    first_arrivals = deduplicate_ticks(classified.filter(is_tick)).select(
        "seq", lit(True).alias("is_first")
    )
    outcome = (
        when(col("is_first"), "accepted")
        .when(is_tick, "repeat")
        .otherwise(col("outcome"))
    )
    return (
        classified.join(first_arrivals, "seq", "left")
        .withColumn("outcome", outcome)
        .drop("is_first")
    )
