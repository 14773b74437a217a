"""DuckDB SQL fragments shared by the queries that compute the plans' expected results."""


def wall_clock(time_col: str = "time_raw", zone: str = "'America/New_York'") -> str:
    return f"timezone({zone}, timezone('UTC', epoch_ms({time_col})))"


def floor_to(time_col: str, interval: int | str) -> str:
    return f"({time_col} - ({time_col} % {interval} + {interval}) % {interval})"


def ohlc(order_by: str) -> str:
    return f"""first(price ORDER BY {order_by}) AS open, max(price) AS high, min(price) AS low,
        last(price ORDER BY {order_by}) AS close"""


WALL_CLOCK = wall_clock()
WALL_ORDER = f"{WALL_CLOCK}, time_raw"
LOCAL_DATE = f"CAST({WALL_CLOCK} AS DATE)"
LOCAL_MONTH = f"CAST(date_trunc('month', {WALL_CLOCK}) AS DATE)"

PRICED_TICKS = "(SELECT * FROM local_ticks WHERE price IS NOT NULL)"
POSITIVE_TICKS = "(SELECT * FROM local_ticks WHERE price > 0)"


def daily_bars(ticks: str) -> str:
    return f"""(SELECT market_id, {LOCAL_DATE} AS period_date, {ohlc(WALL_ORDER)}, count(*) AS ticks
        FROM {ticks} GROUP BY 1, 2)"""


def calendar_bars(ticks: str) -> str:
    return f"""(
    SELECT market_id, CAST(date_trunc(unit, {WALL_CLOCK}) AS DATE) AS period_date, period_type, {ohlc(WALL_ORDER)}
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS unit, unnest(['DAILY', 'WEEKLY', 'MONTHLY']) AS period_type
          FROM {ticks})
    GROUP BY 1, 2, 3)"""


def upserted_bars(stored: str, incoming: str) -> str:
    return f"""
    SELECT market_id, period_date, period_type,
        if(s.market_id IS NULL, f.open, s.open) AS open, if(f.market_id IS NULL, s.high, f.high) AS high,
        if(f.market_id IS NULL, s.low, f.low) AS low, if(f.market_id IS NULL, s.close, f.close) AS close
    FROM {stored} s FULL JOIN {incoming} f USING (market_id, period_date, period_type)"""


def merged_ticks(stored: str, incoming: str) -> str:
    return f"""(
    SELECT market_id, time_raw, price FROM {stored}
    UNION ALL
    SELECT market_id, time_raw, price FROM {incoming} i ANTI JOIN {stored} s USING (market_id, time_raw))"""


def with_wall_clock(ticks: str) -> str:
    return f"SELECT market_id, time_raw, price, {WALL_CLOCK} AS time_est FROM {ticks}"


NORMALIZED_ARCHIVE = """(
    SELECT market_id, time_raw, cents AS price,
        CASE WHEN time_raw IS NULL THEN 'null_time'
             WHEN cents IS NULL AND NOT isnan(raw) THEN 'bad_price' ELSE 'ok' END AS status
    FROM (SELECT market_id, time_raw, price AS raw, try_cast(CAST(price AS VARCHAR) AS DECIMAL(18, 2)) AS cents
          FROM archive_ticks))"""

DECODED_FRAMES = """(
    SELECT seq, market_id, received_at, shape, object ->> 'type' AS frame_type,
        if(json_type(object, 'id') = 'VARCHAR', object ->> 'id', NULL) AS frame_id,
        object ->> 'time' AS time_text, object ->> 'value' AS value_text
    FROM (SELECT *,
              CASE WHEN frame IS NULL OR NOT json_valid(frame) THEN 'bad_json'
                   WHEN json_type(frame) = 'OBJECT' THEN 'object' ELSE 'not_object' END AS shape,
              if(shape = 'object', frame, NULL) AS object
          FROM feed_frames))"""


def parse_decimal(expr: str, decimal_type: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS {decimal_type}), NULL)"


CLASSIFIED_FRAMES = f"""(
    SELECT seq, market_id, epoch_ms(received_at) AS arrival_ms,
        CASE WHEN shape <> 'object' THEN shape
             WHEN frame_type IS DISTINCT FROM 'value' THEN 'other_type'
             WHEN frame_id IS DISTINCT FROM market_id THEN 'other_market'
             WHEN whole IS NULL THEN 'bad_time'
             WHEN cents IS NULL AND value_text IS NOT NULL THEN 'bad_value' ELSE 'tick' END AS outcome,
        if(outcome = 'tick', whole, NULL) AS time_raw, if(outcome = 'tick', cents, NULL) AS price
    FROM (SELECT *, try_cast({parse_decimal("time_text", "DECIMAL(38, 0)")} AS BIGINT) AS whole,
              {parse_decimal("value_text", "DECIMAL(18, 2)")} AS cents
          FROM {DECODED_FRAMES}))"""

FEED_TICKS = f"(SELECT * FROM {CLASSIFIED_FRAMES} WHERE outcome = 'tick')"
QUALIFY_FIRST_PER_KEY = (
    "QUALIFY row_number() OVER (PARTITION BY market_id, time_raw ORDER BY seq) = 1"
)
DEDUPLICATED_FEED_TICKS = f"(SELECT * FROM {FEED_TICKS} {QUALIFY_FIRST_PER_KEY})"


def _parse_day(expr: str) -> str:
    return rf"""CASE WHEN lower({expr}) = 'today' THEN today
        WHEN regexp_full_match({expr}, '\d{{4}}-\d\d?-\d\d?') THEN try_cast({expr} AS DATE) END"""


VALID_REQUEST_RANGES = rf"""(
    WITH items AS (
        SELECT request_id, CAST(timezone('America/New_York', requested_at) AS DATE) AS today,
            unnest(string_split(coalesce(nullif(days_input, ''), 'today'), ',')) AS item
        FROM sync_requests),
    ends AS (
        SELECT *, regexp_split_to_array(regexp_replace(item, '^\s+|\s+$', '', 'g'), '\s*:\s*') AS ends
        FROM items WHERE regexp_matches(item, '\S'))
    SELECT request_id, {_parse_day("ends[1]")} AS first_day, {_parse_day("ends[-1]")} AS last_day
    FROM ends
    QUALIFY bool_and(coalesce(len(ends) <= 2 AND first_day <= last_day + 1, false)) OVER (PARTITION BY request_id))"""

REQUESTED_TICKS = f"""(
    SELECT DISTINCT request_id, market_id, time_raw, price
    FROM remote_ticks JOIN {VALID_REQUEST_RANGES} ON {LOCAL_DATE} BETWEEN first_day AND last_day)"""
SELECTED_TICKS = f"(SELECT DISTINCT market_id, time_raw, price FROM {REQUESTED_TICKS})"

HISTORY_BARS = rf"""(
    WITH split AS (
        SELECT market_id, line_no, upper(replace(file_name, '.csv', '')) AS period_type,
            [regexp_replace(field, '^"(.*)"$', '\1') FOR field IN string_split(line, ',')] AS fields
        FROM bar_history_lines WHERE file_name IN ('daily.csv', 'weekly.csv', 'monthly.csv')),
    typed AS (
        SELECT *,
            if(regexp_full_match(fields[1], '\d{{4}}-\d\d-\d\d'), try_cast(fields[1] AS DATE), NULL) AS period_date,
            [{parse_decimal("field", "DECIMAL(18, 2)")} FOR field IN fields] AS prices
        FROM split WHERE len(fields) = 5)
    SELECT market_id, period_date, period_type,
        prices[2] AS open, prices[3] AS high, prices[4] AS low, prices[5] AS close
    FROM typed
    WHERE period_date IS NOT NULL AND list_bool_and([fields[i] = '' OR prices[i] IS NOT NULL FOR i IN [2, 3, 4, 5]])
    QUALIFY row_number() OVER (PARTITION BY market_id, period_date, period_type ORDER BY line_no) = 1)"""

DAILY_RETURNS = f"""(
    WITH closes AS {daily_bars(POSITIVE_TICKS)}
    SELECT c.market_id, c.period_date, ln(CAST(c.close AS DOUBLE) / CAST(p.close AS DOUBLE)) AS value
    FROM closes c JOIN closes p ON p.market_id = c.market_id AND p.period_date = c.period_date - 1)"""
