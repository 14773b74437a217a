"""Schemas and key columns of the tables that the library reads and writes."""

PRICE = "decimal(18,2)"

TICK_KEY = ["market_id", "time_raw"]
# A sort-merge join is fastest when the highest-cardinality key column comes first.
TICK_JOIN_KEY = ["time_raw", "market_id"]
TICK_COLUMNS = [*TICK_KEY, "price"]
TICKS_SCHEMA = f"market_id string, time_raw bigint, price {PRICE}"

BAR_KEY = ["market_id", "period_date", "period_type"]
BAR_PRICES = ["open", "high", "low", "close"]
BAR_COLUMNS = [*BAR_KEY, *BAR_PRICES]
OHLC_SCHEMA = f"open {PRICE}, high {PRICE}, low {PRICE}, close {PRICE}"
BARS = f"market_id string, period_date date, period_type string, {OHLC_SCHEMA}"

ARCHIVE_FILES_SCHEMA = "file_id bigint, parquet_file string, content binary"
EXPORTED_TICKS_SCHEMA = f"time_raw bigint, price {PRICE}"
FRAMES_SCHEMA = "seq bigint, market_id string, received_at timestamp, frame string"
HISTORY_LINES_SCHEMA = "market_id string, file_name string, line_no bigint, line string"
MARKETS_SCHEMA = (
    "market_id string, table_name string, parquet_file string, run_aggregation string"
)
SYNC_REQUESTS_SCHEMA = "request_id bigint, requested_at timestamp, days_input string"
TIME_RANGES_SCHEMA = "range_id bigint, market_id string, start_ms bigint, end_ms bigint"
