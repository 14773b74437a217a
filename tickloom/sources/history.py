"""Read historical bars from CSV files: ``<market>/daily.csv``, ``weekly.csv`` and ``monthly.csv``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    from_csv,
    lit,
    min_by,
    monotonically_increasing_id,
    try_element_at,
    when,
)

from tickloom.functions.clock import DAILY, MONTHLY, WEEKLY
from tickloom.functions.numbers import parse_price
from tickloom.operators.series import with_running_aggregates
from tickloom.schemas import BAR_KEY, BAR_PRICES
from tickloom.sources.files import with_folder_name

# Period type by history file name; all other files are ignored.
PERIOD_TYPE_OF_FILE = {"daily.csv": DAILY, "weekly.csv": WEEKLY, "monthly.csv": MONTHLY}

LINE_COLUMNS = ["market_id", "file_name", "line_no", "line"]

_CSV_SCHEMA = "date string, open string, high string, low string, close string"
_FIELD_PATTERN = r'("[^",\r\n]*"|[^",\r\n]*)'
_FIVE_FIELDS_PATTERN = rf"\A{_FIELD_PATTERN}(,{_FIELD_PATTERN}){{4}}\z"
_HEADER_OR_BLANK_PATTERN = (
    r'\A\uFEFF?("?date"?,"?open"?,"?high"?,"?low"?,"?close"?|\s*)\z'
)
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def read_history_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files in each market's subdirectory, numbering lines independently of input splits."""
    raw_lines = spark.read.options(
        recursiveFileLookup="true", pathGlobFilter="*.csv"
    ).text(folder)
    lines = raw_lines.select(
        col("value").alias("line"),
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        lit(1).cast("bigint").alias("line_no"),
    )
    numbered = with_running_aggregates(
        with_folder_name(lines, "market_id"),
        {"line_no": F.sum("line_no")},
        ["position"],
        ["file"],
    )
    return numbered.select(*LINE_COLUMNS)


def parse_history(lines: DataFrame) -> DataFrame:
    """Parse lines into bars, setting a rejection ``reason`` on invalid ones. Headers and blank lines are dropped."""
    period_type_map = create_map(
        *(lit(value) for pair in PERIOD_TYPE_OF_FILE.items() for value in pair)
    )
    line = col("line")
    raw_date = col("fields.date")

    def is_invalid_price(price_col: str) -> Column:
        return col(price_col).isNull() & (col(f"fields.{price_col}") != "")

    reason = when(col("fields").isNull(), "bad_fields").when(
        col("period_date").isNull(), "bad_date"
    )
    for price_col in BAR_PRICES:
        reason = reason.when(is_invalid_price(price_col), f"bad_{price_col}")
    return (
        lines.filter(
            col("file_name").isin(*PERIOD_TYPE_OF_FILE)
            & ~line.rlike(_HEADER_OR_BLANK_PATTERN)
        )
        .withColumn(
            "fields",
            when(
                line.rlike(_FIVE_FIELDS_PATTERN),
                from_csv(line, _CSV_SCHEMA, {"escape": '"'}),
            ),
        )
        .withColumns(
            {
                "period_type": try_element_at(period_type_map, "file_name"),
                "period_date": when(
                    raw_date.rlike(_DATE_PATTERN), raw_date.try_cast("date")
                ),
                **{
                    price_col: parse_price(f"fields.{price_col}")
                    for price_col in BAR_PRICES
                },
            }
        )
        .withColumn("reason", reason)
        .drop("fields")
    )


def history_bars(parsed_lines: DataFrame) -> DataFrame:
    """Deduplicate parsed lines to one bar per key, keeping the first valid line."""
    first_prices = (
        min_by(price_col, "line_no").alias(price_col) for price_col in BAR_PRICES
    )
    return (
        parsed_lines.filter(col("reason").isNull()).groupBy(*BAR_KEY).agg(*first_prices)
    )
