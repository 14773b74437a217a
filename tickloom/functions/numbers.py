"""Exact conversions between text, floating point, cents and the stored price type."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, log, when

from tickloom.schemas import PRICE

_NUMBER_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient as a bigint, truncated towards zero."""
    return call_function("div", dividend, lit(divisor))


def _parse_decimal(text: Column, decimal_type: str) -> Column:
    # A decimal cast expands the exponent digit by digit, so "1e-999999999" would stall or fail
    # the task even with try_cast. Check the magnitude first to handle extreme exponents.
    magnitude = F.abs(text.try_cast("double"))
    safe_text = (
        when(~text.contains("e") & ~text.contains("E"), text)
        .when(magnitude < 1e-9, lit("0"))
        .when(magnitude < 1e30, text)
    )
    return when(text.rlike(_NUMBER_PATTERN), safe_text.try_cast(decimal_type))


def parse_price(text: Column | str) -> Column:
    """Parse a price, rounding to cents with ties away from zero. Return null if invalid or out of range."""
    return _parse_decimal(as_column(text), PRICE)


def parse_bigint(text: Column | str) -> Column:
    """Parse a number as a bigint, rounding ties away from zero. Return null if invalid or out of range."""
    return _parse_decimal(as_column(text), "decimal(19,0)").try_cast("bigint")


def to_cents(price: Column | str) -> Column:
    return (as_column(price) * 100).cast("bigint")


def from_cents(cents: Column | str) -> Column:
    return (as_column(cents).cast("decimal(18,0)") * lit(Decimal("0.01"))).cast(PRICE)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, since decimal division would limit the result to a fixed scale."""
    return as_column(numerator).cast("double") / as_column(denominator).cast("double")


def log_return(price: Column | str, previous_price: Column | str) -> Column:
    return log(ratio(price, previous_price))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
