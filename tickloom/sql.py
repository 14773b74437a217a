"""Expose OHLC bars to Spark SQL."""

from pyspark.sql import DataFrame

from tickloom.functions.clock import NEW_YORK
from tickloom.operators.bars import calendar_bars
from tickloom.schemas import BARS


def register_bars(
    ticks: DataFrame, name: str = "ohlc_all_periods", zone: str = NEW_YORK
) -> DataFrame:
    """Register the calendar bars of ``ticks`` in the session as ``name``, and return them.

    Creates both a temporary view and a table function with the optional arguments ``market`` and ``period``::

        SELECT * FROM ohlc_all_periods
        SELECT * FROM ohlc_all_periods(period => 'WEEKLY')
    """
    if not name.isidentifier():
        raise ValueError(f"{name!r} is not a plain SQL name")
    bars = calendar_bars(ticks, zone=zone)
    bars.createOrReplaceTempView(name)
    ticks.sparkSession.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(market STRING DEFAULT NULL, period STRING DEFAULT NULL)
        RETURNS TABLE ({BARS})
        RETURN SELECT * FROM {name}
        WHERE (market IS NULL OR market_id = market) AND (period IS NULL OR period_type = period)
        """)
    return bars
