"""Seed the bar table with historical bars that predate the tick data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.runtime import materialize
from tickloom.schemas import HISTORY_LINES_SCHEMA
from tickloom.sources.history import LINE_COLUMNS, history_bars, parse_history
from tickloom.sources.stores import BarTable
from tickloom.sources.table import Table


def rejected_lines_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, f"{HISTORY_LINES_SCHEMA}, reason string")


def import_history(lines: DataFrame, bars: BarTable, rejected: Table) -> None:
    """Insert bars with new keys from CSV history lines, leaving existing bars unchanged.

    Invalid lines are appended to ``rejected`` with a reason. Repeated imports do not duplicate them.
    """
    parsed = materialize(parse_history(lines))
    rejected.append(
        parsed.filter(col("reason").isNotNull()).join(
            rejected.read(), LINE_COLUMNS, "left_anti"
        )
    )
    bars.insert_absent(history_bars(parsed))
