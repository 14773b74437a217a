"""Registry of plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import (
    analysis,
    bars,
    feed,
    learning,
    live,
    maintenance,
    quality,
    series,
    ticks,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    name: function
    for module in (
        bars,
        ticks,
        feed,
        maintenance,
        live,
        quality,
        series,
        analysis,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def expected_sql(name: str) -> str | None:
    """Return the plan's DuckDB reference query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(PLANS[name]), f"{name.upper()}_SQL", None)
