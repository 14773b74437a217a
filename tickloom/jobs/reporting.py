"""Helpers for logging job reports and raising on reported failures."""

import logging

from pyspark.sql import Column, DataFrame

_MAX_REPORTED_FAILURES = 20


class JobFailed(RuntimeError):
    """Raised when a job finishes with one or more failures."""


def log_report(log: logging.Logger, title: str, report: DataFrame) -> DataFrame:
    """Log one line per report row if INFO is enabled, and return the report unchanged."""
    if log.isEnabledFor(logging.INFO):
        for row in report.toLocalIterator():
            log.info(
                "%s: %s",
                title,
                ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
            )
    return report


def raise_on_failures(report: DataFrame, failed: Column, reason_col: str) -> None:
    """Raise ``JobFailed`` if any report row matches ``failed``, listing the first few markets and their reasons."""
    if (
        failures := report.filter(failed)
        .select("market_id", reason_col)
        .orderBy("market_id")
        .take(_MAX_REPORTED_FAILURES)
    ):
        raise JobFailed(
            "; ".join(f"{market_id}: {reason}" for market_id, reason in failures)
        )
