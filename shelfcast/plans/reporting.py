"""Helpers for logging job summaries and quarantining rows."""

import logging

from pyspark.sql import DataFrame

from shelfcast.sources.stored import store

log = logging.getLogger("shelfcast")


def log_summary(title: str, summary: DataFrame) -> None:
    """Collect `summary` and log one line per row. Its size must not grow with the input data."""
    for row in sorted(summary.collect(), key=str):
        log.info(
            "%s: %s", title, ", ".join(f"{k}={v}" for k, v in row.asDict().items())
        )


def quarantine_rows(df: DataFrame, path: str, description: str) -> None:
    """Write rows to `path` for review and log a warning if there are any."""
    if n_rows := store(df, path).count():
        log.warning("%d %s, listed in %s", n_rows, description, path)
