"""Showing a few rows in the log."""

import logging
import textwrap

from pyspark.sql import DataFrame

_LINE_WIDTH = 400


def log_rows(log: logging.Logger, title: str, rows: DataFrame, limit: int = 20) -> None:
    """Log the first rows of a frame. No job runs if the log would drop the message."""
    if log.isEnabledFor(logging.INFO):
        lines = [
            textwrap.shorten(str(row.asDict(True)), _LINE_WIDTH)
            for row in rows.take(limit)
        ]
        log.info("%s:\n  %s", title, "\n  ".join(lines))
