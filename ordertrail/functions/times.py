"""Calendar and duration expressions. They assume the session time zone has been set to UTC."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, trunc, unix_micros

from ordertrail.defaults import NOW

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def timestamp_literal(text: str) -> Column:
    """Build a timestamp literal from `YYYY-MM-DD`, `YYYY-MM-DD HH:MM:SS` or `now`."""
    return lit(datetime.now(UTC) if text == NOW else text).cast("timestamp")


def month_start(time: Column | str) -> Column:
    """Return the first date of the month containing `time`."""
    return trunc(time, "month")


def week_start(time: Column | str) -> Column:
    """Return the first date (Monday) of the week containing `time`."""
    return trunc(time, "week")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from `start` to `end`, rounded down."""
    micros = micros_between(start, end)
    one_second = lit(MICROS_PER_SECOND)
    return call_function("div", micros - pmod(micros, one_second), one_second)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional days from `start` to `end`."""
    return micros_between(start, end) / MICROS_PER_DAY
