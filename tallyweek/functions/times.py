"""Arithmetic on event timestamps.

Event timestamps have no time zone. ``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` would interpret
them in the session time zone and shift those that fall into a daylight-saving gap, so only operations that
are independent of the time zone are used here.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    lit,
    make_dt_interval,
    to_date,
    when,
    window,
)

from tallyweek.functions.dates import DATE_PATTERN

SECOND, MINUTE, HOUR, DAY = 1, 60, 3_600, 86_400
MICROS_PER_SECOND = 1_000_000

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def strict_time(text: Column) -> Column:
    """Parse ``text`` strictly as YYYY-MM-DD HH:MM:SS, returning null if it is invalid."""
    pattern = rf"\A{DATE_PATTERN} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\z"
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def event_day() -> Column:
    """Return the event date, falling back to the source file's date if the timestamp is null."""
    return coalesce(to_date("dt"), "day")


def seconds_interval(seconds: int) -> Column:
    """Return an interval of the given number of seconds."""
    return make_dt_interval(secs=lit(seconds))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without the cast to double that ``/`` applies."""
    return call_function("div", dividend, lit(divisor))


def micros_since_origin(time_column: str) -> Column:
    """Return the microseconds elapsed since 0001-01-01 00:00:00."""
    return integer_divide(
        col(time_column) - expr(_ORIGIN), expr("INTERVAL 1 MICROSECOND")
    )


def tumbling_window_start(time_column: str, window_seconds: int) -> Column:
    """Return the start of the clock-aligned window, ``window_seconds`` long, that contains the timestamp.

    This uses Spark's tumbling window: only one is allowed per projection, and it drops rows with a null timestamp.
    """
    return window(time_column, f"{window_seconds} seconds")["start"]
