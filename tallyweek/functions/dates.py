"""Date helpers for job arguments, report windows and column expressions."""

import re
from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    date_add,
    date_sub,
    explode,
    sequence,
    trunc,
    when,
)

DAYS_PER_WEEK = 7

# YYYY-MM-DD in ASCII digits. There is no year zero.
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

DateLike = date | str


def parse_date(value: DateLike) -> date:
    """Parse a job's date argument. Raise ValueError unless it is a date or a valid YYYY-MM-DD string."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    error = ValueError(f"{value!r} is not a real date written YYYY-MM-DD")
    if not isinstance(value, str) or not re.fullmatch(DATE_PATTERN, value):
        raise error
    try:
        return date.fromisoformat(value)
    except ValueError:
        raise error from None


def dates_between(start: date, end: date) -> list[date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def window_dates(target: DateLike, num_days: int = DAYS_PER_WEEK) -> list[date]:
    """Return the days in a report's window, oldest first. The target date itself is excluded."""
    target = parse_date(target)
    return dates_between(target - timedelta(num_days), target - timedelta(1))


def source_days_for_targets(targets: Iterable[date]) -> list[date]:
    """Return the days covered by the weekly reports for the given target dates."""
    return sorted({day for target in targets for day in window_dates(target)})


def targets_affected_by(days: Iterable[date]) -> list[date]:
    """Return the target dates whose weekly reports cover any of the given days."""
    return sorted(
        {
            day + timedelta(offset)
            for day in days
            for offset in range(1, DAYS_PER_WEEK + 1)
        }
    )


def format_dates(dates: Iterable[date]) -> str:
    """Format dates as a comma-separated string for log messages."""
    return ", ".join(map(str, dates)) or "none"


def format_date_array(dates: Column) -> Column:
    """Format an array of dates as a comma-separated string."""
    return array_join(dates.cast("array<string>"), ", ")


def strict_date(text: Column) -> Column:
    """Parse ``text`` strictly as YYYY-MM-DD, returning null if it is invalid."""
    return when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def in_window(target: DateLike, num_days: int = DAYS_PER_WEEK) -> Column:
    """Return whether ``day`` is in the ``num_days`` days before the target. Prunes partitions and row groups."""
    days = window_dates(target, num_days)
    return col("day").between(days[0], days[-1])


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Return whether a date column matches one of the given dates. Contiguous dates become a range predicate."""
    dates = sorted(set(dates))
    if dates and (dates[-1] - dates[0]).days < len(dates):
        return col(column).between(dates[0], dates[-1])
    return col(column).isin(dates)


def explode_target_dates(num_days: int = DAYS_PER_WEEK) -> Column:
    """Explode into one row per target date whose window of ``num_days`` days covers ``day``."""
    return explode(
        array(*(date_add("day", offset) for offset in range(1, num_days + 1)))
    )


def explode_window_days(target_column: str) -> Column:
    """Explode into one row per day covered by the weekly report for the date in ``target_column``."""
    return explode(
        sequence(date_sub(target_column, DAYS_PER_WEEK), date_sub(target_column, 1))
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday of the day's calendar week."""
    return trunc(day, "week")


def broadcast_per_date(df: DataFrame) -> DataFrame:
    """Broadcast a DataFrame that has at most a few narrow rows per date.

    Its size grows with the number of dates (365 a year), not with the number of users or events.
    """
    return broadcast(df)
