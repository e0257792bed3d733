"""The core rollups: events to daily counts, and daily counts to weekly reports.

Events are grouped by ``day``, the date of their source file, regardless of event time.
Emails are matched exactly, and null emails form their own group. Every rollup starts with a
partial aggregate, so even a heavily skewed email reaches the shuffle as one row per task.
"""

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from tallyweek.functions.counts import count_actions, is_known_action, sum_counts
from tallyweek.functions.dates import (
    DAYS_PER_WEEK,
    DateLike,
    source_days_for_targets,
    in_window,
    is_in_dates,
)
from tallyweek.functions.text import normalize_action, normalize_email
from tallyweek.functions.times import event_day
from tallyweek.schemas import ACTIONS, COUNT_COLUMNS, DAILY_COUNTS


def daily_rollup(events: DataFrame, *, drop_null_emails: bool = False) -> DataFrame:
    """Count each of the four actions per day and email."""
    if drop_null_emails:
        events = events.filter(col("email").isNotNull())
    return events.groupBy("day", "email").agg(*count_actions())


def build_daily_counts_long(events: DataFrame) -> DataFrame:
    """Return the event count ``n`` per day, email and observed action, in long format."""
    return events.groupBy("day", "email", "action").agg(count("*").alias("n"))


def pivot_counts(long_counts: DataFrame) -> DataFrame:
    """Pivot long-format counts into the daily rollup, filling missing actions with 0."""
    wide_counts = (
        long_counts.groupBy("day", "email").pivot("action", list(ACTIONS)).sum("n")
    )
    counts = (
        coalesce(action, lit(0)).alias(column)
        for action, column in zip(ACTIONS, COUNT_COLUMNS)
    )
    return wide_counts.select("day", "email", *counts)


def build_event_time_daily_rollup(events: DataFrame) -> DataFrame:
    """Build the daily rollup by event time; ``moved_rows`` counts events from another day's file."""
    return (
        events.withColumn("event_day", event_day())
        .groupBy("event_day", "email")
        .agg(
            *count_actions(),
            count_if(col("event_day") != col("day")).alias("moved_rows"),
        )
    )


def build_deduplicated_daily_rollup(events: DataFrame) -> DataFrame:
    """Build the daily rollup, counting each event once on the first day it arrived.

    Events are deduplicated by email, action and timestamp. Rows with a null timestamp cannot be
    identified as duplicates, so they are all counted.
    """
    is_time_null = col("dt").isNull()
    deduplicated = events.groupBy(
        "dt", "email", "action", when(is_time_null, col("day"))
    ).agg(F.min("day").alias("day"), count("*").alias("copies"))
    return consolidate(
        events_to_counts(
            deduplicated, weight=when(is_time_null, col("copies")).otherwise(1)
        )
    )


def events_to_counts(events: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Convert each event to its own daily counts row, for operators that aggregate downstream."""
    action = col("action")
    zero = lit(0).cast("long")
    counts = (when(action == name, weight).otherwise(zero) for name in ACTIONS)
    return events.select("day", "email", *counts).toDF(*DAILY_COUNTS.names)


def consolidate(daily: DataFrame) -> DataFrame:
    """Sum partial counts from separate collectors into one row per day and email."""
    return daily.groupBy("day", "email").agg(*sum_counts())


def union_daily_counts(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union daily counts from several sources by column name, ignoring extra columns."""
    return reduce(DataFrame.unionByName, (df.select(*DAILY_COUNTS.names) for df in dfs))


def build_weekly_rollup(daily: DataFrame, target: DateLike) -> DataFrame:
    """Sum the four action counts per email over the seven days before the target."""
    return daily.filter(in_window(target)).groupBy("email").agg(*sum_counts())


def build_weekly_rollup_from_events(events: DataFrame, target: DateLike) -> DataFrame:
    """Build the weekly report directly from events, skipping the daily rollup."""
    return events.filter(in_window(target)).groupBy("email").agg(*count_actions())


def build_weekly_rollups(
    daily: DataFrame, targets: Iterable[date] | None = None
) -> DataFrame:
    """Build weekly reports for the given targets, or by default for every target that has data.

    Daily rows are shuffled once, before being expanded to seven reports. Partitioning by email is
    balanced as long as each email has one row per day; call ``consolidate`` first if it may have more.
    """
    target_filter = lit(True)
    if targets is not None:
        targets = list(targets)
        target_filter = is_in_dates("target_date", targets)
        daily = daily.filter(is_in_dates("day", source_days_for_targets(targets)))
    return (
        _build_weekly_count_intervals(daily)
        .withColumn("offset", explode(sequence(lit(0), col("targets") - 1)))
        .select(
            date_add("first_target", col("offset")).alias("target_date"),
            "email",
            *COUNT_COLUMNS,
        )
        .filter(target_filter)
    )


def _build_weekly_count_intervals(daily: DataFrame) -> DataFrame:
    """Return each email's weekly counts as intervals, valid for ``targets`` days starting at ``first_target``.

    Each daily row emits a positive delta on the next date and a negative delta seven days after that.
    Running sums of the deltas give the counts, which stay constant until the email's next delta.
    """
    sign = col("sign")
    deltas = (
        daily.repartition("email")
        .withColumn("sign", explode(lit([1, -1])))
        .withColumn(
            "first_target",
            date_add("day", when(sign > 0, 1).otherwise(1 + DAYS_PER_WEEK)),
        )
    )
    email_window = Window.partitionBy("email").orderBy("first_target")
    running_window = email_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    intervals = deltas.select(
        "email",
        "first_target",
        datediff(lead("first_target").over(email_window), "first_target").alias(
            "targets"
        ),
        F.sum(sign).over(running_window).alias("rows"),
        *(
            F.sum(sign * col(column)).over(running_window).alias(column)
            for column in COUNT_COLUMNS
        ),
    )
    return intervals.filter((col("rows") > 0) & (col("targets") > 0))


def build_normalized_weekly_rollup(events: DataFrame, target: DateLike) -> DataFrame:
    """Build the weekly report ignoring case and padding; ``spellings`` counts the merged email variants.

    Emails are normalized after aggregation, once per variant instead of once per event.
    """
    action = when(is_known_action(), col("action")).otherwise(
        normalize_action(col("action"))
    )
    return (
        build_weekly_rollup_from_events(events.withColumn("action", action), target)
        .withColumnRenamed("email", "spelling")
        .groupBy(normalize_email(col("spelling")).alias("email"))
        .agg(*sum_counts(), count("spelling").alias("spellings"))
    )
