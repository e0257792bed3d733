"""Data quality checks for input that is present but incomplete.

A missing day shows up in a report's coverage, but a partial day does not: the job succeeds and silently
undercounts. Each check aggregates the large table to one row per day or delivery and validates those rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_sub,
    greatest,
    lead,
    lit,
    percentile,
    sort_array,
    weekday,
    when,
)

from tallyweek.functions.counts import sum_if
from tallyweek.functions.dates import (
    broadcast_per_date,
    explode_window_days,
    format_date_array,
)
from tallyweek.operators.coverage import generate_report_dates
from tallyweek.operators.runs import DAILY, WEEKLY, get_successful_runs


def check_daily_volumes(
    daily_df: DataFrame, lookback_weeks: int = 4, min_ratio: float = 0.7
) -> DataFrame:
    """Compare each date's distinct user count with the median for the same weekday in the preceding weeks.

    The ``status`` is ``missing`` if the date has no rows, ``unknown`` if none of those weekdays has rows,
    ``low`` if the count is below ``min_ratio`` of the median, and ``ok`` otherwise. The check counts users
    rather than events, since one service account can double a day's event count.
    """
    user_counts_df = daily_df.groupBy("day").agg(
        count_distinct("email").alias("emails")
    )
    calendar_df = generate_report_dates(user_counts_df).select(
        date_sub("target_date", 1).alias("day")
    )
    lookback_window = (
        Window.partitionBy(weekday("day"))
        .orderBy("day")
        .rowsBetween(-lookback_weeks, -1)
    )
    user_count = col("emails")
    median_count = col("usual_emails")
    status = (
        when(user_count.isNull(), "missing")
        .when(median_count.isNull(), "unknown")
        .when(user_count < min_ratio * median_count, "low")
        .otherwise("ok")
    )
    return (
        calendar_df.join(broadcast_per_date(user_counts_df), "day", "left")
        .withColumn("usual_emails", percentile(user_count, 0.5).over(lookback_window))
        .select(
            "day",
            coalesce(user_count, lit(0)).alias("emails"),
            median_count,
            status.alias("status"),
        )
    )


def check_delivery_sizes(
    events_df: DataFrame,
    deliveries_df: DataFrame,
    resent_events_df: DataFrame,
    min_ratio: float = 0.8,
) -> DataFrame:
    """Compare each delivery's event count with the maximum across earlier versions of the same day.

    A delivery overwrites its whole day, so a truncated one causes data loss. The ``status`` is
    ``empty``, ``new_day`` if no earlier version had events, ``cut_short`` below ``min_ratio``, or ``ok``.
    """
    original_counts_df = events_df.groupBy("day").agg(
        count("*").alias("original_events")
    )
    delivery_counts_df = resent_events_df.groupBy("delivery_id").agg(
        count("*").alias("events")
    )
    arrival_window = Window.partitionBy("day").orderBy("received_at", "delivery_id")
    max_resent_count = F.max("events").over(
        arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    event_count = col("events")
    max_earlier_count = col("earlier_events")
    status = (
        when(event_count == 0, "empty")
        .when(max_earlier_count == 0, "new_day")
        .when(event_count < min_ratio * max_earlier_count, "cut_short")
        .otherwise("ok")
    )
    return (
        deliveries_df.join(delivery_counts_df, "delivery_id", "left")
        .join(broadcast_per_date(original_counts_df), "day", "left")
        .fillna(0, ["events", "original_events"])
        .withColumn("earlier_events", greatest("original_events", max_resent_count))
        .withColumn("in_force", lead("delivery_id").over(arrival_window).isNull())
        .select(
            "delivery_id",
            "day",
            "in_force",
            event_count,
            max_earlier_count,
            status.alias("status"),
        )
    )


def find_premature_weekly_runs(
    job_runs_df: DataFrame, events_df: DataFrame
) -> DataFrame:
    """Find successful weekly runs that started before every day with events in their week had been rolled up.

    The weekly job treats such a day as having no data and publishes anyway. A day counts as rolled up
    once a successful daily run for it has started, because the run history has no end times.
    """
    rollup_times_df = (
        get_successful_runs(job_runs_df, DAILY)
        .groupBy("date")
        .agg(F.min("started_at"))
        .toDF("day", "rolled_up_at")
    )
    daily_counts_df = (
        events_df.groupBy("day")
        .agg(count("*").alias("events"))
        .join(rollup_times_df, "day", "left")
    )
    is_missed = col("rolled_up_at").isNull() | (
        col("rolled_up_at") >= col("started_at")
    )
    return (
        get_successful_runs(job_runs_df, WEEKLY)
        .withColumn("day", explode_window_days("date"))
        .join(broadcast_per_date(daily_counts_df), "day")
        .groupBy("run_id", col("date").alias("target_date"))
        .agg(
            format_date_array(
                sort_array(collect_list(when(is_missed, col("day"))))
            ).alias("missed_days"),
            sum_if(is_missed, col("events")).alias("missed_events"),
            F.sum("events").alias("week_events"),
        )
        .filter(col("missed_events") > 0)
    )
