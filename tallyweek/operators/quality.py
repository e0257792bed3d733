"""Data quality checks for loaded events that the rollups omit, misdate or double-count."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, lit, to_date

from tallyweek.functions.counts import count_distinct_offsets, is_known_action, sum_if
from tallyweek.functions.text import is_malformed_email
from tallyweek.operators.comparisons import compare_counts, summarize_changes
from tallyweek.operators.coverage import get_distinct_days, build_day_filter
from tallyweek.operators.rollups import events_to_counts
from tallyweek.operators.skew import (
    SORTED_ROWS_PER_KEY,
    count_row_occurrences,
    estimate_load,
)


def count_unknown_actions(events: DataFrame) -> DataFrame:
    """Count events and distinct emails per day for each action without a count column, including null."""
    return (
        events.filter(col("action").isNull() | ~is_known_action())
        .groupBy("day", "action")
        .agg(count("*").alias("n"), count_distinct("email").alias("emails"))
    )


def build_daily_quality_report(events: DataFrame) -> DataFrame:
    """Count, per day, the rows with each data quality issue and the duplicates beyond the first occurrence."""
    issue_conditions = {
        "null_emails": col("email").isNull(),
        "null_actions": col("action").isNull(),
        "null_times": col("dt").isNull(),
        "odd_emails": is_malformed_email(col("email")),
        "unlisted_actions": ~is_known_action(),
        "off_day_rows": to_date("dt") != col("day"),
    }
    return (
        count_row_occurrences(events.select("dt", "day", "email", "action"))
        .groupBy("day")
        .agg(
            F.sum("copies").alias("row_count"),
            *(
                sum_if(condition, col("copies")).alias(name)
                for name, condition in issue_conditions.items()
            ),
            F.sum(col("copies") - 1).alias("surplus_rows"),
        )
    )


def audit_late_events(events: DataFrame) -> DataFrame:
    """Compute each day's distribution of events by ``lag_days``: positive if late, negative if future-dated."""
    return (
        events.groupBy(
            "day", datediff("day", to_date("dt")).cast("long").alias("lag_days")
        )
        .agg(count("*").alias("n"), count_distinct("email").alias("emails"))
        .withColumn("share", col("n") / F.sum("n").over(Window.partitionBy("day")))
    )


def reconcile_stored_days(daily: DataFrame, events: DataFrame) -> DataFrame:
    """Summarize how recomputing from events would change the stored rows, for each day present in both."""
    common_day_filter = build_day_filter(
        get_distinct_days(daily).intersect(get_distinct_days(events))
    )
    return summarize_changes(
        compare_counts(
            daily.filter(common_day_filter),
            events_to_counts(events.filter(common_day_filter)),
        )
    )


def find_duplicate_events(events: DataFrame) -> DataFrame:
    """Find events that arrived more than once and summarize their arrival days.

    Most events are unique, so partial aggregation would buffer a task's entire input and combine almost nothing.
    Instead, events are repartitioned by key, with the partition count based on volume, and a sort-based window drops
    the unique ones. Only hot keys are aggregated map-side.

    The scan that sizes the partitions also finds the log's first and last day, which allows distinct days to be
    counted in the same aggregation as the copies.
    """
    # The timestamp comes first because it resolves nearly every sort comparison.
    event_key = ["dt", "email", "action"]
    timestamped_events = events.filter(col("dt").isNotNull()).select(*event_key, "day")
    load = estimate_load(
        timestamped_events,
        event_key,
        SORTED_ROWS_PER_KEY,
        totals=[F.min("day"), F.max("day")],
    )
    first_day, last_day = load.totals
    num_days = (last_day - first_day).days + 1 if first_day else 1

    def aggregate_by_event(df: DataFrame) -> DataFrame:
        return df.groupBy("email", "action", "dt").agg(
            count("*").alias("copies"),
            count_distinct_offsets(datediff("day", lit(first_day)), num_days).alias(
                "day_count"
            ),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )

    is_duplicate = col("copies") > 1
    repartitioned = timestamped_events.filter(~load.is_busy).repartition(
        load.tasks, *event_key
    )
    duplicates = repartitioned.withColumn(
        "copies", count("*").over(Window.partitionBy(*event_key))
    ).filter(is_duplicate)
    return aggregate_by_event(duplicates).union(
        aggregate_by_event(timestamped_events.filter(load.is_busy)).filter(is_duplicate)
    )
