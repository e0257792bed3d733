"""Event sequence and rate analyses.

To avoid skew, no single task processes a hot account's full history: its duplicate events are
pre-aggregated, and its windows and joins are partitioned by time bucket or salt.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from tallyweek.functions.counts import (
    action_from_rank,
    is_known_action,
    sum_if,
    event_sort_key,
)
from tallyweek.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_since_origin,
    integer_divide,
    tumbling_window_start,
)
from tallyweek.operators.skew import ROWS_PER_TASK, find_hot_keys, salted_join
from tallyweek.schemas import ACTIONS
from tallyweek.storage.workspace import materialize

# Ordered funnel steps, mapped to their timestamp columns.
FUNNEL_STEPS = {
    "CREATE": "created_at",
    "READ": "read_at",
    "UPDATE": "updated_at",
    "DELETE": "deleted_at",
}
WRITE_ACTIONS = ("CREATE", "UPDATE", "DELETE")


def action_transitions(
    events: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Compute the frequency and mean gap of transitions between a user's consecutive known actions.

    Timestamp ties are broken by the order of ``ACTIONS``. A regular user's events are shuffled and
    sorted once. A hot account's events are first paired within hourly buckets, and each bucket then
    enters that sort as a single row.
    """
    num_actions = len(ACTIONS)
    step = col("step")
    prev_step = col("before")
    steps = (
        _drop_null_email_or_time(events)
        .filter(is_known_action())
        .select("email", event_sort_key("dt").alias("step"))
    )
    key_counts = events.groupBy("email").agg(count("*").alias("rows"))
    hot_keys = broadcast(
        materialize(find_hot_keys(key_counts, "email", rows_per_task), "busy-emails")
    )
    hot_steps = materialize(
        steps.join(hot_keys, "email", "left_semi")
        .groupBy("email", "step")
        .agg(count("*").alias("copies")),
        "busy-steps",
    ).withColumn("hour", integer_divide(step, HOUR * MICROS_PER_SECOND * num_actions))

    def pair_consecutive_steps(spans: DataFrame, *partition_cols: str) -> DataFrame:
        prev_last_step = lag("last_step").over(
            Window.partitionBy(*partition_cols).orderBy("step")
        )
        return spans.select(
            prev_last_step.alias("before"), "step", lit(1).alias("pairs")
        )

    regular_steps = steps.join(hot_keys, "email", "left_anti").withColumn(
        "last_step", step
    )
    hourly_spans = hot_steps.groupBy("email", "hour").agg(
        F.min(step).alias("step"), F.max(step).alias("last_step")
    )
    duplicate_pairs = hot_steps.select(
        step.alias("before"), "step", (col("copies") - 1).alias("pairs")
    )
    gap_seconds = (
        integer_divide(step, num_actions) - integer_divide(prev_step, num_actions)
    ) / MICROS_PER_SECOND
    return (
        pair_consecutive_steps(
            regular_steps.unionByName(hourly_spans.drop("hour")), "email"
        )
        .unionByName(
            pair_consecutive_steps(
                hot_steps.withColumn("last_step", step), "hour", "email"
            )
        )
        .unionByName(duplicate_pairs)
        .filter(prev_step.isNotNull() & (col("pairs") > 0))
        .groupBy(
            (prev_step % num_actions).alias("from_rank"),
            (step % num_actions).alias("to_rank"),
        )
        .agg(F.sum("pairs").alias("pairs"), F.sum(gap_seconds).alias("gap_seconds"))
        .select(
            action_from_rank(col("from_rank")).alias("from_action"),
            action_from_rank(col("to_rank")).alias("to_action"),
            "pairs",
            (col("pairs") / F.sum("pairs").over(Window.partitionBy("from_rank"))).alias(
                "share"
            ),
            (col("gap_seconds") / col("pairs")).alias("mean_gap_seconds"),
        )
    )


def crud_funnel(events: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Find each user's first create, then the first read, update and delete strictly after the previous step.

    Each step joins one action's events to the users who are still in the funnel.
    """
    events = _drop_null_email_or_time(events).select("email", "action", "dt")
    (first_action, prev_time_col), *later_steps = FUNNEL_STEPS.items()
    funnel_entries = materialize(
        events.groupBy("email")
        .agg(
            F.min(when(col("action") == first_action, col("dt"))).alias(prev_time_col),
            count("*").alias("rows"),
        )
        .filter(col(prev_time_col).isNotNull()),
        "funnel-entries",
    )
    hot_keys = find_hot_keys(funnel_entries, "email", rows_per_task)

    funnel = step_users = funnel_entries.drop("rows")
    for action, time_col in later_steps:
        candidates = events.filter(col("action") == action).drop("action")
        step_users = (
            salted_join(candidates, step_users, "email", hot_keys)
            .filter(col("dt") > col(prev_time_col))
            .groupBy("email")
            .agg(F.min("dt").alias(time_col))
        )
        funnel = funnel.join(step_users, "email", "left")
        prev_time_col = time_col
    stage = sum(
        col(column).isNotNull().cast("long") for column in FUNNEL_STEPS.values()
    )
    return funnel.select("email", stage.alias("stage"), *FUNNEL_STEPS.values())


def detect_delete_bursts(
    events: DataFrame, threshold: int = 20, window_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Find users with at least ``threshold`` deletes in a sliding window, with their first alert time and peak.

    Each window ends at a delete and has an exclusive start. Deletes near the end of a time bucket are
    replicated into the next one, so every window can be counted within a single bucket.
    """
    window_micros = window_seconds * MICROS_PER_SECOND
    event_bucket, last_bucket = (
        integer_divide(col("time") + offset, 16 * window_micros)
        for offset in (0, window_micros)
    )
    deletes = (
        _drop_null_email_or_time(events)
        .filter(col("action") == "DELETE")
        .groupBy("email", "dt")
        .agg(count("*").alias("copies"))
        .withColumn("time", micros_since_origin("dt"))
        .withColumn("slice", explode(sequence(event_bucket, last_bucket)))
    )

    # Subtract two running sums: each costs one addition per row, while a sliding frame is recomputed for every row.
    bucket_window = Window.partitionBy("email", "slice").orderBy("time")
    running_total, expired_total = (
        F.sum("copies").over(bucket_window.rangeBetween(Window.unboundedPreceding, end))
        for end in (0, -window_micros)
    )
    return (
        deletes.withColumn("load", running_total - coalesce(expired_total, lit(0)))
        .filter((col("slice") == event_bucket) & (col("load") >= threshold))
        .groupBy("email")
        .agg(
            F.min("dt").alias("first_alert_at"),
            F.max("load").alias("peak_deletes"),
            min_by("dt", struct(-col("load"), "dt")).alias("peak_at"),
        )
    )


def compute_hourly_load(events: DataFrame) -> DataFrame:
    """Compute event, write and distinct email counts and the peak minute for each hour, in a single scan."""
    is_write = col("action").isin(*WRITE_ACTIONS)
    minute_and_email_counts = (
        events.select(
            "email",
            is_write.alias("write"),
            tumbling_window_start("dt", MINUTE).alias("minute"),
        )
        .withColumn("hour_start", tumbling_window_start("minute", HOUR))
        .groupingSets(
            [["hour_start", "minute"], ["hour_start", "email"]],
            "hour_start",
            "minute",
            "email",
        )
        .agg(count("*").alias("events"), count_if("write").alias("writes"))
    )
    # An hour's email rows aggregate into one row with a null minute, leaving at most 61 rows per hour.
    is_minute_row = col("minute").isNotNull()
    minute_counts = minute_and_email_counts.groupBy("hour_start", "minute").agg(
        sum_if(is_minute_row, col("events")).alias("events"),
        sum_if(is_minute_row, col("writes")).alias("writes"),
        count("email").alias("emails"),
    )
    return minute_counts.groupBy("hour_start").agg(
        F.sum("events").alias("event_count"),
        F.sum("writes").alias("write_count"),
        F.sum("emails").alias("emails"),
        min_by("minute", struct(-col("events"), "minute")).alias("peak_minute"),
        F.max("events").alias("peak_count"),
    )


def _drop_null_email_or_time(events: DataFrame) -> DataFrame:
    return events.filter(col("email").isNotNull() & col("dt").isNotNull())
