"""User activity, retention and churn metrics.

An email is active on every day for which it has a daily row, even if all counts are zero. A null email
is not a user, but its rows still show that a day has data. Per-email windows hold one row per day or
week, so their size is bounded by the date range.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    stack,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from tallyweek.functions.counts import (
    WORD_BITS,
    bit_mask,
    count_distinct_offsets,
    sum_counts,
    sum_if,
)
from tallyweek.functions.dates import (
    DAYS_PER_WEEK,
    broadcast_per_date,
    is_in_dates,
    week_start,
)
from tallyweek.functions.times import integer_divide
from tallyweek.operators.coverage import get_distinct_days, generate_report_dates


def count_active_users(
    daily: DataFrame, window_lengths: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count exact distinct users per trailing window and report date, plus the shortest-to-longest window ratio.

    A user is counted only through their latest active day: each active day covers the report dates up to
    the next one. Users are pre-aggregated by ``day`` and ``reach`` before being exploded to report dates.
    """
    shortest = min(window_lengths)
    longest = max(window_lengths)
    days_until_next = datediff(
        lead("day").over(Window.partitionBy("email").orderBy("day")), "day"
    )
    user_counts = (
        _get_active_days(daily)
        .withColumn("reach", least(days_until_next, lit(longest)))
        .groupBy("day", "reach")
        .agg(count("*").alias("users"))
        .withColumn("age", explode(sequence(lit(1), "reach")))
        .groupBy(date_add("day", col("age")).alias("target_date"))
        .agg(
            *(
                sum_if(col("age") <= length, col("users")).alias(f"users_{length}d")
                for length in window_lengths
            )
        )
    )
    return (
        generate_report_dates(daily)
        .join(user_counts, "target_date", "left")
        .fillna(0)
        .withColumn("stickiness", try_divide(f"users_{shortest}d", f"users_{longest}d"))
    )


def compute_weekly_user_flow(daily: DataFrame) -> DataFrame:
    """Count new, retained and returned users per calendar week, plus the previous week's users who lapsed."""
    user_window = Window.partitionBy("email").orderBy("week")
    days_since = col("days_since")
    days_until = col("days_until")
    active_weeks = (
        _get_active_weeks(daily)
        .withColumn("days_since", datediff("week", lag("week").over(user_window)))
        .withColumn("days_until", datediff(lead("week").over(user_window), "week"))
    )
    active_status = (
        when(days_since.isNull(), "new")
        .when(days_since == DAYS_PER_WEEK, "retained")
        .otherwise("returned")
    )
    lapsed_status = when(~days_until.eqNullSafe(DAYS_PER_WEEK), "lapsed")
    transitions = active_weeks.select(
        stack(
            lit(2),
            col("week"),
            active_status,
            date_add("week", DAYS_PER_WEEK),
            lapsed_status,
        ).alias("week_start", "move")
    )
    weekly_counts = transitions.groupBy("week_start").agg(
        count_if(col("move") != "lapsed").alias("active_users"),
        *(
            count_if(col("move") == status).alias(f"{status}_users")
            for status in ("new", "retained", "returned", "lapsed")
        ),
    )
    calendar = (
        generate_report_dates(daily)
        .select(week_start(date_sub("target_date", 1)).alias("week_start"))
        .distinct()
    )
    return calendar.join(weekly_counts, "week_start", "left").fillna(0)


def compute_cohort_retention(daily: DataFrame) -> DataFrame:
    """Compute weekly retention for each cohort of users first seen in the same calendar week."""
    cohort_activity = (
        _get_active_weeks(daily)
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("email")))
        .groupBy(
            "cohort_week",
            integer_divide(datediff("week", "cohort_week"), DAYS_PER_WEEK).alias(
                "weeks_since"
            ),
        )
        .agg(count("*").alias("users"))
    )
    max_weeks_since = integer_divide(
        datediff(daily.agg(F.max("day")).scalar(), "cohort_week"), DAYS_PER_WEEK
    )
    return (
        cohort_activity.groupBy("cohort_week")
        .agg(
            map_from_entries(collect_list(struct("weeks_since", "users"))).alias(
                "by_age"
            )
        )
        .withColumn("last_age", max_weeks_since)
        .withColumn("weeks_since", explode(sequence(lit(0), "last_age")))
        .select(
            "cohort_week",
            "weeks_since",
            try_element_at("by_age", lit(0)).alias("cohort_size"),
            coalesce(try_element_at("by_age", "weeks_since"), lit(0)).alias(
                "active_users"
            ),
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def find_activity_streaks(daily: DataFrame) -> DataFrame:
    """Summarize each user's streaks of consecutive active days. Dates with no data at all do not break a streak."""
    all_days = get_distinct_days(daily).agg(
        sort_array(collect_list("day"), asc=False).alias("days")
    )
    calendar = all_days.select(posexplode("days").alias("age", "day"))
    streaks = (
        _get_active_days(daily)
        .join(broadcast_per_date(calendar), "day")
        .withColumn(
            "streak",
            col("age") - row_number().over(Window.partitionBy("email").orderBy("age")),
        )
        .groupBy("email", "streak")
        .agg(
            count("*").alias("days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.min("age").alias("age"),
        )
    )
    longest = F.max(struct("days", "age", "first_day", "last_day"))
    return streaks.groupBy("email").agg(
        count("*").alias("streaks"),
        longest["days"].alias("longest_days"),
        longest["first_day"].alias("longest_start"),
        longest["last_day"].alias("longest_end"),
        sum_if(col("age") == 0, col("days")).alias("current_days"),
    )


def compute_lifetime_totals(daily: DataFrame, days: Sequence[date]) -> DataFrame:
    """Compute each email's totals, first and last active day and active-day count over ``days`` in one shuffle."""
    first_day, last_day = min(days), max(days)
    active_days = count_distinct_offsets(
        datediff("day", lit(first_day)), (last_day - first_day).days + 1
    )
    return (
        daily.filter(is_in_dates("day", days))
        .groupBy("email")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            active_days.alias("active_days"),
            *sum_counts(),
        )
    )


def combine_lifetimes(lifetimes: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Merge lifetime totals that cover disjoint days into one row per email and ``within`` group."""
    return lifetimes.groupBy("email", *within).agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("active_days").alias("active_days"),
        *sum_counts(),
    )


def count_distinct_emails_per_day(
    df: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Count exact distinct ``emails`` per day and ``within`` group, omitting days that have none.

    Days are encoded as bitmasks, so an email is shuffled once for up to 64 days instead of once per day.
    """
    active_days = _decode_bitmasks(_encode_bitmasks(df, unix_date("day"), within))
    return active_days.groupBy(*within, date_from_unix_date("number").alias("day")).agg(
        count("*").alias("emails")
    )


def _get_active_days(daily: DataFrame) -> DataFrame:
    """Return each user's distinct active days, partitioned by email."""
    return _deduplicate_per_user(daily, unix_date("day")).select(
        "email", date_from_unix_date("number").alias("day")
    )


def _get_active_weeks(daily: DataFrame) -> DataFrame:
    """Return the Monday of each user's distinct active weeks, partitioned by email."""
    epoch_monday = lit(date(1970, 1, 5))
    weeks = _deduplicate_per_user(
        daily, floor(datediff("day", epoch_monday) / DAYS_PER_WEEK).cast("int")
    )
    return weeks.select(
        "email", date_add(epoch_monday, DAYS_PER_WEEK * col("number")).alias("week")
    )


def _deduplicate_per_user(daily: DataFrame, period_index: Column) -> DataFrame:
    """Return distinct ``email, number`` pairs, shuffled as bitmasks of 64 consecutive numbers per row."""
    return _decode_bitmasks(
        _encode_bitmasks(daily, period_index).repartition("email")
    ).select("email", "number")


def _encode_bitmasks(
    df: DataFrame, period_index: Column, within: Sequence[str] = ()
) -> DataFrame:
    return (
        df.filter(col("email").isNotNull())
        .groupBy(
            *within,
            "email",
            (period_index - pmod(period_index, lit(WORD_BITS))).alias("base"),
        )
        .agg(bit_or(bit_mask(period_index)).alias("mask"))
    )


def _decode_bitmasks(masks: DataFrame) -> DataFrame:
    return (
        masks.withColumn("offset", explode(sequence(lit(0), lit(WORD_BITS - 1))))
        .filter(bit_get("mask", "offset") == 1)
        .withColumn("number", col("base") + col("offset"))
    )
