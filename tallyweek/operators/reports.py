"""Reports on daily counts: period rollups, comparisons, rankings and spike detection.

The input may contain multiple rows per day and email; their counts are summed.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    get,
    greatest,
    grouping,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from tallyweek.functions.counts import (
    count_distinct_offsets,
    sum_counts,
    sum_if,
    total_count,
)
from tallyweek.functions.dates import (
    DAYS_PER_WEEK,
    DateLike,
    broadcast_per_date,
    explode_target_dates,
    in_window,
    parse_date,
)
from tallyweek.functions.text import mail_provider
from tallyweek.operators.coverage import get_distinct_days
from tallyweek.operators.rollups import consolidate, build_weekly_rollups
from tallyweek.schemas import ACTIONS, COUNT_COLUMNS


def compute_trailing_window_totals(
    daily: DataFrame, target: DateLike, window_lengths: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute counts and active days per email for each trailing window before the target, in a single shuffle."""
    day_offset = datediff(lit(parse_date(target)), "day") - 1
    window_aggs = (
        struct(
            lit(length).cast("long").alias("window_days"),
            count_distinct_offsets(day_offset, length).alias("active_days"),
            *(
                sum_if(day_offset < length, col(column)).alias(column)
                for column in COUNT_COLUMNS
            ),
        )
        for length in window_lengths
    )
    return (
        daily.filter(in_window(target, max(window_lengths)))
        .groupBy("email")
        .agg(array(*window_aggs).alias("windows"))
        .select("email", inline("windows"))
        .filter(col("active_days") > 0)
        .select("window_days", "email", "active_days", *COUNT_COLUMNS)
    )


def roll_report_forward(
    previous_report: DataFrame, daily: DataFrame, target: DateLike
) -> DataFrame:
    """Incrementally update a weekly report with ``active_days``: add the new day and subtract the expired one.

    Rows are retained based on active days rather than counts, because an active email can have all-zero counts.
    """
    target = parse_date(target)
    new_day = target - timedelta(1)
    expired_day = target - timedelta(DAYS_PER_WEEK + 1)
    sign = when(col("day") == new_day, 1).otherwise(-1)
    deltas = daily.filter(col("day").isin(new_day, expired_day)).select(
        "email",
        sign.alias("sign"),
        *((sign * col(column)).alias(column) for column in COUNT_COLUMNS),
    )
    previous_counts = previous_report.select(
        "email", lit(0).alias("sign"), "active_days", *COUNT_COLUMNS
    )
    new_day_delta = greatest(F.max("sign"), lit(0))
    expired_day_delta = least(F.min("sign"), lit(0))
    return (
        previous_counts.unionByName(deltas, allowMissingColumns=True)
        .groupBy("email")
        .agg(
            (
                coalesce(F.sum("active_days"), lit(0))
                + new_day_delta
                + expired_day_delta
            ).alias("active_days"),
            *sum_counts(),
        )
        .filter(col("active_days") > 0)
    )


def build_calendar_rollup(daily: DataFrame) -> DataFrame:
    """Aggregate each email's counts and active days by calendar ``week`` (starting Monday) and ``month``."""
    periods = (
        struct(lit(grain).alias("grain"), trunc("day", grain).alias("period_start"))
        for grain in ("week", "month")
    )
    return (
        daily.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start", "email")
        .agg(
            count_distinct_offsets(datediff("day", "period_start"), 31).alias(
                "active_days"
            ),
            *sum_counts(),
        )
    )


def compute_week_over_week_change(daily: DataFrame, target: DateLike) -> DataFrame:
    """Compare each email's total for the target's week with the previous week."""
    is_current_week = in_window(target)
    presence = (
        when(bool_and(is_current_week), "this_only")
        .when(bool_or(is_current_week), "both")
        .otherwise("previous_only")
    )
    return (
        daily.filter(in_window(target, 2 * DAYS_PER_WEEK))
        .groupBy("email")
        .agg(
            presence.alias("presence"),
            sum_if(is_current_week, total_count()).alias("this_total"),
            sum_if(~is_current_week, total_count()).alias("previous_total"),
        )
        .withColumn("delta", col("this_total") - col("previous_total"))
        .withColumn("growth", try_divide("delta", "previous_total"))
    )


def rank_top_users(daily: DataFrame, top_k: int = 10) -> DataFrame:
    """Rank the ``top_k`` emails per weekly report and action, breaking ties by email in code point order.

    Sorting dominates the cost, so counts below a precomputed lower bound are filtered out first. Each
    task then emits only its local top k, even when all remaining counts tie.
    """
    daily = daily.filter(col("email").isNotNull())
    action_structs = (
        struct(
            lit(action).alias("action"),
            col(column).alias("n"),
            col(f"{column}_mark").alias("mark"),
        )
        for action, column in zip(ACTIONS, COUNT_COLUMNS)
    )
    rank_window = Window.partitionBy("target_date", "action").orderBy(
        desc("n"), "email"
    )
    return (
        build_weekly_rollups(consolidate(daily))
        .join(
            broadcast_per_date(_compute_top_k_lower_bounds(daily, top_k)), "target_date"
        )
        .select("target_date", "email", inline(array(*action_structs)))
        .filter(col("n") >= col("mark"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_k)
        .select("target_date", "action", col("place").cast("long"), "email", "n")
    )


def _compute_top_k_lower_bounds(daily: DataFrame, top_k: int) -> DataFrame:
    """Compute a lower bound on the top k counts for each report and action.

    Emails are hashed into a few buckets. If k buckets each have a daily count of at least n, then k
    distinct emails have a weekly count of at least n.
    """
    max_aggs = [F.max(column).alias(column) for column in COUNT_COLUMNS]
    kth_largest = (
        get(sort_array(collect_list(column), asc=False), top_k - 1)
        for column in COUNT_COLUMNS
    )
    return (
        daily.groupBy("day", pmod(xxhash64("email"), lit(4 * top_k)).alias("group"))
        .agg(*max_aggs)
        .withColumn("target_date", explode_target_dates())
        .groupBy("target_date", "group")
        .agg(*max_aggs)
        .groupBy("target_date")
        .agg(
            *(
                greatest(bound, lit(1)).alias(f"{column}_mark")
                for bound, column in zip(kth_largest, COUNT_COLUMNS)
            )
        )
    )


def compute_weekly_percentiles(
    weekly: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute nearest-rank percentiles of user totals for each weekly report, without interpolation.

    A week with n events has at most sqrt(2n) + 1 distinct totals. Their histogram is therefore about as
    small as a quantile sketch, cheaper to build, and exact.
    """
    report_window = Window.partitionBy("target_date")
    return (
        weekly.filter(col("email").isNotNull())
        .groupBy("target_date", total_count().alias("total"))
        .agg(count("*").alias("n"))
        .withColumns(
            {
                "emails": F.sum("n").over(report_window),
                "rank": F.sum("n").over(report_window.orderBy("total")),
            }
        )
        .withColumn("pct", explode(lit(list(percentiles)).cast("array<bigint>")))
        .filter(100 * col("rank") >= col("pct") * col("emails"))
        .groupBy("target_date", "pct", "emails")
        .agg(F.min("total").alias("total"))
    )


def compute_provider_totals(daily: DataFrame) -> DataFrame:
    """Aggregate counts and distinct emails by day and mail provider, with subtotals and a grand total.

    Pre-aggregation produces one row per email and day, plus one per email across all days. Counting these
    rows gives exact distinct counts at all four grains without shuffling the emails four times.
    """
    email_totals = daily.groupingSets(
        [["day", "email"], ["email"]], "day", "email"
    ).agg(*sum_counts())
    by_day = col("day").isNotNull()
    by_provider = grouping("provider") == 0
    grain = (
        when(by_day & by_provider, "day_provider")
        .when(by_day, "day")
        .when(by_provider, "provider")
    )
    return (
        email_totals.withColumn("provider", mail_provider(col("email")))
        .groupingSets([["day", "provider"], ["day"]], "day", "provider")
        .agg(
            grain.otherwise("all").alias("grain"),
            count("email").alias("emails"),
            *sum_counts(),
        )
        .select("grain", "day", "provider", "emails", *COUNT_COLUMNS)
    )


def detect_daily_spikes(
    daily: DataFrame, min_count: int = 20, factor: int = 5
) -> DataFrame:
    """Find days when an email's action count exceeds ``factor`` times its daily average over the prior week.

    The baseline averages only over days that have any data, so an outage does not trigger false alerts.
    """
    baseline_window = (
        Window.partitionBy("email")
        .orderBy("day_number")
        .rangeBetween(-DAYS_PER_WEEK, -1)
    )
    action_structs = (
        struct(
            lit(action).alias("action"),
            col(column).alias("n"),
            col(f"week_{column}").alias("week_sum"),
        )
        for action, column in zip(ACTIONS, COUNT_COLUMNS)
    )
    week_sums = {
        f"week_{column}": coalesce(F.sum(column).over(baseline_window), lit(0))
        for column in COUNT_COLUMNS
    }
    covered_dates = get_distinct_days(daily).select(explode_target_dates().alias("day"))
    coverage = covered_dates.groupBy("day").agg(count("*").alias("days_present"))
    return (
        consolidate(daily.filter(col("email").isNotNull()))
        .withColumn("day_number", unix_date("day"))
        .withColumns(week_sums)
        .filter(greatest(*COUNT_COLUMNS) >= min_count)
        .join(broadcast_per_date(coverage), "day")
        .select("day", "email", inline(array(*action_structs)), "days_present")
        .filter(
            (col("n") >= min_count)
            & (col("n") * col("days_present") > factor * col("week_sum"))
        )
        .withColumn("baseline", col("week_sum") / col("days_present"))
    )
