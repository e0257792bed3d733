"""Approximate aggregates from fixed-size, mergeable sketches, for when exact results are not worth a large shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    datediff,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    make_dt_interval,
    posexplode,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from tallyweek.functions.dates import DAYS_PER_WEEK, explode_target_dates, week_start
from tallyweek.operators.coverage import generate_report_dates
from tallyweek.storage.workspace import materialize

# 2^14 slots give a standard error below 1%, in 8 KB for HyperLogLog and 128 KB for a theta sketch.
SKETCH_BITS = 14


def build_daily_user_sketches(daily: DataFrame) -> DataFrame:
    """Return ``day, sketch`` with a HyperLogLog sketch of each day's users."""
    return daily.groupBy("day").agg(
        hll_sketch_agg(_user_hash(), SKETCH_BITS).alias("sketch")
    )


def estimate_active_users(
    sketches: DataFrame, window_lengths: Sequence[int] = (7, 28)
) -> DataFrame:
    """Estimate distinct users in each trailing window before every report date, using only the daily sketches."""
    age_days = datediff("target_date", "day")
    estimate_aggs = (
        hll_sketch_estimate(hll_union_agg(when(age_days <= length, col("sketch"))))
        for length in window_lengths
    )
    estimates = (
        sketches.withColumn("target_date", explode_target_dates(max(window_lengths)))
        .groupBy("target_date")
        .agg(array(*estimate_aggs).alias("estimates"))
    )
    return (
        generate_report_dates(sketches)
        .join(estimates, "target_date", "left")
        .select(
            "*", posexplode(lit(list(window_lengths))).alias("index", "window_days")
        )
        .select(
            "target_date",
            col("window_days").cast("long"),
            coalesce(get("estimates", "index"), lit(0)).alias("users"),
        )
    )


def estimate_week_overlap(daily: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of users for every pair of calendar weeks.

    The input is scanned once to build a theta sketch per week; only those sketches are compared.
    """
    weekly_sketches = materialize(
        daily.filter(col("email").isNotNull())
        .groupBy(week_start("day").alias("week"))
        .agg(theta_sketch_agg(_user_hash(), SKETCH_BITS).alias("sketch")),
        "week-sketches",
    )
    one_week = make_dt_interval(lit(DAYS_PER_WEEK))
    union_size = theta_sketch_estimate(theta_union("sketch_a", "sketch_b", SKETCH_BITS))
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return (
        weekly_sketches.select(
            col("week").alias("week_a"),
            weekly_sketches.agg(F.max("week")).scalar().alias("last_week"),
        )
        .select(
            "week_a", explode(sequence("week_a", "last_week", one_week)).alias("week_b")
        )
        .filter(col("week_a") < col("week_b"))
        .join(weekly_sketches.toDF("week_a", "sketch_a"), "week_a")
        .join(weekly_sketches.toDF("week_b", "sketch_b"), "week_b")
        .select(
            "week_a",
            "week_b",
            union_size.alias("either_users"),
            least(intersection_size, union_size).alias("both_users"),
        )
    )


def estimate_heavy_hitters(events: DataFrame, k: int = 100) -> DataFrame:
    """Estimate which emails account for at least ``1 / k`` of a day's events, without shuffling by email.

    The frequent-items sketch never undercounts, so no heavy hitter is missed. With 100 counters for
    each email that could qualify, it overcounts by less than 5% of the threshold.
    """
    frequent_items = call_function(
        "approx_top_k", col("email"), lit(2 * k), lit(100 * k)
    )
    return (
        events.filter(col("email").isNotNull())
        .groupBy("day")
        .agg(frequent_items.alias("frequent"), count("*").alias("day_rows"))
        .select("day", inline("frequent").alias("email", "n"), "day_rows")
        .filter(col("n") * k >= col("day_rows"))
    )


def _user_hash() -> Column:
    """Hash the email, since sketches skip empty strings. Null emails stay null and are skipped."""
    return when(col("email").isNotNull(), xxhash64("email"))
