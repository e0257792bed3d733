"""Daily baselines of user activity, computed by iteratively trimming outliers (one-sided sigma clipping).

Trimming only removes the largest totals, so every intermediate state is "all totals up to some
threshold". The users are therefore scanned once into a histogram, and cumulative sums give the mean and
standard deviation at every threshold. A day with n events has at most sqrt(2n) + 1 distinct totals.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    when,
)

from tallyweek.functions.counts import total_count

# Prevents floating-point error from trimming a total that is exactly on the limit.
_TOLERANCE_FACTOR = 1 + 1e-13


def trimmed_daily_baseline(daily_df: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Per day, iteratively drop totals above mean + ``num_stddevs`` * stddev, and summarise the remaining totals."""
    stats_df = _compute_cumulative_stats(daily_df, num_stddevs)
    is_stable = col("excess") <= col("limit")
    retained_stats = struct(
        col("total").alias("max_total"), "kept", "mean_total", "stddev_total"
    )
    per_day_df = stats_df.groupBy("day").agg(
        F.max("kept").alias("emails"),
        # Each pass lowers the limit, so trimming cannot skip a stable threshold and stops at the highest one.
        F.max(when(is_stable, retained_stats)).alias("final"),
        collect_list(when(~is_stable, struct("total", "excess", "limit"))).alias(
            "unstable"
        ),
    )

    def update_trim_state(state: Column, bucket: Column) -> Column:
        """Count a trimming pass if this histogram bucket is the highest one left by the previous pass."""
        starts_pass = (bucket["total"] > col("final.max_total")) & (
            bucket["excess"] <= state["limit"]
        )
        return when(
            starts_pass, _trim_state(bucket["limit"], state["passes"] + 1)
        ).otherwise(state)

    initial_state = _trim_state(lit(float("inf")), lit(0))
    num_passes = aggregate(
        sort_array("unstable", asc=False), initial_state, update_trim_state
    )["passes"]
    return per_day_df.select(
        "day",
        "emails",
        "final.kept",
        num_passes.cast("long").alias("rounds"),
        "final.mean_total",
        "final.stddev_total",
        "final.max_total",
    )


def _trim_state(limit: Column, num_passes: Column) -> Column:
    return struct(limit.alias("limit"), num_passes.alias("passes"))


def _compute_cumulative_stats(daily_df: DataFrame, num_stddevs: float) -> DataFrame:
    """For each day and distinct total, compute statistics over all totals up to and including it.

    Totals are shifted by the day's minimum (``excess``), which keeps the variance numerically stable
    when they are large and close together.
    """
    histogram_df = (
        daily_df.filter(col("email").isNotNull())
        .groupBy("day", "email")
        .agg(F.sum(total_count()).alias("total"))
        .groupBy("day", "total")
        .agg(count("*").alias("emails"))
    )
    cumulative_window = Window.partitionBy("day").orderBy("total")
    excess = col("excess")
    user_count = col("kept")
    excess_sum = col("linear")
    stddev = (
        sqrt(greatest(user_count * col("squared") - excess_sum * excess_sum, lit(0)))
        / user_count
    )
    return (
        histogram_df.withColumn("smallest", F.min("total").over(cumulative_window))
        .withColumn("excess", (col("total") - col("smallest")).cast("double"))
        .withColumns(
            {
                "kept": F.sum("emails").over(cumulative_window),
                "linear": F.sum(col("emails") * excess).over(cumulative_window),
                "squared": F.sum(col("emails") * excess * excess).over(
                    cumulative_window
                ),
            }
        )
        .withColumns(
            {
                "mean_total": col("smallest") + excess_sum / user_count,
                "stddev_total": stddev,
                "limit": (excess_sum / user_count + num_stddevs * stddev)
                * _TOLERANCE_FACTOR,
            }
        )
    )
