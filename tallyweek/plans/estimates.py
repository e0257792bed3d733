"""Approximate queries and ML models. These have no exact expected output, so tests check error bounds."""

from pyspark.sql import DataFrame, SparkSession

from tallyweek.functions.dates import DateLike
from tallyweek.jobs.summaries import sketch_store, store_user_sketches
from tallyweek.models import anomalies, next_week, segments
from tallyweek.operators import reports, sketches
from tallyweek.plans.rollups import weekly_rollup_all_targets
from tallyweek.sources.tables import read_table
from tallyweek.storage.workspace import new_scratch_path


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 7-day and 28-day active users for each target date from stored daily sketches."""
    path = new_scratch_path(spark, "user-sketches")
    store_user_sketches(read_table(spark, data_dir, "daily_counts"), path)
    return sketches.estimate_active_users(sketch_store(spark, path).read())


def approx_week_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of calendar weeks."""
    return sketches.estimate_week_overlap(read_table(spark, data_dir, "daily_counts"))


def approx_weekly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of per-user activity in each weekly report."""
    return reports.compute_weekly_percentiles(
        weekly_rollup_all_targets(spark, data_dir)
    )


def approx_heavy_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters: accounts that generate at least 1% of a day's events."""
    return sketches.estimate_heavy_hitters(read_table(spark, data_dir, "action_log"))


def usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments and save the centroids for assigning new users."""
    return segments.segment_users(
        read_table(spark, data_dir, "daily_counts"),
        new_scratch_path(spark, "segment-centres"),
    )


def lapse_prediction(
    spark: SparkSession, data_dir: str, cutoff: DateLike = "2024-09-03"
) -> DataFrame:
    """Return each recent user's predicted probability of being inactive next week, with the actual outcome."""
    return next_week.predict_lapses(
        read_table(spark, data_dir, "daily_counts"), cutoff
    ).predictions


def next_week_forecast(
    spark: SparkSession, data_dir: str, cutoff: DateLike = "2024-09-03"
) -> DataFrame:
    """Return each recent user's forecast and actual totals for next week, with last week's total."""
    return next_week.forecast_totals(
        read_table(spark, data_dir, "daily_counts"), cutoff
    ).predictions


def unusual_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank user-days by deviation from the user's usual volume, action mix and day-of-week pattern."""
    return anomalies.rank_anomalous_days(
        anomalies.score_user_days(read_table(spark, data_dir, "daily_counts"))
    )
