"""Data coverage by day. Reports are still published when days are missing, so readers need to know the gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    date_add,
    date_sub,
    explode,
    lit,
    sequence,
    size,
    sort_array,
)

from tallyweek.functions.dates import (
    DAYS_PER_WEEK,
    DateLike,
    broadcast_per_date,
    explode_target_dates,
    in_window,
    is_in_dates,
    format_date_array,
    window_dates,
)
from tallyweek.storage.tables import collect_partition_values


def get_distinct_days(df: DataFrame) -> DataFrame:
    """Return the distinct days of any DataFrame with a ``day`` column."""
    return df.select("day").distinct()


def build_day_filter(df: DataFrame) -> Column:
    """Build a predicate matching the days in ``df``. The days are collected eagerly to allow partition pruning."""
    return is_in_dates("day", collect_partition_values(df, "day"))


def generate_report_dates(df: DataFrame, days_past_end: int = 1) -> DataFrame:
    """Generate every ``target_date`` from the day after the first day to ``days_past_end`` days after the last."""
    date_range = sequence(
        date_add(F.min("day"), 1), date_add(F.max("day"), days_past_end)
    )
    return df.agg(date_range.alias("span")).select(explode("span").alias("target_date"))


def processed_days(daily: DataFrame, target_date: DateLike) -> DataFrame:
    """Return the days in a report's window that have data."""
    return get_distinct_days(daily.filter(in_window(target_date)))


def compute_day_coverage(daily: DataFrame, target_date: DateLike) -> DataFrame:
    """Return all seven days in a report's window with a ``has_data`` flag."""
    window_days = daily.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(window_dates(target_date))).alias("day")
    )
    days_with_data = processed_days(daily, target_date).withColumn(
        "has_data", lit(True)
    )
    return window_days.join(broadcast_per_date(days_with_data), "day", "left").fillna(
        {"has_data": False}
    )


def missing_days(daily: DataFrame, target_date: DateLike) -> DataFrame:
    """Return the days in a report's window that have no data."""
    return (
        compute_day_coverage(daily, target_date).filter(~col("has_data")).select("day")
    )


def compute_window_coverage(daily: DataFrame) -> DataFrame:
    """For each weekly report, count the days with data and list the processed and missing days."""
    days = get_distinct_days(daily)
    covered_days = days.select(explode_target_dates().alias("target_date"), "day")
    window_days_desc = sequence(
        date_sub("target_date", 1), date_sub("target_date", DAYS_PER_WEEK)
    )
    return (
        covered_days.unionByName(
            generate_report_dates(days, DAYS_PER_WEEK), allowMissingColumns=True
        )
        .groupBy("target_date")
        .agg(collect_list("day").alias("present"))
        .select(
            "target_date",
            size("present").cast("long").alias("days_present"),
            format_date_array(sort_array("present", asc=False)).alias("processed_days"),
            format_date_array(array_except(window_days_desc, "present")).alias(
                "missing_days"
            ),
        )
    )
