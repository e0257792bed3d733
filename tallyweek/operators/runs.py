"""Queries over the scheduler's job run history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode_outer,
    lit,
    sequence,
    when,
)

from tallyweek.functions.dates import DAYS_PER_WEEK, broadcast_per_date, strict_date

DAILY, WEEKLY = "daily", "weekly"


def get_successful_runs(job_runs: DataFrame, job: str) -> DataFrame:
    """Return ``run_id, date, started_at`` for a job's successful runs, excluding no-op runs with an invalid date."""
    return (
        job_runs.filter((col("job") == job) & (col("outcome") == "success"))
        .select("run_id", strict_date(col("date_arg")).alias("date"), "started_at")
        .filter(col("date").isNotNull())
    )


def check_run_arguments(job_runs: DataFrame, events: DataFrame) -> DataFrame:
    """Classify each run as ``bad_job``, ``bad_date``, ``no_data`` or ``ready``, and count its input days and rows."""
    job = col("job")
    run_date = strict_date(col("date_arg"))
    required_days = job_runs.select(
        "run_id",
        "job",
        when(job == DAILY, run_date)
        .when(job == WEEKLY, date_sub(run_date, DAYS_PER_WEEK))
        .alias("first_day"),
        when(job == DAILY, run_date)
        .when(job == WEEKLY, date_sub(run_date, 1))
        .alias("last_day"),
    ).withColumn("day", explode_outer(sequence("first_day", "last_day")))
    daily_row_counts = events.groupBy("day").agg(count("*").alias("rows"))

    is_valid = col("first_day").isNotNull()
    status = (
        when(~job.isin(DAILY, WEEKLY), "bad_job")
        .when(~is_valid, "bad_date")
        .when(col("days_present") == 0, "no_data")
        .otherwise("ready")
    )
    return (
        required_days.join(broadcast_per_date(daily_row_counts), "day", "left")
        .groupBy("run_id", "job", "first_day", "last_day")
        .agg(
            count("rows").alias("days_present"),
            coalesce(F.sum("rows"), lit(0)).alias("input_rows"),
        )
        .select(
            "run_id",
            status.alias("status"),
            "first_day",
            "last_day",
            *(
                when(is_valid, col(name)).alias(name)
                for name in ("days_present", "input_rows")
            ),
        )
    )
