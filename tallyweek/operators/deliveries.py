"""Versioning and restatement of resent days.

A day's original events are version 0. Each delivery is a new version that replaces the entire day,
even if it is empty; deliveries are ordered by ``received_at``, then ``delivery_id``. Events are
aggregated per delivery before being joined to the deliveries table, so no join shuffles raw events.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lead, lit, row_number, struct, when

from tallyweek.functions.counts import count_actions, sum_counts
from tallyweek.functions.dates import broadcast_per_date, explode_window_days
from tallyweek.operators.comparisons import compare_counts, summarize_changes
from tallyweek.operators.coverage import build_day_filter
from tallyweek.operators.rollups import events_to_counts, daily_rollup
from tallyweek.operators.runs import WEEKLY, get_successful_runs
from tallyweek.schemas import COUNT_COLUMNS
from tallyweek.storage.workspace import materialize


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return ``day, received_at, delivery_id`` for the latest delivery of each resent day."""
    latest = F.max(struct("received_at", "delivery_id")).alias("latest")
    return deliveries.groupBy("day").agg(latest).select("day", "latest.*")


def get_latest_delivery_events(
    resent_events: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return the events of each day's latest delivery, with their ``day``. Also supports streaming input."""
    return resent_events.join(
        broadcast_per_date(get_latest_deliveries(deliveries).drop("received_at")),
        "delivery_id",
    )


def build_delivery_rollup(events: DataFrame) -> DataFrame:
    """Build the daily rollup of resent events, keeping each row's source ``delivery_id``."""
    return events.groupBy("day", "email", "delivery_id").agg(*count_actions())


def compute_restatement_diff(
    events: DataFrame, deliveries: DataFrame, resent_events: DataFrame
) -> DataFrame:
    """Return the daily rows that the latest deliveries add, remove or change, with the delta of each count."""
    original_events = events.filter(build_day_filter(deliveries))
    changes = compare_counts(
        events_to_counts(original_events),
        events_to_counts(get_latest_delivery_events(resent_events, deliveries)),
    )
    return changes.filter(col("change_type") != "unchanged")


def build_daily_count_history(
    events: DataFrame, deliveries: DataFrame, resent_events: DataFrame
) -> DataFrame:
    """Build the SCD Type 2 history of daily rows; consecutive versions with equal counts share one validity interval.

    Most days are never resent. Their rollup is their entire history, so they skip the version comparison.
    """
    was_resent = build_day_filter(deliveries)
    resent_history = _build_resent_day_history(
        events.filter(was_resent), _assign_delivery_versions(deliveries), resent_events
    )
    original_history = daily_rollup(events.filter(~was_resent)).withColumn(
        "first_version", lit(0)
    )
    return resent_history.unionByName(original_history, allowMissingColumns=True)


def build_weekly_reports_as_of_runs(
    job_runs: DataFrame,
    events: DataFrame,
    deliveries: DataFrame,
    resent_events: DataFrame,
) -> DataFrame:
    """Rebuild each successful weekly run's report from the versions that were current when it started."""
    versions = _assign_delivery_versions(deliveries)
    run_versions = _get_versions_as_of_runs(
        get_successful_runs(job_runs, WEEKLY), versions
    )
    counts = _build_report_input_counts(events, versions, resent_events, run_versions)
    return (
        counts.join(run_versions, ["day", "version"])
        .groupBy("run_id", "target_date", "email")
        .agg(*sum_counts())
    )


def find_stale_reports(
    job_runs: DataFrame,
    events: DataFrame,
    deliveries: DataFrame,
    resent_events: DataFrame,
) -> DataFrame:
    """Find published reports with a day resent after their last run, and summarize what a restatement would change.

    Reports that are empty both before and after restatement are omitted.
    """
    versions = _assign_delivery_versions(deliveries)
    latest_runs = (
        get_successful_runs(job_runs, WEEKLY)
        .groupBy("date")
        .agg(F.max(struct("started_at", "run_id")).alias("last"))
        .select("date", "last.*")
    )
    latest_versions = versions.groupBy("day").agg(F.max("version").alias("newest"))
    is_stale = bool_or(col("version") < col("newest")).over(
        Window.partitionBy("target_date")
    )
    stale_report_days = materialize(
        _get_versions_as_of_runs(latest_runs, versions)
        .join(latest_versions, "day", "left")
        .fillna({"newest": 0})
        .withColumn("overtaken", is_stale)
        .filter("overtaken"),
        "stale-report-days",
    )
    counts = _build_report_input_counts(
        events, versions, resent_events, stale_report_days
    )
    published, current = (
        counts.join(
            broadcast_per_date(
                stale_report_days.withColumn("version", col(version_column))
            ),
            ["day", "version"],
        )
        for version_column in ("version", "newest")
    )
    return summarize_changes(
        compare_counts(published, current, "target_date"), "target_date"
    )


def _assign_delivery_versions(deliveries: DataFrame) -> DataFrame:
    day_window = Window.partitionBy("day").orderBy("received_at", "delivery_id")
    return deliveries.withColumn("version", row_number().over(day_window).cast("long"))


def _aggregate_counts_by_version(
    events: DataFrame, versions: DataFrame, resent_events: DataFrame
) -> DataFrame:
    original_counts = daily_rollup(events).withColumn("version", lit(0).cast("long"))
    resent_counts = (
        resent_events.groupBy("delivery_id", "email")
        .agg(*count_actions())
        .join(versions, "delivery_id")
    )
    return original_counts.unionByName(resent_counts.select(*original_counts.columns))


def _build_resent_day_history(
    events: DataFrame, versions: DataFrame, resent_events: DataFrame
) -> DataFrame:
    versioned_counts = _aggregate_counts_by_version(
        events, versions, resent_events
    ).withColumn("counts", struct(*COUNT_COLUMNS))
    version_window = Window.partitionBy("day", "email").orderBy("version")

    def matches_adjacent_version(offset: int) -> Column:
        adjacent_row = lead(struct("version", "counts"), offset).over(version_window)
        return adjacent_row.eqNullSafe(
            struct((col("version") + offset).alias("version"), "counts")
        )

    # Once interior rows are dropped, an interval ends either on its first row or on the next row.
    last_version = when(col("ends"), col("version")).otherwise(
        lead("version").over(version_window)
    )
    intervals = (
        versioned_counts.withColumns(
            {
                "starts": ~matches_adjacent_version(-1),
                "ends": ~matches_adjacent_version(1),
            }
        )
        .filter(col("starts") | col("ends"))
        .withColumn("next_version", last_version + 1)
        .filter("starts")
        .withColumnRenamed("version", "first_version")
    )
    version_times = versions.select("day", "version", "received_at")
    return (
        intervals.join(
            version_times.toDF("day", "first_version", "valid_from"),
            ["day", "first_version"],
            "left",
        )
        .join(
            version_times.toDF("day", "next_version", "valid_to"),
            ["day", "next_version"],
            "left",
        )
        .select(
            "day", "email", "first_version", "valid_from", "valid_to", *COUNT_COLUMNS
        )
    )


def _build_report_input_counts(
    events: DataFrame,
    versions: DataFrame,
    resent_events: DataFrame,
    run_versions: DataFrame,
) -> DataFrame:
    """Return counts per version, repartitioned by email so that fanning them out to many reports needs no shuffle."""
    return _aggregate_counts_by_version(
        events.filter(build_day_filter(run_versions)), versions, resent_events
    ).repartition("email")


def _get_versions_as_of_runs(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Return ``run_id, target_date, day, version`` via an as-of join, implemented as a union and a per-day window."""
    run_days = runs.select(
        "run_id",
        col("date").alias("target_date"),
        explode_window_days("date").alias("day"),
        col("started_at").alias("at"),
        lit(0).cast("long").alias("version"),
    )
    version_times = versions.select("day", col("received_at").alias("at"), "version")
    return (
        run_days.unionByName(version_times, allowMissingColumns=True)
        .withColumn(
            "version", F.max("version").over(Window.partitionBy("day").orderBy("at"))
        )
        .filter(col("run_id").isNotNull())
        .drop("at")
    )
