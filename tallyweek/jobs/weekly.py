"""Jobs that publish weekly reports from the daily store, from daily rollup files, or from the previous report."""

import dataclasses
import logging
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyweek.functions.dates import (
    DAYS_PER_WEEK,
    DateLike,
    dates_between,
    source_days_for_targets,
    format_dates,
    parse_date,
    window_dates,
)
from tallyweek.jobs.imports import load_rollup_files
from tallyweek.operators.comparisons import compare_counts
from tallyweek.operators.reports import (
    roll_report_forward,
    compute_trailing_window_totals,
)
from tallyweek.operators.rollups import build_weekly_rollup, build_weekly_rollups
from tallyweek.schemas import ROLLING_STORE
from tallyweek.sources.files import find_dated_files
from tallyweek.storage.filesystem import Location
from tallyweek.storage.stores import daily_store, sidecar_path, weekly_store
from tallyweek.storage.tables import PartitionedTable, Written, collect_partition_values
from tallyweek.storage.workspace import scratch

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WeeklyResult:
    """Summary of a published report: row count, source days and any rejected input."""

    target: date
    rows: int
    processed_days: list[date]
    missing_days: list[date]
    refused_files: int = 0
    bad_lines: int = 0


def run_weekly(
    spark: SparkSession, daily_path: str, weekly_path: str, target: DateLike
) -> WeeklyResult:
    """Aggregate the seven daily partitions before the target date and write the report to that date's partition.

    Missing days only cause a warning. If all seven are missing, nothing is written.
    """
    target = parse_date(target)
    daily_table = daily_store(spark, daily_path)
    processed_days = daily_table.present(window_dates(target))
    return _publish_report(
        daily_table.read(processed_days),
        processed_days,
        weekly_store(spark, weekly_path),
        target,
    )


def run_weekly_from_files(
    spark: SparkSession,
    rollup_dir: str,
    weekly_path: str,
    target: DateLike,
    quoted: bool = False,
) -> WeeklyResult:
    """Publish a weekly report from daily rollup CSV files, matching each file's columns by its header."""
    target = parse_date(target)
    files = find_dated_files(spark, rollup_dir, window_dates(target))
    weekly_table = weekly_store(spark, weekly_path)
    with scratch(spark):
        loaded = load_rollup_files(
            files, weekly_table, match_by_name=True, quoted=quoted
        )
        result = _publish_report(loaded.counts, loaded.days, weekly_table, target)
    return dataclasses.replace(
        result, refused_files=loaded.refused_files, bad_lines=loaded.bad_lines
    )


def rebuild_reports(
    daily_table: PartitionedTable,
    weekly_table: PartitionedTable,
    targets: Iterable[date],
) -> Written:
    """Rebuild reports in a single pass over their daily partitions, clearing any report that now has no rows."""
    targets = list(targets)
    return weekly_table.replace(
        build_weekly_rollups(
            daily_table.read(source_days_for_targets(targets)), targets
        ),
        targets,
    )


def find_outdated_reports(
    spark: SparkSession, daily_path: str, weekly_path: str
) -> list[date]:
    """Return the target dates whose stored report no longer matches the sum of its daily partitions."""
    weekly_table = weekly_store(spark, weekly_path)
    targets = weekly_table.folders()
    recomputed_df = build_weekly_rollups(
        daily_store(spark, daily_path).read(source_days_for_targets(targets)), targets
    )
    changes = compare_counts(weekly_table.read(), recomputed_df, "target_date")
    return collect_partition_values(
        changes.filter(col("change_type") != "unchanged"), "target_date"
    )


def rolling_store(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the rolling report table, whose ``active_days`` column lets reports be computed incrementally."""
    return PartitionedTable(spark, path, ROLLING_STORE, "target_date")


def roll_forward(
    spark: SparkSession,
    daily_path: str,
    rolling_path: str,
    first: DateLike,
    last: DateLike,
) -> list[date]:
    """Write the reports from ``first`` through ``last``, and return the target dates computed by this run.

    Each report records its daily partition versions, and is computed only if it is missing or a version has changed.
    An update reads the previous report and two days, or the full week if the previous report is also missing or stale.
    """
    first, last = parse_date(first), parse_date(last)
    daily_table = daily_store(spark, daily_path)
    rolling_table = rolling_store(spark, rolling_path)
    manifest_dir = Location(spark, sidecar_path(rolling_table, "day_versions"))
    stored_targets = set(rolling_table.folders())
    day_versions = {
        day: daily_table.version(day)
        for day in dates_between(first - timedelta(DAYS_PER_WEEK + 1), last)
    }

    def build_manifest(target: date) -> str:
        return "\n".join(day_versions[day] for day in window_dates(target))

    def is_up_to_date(target: date) -> bool:
        manifest_file = manifest_dir / str(target)
        return (
            target in stored_targets
            and manifest_file.exists()
            and manifest_file.read_text() == build_manifest(target)
        )

    pending_targets = [
        target for target in dates_between(first, last) if not is_up_to_date(target)
    ]
    for target in pending_targets:
        previous_day = target - timedelta(1)
        expired_day = target - timedelta(DAYS_PER_WEEK + 1)
        if is_up_to_date(previous_day):
            report = roll_report_forward(
                rolling_table.read([previous_day]),
                daily_table.read([previous_day, expired_day]),
                target,
            )
        else:
            report = compute_trailing_window_totals(
                daily_table.read(window_dates(target)), target, [DAYS_PER_WEEK]
            )
        rolling_table.replace(
            report.withColumn("target_date", lit(target)), [target], regroup=False
        )
        (manifest_dir / str(target)).write_text(build_manifest(target))
        stored_targets.add(target)
    return pending_targets


def log_window_coverage(target: date, days_with_data: Collection[date]) -> list[date]:
    """Log which days of a report's window are present and which are missing, and return the missing days."""
    missing_days = [day for day in window_dates(target) if day not in days_with_data]
    if missing_days:
        log.warning("Report %s lacks the days %s", target, format_dates(missing_days))
    if len(missing_days) < DAYS_PER_WEEK:
        log.info(
            "Report %s sums the days %s",
            target,
            format_dates(sorted(set(window_dates(target)) - set(missing_days))),
        )
    return missing_days


def _publish_report(
    daily_counts: DataFrame,
    processed_days: list[date],
    weekly_table: PartitionedTable,
    target: date,
) -> WeeklyResult:
    missing_days = log_window_coverage(target, processed_days)
    row_count = 0
    if processed_days:
        report = build_weekly_rollup(daily_counts, target).withColumn(
            "target_date", lit(target)
        )
        row_count = weekly_table.replace(report, regroup=False).rows
    if not row_count:
        log.warning("Report %s has no data; nothing written", target)
    return WeeklyResult(target, row_count, processed_days, missing_days)
