"""Scheduler entry points: the morning run, backfills, and daily and weekly catch-up jobs."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tallyweek.functions.dates import (
    DateLike,
    dates_between,
    is_in_dates,
    format_dates,
    parse_date,
    targets_affected_by,
)
from tallyweek.jobs.daily import (
    DailyResult,
    corrected_days,
    run_daily,
    store_events,
    store_log_files,
)
from tallyweek.jobs.exports import export_report
from tallyweek.jobs.weekly import WeeklyResult, rebuild_reports, run_weekly
from tallyweek.operators.rollups import daily_rollup, build_weekly_rollups
from tallyweek.operators.runs import DAILY, WEEKLY, get_successful_runs
from tallyweek.sources.files import find_dated_files
from tallyweek.storage.stores import daily_store, completed_dates_ledger, weekly_store
from tallyweek.storage.tables import PartitionedTable, collect_partition_values
from tallyweek.storage.workspace import scratch

log = logging.getLogger(__name__)

Result = TypeVar("Result")

DATES_PER_BATCH = 31


@dataclass(frozen=True)
class MorningResult:
    daily: DailyResult
    weekly: WeeklyResult


@dataclass(frozen=True)
class BackfillResult:
    daily: DailyResult
    targets: list[date]
    days_without_files: list[date]
    misnamed_files: list[str]


def run_morning(
    spark: SparkSession,
    input_dir: str,
    daily_path: str,
    weekly_path: str,
    logical_date: DateLike,
    export_dir: str | None = None,
    retries: int = 1,
) -> MorningResult:
    """Roll up the day before the logical date, then publish the logical date's weekly report.

    If ``export_dir`` is set, the report is also exported there as ``YYYY-MM-DD.csv``. A failed stage is
    retried; if it still fails, its error is raised and no later stage runs.
    """
    run_date = parse_date(logical_date)
    daily_result = _run_with_retries(
        DAILY,
        retries,
        lambda: run_daily(spark, input_dir, daily_path, run_date - timedelta(1)),
    )
    weekly_result = _run_with_retries(
        WEEKLY, retries, lambda: run_weekly(spark, daily_path, weekly_path, run_date)
    )
    if export_dir and weekly_result.rows:
        report = weekly_store(spark, weekly_path).read([run_date])
        with scratch(spark):
            _run_with_retries(
                "export", retries, lambda: export_report(report, export_dir, run_date)
            )
    return MorningResult(daily_result, weekly_result)


def run_backfill(
    spark: SparkSession,
    input_dir: str,
    daily_path: str,
    weekly_path: str,
    first: DateLike | None = None,
    last: DateLike | None = None,
    undo_corrections: bool = False,
) -> BackfillResult:
    """Rebuild every day that has raw log files, and every weekly report that covers one of them.

    ``first`` and ``last`` limit the date range. Reports read their remaining days from the daily store.
    Days corrected by a delivery are left unchanged unless ``undo_corrections`` is set.
    """
    first, last = (
        None if bound is None else parse_date(bound) for bound in (first, last)
    )
    days = dates_between(first, last) if first and last else None
    files = find_dated_files(spark, input_dir, days).between(
        first or date.min, last or date.max
    )
    daily_table = daily_store(spark, daily_path)
    daily_result = store_log_files(files, daily_table, undo_corrections)
    if not files.days:
        log.warning("No log files to backfill in %s; nothing written", input_dir)
        return BackfillResult(daily_result, [], [], files.misnamed)
    missing_days = sorted(
        set(dates_between(first or files.days[0], last or files.days[-1]))
        - set(files.days)
    )
    if missing_days:
        log.warning("No log files for %s", format_dates(missing_days))
    weekly_result = rebuild_reports(
        daily_table, weekly_store(spark, weekly_path), targets_affected_by(files.days)
    )
    return BackfillResult(
        daily_result, weekly_result.partitions, missing_days, files.misnamed
    )


def refresh_day(
    spark: SparkSession,
    input_dir: str,
    daily_path: str,
    weekly_path: str,
    day: DateLike,
    undo_corrections: bool = False,
) -> BackfillResult:
    """Reprocess one day with late or corrected files, and rebuild the seven reports that depend on it."""
    return run_backfill(
        spark, input_dir, daily_path, weekly_path, day, day, undo_corrections
    )


def resume_daily(
    events: DataFrame,
    job_runs: DataFrame,
    daily_path: str,
    dates_per_step: int = DATES_PER_BATCH,
) -> list[date]:
    """Roll up and return the days in the event log that have no successful daily run and were not resent."""
    daily_table = daily_store(events.sparkSession, daily_path)

    def write_batch(days: list[date]) -> None:
        store_events(events.filter(is_in_dates("day", days)), daily_table, days)

    days = collect_partition_values(events, "day")
    due_dates = sorted(set(days) - set(corrected_days(daily_table, days)))
    return _backfill_pending_dates(
        due_dates,
        get_successful_runs(job_runs, DAILY),
        daily_table,
        write_batch,
        dates_per_step,
    )


def catch_up_weekly(
    events: DataFrame,
    job_runs: DataFrame,
    weekly_path: str,
    dates_per_step: int = DATES_PER_BATCH,
) -> list[date]:
    """Publish the reports that are due and have data but no successful run, and return their target dates.

    A report is due if its target date is no later than the day after the latest day in the event log.
    """
    weekly_table = weekly_store(events.sparkSession, weekly_path)
    days = collect_partition_values(events, "day")
    due_dates = [
        target
        for target in targets_affected_by(days)
        if target <= days[-1] + timedelta(1)
    ]

    def write_batch(targets: list[date]) -> None:
        weekly_table.replace(
            build_weekly_rollups(daily_rollup(events), targets), targets
        )

    return _backfill_pending_dates(
        due_dates,
        get_successful_runs(job_runs, WEEKLY),
        weekly_table,
        write_batch,
        dates_per_step,
    )


def _backfill_pending_dates(
    due_dates: list[date],
    successful_runs: DataFrame,
    store: PartitionedTable,
    write_batch: Callable[[list[date]], None],
    step: int,
) -> list[date]:
    """Write the due dates that neither the scheduler nor an earlier call has completed.

    Each batch is checkpointed only after it is written, so an interruption loses at most one batch of progress.
    """
    ledger = completed_dates_ledger(store)
    completed_dates = set(
        collect_partition_values(
            successful_runs.select("date").union(ledger.read()), "date"
        )
    )
    pending_dates = [day for day in due_dates if day not in completed_dates]
    for start in range(0, len(pending_dates), step):
        batch_dates = pending_dates[start : start + step]
        write_batch(batch_dates)
        ledger.append({"date": day} for day in batch_dates)
        log.info("Finished %s in %s", format_dates(batch_dates), store.path)
    return pending_dates


def _run_with_retries(
    stage: str, retries: int, run_stage: Callable[[], Result]
) -> Result:
    for _ in range(retries):
        try:
            return run_stage()
        except Exception:
            log.exception("The %s stage failed; trying again", stage)
    return run_stage()
