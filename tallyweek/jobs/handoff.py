"""Daily and weekly stages that use CSV for both intermediate and final output, preserving every email and count."""

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyweek.functions.dates import (
    source_days_for_targets,
    is_in_dates,
    format_dates,
    targets_affected_by,
)
from tallyweek.jobs.imports import load_rollup_files
from tallyweek.jobs.weekly import log_window_coverage
from tallyweek.operators.rollups import daily_rollup, build_weekly_rollups
from tallyweek.sources.files import find_dated_files
from tallyweek.storage.csv_files import daily_csv_store, weekly_csv_store
from tallyweek.storage.tables import Written
from tallyweek.storage.workspace import scratch

log = logging.getLogger(__name__)


def write_daily_csv(
    events: DataFrame, daily_dir: str, days: Iterable[date] | None = None
) -> Written:
    """Aggregate the events for the given days (default: all) and overwrite those days' CSV files."""
    if days is not None:
        days = list(days)
        events = events.filter(is_in_dates("day", days))
    return daily_csv_store(events.sparkSession, daily_dir).replace(
        daily_rollup(events), days or ()
    )


def publish_weekly_csv(
    spark: SparkSession,
    daily_dir: str,
    weekly_dir: str,
    targets: Iterable[date] | None = None,
) -> Written:
    """Aggregate daily CSV files into weekly CSV reports for the given targets (default: all affected targets).

    Columns are matched by each file's header. Missing days log a warning, and a target without data is not written.
    """
    targets = None if targets is None else list(targets)
    files = find_dated_files(
        spark, daily_dir, None if targets is None else source_days_for_targets(targets)
    )
    targets = targets_affected_by(files.days) if targets is None else targets
    weekly_table = weekly_csv_store(spark, weekly_dir)
    with scratch(spark):
        loaded = load_rollup_files(files, weekly_table, match_by_name=True, quoted=True)
        for target in targets:
            log_window_coverage(target, loaded.days)
        written = (
            weekly_table.replace(build_weekly_rollups(loaded.counts, targets))
            if loaded.days
            else Written(0, [], [])
        )
    if empty_targets := sorted(set(targets) - set(written.partitions)):
        log.warning(
            "No data for the reports %s; nothing written", format_dates(empty_targets)
        )
    return written
