"""Import jobs that load raw files and legacy data into typed tables."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyweek.functions.dates import format_dates
from tallyweek.jobs.daily import store_counts
from tallyweek.operators.legacy import (
    flag_repairable_days,
    remap_legacy_columns,
    compute_unrepairable_totals,
)
from tallyweek.schemas import DAILY_COUNTS
from tallyweek.sources.files import DatedFiles, find_dated_files
from tallyweek.sources.literals import create_literal_df
from tallyweek.sources.raw_log import get_malformed_loaded_lines, to_loaded_events
from tallyweek.sources.rollup_files import parse_rollup_files
from tallyweek.storage.stores import (
    REPAIRED,
    daily_store,
    event_store,
    quarantine_table,
    refused_files,
    unrepaired_totals_table,
)
from tallyweek.storage.tables import PartitionedTable, collect_partition_values
from tallyweek.storage.workspace import scratch

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ImportResult:
    """Summary of an import: days overwritten, rows written and any invalid input."""

    days: list[date]
    rows: int
    bad_lines: int
    misnamed_files: list[str]
    refused_files: int = 0


@dataclass(frozen=True)
class LoadedRollups:
    """Counts parsed from rollup files, and the days with at least one accepted file."""

    counts: DataFrame
    days: list[date]
    bad_lines: int
    refused_files: int


@dataclass(frozen=True)
class RepairResult:
    repaired_days: list[date]
    unrepairable_days: list[date]


def ingest_raw_logs(
    spark: SparkSession, input_dir: str, events_path: str
) -> ImportResult:
    """Load all raw log files into the event table, overwriting their day partitions.

    Malformed lines are loaded with a flag, and their raw text is written to the quarantine table.
    """
    files = find_dated_files(spark, input_dir)
    if not files.days:
        return ImportResult([], 0, 0, files.misnamed)
    events_table = event_store(spark, events_path)
    written = events_table.replace(
        to_loaded_events(files.lines()), files.days, regroup=False
    )
    quarantined = quarantine_table(events_table).replace(
        get_malformed_loaded_lines(events_table.read(files.days)), files.days
    )
    log.info("Loaded %d events, %d of them malformed", written.rows, quarantined.rows)
    return ImportResult(files.days, written.rows, quarantined.rows, files.misnamed)


def import_rollup_files(
    spark: SparkSession, rollup_dir: str, daily_path: str, quoted: bool = False
) -> ImportResult:
    """Load legacy daily rollup files into the daily store, rejecting files with an unexpected header.

    If all files for a day are rejected, its existing partition is left unchanged.
    """
    files = find_dated_files(spark, rollup_dir)
    daily_table = daily_store(spark, daily_path)
    with scratch(spark):
        loaded = load_rollup_files(
            files, daily_table, match_by_name=False, quoted=quoted
        )
        written = store_counts(loaded.counts, daily_table, loaded.days)
    log.info("Imported %d daily rows for %s", written.rows, format_dates(loaded.days))
    return ImportResult(
        loaded.days,
        written.rows,
        loaded.bad_lines,
        files.misnamed,
        loaded.refused_files,
    )


def load_rollup_files(
    files: DatedFiles,
    target_table: PartitionedTable,
    *,
    match_by_name: bool,
    quoted: bool
) -> LoadedRollups:
    """Parse rollup files, recording rejected files and malformed lines in the target's sidecar tables."""
    if not files.days:
        return LoadedRollups(
            create_literal_df(target_table.spark, DAILY_COUNTS, []), [], 0, 0
        )
    parsed = parse_rollup_files(files, match_by_name=match_by_name, quoted=quoted)
    rejected_file_count = (
        refused_files(target_table)
        .replace(parsed.files.filter(~col("accepted")), files.days)
        .rows
    )
    if rejected_file_count:
        log.warning(
            "%d files refused for their header; see %s",
            rejected_file_count,
            refused_files(target_table).path,
        )
    bad_line_count = (
        quarantine_table(target_table).replace(parsed.bad_lines, files.days).rows
    )
    if bad_line_count:
        log.warning(
            "%d bad lines left out; see %s",
            bad_line_count,
            quarantine_table(target_table).path,
        )
    return LoadedRollups(
        parsed.counts,
        collect_partition_values(parsed.files.filter("accepted"), "day"),
        bad_line_count,
        rejected_file_count,
    )


def repair_legacy_counts(legacy_df: DataFrame, daily_path: str) -> RepairResult:
    """Remap mislabelled legacy rollups into the daily store, excluding days whose column layout is unknown."""
    daily_table = daily_store(legacy_df.sparkSession, daily_path)
    repairable_flags = sorted(flag_repairable_days(legacy_df).collect())
    unrepairable_days = [day for day, repairable in repairable_flags if not repairable]
    is_unrepairable = col("day").isin(unrepairable_days)
    written = daily_table.replace(
        remap_legacy_columns(legacy_df.filter(~is_unrepairable)).withColumn(
            "origin", lit(REPAIRED)
        )
    )
    unrepaired_totals_table(daily_table).replace(
        compute_unrepairable_totals(legacy_df.filter(is_unrepairable)),
        written.partitions,
    )
    if unrepairable_days:
        log.warning(
            "Column layout unknown, kept out of the store: %s",
            format_dates(unrepairable_days),
        )
    return RepairResult(written.partitions, unrepairable_days)
