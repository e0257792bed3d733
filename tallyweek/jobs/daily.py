"""Load the daily store from raw log files, ingested events or existing counts."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from tallyweek.functions.counts import count_actions
from tallyweek.functions.dates import DateLike, format_dates, parse_date
from tallyweek.operators.rollups import consolidate, daily_rollup
from tallyweek.sources.files import DatedFiles, find_dated_files
from tallyweek.sources.raw_log import parse_log_lines
from tallyweek.storage.stores import (
    FRESH,
    STORED,
    applied_deliveries_ledger,
    daily_store,
    quarantine_table,
)
from tallyweek.storage.tables import PartitionedTable, Written, collect_partition_values
from tallyweek.storage.workspace import temporarily_materialized

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyResult:
    """Run summary: the days overwritten, their row and malformed-line counts, and the corrected days skipped."""

    days: list[date]
    rows: int
    malformed_lines: int
    corrected_days: list[date] = field(default_factory=list)


def run_daily(
    spark: SparkSession,
    input_dir: str,
    daily_path: str,
    day: DateLike,
    undo_corrections: bool = False,
) -> DailyResult:
    """Aggregate one date's raw log files and overwrite that date's partition.

    If there is no file for the date, the store is unchanged and the job still succeeds. Files that exist
    but are empty mean there was no activity, so the partition is emptied. A day that a delivery has
    corrected is skipped unless ``undo_corrections`` is set.
    """
    day = parse_date(day)
    files = find_dated_files(spark, input_dir, [day])
    if not files.days:
        log.warning("No log file for %s in %s; nothing written", day, input_dir)
    return store_log_files(files, daily_store(spark, daily_path), undo_corrections)


def store_log_files(
    files: DatedFiles, daily_table: PartitionedTable, undo_corrections: bool = False
) -> DailyResult:
    """Overwrite the partitions for these files. Malformed lines are counted as usual and also quarantined."""
    skipped_days = [] if undo_corrections else corrected_days(daily_table, files.days)
    files = files.on(set(files.days) - set(skipped_days))
    if not files.days:
        return DailyResult([], 0, 0, skipped_days)
    with temporarily_materialized(_aggregate_log_lines(files.lines())) as aggregated:
        is_malformed = col("line").isNotNull()
        quarantined = quarantine_table(daily_table).replace(
            parse_log_lines(aggregated.filter(is_malformed)), files.days
        )
        written = _replace_days(
            aggregated.filter(~is_malformed), FRESH, daily_table, files.days
        )
    if quarantined.rows:
        log.warning(
            "%d malformed lines kept in %s",
            quarantined.rows,
            quarantine_table(daily_table).path,
        )
    log.info("Stored %d daily rows for %s", written.rows, format_dates(files.days))
    return DailyResult(files.days, written.rows, quarantined.rows, skipped_days)


def corrected_days(daily_table: PartitionedTable, days: Iterable[date]) -> list[date]:
    """Return the subset of ``days`` corrected by a delivery. Reprocessing their original events would revert them."""
    ledger = applied_deliveries_ledger(daily_table)
    corrected = (
        sorted(set(days).intersection(collect_partition_values(ledger.read(), "day")))
        if ledger.exists()
        else []
    )
    if corrected:
        log.warning("Kept the resent version of %s", format_dates(corrected))
    return corrected


def store_events(
    events: DataFrame, daily_table: PartitionedTable, days: Iterable[date] = ()
) -> Written:
    """Aggregate events and overwrite their day partitions. Any of ``days`` without events is emptied."""
    return _replace_days(daily_rollup(events), FRESH, daily_table, days)


def store_counts(
    counts: DataFrame, daily_table: PartitionedTable, days: Iterable[date] = ()
) -> Written:
    """Sum existing daily counts by day and email, and overwrite partitions as ``store_events`` does."""
    return _replace_days(consolidate(counts), STORED, daily_table, days)


def _aggregate_log_lines(lines: DataFrame) -> DataFrame:
    """Return the daily rollup plus the malformed lines (rows with a non-null ``line``) from a single scan.

    A malformed line enters the aggregation twice: once to be counted like any other, and once under a unique
    grouping key that preserves its raw text.
    """
    passthrough_flags = when(col("malformed"), lit([False, True])).otherwise(
        lit([False])
    )
    passthrough_keys = (
        expr(f"if(carried, {name}, null) as {name}")
        for name in ("number", "folder", "line")
    )
    return (
        parse_log_lines(lines)
        .withColumn("carried", explode(passthrough_flags))
        .withColumn("number", monotonically_increasing_id())
        .groupBy("day", "email", *passthrough_keys)
        .agg(*count_actions())
    )


def _replace_days(
    counts: DataFrame, origin: str, daily_table: PartitionedTable, days: Iterable[date]
) -> Written:
    days = list(days)
    return daily_table.replace(
        counts.withColumn("origin", lit(origin)), days, regroup=len(days) != 1
    )
