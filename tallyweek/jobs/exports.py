"""Export events and reports as CSV."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from tallyweek.functions.dates import DateLike, parse_date
from tallyweek.functions.times import strict_time
from tallyweek.schemas import ACTION_LOG, EXPORTED_LINES
from tallyweek.sources.raw_log import (
    is_log_serializable,
    format_log_line,
    format_log_time,
    parse_log_lines,
)
from tallyweek.storage.csv_files import write_report_file
from tallyweek.storage.stores import sidecar_table
from tallyweek.storage.tables import PartitionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportResult:
    days: list[date]
    lines: int
    set_aside: int


def raw_log_table(spark: SparkSession, export_dir: str) -> PartitionedTable:
    """Return the table of raw log lines, partitioned by day. The daily job accepts it as an input directory."""
    return PartitionedTable(spark, export_dir, EXPORTED_LINES, "day", "text")


def quarantined_events_table(export_table: PartitionedTable) -> PartitionedTable:
    """Return the sidecar table for events that cannot be serialized in the raw log format."""
    return sidecar_table(export_table, "set_aside", ACTION_LOG)


def export_raw_log(
    events: DataFrame, export_dir: str, *, lossless: bool = False
) -> ExportResult:
    """Write events as headerless CSV partitioned by ``day``, overwriting earlier exports of those days.

    The format has no quoting, so events containing a comma or a line break are quarantined. Each task writes
    events as it reads them, so they are neither shuffled nor held in memory. An empty email or action would be read
    back as null and a timestamp would lose its fractional seconds, so a ``lossless`` export quarantines those too.
    """
    export_table = raw_log_table(events.sparkSession, export_dir)
    is_exportable = is_log_serializable()
    if lossless:
        is_lossy = substring("email", 1, 1).isin("", "\N{BYTE ORDER MARK}") | (
            col("action") == ""
        )
        is_lossy |= ~col("dt").eqNullSafe(strict_time(format_log_time()))
        is_exportable &= ~is_lossy.eqNullSafe(True)
    written = export_table.replace(
        events.filter(is_exportable).select("day", format_log_line().alias("line")),
        regroup=False,
    )
    quarantined = quarantined_events_table(export_table).replace(
        events.filter(~is_exportable), written.partitions
    )
    export_table.empty(set(quarantined.partitions) - set(written.partitions))
    if quarantined.rows:
        log.warning(
            "%d events do not fit the format; see %s",
            quarantined.rows,
            quarantined_events_table(export_table).path,
        )
    return ExportResult(
        sorted({*written.partitions, *quarantined.partitions}),
        written.rows,
        quarantined.rows,
    )


def read_exported_events(
    spark: SparkSession, export_dir: str, days: Iterable[date]
) -> DataFrame:
    """Read the exported events for the given days, including quarantined events."""
    export_table = raw_log_table(spark, export_dir)
    days = list(days)
    return (
        parse_log_lines(export_table.read(days))
        .select(ACTION_LOG.names)
        .union(quarantined_events_table(export_table).read(days))
    )


def export_report(
    report: DataFrame,
    export_dir: str,
    report_date: DateLike,
    *,
    keep_null_email: bool = False,
) -> DataFrame:
    """Write a daily or weekly report as ``<export_dir>/YYYY-MM-DD.csv``, and return its numbered lines."""
    rows = report if keep_null_email else report.filter(col("email").isNotNull())
    return write_report_file(rows, export_dir, f"{parse_date(report_date)}.csv")
