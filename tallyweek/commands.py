"""CLI handlers for jobs that need their input tables loaded, or their result written and summarized.

The first line of each docstring is the command's help text.
"""

import inspect
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from tallyweek import schemas
from tallyweek.functions.dates import DateLike
from tallyweek.jobs.erasure import erase_accounts, open_events_table
from tallyweek.jobs.exports import ExportResult, export_raw_log, export_report
from tallyweek.jobs.handoff import publish_weekly_csv, write_daily_csv
from tallyweek.jobs.imports import RepairResult, repair_legacy_counts
from tallyweek.jobs.restatement import (
    RestatementResult,
    find_incomplete_deliveries,
    restate,
)
from tallyweek.jobs.schedule import catch_up_weekly, resume_daily
from tallyweek.jobs.summaries import store_user_sketches, upsert_lifetimes
from tallyweek.jobs.weekly import find_outdated_reports
from tallyweek.models.next_week import forecast_totals, predict_lapses
from tallyweek.models.segments import segment_users
from tallyweek.operators.file_audits import audit_input_files, audit_rollup_headers
from tallyweek.plans import (
    audits,
    behaviour,
    engagement,
    estimates,
    reports,
    restatements,
    rollups,
    stores,
    streams,
)
from tallyweek.sources.files import filter_dated_lines, find_dated_files
from tallyweek.sources.raw_log import malformed_lines
from tallyweek.sources.synthetic import generate_synthetic_log
from tallyweek.sources.tables import read_table, stream_parquet, stream_table
from tallyweek.storage.csv_files import daily_csv_store
from tallyweek.storage.stores import daily_store, weekly_store
from tallyweek.storage.tables import Written
from tallyweek.streaming.activity import (
    keep_distinct_hourly_counts,
    keep_latest_actions,
    keep_sessions,
)
from tallyweek.streaming.batches import StreamRun
from tallyweek.streaming.closed_days import publish_closed_days
from tallyweek.streaming.ingest import ingest_log_stream
from tallyweek.streaming.rollups import (
    keep_daily_store,
    stream_latest_deliveries,
    keep_weekly_store,
)

# Streaming jobs that read a directory of Parquet files, each with its input schema.
STREAMS = {
    "daily": (keep_daily_store, schemas.ACTION_LOG),
    "weekly": (keep_weekly_store, schemas.DAILY_COUNTS),
    "hourly": (keep_distinct_hourly_counts, schemas.ACTION_LOG),
    "sessions": (keep_sessions, schemas.ACTION_LOG),
    "latest-action": (keep_latest_actions, schemas.ACTION_LOG),
    "closed-days": (publish_closed_days, schemas.ACTION_LOG),
}

PREDICTIONS = {"lapses": predict_lapses, "totals": forecast_totals}

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        audits,
        behaviour,
        engagement,
        estimates,
        reports,
        restatements,
        rollups,
        stores,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def resume(spark: SparkSession, data_dir: str, daily_path: str) -> dict:
    """Roll up the days in the action log that have no successful daily run."""
    events, runs = (
        read_table(spark, data_dir, name) for name in ("action_log", "job_runs")
    )
    return {"days": resume_daily(events, runs, daily_path)}


def catch_up(spark: SparkSession, data_dir: str, weekly_path: str) -> dict:
    """Publish the weekly reports whose scheduled runs were skipped or failed."""
    events, runs = (
        read_table(spark, data_dir, name) for name in ("action_log", "job_runs")
    )
    return {"targets": catch_up_weekly(events, runs, weekly_path)}


def restate_days(
    spark: SparkSession,
    data_dir: str,
    daily_path: str,
    weekly_path: str,
    since: date | None,
    hold_back_incomplete: bool,
) -> RestatementResult:
    """Apply resent days to the daily store and rewrite the affected weekly reports.

    With ``since``, only deliveries received on or after that date are applied. With ``hold_back_incomplete``,
    deliveries that are empty or far smaller than an earlier version of their day are skipped.
    """
    deliveries, resent_events = (
        read_table(spark, data_dir, name) for name in ("deliveries", "resent_log")
    )
    incomplete = []
    if hold_back_incomplete:
        incomplete = find_incomplete_deliveries(
            read_table(spark, data_dir, "action_log"), deliveries, resent_events
        )
    if since:
        deliveries = deliveries.filter(to_date("received_at") >= since)
    return restate(deliveries, resent_events, daily_path, weekly_path, incomplete)


def repair_legacy(spark: SparkSession, data_dir: str, daily_path: str) -> RepairResult:
    """Migrate the legacy writer's mislabelled rollups into the daily store."""
    return repair_legacy_counts(
        read_table(spark, data_dir, "legacy_counts"), daily_path
    )


def export_daily(
    spark: SparkSession, daily_path: str, export_dir: str, day: date, single_file: bool
) -> dict:
    """Write one stored day as CSV that keeps every email, for ``weekly-from-files`` or ``import-rollups`` to read.

    With ``single_file`` that is one sorted file YYYY-MM-DD.csv, which those commands must be told is ``quoted``.
    """
    counts = daily_store(spark, daily_path).read([day])
    if single_file:
        return {
            "rows": export_report(counts, export_dir, day, keep_null_email=True)
            .filter("line_no > 1")
            .count()
        }
    return {
        "rows": daily_csv_store(spark, export_dir)
        .replace(counts, [day], regroup=False)
        .rows
    }


def daily_csv(
    spark: SparkSession, data_dir: str, daily_dir: str, day: date | None
) -> Written:
    """Aggregate the action log into daily CSV files, for one day or all days."""
    return write_daily_csv(
        read_table(spark, data_dir, "action_log"), daily_dir, [day] if day else None
    )


def weekly_csv(
    spark: SparkSession, daily_dir: str, weekly_dir: str, target: date | None
) -> Written:
    """Aggregate daily CSV files into weekly CSV reports, for one target date or all of them."""
    return publish_weekly_csv(
        spark, daily_dir, weekly_dir, [target] if target else None
    )


def erase(
    spark: SparkSession,
    events_path: str,
    daily_path: str,
    weekly_path: str,
    address: list[str],
    domain: list[str],
) -> dict:
    """Erase email addresses and entire domains from the stored events, daily counts and weekly reports."""
    tables = {
        "events": open_events_table(spark, events_path),
        "daily": daily_store(spark, daily_path),
        "weekly": weekly_store(spark, weekly_path),
    }
    return {
        "erased": [
            vars(record)
            for record in erase_accounts(tables, address, domain)
            if record.erased_rows
        ]
    }


def export_weekly(
    spark: SparkSession, weekly_path: str, export_dir: str, target: date
) -> dict:
    """Export one stored weekly report as a sorted file YYYY-MM-DD.csv."""
    return {
        "lines": export_report(
            weekly_store(spark, weekly_path).read([target]), export_dir, target
        ).count()
    }


def export_log(spark: SparkSession, data_dir: str, export_dir: str) -> ExportResult:
    """Export the action log as raw log files."""
    return export_raw_log(read_table(spark, data_dir, "action_log"), export_dir)


def audit_logs(spark: SparkSession, input_dir: str, output: str) -> dict:
    """Write the status of every raw log file and the location of every malformed line to a new directory."""
    lines = find_dated_files(spark, input_dir).numbered_lines()
    audit_input_files(lines).write.parquet(f"{output}/files")
    filter_dated_lines(malformed_lines(lines)).select(
        *schemas.QUARANTINED_LINES.names
    ).write.parquet(f"{output}/lines")
    return {
        "files": _count_by_column(spark, f"{output}/files", "status"),
        "lines": _count_by_column(spark, f"{output}/lines", "reason"),
    }


def audit_rollups(spark: SparkSession, rollup_dir: str, output: str) -> dict:
    """Write the header status of every daily rollup file to a new directory."""
    audit_rollup_headers(
        find_dated_files(spark, rollup_dir).numbered_lines()
    ).write.parquet(output)
    return {"files": _count_by_column(spark, output, "status")}


def audit_reports(spark: SparkSession, daily_path: str, weekly_path: str) -> dict:
    """List the stored weekly reports that no longer match the daily store."""
    return {"outdated": find_outdated_reports(spark, daily_path, weekly_path)}


def generate(spark: SparkSession, output_dir: str, **shape) -> ExportResult:
    """Generate synthetic raw log files for experiments and load tests."""
    return export_raw_log(generate_synthetic_log(spark, **shape), output_dir)


def update_lifetimes(spark: SparkSession, daily_path: str, lifetime_path: str) -> dict:
    """Upsert unprocessed days from the daily store into the lifetime totals table."""
    return {
        "days": upsert_lifetimes(daily_store(spark, daily_path).read(), lifetime_path)
    }


def update_sketches(
    spark: SparkSession, daily_path: str, sketch_path: str, day: date | None
) -> dict:
    """Write user sketches for one stored day or all days."""
    daily_counts = daily_store(spark, daily_path).read([day] if day else None)
    return {"days": store_user_sketches(daily_counts, sketch_path).partitions}


def segment(
    spark: SparkSession, daily_path: str, centres_path: str, output: str
) -> dict:
    """Write each user's segment to a new directory, fitting the cluster centres first if none are saved."""
    segment_users(daily_store(spark, daily_path).read(), centres_path).write.parquet(
        output
    )
    return {"users": _count_by_column(spark, output, "segment")}


def predict(
    spark: SparkSession, kind: str, daily_path: str, output: str, cutoff: date
) -> dict:
    """Write predictions for the week starting at the cutoff to a new directory, and evaluate them against actuals."""
    backtest = PREDICTIONS[kind](daily_store(spark, daily_path).read(), cutoff)
    backtest.predictions.write.parquet(output)
    return {
        name: value for name, value in vars(backtest).items() if name != "predictions"
    }


def stream(
    spark: SparkSession, kind: str, input_dir: str, table_path: str, **settings
) -> dict:
    """Run a streaming query that updates a table as files arrive in a directory.

    The directory holds raw logs for ``ingest``, source tables for ``deliveries``, and Parquet files otherwise.
    """
    run_config = StreamRun(**settings)
    if kind == "ingest":
        stream_query = ingest_log_stream(spark, input_dir, table_path, run_config)
    elif kind == "deliveries":
        read_deliveries = partial(read_table, spark, input_dir, "deliveries")
        stream_query = stream_latest_deliveries(
            stream_table(spark, input_dir, "resent_log"),
            read_deliveries,
            table_path,
            run_config,
        )
    else:
        start_stream, schema = STREAMS[kind]
        stream_query = start_stream(
            stream_parquet(spark, input_dir, schema), table_path, run_config
        )
    stream_query.awaitTermination()
    return {"table": table_path}


def query(
    spark: SparkSession, name: str, data_dir: str, output: str, on: date | None
) -> dict:
    """Run a named query on a directory of Parquet tables and write its result to a new directory."""
    QUERIES[name](spark, data_dir, *([on] if on else [])).write.parquet(output)
    return {"rows": spark.read.parquet(output).count()}


def takes_date(name: str) -> bool:
    """Return whether a named query takes a date parameter (a day, target or cutoff)."""
    return any(
        parameter.annotation == DateLike
        for parameter in inspect.signature(QUERIES[name]).parameters.values()
    )


def _count_by_column(spark: SparkSession, path: str, column: str) -> dict[str, int]:
    return dict(sorted(spark.read.parquet(path).groupBy(column).count().collect()))
