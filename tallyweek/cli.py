"""Command-line interface: ``python -m tallyweek COMMAND ...``, or the same through ``spark-submit``.

Every command prints a one-line JSON summary. Missing input days are reported but do not fail the
job. An invalid argument exits with status 2 before Spark starts, and a failed job with status 1.
"""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from tallyweek import commands
from tallyweek.functions.dates import parse_date
from tallyweek.jobs.daily import run_daily
from tallyweek.jobs.imports import import_rollup_files, ingest_raw_logs
from tallyweek.jobs.schedule import refresh_day, run_backfill, run_morning
from tallyweek.jobs.weekly import roll_forward, run_weekly, run_weekly_from_files
from tallyweek.storage.upserts import MAX_PENDING_SHARE
from tallyweek.storage.workspace import scratch

# Boolean flags. Each is added to the commands whose job has a parameter of the same name.
_FLAG_HELP = {
    "undo_corrections": "also recount days that a delivery has replaced",
    "hold_back_incomplete": "skip deliveries that are empty or cut short",
    "quoted": "read date-named files as standard CSV, with quoting",
    "single_file": "write one sorted file instead of a folder of parts",
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    arguments = vars(parser.parse_args(argv))
    if arguments.get("on") and not commands.takes_date(arguments["name"]):
        parser.error(f"{arguments['name']} takes no date")
    command = arguments.pop("command")
    job = arguments.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyweek").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"tallyweek {command}").getOrCreate()
    with scratch(spark):
        result = job(spark, **arguments)
    print(
        json.dumps(
            dataclasses.asdict(result) if dataclasses.is_dataclass(result) else result,
            default=str,
        )
    )
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallyweek", description="Daily and weekly user-activity rollups on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str,
        job: Callable,
        *paths: str,
        kinds: Sequence[str] = (),
        dates: Sequence[str] = (),
    ) -> argparse.ArgumentParser:
        description = job.__doc__.replace("``", "")
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        if kinds:
            command.add_argument("kind", choices=kinds)
        for path in paths:
            command.add_argument(path)
        for argument in dates:
            command.add_argument(argument, type=_parse_date_arg, help="YYYY-MM-DD")
        for flag in sorted(_FLAG_HELP.keys() & inspect.signature(job).parameters):
            command.add_argument(
                f"--{flag.replace('_', '-')}",
                action="store_true",
                help=_FLAG_HELP[flag],
            )
        command.set_defaults(job=job)
        return command

    add_command("daily", run_daily, "input_dir", "daily_path", dates=["day"])
    add_command("weekly", run_weekly, "daily_path", "weekly_path", dates=["target"])
    add_command(
        "weekly-from-files",
        run_weekly_from_files,
        "rollup_dir",
        "weekly_path",
        dates=["target"],
    )
    morning = add_command(
        "morning",
        run_morning,
        "input_dir",
        "daily_path",
        "weekly_path",
        dates=["logical_date"],
    )
    morning.add_argument(
        "--export-dir", help="also write the report there as YYYY-MM-DD.csv"
    )
    add_command(
        "refresh", refresh_day, "input_dir", "daily_path", "weekly_path", dates=["day"]
    )
    add_command(
        "backfill",
        run_backfill,
        "input_dir",
        "daily_path",
        "weekly_path",
        dates=["--first", "--last"],
    )
    add_command(
        "roll-forward",
        roll_forward,
        "daily_path",
        "rolling_path",
        dates=["first", "last"],
    )
    add_command("resume", commands.resume, "data_dir", "daily_path")
    add_command("catch-up", commands.catch_up, "data_dir", "weekly_path")
    add_command(
        "restate",
        commands.restate_days,
        "data_dir",
        "daily_path",
        "weekly_path",
        dates=["--since"],
    )
    add_command("ingest", ingest_raw_logs, "input_dir", "events_path")
    add_command("import-rollups", import_rollup_files, "rollup_dir", "daily_path")
    add_command("repair-legacy", commands.repair_legacy, "data_dir", "daily_path")
    add_command(
        "export-daily", commands.export_daily, "daily_path", "export_dir", dates=["day"]
    )
    add_command(
        "export-weekly",
        commands.export_weekly,
        "weekly_path",
        "export_dir",
        dates=["target"],
    )
    add_command(
        "daily-csv", commands.daily_csv, "data_dir", "daily_dir", dates=["--day"]
    )
    add_command(
        "weekly-csv", commands.weekly_csv, "daily_dir", "weekly_dir", dates=["--target"]
    )
    add_command("export-log", commands.export_log, "data_dir", "export_dir")
    add_command("audit-logs", commands.audit_logs, "input_dir", "output")
    add_command("audit-rollups", commands.audit_rollups, "rollup_dir", "output")
    add_command("audit-reports", commands.audit_reports, "daily_path", "weekly_path")
    add_command(
        "update-lifetimes", commands.update_lifetimes, "daily_path", "lifetime_path"
    )
    add_command(
        "update-sketches",
        commands.update_sketches,
        "daily_path",
        "sketch_path",
        dates=["--day"],
    )
    add_command("segment", commands.segment, "daily_path", "centres_path", "output")
    add_command(
        "predict",
        commands.predict,
        "daily_path",
        "output",
        kinds=[*commands.PREDICTIONS],
        dates=["cutoff"],
    )

    erase = add_command(
        "erase", commands.erase, "events_path", "daily_path", "weekly_path"
    )
    for option in ("--address", "--domain"):
        erase.add_argument(
            option, action="append", default=[], help="may be given several times"
        )

    generate = add_command(
        "generate", commands.generate, "output_dir", dates=["first_day"]
    )
    generate.add_argument("--days", type=_parse_positive_int, default=1)
    generate.add_argument("--emails", type=_parse_positive_int, default=10)
    generate.add_argument("--events-per-day", type=_parse_positive_int, default=2_000)
    generate.add_argument("--seed", type=int, default=0)

    streams = ["ingest", "deliveries", *commands.STREAMS]
    stream = add_command(
        "stream",
        commands.stream,
        "input_dir",
        "table_path",
        "checkpoint",
        kinds=streams,
    )
    stream.add_argument(
        "--interval",
        help="such as '5 minutes'; without it the stream ends once it has caught up",
    )
    stream.add_argument(
        "--max-pending-share",
        type=float,
        default=MAX_PENDING_SHARE,
        help="0 keeps the table plain Parquet",
    )

    query = add_command("query", commands.query)
    query.add_argument(
        "name",
        choices=sorted(commands.QUERIES),
        metavar="name",
        help="one of %(choices)s",
    )
    for path in ("data_dir", "output"):
        query.add_argument(path)
    query.add_argument(
        "--date",
        dest="on",
        type=_parse_date_arg,
        help="the day, target or cutoff, for a query that has one",
    )
    return parser


def _parse_date_arg(text: str) -> date:
    try:
        return parse_date(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from None


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)
