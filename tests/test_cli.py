"""End-to-end tests for the CLI."""

import csv
import json
from pathlib import Path

import pytest

from tallyweek.cli import main
from tallyweek.jobs.daily import store_counts
from tallyweek.schemas import COUNT_COLUMNS, ROLLUP_FILE_HEADER
from tallyweek.sources.tables import TABLES, read_table
from tallyweek.storage.stores import daily_store
from tallyweek.storage.workspace import get_checkpoint_dir
from tests.support import at, list_data_files, day, write_files, write_parquet


@pytest.fixture
def tallyweek(spark, capsys):
    def run_cli(*args) -> dict:
        files_before = list_data_files(get_checkpoint_dir(spark))
        assert main(list(map(str, args))) == 0
        assert list_data_files(get_checkpoint_dir(spark)) == files_before
        return json.loads(capsys.readouterr().out)

    return run_cli


@pytest.fixture(scope="module")
def stored_days(spark, tmp_path_factory, awkward_dir) -> str:
    store = daily_store(spark, str(tmp_path_factory.mktemp("daily")))
    store_counts(read_table(spark, awkward_dir, "daily_counts"), store)
    return store.path


def test_pipeline_from_generated_logs_to_exported_report(tallyweek, tmp_path):
    logs, daily, weekly, export_dir = (
        tmp_path / name for name in ("logs", "daily", "weekly", "files")
    )
    assert (
        tallyweek("generate", logs, "2024-09-10", "--days", 2, "--events-per-day", 300)[
            "lines"
        ]
        == 600
    )
    assert tallyweek("audit-logs", logs, tmp_path / "audit") == {
        "files": {"ok": 2},
        "lines": {},
    }
    expected = {
        "days": ["2024-09-10"],
        "rows": 10,
        "malformed_lines": 0,
        "corrected_days": [],
    }
    assert tallyweek("daily", logs, daily, "2024-09-10") == expected
    morning_result = tallyweek("morning", logs, daily, weekly, "2024-09-12")
    assert morning_result["weekly"]["processed_days"] == ["2024-09-10", "2024-09-11"]

    assert tallyweek("export-weekly", weekly, export_dir, "2024-09-12") == {"lines": 11}
    with open(export_dir / "2024-09-12.csv", newline="") as file:
        assert (
            sum(
                int(record[column])
                for record in csv.DictReader(file)
                for column in COUNT_COLUMNS
            )
            == 600
        )


def test_backfill_refresh_csv_round_trip_and_erasure(tallyweek, tmp_path):
    logs = write_files(
        tmp_path / "logs", {"2024-09-10.csv": "a,READ,", "2024-09-11.csv": "b,READ,"}
    )
    daily, weekly, export_dir = (
        tmp_path / name for name in ("daily", "weekly", "files")
    )
    assert tallyweek("backfill", logs, daily, weekly, "--last", "2024-09-10")["daily"][
        "days"
    ] == ["2024-09-10"]
    assert (
        tallyweek("refresh", logs, daily, weekly, "2024-09-11")["targets"][-1]
        == "2024-09-18"
    )
    assert tallyweek("audit-reports", daily, weekly) == {"outdated": []}
    assert tallyweek("weekly", daily, weekly, "2024-09-12")["rows"] == 2
    assert tallyweek(
        "roll-forward", daily, tmp_path / "rolling", "2024-09-12", "2024-09-12"
    ) == ["2024-09-12"]
    assert tallyweek("ingest", logs, tmp_path / "events")["rows"] == 2

    assert tallyweek("export-daily", daily, export_dir, "2024-09-11") == {"rows": 1}
    assert tallyweek("import-rollups", export_dir, tmp_path / "imported")["days"] == [
        "2024-09-11"
    ]
    assert tallyweek("weekly-from-files", export_dir, weekly, "2024-09-12")["rows"] == 1
    erased = tallyweek("erase", tmp_path / "events", daily, weekly, "--address", "A")[
        "erased"
    ]
    assert [entry["store"] for entry in erased] == ["events", "daily", *["weekly"] * 6]


def test_jobs_run_from_parquet_source_tables(tallyweek, tmp_path):
    data, daily, weekly = (tmp_path / name for name in ("data", "daily", "weekly"))
    first_day = day("2024-09-10")
    second_day = day("2024-09-20")
    tables = {
        "action_log": [("a", "READ", None, first_day)],
        "deliveries": [
            (1, first_day, at("2024-09-21 23:59:59")),
            (2, second_day, at("2024-09-22 00:00:00")),
        ],
        "resent_log": [(2, "b", "READ", None)],
        "legacy_counts": [(day("2024-05-20"), "c", 1, 2, 3, 4)],
        "job_runs": [],
    }
    for name, values in tables.items():
        write_parquet(data / f"{name}.parquet", TABLES[name], values)
    assert tallyweek("resume", data, daily) == {"days": ["2024-09-10"]}
    assert tallyweek("catch-up", data, weekly) == {"targets": ["2024-09-11"]}
    assert tallyweek("restate", data, daily, weekly, "--since", "2024-09-22")[
        "replaced_days"
    ] == ["2024-09-20"]
    assert tallyweek("repair-legacy", data, daily)["repaired_days"] == ["2024-05-20"]
    assert tallyweek("export-log", data, tmp_path / "logs")["lines"] == 1
    assert tallyweek("restate", data, daily, weekly, "--hold-back-incomplete")[
        "held_back"
    ] == [1]
    assert (
        tallyweek("daily-csv", data, tmp_path / "daily-csv", "--day", "2024-09-10")[
            "rows"
        ]
        == 1
    )
    assert (
        tallyweek("weekly-csv", tmp_path / "daily-csv", tmp_path / "weekly-csv")["rows"]
        == 7
    )


def test_audits_report_counts_by_status(tallyweek, tmp_path):
    # The malformed line is synthetic test data.
    logs = write_files(
        tmp_path / "logs",
        {"2024-09-10.csv": "a,READ,\nb", "2024-09-12.csv": "", "notes.txt": "hello"},
    )
    assert tallyweek("audit-logs", logs, tmp_path / "log-audit") == {
        "files": {"empty": 1, "misnamed": 1, "missing": 1, "ok": 1},
        "lines": {"too_few_fields": 1},
    }
    rollups = write_files(
        tmp_path / "rollups",
        {"2024-09-10.csv": ROLLUP_FILE_HEADER, "2024-09-11.csv": "email"},
    )
    assert tallyweek("audit-rollups", rollups, tmp_path / "header-audit") == {
        "files": {"exact": 1, "unusable": 1}
    }


def test_named_query_accepts_date_option(tallyweek, tmp_path, awkward_dir):
    assert tallyweek(
        "query", "missing_days", awkward_dir, tmp_path / "out", "--date", "2024-09-10"
    ) == {"rows": 1}


@pytest.mark.parametrize(
    ("kind", "source"), [("latest-action", "action_log.parquet"), ("deliveries", "")]
)
def test_stream_terminates_after_processing_available_data(
    spark, tallyweek, tmp_path, awkward_dir, kind, source
):
    tallyweek(
        "stream",
        kind,
        Path(awkward_dir, source),
        tmp_path / "table",
        tmp_path / "checkpoint",
    )
    assert not spark.read.parquet(str(tmp_path / "table")).isEmpty()


def test_summaries_update_incrementally_from_daily_store(
    tallyweek, tmp_path, stored_days
):
    assert (
        "2024-09-10"
        in tallyweek("update-lifetimes", stored_days, tmp_path / "lifetimes")["days"]
    )
    assert tallyweek("update-lifetimes", stored_days, tmp_path / "lifetimes") == {
        "days": []
    }
    sketch_result = tallyweek(
        "update-sketches", stored_days, tmp_path / "sketches", "--day", "2024-09-10"
    )
    assert sketch_result == {"days": ["2024-09-10"]}


def test_segment_centroids_are_fitted_once_and_reused(tallyweek, tmp_path, stored_days):
    first_result = tallyweek(
        "segment", stored_days, tmp_path / "centres", tmp_path / "first"
    )
    centroid_files = list_data_files(tmp_path / "centres")
    assert set(first_result["users"]) == {"0", "1", "2", "3"}
    assert (
        tallyweek("segment", stored_days, tmp_path / "centres", tmp_path / "second")
        == first_result
    )
    assert list_data_files(tmp_path / "centres") == centroid_files


def test_predict_reports_model_and_baseline_errors(tallyweek, tmp_path, stored_days):
    errors = tallyweek(
        "predict", "totals", stored_days, tmp_path / "forecast", "2024-09-03"
    )
    assert min(errors["model_error"], errors["baseline_error"]) > 0


@pytest.mark.parametrize(
    "arguments",
    [
        ["daily", "logs", "daily", "2024-02-30"],
        ["weekly", "daily", "weekly"],
        ["generate", "logs", "2024-09-10", "--emails", "0"],
        ["query", "daily_rollup", "data", "out", "--date", "2024-09-10"],
        ["query", "events_weekly_job", "data", "out", "--date", "2024-09-10"],
    ],
)
def test_invalid_arguments_exit_with_status_two(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2
