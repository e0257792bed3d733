"""Tests for the morning run, backfills and recovery from failed or missed runs."""

import pytest

from tallyweek.jobs import schedule
from tallyweek.jobs.daily import run_daily, store_counts
from tallyweek.jobs.weekly import find_outdated_reports
from tallyweek.schemas import ACTION_LOG, DAILY_COUNTS, JOB_RUNS, ROLLUP_FILE_HEADER
from tallyweek.storage.stores import daily_store, weekly_store
from tallyweek.storage.tables import Ledger
from tests.support import (
    at,
    list_data_files,
    day,
    fail_on_calls,
    frame,
    rows,
    write_files,
)


def make_september_dates(*days_of_month):
    return [day(f"2024-09-{day_of_month:02}") for day_of_month in days_of_month]


@pytest.fixture
def daily(spark, tmp_path):
    return daily_store(spark, str(tmp_path / "daily"))


@pytest.fixture
def weekly(spark, tmp_path):
    return weekly_store(spark, str(tmp_path / "weekly"))


@pytest.fixture
def logs(tmp_path):
    files = {
        "2024-09-10.csv": "a,READ,\na,READ,",
        "2024-09-12.csv": "b,CREATE,",
        "notes.txt": "c,READ,",
    }
    return write_files(tmp_path / "logs", files)


@pytest.fixture
def events(spark):
    return frame(
        spark,
        ACTION_LOG,
        [("a", "READ", None, date) for date in make_september_dates(1, 2, 3, 20)],
    )


def job_runs(spark, *runs):
    started_at = at("2024-09-30 07:00:00")
    records = [
        (run_id, job, date_arg, started_at, status)
        for run_id, (job, date_arg, status) in enumerate(runs)
    ]
    return frame(spark, JOB_RUNS, records)


def test_morning_run_overwrites_previous_day_before_building_report(
    spark, logs, daily, weekly
):
    existing_rows = [
        (day("2024-09-09"), "a", 0, 5, 0, 0),
        (day("2024-09-10"), "stale", 1, 1, 1, 1),
    ]
    store_counts(frame(spark, DAILY_COUNTS, existing_rows), daily)
    result = schedule.run_morning(spark, logs, daily.path, weekly.path, "2024-09-11")
    assert result.weekly.processed_days == make_september_dates(9, 10)
    assert rows(weekly.read()) == [(day("2024-09-11"), "a", 0, 7, 0, 0)]


def test_morning_run_exports_only_non_empty_reports(
    spark, tmp_path, logs, daily, weekly
):
    export_dir = tmp_path / "files"
    for run_date in make_september_dates(2, 11):
        schedule.run_morning(
            spark, logs, daily.path, weekly.path, run_date, export_dir=str(export_dir)
        )
    assert {path.name: path.read_text() for path in export_dir.glob("*.csv")} == {
        "2024-09-11.csv": f"{ROLLUP_FILE_HEADER}\na,0,2,0,0\n"
    }


def test_failed_stage_is_retried_once(spark, logs, daily, weekly, monkeypatch):
    fail_on_calls(monkeypatch, schedule, "run_daily", 1)
    fail_on_calls(monkeypatch, schedule, "run_weekly", 1)
    assert (
        schedule.run_morning(
            spark, logs, daily.path, weekly.path, "2024-09-11"
        ).weekly.rows
        == 1
    )


def test_run_aborts_when_stage_fails_twice(spark, logs, daily, weekly, monkeypatch):
    fail_on_calls(monkeypatch, schedule, "run_daily", 1, 2)
    with pytest.raises(InterruptedError):
        schedule.run_morning(spark, logs, daily.path, weekly.path, "2024-09-11")
    assert not list_data_files(weekly.path)


def test_backfill_reports_gaps_and_misnamed_files_and_is_idempotent(
    spark, logs, daily, weekly
):
    result = schedule.run_backfill(spark, logs, daily.path, weekly.path)
    assert result.targets == make_september_dates(*range(11, 20))
    assert result.days_without_files == make_september_dates(11)
    assert [path.rpartition("/")[2] for path in result.misnamed_files] == ["notes.txt"]
    reports = rows(weekly.read())
    assert len(reports) == 14

    assert schedule.run_backfill(spark, logs, daily.path, weekly.path) == result
    assert rows(weekly.read()) == reports


def test_backfill_is_limited_to_requested_date_range(spark, logs, daily, weekly):
    result = schedule.run_backfill(
        spark, logs, daily.path, weekly.path, "2024-09-11", "2024-09-13"
    )
    assert (daily.folders(), result.days_without_files) == (
        make_september_dates(12),
        make_september_dates(11, 13),
    )


def test_reports_for_corrected_day_are_stale_until_refreshed(
    spark, tmp_path, logs, daily, weekly
):
    schedule.run_backfill(spark, logs, daily.path, weekly.path)
    write_files(tmp_path / "logs", {"2024-09-10.csv": "c,DELETE,"})
    run_daily(spark, logs, daily.path, "2024-09-10")
    assert find_outdated_reports(
        spark, daily.path, weekly.path
    ) == make_september_dates(*range(11, 18))

    assert schedule.refresh_day(
        spark, logs, daily.path, weekly.path, "2024-09-10"
    ).targets == make_september_dates(*range(11, 18))
    assert find_outdated_reports(spark, daily.path, weekly.path) == []
    assert rows(
        weekly.read(make_september_dates(13)), "email", "create_count", "delete_count"
    ) == [("b", 1, 0), ("c", 0, 1)]


def test_resume_overwrites_failed_run_output_and_skips_completed_days(
    spark, events, daily
):
    store_counts(
        frame(
            spark,
            DAILY_COUNTS,
            [(date, "earlier", 1, 0, 0, 0) for date in make_september_dates(1, 2)],
        ),
        daily,
    )
    runs = job_runs(
        spark,
        ("daily", "2024-09-01", "success"),
        ("daily", "2024-09-02", "failed"),
        ("daily", "2024-09-03 ", "success"),
        ("weekly", "2024-09-20", "success"),
    )
    assert schedule.resume_daily(events, runs, daily.path) == make_september_dates(
        2, 3, 20
    )
    assert rows(daily.read(), "day", "email") == list(
        zip(make_september_dates(1, 2, 3, 20), ["earlier", "a", "a", "a"])
    )


def test_interrupted_resume_continues_with_days_missing_from_ledger(
    spark, events, daily, monkeypatch
):
    fail_on_calls(monkeypatch, Ledger, "append", 2)
    with pytest.raises(InterruptedError):
        schedule.resume_daily(events, job_runs(spark), daily.path, dates_per_step=2)
    assert schedule.resume_daily(
        events, job_runs(spark), daily.path
    ) == make_september_dates(3, 20)
    assert rows(daily.read(), "day", "read_count") == [
        (date, 1) for date in make_september_dates(1, 2, 3, 20)
    ]


def test_catch_up_publishes_each_missed_non_empty_report_once(spark, events, weekly):
    runs = job_runs(
        spark,
        *(
            ("weekly", str(target), "success")
            for target in make_september_dates(2, 3, 4, 5, 6, 7, 8)
        ),
    )
    assert (
        schedule.catch_up_weekly(events, runs, weekly.path)
        == weekly.folders()
        == make_september_dates(9, 10, 21)
    )
    written_files = list_data_files(weekly.path)
    assert schedule.catch_up_weekly(events, runs, weekly.path) == []
    assert list_data_files(weekly.path) == written_files
