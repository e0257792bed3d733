"""Tests for publishing weekly reports. The malformed lines and headers are synthetic test data."""

import pytest

from tallyweek.jobs.daily import store_counts
from tallyweek.jobs.weekly import (
    roll_forward,
    rolling_store,
    run_weekly,
    run_weekly_from_files,
)
from tallyweek.operators.rollups import build_weekly_rollups
from tallyweek.schemas import DAILY_COUNTS, ROLLUP_FILE_HEADER
from tallyweek.storage.stores import (
    daily_store,
    quarantine_table,
    refused_files,
    weekly_store,
)
from tests.support import list_data_files, day, frame, rows, write_files

TARGET_DATE = day("2024-09-17")


@pytest.fixture
def weekly(spark, tmp_path):
    return weekly_store(spark, str(tmp_path / "weekly"))


@pytest.fixture
def daily(spark, tmp_path):
    store = daily_store(spark, str(tmp_path / "daily"))
    counts = [
        ("09-09", "a", 7),
        ("09-10", "a", 2),
        ("09-11", "zeros", 0),
        ("09-16", "a", 1),
        ("09-17", None, 9),
    ]
    store_counts(
        frame(
            spark,
            DAILY_COUNTS,
            [
                (day(f"2024-{month_day}"), email, n, 0, 0, 0)
                for month_day, email, n in counts
            ],
        ),
        store,
    )
    return store


def test_publishes_partial_report_and_logs_missing_days(spark, daily, weekly, caplog):
    result = run_weekly(spark, daily.path, weekly.path, "2024-09-17")
    assert rows(weekly.read()) == [
        (TARGET_DATE, "a", 3, 0, 0, 0),
        (TARGET_DATE, "zeros", 0, 0, 0, 0),
    ]
    assert [log_date.day for log_date in result.processed_days] == [10, 11, 16]
    assert [log_date.day for log_date in result.missing_days] == [12, 13, 14, 15]
    assert (
        "lacks the days 2024-09-12, 2024-09-13, 2024-09-14, 2024-09-15" in caplog.text
    )


def test_rerun_overwrites_report_and_treats_empty_partition_as_missing(
    spark, daily, weekly
):
    run_weekly(spark, daily.path, weekly.path, TARGET_DATE)
    daily.empty([day("2024-09-11")])
    assert (
        day("2024-09-11")
        in run_weekly(spark, daily.path, weekly.path, TARGET_DATE).missing_days
    )
    assert rows(weekly.read()) == [(TARGET_DATE, "a", 3, 0, 0, 0)]


def test_empty_window_is_logged_and_writes_nothing(
    spark, tmp_path, daily, weekly, caplog
):
    assert run_weekly(spark, daily.path, weekly.path, "2023-06-01").rows == 0
    assert (
        run_weekly_from_files(
            spark, write_files(tmp_path / "rollups", {}), weekly.path, TARGET_DATE
        ).rows
        == 0
    )
    assert caplog.text.count("nothing written") == 2
    assert not list_data_files(weekly.path)


def test_rejects_invalid_target_date(spark, tmp_path, weekly):
    with pytest.raises(ValueError, match="17.09.2024"):
        run_weekly_from_files(spark, str(tmp_path), weekly.path, "17.09.2024")


def test_parses_each_file_using_its_own_header(spark, tmp_path, weekly):
    files = {
        "a/2024-09-10.csv": f"{ROLLUP_FILE_HEADER}\nann,1,2,3,4\n,0,0,0,1\nann,1,-2,3,4\nann,1,2\n{ROLLUP_FILE_HEADER}",
        "b/2024-09-10.csv": "delete_count,note,update_count,read_count,create_count,email\n40,x,30,20,10,ann",
        "a/2024-09-11.csv": "email,create_count,read_count,update_count\nann,5,5,5",
        "a/2024-09-12.csv": "ann,5,5,5,5",
        "a/2024-09-17.csv": f"{ROLLUP_FILE_HEADER}\nann,5,5,5,5",
    }
    result = run_weekly_from_files(
        spark, write_files(tmp_path / "rollups", files), weekly.path, TARGET_DATE
    )
    assert rows(weekly.read()) == [
        (TARGET_DATE, None, 0, 0, 0, 1),
        (TARGET_DATE, "ann", 11, 22, 33, 44),
    ]
    assert (result.processed_days, result.refused_files, result.bad_lines) == (
        [day("2024-09-10")],
        2,
        2,
    )
    assert rows(refused_files(weekly).read(), "file_name") == [
        ("2024-09-11.csv",),
        ("2024-09-12.csv",),
    ]
    bad_lines = [("ann,1,-2,3,4", "bad_count"), ("ann,1,2", "too_few_fields")]
    assert rows(quarantine_table(weekly).read(), "line", "reason") == bad_lines


def test_header_applies_to_all_input_splits(spark, tmp_path, weekly, tiny_splits):
    csv_text = "\n".join(
        [
            "read_count,create_count,update_count,delete_count,email",
            *["1,2,3,4,ann"] * 500,
        ]
    )
    input_dir = write_files(tmp_path / "rollups", {"2024-09-10.csv": csv_text})
    result = run_weekly_from_files(spark, input_dir, weekly.path, TARGET_DATE)
    assert (result.bad_lines, rows(weekly.read())) == (
        0,
        [(TARGET_DATE, "ann", 1_000, 500, 1_500, 2_000)],
    )


def test_roll_forward_resumes_from_last_report_without_rereading_overlapping_days(
    spark, tmp_path, daily
):
    report_table = rolling_store(spark, str(tmp_path / "rolling"))
    assert roll_forward(
        spark, daily.path, report_table.path, TARGET_DATE, TARGET_DATE
    ) == [TARGET_DATE]
    for path in list_data_files(f"{daily.path}/day=2024-09-16"):
        path.write_text("deliberately corrupted, so that reading it would fail")

    assert [
        target.day
        for target in roll_forward(
            spark, daily.path, report_table.path, TARGET_DATE, "2024-09-19"
        )
    ] == [18, 19]
    stored_rows = rows(
        report_table.read(), "target_date", "email", "active_days", "create_count"
    )
    assert [(target.day, *values) for target, *values in stored_rows] == [
        *[(17, "a", 2, 3), (17, "zeros", 1, 0)],
        *[(18, None, 1, 9), (18, "a", 1, 1), (18, "zeros", 1, 0)],
        *[(19, None, 1, 9), (19, "a", 1, 1)],
    ]


def test_roll_forward_matches_full_recompute_after_backfill_and_restatement(
    spark, tmp_path, daily
):
    report_table = rolling_store(spark, str(tmp_path / "rolling"))

    def roll_and_verify(start_day: int, end_day: int) -> list[int]:
        targets = roll_forward(
            spark,
            daily.path,
            report_table.path,
            f"2024-09-{start_day}",
            f"2024-09-{end_day}",
        )
        assert rows(report_table.read(targets).drop("active_days")) == rows(
            build_weekly_rollups(daily.read(), targets)
        )
        return [target.day for target in targets]

    assert (roll_and_verify(17, 17), roll_and_verify(15, 17)) == ([17], [15, 16])
    store_counts(
        frame(spark, DAILY_COUNTS, [(day("2024-09-10"), "a", 50, 0, 0, 0)]), daily
    )
    assert (
        roll_and_verify(18, 18),
        roll_and_verify(16, 19),
        roll_and_verify(16, 19),
    ) == ([18], [16, 17, 19], [])


def test_rejects_zero_byte_file(spark, tmp_path, weekly):
    input_dir = write_files(
        tmp_path / "rollups",
        {"a/2024-09-10.csv": "", "b c/2024-09-10.csv": ROLLUP_FILE_HEADER},
    )
    assert (
        run_weekly_from_files(spark, input_dir, weekly.path, TARGET_DATE).refused_files
        == 1
    )
    assert rows(refused_files(weekly).read(), "folder", "header") == [("a", "")]
