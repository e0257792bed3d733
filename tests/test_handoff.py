"""Tests that the CSV handoff from the daily to the weekly stage preserves every email."""

import csv
import logging

import pytest

from tallyweek.cli import main
from tallyweek.functions.dates import window_dates
from tallyweek.jobs.daily import store_events
from tallyweek.jobs.exports import export_raw_log, read_exported_events
from tallyweek.jobs.handoff import publish_weekly_csv, write_daily_csv
from tallyweek.operators.rollups import build_weekly_rollup_from_events
from tallyweek.schemas import ACTION_LOG, ROLLUP_FILE_COLUMNS
from tallyweek.storage.csv_files import weekly_csv_store
from tallyweek.storage.stores import daily_store, quarantine_table, weekly_store
from tests.awkward import ALL_EMAILS
from tests.support import at, list_data_files, day, frame, rows, write_files

DAY, TARGET = day("2024-09-10"), day("2024-09-11")
# Synthetic values that resemble null markers, quotes, delimiters and other tokens CSV readers treat specially.
SPECIAL_STRINGS = [
    "\\N",
    "null",
    "email",
    '"',
    '""',
    "\\",
    '\\"',
    ",",
    "a\r\nb",
    "\n",
    "\x00",
    "﻿",
    ' "a" ',
    "#",
]


@pytest.fixture
def events(spark):
    values = [
        (email, "READ", at("2024-09-10 08:00:00"), DAY)
        for email in ALL_EMAILS + SPECIAL_STRINGS
    ]
    return frame(
        spark,
        ACTION_LOG,
        [
            *values,
            ("a", "", None, DAY),
            ("a", "READ", at("2024-09-10 08:00:00.5"), DAY),
        ],
    )


def test_both_stages_write_csv_with_header_and_are_idempotent(spark, tmp_path, events):
    daily_dir = str(tmp_path / "daily")
    weekly = weekly_csv_store(spark, str(tmp_path / "weekly"))
    for _ in range(2):
        write_daily_csv(events, daily_dir)
        assert publish_weekly_csv(
            spark, daily_dir, weekly.path, [TARGET]
        ).partitions == [TARGET]
    assert rows(weekly.read().drop("target_date")) == rows(
        build_weekly_rollup_from_events(events, TARGET)
    )
    for path in list_data_files(tmp_path):
        with open(path, newline="", encoding="utf-8") as file:
            assert tuple(next(csv.reader(file))) == ROLLUP_FILE_COLUMNS


@pytest.mark.parametrize(
    ("writing", "reading"), [([], []), (["--single-file"], ["--quoted"])]
)
def test_weekly_report_from_daily_export_matches_direct_rollup(
    spark, tmp_path, events, writing, reading
):
    daily, export_dir, weekly = (
        str(tmp_path / name) for name in ("daily", "files", "weekly")
    )
    store_events(events, daily_store(spark, daily))
    main(["export-daily", daily, export_dir, str(DAY), *writing])
    main(["weekly-from-files", export_dir, weekly, str(TARGET), *reading])
    assert rows(weekly_store(spark, weekly).read().drop("target_date")) == rows(
        build_weekly_rollup_from_events(events, TARGET)
    )


def test_resolves_columns_by_name_and_skips_targets_without_data(
    spark, tmp_path, caplog
):
    # The malformed lines are synthetic test data.
    text = 'delete_count,update_count,read_count,create_count,email\r\n4,3,2,1,"a,b"\r\n4,3,2,x,c\r\n4,3,2,1,d,e\r\n'
    daily_dir = write_files(tmp_path / "daily", {"2024-09-10.csv": text})
    weekly = weekly_csv_store(spark, str(tmp_path / "weekly"))
    with caplog.at_level(logging.INFO, "tallyweek"):
        publish_weekly_csv(spark, daily_dir, weekly.path, [DAY, TARGET])
    assert (weekly.folders(), rows(weekly.read())) == (
        [TARGET],
        [(TARGET, "a,b", 1, 2, 3, 4)],
    )
    assert rows(quarantine_table(weekly).read(), "reason") == [
        ("bad_count",),
        ("too_many_fields",),
    ]
    assert (
        "2024-09-11 lacks the days 2024-09-04" in caplog.text
        and "sums the days 2024-09-10" in caplog.text
    )


def test_lossless_log_export_round_trips_all_events(spark, tmp_path, events):
    export_raw_log(events, str(tmp_path), lossless=True)
    assert rows(
        read_exported_events(spark, str(tmp_path), window_dates(TARGET))
    ) == rows(events)
