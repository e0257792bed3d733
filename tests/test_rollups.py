"""Tests for the daily and weekly rollups against hand-computed results."""

from datetime import timedelta

import pytest

from tallyweek.operators import coverage, rollups
from tallyweek.schemas import ACTION_LOG, COUNT_COLUMNS, DAILY_COUNTS
from tallyweek.sources.tables import read_table
from tests.support import at, day, frame, sort_rows, rows

DAY = day("2024-09-10")


@pytest.fixture
def events(spark):
    return frame(
        spark,
        ACTION_LOG,
        [
            ("a@x.test", "CREATE", at("2024-09-10 00:00:00"), DAY),
            ("a@x.test", "CREATE", at("2024-09-10 00:00:00"), DAY),
            ("a@x.test", "DELETE", at("2023-01-01 23:59:59"), DAY),
            ("b@x.test", "READ", None, DAY),
            ("c@x.test", "LOGIN", at("2024-09-10 02:00:00"), DAY),
            ("d@x.test", None, at("2024-09-10 03:00:00"), DAY),
            (None, "UPDATE", at("2024-09-10 04:00:00"), DAY),
        ],
    )


@pytest.fixture
def daily(spark):
    return frame(
        spark,
        DAILY_COUNTS,
        [
            (day("2024-09-09"), "a", 7, 7, 7, 7),
            (day("2024-09-10"), "a", 2, 0, 0, 1),
            (day("2024-09-13"), "b", 0, 3, 0, 0),
            (day("2024-09-16"), "a", 1, 1, 0, 0),
            (day("2024-09-17"), "a", 9, 9, 9, 9),
        ],
    )


def test_daily_rollup_has_one_row_per_email_and_one_column_per_action(events):
    assert rows(rollups.daily_rollup(events)) == [
        (DAY, None, 0, 0, 1, 0),
        (DAY, "a@x.test", 2, 0, 0, 1),
        (DAY, "b@x.test", 0, 1, 0, 0),
        (DAY, "c@x.test", 0, 0, 0, 0),
        (DAY, "d@x.test", 0, 0, 0, 0),
    ]


def test_daily_rollup_can_drop_null_emails(events):
    assert (
        rows(rollups.daily_rollup(events, drop_null_emails=True))
        == rows(rollups.daily_rollup(events))[1:]
    )


def test_weekly_rollup_covers_previous_seven_days_excluding_target_date(daily):
    assert rows(rollups.build_weekly_rollup(daily, "2024-09-17")) == [
        ("a", 3, 1, 0, 1),
        ("b", 0, 3, 0, 0),
    ]


def test_empty_window_returns_no_rows(daily):
    assert rollups.build_weekly_rollup(daily, "2023-06-01").isEmpty()


def test_multi_target_rollup_matches_individual_rollups(daily):
    targets = [
        day("2024-09-09"),
        day("2024-09-16"),
        day("2024-09-18"),
        day("2024-09-24"),
        day("2024-09-25"),
    ]
    expected = [
        (target, *row)
        for target in targets
        for row in rows(rollups.build_weekly_rollup(daily, target))
    ]
    assert rows(rollups.build_weekly_rollups(daily, targets)) == sort_rows(expected)


def test_email_is_retained_when_one_day_leaves_window_as_another_enters(spark):
    counts = [
        (DAY + timedelta(offset), None, 0, reads, 0, 0)
        for offset, reads in [(0, 1), (0, 2), (7, 0), (15, 5)]
    ]
    reports = rows(
        rollups.build_weekly_rollups(frame(spark, DAILY_COUNTS, counts)),
        "target_date",
        "read_count",
    )
    spans = [(range(1, 8), 3), (range(8, 15), 0), (range(16, 23), 5)]
    assert reports == [
        (DAY + timedelta(offset), reads)
        for offsets, reads in spans
        for offset in offsets
    ]


def test_coverage_lists_processed_and_missing_days(daily):
    assert [
        date.day for (date,) in rows(coverage.processed_days(daily, "2024-09-17"))
    ] == [10, 13, 16]
    assert [
        date.day for (date,) in rows(coverage.missing_days(daily, "2024-09-17"))
    ] == [11, 12, 14, 15]


def test_daily_counts_are_unioned_by_column_name(daily):
    reordered = daily.select(*reversed(COUNT_COLUMNS), "email", "day")
    assert rows(rollups.union_daily_counts([daily, reordered])) == sort_rows(
        rows(daily) * 2
    )


def test_weekly_rollup_from_events_matches_sum_of_daily_rollups(spark, awkward_dir):
    action_log = read_table(spark, awkward_dir, "action_log")
    expected = rollups.build_weekly_rollup(
        rollups.daily_rollup(action_log), "2024-09-19"
    )
    assert rows(
        rollups.build_weekly_rollup_from_events(action_log, "2024-09-19")
    ) == rows(expected)
