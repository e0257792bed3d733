"""Tests for restating the daily and weekly stores from resent logs."""

import pytest

from tallyweek.functions.dates import targets_affected_by
from tallyweek.jobs.daily import run_daily, store_events
from tallyweek.jobs.restatement import (
    apply_deliveries,
    find_incomplete_deliveries,
    restate,
)
from tallyweek.jobs.schedule import run_backfill
from tallyweek.jobs.weekly import rebuild_reports
from tallyweek.operators.deliveries import build_daily_count_history
from tallyweek.plans.restatements import resent_day_refresh
from tallyweek.schemas import ACTION_LOG, DAILY_COUNTS, DELIVERIES, RESENT_LOG
from tallyweek.sources.tables import read_table
from tallyweek.storage.stores import daily_store, weekly_store
from tests.support import at, list_data_files, day, frame, rows, write_files

EARLY, LATE = day("2024-09-01"), day("2024-09-20")
OLDER = (9, EARLY, at("2024-09-02 10:00:00"))
NEWER = (2, EARLY, at("2024-09-03 10:00:00"))
EMPTY_DELIVERY = (3, EARLY, at("2024-09-04 10:00:00"))


@pytest.fixture
def daily(spark, tmp_path):
    store = daily_store(spark, str(tmp_path / "daily"))
    store_events(
        frame(
            spark,
            ACTION_LOG,
            [("original", "READ", None, date) for date in (EARLY, LATE)],
        ),
        store,
    )
    return store


@pytest.fixture
def resent(spark):
    return frame(
        spark, RESENT_LOG, [(9, "older", "READ", None), (2, "newer", "READ", None)]
    )


@pytest.mark.parametrize("order", [(OLDER, NEWER), (NEWER, OLDER), (NEWER, NEWER)])
def test_keeps_latest_delivery_regardless_of_apply_order(spark, daily, resent, order):
    for delivery in order:
        apply_deliveries(frame(spark, DELIVERIES, [delivery]), resent, daily.path)
    assert rows(daily.read(), "day", "email", "delivery_id") == [
        (EARLY, "newer", 2),
        (LATE, "original", None),
    ]


def test_empty_delivery_deletes_only_affected_partitions(
    spark, tmp_path, daily, resent
):
    weekly = weekly_store(spark, str(tmp_path / "weekly"))
    rebuild_reports(daily, weekly, targets_affected_by([EARLY, LATE]))
    unaffected_files = list_data_files(f"{daily.path}/day={LATE}"), list_data_files(
        f"{weekly.path}/target_date=2024-09-21"
    )

    result = restate(
        frame(spark, DELIVERIES, [NEWER, EMPTY_DELIVERY]),
        resent,
        daily.path,
        weekly.path,
    )
    assert result.restated_targets == targets_affected_by([EARLY])
    assert (daily.present(), weekly.present()) == ([LATE], targets_affected_by([LATE]))
    assert (
        list_data_files(f"{daily.path}/day={LATE}"),
        list_data_files(f"{weekly.path}/target_date=2024-09-21"),
    ) == unaffected_files

    assert apply_deliveries(frame(spark, DELIVERIES, [NEWER]), resent, daily.path) == []
    assert daily.present() == [LATE]


def test_current_history_rows_match_daily_store(spark, awkward_dir):
    inputs = (
        read_table(spark, awkward_dir, name)
        for name in ("action_log", "deliveries", "resent_log")
    )
    current = build_daily_count_history(*inputs).filter("valid_to is null")
    assert rows(current, *DAILY_COUNTS.names) == rows(
        resent_day_refresh(spark, awkward_dir), *DAILY_COUNTS.names
    )


def test_reprocessing_keeps_restated_day_unless_undo_corrections_is_set(
    spark, tmp_path, daily, resent
):
    logs = write_files(
        tmp_path / "logs", {f"{date}.csv": "original,READ," for date in (EARLY, LATE)}
    )
    apply_deliveries(frame(spark, DELIVERIES, [NEWER]), resent, daily.path)
    assert run_daily(spark, logs, daily.path, EARLY).corrected_days == [EARLY]
    result = run_backfill(spark, logs, daily.path, str(tmp_path / "weekly")).daily
    assert (result.days, result.corrected_days) == ([LATE], [EARLY])
    assert rows(daily.read([EARLY]), "email") == [("newer",)]

    run_daily(spark, logs, daily.path, EARLY, undo_corrections=True)
    assert rows(daily.read([EARLY]), "email") == [("original",)]


def test_restatement_can_skip_incomplete_deliveries(spark, tmp_path, daily):
    events = frame(spark, ACTION_LOG, [("original", "READ", None, EARLY)] * 10)
    resent = frame(
        spark,
        RESENT_LOG,
        [(9, "older", "READ", None)] * 9 + [(2, "newer", "READ", None)] * 3,
    )
    deliveries = frame(spark, DELIVERIES, [OLDER, NEWER, EMPTY_DELIVERY])
    weekly_path = str(tmp_path / "weekly")
    result = restate(
        deliveries,
        resent,
        daily.path,
        weekly_path,
        find_incomplete_deliveries(events, deliveries, resent),
    )
    assert result.held_back == [2, 3]
    assert rows(daily.read([EARLY]), "email", "read_count") == [("older", 9)]
