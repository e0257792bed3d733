"""Tests for the completeness checks on days, deliveries and reports, using hand-computed examples."""

from datetime import timedelta

from tallyweek.operators.completeness import (
    check_daily_volumes,
    check_delivery_sizes,
    find_premature_weekly_runs,
)
from tallyweek.schemas import ACTION_LOG, DAILY_COUNTS, DELIVERIES, JOB_RUNS, RESENT_LOG
from tests.support import at, day, frame, rows

MONDAY = day("2024-09-02")
TUESDAY = day("2024-09-03")


def test_daily_volume_baseline_uses_same_weekday_and_ignores_missing_days(spark):
    users_by_offset = {0: 10, 1: 2, 7: 12, 8: 2, 21: 7, 28: 7}
    counts = [
        (MONDAY + timedelta(offset), f"user{user_id}", 0, 0, 0, 0)
        for offset, user_count in users_by_offset.items()
        for user_id in [0, *range(user_count)]
    ]
    daily = frame(spark, DAILY_COUNTS, counts)
    results = {
        (event_day - MONDAY).days: fields
        for event_day, *fields in rows(check_daily_volumes(daily))
    }
    assert len(results) == 29
    assert results[0] == [10, None, "unknown"]
    assert results[8] == [2, 2, "ok"]
    assert results[14] == [0, 11, "missing"]
    assert results[21] == [7, 11, "low"]
    assert results[28] == [7, 10, "ok"]


def test_delivery_size_is_compared_with_largest_previous_version(spark):
    noon = at("2024-09-05 12:00:00")
    evening = at("2024-09-05 20:00:00")
    events = frame(spark, ACTION_LOG, [(None, None, None, MONDAY)] * 5)
    deliveries = [
        (4, MONDAY, noon),
        (1, MONDAY, evening),
        (2, MONDAY, evening),
        (3, TUESDAY, noon),
    ]
    resent = frame(
        spark,
        RESENT_LOG,
        [
            (delivery_id, "a", "READ", None)
            for delivery_id in [4] * 10 + [2] * 7 + [3, 99]
        ],
    )
    assert rows(
        check_delivery_sizes(events, frame(spark, DELIVERIES, deliveries), resent)
    ) == [
        (1, MONDAY, False, 0, 10, "empty"),
        (2, MONDAY, True, 7, 10, "cut_short"),
        (3, TUESDAY, True, 1, 0, "new_day"),
        (4, MONDAY, False, 10, 5, "ok"),
    ]


def test_weekly_run_is_premature_until_every_day_with_events_is_rolled_up(spark):
    events = frame(
        spark,
        ACTION_LOG,
        [("a", "READ", None, event_day) for event_day in (MONDAY, TUESDAY, TUESDAY)],
    )
    runs = [
        (1, "daily", "2024-09-02", at("2024-09-03 06:55:00"), "success"),
        (2, "daily", "2024-09-03", at("2024-09-04 06:55:00"), "failed"),
        (3, "weekly", "2024-09-04", at("2024-09-04 07:00:00"), "success"),
        (4, "daily", "2024-09-03", at("2024-09-04 09:00:00"), "success"),
        (5, "weekly", "2024-09-04", at("2024-09-04 09:05:00"), "success"),
    ]
    premature_runs = find_premature_weekly_runs(frame(spark, JOB_RUNS, runs), events)
    assert rows(premature_runs) == [(3, day("2024-09-04"), "2024-09-03", 2, 3)]
