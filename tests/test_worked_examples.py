"""Tests for the analytic queries on small inputs with hand-computed results, including boundary cases."""

from datetime import date, datetime, timedelta

import pytest

from tallyweek.plans import behaviour, engagement, reports, restatements
from tallyweek.sources.tables import TABLES
from tests.support import rows, write_parquet


def september_date(day_of_month: int) -> date:
    """Return the given day of September 2024. Day 2 is a Monday and day 0 is August 31."""
    return date(2024, 8, 31) + timedelta(day_of_month)


def make_timestamp(offset_seconds: int) -> datetime:
    return datetime(2024, 9, 10, 23) + timedelta(seconds=offset_seconds)


def make_event_rows(*records: tuple) -> list[tuple]:
    return [
        (
            email,
            action,
            None if offset is None else make_timestamp(offset),
            september_date(10),
        )
        for email, action, offset in records
    ]


def make_daily_count_rows(*records: tuple) -> list[tuple]:
    return [
        (september_date(day_of_month), email, count, 0, 0, 0)
        for day_of_month, email, count in records
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables) -> list[tuple]:
        for table_name, records in tables.items():
            write_parquet(
                tmp_path / f"{table_name}.parquet", TABLES[table_name], records
            )
        return rows(query(spark, str(tmp_path)))

    return run_query


def test_gap_of_exactly_30_minutes_does_not_end_session(run):
    events = make_event_rows(
        ("a", "READ", 0),
        ("a", "READ", 1800),
        ("a", "LOGIN", 3600),
        ("a", "DELETE", 5401),
        (None, "READ", 0),
    )
    assert run(behaviour.user_sessions, action_log=events) == [
        ("a", make_timestamp(0), make_timestamp(3600), 3, 0, 2, 0, 0),
        ("a", make_timestamp(5401), make_timestamp(5401), 1, 0, 0, 0, 1),
    ]


def test_transitions_order_tied_events_by_action(run):
    events = make_event_rows(
        ("a", "READ", 0),
        ("a", "CREATE", 0),
        ("a", "READ", 9),
        ("a", "READ", 9),
        ("a", "DELETE", 10),
    )
    assert run(
        behaviour.action_transitions,
        action_log=events + make_event_rows(("a", "LOGIN", 5), ("b", "READ", 3)),
    ) == [
        ("CREATE", "READ", 1, 1.0, 0.0),
        ("READ", "DELETE", 1, 1 / 3, 1.0),
        ("READ", "READ", 2, 2 / 3, 4.5),
    ]


def test_equal_timestamps_do_not_advance_funnel(run):
    dropoff_events = make_event_rows(
        ("a", "CREATE", 1), ("a", "READ", 1), ("a", "UPDATE", 2), ("c", "READ", 1)
    )
    converting_events = make_event_rows(
        ("b", "DELETE", 0),
        ("b", "CREATE", 1),
        ("b", "READ", 2),
        ("b", "UPDATE", 2),
        ("b", "UPDATE", 3),
    )
    assert run(
        behaviour.crud_funnel,
        action_log=dropoff_events
        + converting_events
        + make_event_rows(("b", "DELETE", 4)),
    ) == [
        ("a", 1, make_timestamp(1), None, None, None),
        (
            "b",
            4,
            make_timestamp(1),
            make_timestamp(2),
            make_timestamp(3),
            make_timestamp(4),
        ),
    ]


def test_burst_window_excludes_delete_exactly_10_minutes_earlier(run):
    non_burst_events = make_event_rows(
        ("calm", "DELETE", 0), *[("calm", "DELETE", 600)] * 19
    )
    burst_events = make_event_rows(
        ("wild", "DELETE", 1),
        *[("wild", "DELETE", 600)] * 19,
        *[("wild", "DELETE", 700)] * 2,
    )
    assert run(behaviour.delete_bursts, action_log=non_burst_events + burst_events) == [
        ("wild", make_timestamp(600), 21, make_timestamp(700))
    ]


def test_peak_minute_tie_resolves_to_earliest(run):
    events = make_event_rows(
        ("a", "READ", 60),
        ("a", "CREATE", 119),
        (None, "DELETE", 120),
        ("b", None, 179),
        ("a", "READ", 3600),
    )
    assert run(
        behaviour.hourly_load, action_log=events + make_event_rows(("a", "READ", None))
    ) == [
        (make_timestamp(0), 4, 2, 2, make_timestamp(60), 2),
        (make_timestamp(3600), 1, 0, 1, make_timestamp(3600), 1),
    ]


def test_trailing_windows_include_start_date_and_exclude_target_date(run):
    counts = make_daily_count_rows(
        (10, "a", 1),
        (9, "a", 2),
        (9, "a", 2),
        (3, "a", 8),
        (2, "a", 16),
        (-18, None, 0),
        (-19, "b", 1),
    )
    assert run(reports.trailing_window_totals, daily_counts=counts) == [
        (1, "a", 1, 4, 0, 0, 0),
        (7, "a", 2, 12, 0, 0, 0),
        (28, None, 1, 0, 0, 0, 0),
        (28, "a", 3, 28, 0, 0, 0),
    ]


def test_calendar_week_can_span_two_months(run):
    assert run(
        reports.calendar_rollup,
        daily_counts=make_daily_count_rows((0, "a", 1), (1, "a", 2), (2, "a", 4)),
    ) == [
        ("month", date(2024, 8, 1), "a", 1, 1, 0, 0, 0),
        ("month", september_date(1), "a", 2, 6, 0, 0, 0),
        ("week", date(2024, 8, 26), "a", 2, 3, 0, 0, 0),
        ("week", september_date(2), "a", 1, 4, 0, 0, 0),
    ]


def test_week_over_week_treats_zero_count_row_as_present(run):
    counts = make_daily_count_rows(
        (-4, None, 6),
        (-5, None, 4),
        (2, "new", 3),
        (-11, "idle", 0),
        (-12, "old", 1),
        (3, "later", 1),
    )
    assert run(reports.week_over_week_change, daily_counts=counts) == [
        (None, "both", 6, 4, 2, 0.5),
        ("idle", "previous_only", 0, 0, 0, None),
        ("new", "this_only", 3, 0, 3, None),
    ]


def test_top_users_tie_at_rank_10_is_broken_by_email(run):
    counts = make_daily_count_rows(
        *((1, email, 5) for email in "abcdefghi"),
        (1, "y", 1),
        (1, "Z", 1),
        (1, None, 9),
    )
    top_users = [*((email, 5) for email in "abcdefghi"), ("Z", 1)]
    assert run(reports.weekly_top_users, daily_counts=counts) == [
        (september_date(target), "CREATE", rank, *user)
        for target in range(2, 9)
        for rank, user in enumerate(top_users, 1)
    ]


def test_null_provider_is_distinguished_from_subtotal(run):
    counts = make_daily_count_rows(
        (1, "a@X.test ", 1), (1, "a@b@x.test", 2), (1, "a@", 4), (1, None, 8)
    )
    assert [row[:5] for row in run(reports.provider_totals, daily_counts=counts)] == [
        ("all", None, None, 3, 15),
        ("day", september_date(1), None, 3, 15),
        ("day_provider", september_date(1), None, 1, 12),
        ("day_provider", september_date(1), "x.test", 2, 3),
        ("provider", None, None, 1, 12),
        ("provider", None, "x.test", 2, 3),
    ]


def test_exactly_five_times_baseline_is_not_a_spike(run):
    counts = make_daily_count_rows(
        (1, "even", 8),
        (3, "even", 20),
        (1, "over", 8),
        (3, "over", 21),
        (2, None, 50),
        (3, "few", 19),
    )
    assert run(reports.daily_spikes, daily_counts=counts) == [
        (september_date(3), "over", "CREATE", 21, 8, 2, 4.0)
    ]


def test_total_exactly_at_outlier_threshold_is_not_trimmed(run):
    """The nonzero total is exactly three standard deviations above the mean with nine zeros, and more with ten."""
    zero_counts = [
        (day_of_month, f"user{i}", 0)
        for day_of_month in (9, 10)
        for i in range(day_of_month)
    ]
    assert run(
        reports.trimmed_daily_baseline,
        daily_counts=make_daily_count_rows(
            *zero_counts, (9, "top", 10), (10, "top", 10)
        ),
    ) == [
        (september_date(9), 10, 10, 0, 1.0, 3.0, 10),
        (september_date(10), 11, 10, 1, 0.0, 0.0, 0),
    ]


def test_active_users_on_a_day_without_rows(run):
    counts = make_daily_count_rows(
        (1, None, 1), (2, "a", 0), (2, "b", 1), (4, "a", 1), (4, "a", 1)
    )
    assert run(engagement.active_users, daily_counts=counts) == [
        (september_date(2), 0, 0, 0, None),
        (september_date(3), 2, 2, 2, 1.0),
        (september_date(4), 0, 2, 2, 0.0),
        (september_date(5), 1, 2, 2, 0.5),
    ]


THREE_WEEK_COUNTS = make_daily_count_rows(
    (2, "back", 1),
    (16, "back", 1),
    (8, "stays", 1),
    (9, "stays", 0),
    (22, "new", 1),
    (9, None, 1),
)


def test_users_are_classified_as_new_retained_returned_or_lapsed(run):
    assert run(engagement.weekly_user_flow, daily_counts=THREE_WEEK_COUNTS) == [
        (september_date(2), 2, 2, 0, 0, 0),
        (september_date(9), 1, 0, 1, 0, 1),
        (september_date(16), 2, 1, 0, 1, 1),
    ]


def test_cohort_retention_extends_through_last_week(run):
    assert run(engagement.cohort_retention, daily_counts=THREE_WEEK_COUNTS) == [
        (september_date(2), 0, 2, 2, 1.0),
        (september_date(2), 1, 2, 1, 0.5),
        (september_date(2), 2, 2, 1, 0.5),
        (september_date(16), 0, 1, 1, 1.0),
    ]


def test_streaks_ignore_dates_without_data_and_ties_resolve_to_earliest(run):
    counts = make_daily_count_rows(
        (1, "a", 1), (3, "a", 0), (4, "b", 1), (5, "a", 1), (6, "a", 1)
    )
    assert run(engagement.activity_streaks, daily_counts=counts) == [
        ("a", 2, 2, september_date(1), september_date(3), 2),
        ("b", 1, 1, september_date(4), september_date(4), 0),
    ]


REDELIVERED_DAY_TABLES = {
    "action_log": make_event_rows(
        ("same", "READ", 0), ("gone", "LOGIN", 0), (None, "READ", 0)
    ),
    "deliveries": [(7, september_date(10), make_timestamp(9000))],
    "resent_log": [
        (7, "same", "READ", None),
        (7, "added", "CREATE", None),
        (7, None, "DELETE", None),
    ],
}


def test_restatement_diff_reports_added_removed_and_changed_rows(run):
    assert run(restatements.restatement_diff, **REDELIVERED_DAY_TABLES) == [
        (september_date(10), None, "changed", 0, -1, 0, 1),
        (september_date(10), "added", "added", 1, 0, 0, 0),
        (september_date(10), "gone", "removed", 0, 0, 0, 0),
    ]


def test_run_includes_delivery_received_at_start_time_and_earlier_run_is_stale(run):
    job_runs = [
        (1, "weekly", "2024-09-11", make_timestamp(8999), "success"),
        (2, "weekly", "2024-09-12", make_timestamp(9000), "success"),
    ]
    assert run(
        restatements.weekly_as_of_run, job_runs=job_runs, **REDELIVERED_DAY_TABLES
    ) == [
        (1, september_date(11), None, 0, 1, 0, 0),
        (1, september_date(11), "gone", 0, 0, 0, 0),
        (1, september_date(11), "same", 0, 1, 0, 0),
        (2, september_date(12), None, 0, 0, 0, 1),
        (2, september_date(12), "added", 1, 0, 0, 0),
        (2, september_date(12), "same", 0, 1, 0, 0),
    ]
    assert run(restatements.stale_weekly_reports) == [
        (september_date(11), 1, 1, 1, 1, 1, -1, 0, 1)
    ]
