"""Tests that synthetic logs have the requested shape and are reproducible."""

import re
from collections import Counter, defaultdict

import pytest

from tallyweek.plans.rollups import synthetic_events
from tallyweek.schemas import ACTION_LOG, ACTIONS
from tallyweek.sources.synthetic import generate_synthetic_log
from tests.support import day, rows, setting, sql_rows


def test_synthetic_log_has_requested_days_emails_and_events(spark):
    log_df = generate_synthetic_log(
        spark, "2024-09-30", days=2, emails=10, events_per_day=2_000
    )
    assert log_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in ACTION_LOG
    ]
    emails, actions, timestamps, days = zip(*rows(log_df))
    assert Counter(days) == {day("2024-09-30"): 2_000, day("2024-10-01"): 2_000}
    assert tuple(ts.date() for ts in timestamps) == days
    assert len(set(emails)) == 10
    assert all(
        re.fullmatch(r"[A-Za-z]{5,14}@example\.(com|net|org)", email)
        for email in emails
    )
    assert Counter(actions) == pytest.approx(dict.fromkeys(ACTIONS, 1_000), rel=0.1)


def test_synthetic_log_depends_on_seed_but_not_partition_count(spark):
    def generate_rows(seed: int) -> list[tuple]:
        return rows(
            generate_synthetic_log(
                spark, "2024-09-10", days=3, emails=5, events_per_day=20, seed=seed
            )
        )

    with setting(spark, "spark.sql.shuffle.partitions", "3"):
        rows_with_fewer_partitions = generate_rows(1)
    assert rows_with_fewer_partitions == generate_rows(1) != generate_rows(2)


def test_synthetic_log_requires_at_least_one_email(spark):
    with pytest.raises(ValueError, match="emails"):
        generate_synthetic_log(spark, "2024-09-10", days=1, emails=0, events_per_day=1)


def test_synthetic_events_match_source_daily_row_counts(spark, data_dir):
    row_counts_df = synthetic_events(spark, data_dir).groupBy("day").count()
    assert rows(row_counts_df) == sql_rows(
        data_dir, "select day, count(*) from action_log group by day"
    )


def test_synthetic_events_preserve_user_histories_and_pseudonymize_emails(
    spark, data_dir
):
    def group_by_email(events: list[tuple]) -> dict:
        by_email = defaultdict(list)
        for email, *event in events:
            by_email[email].append(tuple(event))
        return by_email

    source_by_email = group_by_email(
        sql_rows(data_dir, "select email, action, dt, day from action_log")
    )
    synthetic_by_email = group_by_email(rows(synthetic_events(spark, data_dir)))
    assert Counter(map(tuple, synthetic_by_email.values())) == Counter(
        map(tuple, source_by_email.values())
    )
    assert (
        synthetic_by_email.keys() & source_by_email.keys()
        == source_by_email.keys() & {None, ""}
    )
    assert all(
        re.fullmatch(r"[0-9a-f]+@example\.(com|net|org)", email)
        for email in synthetic_by_email
        if email
    )
