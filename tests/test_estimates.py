"""Tests that approximate queries stay within their error bounds, using exact results from DuckDB."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest
from pyspark.sql.functions import col, date_add, floor, lit, pmod, sqrt, when, xxhash64

from tallyweek.plans import estimates, sql
from tallyweek.plans.engagement import ACTIVE_USERS_SQL
from tallyweek.plans.rollups import WEEKLY_ROLLUP_ALL_TARGETS_SQL
from tallyweek.schemas import COUNT_COLUMNS
from tests.support import day, rows, sql_rows


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory) -> str:
    """Write synthetic tables whose user cardinality exceeds every sketch's capacity, forcing approximate results."""
    output_dir = tmp_path_factory.mktemp("crowded")
    row_id = col("id")

    def hash_bucket(seed: int, num_buckets: int):
        return pmod(xxhash64(lit(seed), row_id), lit(num_buckets))

    def random_day(num_days: int):
        return date_add(
            lit(day("2024-09-02")), hash_bucket(1, num_days).cast("int")
        ).alias("day")

    counts = (
        hash_bucket(seed, 5_000).alias(column)
        for seed, column in enumerate(COUNT_COLUMNS, start=3)
    )
    daily = spark.range(150_000).select(
        random_day(21), hash_bucket(2, 80_000).cast("string").alias("email"), *counts
    )
    daily.write.parquet(str(output_dir / "daily_counts.parquet"))
    heavy_hitter_id = floor(sqrt(hash_bucket(8, 900)))
    email = (
        when(hash_bucket(7, 3) == 0, heavy_hitter_id)
        .otherwise(row_id + 100)
        .cast("string")
        .alias("email")
    )
    spark.range(150_000).select(email, random_day(2)).write.parquet(
        str(output_dir / "action_log.parquet")
    )
    return str(output_dir)


@pytest.fixture(params=["crowded", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def test_active_users_are_within_five_percent(spark, data_dir):
    exact = {}
    for target, _, users_7d, users_28d, _ in sql_rows(data_dir, ACTIVE_USERS_SQL):
        exact |= {(target, 7): users_7d, (target, 28): users_28d}
    estimated = rows(estimates.approx_active_users(spark, data_dir))
    assert [row[:2] for row in estimated] == sorted(exact)
    for target, window_days, users in estimated:
        assert (
            abs(users - exact[target, window_days]) <= 0.05 * exact[target, window_days]
        )


def test_overlap_error_is_within_five_percent_of_union_size(spark, data_dir):
    query = "select date_trunc('week', day)::date, list(email) from daily_counts where email is not null group by 1"
    users = {week: set(emails) for week, emails in sql_rows(data_dir, query)}
    estimated = rows(estimates.approx_week_overlap(spark, data_dir))
    assert [row[:2] for row in estimated] == list(combinations(users, 2))
    for week_a, week_b, approx_union, approx_intersection in estimated:
        union = len(users[week_a] | users[week_b])
        intersection = len(users[week_a] & users[week_b])
        assert 0 <= approx_intersection <= approx_union
        assert (
            max(abs(approx_union - union), abs(approx_intersection - intersection))
            <= 0.05 * union
        )


def test_quantiles_are_observed_totals_within_half_percent_rank_error(spark, data_dir):
    query = f"""
        select target_date, list_sort(list({sql.TOTAL})) from ({WEEKLY_ROLLUP_ALL_TARGETS_SQL})
        where email is not null group by target_date
    """
    totals = dict(sql_rows(data_dir, query))
    estimated = rows(estimates.approx_weekly_quantiles(spark, data_dir))
    assert [row[:2] for row in estimated] == [
        (target, percentile) for target in totals for percentile in (50, 90, 99)
    ]
    for target, percentile, email_count, total in estimated:
        min_rank = bisect_left(totals[target], total) + 1
        max_rank = bisect_right(totals[target], total)
        tolerance = 0.005 * email_count + 1
        assert email_count == len(totals[target])
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= email_count * percentile / 100
            <= max_rank + tolerance
        )


def test_finds_all_heavy_hitters_and_excludes_infrequent_emails(spark, data_dir):
    query = """
        select day, email, count(*), sum(count(*)) over (partition by day) from action_log
        where email is not null group by day, email
    """
    exact = {row[:2]: row[2:] for row in sql_rows(data_dir, query)}
    estimated = {
        row[:2]: row[2:] for row in rows(estimates.approx_heavy_emails(spark, data_dir))
    }
    assert {
        key
        for key, (event_count, day_total) in exact.items()
        if event_count * 100 >= day_total
    } <= set(estimated)
    for key, (estimate, day_total) in estimated.items():
        event_count, exact_day_total = exact[key]
        assert day_total == exact_day_total
        assert event_count * 200 >= day_total
        assert abs(estimate - event_count) * 200 <= day_total
