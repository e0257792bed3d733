"""Tests that lockstep detection with candidate pruning exactly matches a brute-force pairwise comparison."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    format_string,
    lit,
    timestamp_add,
    when,
)

from tallyweek.operators import lockstep
from tallyweek.operators.components import connected_components
from tallyweek.operators.lockstep import MAX_BUCKET_SIZE, lockstep_groups
from tallyweek.plans import behaviour
from tallyweek.schemas import ACTION_LOG
from tallyweek.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    at,
    day,
    frame,
    rows,
    setting,
    write_parquet,
)


@pytest.mark.parametrize("max_bucket", [MAX_BUCKET_SIZE, 3])
def test_links_near_threshold_match_sql_across_account_sizes(
    spark, tmp_path, max_bucket
):
    rng, accounts = random.Random(5), []
    for group_index in range(60):
        size = rng.choice([5, 6, 9, 10, 11, 19, 20, 21, 39, 40, 41, 81])
        offsets = rng.sample(range(2_000), size)
        accounts += [offsets] * rng.choice([1, 1, 3])
        for _ in range(3):
            other_size = rng.choice(
                [max(5, size // 2), size - 1, size, size + 1, 2 * size, 2 * size + 1]
            )
            overlap = min(
                size,
                other_size,
                max(5, -(-max(size, other_size) // 2)) + rng.choice([-1, 0, 0, 1]),
            )
            accounts.append(
                rng.sample(offsets, overlap)
                + rng.sample(range(2_000, 6_000), other_size - overlap)
            )
    start = at("2024-09-10 00:00:00")
    events = [
        (
            f"account{account_id}",
            "DELETE",
            start + timedelta(seconds=offset),
            day("2024-09-10"),
        )
        for account_id, offsets in enumerate(accounts)
        for offset in offsets
    ]
    write_parquet(tmp_path / "action_log.parquet", ACTION_LOG, events)
    groups = lockstep_groups(read_table(spark, str(tmp_path), "action_log"), max_bucket)
    assert groups.count() > 100
    assert_matches_sql(groups, str(tmp_path), behaviour.LOCKSTEP_GROUPS_SQL)


@pytest.mark.parametrize("strays", [0, 1])
def test_large_bot_group_avoids_pairwise_comparison(spark, strays):
    """With `strays`, each account shares an extra timestamp with just one other, so nearly all accounts differ."""
    num_accounts = 50_000
    account_id = col("id") % num_accounts
    step = floor(col("id") / num_accounts)
    offset = when(step < 6, step).otherwise(100 + floor(account_id / 2))
    events = spark.range(num_accounts * (6 + strays)).select(
        format_string("bot%05d", account_id).alias("email"),
        lit("DELETE").alias("action"),
        timestamp_add("SECOND", offset, expr("timestamp_ntz'2024-09-10'")).alias("dt"),
    )
    summary = (
        lockstep_groups(events).groupBy("group_email", "group_size", "links").count()
    )
    assert rows(summary) == [("bot00000", num_accounts, num_accounts - 1, num_accounts)]


@pytest.mark.parametrize("max_bucket", [MAX_BUCKET_SIZE, 5])
def test_links_requiring_both_frequent_and_rare_timestamps_are_counted_once(
    spark, tmp_path, max_bucket
):
    rng = random.Random(8)
    start = at("2024-09-10 00:00:00")
    events = [
        (
            f"bot{account_id}",
            "DELETE",
            start + timedelta(seconds=offset),
            day("2024-09-10"),
        )
        for account_id in range(150)
        for offset in rng.sample(range(12), 8)
        + rng.sample(range(12, 200), rng.randrange(7))
    ]
    write_parquet(tmp_path / "action_log.parquet", ACTION_LOG, events)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        groups = lockstep_groups(frame(spark, ACTION_LOG, events), max_bucket)
        assert_matches_sql(groups, str(tmp_path), behaviour.LOCKSTEP_GROUPS_SQL)


def test_partitioning_and_salting_do_not_change_groups(spark, tmp_path, monkeypatch):
    """The time window shifts gradually across the bots, so their overlapping account sets form a chain."""
    monkeypatch.setattr(lockstep, "CREWS_PER_TASK", 4)
    monkeypatch.setattr(lockstep, "ROWS_PER_TASK", 3)
    rng = random.Random(9)
    start = at("2024-09-10 00:00:00")
    events = [
        (
            f"bot{account_id}",
            "DELETE",
            start + timedelta(seconds=account_id // 4 + offset),
            day("2024-09-10"),
        )
        for account_id in range(200)
        for offset in rng.sample(range(22), 10)
    ]
    write_parquet(tmp_path / "action_log.parquet", ACTION_LOG, events)
    groups = lockstep_groups(frame(spark, ACTION_LOG, events), max_bucket=5)
    assert_matches_sql(groups, str(tmp_path), behaviour.LOCKSTEP_GROUPS_SQL)


def test_connected_components_handles_long_chains_and_stars(spark):
    chain = spark.range(300).select(col("id").alias("a"), (col("id") + 1).alias("b"))
    star = spark.range(1_001, 1_100).select(lit(1_000).alias("a"), col("id").alias("b"))
    components = connected_components(chain.union(star)).groupBy("component")
    component_stats = components.agg(F.min("node"), F.max("node"), count("*")).drop(
        "component"
    )
    assert rows(component_stats) == [(0, 300, 301), (1_000, 1_099, 100)]
