"""Scalability tests for shuffles, pruning and skew handling of high-volume accounts."""

import re
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallyweek.functions.dates import window_dates
from tallyweek.jobs.daily import store_counts
from tallyweek.operators import quality, sequences, skew
from tallyweek.plans import (
    audits,
    behaviour,
    engagement,
    reports,
    restatements,
    rollups,
)
from tallyweek.schemas import ACTION_LOG, DAILY_COUNTS
from tallyweek.sources.files import find_dated_files
from tallyweek.sources.tables import read_table
from tallyweek.storage.filesystem import Location
from tallyweek.storage.stores import daily_store
from tests.support import (
    assert_matches_sql,
    at,
    day,
    frame,
    rows,
    setting,
    write_files,
    write_parquet,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        rollups.daily_rollup,
        rollups.weekly_rollup,
        reports.trailing_window_totals,
        reports.calendar_rollup,
        reports.week_over_week_change,
    ],
)
def test_rollup_shuffles_once_after_partial_aggregation(
    spark, sample_dir, plan_of, query
):
    plan_nodes = re.findall(
        r"^\(\d+\) (Exchange|\w*Aggregate)",
        plan_of(query(spark, sample_dir)),
        re.MULTILINE,
    )
    assert plan_nodes == ["HashAggregate", "Exchange", "HashAggregate"]


def test_multi_target_rollup_aggregates_before_shuffle_and_explodes_after(
    spark, sample_dir, plan_of
):
    plan = plan_of(rollups.weekly_rollup_all_targets(spark, sample_dir))
    plan_nodes = re.findall(
        r"^\(\d+\) (Exchange|Generate|\w*Aggregate)", plan, re.MULTILINE
    )
    assert plan_nodes[:5] == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "Exchange",
        "Generate",
    ]
    assert "Exchange" not in plan_nodes[5:]


def test_weekly_rollup_pushes_down_date_filter_and_prunes_columns(
    spark, sample_dir, plan_of
):
    plan = plan_of(rollups.weekly_rollup(spark, sample_dir))
    assert "GreaterThanOrEqual(day,2024-09-14), LessThanOrEqual(day,2024-09-20)" in plan
    assert "ReadSchema: struct<email:string,action:string,day:date>" in plan


def test_store_reads_only_requested_partitions(spark, tmp_path, awkward_dir):
    store = daily_store(spark, str(tmp_path))
    store_counts(read_table(spark, awkward_dir, "daily_counts"), store)
    scanned_days = {
        re.search("day=([^/]+)", path)[1]
        for path in store.read(window_dates("2024-09-01")).inputFiles()
    }
    assert scanned_days == set(map(str, window_dates("2024-09-01")))


def test_log_files_outside_date_range_are_not_opened(spark, tmp_path):
    included = {"2024-09-11.csv": "one", "day=2024-09-12/part-0.c000.txt": "two"}
    excluded = [
        "2024-09-10.csv",
        "2024-09-11.csv.bak",
        "day=2024-09-13/part-0.c000.txt",
        "day=2024-09-12/notes.txt",
    ]
    listing = find_dated_files(
        spark, write_files(tmp_path, included | dict.fromkeys(excluded, "other"))
    )
    for name in excluded:
        (tmp_path / name).unlink()
    start, end = day("2024-09-11"), day("2024-09-12")
    assert rows(listing.between(start, end).lines(), "day", "line") == [
        (start, "one"),
        (end, "two"),
    ]


def test_single_day_listing_skips_other_partitions(spark, tmp_path, monkeypatch):
    write_files(
        tmp_path,
        {
            f"day=2024-09-{number}/part-{part}.c000.txt": ""
            for number in (11, 12)
            for part in "012"
        },
    )
    listed_paths = []
    original_children = Location.children
    monkeypatch.setattr(
        Location,
        "children",
        lambda loc: listed_paths.append(loc.path) or original_children(loc),
    )
    assert len(find_dated_files(spark, str(tmp_path), [day("2024-09-12")]).entries) == 1
    assert listed_paths == [f"{tmp_path}/", f"{tmp_path}/day=2024-09-12"]


def test_restatement_scans_only_resent_days(spark, awkward_dir, plan_of):
    assert "PushedFilters: [In(day, [2024-09-12," in plan_of(
        restatements.restatement_diff(spark, awkward_dir)
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (engagement.activity_streaks, engagement.ACTIVITY_STREAKS_SQL),
        (engagement.weekly_user_flow, engagement.WEEKLY_USER_FLOW_SQL),
    ],
    ids=["days", "weeks"],
)
def test_activity_bitmasks_preserve_dates_before_and_after_epoch(
    spark, tmp_path, query, statement
):
    epoch = day("1970-01-01")
    counts = [
        (epoch + timedelta(offset), f"every {step} days", 0, 0, 0, 0)
        for step in (1, 9, 64)
        for offset in range(-500, 500, step)
    ]
    write_parquet(tmp_path / "daily_counts.parquet", DAILY_COUNTS, counts)
    assert_matches_sql(query(spark, str(tmp_path)), str(tmp_path), statement)


@pytest.mark.parametrize("rows_per_task", [1, 40])
@pytest.mark.parametrize(
    ("operator", "statement"),
    [
        (sequences.action_transitions, behaviour.ACTION_TRANSITIONS_SQL),
        (sequences.crud_funnel, behaviour.CRUD_FUNNEL_SQL),
    ],
    ids=["transitions", "funnel"],
)
def test_results_do_not_depend_on_skew_threshold(
    spark, awkward_dir, operator, statement, rows_per_task
):
    events = read_table(spark, awkward_dir, "action_log")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert_matches_sql(operator(events, rows_per_task), awkward_dir, statement)


def test_quality_report_repartitions_before_sorting_or_aggregating(
    spark, awkward_dir, plan_of
):
    plan = plan_of(audits.daily_quality_report(spark, awkward_dir))
    assert (
        re.findall(r"^\(\d+\) (Exchange|Sort|\w*Aggregate)", plan, re.MULTILINE)[0]
        == "Exchange"
    )


def test_occurrence_counts_are_exact_with_bounded_partition_size(
    spark, monkeypatch, plan_of
):
    monkeypatch.setattr(skew, "DISTINCT_ROWS_PER_TASK", 2_000)
    date = day("2024-09-10")
    events = [(f"user{i % 40_000}", "READ", None, date) for i in range(50_000)]
    events += [(None, "READ", None, date)] * 30_000 + [
        ("READ", None, None, date),
        (None, None, None, date),
    ] * 2
    counts = skew.count_row_occurrences(frame(spark, ACTION_LOG, events).repartition(2))

    assert "Union" in plan_of(counts)
    assert Counter(rows(counts)) == Counter(
        (*event, count) for event, count in Counter(events).items()
    )
    assert (
        max(size for _, size in rows(counts.groupBy(spark_partition_id()).count()))
        <= 2_000
    )


def test_only_duplicate_events_are_aggregated(spark, awkward_dir, plan_of):
    plan = plan_of(audits.repeated_events(spark, awkward_dir))
    plan_nodes = re.findall(
        r"^\(\d+\) (Scan|Exchange|Window|Filter|\w*Aggregate)", plan, re.MULTILINE
    )
    assert plan_nodes == [
        "Scan",
        "Filter",
        "Exchange",
        "Window",
        "Filter",
        "HashAggregate",
        "HashAggregate",
    ]


@pytest.mark.parametrize("days_apart", [1, 70, 600])
def test_duplicate_detection_is_exact_with_hot_key(
    spark, tmp_path, plan_of, days_apart
):
    date = day("2024-09-10")
    ts = at("2024-09-10 12:00:00")
    later = date + timedelta(days_apart)
    hot_key_events = [(None, "READ", ts, date), (None, "READ", ts, later)] * 25_000
    edge_cases = [
        ("READ", None, ts, date),
        (None, None, ts, date),
        (None, None, ts, later),
        ("", "", ts, date),
    ]
    edge_cases += [
        ("ann", "READ", None, date - timedelta(9)),
        ("ann", "READ", ts, date),
        ("Ann", "READ", ts, later),
    ] * 2
    write_parquet(
        tmp_path / "action_log.parquet", ACTION_LOG, hot_key_events + edge_cases
    )
    duplicates = quality.find_duplicate_events(
        read_table(spark, str(tmp_path), "action_log")
    )

    assert "Union" in plan_of(duplicates)
    assert_matches_sql(duplicates, str(tmp_path), audits.REPEATED_EVENTS_SQL)


@pytest.mark.parametrize("size", [1, 400_000])
def test_task_count_scales_with_row_count_and_totals_are_exact(
    spark, monkeypatch, size
):
    monkeypatch.setattr(skew, "DISTINCT_ROWS_PER_TASK", 1_000)
    load = skew.estimate_load(
        spark.range(size),
        ["id"],
        20_000,
        totals=[F.min("id"), F.max("id"), F.count("*")],
    )
    assert load.totals == (0, size - 1, size)
    assert load.tasks == pytest.approx(
        max(size / 1_000, spark.sparkContext.defaultParallelism), rel=0.2
    )
