"""Tests for failure recovery in storage: idempotent upserts and a shared directory for intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from tallyweek.jobs.summaries import lifetime_store, upsert_lifetimes
from tallyweek.operators.rollups import consolidate
from tallyweek.schemas import ACTION_LOG, DAILY_COUNTS
from tallyweek.storage import tables, upserts
from tallyweek.storage.tables import Ledger, PartitionedTable
from tallyweek.storage.upserts import upsert
from tallyweek.storage.workspace import (
    materialize,
    materialize_steps,
    get_checkpoint_dir,
)
from tests.support import (
    list_data_files,
    day,
    make_events_requiring_concurrent_writers,
    fail_on_calls,
    frame,
    rows,
)

FIRST = day("2024-09-01")
SECOND = day("2024-09-02")
THIRD = day("2024-09-03")


def make_daily_counts_df(spark, *records):
    return frame(spark, DAILY_COUNTS, [(*record, 0, 0, 0) for record in records])


def test_upsert_retry_repairs_partial_write_without_double_counting(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path / "table"), DAILY_COUNTS, "day", merge=consolidate
    )
    upsert(
        table,
        make_daily_counts_df(spark, (FIRST, "a", 1), (SECOND, "a", 2), (THIRD, "a", 3)),
        0,
    )
    unaffected_files = list_data_files(f"{table.path}/day={THIRD}")
    changes_df = make_daily_counts_df(spark, (FIRST, "a", 10), (SECOND, "b", 20))
    upsert(table, changes_df, 1)
    table.empty([SECOND])

    upsert(table, changes_df, 1)
    expected = [(FIRST, "a", 11), (SECOND, "a", 2), (SECOND, "b", 20), (THIRD, "a", 3)]
    assert rows(table.read(), "day", "email", "create_count") == expected
    assert list_data_files(f"{table.path}/day={THIRD}") == unaffected_files


def test_pending_changes_are_compacted_at_limit_and_discarded_on_replace(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "MAX_PENDING_CHANGES", 3)
    table = PartitionedTable(
        spark, str(tmp_path), DAILY_COUNTS, "day", merge=consolidate
    )
    pending_counts = []
    for change_id in (0, 0, 1, 1, 2, 3, 3, 4):
        upsert(
            table,
            make_daily_counts_df(spark, (FIRST, "a", 1)),
            change_id,
            max_pending_share=100,
        )
        assert rows(table.read(), "create_count") == [(change_id + 1,)]
        pending_counts.append(len(table.pending().batches(FIRST)))
    assert pending_counts == [0, 0, 1, 1, 2, 0, 0, 1]
    table.replace(make_daily_counts_df(spark, (FIRST, "b", 7)))
    assert rows(table.read(), "email", "create_count") == [("b", 7)]


def test_existing_table_keeps_its_bucket_count(spark, tmp_path):
    for log_date, num_buckets in (FIRST, 2), (SECOND, 64):
        upsert_lifetimes(
            make_daily_counts_df(
                spark, *((log_date, f"user{i}", 1) for i in range(50))
            ),
            str(tmp_path),
            num_buckets,
        )
    table = lifetime_store(spark, str(tmp_path))
    assert (table.folders(), rows(table.read(), "active_days")) == ([0, 1], [(2,)] * 50)


def test_lifetime_upsert_retry_does_not_double_count_days(spark, tmp_path, monkeypatch):
    path = str(tmp_path)
    upsert_lifetimes(
        make_daily_counts_df(spark, (FIRST, "a", 1), (FIRST, None, 1)), path
    )
    updates_df = make_daily_counts_df(
        spark, (FIRST, "a", 1), (SECOND, None, 10), (THIRD, "a", 10), (THIRD, "b", 10)
    )
    fail_on_calls(monkeypatch, Ledger, "append", 1)
    with pytest.raises(InterruptedError):
        upsert_lifetimes(updates_df, path)

    assert upsert_lifetimes(updates_df, path) == [SECOND, THIRD]
    assert upsert_lifetimes(updates_df, path) == []
    lifetimes_df = lifetime_store(spark, path).read()
    assert rows(
        lifetimes_df, "email", "first_day", "last_day", "active_days", "create_count"
    ) == [
        (None, FIRST, SECOND, 2, 11),
        ("a", FIRST, THIRD, 2, 11),
        ("b", THIRD, THIRD, 1, 10),
    ]


@pytest.mark.parametrize("earlier", [FIRST, day("2019-01-01")])
def test_duplicate_rows_add_to_lifetime_totals_but_count_as_one_active_day(
    spark, tmp_path, earlier
):
    upsert_lifetimes(
        make_daily_counts_df(
            spark, (earlier, "a", 1), (THIRD, "a", 2), (THIRD, "a", 2)
        ),
        str(tmp_path),
    )
    assert rows(
        lifetime_store(spark, str(tmp_path)).read(), "active_days", "create_count"
    ) == [(2, 5)]


def test_write_fails_when_required_column_is_missing(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), DAILY_COUNTS, "day")
    with pytest.raises(AnalysisException, match="read_count"):
        table.replace(make_daily_counts_df(spark, (FIRST, "a", 1)).drop("read_count"))


def test_write_uses_concurrent_file_writers_and_restores_config(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), ACTION_LOG, "day")
    write_result = table.replace(
        make_events_requiring_concurrent_writers(spark, table.path), regroup=False
    )
    assert write_result.rows == table.read().count() == 40_000
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_write_preserves_all_rows_when_partitions_exceed_open_file_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_OPEN_FILES", 2)
    table = PartitionedTable(spark, str(tmp_path), DAILY_COUNTS, "day")
    counts_df = make_daily_counts_df(
        spark,
        *((log_date, "a", i) for i in range(5) for log_date in (THIRD, FIRST, SECOND)),
    )
    assert table.replace(counts_df.coalesce(1), regroup=False).partitions == [
        FIRST,
        SECOND,
        THIRD,
    ]
    assert rows(table.read()) == rows(counts_df)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        path.startswith(checkpoint_dir.as_uri())
        for path in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_materialize_steps_cleans_up_intermediate_files(spark):
    files_before = list_data_files(get_checkpoint_dir(spark))
    result_df = materialize_steps(
        spark, lambda: materialize(spark.range(3), "step").filter("id > 0"), "result"
    )
    assert rows(result_df) == [(1,), (2,)]
    assert {
        path.as_uri()
        for path in list_data_files(get_checkpoint_dir(spark)) - files_before
    } == set(result_df.inputFiles())
