"""Tests that streaming output is independent of arrival order, micro-batch boundaries and restarts."""

import os
import time
from collections.abc import Callable, Iterable
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from tallyweek.jobs.exports import export_raw_log
from tallyweek.operators import skew
from tallyweek.plans import rollups as rollup_plans
from tallyweek.plans import streams as stream_plans
from tallyweek.schemas import (
    ACTION_LOG,
    COUNT_COLUMNS,
    DAILY_COUNTS,
    DELIVERIES,
    RESENT_LOG,
)
from tallyweek.sources.tables import TABLES, read_table, stream_parquet
from tallyweek.storage.stores import daily_store, weekly_store
from tallyweek.streaming import activity, closed_days, ingest, rollups
from tallyweek.streaming.batches import StreamRun
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    at,
    list_data_files,
    day,
    frame,
    rows,
    write_files,
    write_parquet,
)

DAY = day("2024-09-10")


class CrashingRun(StreamRun):
    """Simulates a failure after a micro-batch is written but before it is committed to the checkpoint."""

    def start(self, stream, on_batch):
        def write_then_crash(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            raise InterruptedError

        return super().start(stream, write_then_crash)


class FileStreamHarness:
    """Feeds Parquet files to a stream one at a time and holds its input, output and checkpoint paths."""

    def __init__(self, spark, folder: Path, schema, start: Callable):
        self.spark = spark
        self.schema = schema
        self.start = start
        self.inbox = folder / "inbox"
        self.table = str(folder / "table")
        self.checkpoint = str(folder / "checkpoint")
        self.inbox.mkdir()

    def deliver(
        self,
        batch: pa.Table | Iterable[tuple],
        run_cls: type[StreamRun] = StreamRun,
        **run_options,
    ) -> None:
        path = self.inbox / f"{len(os.listdir(self.inbox))}.parquet"
        pq.write_table(
            (
                batch
                if isinstance(batch, pa.Table)
                else make_arrow_table(self.schema, batch)
            ),
            path,
        )
        stream_df = stream_parquet(self.spark, str(self.inbox), self.schema)
        self.start(
            stream_df, self.table, run_cls(self.checkpoint, **run_options)
        ).awaitTermination()

    def deliver_with_a_crash(
        self, first_batch: pa.Table, second_batch: pa.Table, third_batch: pa.Table
    ) -> None:
        """Feed three batches. The second crashes with its changes pending, and its replay may compact them."""
        self.deliver(first_batch)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            self.deliver(second_batch, CrashingRun, max_pending_share=100)
        self.deliver(third_batch)


@pytest.fixture
def fed_in_thirds(spark, tmp_path, awkward_dir):
    """Stream a table in three interleaved batches, replaying the second, and return the output path."""

    def run_stream(table_name: str, start: Callable) -> str:
        source = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        harness = FileStreamHarness(spark, tmp_path, TABLES[table_name], start)
        harness.deliver_with_a_crash(*(source[offset::3] for offset in range(3)))
        return harness.table

    return run_stream


def test_daily_store(spark, awkward_dir, fed_in_thirds):
    store = daily_store(spark, fed_in_thirds("action_log", rollups.keep_daily_store))
    assert_matches_sql(
        store.read().select(*DAILY_COUNTS.names),
        awkward_dir,
        rollup_plans.DAILY_ROLLUP_SQL,
    )


def test_weekly_store(spark, awkward_dir, fed_in_thirds):
    store = weekly_store(
        spark, fed_in_thirds("daily_counts", rollups.keep_weekly_store)
    )
    assert_matches_sql(
        store.read(), awkward_dir, rollup_plans.WEEKLY_ROLLUP_ALL_TARGETS_SQL
    )


def test_latest_deliveries(spark, awkward_dir, fed_in_thirds):
    read_deliveries = partial(read_table, spark, awkward_dir, "deliveries")
    path = fed_in_thirds(
        "resent_log",
        lambda df, *args: rollups.stream_latest_deliveries(df, read_deliveries, *args),
    )
    stored_df = (
        daily_store(spark, path)
        .read()
        .select("day", "email", "delivery_id", *COUNT_COLUMNS)
    )
    assert_matches_sql(stored_df, awkward_dir, stream_plans.LATEST_DELIVERY_ROLLUP_SQL)


def test_distinct_hourly_counts(spark, awkward_dir, fed_in_thirds):
    store = activity.hourly_store(
        spark, fed_in_thirds("action_log", activity.keep_distinct_hourly_counts)
    )
    assert_matches_sql(
        store.read().drop("month"), awkward_dir, stream_plans.DISTINCT_HOURLY_COUNTS_SQL
    )


def test_large_batch_is_deduplicated_with_bounded_partition_sizes(
    spark, tmp_path, monkeypatch
):
    original_materialize = activity.materialize
    partition_sizes = []

    def materialize_spy(events_df, label):
        partition_sizes.extend(
            size for _, size in rows(events_df.groupBy(spark_partition_id()).count())
        )
        return original_materialize(events_df, label)

    monkeypatch.setattr(activity, "materialize", materialize_spy)
    monkeypatch.setattr(skew, "DISTINCT_ROWS_PER_TASK", 3_000)
    harness = FileStreamHarness(
        spark, tmp_path, ACTION_LOG, activity.keep_distinct_hourly_counts
    )
    noon = at("2024-09-10 12:00:00")
    duplicates = [(None, "READ", noon, DAY)] * 20_000
    for start_id in (0, 10_000):
        harness.deliver(
            duplicates
            + [
                (f"user{i}", "READ", noon, DAY)
                for i in range(start_id, start_id + 40_000)
            ]
        )
    assert rows(activity.hourly_store(spark, harness.table).read().drop("month")) == [
        (noon, "READ", 50_001)
    ]
    assert max(partition_sizes) <= 3_000


def test_sessions(spark, awkward_dir, fed_in_thirds):
    sessions_df = activity.read_sessions(
        spark, fed_in_thirds("action_log", activity.keep_sessions)
    )
    assert_matches_sql(sessions_df, awkward_dir, stream_plans.SESSION_SPANS_SQL)


def test_latest_actions(spark, awkward_dir, fed_in_thirds):
    store = activity.latest_action_store(
        spark, fed_in_thirds("action_log", activity.keep_latest_actions)
    )
    assert_matches_sql(
        store.read().drop("bucket"), awkward_dir, stream_plans.LATEST_ACTIONS_SQL
    )


def test_closed_days_when_files_arrive_in_order(spark, tmp_path, awkward_dir):
    log = pq.read_table(f"{awkward_dir}/action_log.parquet")
    in_first_batch = pc.field("day") < day("2024-09-14")
    in_last_batch = pc.field("day") > day("2024-09-20")
    harness = FileStreamHarness(
        spark, tmp_path, ACTION_LOG, closed_days.publish_closed_days
    )
    harness.deliver_with_a_crash(
        log.filter(in_first_batch),
        log.filter(~in_first_batch & ~in_last_batch),
        log.filter(in_last_batch),
    )
    balance_df = closed_days.ClosedDayTables.at(spark, harness.table).balance()
    assert_matches_sql(balance_df, awkward_dir, stream_plans.CLOSED_DAY_BALANCE_SQL)


def test_published_day_is_immutable_and_late_events_go_to_late_table(spark, tmp_path):
    harness = FileStreamHarness(
        spark, tmp_path, ACTION_LOG, closed_days.publish_closed_days
    )
    tables = closed_days.ClosedDayTables.at(spark, harness.table)
    noon = at("2024-09-10 12:00:00")
    harness.deliver(
        [
            ("a", "READ", noon, day("2024-09-12")),
            ("dated ahead", "READ", at("2030-01-01 00:00:00"), DAY),
        ]
    )
    assert tables.reports.read().isEmpty()

    harness.deliver([("b", "READ", None, day("2024-09-13"))])
    published_files = list_data_files(f"{harness.table}/event_day={DAY}")
    harness.deliver([("a", "READ", noon, DAY)])
    assert rows(tables.reports.read()) == [(DAY, "a", 0, 1, 0, 0)]
    assert list_data_files(f"{harness.table}/event_day={DAY}") == published_files
    assert rows(tables.late.read(), *ACTION_LOG.names) == [("a", "READ", noon, DAY)]


def test_late_event_merges_sessions_ending_on_different_days(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, ACTION_LOG, activity.keep_sessions)
    start_ts, middle_ts, end_ts = map(
        at, ["2024-09-10 23:10:00", "2024-09-10 23:40:00", "2024-09-11 00:10:00"]
    )
    harness.deliver([("a", "READ", start_ts, DAY), ("a", "READ", end_ts, DAY)])
    harness.deliver([("a", None, middle_ts, DAY)])
    assert rows(activity.read_sessions(spark, harness.table)) == [
        ("a", start_ts, end_ts, 3)
    ]


def test_newer_delivery_supersedes_stored_day(spark, tmp_path):
    deliveries = [(1, DAY, at("2024-09-11 00:00:00"))]

    def start_query(resent_df, *args):
        return rollups.stream_latest_deliveries(
            resent_df, lambda: frame(spark, DELIVERIES, deliveries), *args
        )

    harness = FileStreamHarness(spark, tmp_path, RESENT_LOG, start_query)
    harness.deliver([(1, "older", "READ", None)])
    deliveries.append((2, DAY, at("2024-09-12 00:00:00")))
    harness.deliver([(2, "newer", "READ", None), (1, "older", "READ", None)])
    assert rows(
        daily_store(spark, harness.table).read(), "email", "delivery_id", "read_count"
    ) == [("newer", 2, 1)]


def test_each_log_file_is_loaded_exactly_once(spark, tmp_path):
    events_table = ingest.event_log(spark, str(tmp_path / "events"))

    def ingest_files(
        files: dict[str, str], run_cls: type[StreamRun] = StreamRun
    ) -> None:
        log_dir = write_files(tmp_path / "logs", files)
        ingest.ingest_log_stream(
            spark, log_dir, events_table.path, run_cls(str(tmp_path / "checkpoint"))
        ).awaitTermination()

    # The malformed line and the invalid file names are synthetic test data.
    ingest_files(
        {
            "a/2024-09-10.csv": "one,READ,",
            "a/2024-09-10.csv.bak": "x,READ,",
            "a/2024-09-31.csv": "x,READ,",
        }
    )
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        ingest_files({"b/2024-09-10.csv": "two,READ\n \n"}, CrashingRun)
    ingest_files({"c/2024-09-10.csv": "three,READ,"})
    expected = [("a", "one", False), ("b", "two", True), ("c", "three", False)]
    assert rows(events_table.read(), "folder", "email", "malformed") == expected
    assert rows(ingest.quarantine_log(events_table).read(), "day", "line") == [
        (DAY, "two,READ")
    ]


def test_delivery_registered_mid_stream_is_applied_and_persists_after_restart(
    spark, tmp_path
):
    source_dir = tmp_path / "data"
    daily_table = daily_store(spark, str(tmp_path / "daily"))

    def write_delivery(delivery_id: int, email: str) -> None:
        delivery_row = (delivery_id, DAY, at(f"2024-09-1{delivery_id} 00:00:00"))
        for table_name, row in ("deliveries", delivery_row), (
            "resent_log",
            (delivery_id, email, "READ", None),
        ):
            write_parquet(
                staging_path := source_dir / f"{table_name}.parquet" / ".unfinished",
                TABLES[table_name],
                [row],
            )
            staging_path.rename(staging_path.with_name(f"{delivery_id}.parquet"))

    def start_query(trigger_interval: str | None):
        resent_df = stream_parquet(
            spark, f"{source_dir}/resent_log.parquet", RESENT_LOG
        )
        read_deliveries = partial(read_table, spark, str(source_dir), "deliveries")
        run = StreamRun(f"{tmp_path}/run", trigger_interval)
        return rollups.stream_latest_deliveries(
            resent_df, read_deliveries, daily_table.path, run
        )

    write_delivery(1, "older")
    query = start_query("100 milliseconds")
    try:
        query.processAllAvailable()
        write_delivery(2, "newer")
        while not (tmp_path / "run/progress/commits/1").exists():
            query.processAllAvailable()
    finally:
        query.stop()
    start_query(None).awaitTermination()
    assert rows(daily_table.read(), "email", "delivery_id", "read_count") == [
        ("newer", 2, 1)
    ]


def test_parquet_and_log_streams_ingest_file_a_month_older_than_latest(spark, tmp_path):
    daily_table = daily_store(spark, f"{tmp_path}/daily")
    events_table = ingest.event_log(spark, f"{tmp_path}/events")
    for email, age_seconds in ("fresh", 0), ("old", 30 * 86_400):
        write_parquet(
            tmp_path / "inbox" / email, ACTION_LOG, [(email, "READ", None, DAY)]
        )
        log_dir = write_files(
            tmp_path / "logs", {f"{email}/2024-09-10.csv": f"{email},READ,"}
        )
        for path in tmp_path / "inbox" / email, Path(log_dir, email, "2024-09-10.csv"):
            os.utime(path, (time.time() - age_seconds,) * 2)
        stream_df = stream_parquet(spark, f"{tmp_path}/inbox", ACTION_LOG)
        rollups.keep_daily_store(
            stream_df, daily_table.path, StreamRun(f"{tmp_path}/first")
        ).awaitTermination()
        ingest.ingest_log_stream(
            spark, log_dir, events_table.path, StreamRun(f"{tmp_path}/second")
        ).awaitTermination()
    assert (
        rows(daily_table.read(), "email")
        == rows(events_table.read(), "email")
        == [("fresh",), ("old",)]
    )


def test_log_stream_reads_exports_and_hidden_directories(spark, tmp_path):
    files = {
        "a/_eu/2024-09-10.csv": "hidden,READ,",
        "2024-09-10/part-00000-0.c000.txt": "misplaced,READ,",
    }
    log_dir = write_files(tmp_path / "logs [1]", files)
    export_raw_log(
        frame(spark, ACTION_LOG, [("exported", "READ", None, DAY)]), f"{log_dir}/export"
    )
    events_table = ingest.event_log(spark, f"{tmp_path}/events")
    ingest.ingest_log_stream(
        spark, log_dir, events_table.path, StreamRun(f"{tmp_path}/run")
    ).awaitTermination()
    assert rows(events_table.read(), "day", "email") == [
        (DAY, "exported"),
        (DAY, "hidden"),
    ]


def test_small_batch_does_not_rewrite_large_table(spark, tmp_path):
    harness = FileStreamHarness(
        spark, tmp_path, ACTION_LOG, activity.keep_latest_actions
    )
    noon = at("2024-09-10 12:00:00")
    harness.deliver((f"user{i}", "READ", noon, DAY) for i in range(50_000))
    files_before = list_data_files(tmp_path)
    harness.deliver((f"user{i}", "DELETE", noon, DAY) for i in range(100))
    assert files_before < list_data_files(tmp_path)
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in list_data_files(tmp_path) - files_before
        )
        == 100
    )
    latest_df = activity.latest_action_store(spark, harness.table).read()
    assert rows(latest_df.groupBy("last_action", "event_count").count()) == [
        ("DELETE", 2, 100),
        ("READ", 1, 49_900),
    ]
