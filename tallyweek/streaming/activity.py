"""Streaming tables of user activity: hourly counts, sessions and each user's latest action."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, to_date, trunc
from pyspark.sql.streaming import StreamingQuery

from tallyweek.functions.counts import action_from_rank, is_known_action, event_sort_key
from tallyweek.functions.times import HOUR, tumbling_window_start
from tallyweek.operators.sessions import (
    SESSION_GAP_SECONDS,
    build_partial_sessions,
    join_spans,
)
from tallyweek.operators.skew import count_row_occurrences
from tallyweek.schemas import (
    ACTIONS,
    COUNT_COLUMNS,
    HOURLY_STORE,
    LATEST_ACTION_STORE,
    SEEN_EVENTS,
    SESSION_STORE,
)
from tallyweek.storage.tables import PartitionedTable
from tallyweek.storage.upserts import EMAIL_BUCKETS, email_bucket
from tallyweek.storage.workspace import materialize, scratch
from tallyweek.streaming.batches import StreamRun

_EVENT_COLUMNS = ("email", "action", "dt")


def hourly_store(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table with one row per hour and action. It is small, so it is partitioned by month."""

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("month", "hour_start", "action").agg(F.sum("n").alias("n"))

    return PartitionedTable(spark, path, HOURLY_STORE, "month", merge=merge)


def session_store(
    spark: SparkSession, path: str, max_pause: int = SESSION_GAP_SECONDS
) -> PartitionedTable:
    """Return the table of sessions, split at midnight so that an event affects only its own day's partition.

    ``read_sessions`` merges the partial sessions.
    """
    merge = partial(join_spans, max_pause=max_pause, within=["end_day"])
    return PartitionedTable(spark, path, SESSION_STORE, "end_day", merge=merge)


def read_sessions(
    spark: SparkSession, path: str, max_pause: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return one row per stored session, merging partial sessions across days."""
    return join_spans(
        session_store(spark, path, max_pause).read().drop("end_day"), max_pause
    )


def latest_action_store(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of latest actions, with one row per email."""
    return PartitionedTable(
        spark, path, LATEST_ACTION_STORE, "bucket", merge=_get_latest_per_email
    )


def keep_distinct_hourly_counts(
    events: DataFrame, hourly_path: str, run: StreamRun
) -> StreamingQuery:
    """Maintain deduplicated event counts per hour and known action.

    Events already counted are partitioned by event date and sorted by time, so a batch is
    deduplicated only against the time ranges that it covers.
    """
    spark = events.sparkSession
    hourly_table = hourly_store(spark, hourly_path)
    path = f"{run.checkpoint}/seen"
    seen_table = PartitionedTable(
        spark, path, SEEN_EVENTS, "event_day", merge=lambda rows: rows, sorted_by="dt"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch(spark):
            new_df = materialize(
                _deduplicate_across_batches(batch_df, batch_id, seen_table),
                "new-events",
            )
            run.upsert(
                seen_table, new_df.withColumn("first_batch", lit(batch_id)), batch_id
            )
            counts_df = new_df.groupBy(
                tumbling_window_start("dt", HOUR).alias("hour_start"), "action"
            ).agg(count("*").alias("n"))
            run.upsert(
                hourly_table,
                counts_df.withColumn("month", trunc(to_date("hour_start"), "month")),
                batch_id,
            )

    valid_df = events.filter(col("dt").isNotNull() & is_known_action())
    return run.start(
        valid_df.select(*_EVENT_COLUMNS, to_date("dt").alias("event_day")),
        process_batch,
    )


def keep_sessions(
    events: DataFrame,
    sessions_path: str,
    run: StreamRun,
    max_pause: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Maintain all sessions, including open ones. A late event can extend a stored session or merge two."""
    session_table = session_store(events.sparkSession, sessions_path, max_pause)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spans_df = build_partial_sessions(batch_df, max_pause).drop(*COUNT_COLUMNS)
        run.upsert(
            session_table,
            session_table.merge(spans_df.withColumn("end_day", to_date("session_end"))),
            batch_id,
        )

    return run.start(events.select(*_EVENT_COLUMNS), process_batch)


def keep_latest_actions(
    events: DataFrame, latest_path: str, run: StreamRun, buckets: int = EMAIL_BUCKETS
) -> StreamingQuery:
    """Maintain each user's latest known action and event count. Ties go to the action later in ``ACTIONS``."""
    latest_table = latest_action_store(events.sparkSession, latest_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run.upsert(latest_table, _get_latest_per_email(batch_df), batch_id)

    updates_df = events.filter(
        col("email").isNotNull() & col("dt").isNotNull() & is_known_action()
    ).select(
        "email",
        col("dt").alias("last_dt"),
        col("action").alias("last_action"),
        lit(1).alias("event_count"),
        email_bucket(latest_table, buckets).alias("bucket"),
    )
    return run.start(updates_df, process_batch)


def _get_latest_per_email(rows: DataFrame) -> DataFrame:
    return (
        rows.withColumnRenamed("last_action", "action")
        .groupBy("email", "bucket")
        .agg(
            F.max("last_dt").alias("last_dt"),
            action_from_rank(F.max(event_sort_key("last_dt")) % len(ACTIONS)).alias(
                "last_action"
            ),
            F.sum("event_count").alias("event_count"),
        )
    )


def _deduplicate_across_batches(
    batch_df: DataFrame, batch_id: int, seen_table: PartitionedTable
) -> DataFrame:
    """Return the distinct events that did not appear in an earlier batch.

    A few late events can span many old partitions. In each, only the Parquet pages within the batch's time range
    for that day are read, and only the rows whose timestamps occur in the batch are shuffled.
    """
    distinct_df = count_row_occurrences(batch_df).drop("copies")
    if not seen_table.folders():
        return distinct_df
    times_df = materialize(
        count_row_occurrences(batch_df.select("event_day", "dt")).drop("copies"),
        "times",
    )
    day_bounds = (
        times_df.groupBy("event_day")
        .agg(F.min("dt").cast("string"), F.max("dt").cast("string"))
        .collect()
    )
    predicates = [
        f"dt >= timestamp_ntz'{first}' and dt <= timestamp_ntz'{last}'"
        for _, first, last in day_bounds
    ]
    seen_df = (
        seen_table.read(row.event_day for row in day_bounds)
        .filter(
            expr(" or ".join(predicates) or "false") & (col("first_batch") < batch_id)
        )
        .join(times_df, "dt", "left_semi")
    )
    return distinct_df.join(
        seen_df,
        [distinct_df[column].eqNullSafe(seen_df[column]) for column in _EVENT_COLUMNS],
        "left_anti",
    )
