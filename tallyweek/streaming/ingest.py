"""Streaming ingestion of raw log files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from tallyweek.schemas import EVENT_STORE, QUARANTINED_LINES, with_batch_id
from tallyweek.sources.files import stream_dated_lines
from tallyweek.sources.raw_log import get_malformed_loaded_lines, to_loaded_events
from tallyweek.storage.stores import sidecar_path
from tallyweek.storage.tables import BatchLog
from tallyweek.streaming.batches import StreamRun


def event_log(spark: SparkSession, path: str) -> BatchLog:
    """Return the streaming event table, partitioned by source file date."""
    return BatchLog(spark, path, with_batch_id(EVENT_STORE), "day")


def quarantine_log(event_table: BatchLog) -> BatchLog:
    """Return the log that holds the raw text of a streaming event table's malformed lines."""
    return BatchLog(
        event_table.spark,
        sidecar_path(event_table, "quarantine"),
        with_batch_id(QUARANTINED_LINES),
        "day",
    )


def ingest_log_stream(
    spark: SparkSession, input_dir: str, events_path: str, run: StreamRun
) -> StreamingQuery:
    """Append every date-named file that appears under ``input_dir`` to the event table, exactly once."""
    event_table = event_log(spark, events_path)

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        days = event_table.append(
            to_loaded_events(lines_df), batch_id, regroup=False
        ).partitions
        quarantine_log(event_table).append(
            get_malformed_loaded_lines(event_table.read_batch(batch_id, days)), batch_id
        )

    return run.start(
        stream_dated_lines(spark, input_dir).drop("file_name"), process_batch
    )


def summarize_ingest(events: DataFrame) -> DataFrame:
    """Summarize ingested events per folder and day. Timestamps on malformed lines are ignored as unreliable."""
    valid_dt = when(~col("malformed"), col("dt"))
    return events.groupBy("folder", "day").agg(
        count("*").alias("event_count"),
        count_if("malformed").alias("malformed_count"),
        F.min(valid_dt).alias("first_dt"),
        F.max(valid_dt).alias("last_dt"),
    )
