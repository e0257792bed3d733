"""Shared micro-batch runner for the streaming jobs.

Events may be weeks late and none may be dropped, so no watermark could ever evict Spark's own
state. The streams therefore keep their state in the tables they maintain: each micro-batch is
aggregated independently and upserted, at a cost proportional to its size. Executors hold no state
between batches, and replaying a batch after a failure is idempotent.

A table has one writer at a time and is tied to that stream's checkpoint directory.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyweek.storage.tables import PartitionedTable
from tallyweek.storage.upserts import MAX_PENDING_SHARE, upsert


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    Without an ``interval`` such as ``"5 minutes"``, the query processes all available input and then stops.
    ``max_pending_share`` is passed on to ``upsert``.
    """

    checkpoint: str
    interval: str | None = None
    max_pending_share: float = MAX_PENDING_SHARE

    def start(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.option(
            "checkpointLocation", f"{self.checkpoint}/progress"
        ).start()

    def upsert(
        self, table: PartitionedTable, changes_df: DataFrame, batch_id: int
    ) -> None:
        upsert(table, changes_df, batch_id, self.max_pending_share)
