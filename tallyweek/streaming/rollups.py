"""Streaming upserts into the daily and weekly stores."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tallyweek.operators.deliveries import (
    build_delivery_rollup,
    get_latest_delivery_events,
    get_latest_deliveries,
)
from tallyweek.operators.rollups import consolidate, daily_rollup, build_weekly_rollups
from tallyweek.schemas import DELIVERIES
from tallyweek.sources.literals import create_literal_df
from tallyweek.storage.stores import (
    FRESH,
    RESENT,
    applied_deliveries_ledger,
    daily_store,
    weekly_store,
)
from tallyweek.storage.tables import PartitionedTable
from tallyweek.storage.upserts import rewrite_snapshot_table
from tallyweek.streaming.batches import StreamRun


def keep_daily_store(
    events: DataFrame, daily_path: str, run: StreamRun
) -> StreamingQuery:
    """Aggregate a stream of events into the daily store, however late they arrive."""
    daily = daily_store(events.sparkSession, daily_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run.upsert(
            daily, daily_rollup(batch_df).withColumn("origin", lit(FRESH)), batch_id
        )

    return run.start(events.select("day", "email", "action"), process_batch)


def keep_weekly_store(
    daily: DataFrame, weekly_path: str, run: StreamRun
) -> StreamingQuery:
    """Aggregate a stream of daily counts into the seven weekly reports that cover each day."""
    weekly = weekly_store(daily.sparkSession, weekly_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run.upsert(weekly, build_weekly_rollups(consolidate(batch_df)), batch_id)

    return run.start(daily, process_batch)


def stream_latest_deliveries(
    resent_df: DataFrame,
    read_deliveries: Callable[[], DataFrame],
    daily_path: str,
    run: StreamRun,
) -> StreamingQuery:
    """Build each resent day in the daily store from the streamed events of its latest delivery.

    The deliveries table determines which delivery is the latest, so arrival order does not matter, but it must
    list a delivery before its events arrive. It is read at startup and for every batch, and superseded days are
    truncated at that point, because an empty delivery has no events to trigger the update.
    """
    daily = daily_store(resent_df.sparkSession, daily_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = build_delivery_rollup(
            get_latest_delivery_events(
                batch_df, _apply_latest_deliveries(daily, read_deliveries())
            )
        )
        run.upsert(daily, counts_df.withColumn("origin", lit(RESENT)), batch_id)

    _apply_latest_deliveries(daily, read_deliveries())
    return run.start(resent_df.select("delivery_id", "email", "action"), process_batch)


def _apply_latest_deliveries(
    daily: PartitionedTable, deliveries_df: DataFrame
) -> DataFrame:
    """Record and return the latest delivery for each day.

    A day with a new delivery is truncated, both in the store and in the snapshot that a replay would restore.
    """
    ledger = applied_deliveries_ledger(daily)
    applied_ids = {
        row.delivery_id for row in get_latest_deliveries(ledger.read()).collect()
    }
    latest = [
        row.asDict()
        for row in get_latest_deliveries(
            deliveries_df.unionByName(ledger.read())
        ).collect()
    ]
    if new_deliveries := [
        delivery for delivery in latest if delivery["delivery_id"] not in applied_ids
    ]:
        for table in (rewrite_snapshot_table(daily), daily):
            table.empty([delivery["day"] for delivery in new_deliveries])
        ledger.append(new_deliveries)
    return create_literal_df(daily.spark, DELIVERIES, latest)
