"""Immutable event-time reports, published once per event day.

The feed's clock is the latest file ``day`` seen so far. It is not derived from event times, because one
future-dated event would then close days early. An event-time day stays open until the clock is more
than the allowed lateness past it. It is then published, and any late events for it go to a sidecar
table from which it can be restated. A watermark would silently drop these events.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from tallyweek.functions.counts import count_actions, sum_counts
from tallyweek.functions.times import event_day
from tallyweek.schemas import ACTION_LOG, CLOSED_DAY_STORE, FEED_CLOCK, with_batch_id
from tallyweek.storage.stores import sidecar_path
from tallyweek.storage.tables import BatchLog, Ledger, PartitionedTable
from tallyweek.streaming.batches import StreamRun

ALLOWED_LATENESS_DAYS = 2


@dataclass(frozen=True)
class ClosedDayTables:
    """The tables for published reports, on-time event counts, late events and the feed clock."""

    reports: PartitionedTable
    on_time: BatchLog
    late: BatchLog
    clock: Ledger

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "ClosedDayTables":
        reports = PartitionedTable(spark, path, CLOSED_DAY_STORE, "event_day")
        return cls(
            reports,
            BatchLog(
                spark,
                sidecar_path(reports, "on_time"),
                with_batch_id(CLOSED_DAY_STORE),
                "event_day",
            ),
            BatchLog(
                spark, sidecar_path(reports, "late"), with_batch_id(ACTION_LOG), "day"
            ),
            Ledger(spark, sidecar_path(reports, "clock"), FEED_CLOCK),
        )

    def balance(self) -> DataFrame:
        """Return reconciliation counts per event day, email and status (``published``, ``open`` or ``late``)."""
        open_days = set(self.on_time.folders()) - set(self.reports.folders())
        open_df = (
            self.on_time.read(open_days)
            .groupBy("event_day", "email")
            .agg(*sum_counts())
        )
        late_df = (
            self.late.read()
            .groupBy(event_day().alias("event_day"), "email")
            .agg(*count_actions())
        )
        return (
            self.reports.read()
            .withColumn("status", lit("published"))
            .unionByName(open_df.withColumn("status", lit("open")))
            .unionByName(late_df.withColumn("status", lit("late")))
        )


def publish_closed_days(
    events: DataFrame,
    reports_path: str,
    run: StreamRun,
    allowance_days: int = ALLOWED_LATENESS_DAYS,
) -> StreamingQuery:
    """Publish each event-time day when it closes.

    As long as files arrive in date order, the result does not depend on batch boundaries.
    """
    tables = ClosedDayTables.at(events.sparkSession, reports_path)

    def is_closed(day: date, clock: date | None) -> bool:
        return clock is not None and (clock - day).days > allowance_days

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_clock = (
            tables.clock.read()
            .filter(col("batch_id") < batch_id)
            .agg(F.max("day"))
            .first()[0]
        )
        arrival_day = greatest("day", lit(prev_clock))
        is_late = datediff(arrival_day, event_day()) > allowance_days
        tables.late.append(batch_df.filter(is_late), batch_id)
        counts_df = (
            batch_df.filter(~is_late)
            .groupBy(event_day().alias("event_day"), "email")
            .agg(*count_actions())
        )
        tables.on_time.append(counts_df, batch_id)

        new_clock = batch_df.agg(F.max(arrival_day)).first()[0]
        if new_clock is None or new_clock == prev_clock:
            return
        closing_days = [
            day
            for day in tables.on_time.folders()
            if is_closed(day, new_clock) and not is_closed(day, prev_clock)
        ]
        if closing_days:
            tables.reports.replace(
                tables.on_time.read(closing_days)
                .groupBy("event_day", "email")
                .agg(*sum_counts())
            )
        tables.clock.append([{"day": new_clock, "batch_id": batch_id}])

    return run.start(events.select(*ACTION_LOG.names), process_batch)
