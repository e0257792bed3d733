"""Restatement jobs that apply late-arriving and corrected data to the stores."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyweek.functions.dates import format_dates, targets_affected_by
from tallyweek.jobs.weekly import rebuild_reports
from tallyweek.operators.completeness import check_delivery_sizes
from tallyweek.operators.deliveries import (
    build_daily_count_history,
    build_delivery_rollup,
    get_latest_delivery_events,
    get_latest_deliveries,
)
from tallyweek.schemas import DELIVERIES, HISTORY_STORE
from tallyweek.sources.literals import create_literal_df
from tallyweek.storage.stores import (
    RESENT,
    applied_deliveries_ledger,
    daily_store,
    weekly_store,
)
from tallyweek.storage.tables import PartitionedTable, Written, collect_partition_values

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RestatementResult:
    replaced_days: list[date]
    restated_targets: list[date]
    held_back: list[int]


def apply_deliveries(
    deliveries: DataFrame, resent_events: DataFrame, daily_path: str
) -> list[date]:
    """Overwrite each delivered day in the daily store with its latest delivery, and return those days.

    Applied deliveries are tracked in a ledger, so a delivery that arrives after a newer one
    is ignored. An empty delivery clears its day's partition.
    """
    spark = deliveries.sparkSession
    daily_table = daily_store(spark, daily_path)
    ledger = applied_deliveries_ledger(daily_table)
    incoming_df = deliveries.select(*DELIVERIES.names)
    latest_df = get_latest_deliveries(incoming_df.unionByName(ledger.read())).join(
        incoming_df, "delivery_id", "left_semi"
    )
    latest_deliveries = [row.asDict() for row in latest_df.collect()]
    days = sorted(delivery["day"] for delivery in latest_deliveries)
    if days:
        ledger.append(latest_deliveries)
        matching_events = resent_events.filter(
            col("delivery_id").isin(
                [delivery["delivery_id"] for delivery in latest_deliveries]
            )
        )
        events = get_latest_delivery_events(
            matching_events, create_literal_df(spark, DELIVERIES, latest_deliveries)
        )
        written = daily_table.replace(
            build_delivery_rollup(events).withColumn("origin", lit(RESENT)), days
        )
        log.info(
            "Replaced %s; emptied %s",
            format_dates(written.partitions),
            format_dates(written.emptied),
        )
    return days


def find_incomplete_deliveries(
    events: DataFrame, deliveries: DataFrame, resent_events: DataFrame
) -> list[int]:
    """Return the IDs of deliveries that are empty or much smaller than an earlier version of the same day."""
    size_checks = check_delivery_sizes(events, deliveries, resent_events)
    return collect_partition_values(
        size_checks.filter(col("status").isin("empty", "cut_short")), "delivery_id"
    )


def restate(
    deliveries: DataFrame,
    resent_events: DataFrame,
    daily_path: str,
    weekly_path: str,
    deferred_ids: Collection[int] = (),
) -> RestatementResult:
    """Apply deliveries to the daily store, then rebuild only the seven reports that depend on each replaced day.

    Deliveries in ``deferred_ids`` are treated as not yet received, so a later call can still apply them.
    """
    spark = deliveries.sparkSession
    if deferred_ids:
        log.warning("Held back the deliveries %s", sorted(deferred_ids))
    days = apply_deliveries(
        deliveries.filter(~col("delivery_id").isin(list(deferred_ids))),
        resent_events,
        daily_path,
    )
    targets = targets_affected_by(days)
    if targets:
        rebuild_reports(
            daily_store(spark, daily_path), weekly_store(spark, weekly_path), targets
        )
    return RestatementResult(days, targets, sorted(deferred_ids))


def history_store(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the version history table for daily rows. Rows with a null ``valid_to`` match the current daily store."""
    return PartitionedTable(spark, path, HISTORY_STORE, "day")


def write_history(
    events: DataFrame,
    deliveries: DataFrame,
    resent_events: DataFrame,
    history_path: str,
) -> Written:
    """Write the version history of every day that has original or resent events."""
    return history_store(events.sparkSession, history_path).replace(
        build_daily_count_history(events, deliveries, resent_events)
    )
