"""Summary tables that are updated incrementally from the daily counts."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyweek.functions.dates import format_dates
from tallyweek.operators.engagement import combine_lifetimes, compute_lifetime_totals
from tallyweek.operators.sketches import build_daily_user_sketches
from tallyweek.schemas import LIFETIME_STORE, SKETCH_STORE
from tallyweek.storage.filesystem import Location
from tallyweek.storage.stores import completed_dates_ledger, sidecar_path
from tallyweek.storage.tables import PartitionedTable, Written, collect_partition_values
from tallyweek.storage.upserts import EMAIL_BUCKETS, email_bucket, upsert


def lifetime_store(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the lifetime totals table, which has one row per email."""
    return PartitionedTable(
        spark,
        path,
        LIFETIME_STORE,
        "bucket",
        merge=partial(combine_lifetimes, within=["bucket"]),
    )


def upsert_lifetimes(
    daily_counts: DataFrame, lifetime_path: str, num_buckets: int = EMAIL_BUCKETS
) -> list[date]:
    """Upsert the counts for days not yet in the lifetime table, and return those days.

    Days are recorded in a ledger after the upsert. A retry skips recorded days and replays the failed
    upsert with the same batch, so no day is double-counted. As a consequence, later restatements
    of a recorded day are not applied; build a new table to pick up corrections.
    """
    table = lifetime_store(daily_counts.sparkSession, lifetime_path)
    ledger = completed_dates_ledger(table)
    completed_days = set(collect_partition_values(ledger.read(), "date"))
    new_days = [
        day
        for day in collect_partition_values(daily_counts, "day")
        if day not in completed_days
    ]
    batch_marker, pending_days = (
        Location(table.spark, sidecar_path(table, "days_under_way")),
        new_days,
    )
    while pending_days:
        marker_text = batch_marker.read_text() if batch_marker.exists() else ""
        batch_days = [
            day for day in pending_days if str(day) in marker_text
        ] or pending_days
        batch_marker.write_text(format_dates(batch_days))
        lifetime_totals = compute_lifetime_totals(daily_counts, batch_days).withColumn(
            "bucket", email_bucket(table, num_buckets)
        )
        upsert(table, lifetime_totals, change_id=len(completed_days))
        ledger.append({"date": day} for day in batch_days)
        completed_days.update(batch_days)
        pending_days = [day for day in pending_days if day not in completed_days]
    return new_days


def sketch_store(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table that holds one compact user sketch per day."""
    return PartitionedTable(spark, path, SKETCH_STORE, "day")


def store_user_sketches(daily_counts: DataFrame, sketch_path: str) -> Written:
    """Write or overwrite the user sketch for every day in the daily counts."""
    return sketch_store(daily_counts.sparkSession, sketch_path).replace(
        build_daily_user_sketches(daily_counts), regroup=False
    )
