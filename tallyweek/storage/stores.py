"""Table definitions for the job outputs, with their sidecar tables and ledgers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyweek import schemas
from tallyweek.functions.counts import sum_counts
from tallyweek.storage.tables import Ledger, PartitionedTable

# Origin of a day in the daily store: aggregated from events, imported as counts, resent, or repaired.
FRESH = "fresh"
STORED = "stored"
RESENT = "resent"
REPAIRED = "repaired"


def daily_store(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table with one row per day and email, including ``origin`` and, if resent, ``delivery_id``."""

    def merge(df: DataFrame) -> DataFrame:
        metadata_aggs = (F.max(name).alias(name) for name in ("origin", "delivery_id"))
        return df.groupBy("day", "email").agg(*sum_counts(), *metadata_aggs)

    return PartitionedTable(spark, path, schemas.DAILY_STORE, "day", merge=merge)


def weekly_store(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table with one row per target date and email."""

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy("target_date", "email").agg(*sum_counts())

    return PartitionedTable(
        spark, path, schemas.WEEKLY_STORE, "target_date", merge=merge
    )


def event_store(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table with one row per raw log line, partitioned by source file date."""
    return PartitionedTable(spark, path, schemas.EVENT_STORE, "day")


def sidecar_path(store: PartitionedTable, name: str) -> str:
    """Return a path inside the store that readers of the store ignore."""
    return f"{store.path}/_side/{name}"


def sidecar_table(
    store: PartitionedTable, name: str, schema: StructType
) -> PartitionedTable:
    return PartitionedTable(store.spark, sidecar_path(store, name), schema, "day")


def quarantine_table(store: PartitionedTable) -> PartitionedTable:
    """Return the table of malformed input lines found while loading a store."""
    return sidecar_table(store, "quarantine", schemas.QUARANTINED_LINES)


def refused_files(store: PartitionedTable) -> PartitionedTable:
    """Return the table of rollup files rejected for an invalid header."""
    return sidecar_table(store, "refused_files", schemas.REJECTED_FILES)


def unrepaired_totals_table(daily_table: PartitionedTable) -> PartitionedTable:
    """Return the table of per-email totals for mislabelled days excluded from the daily store."""
    return sidecar_table(daily_table, "unrepaired", schemas.UNREPAIRED_TOTALS)


def applied_deliveries_ledger(daily_table: PartitionedTable) -> Ledger:
    """Return the ledger of deliveries that have replaced a day of the daily store."""
    return Ledger(
        daily_table.spark, sidecar_path(daily_table, "deliveries"), schemas.DELIVERIES
    )


def completed_dates_ledger(store: PartitionedTable) -> Ledger:
    """Return the ledger of dates that a resumable job has completely written to a store."""
    return Ledger(store.spark, sidecar_path(store, "finished"), schemas.COMPLETED_DATES)
