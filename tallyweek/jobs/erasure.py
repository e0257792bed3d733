"""Erase accounts from the stores."""

import dataclasses
import json
import logging
from collections.abc import Collection, Mapping
from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, count_if, exists, split

from tallyweek.functions.text import normalize_email
from tallyweek.storage.filesystem import Location
from tallyweek.storage.stores import (
    quarantine_table,
    sidecar_path,
    unrepaired_totals_table,
)
from tallyweek.storage.tables import PartitionedTable
from tallyweek.storage.upserts import rewrite_snapshot_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Erased:
    """Erasure audit record for one store and day. Contains no personal data."""

    store: str
    day: date
    erased_rows: int


def erase_accounts(
    stores: Mapping[str, PartitionedTable],
    addresses: Collection[str] = (),
    domains: Collection[str] = (),
) -> list[Erased]:
    """Delete all rows for these email addresses and domains, and return the deleted count per non-empty partition.

    Matching ignores surrounding spaces and ASCII case. Only partitions with a matching row are rewritten, and
    one with no remaining rows is emptied. Quarantined lines and working copies in sidecar tables are purged too.
    If interrupted, rerun before anything else writes to the stores; the rerun reports only the rows that it deleted.
    """

    def should_erase(text: Column) -> Column:
        email = normalize_email(text)
        address_match = email.isin([_normalize_text(address) for address in addresses])
        return reduce(
            or_,
            (email.endswith(f"@{_normalize_text(domain)}") for domain in domains),
            address_match,
        ).eqNullSafe(True)

    audit_records = []
    for name, store in stores.items():
        counts = _remove_rows(store, should_erase(col("email")))
        _remove_rows(
            quarantine_table(store), exists(split("line", "[,;]"), should_erase)
        )
        for sidecar in (rewrite_snapshot_table(store), unrepaired_totals_table(store)):
            _remove_rows(sidecar, should_erase(col("email")))
        log.info("Erased %d rows from %s", sum(counts.values()), name)
        audit_records += [
            Erased(name, day, count) for day, count in sorted(counts.items())
        ]
    return audit_records


def open_events_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open an events table partitioned by day, merging its schemas so that a rewrite preserves every column."""
    schema = spark.read.option("mergeSchema", True).parquet(path).schema
    if "batch_id" in schema.names:
        raise ValueError(
            f"{path} is a stream's log, whose days cannot be replaced as a whole"
        )
    return PartitionedTable(spark, path, schema, "day")


def _remove_rows(table: PartitionedTable, condition: Column) -> dict[date, int]:
    """Delete the rows that match ``condition`` and return the deleted count per day.

    Retained rows are staged and their days recorded in a manifest, so that an interrupted rewrite loses no data.
    The staging copy can be as large as the table and is read only once, so it is heavily compressed.
    """
    compression_options = (
        {"compression": "zstd"} if table.file_format == "parquet" else {}
    )
    path = sidecar_path(table, "erasure/staying")
    staging_table = dataclasses.replace(
        table, path=path, options={**table.options, **compression_options}, merge=None
    )
    manifest = Location(table.spark, sidecar_path(table, "erasure/days.json"))

    def commit_pending() -> None:
        if days := _read_pending_days(manifest):
            table.replace(staging_table.read(days), days, regroup=False)
            manifest.write_text("[]")
        if staging_table.folders():
            staging_table.clear()

    commit_pending()
    if not table.folders():
        return {}
    counts = dict(table.read().groupBy(table.key).agg(count_if(condition)).collect())
    if affected_days := [day for day, count in counts.items() if count]:
        staging_table.replace(
            table.read(affected_days).filter(~condition), regroup=False
        )
        manifest.write_text(json.dumps(list(map(str, affected_days))))
        commit_pending()
    return counts


def _read_pending_days(manifest: Location) -> list[date]:
    """Read the days pending rewrite. A partial manifest is safe to ignore: no day is rewritten until it is complete."""
    if manifest.exists():
        with suppress(json.JSONDecodeError):
            return list(map(date.fromisoformat, json.loads(manifest.read_text())))
    return []


def _normalize_text(text: str) -> str:
    return text.strip(" ").encode().lower().decode()
