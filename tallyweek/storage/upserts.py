"""Idempotent merge-on-read upserts into plain Parquet, with a cost proportional to the size of the change.

A change is written to a sidecar log under its ID and merged on read. A partition is compacted only once its
pending changes reach a given fraction of its size, so over time the bytes written stay proportional to the
bytes changed. A job can fail during compaction, so the merged rows are first saved to a snapshot, and a retry
of the change restores the partition from that snapshot.
"""

import dataclasses
import json
from contextlib import suppress

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyweek.storage.filesystem import Location
from tallyweek.storage.stores import sidecar_path
from tallyweek.storage.tables import PartitionedTable

EMAIL_BUCKETS = 16
MAX_PENDING_SHARE = 0.5
MAX_PENDING_CHANGES = 100


def email_bucket(table: PartitionedTable, num_buckets: int = EMAIL_BUCKETS) -> Column:
    """Return the hash bucket column for a table keyed by email. ``num_buckets`` is fixed at table creation."""
    metadata = Location(table.spark, sidecar_path(table, "buckets"))
    if not table.folders():
        metadata.write_text(str(num_buckets))
    return pmod(
        xxhash64("email"),
        lit(int(metadata.read_text()) if metadata.exists() else EMAIL_BUCKETS),
    ).cast("int")


def upsert(
    table: PartitionedTable,
    changes_df: DataFrame,
    change_id: int,
    max_pending_share: float = MAX_PENDING_SHARE,
) -> None:
    """Upsert ``changes_df``, which has one row per key, into a table that defines ``merge``.

    IDs must increase, each change must succeed before the next begins, and a retry must supply the same rows. A
    ``max_pending_share`` of 0 compacts every change, which is required if consumers read the table as plain Parquet.
    """
    plan_file = Location(table.spark, sidecar_path(table, "last_change.json"))
    plan = _read_saved_plan(plan_file, change_id)
    if plan["first"] if plan else not table.folders():
        plan_file.write_text(json.dumps({"change_id": change_id, "first": True}))
        table.replace(changes_df)
        return

    pending_log = table.pending()
    snapshot = rewrite_snapshot_table(table)
    changed_partitions = pending_log.append(changes_df, change_id).partitions
    if plan:
        to_compact = list(map(table.partition_named, plan["partitions"]))
    elif to_compact := [
        partition
        for partition in changed_partitions
        if pending_log.location(partition).size()
        >= max_pending_share * table.location(partition).size()
        or len(pending_log.batches(partition)) >= MAX_PENDING_CHANGES
    ]:
        snapshot.clear()
        snapshot.replace(table.read(to_compact))
        plan_file.write_text(
            json.dumps(
                {
                    "change_id": change_id,
                    "first": False,
                    "partitions": list(map(str, to_compact)),
                }
            )
        )
    if to_compact:
        table.replace(snapshot.read(to_compact), regroup=False)


def rewrite_snapshot_table(table: PartitionedTable) -> PartitionedTable:
    """Return the snapshot table of the most recently compacted partitions."""
    return dataclasses.replace(table, path=sidecar_path(table, "rewritten"), merge=None)


def _read_saved_plan(plan_file: Location, change_id: int) -> dict | None:
    """Return the saved plan for ``change_id``, if any.

    A partially written plan is safe to ignore, because no partition is rewritten until the plan is complete.
    """
    if plan_file.exists():
        with suppress(json.JSONDecodeError):
            plan = json.loads(plan_file.read_text())
            if plan["change_id"] == change_id:
                return plan
    return None
