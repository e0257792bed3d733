"""File-based tables written by partition overwrite, and small append-only ledgers."""

import dataclasses
import hashlib
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit
from pyspark.sql.types import DateType, StructType

from tallyweek.schemas import with_batch_id
from tallyweek.sources.literals import create_literal_df
from tallyweek.storage.filesystem import Location
from tallyweek.storage.workspace import session_setting

Partition = date | int

MAX_OPEN_FILES = 64
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class Written:
    """The result of a write: the row count, the partitions written and the partitions truncated."""

    rows: int
    partitions: list[Partition]
    emptied: list[Partition]


@dataclass(frozen=True)
class PartitionedTable:
    """A table with one ``key=value`` directory per partition.

    Writes use Spark's dynamic partition overwrite, so a rerun replaces only its own partitions.
    That mode does not detect a partition that no longer has any rows, so such a partition is
    overwritten explicitly with an empty file.

    A table that supports upserts defines ``merge``, which reduces stored and changed rows of the same partitions to
    one row per key. It is applied on read to the partitions that have pending changes.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    file_format: str = "parquet"
    options: Mapping[str, str] = dataclasses.field(default_factory=dict)
    read_options: Mapping[str, str] = dataclasses.field(default_factory=dict)
    merge: Callable[[DataFrame], DataFrame] | None = None
    sorted_by: str | None = None

    def folders(self) -> list[Partition]:
        """List all written partitions, including truncated ones, without reading any data."""
        prefix = f"{self.key}="
        names = self._root.children()
        return sorted(
            self.partition_named(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        )

    def partition_named(self, text: str) -> Partition:
        return (
            date.fromisoformat(text)
            if self.schema[self.key].dataType == DateType()
            else int(text)
        )

    def location(self, partition: Partition) -> Location:
        return self._root / f"{self.key}={partition}"

    def version(self, partition: Partition) -> str:
        """Return a hash that changes on every write to the partition, since Spark generates unique file names."""
        names = sorted(self.location(partition).children()), self.pending().batches(
            partition
        )
        return hashlib.sha256(repr(names).encode()).hexdigest()

    def pending(self) -> "BatchLog":
        """Return the log of upserted changes that have not been compacted into their partitions yet."""
        path = f"{self.path}/_side/pending"
        schema = with_batch_id(self.schema)
        return BatchLog(self.spark, path, schema, self.key, sorted_by=self.sorted_by)

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table, or the given partitions without listing the others. Missing ones are skipped."""
        partitions = None if partitions is None else set(partitions)
        if not (changed := self._with_pending_changes(partitions)):
            return self._stored(partitions)
        merged_df = self.merge(
            self._stored(changed).unionByName(
                self.pending().read(changed).drop("batch_id")
            )
        )
        return self._stored((partitions or set(self.folders())) - changed).unionByName(
            merged_df
        )

    def present(self, partitions: Iterable[Partition] | None = None) -> list[Partition]:
        """Return the non-empty partitions, optionally restricted to ``partitions``."""
        return collect_partition_values(self.read(partitions), self.key)

    def replace(
        self,
        rows: DataFrame,
        targets: Iterable[Partition] = (),
        *,
        regroup: bool = True,
    ) -> Written:
        """Overwrite every partition that occurs in ``rows``, and truncate the partitions in ``targets`` that do not.

        Columns are matched by name; nullable ones may be omitted. ``regroup`` rebalances each partition's
        rows into reasonably sized files and splits large partitions across tasks. It costs a shuffle, so
        disable it when each task already holds rows of only a few partitions. A task then writes without sorting,
        with one open file per partition, and sorts the remaining rows only if it reaches ``MAX_OPEN_FILES``.
        """
        columns = [
            field.name
            for field in self.schema
            if not field.nullable or field.name in rows.columns
        ]
        rows = rows.selectExpr(*columns).to(self.schema.toNullable())
        if regroup:
            rows = rows.hint("rebalance", self.key)
        if self.sorted_by:
            rows = rows.sortWithinPartitions(*self._folder_columns(), self.sorted_by)
        observation = Observation()
        rows = rows.observe(
            observation, count("*").alias("rows"), collect_set(self.key).alias("keys")
        )
        writer = self._overwriter(rows).option("partitionOverwriteMode", "dynamic")
        max_writers = 0 if regroup or self.sorted_by else MAX_OPEN_FILES
        with session_setting(
            rows.sparkSession, _MAX_FILE_WRITERS_CONF, str(max_writers)
        ):
            writer.partitionBy(*self._folder_columns()).save(self.path)
        metrics = observation.get
        self._drop_pending_changes(metrics["keys"])
        return Written(
            metrics["rows"],
            sorted(metrics["keys"]),
            self.empty(set(targets) - set(metrics["keys"])),
        )

    def empty(self, partitions: Collection[Partition]) -> list[Partition]:
        """Truncate the given partitions and return those that existed."""
        existing = (
            sorted(set(partitions).intersection(self.folders())) if partitions else []
        )
        for partition in existing:
            self._overwriter(
                create_literal_df(self.spark, self.schema, []).drop(self.key)
            ).save(self._folder(partition))
        self._drop_pending_changes(partitions)
        return existing

    def clear(self) -> None:
        """Overwrite the table directory with an empty table, dropping all partitions."""
        self._overwriter(create_literal_df(self.spark, self.schema, [])).partitionBy(
            self.key
        ).save(self.path)

    @cached_property
    def _root(self) -> Location:
        return Location(self.spark, self.path)

    def _stored(self, partitions: set[Partition] | None) -> DataFrame:
        existing = [
            partition
            for partition in self.folders()
            if partitions is None or partition in partitions
        ]
        if not existing:
            return create_literal_df(self.spark, self.schema, [])
        paths = [self.path] if partitions is None else list(map(self._folder, existing))
        reader = self.spark.read.options(
            basePath=self.path, **self.options, **self.read_options
        )
        return reader.load(paths, self.file_format, self.schema).selectExpr(
            *self.schema.names
        )

    def _with_pending_changes(
        self, partitions: Collection[Partition] | None
    ) -> set[Partition]:
        pending_log = self.pending()
        candidates = (
            pending_log.folders()
            if self.merge and (partitions or partitions is None)
            else []
        )
        return {
            p
            for p in candidates
            if (partitions is None or p in partitions) and pending_log.batches(p)
        }

    def _drop_pending_changes(self, partitions: Collection[Partition]) -> None:
        self.pending().empty(self._with_pending_changes(partitions))

    def _overwriter(self, rows: DataFrame) -> DataFrameWriter:
        return (
            rows.write.format(self.file_format)
            .options(**self.options)
            .mode("overwrite")
        )

    def _folder(self, partition: Partition) -> str:
        return f"{self.path}/{self.key}={partition}"

    def _folder_columns(self) -> list[str]:
        return [self.key]


class BatchLog(PartitionedTable):
    """A table that a stream appends to, with a ``batch_id=n`` directory for each micro-batch in a partition.

    Appends are idempotent: a batch that is replayed after a failure overwrites its own directories.
    """

    def append(
        self, rows: DataFrame, batch_id: int, *, regroup: bool = True
    ) -> Written:
        return self.replace(rows.withColumn("batch_id", lit(batch_id)), regroup=regroup)

    def read_batch(self, batch_id: int, partitions: Iterable[Partition]) -> DataFrame:
        """Read the rows that one batch appended to the given partitions."""
        return self.read(partitions).filter(col("batch_id") == batch_id)

    def batches(self, partition: Partition) -> list[str]:
        return sorted(
            name
            for name in self.location(partition).children()
            if name.startswith("batch_id=")
        )

    def empty(self, partitions: Collection[Partition]) -> list[Partition]:
        existing = sorted(filter(self.batches, partitions))
        if existing and not any(map(self.batches, set(self.folders()) - set(existing))):
            self.clear()
        else:
            for partition in existing:
                PartitionedTable(
                    self.spark, self._folder(partition), self.schema, "batch_id"
                ).clear()
        return existing

    def _folder_columns(self) -> list[str]:
        return [self.key, "batch_id"]


@dataclass(frozen=True)
class Ledger:
    """A small append-only table. Each append writes a single file, so it is atomic."""

    spark: SparkSession
    path: str
    schema: StructType

    def exists(self) -> bool:
        return Location(self.spark, self.path).exists()

    def read(self) -> DataFrame:
        if not self.exists():
            return create_literal_df(self.spark, self.schema, [])
        return self.spark.read.schema(self.schema).parquet(self.path)

    def append(self, entries: Iterable[dict]) -> None:
        entries = list(entries)
        if entries:
            create_literal_df(self.spark, self.schema, entries).write.mode(
                "append"
            ).parquet(self.path)


def collect_partition_values(rows: DataFrame, key: str) -> list[Partition]:
    """Collect the sorted distinct values of a date or bucket column, whose cardinality is low at any row count."""
    return sorted(row[key] for row in rows.select(key).distinct().collect())
