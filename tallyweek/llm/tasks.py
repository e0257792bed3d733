"""Helpers for running NumPy code in Spark tasks on size-bounded chunks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyweek.llm.arrays import slices
from tallyweek.storage.filesystem import Location
from tallyweek.storage.workspace import get_checkpoint_dir

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 256 << 10
_ROW_BYTES = 64
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

type Columns = dict[str, object]

_shipped_to = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc in _shipped_to or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_location = (
        Location(spark, get_checkpoint_dir(spark))
        / f"{package_dir.name}-{uuid4().hex}.zip"
    )
    zip_location.write_bytes(buffer.getvalue())
    sc.addPyFile(zip_location.url())
    _shipped_to.add(sc)


def open_store(url: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a URL from ``Location.url`` to an Arrow file system and path for use in a task."""
    scheme, _, rest = url.partition(":")
    return pyarrow.fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"
    )


def to_utf8_bytes(name: str) -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    return coalesce(col(name).cast("binary"), lit(b"")).alias(name)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields each batch as a dict of columns."""
    schema = _prepare_arrow_udf(df, schema)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield from pa.table(columns, arrow_schema).to_batches()

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame, keys: list[str], function: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with a function that returns a dict of columns. The caller must bound the group size."""
    schema = _prepare_arrow_udf(df, schema)
    arrow_schema = to_arrow_schema(schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(function(group), arrow_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    function: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but for two DataFrames cogrouped on ``keys``."""
    schema = _prepare_arrow_udf(left, schema)
    arrow_schema = to_arrow_schema(schema)
    cogrouped = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda lhs, rhs: pa.table(function(lhs, rhs), arrow_schema), schema
    )


def map_texts(
    df: DataFrame,
    function: Callable[[list[bytes]], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace the ``text`` column with the output of ``function``, which must return one row per UTF-8 text."""
    passthrough_schema = df.drop("text").schema

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk, texts in text_chunks(batches, chunk_bytes):
            yield {name: chunk[name] for name in passthrough_schema.names} | function(
                texts
            )

    output_schema = StructType(
        passthrough_schema.fields + StructType.fromDDL(schema).fields
    )
    return map_batches(
        df.withColumn("text", to_utf8_bytes("text")), process_batches, output_schema
    )


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield ``(chunk, texts)`` pairs with about ``chunk_bytes`` of binary ``text`` each. Texts are never split."""
    for batch in batches:
        for row_slice in slices(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES, chunk_bytes
        ):
            yield batch[row_slice], batch["text"][row_slice].to_pylist()


def _prepare_arrow_udf(df: DataFrame, schema: str | StructType) -> StructType:
    ship_library(df.sparkSession)
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
