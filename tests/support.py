"""Test helpers for building inputs, injecting failures, and comparing results with each other and with DuckDB."""

import itertools
import math
import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyweek.schemas import ACTION_LOG
from tallyweek.sources.tables import TABLES

day = date.fromisoformat
at = datetime.fromisoformat

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def make_arrow_table(schema: StructType, values: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in values], to_arrow_schema(schema)
    )


def frame(
    spark: SparkSession, schema: StructType, values: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, values), schema)


def write_parquet(path: Path, schema: StructType, values: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, values), path)


def write_files(root: Path, contents: dict[str, str]) -> str:
    root.mkdir(parents=True, exist_ok=True)
    for name, text in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def list_data_files(root: Path | str) -> set[Path]:
    """List part files recursively. Spark uses unique names per write, so equal sets mean nothing was rewritten."""
    return set(Path(root).rglob("part-*"))


def make_events_requiring_concurrent_writers(
    spark: SparkSession, output_dir: str
) -> DataFrame:
    """Generate 40,000 events for two days in one task that fails unless both days have a file before its input ends."""
    values = [
        ("ann", "READ", None, day("2024-09-10")),
        ("bob", "READ", None, day("2024-09-11")),
    ] * 20_000
    events = make_arrow_table(ACTION_LOG, values)

    def generate_batches(_):
        yield from events.to_batches(5_000)
        deadline = time.monotonic() + 20
        while len(list(Path(output_dir).rglob("part-*"))) < 2:
            if time.monotonic() > deadline:
                raise TimeoutError("the task holds its rows back")
            time.sleep(0.05)

    return spark.range(1, numPartitions=1).mapInArrow(generate_batches, ACTION_LOG)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def fail_on_calls(
    monkeypatch: pytest.MonkeyPatch, target: object, name: str, *call_numbers: int
) -> None:
    """Patch a function to raise InterruptedError instead of running on the given calls (1-based)."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def failing_wrapper(*args, **kwargs):
        if next(call_counter) in call_numbers:
            raise InterruptedError(name)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, failing_wrapper)


def sort_rows(values: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        non_float_keys = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return non_float_keys + [
            (True, value) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, values), key=sort_key)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.execute(
                f"create view {name} as from '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return sort_rows(connection.sql(query).fetchall())


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame matches a DuckDB query in column names, types and order, and in rows with duplicates."""
    with connect(data_dir) as connection:
        duckdb_schema = connection.sql(f"describe {query}").fetchall()
    assert df.dtypes == [
        (name, _SPARK_TYPES[duckdb_type]) for name, duckdb_type, *_ in duckdb_schema
    ]

    actual = rows(df)
    expected = sql_rows(data_dir, query)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
