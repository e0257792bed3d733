"""Batch and streaming readers for Parquet tables, each a file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallyweek import schemas
from tallyweek.storage.filesystem import Location

TABLES = {
    "action_log": schemas.ACTION_LOG,
    "daily_counts": schemas.DAILY_COUNTS,
    "deliveries": schemas.DELIVERIES,
    "events": schemas.PRODUCT_EVENTS,
    "job_runs": schemas.JOB_RUNS,
    "legacy_counts": schemas.DAILY_COUNTS,
    "log_lines": schemas.FILE_LINES,
    "resent_log": schemas.RESENT_LOG,
    "rollup_lines": schemas.FILE_LINES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(spark, f"{data_dir}/{name}.parquet", TABLES[name])


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the Parquet files at ``path``, reading each once in arrival order."""
    if Location(spark, path).is_file():
        # The streaming file source requires a directory or a glob, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return file_stream(spark, files_per_batch).schema(schema).parquet(path)


def file_stream(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Create a stream reader for files of any age. By default, Spark ignores files a week older than the newest."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="100000d"
    )
