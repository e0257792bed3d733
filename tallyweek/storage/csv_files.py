"""Read and write rollups as CSV for consumers outside Spark."""

import logging
import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    length,
    lit,
    regexp_extract,
    struct,
    substring,
    substring_index,
    when,
)

from tallyweek.functions.text import csv_field
from tallyweek.operators.numbering import with_row_numbers
from tallyweek.schemas import (
    COUNT_COLUMNS,
    DAILY_COUNTS,
    ROLLUP_FILE_COLUMNS,
    ROLLUP_FILE_HEADER,
    WEEKLY_STORE,
)
from tallyweek.storage.filesystem import Location, escape_glob
from tallyweek.storage.tables import PartitionedTable

log = logging.getLogger(__name__)

_PART_NAME = re.compile(r"part-([0-9]+)-")
# Limit part file size, because the task that merges them by copying loads each one fully into memory.
_MAX_LINES_PER_COPIED_PART = 20_000

# Standard CSV: null is an empty field, and the empty string is a pair of quotes.
_STANDARD_CSV_OPTIONS = {
    "multiLine": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark reads even a quoted field as null if it equals ``nullValue``, so readers use a sentinel that matches no field.
_NULL_SENTINEL_OPTIONS = {"nullValue": uuid4().hex}
# With ``enforceSchema`` disabled, the read fails if a file's header does not match the schema.
_HEADERED_CSV_OPTIONS = _STANDARD_CSV_OPTIONS | {
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


def daily_csv_store(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the daily counts table as CSV with headers, partitioned by day. All emails round-trip, including null."""
    return PartitionedTable(
        spark,
        path,
        DAILY_COUNTS,
        "day",
        "csv",
        _HEADERED_CSV_OPTIONS,
        _NULL_SENTINEL_OPTIONS,
    )


def weekly_csv_store(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the weekly reports table in the same CSV format as the daily counts, partitioned by target date."""
    return PartitionedTable(
        spark,
        path,
        WEEKLY_STORE,
        "target_date",
        "csv",
        _HEADERED_CSV_OPTIONS,
        _NULL_SENTINEL_OPTIONS,
    )


def read_standard_csv(
    spark: SparkSession, paths: list[str], num_fields: int, **options: str
) -> DataFrame:
    """Read the first ``num_fields`` fields of each record as strings, including headers. Accepts LF and CRLF."""
    schema = ", ".join(f"field_{index} string" for index in range(num_fields))
    options = (
        _STANDARD_CSV_OPTIONS | _NULL_SENTINEL_OPTIONS | {"lineSep": None} | options
    )
    return spark.read.csv(paths, schema, recursiveFileLookup=True, **options)


def write_report_file(report: DataFrame, folder: str, file_name: str) -> DataFrame:
    """Write a report as a single CSV file sorted by email, and return its ``line_no, line``.

    Sorting and formatting are distributed, and the file is moved into place once complete. An empty
    report creates no file, but truncates an existing one to its header so that no stale counts remain.
    """
    line = concat_ws(",", coalesce(csv_field(col("email")), lit("")), *COUNT_COLUMNS)
    records = with_row_numbers(report.select(*ROLLUP_FILE_COLUMNS), ["email"], "place")
    record = struct((col("place") + 1).alias("line_no"), line.alias("line"))
    header = struct(
        lit(1).cast("long").alias("line_no"), lit(ROLLUP_FILE_HEADER).alias("line")
    )
    lines = records.select(
        inline(
            when(record["line_no"] == 2, array(header, record)).otherwise(array(record))
        )
    )
    output_dir = Location(report.sparkSession, folder)
    if not records.isEmpty():
        _write_single_file(lines, output_dir, file_name)
    elif (output_dir / file_name).exists():
        log.warning(
            "The report is empty now; %s/%s keeps only its header", folder, file_name
        )
        (output_dir / file_name).write_text(f"{ROLLUP_FILE_HEADER}\n")
    return lines


def _write_single_file(lines: DataFrame, folder: Location, file_name: str) -> None:
    """Write sorted part files in parallel, then merge them with file system concat or, if unsupported, in one task."""
    supports_concat = folder.can_assemble()
    with folder.staging_folder() as staging_dir:
        sorted_lines = lines.orderBy("line_no").select("line")
        parts_dir = staging_dir / "parts"
        parts = _write_parts(
            sorted_lines,
            parts_dir,
            0 if supports_concat else _MAX_LINES_PER_COPIED_PART,
        )
        if len(parts) == 1:
            (merged_file,) = parts
        elif supports_concat:
            merged_file = parts_dir / file_name
            merged_file.assemble(parts)
        else:
            (merged_file,) = _write_parts(
                _read_part_contents(parts_dir), staging_dir / "joined", 0
            )
        merged_file.publish_as(folder / file_name)


def _write_parts(text_df: DataFrame, folder: Location, max_rows: int) -> list[Location]:
    """Write text part files of at most ``max_rows`` rows (0 for no limit) and return their locations in order."""
    text_df.write.option("maxRecordsPerFile", max_rows).text(
        folder.path, compression="none"
    )
    sort_keys = [
        (int(match[1]), len(part), part)
        for part in folder.children()
        if (match := _PART_NAME.match(part))
    ]
    return [folder / part for *_, part in sorted(sort_keys)]


def _read_part_contents(folder: Location) -> DataFrame:
    """Read one row per part file into a single sorted partition, dropping the final newline, which writing restores."""
    reader = folder.spark.read.format("binaryFile").options(
        ignoreCorruptFiles=False, ignoreMissingFiles=False
    )
    parts = reader.load(escape_glob(folder.path)).filter("length > 0").coalesce(1)
    file_name = substring_index("path", "/", -1)
    part_number = regexp_extract(file_name, _PART_NAME.pattern, 1).cast("int")
    sorted_parts = parts.sortWithinPartitions(part_number, length(file_name), file_name)
    return sorted_parts.select(
        substring("content", 1, length("content") - 1).cast("string")
    )
