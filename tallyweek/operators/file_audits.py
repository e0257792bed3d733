"""Audits of text files, represented as rows of ``folder, file_name, line_no, line``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    min_by,
    sequence,
    split,
    when,
)

from tallyweek.functions.text import is_blank
from tallyweek.schemas import ROLLUP_FILE_COLUMNS
from tallyweek.sources.files import FILE_KEY, filter_dated_lines, parse_file_name_date
from tallyweek.sources.rollup_files import is_exact_header, names_each_column_once
from tallyweek.storage.workspace import materialize


def audit_input_files(lines: DataFrame) -> DataFrame:
    """Classify each log file as ``ok``, ``empty`` or ``misnamed``, and add a ``missing`` row for each absent file.

    Every folder is expected to have a file for each date from the earliest to the latest across all folders.
    """
    files = materialize(
        lines.groupBy(*FILE_KEY)
        .agg(
            count("*").alias("line_count"),
            count_if(~is_blank(col("line"))).alias("event_lines"),
        )
        .withColumn("day", parse_file_name_date()),
        "input-files",
    )
    calendar = files.agg(sequence(F.min("day"), F.max("day"))).scalar()
    expected_files = (
        files.select("folder")
        .distinct()
        .withColumn("calendar", calendar)
        .select("folder", explode("calendar").alias("day"))
        .withColumn("file_name", concat(col("day").cast("string"), lit(".csv")))
    )
    status = (
        when(col("day").isNull(), "misnamed")
        .when(col("line_count") == 0, "missing")
        .when(col("event_lines") == 0, "empty")
        .otherwise("ok")
    )
    count_columns = ("line_count", "event_lines")
    return (
        files.unionByName(expected_files, allowMissingColumns=True)
        .groupBy(*FILE_KEY, "day")
        .agg(
            *(coalesce(F.sum(column), lit(0)).alias(column) for column in count_columns)
        )
        .select(*FILE_KEY, "day", status.alias("status"), *count_columns)
    )


def audit_rollup_headers(lines: DataFrame) -> DataFrame:
    """Classify each rollup file by its header as ``empty``, ``exact``, readable ``by_name`` or ``unusable``."""
    header = col("header")
    files = lines.groupBy(*FILE_KEY).agg(
        min_by("line", "line_no").alias("header"),
        count_if(col("line") != "").alias("filled_lines"),
    )
    status = (
        when(col("filled_lines") == 0, "empty")
        .when(is_exact_header(header), "exact")
        .when(names_each_column_once(header), "by_name")
        .otherwise("unusable")
    )
    missing_columns = array_except(lit(list(ROLLUP_FILE_COLUMNS)), split(header, ","))
    return filter_dated_lines(files).select(
        "folder",
        "day",
        "header",
        status.alias("status"),
        array_join(missing_columns, ",").alias("missing_names"),
        (col("filled_lines") - (header != "").cast("long")).alias("data_lines"),
    )
