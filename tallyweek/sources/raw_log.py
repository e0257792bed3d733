"""The raw log format: ``email,action,YYYY-MM-DD HH:MM:SS``, without header, quoting or trimming.

Lines are parsed here because Spark's CSV reader drops tab-only lines, parses timestamps leniently
and does not report why a line is corrupt.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    octet_length,
    size,
    split,
    substr,
    substring_index,
    when,
)

from tallyweek.functions.text import is_blank, null_if_empty
from tallyweek.functions.times import strict_time
from tallyweek.schemas import RAW_LOG_FILE


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Add ``email, action, dt, field_count, reason, malformed`` to every line that is not blank.

    A malformed line stays an event with whatever fields it has; ``reason`` says what is wrong with it.
    Times are only parsed if the caller uses ``dt``, ``reason`` or ``malformed``.
    """
    email, action, raw_timestamp = (
        null_if_empty(get("fields", index)) for index in range(len(RAW_LOG_FILE))
    )
    reason = (
        when(col("field_count") < len(RAW_LOG_FILE), "too_few_fields")
        .when(col("field_count") > len(RAW_LOG_FILE), "too_many_fields")
        .when(raw_timestamp.isNotNull() & col("dt").isNull(), "bad_time")
    )
    return (
        lines.filter(~is_blank(col("line")))
        .withColumn("fields", split("line", ","))
        .withColumns(
            dict(zip(RAW_LOG_FILE.names, (email, action, strict_time(raw_timestamp))))
        )
        .withColumn("field_count", size("fields").cast("long"))
        .withColumn("reason", reason)
        .withColumn("malformed", col("reason").isNotNull())
        .drop("fields")
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the parsed lines that do not have exactly three fields with an empty or valid timestamp.

    Filtering directly on ``malformed`` would split each line again for every term in the predicate. Instead,
    the text after the second comma is validated first, and only the few lines that fail are fully parsed.
    """
    prefix = substring_index("line", ",", len(RAW_LOG_FILE) - 1)
    raw_timestamp = substr(col("line").cast("binary"), octet_length(prefix) + 2).cast(
        "string"
    )
    return parse_log_lines(lines.filter(strict_time(raw_timestamp).isNull())).filter(
        "malformed"
    )


def to_loaded_events(lines: DataFrame) -> DataFrame:
    """Parse lines into event table rows, setting ``malformed_line`` to the raw text for malformed lines only."""
    return parse_log_lines(lines).withColumn(
        "malformed_line", when(col("malformed"), col("line"))
    )


def get_malformed_loaded_lines(loaded_events: DataFrame) -> DataFrame:
    """Parse the malformed lines stored in the event table without rereading the log files."""
    return parse_log_lines(
        loaded_events.filter("malformed").select(
            "folder", "day", col("malformed_line").alias("line")
        )
    )


def is_log_serializable() -> Column:
    """Check that ``email`` and ``action`` contain no commas or line breaks, which the log format cannot quote."""
    separator_checks = (
        col(field).contains(separator)
        for field in ("email", "action")
        for separator in ",\r\n"
    )
    return ~reduce(or_, separator_checks).eqNullSafe(True)


def format_log_line() -> Column:
    """Format an event as a raw log line. Nulls become empty fields, and fractional seconds are truncated."""
    return concat_ws(
        ",",
        *(coalesce(field, lit("")) for field in ("email", "action", format_log_time()))
    )


def format_log_time() -> Column:
    return substring_index(col("dt").cast("string"), ".", 1)
