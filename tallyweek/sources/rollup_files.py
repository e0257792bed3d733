"""Daily rollup files: a header line, then one line of counts per email.

Collectors write date-named files without quoting. Exported part files are standard CSV.

Each file has its own header, which is subject to schema drift. Spark's CSV reader either skips header
validation or fails the job on the first mismatch, so headers are read and validated per file here.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_sort,
    col,
    concat_ws,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    size,
    split,
    try_element_at,
    when,
)

from tallyweek.functions.text import null_if_empty
from tallyweek.schemas import COUNT_COLUMNS, ROLLUP_FILE_COLUMNS, ROLLUP_FILE_HEADER
from tallyweek.sources.files import FILE_KEY, DatedFiles
from tallyweek.storage.workspace import materialize

_COUNTS_PATTERN = r"\A" + ",".join(["[0-9]{1,12}"] * len(COUNT_COLUMNS)) + r"\z"


@dataclass(frozen=True)
class ParsedRollups:
    """The parse result: daily counts from valid lines, the invalid lines, and all files with an ``accepted`` flag."""

    counts: DataFrame
    bad_lines: DataFrame
    files: DataFrame


def is_exact_header(header: Column) -> Column:
    """Check that the header contains exactly the expected columns, in order."""
    return header == ROLLUP_FILE_HEADER


def names_each_column_once(header: Column) -> Column:
    """Check that the header contains each expected column exactly once, ignoring order and extra columns."""
    known_columns = F.filter(
        split(header, ","), lambda name: name.isin(*ROLLUP_FILE_COLUMNS)
    )
    return array_sort(known_columns) == lit(sorted(ROLLUP_FILE_COLUMNS))


def parse_rollup_files(
    files: DatedFiles, *, match_by_name: bool, quoted: bool = False
) -> ParsedRollups:
    """Parse each line of the dated files once, using its own file's header.

    With ``match_by_name``, a header may have reordered or extra columns; otherwise it must match the expected
    header exactly. A valid line has as many fields as its header and counts of 1 to 12 digits.
    Repeated headers, as found in concatenated files, are skipped.
    With ``quoted``, date-named files are also parsed as standard CSV.
    """
    headers = materialize(files.headers(word="_count"), "rollup-headers")
    is_accepted = (names_each_column_once if match_by_name else is_exact_header)(
        col("header")
    )
    column_names = split("header", ",")
    layouts = headers.filter(is_accepted).select(
        *FILE_KEY,
        "header",
        size(column_names).alias("width"),
        *(
            array_position(column_names, name).cast("int").alias(f"{name}_at")
            for name in ROLLUP_FILE_COLUMNS
        ),
    )

    reason = (
        when(col("field_count") < col("width"), "too_few_fields")
        .when(col("field_count") > col("width"), "too_many_fields")
        .when(~concat_ws(",", *COUNT_COLUMNS).rlike(_COUNTS_PATTERN), "bad_count")
    )
    is_valid = col("reason").isNull()
    email = when(col("quoted"), col("email")).otherwise(null_if_empty(col("email")))
    # Give each invalid line a unique grouping key that includes its text, so the aggregation preserves it.
    invalid_line_key = (
        when(~is_valid, col(name)).alias(name)
        for name in ("number", "folder", "field_count", "line")
    )
    aggregated = materialize(
        _read_records(files, layouts, quoted)
        .join(layouts, list(FILE_KEY))
        .filter(col("line") != col("header"))
        .withColumn("field_count", size("fields"))
        .withColumns(
            {
                name: try_element_at("fields", f"{name}_at")
                for name in ROLLUP_FILE_COLUMNS
            }
        )
        .withColumns({"reason": reason, "number": monotonically_increasing_id()})
        .groupBy("day", email.alias("email"), "reason", *invalid_line_key)
        .agg(
            *(F.sum(col(name).try_cast("long")).alias(name) for name in COUNT_COLUMNS)
        ),
        "rollup-tallies",
    )
    counts = aggregated.filter(is_valid).select("day", *ROLLUP_FILE_COLUMNS)
    return ParsedRollups(
        counts,
        aggregated.filter(~is_valid),
        headers.withColumn("accepted", is_accepted),
    )


def _read_records(files: DatedFiles, layouts: DataFrame, quoted: bool) -> DataFrame:
    """Read ``folder, file_name, day, line, fields, quoted``. For standard CSV, ``line`` joins the unquoted fields."""
    plain_files = files.of_layout(exported=False)
    csv_files = files if quoted else files.of_layout(exported=True)
    record_dfs = []
    if plain_files.days and not quoted:
        # Wrap the split in a generator so Catalyst cannot inline it into every expression that uses it.
        split_once = explode(array(split("line", ",")))
        record_dfs.append(
            plain_files.lines()
            .withColumn("fields", split_once)
            .withColumn("quoted", lit(False))
        )
    if csv_files.days:
        max_fields = layouts.agg(F.max("width")).first()[0] or 0
        records = csv_files.records(max_fields + 1).join(
            layouts.select(*FILE_KEY, "width"), list(FILE_KEY)
        )
        fields = F.slice(
            "fields", 1, col("width") + get("fields", "width").isNotNull().cast("int")
        )
        columns = {
            "fields": fields,
            "line": array_join(fields, ",", ""),
            "quoted": lit(True),
        }
        record_dfs.append(records.withColumns(columns).drop("width"))
    return reduce(DataFrame.unionByName, record_dfs)
