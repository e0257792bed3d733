"""List and read date-named text files.

A day's input is every file named ``YYYY-MM-DD.csv`` at any depth below the root, typically one per collector, plus
any exported part files in a ``day=YYYY-MM-DD`` partition directory. Jobs, streams and audits all use this convention.
"""

import dataclasses
import logging
import re
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from fnmatch import fnmatchcase
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    struct,
    substr,
    substring,
    substring_index,
    url_decode,
    when,
    year,
)

from tallyweek.functions.dates import parse_date, strict_date
from tallyweek.schemas import FILE_LINES, LISTED_FILES
from tallyweek.sources.literals import create_literal_df
from tallyweek.sources.tables import file_stream
from tallyweek.storage.csv_files import read_standard_csv
from tallyweek.storage.filesystem import Location, escape_glob
from tallyweek.storage.workspace import materialize

log = logging.getLogger(__name__)

FILE_KEY = ("folder", "file_name")

_DATED_FILE_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9].csv"
_PART_FILE_GLOBS = (
    "part-[0-9]*c[0-9][0-9][0-9].txt",
    "part-[0-9]*c[0-9][0-9][0-9].csv",
)
_DATA_FILE_GLOB = "{" + ",".join([_DATED_FILE_GLOB, *_PART_FILE_GLOBS]) + "}"
# Internal files and directories that this library, Spark and Hadoop write alongside the data.
_INTERNAL_NAME_PATTERN = re.compile(
    r"_side|_staging-.*|_temporary|\.spark-staging-.*|_SUCCESS|\..*\.crc"
)
_PATH = "_metadata.file_path"
_NAME = "_metadata.file_name"


@dataclass(frozen=True)
class FileEntry:
    """A root-relative file, or a directory of part files if ``file_name`` is empty. Misnamed files have no ``day``."""

    folder: str
    file_name: str
    day: date | None
    exported: bool = False

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.file_name}".lstrip("/")


@dataclass(frozen=True)
class DatedFiles:
    """A listing of the files under a root directory. Reading requires at least one dated entry."""

    root: Location
    entries: list[FileEntry]

    @cached_property
    def days(self) -> list[date]:
        """The sorted days that have at least one file, even an empty one."""
        return sorted({entry.day for entry in self.entries if entry.day})

    @cached_property
    def misnamed(self) -> list[str]:
        return sorted(entry.path for entry in self.entries if not entry.day)

    def on(self, days: Iterable[date]) -> "DatedFiles":
        """Filter the listing to the given days, keeping misnamed files."""
        selected_days = {*days, None}
        return dataclasses.replace(
            self,
            entries=[entry for entry in self.entries if entry.day in selected_days],
        )

    def between(self, first_day: date, last_day: date) -> "DatedFiles":
        return self.on(day for day in self.days if first_day <= day <= last_day)

    def of_layout(self, *, exported: bool) -> "DatedFiles":
        return dataclasses.replace(
            self,
            entries=[entry for entry in self.entries if entry.exported == exported],
        )

    def lines(self) -> DataFrame:
        """Read the dated files as ``folder, file_name, day, line``."""
        lines = self._text.select(*_file_columns(self.root), col("value").alias("line"))
        return (
            lines.withColumn("day", lit(self.days[0])) if len(self.days) == 1 else lines
        )

    def records(self, num_fields: int) -> DataFrame:
        """Parse dated files as standard CSV into ``folder, file_name, day, fields``, null-padded to ``num_fields``."""
        records = read_standard_csv(
            self.root.spark,
            self._patterns(dated=True),
            num_fields,
            pathGlobFilter=_DATA_FILE_GLOB,
        )
        return records.select(
            *_file_columns(self.root), array(records.columns).alias("fields")
        )

    def headers(self, word: str) -> DataFrame:
        """Return ``folder, file_name, day, header`` for each dated file.

        The header is the first line if it contains ``word``, and empty otherwise. This requires one full scan,
        because Spark cannot skip a file's later splits, but lines are not tokenized or sorted.
        """
        header = (
            when(col("value").contains(word), col("value"))
            .otherwise("")
            .alias("header")
        )
        candidates = (
            self._text.filter(col("_metadata.file_block_start") == 0)
            .select(_PATH, header, monotonically_increasing_id().alias("row"))
            .groupBy("file_path", "header")
            .agg(F.min("row").alias("row"))
            .withColumn("name", substring_index("file_path", "/", -1))
            .select(*_file_columns(self.root, "file_path", "name"), "header", "row")
        )
        fallback_headers = (
            self._listed()
            .filter("day is not null")
            .select("*", lit(""), lit(2**63 - 1))
        )
        return (
            candidates.union(fallback_headers)
            .groupBy(*FILE_KEY, "day")
            .agg(min_by("header", "row").alias("header"))
        )

    def numbered_lines(self) -> DataFrame:
        """Read all listed files, including misnamed ones, as ``folder, file_name, line_no, line`` for audits.

        Large files are read in multiple splits, so line numbers are offset by the cumulative line count per
        split. The files are read only once, since another job might split them differently.
        An exported partition appears as one date-named file. A zero-byte file, or a misnamed file that
        Spark treats as hidden, appears as one empty line.
        """
        spark = self.root.spark
        text_dfs = [self._text] if self.days else []
        if self.misnamed:
            text_dfs.append(
                spark.read.text(self._patterns(dated=False), recursiveFileLookup=True)
            )
        if not text_dfs:
            return create_literal_df(spark, FILE_LINES, [])
        split = struct(_NAME, "_metadata.file_block_start").alias("split")
        line_dfs = [
            df.select(*_file_columns(self.root), col("value").alias("line"), split)
            for df in text_dfs
        ]
        if self.days:
            parent_folder = regexp_replace("folder", r"/?day=[0-9-]{10}\z", "")
            folder = when(
                col("file_name").startswith("part-"), parent_folder
            ).otherwise(col("folder"))
            line_dfs[0] = line_dfs[0].withColumns(
                {"folder": folder, "file_name": concat("day", lit(".csv"))}
            )
        lines = line_dfs[0] if len(line_dfs) == 1 else line_dfs[0].union(line_dfs[1])
        lines = materialize(
            lines.withColumn("row", monotonically_increasing_id()), "lines"
        )

        split_stats = lines.groupBy(*FILE_KEY, "split").agg(
            count("*").alias("lines"), F.max("row").alias("last_row")
        )
        last_line_no = F.sum("lines").over(
            Window.partitionBy(*FILE_KEY).orderBy("split")
        )
        offsets = materialize(
            split_stats.withColumn("shift", last_line_no - col("last_row")),
            "line-shifts",
        )
        numbered = lines.join(offsets, [*FILE_KEY, "split"]).withColumn(
            "line_no", col("row") + col("shift")
        )
        empty_files = self._listed().join(offsets, list(FILE_KEY), "left_anti")
        return numbered.select(*FILE_LINES.names).union(
            empty_files.select(*FILE_KEY, lit(1), lit(""))
        )

    def _listed(self) -> DataFrame:
        """Return ``folder, file_name, day`` for non-exported files without opening them."""
        return create_literal_df(
            self.root.spark,
            LISTED_FILES,
            [vars(entry) for entry in self.entries if not entry.exported],
        )

    @cached_property
    def _text(self) -> DataFrame:
        reader = self.root.spark.read
        return reader.text(
            self._patterns(dated=True),
            recursiveFileLookup=True,
            pathGlobFilter=_DATA_FILE_GLOB,
        )

    def _patterns(self, *, dated: bool) -> list[str]:
        return [
            escape_glob((self.root / entry.path).path)
            for entry in self.entries
            if bool(entry.day) == dated
        ]


def find_dated_files(
    spark: SparkSession, root: str, days: Iterable[date] | None = None
) -> DatedFiles:
    """List the files for the given days, or all files including misnamed ones, without reading their contents.

    Export partitions for other days are pruned. A day without files is normal and is omitted from the result.
    A missing root is an error, since it means the job is configured with the wrong path.
    """
    root_dir, days = Location(spark, root), None if days is None else set(days)
    files = DatedFiles(
        root_dir, [entry for _, entries in _walk(root_dir, days) for entry in entries]
    )
    for path in files.misnamed:
        log.warning("%s/%s is not named after a date", root, path)
    return files


def stream_dated_lines(
    spark: SparkSession, root: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream dated files as ``folder, file_name, day, line``. Files must be moved into place once complete.

    Spark skips directories starting with a dot or an underscore unless they are listed explicitly. If one is
    created while the stream is running, it is only picked up after a restart.
    """
    root_dir = Location(spark, root.rstrip("/"))
    folders = (folder for folder, _ in _walk(root_dir, days=set()))
    hidden_globs = [
        f"/{escape_glob(folder)}"
        for folder in folders
        if folder.rpartition("/")[2].startswith(("_", "."))
    ]
    pattern = escape_glob(root_dir.path) + (
        "{" + ",".join(["", *hidden_globs]) + "}" if hidden_globs else ""
    )
    text_df = file_stream(spark, files_per_batch).text(
        pattern, recursiveFileLookup=True, pathGlobFilter=_DATA_FILE_GLOB
    )
    has_valid_layout = ~col("file_name").startswith("part-") | substring_index(
        "folder", "/", -1
    ).like("day=__________")
    return text_df.select(*_file_columns(root_dir), col("value").alias("line")).filter(
        (year("day") > 0) & has_valid_layout
    )


def parse_file_name_date() -> Column:
    """Parse the date from ``file_name``, or return null if the name is not exactly YYYY-MM-DD.csv."""
    name = col("file_name")
    return when(substr(name, lit(11)) == ".csv", strict_date(substring(name, 1, 10)))


def filter_dated_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines from date-named files and add a ``day`` column."""
    return lines.withColumn("day", parse_file_name_date()).filter(
        col("day").isNotNull()
    )


def _walk(
    root: Location, days: set[date] | None
) -> Iterator[tuple[str, list[FileEntry]]]:
    """Yield each directory that may contain the given days, with its matching entries.

    Only one directory listing is held in memory at a time.
    """
    if not root.exists():
        raise FileNotFoundError(f"{root.path} does not exist")
    stack = [("", None)]
    while stack:
        (folder, export_day), entries = stack.pop(), []
        for name in _list_child_names(root / folder):
            entry, partition_day = FileEntry(
                folder, name, _parse_date_from_name(name, "", ".csv")
            ), _parse_date_from_name(name, "day=", "")
            if export_day and any(
                fnmatchcase(name, pattern) for pattern in _PART_FILE_GLOBS
            ):
                entries.append(FileEntry(folder, name, export_day, exported=True))
            elif partition_day and days is not None and partition_day not in days:
                continue
            elif entry.day or (root / entry.path).is_file():
                entries.append(entry)
            else:
                stack.append((entry.path, partition_day))
        if entries and all(entry.exported for entry in entries):
            entries = [FileEntry(folder, "", export_day, exported=True)]
        yield folder, [entry for entry in entries if days is None or entry.day in days]


def _list_child_names(folder: Location) -> list[str]:
    return [
        name for name in folder.children() if not _INTERNAL_NAME_PATTERN.fullmatch(name)
    ]


def _parse_date_from_name(name: str, prefix: str, suffix: str) -> date | None:
    if name.startswith(prefix) and name.endswith(suffix):
        with suppress(ValueError):
            return parse_date(name.removeprefix(prefix).removesuffix(suffix))
    return None


def _file_columns(
    root: Location, path_column: str = _PATH, name_column: str = _NAME
) -> list[Column]:
    """Derive ``folder, file_name, day`` from the path. This runs per line, so it uses byte slicing, not regexes."""
    path = col(path_column)
    name = col(name_column)
    start = len(root.url().encode()) + 2
    folder = _byte_substring(
        path, start, octet_length(path) - octet_length(name) - start
    )
    offset_from_end = octet_length(name) + when(
        name.startswith("part-"), len("YYYY-MM-DD/")
    ).otherwise(0)
    day = _byte_substring(path, -offset_from_end, len("YYYY-MM-DD")).try_cast("date")
    return [
        _percent_decode(folder).alias("folder"),
        _percent_decode(name).alias("file_name"),
        day.alias("day"),
    ]


def _byte_substring(text: Column, start: Column | int, length: Column | int) -> Column:
    """Extract a substring by byte offset, so Spark does not have to scan the characters."""
    return substr(text.cast("binary"), lit(start), lit(length)).cast("string")


def _percent_decode(text: Column) -> Column:
    return when(
        text.contains("%"), url_decode(replace(text, lit("+"), lit("%2B")))
    ).otherwise(text)
