"""Deduplicate runs of lines using winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

A line can be a whole paragraph, so runs too short for winnowing are also fingerprinted if they have enough words.
The implementation uses only DataFrame expressions; no Python runs on the executors.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_min,
    array_position,
    btrim,
    col,
    collect_set,
    count,
    explode,
    get,
    lead,
    length,
    lit,
    posexplode,
    regexp_count,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyweek.llm.documents import (
    DOCUMENT_KEY,
    broadcast_if_small,
    document_key_columns,
    wrap_documents,
)
from tallyweek.llm.text import UNSPACED_SCRIPTS
from tallyweek.storage.workspace import materialize, materialize_steps

_TRIM_CHARACTERS = " \t\r\f\v"
_UNSPACED_RANGES = "".join(
    f"{chr(first)}-{chr(end - 1)}" for first, end in UNSPACED_SCRIPTS
)
_WORD_PATTERN = rf"[^\s\h{_UNSPACED_RANGES}]+|[{_UNSPACED_RANGES}]"


def remove_repeated_runs(
    documents: DataFrame,
    min_lines: int = 3,
    *,
    min_words: int = 50,
    count_column: str | None = None,
    length_column: str | None = None,
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove duplicate runs of consecutive lines from ``text``, keeping the first occurrence.

    A run has at least ``min_lines`` lines or at least ``min_words`` words, so a single long line qualifies. Words are
    split on whitespace, and each kana or ideograph counts as one word.

    Occurrences are ordered by ``doc_id``, then by position. A duplicate that overlaps the first occurrence is kept.
    Lines are split on line feeds and trimmed before comparison. Blank lines neither count towards nor interrupt a
    run, and are removed only when inside a removed run.

    All columns are preserved. ``count_column`` is set to the number of lines removed, and ``length_column``, if
    present, is updated to the new length of modified texts. Documents left with only blank lines are kept unless
    ``drop_emptied`` is set. Null text stays null. Null ids sort last. Rows with the same id and text are treated as
    one document and get the same result.
    """
    spark = documents.sparkSession
    duplicate_lines = materialize_steps(
        spark,
        lambda: _find_duplicate_lines(documents, min_lines, min_words),
        "deleted-lines",
    )
    joined = wrap_documents(documents).join(
        broadcast_if_small(duplicate_lines, 4 * F.size("deleted")), DOCUMENT_KEY, "left"
    )
    has_duplicates = col("deleted").isNotNull()
    if drop_emptied:
        nonblank_indices = transform(
            split("row.text", "\n"),
            lambda line, index: when(_trim_line(line) != "", index),
        )
        joined = joined.filter(
            ~has_duplicates
            | (F.size(array_except(array_compact(nonblank_indices), "deleted")) > 0)
        )
    joined = joined.withColumn("lines", when(has_duplicates, split("row.text", "\n")))

    retained_indices = array_except(sequence(lit(0), F.size("lines") - 1), "deleted")
    deduplicated_text = array_join(
        transform(retained_indices, lambda index: get("lines", index)), "\n"
    )
    joined = joined.withColumn(
        "text", when(has_duplicates, deduplicated_text).otherwise(col("row.text"))
    )

    columns = {name: col("row")[name] for name in documents.columns} | {
        "text": col("text")
    }
    if length_column in columns:
        columns[length_column] = when(has_duplicates, length("text")).otherwise(
            columns[length_column]
        )
    if count_column:
        columns[count_column] = (
            when(has_duplicates, F.size("deleted")).otherwise(0).cast("long")
        )
    return joined.select([column.alias(name) for name, column in columns.items()])


def _find_duplicate_lines(
    documents: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    """Return the line numbers to remove from each document.

    To avoid a pairwise self-join, each position is joined only to the first occurrence of its run. Map-side
    aggregation keeps finding that occurrence cheap, even for very frequent runs.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be positive")
    fingerprints = _build_fingerprints(
        materialize(_winnow_positions(documents, min_lines, min_words), "positions"),
        min_lines,
    )
    shared_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").count().filter("count > 1").drop("count"),
        "shared",
    )
    matches = _extend_fingerprints(
        fingerprints.join(shared_fingerprints, "fingerprint", "left_semi"), min_lines
    )
    matches = materialize(matches, "matches")

    end_position = struct(*DOCUMENT_KEY, col("last").alias("line"))
    first_runs = matches.groupBy("fingerprint", "run").agg(
        F.min(end_position).alias("first_ending"), count("*").alias("times")
    )
    repeated_runs = matches.join(
        materialize(first_runs.filter("times > 1"), "first-runs"),
        ["fingerprint", "run"],
    )
    return (
        repeated_runs.filter(
            struct(*DOCUMENT_KEY, col("first").alias("line")) > col("first_ending")
        )
        .select(*DOCUMENT_KEY, explode(sequence("first", "last")).alias("line"))
        .groupBy(DOCUMENT_KEY)
        .agg(collect_set("line").alias("deleted"))
    )


def _winnow_positions(
    documents: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    """Select the minimum line n-gram hash in each window of ``min_lines`` lines as a fingerprint.

    Identical runs of that length therefore always share a fingerprint. ``around`` holds the hashes of the surrounding
    lines, and ``reach`` holds the offsets back to the start of each window that selected the fingerprint. A line is
    also kept if it starts shorter runs of at least ``min_words`` words; ``wordy`` holds their line counts.
    """
    slack = _window_slack(min_lines)
    line_window = Window.partitionBy(DOCUMENT_KEY).orderBy("line")

    def get_neighbours(name: str, first: int, last: int) -> list[Column]:
        return [
            lead(name, offset).over(line_window) if offset else col(name)
            for offset in range(first, last + 1)
        ]

    content = _trim_line(col("content"))
    word_count = regexp_count("content", lit(_WORD_PATTERN))
    lines = (
        documents.select(*document_key_columns(), "text")
        .select(*DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line", "content"))
        .filter(content != "")
        .select(
            *DOCUMENT_KEY,
            "line",
            xxhash64(content).alias("hash"),
            word_count.alias("words"),
        )
        .distinct()
    )
    with_context = lines.select(
        *DOCUMENT_KEY,
        "line",
        array(get_neighbours("hash", -slack, min_lines - 1)).alias("around"),
        array(get_neighbours("line", -slack, min_lines - 1)).alias("numbers"),
        array(get_neighbours("words", 0, min_lines - 1)).alias("words"),
    )

    def hash_ngram(start: int) -> Column:
        return xxhash64(
            *(col("around")[start + offset] for offset in range(min_lines - slack))
        )

    def get_offset_if_selected(start: int) -> Column:
        is_complete = (
            col("around")[start].isNotNull()
            & col("around")[start + min_lines - 1].isNotNull()
        )
        hashes = array([hash_ngram(start + offset) for offset in range(slack + 1)])
        return when(
            is_complete
            & (array_position(hashes, array_min(hashes)) == slack - start + 1),
            slack - start,
        )

    window_offsets = array_compact(
        array([get_offset_if_selected(start) for start in range(slack + 1)])
    )
    cumulative_words = accumulate(
        col("words")[offset] for offset in range(min_lines - 1)
    )
    short_run_sizes = array(
        [
            when(total >= min_words, size)
            for size, total in enumerate(cumulative_words, 1)
        ]
    ).cast("array<int>")
    new_columns = {
        "fingerprint": hash_ngram(slack),
        "reach": window_offsets,
        "wordy": array_compact(short_run_sizes),
    }
    return (
        with_context.withColumns(new_columns)
        .drop("line", "words")
        .filter(F.size("reach") + F.size("wordy") > 0)
    )


def _build_fingerprints(positions: DataFrame, min_lines: int) -> DataFrame:
    """Return the winnowed fingerprints plus one per short run in ``wordy``, with the run's line count as ``size``."""
    winnowed = positions.filter(F.size("reach") > 0).withColumn("size", lit(min_lines))
    short_run_columns = {
        "fingerprint": xxhash64(
            F.slice("around", _window_slack(min_lines) + 1, "size"), "size"
        ),
        "reach": lit([0]),
    }
    return winnowed.unionByName(
        positions.withColumn("size", explode("wordy")).withColumns(short_run_columns)
    ).drop("wordy")


def _extend_fingerprints(positions: DataFrame, min_lines: int) -> DataFrame:
    """Extend each fingerprint in both directions to the runs of ``size`` lines that selected it.

    A longer match is a chain of these overlapping runs, so it is fully covered.
    """
    start = _window_slack(min_lines) - col("back")
    return positions.withColumn("back", explode("reach")).select(
        *DOCUMENT_KEY,
        "fingerprint",
        xxhash64(F.slice("around", start + 1, "size")).alias("run"),
        get("numbers", start).alias("first"),
        get("numbers", start + col("size") - 1).alias("last"),
    )


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(_TRIM_CHARACTERS))


def _window_slack(min_lines: int) -> int:
    """Return the window length minus the hashed n-gram length, in lines."""
    return min_lines // 2
