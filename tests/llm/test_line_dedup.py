"""Tests for line deduplication against a reference implementation that tracks every run of lines."""

import itertools
import random

import pytest

from tallyweek.llm import queries
from tallyweek.llm.line_dedup import remove_repeated_runs
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    TextGenerator,
    make_documents_df,
    table,
)
from tests.support import rows


def reference_line_dedup(records: list[tuple], window_size: int) -> list[tuple]:
    first_end_by_run, results = {}, []
    for doc_id, text in sorted(records):
        lines, deleted = text.split("\n"), set()
        non_blank = [
            (i, line.strip(" \t\r\f\v"))
            for i, line in enumerate(lines)
            if line.strip(" \t\r\f\v")
        ]
        for start, length in itertools.product(
            range(len(non_blank)), range(1, window_size + 1)
        ):
            line_numbers, run = zip(*non_blank[start : start + length])
            if len(run) < window_size and len(" ".join(run).split()) < 50:
                continue
            if first_end_by_run.setdefault(run, (doc_id, line_numbers[-1])) < (
                doc_id,
                line_numbers[0],
            ):
                deleted.update(range(line_numbers[0], line_numbers[-1] + 1))
        results.append(
            (
                doc_id,
                "\n".join(line for i, line in enumerate(lines) if i not in deleted),
                len(deleted),
            )
        )
    return results


def test_removes_entire_duplicate_runs_after_first_occurrence(spark):
    records = [
        (1, "a\nb\nc\nd\ne"),
        (2, "x\n b\r\n\nc\nd\ne\n\ny"),
        (3, "a\nb\nz\nd\ne"),
        (4, "a\nb\nc"),
        (5, "q\nq\nq\nq\nq\nq\nq"),
        (None, "c\nd\ne\nlast"),
        (6, None),
        (7, ""),
        (8, "k\nl\nm"),
        (8, "k\nl\nm"),
    ]
    result_df = remove_repeated_runs(
        make_documents_df(spark, records), count_column="gone"
    )
    assert rows(result_df, "doc_id", "text", "gone") == [
        (None, "last", 3),
        (1, "a\nb\nc\nd\ne", 0),
        (2, "x\n\ny", 5),
        (3, "a\nb\nz\nd\ne", 0),
        (4, "", 3),
        (5, "q\nq\nq", 4),
        (6, None, 0),
        (7, "", 0),
        (8, "k\nl\nm", 0),
        (8, "k\nl\nm", 0),
    ]
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES, "gone"]
    assert set(result_df.first()[2:-1]) == {"extra"}


def test_removes_duplicate_runs_of_one_or_two_long_lines(spark):
    paragraph, line_a, line_b, short_text = map(TextGenerator(1).text, (50, 25, 25, 49))
    cjk_line = "文" * 50
    cases = [
        (paragraph, paragraph, 0),
        (paragraph, "", 1),
        (f"before\n {paragraph}\r\nafter", "before\nafter", 1),
        (f"{line_a}\n{line_b}", f"{line_a}\n{line_b}", 0),
        (f"x\n{line_a}\n\n{line_b}", "x", 3),
        (f"{line_b}\n{line_a}", f"{line_b}\n{line_a}", 0),
        (short_text, short_text, 0),
        (short_text, short_text, 0),
        (f"{cjk_line}\n{cjk_line}", cjk_line, 1),
    ]
    result_df = remove_repeated_runs(
        make_documents_df(spark, enumerate(text for text, _, _ in cases)),
        count_column="gone",
    )
    assert rows(result_df, "doc_id", "text", "gone") == [
        (doc_id, *case[1:]) for doc_id, case in enumerate(cases)
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 6])
def test_matches_reference_on_random_and_long_documents(spark, size):
    rng = random.Random(size)
    texts = [
        "\n".join(rng.choices(["a", "b", " b", "c", "d", ""], k=rng.randrange(40)))
        for _ in range(40)
    ]
    records = list(
        enumerate([*texts, "\n".join(str(i % 40_000) for i in range(60_000))])
    )
    result_df = remove_repeated_runs(
        make_documents_df(spark, records), size, count_column="gone"
    )
    assert rows(result_df, "doc_id", "text", "gone") == reference_line_dedup(
        records, size
    )


def test_drops_emptied_documents_and_updates_length_column(spark):
    records = [
        (1, "a\nb\nc", 5),
        (2, "\na\nb\nc\n", 7),
        (3, "a\nb\nc\né", 7),
        (4, " ", None),
    ]
    input_df = table(spark, "doc_id long, text string, n_chars long", records)
    result_df = remove_repeated_runs(
        input_df, length_column="n_chars", drop_emptied=True
    )
    assert result_df.dtypes == input_df.dtypes
    assert rows(result_df, "doc_id", "text", "n_chars") == [
        records[0],
        (3, "é", 1),
        records[3],
    ]


def test_empty_table(spark):
    assert remove_repeated_runs(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    records = rows(queries.read(spark, sample_dir, "documents"), "doc_id", "text")
    assert rows(queries.deduplicated_lines(spark, sample_dir)) == reference_line_dedup(
        records, 3
    )
