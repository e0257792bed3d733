"""Tests for substring deduplication against a brute-force sliding window count."""

import hashlib
import re
from collections import Counter

import pytest

from tallyweek.llm import queries
from tallyweek.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpus import TextGenerator, make_documents_df
from tests.support import sort_rows, rows


def reference_substring_dedup(records: list[tuple], window_size: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in records]
    counts = Counter(
        hash(text[i : i + window_size])
        for _, text in texts
        for i in range(len(text) - window_size + 1)
    )
    results = []
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if counts[hash(text[i : i + window_size])] > 1:
                duplicate_mask[i : i + window_size] = b"x" * window_size
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(text),
                [run.span() for run in re.finditer(b"x+", duplicate_mask)],
                deduplicated,
            )
        )
    return sort_rows(results)


def test_removes_both_occurrences_only_at_400_byte_threshold(spark):
    generator = TextGenerator(1)
    text_399 = generator.text(200)[:399]
    text_400 = generator.text(200)[:400]
    records = [
        (1, f"<{text_399}>"),
        (2, f"[{text_399}]"),
        (3, f"é{text_400}1"),
        (4, f"{text_400}2"),
        (5, text_400[:200]),
        (6, text_400[200:]),
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_substrings(
            make_documents_df(spark, records)
        ).collect()
    }
    assert [result[doc_id].removed for doc_id in range(1, 7)] == [
        [],
        [],
        [(2, 402)],
        [(0, 400)],
        [],
        [],
    ]
    assert (result[3].kept, result[4].kept) == ("é1".encode(), b"2")


@pytest.mark.parametrize(
    "size, options",
    [
        (400, {}),
        (1, {}),
        (37, {"shard_bytes": 1, "memory_bytes": 200_000}),
        (40, {"crowded_segments": 2}),
    ],
)
def test_matches_reference_on_edge_cases(spark, size, options):
    generator = TextGenerator(size)
    template = generator.text(400)
    passage = generator.text(150)
    texts = [
        None,
        "",
        "x",
        "\x00" * 401,
        "a" * 400,
        "ab" * 201,
        "漢字" * 300,
        "b" * 150_000,
        f"{passage}|{passage}",
    ]
    texts += [generator.edited(template, edits) for edits in (0, 1, 2, 3, 8, 30)] + [
        generator.text(60_000) + template[:700]
    ]
    texts += [
        (generator.text(num_words) * 40)[: size + 9 * num_words]
        for num_words in (1, 3, 10, 30, 50)
    ]
    duplicate = (50, generator.text(120))
    records = [
        *enumerate(texts),
        duplicate,
        duplicate,
        (50, generator.text(120)),
        (None, template[900:]),
        (None, "alone"),
    ]
    assert rows(
        remove_repeated_substrings(make_documents_df(spark, records), size, **options)
    ) == reference_substring_dedup(records, size)


def test_empty_table(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    expected = reference_substring_dedup(
        rows(queries.read(spark, sample_dir, "documents"), "doc_id", "text"), 400
    )
    assert rows(queries.repeated_substrings(spark, sample_dir)) == [
        (
            doc_id,
            num_bytes,
            num_bytes - len(deduplicated),
            len(removed_spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, num_bytes, removed_spans, deduplicated in expected
    ]
