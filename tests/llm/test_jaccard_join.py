"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools

import pytest

from tallyweek.llm import jaccard_join, queries
from tallyweek.llm.jaccard_join import drop_near_duplicates, jaccard_classes
from tests.llm.corpus import TextGenerator, make_documents_df
from tests.support import sort_rows, rows


def brute_force_jaccard_join(
    records: list[tuple], shingle_size: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    shingles = []
    for _, text in records:
        words = (text or "").encode().lower().split()
        shingles.append(
            {
                hash(tuple(words[i : i + shingle_size]))
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    degrees = [0] * len(shingles)
    components = [{i} for i in range(len(shingles))]
    for a, b in itertools.combinations(range(len(shingles)), 2):
        if (
            overlap := len(shingles[a] & shingles[b])
        ) and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                components[a] | components[b],
            )
            for member in merged:
                components[member] = merged
    canonical_ids = [
        min({records[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return sort_rows(
        zip(
            (doc_id for doc_id, _ in records),
            map(len, shingles),
            canonical_ids,
            degrees,
        )
    )


def test_threshold_is_inclusive_and_clusters_are_transitive(spark):
    def make_text(start: int, end: int) -> str:
        return " ".join(f"w{i}" for i in range(start, end))

    records = [
        (5, make_text(0, 20)),
        (3, make_text(0, 24)),
        (9, make_text(0, 29)),
        (1, make_text(0, 16)),
    ]
    clusters_df = jaccard_classes(make_documents_df(spark, records))
    assert rows(clusters_df) == [
        (1, 12, 1, 0),
        (3, 20, 3, 2),
        (5, 16, 3, 1),
        (9, 25, 3, 1),
    ]


@pytest.mark.parametrize(
    "size, percent, tile_entries",
    [(5, 80, 1 << 19), (5, 80, 700), (2, 55, 300), (1, 100, 1)],
)
def test_matches_reference_on_edge_cases(spark, size, percent, tile_entries):
    generator = TextGenerator(percent)
    template, revision, footer, long_text = (
        generator.text(110),
        generator.text(90),
        generator.text(30),
        generator.text(60_000),
    )
    texts = [
        None,
        "",
        " \n",
        " ",
        "One",
        "one",
        "É",
        "é",
        "a b\tc",
        "A\vB\rC",
        "a\xa0b c",
        "x " * 50,
        "x " * 9,
    ]
    texts += [generator.edited(template, i % 4) for i in range(70)]
    texts += [revision := generator.edited(revision, 1) for _ in range(40)]
    texts += [f"{generator.text(i % 12)} {footer}" for i in range(40)] + [
        long_text,
        generator.edited(long_text, 200),
    ]
    records = [
        *enumerate(texts),
        (20, texts[20]),
        (21, generator.text(50)),
        (None, texts[30]),
        (None, "no id"),
    ]
    generator.random.shuffle(records)
    result_df = jaccard_classes(
        make_documents_df(spark, records),
        size,
        percent / 100,
        tile_entries=tile_entries,
    )
    assert rows(result_df) == brute_force_jaccard_join(records, size, percent)


def test_keeps_one_row_per_cluster(spark):
    generator = TextGenerator(3)
    first_text = generator.text(100)
    second_text = generator.text(100)
    expected = [
        (None, "no id"),
        (1, first_text),
        (2, "another text"),
        (4, second_text),
        (5, None),
        (6, None),
    ]
    input_df = make_documents_df(
        spark,
        [*expected, (1, first_text), (2, f"{first_text} more"), (None, second_text)],
    )
    result_df = drop_near_duplicates(input_df)
    assert result_df.dtypes == input_df.dtypes
    assert rows(result_df, "doc_id", "text") == expected


@pytest.mark.parametrize("length, edits", [(60, 3), (200, 8)])
def test_handles_large_clusters_with_varying_similarity(
    spark, monkeypatch, length, edits
):
    generator = TextGenerator(length)
    template = generator.text(length)
    variants = [
        template,
        generator.edited(template, 2),
        f"{template} {generator.text(length // 8)}",
    ]
    texts = [
        generator.edited(variant, i % edits) for variant in variants for i in range(100)
    ]
    texts += [f"{template} serial{i}" for i in range(20)] + generator.random.choices(
        texts, k=60
    )
    generator.random.shuffle(texts)
    input_df = make_documents_df(spark, enumerate(texts))
    expected = brute_force_jaccard_join(list(enumerate(texts)))

    monkeypatch.setattr(jaccard_join, "TILE_ENTRIES", 10 * length)
    monkeypatch.setattr(jaccard_join, "_MAX_TASKS", 3)
    assert rows(jaccard_classes(input_df, tile_entries=10 * length)) == expected
    assert rows(drop_near_duplicates(input_df), "doc_id") == sorted(
        {(canonical_id,) for _, _, canonical_id, _ in expected}
    )


def test_counts_and_drops_near_duplicates_without_tile_multiplication(
    spark, monkeypatch
):
    def fail_if_called(*_):
        raise AssertionError("tiles were multiplied")

    def make_text_without(*positions: int) -> str:
        return " ".join(f"w{i}" for i in range(200) if i not in positions)

    near_duplicates = [make_text_without(pos) for pos in range(10, 190)]
    # These are near-duplicates of the full text but not of each other.
    variants = [make_text_without(*range(pos, 200, 50)) for pos in range(10, 40)]
    monkeypatch.setattr(jaccard_join, "TILE_ENTRIES", 1)
    monkeypatch.setattr(jaccard_join, "_multiply_tiles", fail_if_called)
    clusters_df = jaccard_classes(
        make_documents_df(spark, enumerate(near_duplicates)), tile_entries=1
    )
    assert rows(clusters_df) == [
        (doc_id, 195, 0, len(near_duplicates) - 1)
        for doc_id in range(len(near_duplicates))
    ]
    assert rows(
        drop_near_duplicates(
            make_documents_df(spark, enumerate([make_text_without(), *variants]))
        ),
        "doc_id",
    ) == [(0,)]


def test_empty_table(spark):
    assert jaccard_classes(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    records = rows(queries.read(spark, sample_dir, "documents"), "doc_id", "text")
    assert rows(
        queries.near_duplicate_classes(spark, sample_dir)
    ) == brute_force_jaccard_join(records)
