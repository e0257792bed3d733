"""Tests that decontamination detects injected benchmark items and ignores vocabulary-only overlap."""

import re

import pytest

from tallyweek.llm import queries
from tallyweek.llm.decontamination import drop_contaminated, find_leaks, split_items
from tests.llm.corpus import TextGenerator, make_documents_df, table
from tests.support import rows

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("shard_words", [1_000_000, 700])
def test_detects_injected_benchmark_items(spark, shard_words):
    generator = TextGenerator(1)
    items = [(item_id, generator.text(30), generator.text(8)) for item_id in range(30)]
    items += [
        (30, generator.text(300), generator.text(90)),
        (31, generator.text(12), generator.text(80)),
    ]
    items += [(32, generator.text(20), "42")]
    item_texts = [f"{question} {answer}" for _, question, answer in items]
    items += [
        items[0],
        (33, None, None),
        (34, "", "?"),
        (35, "too", "short"),
        (None, generator.text(20), None),
    ]
    cases = [
        (item_texts[0], [(0, 1, 1)]),
        (f"{generator.text(100_000)} {item_texts[1]}", [(1, 1, 1)]),
        ("“" + item_texts[2].upper().replace(" ", ",\n") + "”", [(2, 1, 1)]),
        (
            f"{item_texts[3]} {generator.text(99)} {item_texts[4]}",
            [(3, 1, 1), (4, 1, 1)],
        ),
        (f"{items[5][1]} zzz {generator.text(50)}", [(5, 1, 0)]),
        (item_texts[6].replace(" ", " zzz ", 1), [(6, 29 / 30, 1)]),
        (item_texts[30], [(30, 1, 1)]),
        (items[31][1], [(31, 1, 0)]),
        (f"{items[32][1]}? The answer is 42.", [(32, 1, 1)]),
        (items[-1][1], [(None, 1, None)]),
        (" ".join(reversed(item_texts[7].split())), []),
        (f"{items[8][2]} too short", []),
        (None, []),
        ("", []),
        *(
            (
                f"{generator.text(offset)} {item_texts[9]} {generator.text(70)}",
                [(9, 1, 1)],
            )
            for offset in range(0, 200, 7)
        ),
        *((generator.text(500), []) for _ in range(50)),
    ]
    input_df = make_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    result = rows(
        find_leaks(input_df, table(spark, ITEMS_SCHEMA, items), shard_words=shard_words)
    )
    assert [[(leak[0], *leak[2:]) for leak in leaks] for _, _, leaks in result] == [
        leaks for _, leaks in cases
    ]
    assert all(contaminated == bool(leaks) for _, contaminated, leaks in result)
    assert result[0][2][0].score == 1


def test_detects_long_excerpts_regardless_of_item_coverage(spark):
    generator = TextGenerator(3)
    question = generator.words(300)
    answer = generator.text(13)
    items_df = table(
        spark,
        ITEMS_SCHEMA,
        [(1, " ".join(question), answer), (2, generator.text(90), answer)],
    )
    cases = [
        *(
            (f"{generator.text(pos)} zzz {' '.join(question[pos : pos + 13])} zzz", [1])
            for pos in range(0, 288, 7)
        ),
        (answer.upper(), [1, 2]),
        *(
            (" ".join(short_excerpt), [])
            for short_excerpt in [question[:12], question[12:24]] * 9
        ),
    ]
    input_df = make_documents_df(spark, enumerate(text for text, _ in cases))
    result = rows(find_leaks(input_df, items_df))
    assert [[leak.item_id for leak in leaks] for _, _, leaks in result] == [
        expected_ids for _, expected_ids in cases
    ]
    assert all(0 < leak.score < 1 for _, _, leaks in result for leak in leaks)
    assert drop_contaminated(input_df, items_df).count() == 18


def test_drops_contaminated_rows_by_text_not_id(spark):
    item_text = TextGenerator(2).text(20)
    input_df = make_documents_df(
        spark,
        [(1, item_text), (1, item_text), (1, "clean"), (None, item_text), (None, None)],
    )
    clean_df = drop_contaminated(
        input_df, table(spark, ITEMS_SCHEMA, [(1, item_text, None)])
    )
    assert clean_df.dtypes == input_df.dtypes
    assert rows(clean_df, "doc_id", "text") == [(None, None), (1, "clean")]


def test_split_items_uses_last_sentence_or_line_as_answer(spark):
    records = [(1, "One. Two? Three."), (2, "Only one."), (3, "a\nb\n"), (4, None)]
    assert rows(split_items(table(spark, "item_id long, text string", records))) == [
        (1, "One. Two? ", "Three."),
        (2, "Only one.", ""),
        (3, "a\n", "b\n"),
        (4, None, None),
    ]


def test_empty_tables(spark):
    assert rows(
        find_leaks(
            make_documents_df(spark, [(1, "a b c d e")]), table(spark, ITEMS_SCHEMA, [])
        )
    ) == [(1, False, [])]
    assert (
        find_leaks(
            make_documents_df(spark, []),
            table(spark, ITEMS_SCHEMA, [(1, "a b c d", "e")]),
        ).collect()
        == []
    )


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    def read_normalized(table_name: str, id_column: str) -> list[tuple]:
        records = rows(queries.read(spark, sample_dir, table_name), id_column, "text")
        return [
            (record_id, re.sub(r"\W+", " ", f" {text.lower()} "))
            for record_id, text in records
        ]

    items = read_normalized("benchmark", "item_id")
    expected = [
        (doc_id, [item_id for item_id, item in items if item in text])
        for doc_id, text in read_normalized("documents", "doc_id")
    ]
    assert any(item_ids for _, item_ids in expected)
    assert (
        rows(queries.benchmark_leaks(spark, sample_dir), "doc_id", "item_ids")
        == expected
    )
