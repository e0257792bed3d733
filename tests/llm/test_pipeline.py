"""Tests that each corpus pipeline stage removes exactly the test records it is meant to filter out."""

import corpus_pipeline
from tallyweek.llm import queries
from tallyweek.llm.piece_model import load_model
from tests.llm.corpus import TextGenerator, table
from tests.support import rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_removes_expected_documents(spark, sample_dir, tmp_path):
    generator = TextGenerator(1, "qxzjk")
    sample_df = queries.read(spark, sample_dir, "documents")
    most_toxic_df = (
        queries.toxicity_scores(spark, sample_dir)
        .orderBy("score", ascending=False)
        .limit(1)
    )
    benchmark_text = queries.read(spark, sample_dir, "benchmark").first().text
    footer = "\n".join(generator.prose(1) for _ in range(3))
    essay = generator.prose(30)
    unique_text = generator.prose(5)
    texts = {
        1: sample_df.join(most_toxic_df, "doc_id").first().text,
        2: f"{generator.prose(5)}\n{footer}",
        3: f"{unique_text}\n{footer}",
        4: footer,
        5: essay,
        6: generator.edited(essay, 1),
        7: f"{generator.prose(9)} {benchmark_text} {generator.prose(9)}",
        8: None,
        9: "",
        None: generator.prose(4),
    }
    records = [
        (doc_id, text, None, "made up", text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    input_df = docs_df = table(spark, DOCUMENTS_SCHEMA, [*records, records[4]])

    removed_ids = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        stage(spark, before_df := docs_df, sample_dir).write.parquet(
            str(tmp_path / name)
        )
        docs_df = spark.read.parquet(str(tmp_path / name))
        removed_ids.append(
            [
                doc_id
                for doc_id, in rows(
                    before_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
                )
            ]
        )
    assert removed_ids == [[1], [4], [5, 6], [7], []]
    assert rows(before_df.filter("doc_id = 3"), "text", "n_chars") == [
        (unique_text, len(unique_text))
    ]
    expected = load_model(spark, queries.PIECE_MODEL).normalizer.encode(unique_text)
    assert rows(docs_df.filter("doc_id = 3"), "token_ids", "round_trip") == [
        (expected, True)
    ]


def test_removes_duplicate_paragraphs(spark, tmp_path):
    paragraph = TextGenerator(2).text(60)
    texts = [paragraph, paragraph, f"own\n{paragraph}"]
    input_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, None, "made up", len(text))
            for doc_id, text in enumerate(texts)
        ],
    )
    deduplicated_df = corpus_pipeline.remove_repeated_lines(
        spark, input_df, str(tmp_path)
    )
    assert rows(deduplicated_df, "doc_id", "text", "n_chars") == [
        (0, paragraph, len(paragraph)),
        (2, "own", 3),
    ]


def test_each_stage_handles_empty_table(spark, sample_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, table(spark, DOCUMENTS_SCHEMA, []), sample_dir).collect() == []
        )


def test_end_to_end_run_retains_most_sample_documents(spark, sample_dir):
    sample_df = queries.read(spark, sample_dir, "documents")
    tokens_df = corpus_pipeline.run(spark, sample_dir)
    assert (
        0.7 * sample_df.count()
        < tokens_df.count()
        == tokens_df.filter("round_trip").select("token_ids").distinct().count()
    )
    assert tokens_df.join(
        queries.toxicity_scores(spark, sample_dir).filter("predicted = 1"), "doc_id"
    ).isEmpty()
