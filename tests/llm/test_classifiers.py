"""Tests for the language, toxicity and quality classifiers: held-out accuracy and edge cases."""

import zlib
from pathlib import Path

import pytest
from pyspark.sql.functions import col, crc32, when

from tallyweek.llm import queries
from tallyweek.llm.language_id import fit_language_model, identify_languages
from tallyweek.llm.quality import fit_quality, score_quality
from tallyweek.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import TextGenerator, make_documents_df, table
from tests.support import rows

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic placeholders for insults.
TOXIC_WORDS = ["grumblor", "snarfle", "vexnik", "blorgus"]


@pytest.fixture(scope="module")
def larger_sample_dir(sample_dir) -> str:
    return str(Path(sample_dir).with_name("sf0.1"))


def test_language_id_handles_edge_cases(spark):
    latin = TextGenerator(1)
    greek = TextGenerator(2, "αβγδεζηθικλμ")
    train_records = [
        (generator.text(50), lang)
        for generator, lang in [(latin, "la"), (greek, "el")] * 10
    ]
    train_records += [(None, "xx"), ("123", "xx"), (greek.text(500), None)]
    model = fit_language_model(table(spark, "text string, lang string", train_records))
    assert model.languages == ["el", "la"]

    mostly_greek = f"{latin.text(2000)} {greek.text(80_000)}"
    records = [(None, "ΑΒΓ"), (1, None), (2, ""), (3, "12 %½")]
    records += [(4, latin.text(9)), (4, latin.text(9)), (5, mostly_greek)]
    result = rows(identify_languages(make_documents_df(spark, records), model))
    assert [lang for _, lang, _ in result] == [
        "el",
        "und",
        "und",
        "und",
        "la",
        "la",
        "el",
    ]
    assert all(
        score == 0 if lang == "und" else 0.9 < score <= 1 for _, lang, score in result
    )
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_language_id_handles_ties_and_empty_training_set(spark):
    tied_df, empty_df = (
        table(spark, "text string, lang string", records)
        for records in ([("ab", "y"), ("ab", "x")], [])
    )
    input_df = make_documents_df(spark, [(1, "ab")])
    assert rows(identify_languages(input_df, fit_language_model(tied_df))) == [
        (1, "x", 0.5)
    ]
    assert rows(identify_languages(input_df, fit_language_model(empty_df))) == [
        (1, "und", 0.0)
    ]


def test_language_id_held_out_accuracy(spark, sample_dir):
    ground_truth = dict(
        rows(queries.read(spark, sample_dir, "documents"), "doc_id", "lang")
    )
    result = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(ground_truth)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in result
    )
    correct = [
        row.lang_pred == ground_truth[row.doc_id] for row in result if row.held_out
    ]
    assert sum(correct) >= 0.97 * len(correct)


def test_toxicity_handles_edge_cases(spark):
    generator = TextGenerator(3)
    texts = [
        generator.text(80)
        + f" {TOXIC_WORDS[n % 4]} {TOXIC_WORDS[n % 3]}" * (n % 5 == 0)
        for n in range(300)
    ]
    template = f"{generator.text(200)} harmless {TOXIC_WORDS[0]}"
    texts += [generator.edited(template, 1) for _ in range(40)]
    labels = [(n, int(n % 5 == 0 or n >= 300)) for n in range(340)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    train_df = make_documents_df(spark, [*enumerate(texts), (0, texts[0]), (500, None)])
    model = fit_toxicity(train_df, table(spark, LABELS_SCHEMA, labels))

    clean = [
        (1, None),
        (2, ""),
        (3, "harmless"),
        (3, "harmless"),
        (4, generator.text(300)),
    ]
    toxic = [
        (None, "You SNARFLE!"),
        (4, "such vexniks"),
        (6, generator.text(100_000) + " blorgus" * 2_500),
    ]
    # One toxic word in a long text is far below any toxic example's density and can occur by chance in clean text.
    clean.append((7, f"{generator.text(100_000)} blorgus"))
    input_df = make_documents_df(spark, clean + toxic)
    assert rows(drop_toxic(input_df, model, 0.3), "doc_id", "text") == clean
    for _, score, evidence in score_toxicity(
        make_documents_df(spark, toxic), model
    ).collect():
        assert 0.5 < score <= 1 and evidence == sorted(
            evidence, key=lambda example: -example.similarity
        )
        assert all(
            (example.example_id, 1) in labels and example.toxic_share == 1
            for example in evidence
        )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


def test_large_toxic_vocabulary_is_not_truncated(spark):
    generator = TextGenerator(5)
    # Synthetic placeholders for insults, too short to be stemmed.
    insults = [f"q{i:03x}" for i in range(1200)]
    texts = [generator.text(20) + f" {insult}" * 3 for insult in insults * 6] + [
        generator.text(23) for _ in range(9000)
    ]
    train_df = make_documents_df(spark, enumerate(texts[1200:]))
    labels_df = table(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id < 6000)) for doc_id in range(15_000)]
    )
    input_df = make_documents_df(spark, enumerate([generator.text(23), *texts[:1200]]))
    assert rows(
        drop_toxic(input_df, fit_toxicity(train_df, labels_df), 0.3), "doc_id"
    ) == [(0,)]
    with pytest.raises(ValueError, match="max_model_bytes"):
        fit_toxicity(train_df, labels_df, max_model_bytes=100_000)


@pytest.mark.parametrize(
    "labels, low, high",
    [([], 0, 0), ([(1, 0), (2, 0)], 0, 0.3), ([(1, 1), (2, 1)], 0.7, 1)],
)
def test_toxicity_with_few_labels(spark, labels, low, high):
    input_df = make_documents_df(spark, [(1, "some text"), (2, None)])
    scores = score_toxicity(
        input_df, fit_toxicity(input_df, table(spark, LABELS_SCHEMA, labels))
    ).collect()
    expected_evidence = [(doc_id, 1.0, toxic) for doc_id, toxic in labels[:1]]
    assert len(scores) == 2 and all(
        low <= row.score <= high and row.evidence == expected_evidence for row in scores
    )


def test_quality_model_trains_without_negative_labels(spark):
    generator = TextGenerator(4)

    def make_junk_text(variant: int) -> str:
        """Generate low-quality text: a repeated word, symbol noise or all caps."""
        return [
            f"{generator.text(1)} " * 80,
            " #$% ".join(generator.words(60)),
            generator.prose(8).upper(),
        ][variant % 3]

    trusted = [
        *((n, generator.prose(3 + n % 20)) for n in range(300)),
        (300, None),
        (None, generator.prose(9)),
    ]
    unlabeled = [
        (n, make_junk_text(n) if n % 10 < 3 else generator.prose(3 + n % 19))
        for n in range(1000)
    ]
    model = fit_quality(
        make_documents_df(spark, trusted + trusted[:5]),
        make_documents_df(spark, unlabeled),
        max_examples=800,
    )
    assert model.prior == pytest.approx(0.7, abs=0.05)

    high_quality = [
        (None, generator.prose(10)),
        *((1, generator.prose(10)) for _ in range(30)),
    ]
    low_quality = [
        *((2, make_junk_text(n)) for n in range(30)),
        (2, "spam " * 200_000),
        (3, None),
        (3, ""),
        (3, "?!"),
    ]
    scores = rows(
        score_quality(make_documents_df(spark, high_quality + low_quality), model)
    )
    assert [score >= 0.5 for _, score in scores] == [True] * len(high_quality) + [
        False
    ] * len(low_quality)
    assert scores[-3:] == [(3, 0.0)] * 3
    assert score_quality(make_documents_df(spark, []), model).collect() == []


def test_max_examples_does_not_limit_unlabeled_rows(spark):
    generator = TextGenerator(6)
    trusted_df = make_documents_df(
        spark, [(n, generator.prose(3 + n % 9)) for n in range(200)]
    )
    # The uppercase texts are synthetic low-quality examples.
    unlabeled_df = make_documents_df(
        spark,
        [
            (n, generator.prose(3 + n % 9) if n % 4 else generator.prose(6).upper())
            for n in range(500)
        ],
    )
    baseline, capped = (
        fit_quality(trusted_df, unlabeled_df, max_examples=limit)
        for limit in (500, 200)
    )
    assert capped.prior == pytest.approx(baseline.prior)
    assert [*capped.weights, capped.intercept] == pytest.approx(
        [*baseline.weights, baseline.intercept], abs=1e-6
    )


def test_quality_with_empty_or_single_row_training_set(spark):
    single_doc_df = make_documents_df(spark, [(1, "A text.")])
    assert rows(
        score_quality(
            single_doc_df, fit_quality(make_documents_df(spark, []), single_doc_df)
        )
    ) == [(1, 0.5)]
    assert (
        score_quality(single_doc_df, fit_quality(single_doc_df, single_doc_df))
        .first()
        .score
        > 0.5
    )


@pytest.mark.parametrize(
    "query, label, folds, fold",
    [
        (queries.toxicity_scores, "toxic", 4, 2),
        (queries.quality_scores, "quality", 3, 1),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, larger_sample_dir, tmp_path, query, label, folds, fold
):
    labels_df = queries.read(spark, larger_sample_dir, "labels")
    result = rows(
        query(spark, larger_sample_dir), "doc_id", "held_out", "score", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        for doc_id, held_out, _, _ in result
    )
    ground_truth = dict(rows(labels_df, "doc_id", label))
    for value in (0, 1):
        correct = [
            pred == value
            for doc_id, held_out, _, pred in result
            if held_out and ground_truth.get(doc_id) == value
        ]
        assert sum(correct) >= 0.9 * len(correct)

    is_held_out = crc32(col("doc_id").cast("string")) % folds == fold
    flipped_df = labels_df.withColumn(
        label, when(is_held_out, 1 - col(label)).otherwise(col(label))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(
        Path(larger_sample_dir, "documents.parquet")
    )
    assert (
        rows(query(spark, str(tmp_path)), "doc_id", "held_out", "score", "predicted")
        == result
    )
