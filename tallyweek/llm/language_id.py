"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyweek.llm.arrays import Sparse
from tallyweek.llm.tasks import (
    Columns,
    map_batches,
    map_texts,
    text_chunks,
    to_utf8_bytes,
)
from tallyweek.llm.text import Texts, categories

UNDETERMINED = "und"
# Cap the number of model weights to keep the broadcast within 128 MB.
MAX_WEIGHTS = 1 << 25
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class LanguageModel:
    """Log priors and n-gram bucket log likelihoods for each language."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    max_order: int


def fit_language_model(
    labelled: DataFrame, max_order: int = 4, bits: int = 17, smoothing: float = 0.1
) -> LanguageModel:
    """Fit a model on all rows of ``text, lang``, hashing n-grams of up to ``max_order`` characters to ``bits`` bits.

    Rows with a null language or no letters in their text are ignored. Rows are not deduplicated.
    """
    labelled = labelled.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), to_utf8_bytes("text")
    )
    max_languages = MAX_WEIGHTS >> bits
    num_buckets = 1 << bits
    names = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(names) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer than {bits} bits"
        )

    partial_counts = map_batches(
        labelled,
        partial(_count_ngrams_by_language, names, max_order, bits),
        "cell int, count long",
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(names), num_buckets + 1))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    observed_ids = np.flatnonzero(counts[:, -1])
    text_counts = counts[observed_ids, -1]
    ngram_counts = counts[observed_ids, :-1] + smoothing
    log_likelihoods = np.log(
        ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    ).astype(np.float32)
    return LanguageModel(
        [names[i] for i in observed_ids],
        np.log(text_counts / text_counts.sum()),
        log_likelihoods,
        max_order,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the most likely language and its probability for each row of ``doc_id, text``.

    Returns ``doc_id, lang_pred, score``. The full text is scored, and ties are broken alphabetically. The prediction
    is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages. Ids are passed
    through unchanged, so they may be null or duplicated. Other columns are ignored.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select("doc_id", "text")
    return map_texts(
        rows,
        lambda texts: _predict(broadcast_model.value, texts),
        "lang_pred string, score double",
    )


def _count_ngrams_by_language(
    names: list[str], max_order: int, bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Count one partition's n-grams by language and bucket. An extra final bucket holds each language's text count."""
    width = (1 << bits) + 1
    counts = np.zeros(len(names) * width, np.int64)
    language_ids = {name: i for i, name in enumerate(names)}
    for chunk, texts in text_chunks(batches):
        ngrams, has_letters = _count_ngrams_by_text(texts, max_order, bits)
        row_offsets = (
            np.array([language_ids[name] for name in chunk["lang"].to_pylist()]) * width
        )
        cells = np.repeat(row_offsets, ngrams.lengths) + ngrams.columns
        np.add.at(counts, cells, ngrams.values * np.repeat(has_letters, ngrams.lengths))
        np.add.at(counts, row_offsets[has_letters] + width - 1, 1)
    cells = np.flatnonzero(counts)
    yield {"cell": cells, "count": counts[cells]}


def _predict(model: LanguageModel, texts: list[bytes]) -> Columns:
    if not model.languages:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    ngrams, has_letters = _count_ngrams_by_text(
        texts, model.max_order, model.log_likelihoods.shape[1].bit_length() - 1
    )
    counts = ngrams.values.astype(float)
    log_likelihoods = [
        ngrams.row_sums(counts * weights.take(ngrams.columns))
        for weights in model.log_likelihoods
    ]
    log_joint = np.column_stack(log_likelihoods) + model.log_priors
    posteriors = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
        axis=1
    )
    predicted_ids = np.where(
        has_letters, log_joint.argmax(axis=1), len(model.languages)
    )
    return {
        "lang_pred": pa.array([*model.languages, UNDETERMINED]).take(predicted_ids),
        "score": posteriors * has_letters,
    }


def _count_ngrams_by_text(
    texts: list[bytes], max_order: int, bits: int
) -> tuple[Sparse, np.ndarray]:
    """Return n-gram counts by text and bucket, and a mask of texts with letters. Texts are space-padded on both sides."""
    folded = Texts.of_characters(
        [b" " * (max_order - 1) + text for text in texts]
    ).folded()
    has_letters = np.logical_or.reduceat(
        _build_letter_mask().take(folded.symbols), folded.offsets[:-1]
    )
    is_ngram_end = np.ones(len(folded.symbols), bool)
    is_ngram_end[folded.offsets[:-1, None] + np.arange(max_order - 1)] = False

    hashes = np.zeros_like(folded.symbols)
    buckets = []
    for _ in range(max_order):
        hashes = (np.roll(hashes ^ hashes >> 15, 1) + folded.symbols) * _HASH_MULTIPLIER
        buckets.append(hashes[is_ngram_end] >> (32 - bits))
    row_ids = np.repeat(
        np.arange(len(texts), dtype=np.uint32), folded.lengths - max_order + 1
    )
    return (
        Sparse.counting(
            np.tile(row_ids, max_order), np.concatenate(buckets), len(texts), 1 << bits
        ),
        has_letters,
    )


@cache
def _build_letter_mask() -> np.ndarray:
    return categories().astype("S1") == b"L"
