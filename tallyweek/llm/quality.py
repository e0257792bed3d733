"""A text quality classifier trained with positive-unlabelled (PU) learning, using trusted text as the positives.

Unlabelled web text mixes positives and negatives. Its positive fraction, the class prior, is found by best-bin
estimation (Garg et al., NeurIPS 2021). The negative-class risk is then the risk on unlabelled text minus the prior times
the risk on trusted text, and training keeps this difference non-negative (Kiryo et al., NeurIPS 2017).
"""

import itertools
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tallyweek.llm.arrays import (
    Sparse,
    from_list_array,
    lengths_to_segment_ids,
    to_list_array,
)
from tallyweek.llm.documents import DOCUMENT_KEY, document_key_columns
from tallyweek.llm.tasks import Columns, map_texts, get_shuffle_partitions
from tallyweek.llm.text import Texts, categories, hash_ngrams
from tallyweek.llm.training import (
    bounded_sample,
    logistic_sums,
    minimise_newton,
    sigmoid,
)
from tallyweek.storage.workspace import temporarily_materialized

MAX_EXAMPLES = 50_000
# Unicode category prefixes for the character ratio signals. Later entries take precedence.
_CHARACTER_CATEGORIES = (b"", b"L", b"Lu", b"N", b"Z", b"P", b"S")
_SENTENCE_PUNCTUATION = ".,;:"
_SIGNAL_COUNT = len(_CHARACTER_CATEGORIES) + 9
_SHORT_WORD_LENGTH = 3
_STEPS = 300
_LEARNING_RATE = 0.03
_WEIGHT_DECAY = 1e-4
_BLOCK_ROWS = 4096

# Maps a function over every block of unlabelled features and sums the resulting tuples element-wise.
type _Total = Callable[[Callable[[np.ndarray], tuple]], tuple]


@dataclass(frozen=True)
class QualityModel:
    """A linear model over the deviations of a text's signals above and below those of trusted text."""

    prior: float
    centres: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_quality(
    trusted: DataFrame, unlabelled: DataFrame, *, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Train on at most ``max_examples`` trusted rows and all unlabelled rows, both with columns ``doc_id, text``.

    Rows are deduplicated and texts without words are dropped. If either DataFrame has no usable rows, the model
    scores 0.5 for every text that contains a word.
    """
    positives = _sample_signals(trusted, max_examples)
    with temporarily_materialized(
        _extract_document_signals(unlabelled.select(*document_key_columns(), "text"))
    ) as unlabelled_signals:
        num_unlabelled = unlabelled_signals.count()
        if not len(positives) or not num_unlabelled:
            return QualityModel(
                0.5,
                np.zeros(_SIGNAL_COUNT),
                np.ones(_SIGNAL_COUNT),
                np.zeros(2 * _SIGNAL_COUNT),
                0.0,
            )
        centres = np.median(positives, axis=0)
        spreads = positives.std(axis=0) + 1e-3

        def build_features(signals: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [_deviation_features(signals, centres, spreads), np.ones(len(signals))]
            )

        positives = build_features(positives)
        with _feature_aggregator(
            unlabelled_signals, build_features, parts=-(-num_unlabelled // max_examples)
        ) as aggregate:
            coefficients = _fit_discriminant(positives, aggregate, num_unlabelled)
            prior, threshold = _estimate_class_prior(
                positives, aggregate, num_unlabelled, coefficients
            )
            params = _minimise_risk(
                positives,
                aggregate,
                num_unlabelled,
                prior,
                start=np.append(coefficients, -threshold),
            )
    return QualityModel(prior, centres, spreads, params[:-1], float(params[-1]))


def sample_trusted_documents(
    documents: DataFrame, trusted_ids: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return the documents for at most ``max_examples`` trusted ``doc_id`` values. Only the ids are shuffled."""
    matched_ids = (
        trusted_ids.select("doc_id").distinct().join(documents, "doc_id", "left_semi")
    )
    return documents.join(
        broadcast(bounded_sample(matched_ids, max_examples)), "doc_id", "left_semi"
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id, score`` for each ``doc_id, text`` row, with scores from 0 to 1.

    At 0.5, the text as a whole is equally likely to be high or low quality. Null texts and texts without words score 0.
    Document ids are passed through and may be null or duplicated. Other columns are ignored.
    """

    def score_chunk(texts: list[bytes]) -> Columns:
        signals, has_words = _compute_signals(texts)
        margins = (
            _deviation_features(signals, model.centres, model.spreads) * model.weights
        ).sum(axis=1) + model.intercept
        return {"score": sigmoid(margins) * has_words}

    return map_texts(documents.select("doc_id", "text"), score_chunk, "score double")


@contextmanager
def _feature_aggregator(
    measured: DataFrame, features: Callable[[np.ndarray], np.ndarray], parts: int
) -> Iterator[_Total]:
    """Yield an aggregator over all rows. Each call is a Spark job on cached blocks, or runs locally if ``parts`` is 1.

    Rows are summed in a fixed order to keep floating-point rounding deterministic.
    """
    if parts == 1:
        feature_matrix = features(_collect_signals(measured))
        yield lambda func: func(feature_matrix)
        return

    def build_feature_blocks(rows: Iterator[Row]) -> Iterator[np.ndarray]:
        for block in itertools.batched(rows, _BLOCK_ROWS):
            yield features(np.array([row.signals for row in block]))

    partitioned = measured.repartition(
        min(parts, get_shuffle_partitions(measured.sparkSession)), *DOCUMENT_KEY
    )
    blocks = (
        partitioned.sortWithinPartitions(DOCUMENT_KEY)
        .rdd.mapPartitions(build_feature_blocks)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        yield lambda func: blocks.map(func).reduce(_add_tuples)
    finally:
        blocks.unpersist()


def _add_tuples(first: tuple, second: tuple) -> tuple:
    return tuple(map(np.add, first, second))


def _fit_discriminant(
    positives: np.ndarray, aggregate: _Total, num_unlabelled: int
) -> np.ndarray:
    """Fit a class-balanced logistic regression of trusted versus unlabelled rows and return its coefficients."""

    def compute_sums(params: np.ndarray) -> tuple:
        unlabelled_sums = aggregate(
            lambda rows: logistic_sums(
                rows, 0, np.full(len(rows), 1 / num_unlabelled), params
            )
        )
        return _add_tuples(
            logistic_sums(
                positives, 1, np.full(len(positives), 1 / len(positives)), params
            ),
            unlabelled_sums,
        )

    return minimise_newton(compute_sums, 2 * _SIGNAL_COUNT, total_weight=2, ridge=0.02)[
        :-1
    ]


def _estimate_class_prior(
    positives: np.ndarray,
    aggregate: _Total,
    num_unlabelled: int,
    coefficients: np.ndarray,
) -> tuple[float, float]:
    """Return the class prior and the score threshold above which all unlabelled rows are assumed positive.

    The prior is the unlabelled fraction above the threshold divided by the trusted fraction. Lower thresholds
    overestimate it and higher ones are noisier, so the threshold with the lowest upper confidence bound is chosen.
    """

    def score_rows(rows: np.ndarray) -> np.ndarray:
        return (rows[:, :-1] * coefficients).sum(axis=1)

    def count_at_or_above(rows: np.ndarray) -> tuple[np.ndarray]:
        return (len(rows) - np.searchsorted(np.sort(score_rows(rows)), thresholds),)

    thresholds = np.unique(score_rows(positives))
    positive_rate = count_at_or_above(positives)[0] / len(positives)
    unlabelled_rate = aggregate(count_at_or_above)[0] / num_unlabelled
    error_bound = sum(
        math.sqrt(math.log(40) / (2 * size))
        for size in (len(positives), num_unlabelled)
    )
    best_index = np.argmin((unlabelled_rate + error_bound) / positive_rate)
    return float(
        np.clip(unlabelled_rate[best_index] / positive_rate[best_index], 0.01, 1)
    ), float(thresholds[best_index])


def _minimise_risk(
    positives: np.ndarray,
    aggregate: _Total,
    num_unlabelled: int,
    prior: float,
    start: np.ndarray,
) -> np.ndarray:
    """Minimise the non-negative PU risk (sigmoid loss) with Adam, ascending the negative-class risk when it is below 0."""

    def compute_rate_and_grad(
        size: int, weights: np.ndarray, rows: np.ndarray
    ) -> tuple[float, np.ndarray]:
        probabilities = sigmoid(rows @ weights)
        return (
            probabilities.sum() / size,
            (probabilities * (1 - probabilities)) @ rows / size,
        )

    params = start.copy()
    first_moment = 0
    second_moment = 0
    for step in range(1, _STEPS + 1):
        positive_rate, positive_grad = compute_rate_and_grad(
            len(positives), params, positives
        )
        unlabelled_rate, unlabelled_grad = aggregate(
            partial(compute_rate_and_grad, num_unlabelled, params)
        )
        negative_risk = unlabelled_rate - prior * positive_rate
        negative_grad = unlabelled_grad - prior * positive_grad
        grad = (
            negative_grad - prior * positive_grad
            if negative_risk >= 0
            else -negative_grad
        ) + _WEIGHT_DECAY * params
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.999 * second_moment + 0.001 * grad**2
        params -= (
            _LEARNING_RATE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
    return params


def _sample_signals(documents: DataFrame, sample_size: int) -> np.ndarray:
    texts = documents.select(*document_key_columns(), "text")
    sampled_keys = bounded_sample(texts.select(DOCUMENT_KEY).distinct(), sample_size)
    return _collect_signals(
        _extract_document_signals(
            texts.join(broadcast(sampled_keys), DOCUMENT_KEY, "left_semi")
        )
    )


def _extract_document_signals(documents: DataFrame) -> DataFrame:
    """Return the key and ``signals`` of each distinct document that contains a word."""

    def extract_signals(texts: list[bytes]) -> Columns:
        signals, has_words = _compute_signals(texts)
        return {
            "signals": to_list_array(
                has_words * _SIGNAL_COUNT, signals[has_words].ravel()
            )
        }

    return (
        map_texts(documents, extract_signals, "signals array<double>")
        .filter(F.size("signals") > 0)
        .distinct()
    )


def _collect_signals(measured: DataFrame) -> np.ndarray:
    table = measured.toArrow().sort_by([(name, "ascending") for name in DOCUMENT_KEY])
    return from_list_array(table["signals"])[1].reshape(-1, _SIGNAL_COUNT)


def _deviation_features(
    signals: np.ndarray, centres: np.ndarray, spreads: np.ndarray
) -> np.ndarray:
    """Standardise signals against trusted text and return their log-scaled excess above +2 and below -2."""
    z_scores = (signals - centres) / spreads
    return np.log1p(np.maximum(np.hstack([z_scores, -z_scores]) - 2, 0))


def _compute_signals(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return language-agnostic statistics for each text and a mask of the texts that contain a word."""
    characters = Texts.of_characters(texts)
    num_categories = len(_CHARACTER_CATEGORIES) + 1
    bin_ids = lengths_to_segment_ids(
        characters.lengths
    ) * num_categories + _build_category_table().take(characters.symbols)
    char_ratios = (
        np.bincount(bin_ids, minlength=len(texts) * num_categories).reshape(
            -1, num_categories
        )
        / characters.lengths[:, None]
    )

    words = characters.folded().words()
    word_counts = np.maximum(words.counts, 1)
    word_lengths = words.ends - words.starts

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(words.owners[: len(values)], values, len(texts)) / word_counts
        )

    def count_ngrams(n: int) -> Sparse:
        ngrams = hash_ngrams(words.hashes, n)
        valid_indices = np.flatnonzero(
            words.owners[: len(ngrams)] == words.owners[n - 1 :]
        )
        return Sparse.counting(
            words.owners[valid_indices],
            ngrams[valid_indices] >> 24,
            len(texts),
            1 << 40,
        )

    unigrams, bigrams, five_grams = map(count_ngrams, (1, 2, 5))
    statistics = [
        np.log(word_counts),
        np.log1p(mean_per_text(word_lengths)),
        mean_per_text(word_lengths <= _SHORT_WORD_LENGTH),
        mean_per_text(
            (words.hashes[1:] == words.hashes[:-1])
            & (words.owners[1:] == words.owners[:-1])
        ),
        unigrams.row_sums(unigrams.values * (unigrams.values - 1)) / word_counts**2,
        *(
            ngrams.row_sums(ngrams.values - 1) / word_counts
            for ngrams in (unigrams, bigrams, five_grams)
        ),
    ]
    return np.column_stack([char_ratios, *statistics]), words.counts > 0


@cache
def _build_category_table() -> np.ndarray:
    table = np.zeros(len(categories()), np.uint8)
    for category_id, prefix in enumerate(_CHARACTER_CATEGORIES):
        table[np.strings.startswith(categories(), prefix)] = category_id
    table[list(map(ord, _SENTENCE_PUNCTUATION))] = len(_CHARACTER_CATEGORIES)
    return table
