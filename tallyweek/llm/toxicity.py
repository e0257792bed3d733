"""Toxicity scoring with a kNN classifier based on TF-IDF cosine similarity.

A few words can make a long text toxic, so similarity over the full vocabulary would match on topic instead. Vectors
therefore have one dimension per word or stem associated with the toxic label, plus one for the total word count.
Cosine similarity then reflects both which toxic terms a text contains and their density.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log, when

from tallyweek.llm.arrays import (
    HashIndex,
    Sparse,
    run_start_mask,
    from_list_array,
    unique_counts,
    to_list_array,
)
from tallyweek.llm.documents import (
    DOCUMENT_KEY,
    document_key_columns,
    exclude_documents,
)
from tallyweek.llm.inverted_index import BlockMaxIndex
from tallyweek.llm.tasks import (
    Columns,
    map_batches,
    map_texts,
    text_chunks,
    to_utf8_bytes,
)
from tallyweek.llm.text import Texts, hash_ngrams, tokenize_words
from tallyweek.llm.training import bounded_sample, fit_logistic_regression, sigmoid
from tallyweek.storage.workspace import materialize, scratch

MAX_MODEL_BYTES = 256 << 20
# Upper bounds on model size per term and per posting (an example containing the term).
_TERM_BYTES, _POSTING_BYTES = 96, 32
_STEM_LENGTHS = (4, 5, 6)
# Minimum number of examples containing a term, and minimum ratio of its toxic rate to its clean rate.
_MIN_EXAMPLES_WITH_TERM, _MIN_LIFT = 3, 8
# Caps a term's count per example in the G-test, so that no single text dominates.
_TRIALS = 3
_SKETCH_WORDS, _SKETCH_SIZE = 5, 8
# Keeps the weight of an identical neighbour finite.
_MIN_DISTANCE = 0.1
_EVIDENCE_FIELDS = ("example_id", "similarity", "toxic_share")


@dataclass
class ToxicityModel:
    """A kNN index of *points*: distinct example vectors, each with its first example id and total and toxic counts."""

    terms: HashIndex
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    sizes: np.ndarray
    toxic_sizes: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = -math.inf


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    neighbours: int = 5,
    max_examples: int = 20_000,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> ToxicityModel:
    """Fit a model on documents ``doc_id, text`` and labels ``doc_id, toxic``, ignoring labels other than 0 and 1.

    At most ``max_examples`` labelled documents are used. Near-duplicates with the same label count as one example.
    Document frequencies are computed over all documents. Scores are calibrated on the examples' leave-one-out votes.
    If there are no examples, every score is 0.

    The selected vocabulary is never truncated. The model is broadcast, so ValueError is raised if the selected terms
    could take more than ``max_model_bytes``.
    """
    spark = documents.sparkSession
    texts = documents.select(col("doc_id").cast("long"), to_utf8_bytes("text"))
    with scratch(spark):
        examples, toxic_count, clean_count = _sample_examples(
            texts, labels, max_examples
        )
        terms = spark.sparkContext.broadcast(
            _select_toxic_terms(examples, toxic_count, clean_count, max_model_bytes)
        )
        term_counts = map_texts(
            examples,
            partial(_term_count_columns, terms),
            "terms array<int>, counts array<int>",
        ).toArrow()
    term_counts = term_counts.sort_by("doc_id")
    idf = _compute_idf(texts, terms)
    lengths, columns = from_list_array(term_counts["terms"])
    vectors = _compute_tfidf_vectors(
        Sparse(
            lengths,
            columns.astype(np.int64),
            from_list_array(term_counts["counts"])[1],
            len(idf),
        ),
        idf,
    )

    toxic, (first_rows, point_ids) = term_counts[
        "toxic"
    ].to_numpy(), _deduplicate_vectors(vectors)
    sizes = np.bincount(point_ids)
    toxic_sizes = np.bincount(point_ids, toxic)
    doc_ids = term_counts["doc_id"].to_numpy()
    index = BlockMaxIndex(vectors.take(first_rows), block=64)
    model = ToxicityModel(
        terms.value, idf, index, doc_ids[first_rows], sizes, toxic_sizes, neighbours
    )
    if len(toxic):
        nearest, similarities = (
            array[point_ids]
            for array in index.best(vectors.take(first_rows), neighbours + 1)
        )
        is_self = nearest == point_ids[:, None]
        votes, _ = _compute_knn_votes(
            similarities,
            sizes[nearest] - is_self,
            toxic_sizes[nearest] - is_self * toxic[:, None],
            neighbours,
        )
        model.slope, model.intercept = _fit_platt_scaling(votes, toxic)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score, evidence`` per ``doc_id, text`` row, scoring the probability that the text is toxic.

    ``evidence`` lists the voting neighbours as ``example_id, similarity, toxic_share``, nearest first, with ties in
    index order. Null and empty texts score the same as any text with no toxic terms. Ids are passed through and may
    be null or duplicated. Other columns are ignored.
    """
    return _score_texts(documents.select("doc_id", "text"), model)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all columns."""
    toxic_df = _score_texts(
        documents.select(*document_key_columns(), "text"), model
    ).filter(col("score") >= threshold)
    return exclude_documents(
        documents, materialize(toxic_df.select(DOCUMENT_KEY), "toxic")
    )


def _score_texts(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    broadcast_model = texts.sparkSession.sparkContext.broadcast(model)
    schema = "score double, evidence array<struct<example_id: long, similarity: double, toxic_share: double>>"
    return map_texts(
        texts, lambda batch: _score_batch(broadcast_model.value, batch), schema
    )


def _score_batch(model: ToxicityModel, texts: list[bytes]) -> Columns:
    vectors = _compute_tfidf_vectors(_count_terms(model.terms, texts), model.idf)
    nearest, similarities = model.index.best(vectors, model.neighbours)
    sizes = np.append(model.sizes, 0)[nearest]
    toxic_sizes = np.append(model.toxic_sizes, 0)[nearest]
    votes, has_vote = _compute_knn_votes(
        similarities, sizes, toxic_sizes, model.neighbours
    )
    evidence = (
        model.example_ids[nearest[has_vote]],
        similarities[has_vote],
        toxic_sizes[has_vote] / sizes[has_vote],
    )
    return {
        "score": sigmoid(model.slope * votes + model.intercept),
        "evidence": to_list_array(
            has_vote.sum(axis=1), pa.StructArray.from_arrays(evidence, _EVIDENCE_FIELDS)
        ),
    }


def _compute_knn_votes(
    similarities: np.ndarray,
    sizes: np.ndarray,
    toxic_sizes: np.ndarray,
    neighbours: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distance-weighted toxic vote share and a mask of the points that voted.

    Examples with the same vector share the remaining top-k slots. A constant clean vote dampens distant neighbours.
    """
    vote_counts = np.clip(neighbours - (np.cumsum(sizes, axis=1) - sizes), 0, sizes)
    weights = vote_counts * similarities / (1 - similarities + _MIN_DISTANCE)
    return (weights * toxic_sizes / np.maximum(sizes, 1)).sum(axis=1) / (
        weights.sum(axis=1) + 1
    ), vote_counts > 0


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept. Uninformative votes get a negative slope under leave-one-out and are ignored."""
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    params = fit_logistic_regression(
        votes[:, None], targets, np.ones(len(votes)), ridge=1e-3
    )
    return (
        params
        if params[0] > 0
        else np.array([0, math.log(targets.mean() / (1 - targets.mean()))])
    )


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[DataFrame, int, int]:
    """Return a bounded sample of ``doc_id, text, toxic`` without near-duplicates, and its toxic and clean counts."""
    labels_by_doc = (
        labels.filter(col("toxic").isin(0, 1))
        .join(texts, "doc_id", "left_semi")
        .groupBy("doc_id")
    )
    sampled_labels = bounded_sample(
        labels_by_doc.agg(F.max("toxic").cast("int").alias("toxic")), max_examples
    )
    sample = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    sample = materialize(sample, "examples")

    seen = set()
    duplicate_ids = []
    label_counts = [0, 0]
    for row in (
        map_texts(sample, _compute_sketches, "sketch array<long>")
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    ):
        fingerprints = {(row["toxic"], ngram_hash) for ngram_hash in row["sketch"]}
        if 2 * len(fingerprints & seen) > len(fingerprints):
            duplicate_ids.append(row["doc_id"])
        else:
            label_counts[row["toxic"]] += 1
        seen |= fingerprints
    duplicates_df = texts.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(duplicate_ids, pa.int64())})
    )
    return (
        sample.join(broadcast(duplicates_df), "doc_id", "left_anti"),
        label_counts[1],
        label_counts[0],
    )


def _compute_sketches(texts: list[bytes]) -> Columns:
    words, sketches = tokenize_words(texts), []
    for text_index, word_count in enumerate(words.counts.tolist()):
        ngrams = hash_ngrams(
            words.of_text(text_index), min(max(word_count, 1), _SKETCH_WORDS)
        )
        sketches.append(unique_counts(ngrams.view(np.int64))[0][:_SKETCH_SIZE])
    return {"sketch": sketches}


def _select_toxic_terms(
    examples: DataFrame, toxic_count: int, clean_count: int, max_bytes: int
) -> HashIndex:
    """Select terms associated with the toxic label, using a G-test corrected for multiple comparisons."""
    counts = map_batches(
        examples,
        _count_examples_by_term,
        "term long, examples int, toxic int, clean int",
    )
    counts = counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )
    candidate_terms = materialize(
        counts.filter(col("examples") >= _MIN_EXAMPLES_WITH_TERM), "terms"
    )
    toxic, clean = col("toxic"), col("clean")

    def log_likelihood(hits: Column, example_count: int) -> Column:
        trials = _TRIALS * example_count
        return sum(
            when(n > 0, n * log(n / max(trials, 1))).otherwise(0)
            for n in (hits, trials - hits)
        )

    log_ratio = (
        log_likelihood(toxic, toxic_count)
        + log_likelihood(clean, clean_count)
        - log_likelihood(toxic + clean, toxic_count + clean_count)
    )
    is_toxic_term = (toxic * clean_count >= _MIN_LIFT * clean * toxic_count) & (
        log_ratio > math.log(candidate_terms.count() + 1)
    )
    selected_terms = candidate_terms.filter(is_toxic_term)
    estimated_bytes = (
        selected_terms.agg(
            F.sum(_TERM_BYTES + _POSTING_BYTES * col("examples"))
        ).first()[0]
        or 0
    )
    if estimated_bytes > max_bytes:
        raise ValueError(
            f"the model's terms could take {estimated_bytes} bytes, but max_model_bytes is {max_bytes}"
        )
    return HashIndex(
        np.sort(
            selected_terms.select("term").toArrow()["term"].to_numpy().view(np.uint64)
        )
    )


def _count_examples_by_term(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch, _ in text_chunks(batches, 4 << 20):
        term_hashes, hits, labels = [], [], []
        for chunk, texts in text_chunks([batch]):
            text_indices, hashes, _ = _terms(texts)
            unique_hashes, term_indices = np.unique(hashes, return_inverse=True)
            term_counts = Sparse.counting(
                text_indices, term_indices, len(texts), len(unique_hashes)
            )
            term_hashes.append(unique_hashes[term_counts.columns])
            hits.append(np.minimum(term_counts.values, _TRIALS))
            labels.append(chunk["toxic"].to_numpy()[term_counts.rows])
        terms, example_counts = unique_counts(
            term_hashes := np.concatenate(term_hashes)
        )
        term_label_bins = 2 * HashIndex(terms).find(term_hashes) + np.concatenate(
            labels
        )
        clean, toxic = (
            np.bincount(term_label_bins, np.concatenate(hits), 2 * len(terms))
            .reshape(-1, 2)
            .T
        )
        yield {
            "term": terms.view(np.int64),
            "examples": example_counts,
            "toxic": toxic,
            "clean": clean,
        }


def _compute_idf(texts: DataFrame, terms: Broadcast) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        doc_freqs = np.zeros(len(terms.value) + 1, np.int64)
        for _, chunk_texts in text_chunks(batches):
            doc_freqs += np.bincount(
                _count_terms(terms.value, chunk_texts).columns, minlength=len(doc_freqs)
            )
        yield {"term": np.arange(len(doc_freqs)), "holders": doc_freqs}

    totals = np.zeros(len(terms.value) + 1)
    for term, doc_freq in (
        map_batches(texts, count_doc_freqs, "term int, holders long")
        .groupBy("term")
        .sum("holders")
        .collect()
    ):
        totals[term] = doc_freq
    return np.log((1 + totals[-1]) / (1 + totals)) + 1


def _terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of each word and stem, and word counts per text. Stems cover unseen forms."""
    normalized = Texts.of_characters(texts).folded()
    words = normalized.words()
    text_indices = [words.owners]
    hashes = [words.hashes]
    for stem_length in _STEM_LENGTHS:
        longer_words = np.flatnonzero(words.ends - words.starts > stem_length)
        text_indices.append(words.owners[longer_words])
        hashes.append(
            normalized.hashes(
                words.starts[longer_words], words.starts[longer_words] + stem_length
            )
        )
    return np.concatenate(text_indices), np.concatenate(hashes), words.counts


def _count_terms(terms: HashIndex, texts: list[bytes]) -> Sparse:
    """Build a document-term count matrix. The last column is the word count plus one, so no vector is zero."""
    text_indices, hashes, word_counts = _terms(texts)
    columns = terms.find(hashes)
    in_vocab = np.flatnonzero(columns >= 0)
    term_counts = Sparse.counting(
        text_indices[in_vocab], columns[in_vocab], len(texts), len(terms)
    )
    ends = term_counts.offsets[1:]
    columns = np.insert(term_counts.columns, ends, len(terms))
    counts = np.insert(term_counts.values, ends, word_counts + 1)
    return Sparse(term_counts.lengths + 1, columns, counts, len(terms) + 1)


def _term_count_columns(terms: Broadcast, texts: list[bytes]) -> Columns:
    counts = _count_terms(terms.value, texts)
    return {
        "terms": to_list_array(counts.lengths, counts.columns),
        "counts": to_list_array(counts.lengths, counts.values),
    }


def _compute_tfidf_vectors(counts: Sparse, idf: np.ndarray) -> Sparse:
    weights = np.sqrt(counts.values) * idf[counts.columns]
    return counts.with_values(
        weights / np.sqrt(counts.row_sums(weights**2))[counts.rows]
    )


def _deduplicate_vectors(vectors: Sparse) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's first row and each row's point id. Points with similar density and terms are adjacent."""
    keys = [
        (
            -vectors.values[end - 1].round(1),
            tuple(vectors.columns[start:end]),
            *vectors.values[start:end].round(12),
        )
        for start, end in itertools.pairwise(vectors.offsets)
    ]
    point_id_by_key = {key: point_id for point_id, key in enumerate(sorted(set(keys)))}
    point_ids = np.array([point_id_by_key[key] for key in keys], np.int64)
    order = np.argsort(point_ids, kind="stable")
    return order[run_start_mask(point_ids[order])], point_ids
