"""Detect benchmark contamination in training documents using BM25 retrieval and n-gram overlap verification.

A long verbatim match can still have a low BM25 score, so long n-grams are also looked up by hash.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    least,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tallyweek.llm.arrays import (
    HashIndex,
    Sparse,
    from_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    to_list_array,
)
from tallyweek.llm.documents import (
    DOCUMENT_KEY,
    document_key_columns,
    exclude_documents,
)
from tallyweek.llm.inverted_index import BlockMaxIndex
from tallyweek.llm.tasks import Columns, map_batches, text_chunks, to_utf8_bytes
from tallyweek.llm.text import TokenizedTexts, hash_ngrams, tokenize_words
from tallyweek.storage.workspace import materialize, materialize_steps

# Standard BM25 parameters: term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75
SHARD_WORDS = 1_000_000
_LEAK_FIELDS = ("item_id", "score", "question_overlap", "answer_overlap")
_MATCH_SCHEMA = "id long, tag long, item_id long, score double, question_overlap double, answer_overlap double"


@dataclass(frozen=True)
class LeakConfig:
    """Retrieval settings and thresholds for leak detection.

    Items are indexed in pieces of at most ``stride`` words. Documents are split into passages of ``2 * stride`` words
    starting every ``stride`` words, so any piece in a document is fully contained in one passage. A passage retrieves
    every piece for which its BM25 score, normalized by the piece's score against itself, is at least ``min_score``.

    An item's word is *matched* if it is part of an n-gram of ``gram`` words that also occurs in the document. The item
    has leaked if at least ``min_question_overlap`` of its question or ``min_item_overlap`` of all its words are matched,
    and the matches cover at least ``min_words`` words or the whole item. Items shorter than ``gram`` words are skipped
    because they could match by chance.

    Regardless of score and overlap, an item has also leaked if it shares ``long_run`` consecutive words with the document.
    """

    stride: int = 64
    min_score: float = 0.4
    gram: int = 4
    min_question_overlap: float = 0.7
    min_item_overlap: float = 0.5
    min_words: int = 8
    long_run: int = 13


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    config: LeakConfig = LeakConfig(),
    *,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Flag documents (``doc_id, text``) that contain benchmark items (``item_id, question, answer``).

    Returns ``doc_id, contaminated, leaks`` for each document. ``leaks`` lists ``item_id, score, question_overlap,
    answer_overlap`` for every leaked item; the overlap of an empty part is null. Matching ignores case and punctuation.

    Null texts, questions and answers are treated as empty. IDs are passed through and may be null or duplicated; a
    duplicate item is listed once. Other columns are ignored. The index is broadcast in shards of about ``shard_words``
    words, and the documents are scanned once per shard. Shard size does not affect the result.
    """
    leaks = _leaks_by_document(documents, items, config, shard_words)
    joined_df = documents.select("doc_id", *document_key_columns()).join(
        leaks, DOCUMENT_KEY, "left"
    )
    contaminated = col("leaks").isNotNull().alias("contaminated")
    return joined_df.select(
        "doc_id", contaminated, coalesce("leaks", array()).alias("leaks")
    )


def drop_contaminated(
    documents: DataFrame, items: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Drop the documents that ``find_leaks`` flags as contaminated, preserving all columns."""
    return exclude_documents(
        documents, _leaks_by_document(documents, items, config, SHARD_WORDS)
    )


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split ``item_id, text`` into ``item_id, question, answer``.

    If the text has multiple sentences or lines, the last one is the answer.
    """
    answer = regexp_extract("text", r"(?s)^.*\S(?:[.?!]\s+|\s*\n\s*)(\S.*)$", 1)
    question = left("text", length("text") - length(answer))
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def _leaks_by_document(
    documents: DataFrame, items: DataFrame, config: LeakConfig, shard_words: int
) -> DataFrame:
    spark = documents.sparkSession
    texts = documents.select(*document_key_columns(), to_utf8_bytes("text"))

    def search_shards() -> DataFrame:
        shard_matches = []
        for shard in _build_index_shards(items, config, shard_words):
            broadcast_index = spark.sparkContext.broadcast(shard)
            shard_matches.append(
                materialize(
                    map_batches(
                        texts, partial(_search_index, broadcast_index), _MATCH_SCHEMA
                    ),
                    "matches",
                )
            )
            broadcast_index.destroy()
        matches_by_document = reduce(DataFrame.union, shard_matches).groupBy(
            DOCUMENT_KEY
        )
        return matches_by_document.agg(
            sort_array(collect_set(struct(*_LEAK_FIELDS))).alias("leaks")
        )

    return materialize_steps(spark, search_shards, "leaks")


class _ItemIndex:
    """BM25 index and long n-gram lookup table for one shard of items, using statistics from all shards."""

    def __init__(
        self,
        items: pa.Table,
        terms: pa.Table,
        item_count: int,
        mean_length: float,
        config: LeakConfig,
    ) -> None:
        self._rules = config
        self._item_ids = items["item_id"].to_pylist()
        self._asked = items["asked"].to_numpy()
        lengths, words = from_list_array(items["words"])
        self._words = words.view(np.uint64)
        self._offsets = lengths_to_offsets(lengths)

        # Also index a question on its own if it is less than half of its item, so it can be found without the answer.
        standalone_questions = np.flatnonzero(
            (2 * self._asked < lengths) & (self._asked >= config.min_words)
        )
        span_items = np.append(np.arange(len(lengths)), standalone_questions)
        span_lengths = np.append(lengths, self._asked[standalone_questions])
        piece_counts = -(-span_lengths // config.stride)
        self._piece_items = np.repeat(span_items, piece_counts)
        span_lengths = np.repeat(span_lengths, piece_counts)
        piece_lengths = np.minimum(span_lengths, config.stride)
        piece_starts = self._offsets[self._piece_items] + np.minimum(
            concat_ranges(0, piece_counts) * config.stride, span_lengths - piece_lengths
        )

        term_hashes = terms["term"].to_numpy().view(np.uint64)
        self._terms = HashIndex(np.sort(term_hashes))
        doc_freqs = terms["count"].to_numpy()[np.argsort(term_hashes)]
        term_indices = self._terms.find(
            self._words[concat_ranges(piece_starts, piece_lengths)]
        )
        term_freqs = Sparse.counting(
            lengths_to_segment_ids(piece_lengths),
            term_indices,
            len(piece_lengths),
            len(term_hashes),
        )
        idf = np.log1p((item_count - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = _K1 * (1 - _B + _B * piece_lengths / mean_length)
        weights = (
            idf[term_freqs.columns]
            * term_freqs.values
            * (_K1 + 1)
            / (term_freqs.values + length_norm[term_freqs.rows])
        )
        self._pieces = term_freqs.with_values(
            weights / term_freqs.row_sums(weights)[term_freqs.rows]
        )
        self._index = BlockMaxIndex(self._pieces, block=4)

        ngrams, ngram_items = _runs(
            self._words, lengths_to_segment_ids(lengths), config.long_run
        )
        unique_ngrams, ngram_indices = np.unique(ngrams, return_inverse=True)
        self._runs = HashIndex(unique_ngrams)
        self._run_items = Sparse.counting(
            ngram_indices, ngram_items, len(unique_ngrams), len(lengths)
        )

    def leaks(self, words: TokenizedTexts) -> Iterator[tuple]:
        """Yield the text index followed by the ``_LEAK_FIELDS`` values for each leak in a batch of texts."""
        passages, text_indices = self._passages(words)
        candidates = defaultdict(dict)
        for passage_idx, piece_idx, score in self._index.above(
            passages, self._rules.min_score
        ):
            scores = candidates[text_indices[passage_idx]]
            item_idx = self._piece_items[piece_idx]
            scores[item_idx] = max(scores.get(item_idx, 0), round(score, 9))
        verbatim_matches = self._quoted(words)
        for text_idx, item_idx in verbatim_matches:
            if item_idx not in candidates[text_idx]:
                candidates[text_idx][item_idx] = self._best_score(
                    passages.take(np.flatnonzero(text_indices == text_idx)), item_idx
                )
        for text_idx, scores in candidates.items():
            text_words = words.of_text(text_idx)
            text_ngrams = np.sort(hash_ngrams(text_words, self._rules.gram))
            for item_idx, score in scores.items():
                if len(text_ngrams) and (
                    overlaps := self._verify(
                        item_idx,
                        text_words,
                        text_ngrams,
                        (text_idx, item_idx) in verbatim_matches,
                    )
                ):
                    yield text_idx, self._item_ids[item_idx], score, *overlaps

    def _quoted(self, words: TokenizedTexts) -> set[tuple[int, int]]:
        """Return the (text index, item index) pairs that share an n-gram of ``long_run`` words."""
        ngrams, text_indices = _runs(words.hashes, words.owners, self._rules.long_run)
        ngram_indices = self._runs.find(ngrams)
        matched_items = self._run_items.take(ngram_indices[ngram_indices >= 0])
        return set(
            zip(
                text_indices[ngram_indices >= 0][matched_items.rows].tolist(),
                matched_items.columns.tolist(),
            )
        )

    def _best_score(self, passages: Sparse, item_idx: int) -> float:
        pieces = self._pieces.take(np.flatnonzero(self._piece_items == item_idx))
        return round(float(passages.times(pieces.transposed()).max()), 9)

    def _passages(self, words: TokenizedTexts) -> tuple[Sparse, np.ndarray]:
        """Return a binary passage-term matrix over the indexed terms, and the text index of each passage."""
        passage_counts = np.maximum(-(-words.counts // self._rules.stride) - 1, 1)
        term_indices = self._terms.find(words.hashes)
        indexed_positions = np.flatnonzero(term_indices >= 0)
        text_indices = words.owners[indexed_positions]
        stride_indices = (
            indexed_positions - words.offsets[text_indices]
        ) // self._rules.stride
        passage_offsets = lengths_to_offsets(passage_counts)[text_indices]
        rows = np.append(
            passage_offsets + np.maximum(stride_indices - 1, 0),
            passage_offsets
            + np.minimum(stride_indices, passage_counts[text_indices] - 1),
        )
        passages = Sparse.counting(
            rows,
            np.tile(term_indices[indexed_positions], 2),
            int(passage_counts.sum()),
            len(self._terms),
        )
        return passages.with_values(
            np.ones(len(passages.columns))
        ), lengths_to_segment_ids(passage_counts)

    def _verify(
        self,
        item_idx: int,
        text_words: np.ndarray,
        text_ngrams: np.ndarray,
        has_verbatim_match: bool,
    ) -> tuple[float | None, float | None] | None:
        """Return the question and answer overlap ratios if the candidate is a leak, otherwise ``None``."""
        config = self._rules
        item_words = self._words[self._offsets[item_idx] : self._offsets[item_idx + 1]]
        question_length = self._asked[item_idx]
        item_ngrams = hash_ngrams(item_words, config.gram)
        match_mask = (
            np.convolve(
                text_ngrams.take(np.searchsorted(text_ngrams, item_ngrams), mode="clip")
                == item_ngrams,
                np.ones(config.gram),
            )
            > 0
        )
        question_mask, answer_mask = (
            match_mask[:question_length],
            match_mask[question_length:],
        )
        if 0 < len(answer_mask) < config.gram:
            answer_mask |= hash_ngrams(item_words[question_length:], len(answer_mask))[
                0
            ] in hash_ngrams(text_words, len(answer_mask))
        overlaps = tuple(
            float(mask.mean()) if len(mask) else None
            for mask in (question_mask, answer_mask)
        )
        meets_threshold = (
            overlaps[0] or 0
        ) >= config.min_question_overlap or match_mask.mean() >= config.min_item_overlap
        return (
            overlaps
            if has_verbatim_match
            or (
                meets_threshold
                and match_mask.sum() >= min(config.min_words, len(item_words))
            )
            else None
        )


def _runs(
    hashes: np.ndarray, segment_ids: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and segment ID of every n-gram that does not cross a segment boundary."""
    ngrams = hash_ngrams(hashes, ngram_size)
    valid_starts = np.flatnonzero(
        segment_ids[: len(ngrams)] == segment_ids[ngram_size - 1 :]
    )
    return ngrams[valid_starts], segment_ids[valid_starts]


def _build_index_shards(
    items: DataFrame, config: LeakConfig, shard_words: int
) -> Iterator[_ItemIndex]:
    encoded_items = items.select(
        col("item_id").cast("long"), to_utf8_bytes("question"), to_utf8_bytes("answer")
    )
    encoded_items = encoded_items.withColumn(
        "text", concat("question", lit(b" "), "answer")
    )
    hashed_items = map_batches(
        encoded_items, _hash_items, "item_id long, asked long, words array<long>"
    )
    hashed_items = materialize(
        hashed_items.filter(size("words") >= config.gram), "items"
    )
    item_count, total_words, mean_length = hashed_items.agg(
        count("*"), F.sum(size("words")), avg(least(size("words"), lit(config.stride)))
    ).first()

    term = explode(array_distinct("words")).alias("term")
    doc_freqs = materialize(
        hashed_items.select(term).groupBy("term").count(), "item-terms"
    )
    num_shards = -(-(total_words or 1) // shard_words)
    for shard_idx in range(num_shards):
        shard = hashed_items.filter(
            pmod(xxhash64("item_id", "words"), lit(num_shards)) == shard_idx
        )
        terms = doc_freqs.join(shard.select(term), "term", "left_semi")
        yield _ItemIndex(
            shard.toArrow(), terms.toArrow(), item_count, mean_length or 1, config
        )


def _hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Tokenize each item into word hashes (``words``) and count the leading question words (``asked``)."""
    for chunk, texts in text_chunks(batches):
        words = tokenize_words(texts)
        question_lengths = tokenize_words(chunk["question"].to_pylist()).counts
        hashes = to_list_array(words.counts, words.hashes.view(np.int64))
        yield {"item_id": chunk["item_id"], "asked": question_lengths, "words": hashes}


def _search_index(
    index: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk, texts in text_chunks(batches):
        if leaks := list(index.value.leaks(tokenize_words(texts))):
            row_indices, *fields = zip(*leaks)
            yield {
                name: chunk[name].take(list(row_indices)) for name in DOCUMENT_KEY
            } | dict(zip(_LEAK_FIELDS, fields))
