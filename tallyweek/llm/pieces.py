"""SentencePiece encoding (batched Viterbi search) and decoding."""

import itertools
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyweek.llm.arrays import (
    run_start_mask,
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    slices,
    stable_argsort,
    to_list_array,
)
from tallyweek.llm.piece_model import PieceModel
from tallyweek.llm.tasks import Columns, map_batches, map_texts
from tallyweek.llm.text import HASH_BASE, Texts

# Words are deduplicated per chunk before the search, so larger chunks save work but use more memory.
_CHUNK_BYTES = 1 << 20
_BATCH_CHARACTERS = 1 << 16
# Words are batched by length, and longer words are too rare to benefit from batching.
_MAX_BATCHED_WORD_LENGTH = 64
_REPLACE_BAD_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD)


def encode(
    documents: DataFrame, model: PieceModel, *, verify: bool = False
) -> DataFrame:
    """Tokenize each ``doc_id, text`` row into ``doc_id, token_ids``, without BOS or EOS tokens.

    With ``verify``, a ``round_trip`` column reports whether decoding reproduces the text. It does unless the model
    normalises or cannot represent the text, or the text contains malformed UTF-8 or the whitespace marker U+2581.

    Null text is treated as empty and yields no tokens. Ties between segmentations go to the longer final piece.
    Document ids are passed through and may be null or duplicated. Other columns are ignored.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def encode_chunk(texts: list[bytes]) -> Columns:
        counts, ids = encode_texts(
            broadcast_model.value, [text.decode(errors="replace") for text in texts]
        )
        columns = {"token_ids": to_list_array(counts, ids)}
        if verify:
            decoded_texts = decode_ids(broadcast_model.value, counts, ids)
            columns["round_trip"] = [
                decoded.encode() == text for decoded, text in zip(decoded_texts, texts)
            ]
        return columns

    schema = "token_ids array<int>" + ", round_trip boolean" * verify
    return map_texts(
        documents.select("doc_id", "text"), encode_chunk, schema, _CHUNK_BYTES
    )


def decode(tokens: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each ``doc_id, token_ids`` row into ``doc_id, text``.

    A null list is treated as empty. Control tokens produce no text, null or out-of-range ids decode as the unknown
    piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    broadcast_model = tokens.sparkSession.sparkContext.broadcast(model)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        counts, ids = from_list_array(batch["token_ids"])
        ids = np.where(
            (ids >= 0) & (ids < len(broadcast_model.value.lengths)),
            ids,
            broadcast_model.value.unknown,
        ).astype(np.int32)
        return {
            "doc_id": batch["doc_id"],
            "text": decode_ids(broadcast_model.value, counts, ids),
        }

    input_df = tokens.select(col("doc_id").cast("long"), "token_ids")
    return map_batches(
        input_df, lambda batches: map(decode_batch, batches), "doc_id long, text string"
    )


def encode_texts(model: PieceModel, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text token counts and flattened token ids. A *word* ends at any boundary that no piece can span."""
    characters = Texts.of_strings([model.normalizer.normalize(text) for text in texts])
    is_boundary = np.append(True, ~model.may_join(characters.symbols))
    is_boundary[characters.offsets[:-1]] = is_boundary[characters.offsets[1:] - 1] = (
        True
    )
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.delete(
        np.arange(len(boundaries)),
        np.searchsorted(boundaries, characters.offsets[1:] - 1),
    )
    starts = boundaries[word_indices]
    ends = boundaries[word_indices + 1]

    hashes = characters.hashes(starts, ends)
    order = np.argsort(hashes)
    is_first = run_start_mask(hashes[order])
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    token_starts, counts, ids = _encode_words(
        model,
        characters.symbols,
        starts[order[is_first]],
        (ends - starts)[order[is_first]],
    )

    ids = ids.take(concat_ranges(token_starts[inverse], counts[inverse]))
    bounds = lengths_to_offsets(counts[inverse])[
        np.searchsorted(starts, characters.offsets)
    ]
    if not len(model.byte_ids):
        keep_mask = (ids != model.unknown) | run_start_mask(ids)
        keep_mask[bounds[bounds < len(ids)]] = True
        ids = ids[keep_mask]
        bounds = lengths_to_offsets(keep_mask)[bounds]
    return np.diff(bounds), ids


def decode_ids(model: PieceModel, counts: np.ndarray, ids: np.ndarray) -> list[str]:
    """Decode flattened token ids into texts, where ``counts`` gives the number of tokens per text."""
    texts, offsets = [], lengths_to_offsets(counts)
    for batch in slices(counts, _BATCH_CHARACTERS):
        batch_ids, bounds = ids[
            offsets[batch.start] : offsets[batch.stop]
        ], lengths_to_offsets(counts[batch])
        starts = model.surface_offsets.take(batch_ids)
        sizes = model.surface_offsets.take(batch_ids + 1) - starts
        non_empty = np.append(np.flatnonzero(sizes), len(batch_ids))
        leading = non_empty[np.searchsorted(non_empty, bounds[:-1])]
        leading = leading[leading < bounds[1:]]
        starts[leading] += model.has_added_space[batch_ids[leading]]
        sizes[leading] -= model.has_added_space[batch_ids[leading]]
        content = model.surfaces.take(concat_ranges(starts, sizes)).tobytes()
        texts += [
            _decode_utf8(content[start:end])
            for start, end in itertools.pairwise(
                lengths_to_offsets(sizes)[bounds].tolist()
            )
        ]
    return texts


def _encode_words(
    model: PieceModel, characters: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's token offset and token count, along with the flattened token ids."""
    order = stable_argsort(lengths)
    lengths, offsets = lengths[order], lengths_to_offsets(lengths[order])
    code_points = characters.take(concat_ranges(starts[order], lengths))
    piece_at_end = np.empty(len(code_points), np.int32)
    for group_start, group_end in itertools.pairwise(
        [*np.flatnonzero(run_start_mask(lengths)).tolist(), len(lengths)]
    ):
        length = int(lengths[group_start])
        batch_size = (
            _BATCH_CHARACTERS // length if length <= _MAX_BATCHED_WORD_LENGTH else 1
        )
        for batch_start in range(group_start, group_end, batch_size):
            batch = slice(
                offsets[batch_start], offsets[min(batch_start + batch_size, group_end)]
            )
            search = (
                _viterbi_batch
                if length <= _MAX_BATCHED_WORD_LENGTH
                else _viterbi_single
            )
            piece_at_end[batch] = search(
                model, code_points[batch].reshape(-1, length)
            ).ravel()

    tokens_per_char = (piece_at_end >= 0).astype(np.int64)
    unknown = (
        np.flatnonzero(piece_at_end == model.unknown)
        if len(model.byte_ids)
        else np.zeros(0, np.int64)
    )
    tokens_per_char[unknown] += np.searchsorted(
        [0x80, 0x800, 0x10000], code_points[unknown], "right"
    )
    ids = np.repeat(piece_at_end, tokens_per_char)
    token_offsets = lengths_to_offsets(tokens_per_char)
    fallback_bytes = code_points[unknown].tobytes().decode("utf-32-le").encode()
    ids[concat_ranges(token_offsets[unknown], tokens_per_char[unknown])] = (
        model.byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
    )

    token_starts = np.empty_like(order)
    counts = np.empty_like(order)
    token_starts[order], counts[order] = token_offsets[offsets[:-1]], np.diff(
        token_offsets[offsets]
    )
    return token_starts, counts, ids


def _viterbi_batch(model: PieceModel, words: np.ndarray) -> np.ndarray:
    """Run Viterbi on equal-length words, returning the best path's piece id ending at each character, or -1."""
    num_words, length = words.shape
    symbols = words.T + np.uint64(1)
    word_indices = np.arange(num_words)
    hashes = np.zeros((length, num_words), np.uint64)
    best_scores = np.zeros((length + 1, num_words))
    best_pieces = np.full((length + 1, num_words), model.unknown, np.int32)
    for end in range(1, length + 1):
        starts = slice(max(end - model.longest, 0), end)
        hashes[starts] += symbols[end - 1]
        hashes[starts] *= HASH_BASE
        pieces = model.find(hashes[starts])
        pieces[-1, pieces[-1] < 0] = model.unknown
        path_scores = best_scores[starts] + model.scores.take(pieces)
        if model.merges:
            candidates = np.flatnonzero(path_scores > -np.inf)
            path_scores.put(
                candidates[
                    ~model.merges.allows(
                        best_pieces[starts].take(candidates), pieces.take(candidates)
                    )
                ],
                -np.inf,
            )
        best_indices = path_scores.argmax(axis=0) * num_words + word_indices
        best_scores[end], best_pieces[end] = path_scores.take(
            best_indices
        ), pieces.take(best_indices)

    piece_at_end = np.full((num_words, length), -1, np.int32)
    ends = np.full(num_words, length)
    while len(word_indices):
        piece_at_end[word_indices, ends - 1] = pieces = best_pieces[ends, word_indices]
        ends = ends - model.lengths[pieces]
        word_indices = word_indices[ends > 0]
        ends = ends[ends > 0]
    return piece_at_end


def _viterbi_single(model: PieceModel, letters: np.ndarray) -> np.ndarray:
    """Run Viterbi on one long word in plain Python, since per-character array operations would only add overhead."""
    word = letters.tobytes().decode("utf-32-le")
    allows_pair = lru_cache(1 << 16)(model.merges.allows_pair) if model.merges else None
    scores = model.scores
    best_scores = [0.0]
    backpointers = [0]
    for end in range(1, len(word) + 1):
        best_score = (
            -np.inf
            if word[end - 1] in model.ids
            else best_scores[-1] + scores[model.unknown]
        )
        best_start = end - 1
        for start in range(max(end - model.longest, 0), end):
            if (piece := model.ids.get(word[start:end])) is not None and (
                path_score := best_scores[start] + scores[piece]
            ) > best_score:
                prev_piece = word[backpointers[start] : start]
                if (
                    not allows_pair
                    or prev_piece not in model.ids
                    or allows_pair(prev_piece, word[start:end])
                ):
                    best_score, best_start = path_score, start
        best_scores.append(best_score)
        backpointers.append(best_start)

    piece_at_end = np.full(len(word), -1, np.int32)
    end = len(word)
    while end:
        piece_at_end[end - 1], end = (
            model.ids.get(word[backpointers[end] : end], model.unknown),
            backpointers[end],
        )
    return piece_at_end


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(_REPLACE_BAD_BYTES)
