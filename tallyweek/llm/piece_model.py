"""Load a SentencePiece model into arrays for batched Viterbi search.

A unigram model selects the segmentation with the highest total score. BPE scores only rank merges, so maximising
their sum does not reproduce the tokenisation used in training. However, a sequence of pieces is a valid BPE encoding
if and only if every adjacent pair is the BPE encoding of its own text (Berglund and van der Merwe, 2023). The same
search therefore handles both model types: for BPE, pieces score zero and only valid pairs may be adjacent.
"""

import os
import struct
from collections import defaultdict
from functools import cached_property, lru_cache

import numpy as np
import sentencepiece
from pyspark.sql import SparkSession

from tallyweek.llm.arrays import HashIndex, lengths_to_offsets
from tallyweek.llm.text import HASH_BASE, Texts, powers
from tallyweek.storage.filesystem import Location

SPACE = "▁"
# Enum values for piece and model types, and the unknown-character penalty relative to the lowest piece score.
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
_UNKNOWN_PENALTY = 10
# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, respectively.
_PIECES, _TRAINER, _RULES = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_METHOD, _SPACE_AS_SUFFIX, _UNKNOWN_SURFACE = 3, 24, 44
_ADDS_SPACE, _SQUEEZES_SPACES = 3, 4
_TABLE_BITS = 21


def load_model(
    spark: SparkSession, name: str, directory: str | None = None
) -> "PieceModel":
    """Load a ``.model`` file from a URL or a directory on the submitting machine, defaulting to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ["TOKENIZER_DIR"]
    url = directory if ":/" in directory else f"file://{os.path.abspath(directory)}"
    return _parse_model((Location(spark, url) / name).read_bytes())


@lru_cache(maxsize=2)
def _parse_model(content: bytes) -> "PieceModel":
    return PieceModel(content)


class PieceModel:
    """A unigram or BPE model with its own normalisation rules. User-defined and unused pieces are not supported."""

    def __init__(self, content: bytes) -> None:
        self.normalizer = sentencepiece.SentencePieceProcessor(model_proto=content)
        model = _parse_protobuf_fields(content)
        entries = [_parse_protobuf_fields(entry) for entry in model[_PIECES]]
        trainer_spec = _parse_protobuf_fields(*model[_TRAINER])
        normalizer_spec = _parse_protobuf_fields(*model[_RULES])
        pieces = [entry[_TEXT][0].decode() for entry in entries]
        scores = np.array(
            [
                struct.unpack("<f", *entry.get(_SCORE, [bytes(4)]))[0]
                for entry in entries
            ]
        )
        piece_types = np.array([entry.get(_KIND, [_NORMAL])[0] for entry in entries])
        (model_type,), (space_as_suffix,) = trainer_spec.get(
            _METHOD, [_UNIGRAM]
        ), trainer_spec.get(_SPACE_AS_SUFFIX, [0])
        if (
            model_type not in (_UNIGRAM, _BPE)
            or space_as_suffix
            or not set(piece_types) <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
        ):
            raise ValueError(
                "only unigram and BPE models with leading spaces and ordinary pieces are supported"
            )

        self.ids = {
            pieces[piece_id]: piece_id
            for piece_id in np.flatnonzero(piece_types == _NORMAL).tolist()
        }
        self.unknown, self.longest = int(np.argmax(piece_types == _UNKNOWN)), max(
            map(len, self.ids)
        )
        self.byte_ids = np.array(
            sorted(np.flatnonzero(piece_types == _BYTE), key=pieces.__getitem__),
            np.int32,
        )
        self.lengths = np.where(piece_types == _NORMAL, list(map(len, pieces)), 1)
        self.hashes = np.array([_hash_piece(piece) for piece in pieces], np.uint64)
        ids_by_hash = np.array(
            sorted(self.ids.values(), key=self.hashes.__getitem__), np.int32
        )
        self._keys = HashIndex(self.hashes[ids_by_hash])
        self._ids_by_key = np.append(ids_by_hash, np.int32(-1))

        piece_texts = Texts.of_strings(list(self.ids))
        in_piece = np.ones(len(piece_texts.symbols), bool)
        in_piece[piece_texts.offsets[1:] - 1] = False
        self._joinable = np.zeros(1 << _TABLE_BITS, bool)
        self._joinable[
            _hash_character_pairs(piece_texts.symbols)[in_piece[:-1] & in_piece[1:]]
        ] = True

        self.merges = BpeMerges(self, scores) if model_type == _BPE else None
        self.scores = np.append(
            np.where(self.merges.reachable, 0, -np.inf) if self.merges else scores,
            -np.inf,
        )
        self.scores[self.unknown] = (
            0
            if self.merges
            else scores[piece_types == _NORMAL].min() - _UNKNOWN_PENALTY
        )

        (unknown_surface,) = trainer_spec.get(_UNKNOWN_SURFACE, [" ⁇ ".encode()])
        surfaces = [
            _decode_piece(piece, piece_type, unknown_surface)
            for piece, piece_type in zip(pieces, piece_types)
        ]
        self.surfaces = np.frombuffer(b"".join(surfaces), np.uint8)
        self.surface_offsets = lengths_to_offsets(list(map(len, surfaces)))
        strips_leading_space = (
            normalizer_spec.get(_ADDS_SPACE, [1])[0]
            or normalizer_spec.get(_SQUEEZES_SPACES, [1])[0]
        )
        self.has_added_space = np.array(
            [bool(strips_leading_space) and piece.startswith(SPACE) for piece in pieces]
        )

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the piece id for each hash, or -1 if not found."""
        return self._ids_by_key.take(self._keys.find(hashes.ravel())).reshape(
            hashes.shape
        )

    def may_join(self, characters: np.ndarray) -> np.ndarray:
        """Return a mask over adjacent character pairs, where false means that no piece contains the pair."""
        return self._joinable.take(_hash_character_pairs(characters))


class BpeMerges:
    """The BPE merge sequence of each piece, used to determine which pieces can be adjacent."""

    def __init__(self, model: PieceModel, scores: np.ndarray) -> None:
        if not set("".join(model.ids)) <= model.ids.keys():
            raise ValueError("every character of a BPE model's pieces must be a piece")
        self._model = model
        self._scores = np.append(scores, -np.inf)
        self._by_piece = {
            piece: float(scores[piece_id]) for piece, piece_id in model.ids.items()
        }
        shape = len(scores), model.longest
        self.reachable = np.zeros(len(scores), bool)
        # Indexed by piece and step: the score of the next merge, and the first and last parts before that merge.
        self._next = np.full(shape, -np.inf)
        self._first = np.zeros(shape, np.int32)
        self._last = np.zeros(shape, np.int32)
        for piece, piece_id in model.ids.items():
            steps = self._steps(piece)
            self.reachable[piece_id] = steps[-1][1] == piece
            rows = [
                (score, model.ids[first], model.ids[last])
                for score, first, last in steps
            ]
            for table, values in zip((self._next, self._first, self._last), zip(*rows)):
                table[piece_id, : len(values)] = values

    def allows_pair(self, left: str, right: str) -> bool:
        return self._steps(left + right)[-1][1:] == (left, right)

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Evaluate ``allows_pair`` over arrays of piece ids, caching recent results."""
        vocab_size = len(self.reachable)
        pair_keys = left.astype(np.int64) * vocab_size + right
        slots = (pair_keys.view(np.uint64) * HASH_BASE >> (64 - _TABLE_BITS)).view(
            np.int64
        )
        cache_entries = self._remembered.take(slots)
        if len(misses := np.flatnonzero(cache_entries >> 1 != pair_keys)):
            uncached_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            new_entries = 2 * uncached_keys + self._replay(
                *divmod(uncached_keys, vocab_size)
            )
            cache_entries[misses] = self._remembered[slots[misses]] = new_entries[
                inverse
            ]
        return cache_entries & 1 == 1

    @cached_property
    def _remembered(self) -> np.ndarray:
        return np.full(1 << _TABLE_BITS, -1)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges, rejecting a pair if a merge across its boundary takes priority."""
        model = self._model
        allowed = np.ones(len(left), bool)
        active = np.flatnonzero((left != model.unknown) & (right != model.unknown))
        left = left[active] * model.longest
        right = right[active] * model.longest
        while len(active):
            left_tail = self._last.take(left)
            right_head = self._first.take(right)
            shift = powers(HASH_BASE, model.longest + 1)[model.lengths[right_head]]
            boundary_score = self._scores[
                model.find(model.hashes[left_tail] * shift + model.hashes[right_head])
            ]
            left_score = self._next.take(left)
            right_score = self._next.take(right)
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            allowed[active[crosses_boundary]] = False
            still_active = ~crosses_boundary & (
                np.maximum(left_score, right_score) > -np.inf
            )
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            active = active[still_active]
            left = left[still_active]
            right = right[still_active]
        return allowed

    def _steps(self, text: str) -> list[tuple[float, str, str]]:
        parts, steps = list(text), []
        while True:
            scores = [
                self._by_piece.get(left + right, -np.inf)
                for left, right in zip(parts, parts[1:])
            ]
            steps.append(
                (best_score := max(scores, default=-np.inf), parts[0], parts[-1])
            )
            if best_score == -np.inf:
                return steps
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]


def _hash_piece(piece: str) -> int:
    value = 0
    for character in piece:
        value = (value + ord(character) + 1) * HASH_BASE % 2**64
    return value


def _hash_character_pairs(characters: np.ndarray) -> np.ndarray:
    return (characters[:-1] * 0x01000193 + characters[1:]) * 0x9E3779B1 >> (
        32 - _TABLE_BITS
    )


def _decode_piece(piece: str, piece_type: int, unknown_surface: bytes) -> bytes:
    if piece_type == _BYTE:
        return bytes([int(piece[1:-1], 16)])
    return {_UNKNOWN: unknown_surface, _CONTROL: b""}.get(
        piece_type, piece.replace(SPACE, " ").encode()
    )


def _parse_protobuf_fields(message: bytes = b"") -> dict[int, list]:
    """Parse a protobuf message into lists of values by field number. Varints become integers; the rest stay bytes."""
    fields, offset = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal offset
        value, shift = 0, 0
        while True:
            value, shift, offset = (
                value | (message[offset] & 0x7F) << shift,
                shift + 7,
                offset + 1,
            )
            if message[offset - 1] < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields[field_number].append(message[offset : offset + size])
            offset += size
    return fields
