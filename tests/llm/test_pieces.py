"""Tests for encoding and decoding against the SentencePiece library."""

import random
import struct

import numpy as np
import pytest

from tallyweek.llm import pieces, queries
from tallyweek.llm.piece_model import PieceModel, load_model
from tests.llm.corpus import TextGenerator, make_documents_df, table
from tests.support import rows

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  a  b ",
    "\n\t\r\n",
    "\x00",
    "ｃ漢字🙂 é́",
    "<s> </s> <0x41>",
    " " * 333,
    "12345.6",
    "=" * 1001,
]


@pytest.fixture(scope="module")
def model(spark) -> PieceModel:
    return load_model(spark, queries.PIECE_MODEL)


def assert_agrees_with_library(model: PieceModel, texts: list[str]) -> None:
    counts, ids = pieces.encode_texts(model, texts)
    expected = model.normalizer.encode(texts, num_threads=1)
    assert [
        tokens.tolist() for tokens in np.split(ids, np.cumsum(counts)[:-1])
    ] == expected
    assert pieces.decode_ids(model, counts, ids) == [
        model.normalizer.decode(tokens) for tokens in expected
    ]


def make_unigram_model(piece_scores: dict[str, float], kind: int = 1) -> bytes:
    """Serialize a synthetic unigram model whose only normalization is collapsing extra spaces."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(piece: str, score: float, kind: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, kind]),
        )

    encoded_pieces = b"".join(
        encode_piece(piece, score, kind) for piece, score in piece_scores.items()
    )
    return (
        encode_piece("<unk>", 0, 2)
        + encoded_pieces
        + encode_field(3, encode_field(1, b"identity"))
    )


def test_bpe_model_matches_sentencepiece(model):
    rng = random.Random(1)
    vocabulary = [piece.replace("▁", " ") for piece in model.ids]
    texts = [
        "".join(rng.choices(vocabulary, k=rng.randint(1, 30))) for _ in range(3000)
    ]
    for alphabet in ("ab", "e ", "-=*/ ", "thein", "aeiostn"):
        texts += [
            "".join(rng.choices(alphabet, k=rng.randint(1, 150))) for _ in range(200)
        ]
    assert_agrees_with_library(model, [*EDGE_CASE_TEXTS, "a▁b", *texts, *vocabulary])


def test_unigram_model_matches_sentencepiece():
    rng = random.Random(2)
    vocabulary = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abcd", k=rng.randint(1, 4)))
        for _ in range(150)
    }
    scores = {
        piece: -rng.randint(1, 4096) / 256 for piece in sorted(vocabulary | {"▁", "ax"})
    }
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(200)))
        for alphabet in ["abcd  xé", "abcd"] * 200
    ]
    assert_agrees_with_library(
        PieceModel(make_unigram_model(scores)), [*EDGE_CASE_TEXTS, *texts]
    )


def test_rejects_model_with_user_defined_pieces():
    with pytest.raises(ValueError, match="supported"):
        PieceModel(make_unigram_model({"a": 0}, kind=4))


def test_edge_case_documents_round_trip(spark, model):
    records = [
        *enumerate([*EDGE_CASE_TEXTS, "x" * 100_000, TextGenerator(1).text(100_000)]),
        (1, " "),
        (None, "no id"),
    ]
    tokens_df = pieces.encode(
        make_documents_df(spark, [*records, (50, None), (51, "a▁b")]),
        model,
        verify=True,
    )
    assert rows(tokens_df.filter("not round_trip"), "doc_id") == [(51,)]
    assert sorted(pieces.decode(tokens_df, model).collect(), key=str) == sorted(
        make_documents_df(spark, [*records, (50, ""), (51, "a b")])
        .select("doc_id", "text")
        .collect(),
        key=str,
    )


def test_decodes_null_special_and_invalid_token_ids(spark, model):
    letter_id = model.ids["▁a"]
    lead_byte_id = int(model.byte_ids[0xC3])
    records = [
        (1, None),
        (2, [1, letter_id, letter_id, 2]),
        (3, [letter_id, lead_byte_id]),
        (4, [-1, None, 10**6]),
    ]
    decoded_df = pieces.decode(
        table(spark, "doc_id long, token_ids array<int>", records), model
    )
    assert rows(decoded_df) == [(1, ""), (2, "a a"), (3, "a�"), (4, " ⁇ " * 3)]


def test_empty_tables_and_texts(spark, model):
    assert (
        pieces.decode(
            pieces.encode(make_documents_df(spark, []), model), model
        ).collect()
        == []
    )
    assert rows(
        pieces.encode(make_documents_df(spark, [(1, None)]), model, verify=True)
    ) == [(1, [], True)]


def test_query_matches_reference_on_sample_data(spark, sample_dir, model):
    records = rows(queries.read(spark, sample_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, ids := model.normalizer.encode(text), len(ids), True)
        for doc_id, text in records
    ]
    assert rows(queries.piece_tokens(spark, sample_dir)) == expected
