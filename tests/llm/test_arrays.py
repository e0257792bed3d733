"""Tests for the array helpers against naive reference implementations."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweek.llm.arrays import HashIndex, Sparse, radix_argsort, slices
from tallyweek.llm.inverted_index import BlockMaxIndex
from tallyweek.llm.text import Texts, tokenize_words


def random_matrix(seed: int, num_rows: int, num_cols: int) -> Sparse:
    """Build a sparse matrix with a few dense columns and small integer weights that produce tied scores."""
    rng = np.random.default_rng(seed)
    rows = rng.integers(0, max(num_rows, 1), num_rows * 8)
    return Sparse.counting(
        rows, (num_cols ** rng.random(len(rows))).astype(int), num_rows, num_cols
    )


@given(st.sets(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 2**64 - 1)))
@settings(deadline=None, database=None)
def test_hash_index_matches_linear_search(keys, extra_probes):
    keys, probes = sorted(keys), [*keys, *extra_probes, 0, 2**64 - 1]
    indices = HashIndex(np.array(keys, np.uint64)).find(np.array(probes, np.uint64))
    assert indices.tolist() == [
        keys.index(probe) if probe in keys else -1 for probe in probes
    ]


@pytest.mark.parametrize(
    "kind, bits",
    [(np.int32, 0), (np.int32, 8), (np.int32, 16), (np.int32, 29), (np.int64, 50)],
)
@pytest.mark.parametrize("count", [0, 1, 3000])
def test_radix_argsort_matches_stable_sort(kind, bits, count):
    rng = np.random.default_rng(bits)
    keys = 70_000 + rng.choice(
        [0, 1 << bits, *rng.integers(0, 1 << bits, 200)], count
    ).astype(kind)
    assert radix_argsort(keys).tolist() == sorted(range(count), key=keys.__getitem__)


@given(st.lists(st.text("aBÉé1 ,’\n\x00", max_size=30), max_size=5))
@settings(deadline=None, database=None)
def test_word_hashes_match_iff_words_match_ignoring_case(texts):
    expected = [re.findall(r"\w+", text.lower()) for text in texts]
    words = tokenize_words([text.encode() for text in texts])
    assert words.counts.tolist() == list(map(len, expected))
    all_words = sum(expected, [])
    assert (
        len(set(all_words))
        == len(set(words.hashes))
        == len(set(zip(all_words, words.hashes)))
    )


def test_each_ideograph_is_a_separate_token():
    assert tokenize_words(["ab漢字cd".encode(), b"\xff"]).counts.tolist() == [4, 0]


def test_thue_morse_strings_have_distinct_hashes():
    thue_morse = bytes(b"ab"[i.bit_count() % 2] for i in range(2048))
    texts = Texts.of_bytes(
        [thue_morse, thue_morse.translate(bytes.maketrans(b"ab", b"ba"))]
    )
    assert len(set(texts.hashes(texts.offsets[:-1], texts.offsets[1:] - 1))) == 2


def test_slices_respect_size_limit_except_for_oversized_elements():
    assert list(slices(np.array([2, 3, 9, 1, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


@pytest.mark.parametrize("height", [0, 1, 300])
def test_sparse_product_matches_dense_product(height):
    left = random_matrix(1, height, 500)
    right = random_matrix(2, 200, 500)
    assert np.array_equal(
        left.times(right.transposed()), left.dense() @ right.dense().T
    )


@pytest.mark.parametrize("block", [1, 4, 64])
@pytest.mark.parametrize("size", [0, 3, 250])
def test_threshold_and_top_k_searches_match_brute_force(size, block):
    entries = random_matrix(3, size, 300)
    queries = random_matrix(4, 120, 300)
    index = BlockMaxIndex(entries, block)
    scores = queries.dense() @ entries.dense().T
    for threshold in (1, 4, 9):
        expected = [
            (*cell, scores[cell]) for cell in zip(*np.nonzero(scores >= threshold))
        ]
        assert sorted(index.above(queries, threshold)) == expected

    for row, top_ids, top_scores in zip(scores, *index.best(queries, 5)):
        expected_ids = [
            entry for entry in np.argsort(-row, kind="stable")[:5] if row[entry]
        ]
        assert top_ids.tolist() == expected_ids + [-1] * (5 - len(expected_ids))
        assert top_scores[: len(expected_ids)].tolist() == row[expected_ids].tolist()
