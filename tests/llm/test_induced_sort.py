"""Tests for external suffix sorting against a naive in-memory sort."""

import os
import random

import numpy as np
import pytest

from tallyweek.llm import induced_sort
from tallyweek.llm.induced_sort import BlockedText, sort_suffixes
from tallyweek.llm.spill import Spill, SpillQueue


def assert_sorted(strings: list[list[int]], spill: Spill, batch_rows: int) -> None:
    symbols = [symbol for string in strings for symbol in [*string, 0]]
    text = BlockedText(
        spill, (np.array([*string, 0], np.int16) for string in strings), 257, batch_rows
    )
    result = [
        row
        for batch in sort_suffixes(text)
        for row in zip(*(column.tolist() for column in batch))
    ]

    assert sorted(position for position, _, _ in result) == [
        i for i, symbol in enumerate(symbols) if symbol
    ]
    suffixes = [
        symbols[position : symbols.index(0, position)] for position, _, _ in result
    ]
    assert suffixes == sorted(suffixes, reverse=True)
    lcps = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])),
        0,
    ]
    assert [(prev_lcp, next_lcp) for _, prev_lcp, next_lcp in result] == list(
        zip(lcps, lcps[1:])
    )[: len(result)]


@pytest.mark.parametrize("batch_rows", [1, 7, 64, 10_000])
@pytest.mark.parametrize("alphabet", [1, 2, 3, 30, 256])
def test_sorts_suffixes_of_random_strings(tmp_path, alphabet, batch_rows):
    rng = random.Random(alphabet * batch_rows)
    for _ in range(6):
        strings = [
            rng.choices(range(1, alphabet + 1), k=rng.randrange(60))
            for _ in range(rng.randrange(8))
        ]
        strings += [
            string[rng.randrange(len(string) + 1) :] * rng.randint(1, 3)
            for string in strings
        ]
        with Spill(tmp_path.as_uri(), 1 << 20) as spill:
            assert_sorted(strings, spill, batch_rows)


@pytest.mark.parametrize("batch_rows", [5, 10_000])
def test_handles_runs_monotonic_sequences_and_deep_recursion(tmp_path, batch_rows):
    rng = random.Random(1)
    prev_fib_word = [1]
    fib_word = [1, 2]
    while len(fib_word) < 300:
        prev_fib_word, fib_word = fib_word, fib_word + prev_fib_word
    runs = [
        [
            symbol
            for _ in range(20)
            for symbol in [rng.randint(1, 3)] * rng.randint(1, 12)
        ]
        for _ in range(6)
    ]
    bitonic = [*range(1, 100), *range(256, 0, -1)]
    with Spill(tmp_path.as_uri(), 1 << 20) as spill:
        assert_sorted(
            [fib_word, prev_fib_word, bitonic, bitonic[5:], [9] * 90, [], *runs],
            spill,
            batch_rows,
        )


def test_spills_to_disk_when_text_exceeds_memory_limit(tmp_path):
    rng = random.Random(2)
    strings = [rng.choices(range(1, 5), k=200) for _ in range(100)]
    with Spill(tmp_path.as_uri(), memory_bytes=2_000) as spill:
        assert_sorted(strings, spill, batch_rows=500)
        assert spill.spilled_bytes > 1000 * 2_000
    assert not list(tmp_path.iterdir())


def test_duplicate_substrings_are_ranked_without_redundant_induction(
    tmp_path, monkeypatch
):
    rng = random.Random(3)
    original_induce = induced_sort._induce
    batch_sizes = []

    def spy_induce(text, seeds):
        for suffixes in original_induce(text, seeds):
            batch_sizes.append(len(suffixes))
            yield suffixes

    monkeypatch.setattr(induced_sort, "_induce", spy_induce)
    passage = rng.choices(range(1, 27), k=600)
    strings = [passage[start : start + 400] for start in range(0, 200, 10)]
    with Spill(tmp_path.as_uri(), 1 << 20) as spill:
        assert_sorted(strings, spill, batch_rows=10_000)
    assert sum(batch_sizes) < 2 * sum(map(len, strings))


@pytest.mark.parametrize("batch_rows", [50, 10_000])
def test_handles_substring_hash_collisions(tmp_path, monkeypatch, batch_rows):
    monkeypatch.setattr(induced_sort, "mix", np.zeros_like)
    rng = random.Random(4)
    with Spill(tmp_path.as_uri(), 1 << 20) as spill:
        assert_sorted(
            [rng.choices(range(1, 5), k=80) for _ in range(20)], spill, batch_rows
        )


def test_spill_queue_is_fifo_for_equal_keys(tmp_path):
    with Spill(tmp_path.as_uri(), memory_bytes=0) as spill:
        queue = SpillQueue(spill, np.array([0, 1, 10]), batch_rows=1)
        queue.push(np.array([[5, 1], [0, 2], [3, 3]]))
        queue.push(np.array([[3, 4], [0, 5]]))
        assert np.concatenate(list(queue.drain())).tolist() == [
            [0, 2],
            [0, 5],
            [3, 3],
            [3, 4],
            [5, 1],
        ]
