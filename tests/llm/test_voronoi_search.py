"""Tests for the top-k inner product search against a brute-force reference."""

import math
import random

import pytest

from tallyweek.llm import queries, voronoi_search
from tallyweek.llm.voronoi_search import quantize, top_inner_products
from tests.llm.corpus import table
from tests.support import rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(
    query_rows: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        others = [row for row in candidates if row[0] != query_id]
        scored = sorted(
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in others
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    "k, options",
    [(10, {}), (3, {"part_rows": 4, "slice_rows": 90}), (2000, {"max_pivots": 1})],
)
def test_edge_case_vectors_match_brute_force(spark, k, options):
    rng = random.Random(k)
    vectors = [
        [rng.randint(-spread, spread) for _ in range(5)]
        for spread in rng.choices([1, 3, 500], k=900)
    ]
    candidates = list(
        enumerate([[0] * 5, [], [7], [1] * 9, *vectors, *[[400] * 5] * 450])
    )
    query_rows = [*candidates[:4], *candidates[5::50], (5000, [-1, -1])]
    candidates += [candidates[5], (6, [500] * 5)]
    invalid = [(6000, None), (6001, [1, None]), (None, [900] * 5)]
    inputs = table(
        spark, VECTORS_SCHEMA, [*query_rows, query_rows[4], *invalid]
    ), table(spark, VECTORS_SCHEMA, candidates + invalid)
    assert rows(top_inner_products(*inputs, k, **options)) == brute_force_knn(
        query_rows, candidates, k
    )


def test_clustered_candidates_are_replicated_only_to_nearby_regions(spark, monkeypatch):
    rng = random.Random(1)
    shuffle_stats = []
    original_map_cogroups = voronoi_search.map_cogroups
    candidates = [
        (n, [1000 * (axis == n % 12) + rng.randint(-9, 9) for axis in range(12)])
        for n in range(1200)
    ]

    def spy_map_cogroups(queries_df, candidates_df, *args):
        shuffle_stats.append(
            (candidates_df.count(), queries_df.select("task").distinct().count())
        )
        return original_map_cogroups(queries_df, candidates_df, *args)

    monkeypatch.setattr(voronoi_search, "map_cogroups", spy_map_cogroups)
    result = top_inner_products(
        table(spark, VECTORS_SCHEMA, candidates[:120]),
        table(spark, VECTORS_SCHEMA, candidates),
        part_rows=10,
    )
    assert rows(result) == brute_force_knn(candidates[:120], candidates, 10)
    ((replicated_count, task_count),) = shuffle_stats
    assert task_count >= 12 and replicated_count < task_count * len(candidates) / 2


def test_scores_beyond_double_precision_are_exact(spark):
    vectors = [(1, [2**31, 1]), (2, [2**31, 2]), (3, [2**31, 3])]
    vectors_df = table(spark, VECTORS_SCHEMA, vectors)
    assert rows(top_inner_products(vectors_df, vectors_df)) == brute_force_knn(
        vectors, vectors, 10
    )


def test_quantize_rounds_down_and_nulls_non_finite_values(spark):
    values = [
        (1, [0.5, -0.0001]),
        (2, [math.nan, math.inf, -math.inf, None]),
        (3, None),
    ]
    embeddings_df = table(spark, "vec_id long, embedding array<float>", values)
    assert rows(quantize(embeddings_df)) == [(1, [512, -1]), (2, [None] * 4), (3, None)]


def test_empty_input_returns_no_rows(spark):
    vectors_df = table(spark, VECTORS_SCHEMA, [(1, [1])])
    empty_df = table(spark, VECTORS_SCHEMA, [])
    assert (
        top_inner_products(vectors_df, empty_df).collect()
        == top_inner_products(empty_df, vectors_df).collect()
        == []
    )


def test_nearest_embeddings_matches_brute_force_on_sample_data(spark, sample_dir):
    embeddings = rows(
        queries.read(spark, sample_dir, "embeddings"), "vec_id", "embedding"
    )
    candidates = [
        (vec_id, [math.floor(1024 * value) for value in vector])
        for vec_id, vector in embeddings
    ]
    result = queries.nearest_embeddings(spark, sample_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert rows(result) == brute_force_knn(
        [row for row in candidates if row[0] % 100 == 0], candidates, 10
    )
