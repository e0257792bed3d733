"""Exact top-k inner product search using a Voronoi kNN join (Lu, Shen, Chen and Ooi, VLDB 2012).

An extra coordinate maps all candidates onto a sphere, where a larger inner product means a smaller distance. Queries
and candidates are assigned to the cell of their nearest pivot. Cell statistics bound the search radius of each cell's
queries, and the triangle inequality prunes candidates outside it. The rest are routed to the cell's *region*, a group
of nearby cells. To bound task size, each region's queries are partitioned into *parts* and its candidates into *slices*.

Floating-point distances are used only for pruning, with a tolerance. Scores are exact integers.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    forall,
    lit,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)

from tallyweek.llm.arrays import (
    run_start_mask,
    from_list_array,
    lengths_to_segment_ids,
    concat_ranges,
    slices,
)
from tallyweek.llm.tasks import (
    Columns,
    map_batches,
    map_cogroups,
    get_shuffle_partitions,
)
from tallyweek.llm.training import bounded_sample
from tallyweek.storage.workspace import materialize, materialize_steps

_TOLERANCE = 1e-6
_BLOCK_ROWS = 512
_INT64_MAX = 2**63 - 1
_CELL_ASSIGNMENT_SCHEMA = "vec_id long, vector array<long>, cell int, distance double"
_NEIGHBOUR_SCHEMA = "query_id long, tag long, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id, vector``, mapping each ``x`` in ``embedding`` to ``floor(scale * x)``, or null if not finite."""

    def quantize_value(value: Column) -> Column:
        return when(F.abs(value) < math.inf, floor(value.cast("double") * scale))

    return embeddings.select(
        "vec_id", transform("embedding", quantize_value).alias("vector")
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    max_pivots: int = 1024,
    part_rows: int = 2048,
    slice_rows: int = 8192,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` candidates, or all if there are fewer.

    Both DataFrames need ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the smaller id,
    and candidates with the query's own id are excluded. Rows with a null id, vector or component are dropped. Short
    vectors are zero-padded, and scores saturate at the int64 limits. Duplicate queries are deduplicated, while
    duplicate candidates are ranked once per occurrence. The keyword-only arguments do not affect the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = queries.sparkSession
    queries, candidates = _filter_valid_vectors(
        queries
    ).distinct(), _filter_valid_vectors(candidates)

    def run_knn_join() -> DataFrame:
        space = spark.sparkContext.broadcast(
            _Space.around(queries, candidates, max_pivots)
        )
        query_df = materialize(
            map_batches(
                queries,
                partial(_assign_cells, space, _Space.lift_queries),
                _CELL_ASSIGNMENT_SCHEMA,
            ),
            "queries",
        )
        candidate_df = map_batches(
            candidates,
            partial(_assign_cells, space, _Space.lift_candidates),
            _CELL_ASSIGNMENT_SCHEMA,
        )
        candidate_df = materialize(candidate_df, "candidates")
        plan = spark.sparkContext.broadcast(
            _Plan.derive(space.value, query_df, candidate_df, k, part_rows, slice_rows)
        )
        query_df = query_df.withColumn("tag", xxhash64("vec_id", "vector"))
        candidate_df = (
            candidate_df.groupBy(candidate_df.columns)
            .count()
            .withColumn("tag", xxhash64("vec_id", "vector"))
        )

        routed_dfs = (
            map_batches(
                df,
                partial(route, plan),
                f"{_CELL_ASSIGNMENT_SCHEMA}, {extra_field}, task long",
            )
            for df, route, extra_field in (
                (query_df, _route_queries, "tag long"),
                (candidate_df, _route_candidates, "count long"),
            )
        )
        partitioned_dfs = (
            df.repartition(get_shuffle_partitions(spark), "task") for df in routed_dfs
        )
        neighbours_df = map_cogroups(
            *partitioned_dfs,
            ["task"],
            partial(_search_top_k, space, k),
            _NEIGHBOUR_SCHEMA,
        )
        rank = row_number().over(
            Window.partitionBy("query_id", "tag").orderBy(desc("score"), "vec_id")
        )
        return neighbours_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)

    return materialize_steps(spark, run_knn_join, "top-inner-products")


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_valid = col("vec_id").isNotNull() & forall(
        "vector", lambda value: value.isNotNull()
    )
    return rows.filter(is_valid).select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )


@dataclass
class _Space:
    """The unit-sphere embedding that reduces inner product search to nearest neighbour search, and its pivots."""

    dimensions: int
    greatest_norm: float
    pivots: np.ndarray | None = None

    @classmethod
    def around(
        cls, queries: DataFrame, candidates: DataFrame, max_pivots: int
    ) -> "_Space":
        squared_norm = aggregate(
            "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        count, max_dim, max_squared_norm = candidates.agg(
            F.count("*"), F.max(size("vector")), F.max(squared_norm)
        ).first()
        space = cls(
            max(max_dim or 1, queries.agg(F.max(size("vector"))).first()[0] or 1),
            math.sqrt(max_squared_norm or 1),
        )
        sample = bounded_sample(
            candidates, min(math.isqrt(count), max_pivots)
        ).toArrow()["vector"]
        vectors = space.matrix(sample) if count else np.zeros((1, space.dimensions))
        space.pivots = np.unique(space.lift_candidates(vectors), axis=0)
        return space

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        lengths, values = from_list_array(vectors)
        matrix = np.zeros((len(lengths), self.dimensions), np.int64)
        matrix[np.arange(self.dimensions) < lengths[:, None]] = values
        return matrix

    def lift_candidates(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.greatest_norm
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def lift_queries(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [vectors / _norms(vectors)[:, None], np.zeros(len(vectors))]
        )

    def pivot_distances(self, points: np.ndarray) -> np.ndarray:
        return np.sqrt(
            np.maximum(
                (points**2).sum(axis=1)[:, None] + 1 - 2 * points @ self.pivots.T, 0
            )
        )


@dataclass(frozen=True)
class _Plan:
    """Routing plan: each cell's region, and each region's part count, slice count and minimum pivot distance per cell."""

    regions: np.ndarray
    parts: np.ndarray
    slices: np.ndarray
    least_distances: np.ndarray

    @classmethod
    def derive(
        cls,
        space: _Space,
        asking: DataFrame,
        offered: DataFrame,
        k: int,
        part_rows: int,
        slice_rows: int,
    ) -> "_Plan":
        pivot_distances = space.pivot_distances(space.pivots)
        (query_counts, query_radii), (candidate_counts, candidate_radii) = (
            _compute_cell_stats(df, len(pivot_distances)) for df in (asking, offered)
        )
        cells, distances = _find_nearest_to_pivots(offered, k + 1)
        # The search radius covers k + 1 distinct ids for every query in a cell, at most one of which is a self-match.
        knn_bounds = (
            np.sort(pivot_distances[:, cells] + distances, axis=1)[:, k]
            if len(cells) > k
            else np.inf
        )
        cell_bounds = (
            pivot_distances - (2 * query_radii + knn_bounds)[:, None] - _TOLERANCE
        )
        cell_bounds[query_counts == 0] = np.inf

        cell_order = _order_cells_by_proximity(pivot_distances)
        regions = np.zeros(len(pivot_distances), np.int64)
        min_distances = []
        for region_id, cell_range in enumerate(
            slices(query_counts[cell_order], part_rows)
        ):
            regions[cell_order[cell_range]] = region_id
            min_distances.append(cell_bounds[cell_order[cell_range]].min(axis=0))
        region_bounds = np.array(min_distances)
        num_queries = np.bincount(regions, query_counts).astype(np.int64)
        num_candidates = (candidate_radii >= region_bounds) @ candidate_counts
        return cls(
            regions,
            np.maximum(-(-num_queries // part_rows), 1),
            num_candidates // slice_rows + 1,
            region_bounds.T,
        )

    def task(
        self, regions: np.ndarray, parts: np.ndarray, slice_ids: np.ndarray
    ) -> np.ndarray:
        task_counts = self.parts * self.slices
        return (
            (np.cumsum(task_counts) - task_counts)[regions]
            + parts * self.slices[regions]
            + slice_ids
        )


def _compute_cell_stats(
    assignments_df: DataFrame, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row count and radius of each cell."""
    counts = np.zeros(num_cells, np.int64)
    radii = np.zeros(num_cells)
    for cell, count, radius in (
        assignments_df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        counts[cell], radii[cell] = count, radius
    return counts, radii


def _find_nearest_to_pivots(
    offered: DataFrame, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell and distance of the ``count`` candidates nearest the pivot in each cell, deduplicated by id."""
    rank = row_number().over(Window.partitionBy("cell").orderBy("distance", "vec_id"))
    nearest = (
        offered.select("vec_id", "cell", "distance", rank.alias("place"))
        .filter(col("place") <= count)
        .toArrow()
    )
    first_rows = np.unique(nearest["vec_id"].to_numpy(), return_index=True)[1]
    return (
        nearest["cell"].to_numpy()[first_rows],
        nearest["distance"].to_numpy()[first_rows],
    )


def _order_cells_by_proximity(pivot_distances: np.ndarray) -> np.ndarray:
    """Order cells by greedy nearest neighbour traversal, so that consecutive cells are close together."""
    order = [0]
    unvisited = np.ones(len(pivot_distances), bool)
    for _ in range(len(pivot_distances) - 1):
        unvisited[order[-1]] = False
        order.append(np.where(unvisited, pivot_distances[order[-1]], np.inf).argmin())
    return np.array(order)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + _BLOCK_ROWS]
        for batch in batches
        for start in range(0, len(batch), _BLOCK_ROWS)
    )


def _assign_cells(
    space: Broadcast, lift: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for block in _split_batches(batches):
        distances = space.value.pivot_distances(
            lift(space.value, space.value.matrix(block["vector"]))
        )
        nearest = {"cell": distances.argmin(axis=1), "distance": distances.min(axis=1)}
        yield {"vec_id": block["vec_id"], "vector": block["vector"]} | nearest


def _route_queries(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Hash each query to one part of its region and replicate it across that region's slices."""
    plan = shared.value
    for block in _split_batches(batches):
        regions = plan.regions[block["cell"].to_numpy()]
        hashes = block["tag"].to_numpy()
        for rows, slice_ids in _replicate_row_indices(plan.slices[regions]):
            yield _take_rows(block, rows) | {
                "task": plan.task(
                    regions[rows], (hashes % plan.parts[regions])[rows], slice_ids
                )
            }


def _route_candidates(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Hash each candidate to one slice of every region that may need it and replicate it across that region's parts."""
    plan = shared.value
    for block in _split_batches(batches):
        is_needed = (
            block["distance"].to_numpy()[:, None]
            >= plan.least_distances[block["cell"].to_numpy()]
        )
        rows, regions = np.nonzero(is_needed)
        slice_ids = block["tag"].to_numpy()[rows] % plan.slices[regions]
        for indices, part_ids in _replicate_row_indices(plan.parts[regions]):
            yield _take_rows(block, rows[indices]) | {
                "task": plan.task(regions[indices], part_ids, slice_ids[indices])
            }


def _replicate_row_indices(
    counts: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row and replica indices in chunks of a few thousand, repeating row ``i`` ``counts[i]`` times."""
    for chunk in slices(counts, 8 * _BLOCK_ROWS):
        yield chunk.start + lengths_to_segment_ids(counts[chunk]), concat_ranges(
            0, counts[chunk]
        )


def _take_rows(block: pa.RecordBatch, indices: np.ndarray) -> Columns:
    return {name: block[name].take(indices) for name in block.column_names}


def _search_top_k(
    shared: Broadcast, k: int, asking: pa.Table, offered: pa.Table
) -> Columns:
    """Find each query's top ``k`` in one candidate slice, pruning blocks that cannot match its current k-th score."""
    space = shared.value
    offered = offered.sort_by("cell")
    offered = offered.take(
        lengths_to_segment_ids(np.minimum(offered["count"].to_numpy(), k))
    )
    query_ids = asking["vec_id"].to_numpy()
    vectors = space.matrix(asking["vector"])
    points = space.lift_queries(vectors)
    scale = _norms(vectors) * space.greatest_norm
    pivot_distances = space.pivot_distances(points)
    kth_scores = np.full(len(vectors), -_INT64_MAX)

    top_k = np.zeros((3, 0), np.int64)
    for block in _split_batches(offered.combine_chunks().to_batches()):
        candidate_ids, cells, distances = (
            block[name].to_numpy() for name in ("vec_id", "cell", "distance")
        )
        starts = np.flatnonzero(run_start_mask(cells))
        min_radii = np.minimum.reduceat(distances, starts)
        max_radii = np.maximum.reduceat(distances, starts)
        lower_bounds = np.maximum(
            pivot_distances[:, cells[starts]] - max_radii,
            min_radii - pivot_distances[:, cells[starts]],
        ).min(axis=1)
        search_radii = np.sqrt(
            np.maximum((points**2).sum(axis=1) + 1 - 2 * (kth_scores / scale), 0)
        )
        active = np.flatnonzero(lower_bounds <= search_radii + _TOLERANCE)

        scores = _inner_products(
            vectors[active], space.matrix(block["vector"]), scale.max(initial=0)
        )
        scores[query_ids[active, None] == candidate_ids] = -_INT64_MAX - 1
        kth_index = max(len(candidate_ids) - k, 0)
        thresholds = np.maximum(
            np.partition(scores, kth_index)[:, kth_index], kth_scores[active]
        )
        rows, columns = np.nonzero(scores >= thresholds[:, None])
        top_k = np.hstack(
            [top_k, [active[rows], scores[rows, columns], candidate_ids[columns]]]
        )
        top_k = top_k[:, np.lexsort((top_k[2], -top_k[1], top_k[0]))]
        ranks = concat_ranges(1, np.bincount(top_k[0]))
        kth_scores[top_k[0, ranks == k]] = top_k[1, ranks == k]
        top_k = top_k[:, ranks <= k]
    return {
        "query_id": query_ids[top_k[0]],
        "tag": asking["tag"].take(top_k[0]),
        "vec_id": top_k[2],
        "score": top_k[1],
    }


def _inner_products(
    left: np.ndarray, right: np.ndarray, max_abs_score: float
) -> np.ndarray:
    """Compute pairwise integer inner products. Doubles are used when no sum can reach 2**53, so they stay exact."""
    if max_abs_score < 2**52:
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.T.astype(object), -_INT64_MAX, _INT64_MAX
    ).astype(np.int64)


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each integer vector, or 1 for a zero vector."""
    return np.maximum(np.linalg.norm(vectors, axis=1), 1)
