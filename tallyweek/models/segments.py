"""User segmentation by k-means clustering on each user's mix of create, read, update and delete actions."""

import logging
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_if,
    expr,
    floor,
    lit,
    var_pop,
)

from tallyweek.functions.counts import sum_counts, total_count
from tallyweek.schemas import COUNT_COLUMNS, SEGMENT_CENTRES
from tallyweek.sources.literals import create_literal_df
from tallyweek.storage.filesystem import Location
from tallyweek.storage.workspace import materialize

log = logging.getLogger(__name__)

Centres = Sequence[Sequence[float]]

SHARE_COLUMNS = SEGMENT_CENTRES.names[1:]
NUM_SEGMENTS = 4
MIN_EVENTS = 20

# Shares are binned in steps of 1/40 for the initial fit, which gives at most about 50,000 grid cells.
_GRID_RESOLUTION = 40
# Refinement has converged when at most this fraction of users would be reassigned.
_CONVERGENCE_TOLERANCE = 0.002


def segment_users(daily: DataFrame, centres_path: str) -> DataFrame:
    """Return each user's action mix and ``segment``.

    The first call fits the centres and saves them. Later calls with the same path reuse them, so that
    segment ids stay stable across runs.
    """
    spark = daily.sparkSession
    mix_df = action_mix(daily)
    if Location(spark, centres_path).exists():
        return assign_segments(mix_df, load_centres(spark, centres_path))
    mix_df = materialize(mix_df, "action-mix")
    centres = fit_centres(mix_df)
    if centres:
        save_centres(spark, centres, centres_path)
        log.info("Saved %d segment centres to %s", len(centres), centres_path)
    return assign_segments(mix_df, centres)


def action_mix(daily: DataFrame, min_events: int = MIN_EVENTS) -> DataFrame:
    """Compute each user's shares of the four actions, excluding users with fewer than ``min_events`` events."""
    return (
        daily.filter(col("email").isNotNull())
        .groupBy("email")
        .agg(*sum_counts())
        .filter(total_count() >= min_events)
        .select(
            "email",
            *(
                (col(count) / total_count()).alias(share)
                for count, share in zip(COUNT_COLUMNS, SHARE_COLUMNS)
            ),
        )
    )


def fit_centres(mix_df: DataFrame, seed: int = 0) -> Centres:
    """Fit the segment centres and return them in ascending order. The input is scanned several times.

    Most k-means iterations run on a weighted grid whose size does not depend on the number of users;
    a few exact passes over the users then refine the centres. The result is never worse than the baseline
    of grouping users by their most frequent action: if the baseline has lower inertia, it is refined instead.
    """
    cells_df = mix_df.groupBy(
        *(
            floor(col(share) * _GRID_RESOLUTION).alias(f"{share}_cell")
            for share in SHARE_COLUMNS
        )
    ).agg(
        F.count("*").alias("users"),
        array_to_vector(array(*map(avg, SHARE_COLUMNS))).alias("features"),
    )
    if mix_df.isEmpty():
        return []
    cells_df = (
        materialize(cells_df, "mix-cells")
        .coalesce(1)
        .sortWithinPartitions(*(f"{share}_cell" for share in SHARE_COLUMNS))
    )
    # Unlike the block solver, the row solver handles fewer distinct points than segments.
    model = KMeans(
        k=NUM_SEGMENTS, weightCol="users", seed=seed, maxIter=100, solver="row"
    ).fit(cells_df)
    centres, inertia = _refine_centres(
        mix_df, [centre.tolist() for centre in model.clusterCenters()]
    )

    one_hot_centres = [
        [float(share == other) for other in SHARE_COLUMNS] for share in SHARE_COLUMNS
    ]
    baseline_centres, baseline_inertia, _ = _regroup(
        mix_df, one_hot_centres, one_hot_centres
    )
    if baseline_inertia < inertia:
        centres, _ = _refine_centres(mix_df, baseline_centres)
    return sorted(centres)


def assign_segments(mix_df: DataFrame, centres: Centres) -> DataFrame:
    """Add a ``segment`` column with the index of each user's nearest centre."""
    return mix_df.withColumn(
        "segment", _nearest_centre_index(centres) if centres else lit(None).cast("long")
    )


def save_centres(spark: SparkSession, centres: Centres, path: str) -> None:
    """Write the centres to a new path, so that later runs can assign users to the same segments."""
    rows = [
        {"segment": segment_id, **dict(zip(SHARE_COLUMNS, centre))}
        for segment_id, centre in enumerate(centres)
    ]
    create_literal_df(spark, SEGMENT_CENTRES, rows).write.parquet(path)


def load_centres(spark: SparkSession, path: str) -> Centres:
    return [
        list(row[1:])
        for row in sorted(spark.read.schema(SEGMENT_CENTRES).parquet(path).collect())
    ]


def _nearest_centre_index(centres: Centres) -> Column:
    def squared_distance(centre: Sequence[float]) -> Column:
        diffs = (
            f"({share} - double({value!r}))"
            for share, value in zip(SHARE_COLUMNS, centre)
        )
        return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))

    distances = array(*map(squared_distance, centres))
    return array_position(distances, array_min(distances)) - 1


def _regroup(
    mix_df: DataFrame, centres: Centres, previous_centres: Centres
) -> tuple[Centres, float, float]:
    """Run one iteration of Lloyd's algorithm from ``centres``.

    Return the cluster means, the inertia (within-cluster sum of squares), and the fraction of users whose
    assignment differs from that under ``previous_centres``.
    """
    clusters = (
        assign_segments(mix_df, centres)
        .groupBy("segment")
        .agg(
            array(*map(avg, SHARE_COLUMNS)).alias("mean"),
            (reduce(add, map(var_pop, SHARE_COLUMNS)) * F.count("*")).alias("spread"),
            count_if(col("segment") != _nearest_centre_index(previous_centres)).alias(
                "moved"
            ),
            F.count("*").alias("users"),
        )
        .collect()
    )
    means = {cluster.segment: cluster.mean for cluster in clusters}
    return (
        [
            means.get(segment_id, list(centre))
            for segment_id, centre in enumerate(centres)
        ],
        sum(cluster.spread for cluster in clusters),
        sum(cluster.moved for cluster in clusters)
        / sum(cluster.users for cluster in clusters),
    )


def _refine_centres(mix_df: DataFrame, centres: Centres) -> tuple[Centres, float]:
    """Run Lloyd's algorithm until the assignments converge, and return the centres and their clustering's inertia.

    Every iteration that reassigns users lowers the inertia, so the loop terminates.
    """
    means, inertia, _ = _regroup(mix_df, centres, centres)
    while True:
        next_means, next_inertia, reassigned_fraction = _regroup(mix_df, means, centres)
        if reassigned_fraction <= _CONVERGENCE_TOLERANCE:
            return centres, inertia
        if next_inertia >= inertia:
            raise ArithmeticError(
                f"the segments do not settle: {reassigned_fraction:.1%} of the users keep moving"
            )
        centres = means
        means = next_means
        inertia = next_inertia
