"""Skew handling for hot keys, such as service accounts, that hold a large share of the rows."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    grouping,
    least,
    lit,
    pmod,
    rand,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

MAX_HOT_KEYS = 1_000
MAX_SALTS = 4_096
ROWS_PER_TASK = 5_000
DISTINCT_ROWS_PER_TASK = 500_000
SORTED_ROWS_PER_KEY = 20_000
_SAMPLE_ONE_IN = 1_000


@dataclass(frozen=True)
class LoadEstimate:
    """The recommended number of ``tasks``, a predicate matching hot-key rows, and exact ``totals`` over all rows."""

    tasks: int
    is_busy: Column
    totals: tuple


def find_hot_keys(
    key_counts: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Given ``key, rows`` counts, return ``key, salts`` with the number of salt buckets for each hot key.

    The result is capped at ``MAX_HOT_KEYS`` rows, so it can be broadcast. Any key beyond the cap holds
    less than 0.1% of all rows and is not salted. The selection affects only performance, never results.
    """
    row_count = col("rows")
    hot_keys = (
        key_counts.filter(row_count > rows_per_task)
        .orderBy(row_count.desc(), key)
        .limit(MAX_HOT_KEYS)
    )
    return hot_keys.select(
        key,
        least(ceil(row_count / rows_per_task), lit(MAX_SALTS))
        .cast("int")
        .alias("salts"),
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, hot_keys: DataFrame
) -> DataFrame:
    """Inner join on ``key``, salting hot keys in ``rows`` and replicating their ``lookup`` rows to every salt."""

    def with_salt_counts(df: DataFrame) -> DataFrame:
        return df.join(broadcast(hot_keys), key, "left").fillna({"salts": 1})

    # Include the input partition ID in the hash so that duplicate rows are also spread across salts.
    salt = pmod(F.hash(spark_partition_id(), *rows.columns), col("salts"))
    left = with_salt_counts(rows).withColumn("salt", salt).drop("salts")
    right = with_salt_counts(lookup).withColumn(
        "salt", explode(sequence(lit(0), col("salts") - 1))
    )
    return left.join(right.drop("salts"), [key, "salt"]).drop("salt")


def estimate_load(
    rows: DataFrame,
    keys: Sequence[str],
    hot_key_threshold: int,
    totals: Sequence[Column] = (),
) -> LoadEstimate:
    """Scan the rows once to plan partitioning by ``keys``. A key with over ``hot_key_threshold`` rows is hot.

    The task count and hot keys (at most ``MAX_HOT_KEYS``) are estimated from a sample, so they may affect the plan but
    must never affect results. The ``totals`` aggregates cover every row, which avoids a separate scan.
    """
    key_hash = xxhash64(*keys)
    sample_fraction = 1 / _SAMPLE_ONE_IN
    row_count = col("rows")
    if totals:
        sampled = rows.withColumn(
            "digest", when(rand(seed=0) < sample_fraction, key_hash)
        )
    else:
        sampled = rows.sample(sample_fraction, seed=0).withColumn("digest", key_hash)
    key_counts = sampled.rollup("digest").agg(
        (grouping("digest") == 1).alias("overall"),
        (count("digest") * _SAMPLE_ONE_IN).alias("rows"),
        struct(*totals).alias("totals"),
    )
    ranked_counts = key_counts.filter(
        col("overall") | (row_count > hot_key_threshold)
    ).orderBy(desc("overall"), row_count.desc())
    default_parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if not (top_counts := ranked_counts.take(1 + MAX_HOT_KEYS)):
        return LoadEstimate(default_parallelism, lit(False), (None,) * len(totals))
    grand_total, *hot_keys = top_counts
    num_tasks = max(
        math.ceil(grand_total.rows / DISTINCT_ROWS_PER_TASK), default_parallelism
    )
    return LoadEstimate(
        num_tasks,
        key_hash.isin([key.digest for key in hot_keys]),
        tuple(grand_total.totals),
    )


def count_row_occurrences(rows: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``. Intended for mostly unique rows.

    Map-side aggregation would hold a task's entire input in memory and barely reduce it, so rows are repartitioned
    first, with the partition count scaled to the input size. Only rows with enough duplicates to fill a task are
    aggregated map-side. Those rows and the input size are estimated from an upfront sample, which never affects results.
    """

    def count_occurrences(df: DataFrame) -> DataFrame:
        return df.groupBy(*rows.columns).agg(count("*").alias("copies"))

    load = estimate_load(rows, rows.columns, DISTINCT_ROWS_PER_TASK)
    repartitioned = rows.filter(~load.is_busy).repartition(load.tasks, *rows.columns)
    return count_occurrences(repartitioned).union(
        count_occurrences(rows.filter(load.is_busy))
    )
