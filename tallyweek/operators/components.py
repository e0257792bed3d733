"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallyweek.storage.workspace import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node in the undirected edges ``a, b``. A component's id is one of its nodes.

    Each iteration draws a new pseudo-random order and merges every node into the lowest-ranked among
    itself and its neighbours. The graph shrinks by a constant factor on average, so even a long chain takes
    only a logarithmic number of iterations, each on less data than the previous one.
    """
    leader_mappings = []
    edges_df = edges_df.select("a", "b")
    while not leader_mappings or not edges_df.isEmpty():
        leaders_df = materialize(
            _elect_leaders(edges_df, seed=len(leader_mappings)), "component-leaders"
        )
        leader_mappings.append(leaders_df)
        edges_df = materialize(_contract_edges(edges_df, leaders_df), "component-edges")

    components_df = leader_mappings.pop()
    while leader_mappings:
        final_leaders_df = components_df.toDF("leader", "final_leader")
        components_df = (
            leader_mappings.pop()
            .join(final_leaders_df, "leader", "left")
            .select("node", coalesce("final_leader", "leader").alias("leader"))
        )
    return components_df.toDF("node", "component")


def _elect_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    hash_a, hash_b = (xxhash64(lit(seed), endpoint) for endpoint in ("a", "b"))
    return (
        edges_df.select(
            explode(array("a", "b")).alias("node"),
            when(hash_a <= hash_b, col("a")).otherwise(col("b")).alias("candidate"),
            least(hash_a, hash_b).alias("order"),
        )
        .groupBy("node")
        .agg(min_by("candidate", "order").alias("leader"))
    )


def _contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    return (
        edges_df.join(leaders_df.toDF("a", "leader_a"), "a")
        .join(leaders_df.toDF("b", "leader_b"), "b")
        .filter(col("leader_a") != col("leader_b"))
        .select(
            least("leader_a", "leader_b").alias("a"),
            greatest("leader_a", "leader_b").alias("b"),
        )
        .distinct()
    )
