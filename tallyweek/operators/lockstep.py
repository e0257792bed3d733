"""Detection of accounts that repeatedly delete in the same seconds, suggesting one script behind several emails.

An account's *moments* are the seconds in which it has DELETE events. Two accounts are linked if they share
at least five moments and at least half of each account's moments. Thousands of accounts may delete in any
given second and one script may control millions, so an all-pairs comparison per second or per script is
infeasible. Candidates are pruned in three ways, none of which causes false negatives:

1. Accounts that share too few moments with other accounts are filtered out.
2. Accounts are compared only within small buckets that share a rare *signature*, which is a
   specific pair of moments (see ``_build_signatures``).
3. A frequent signature indicates a large script. The moments shared by many such accounts are their
   *cores*. Accounts of equal size and core form a *cluster* (the ``crew`` column), and links between cores
   are computed per cluster. Any other link between such accounts requires a non-core moment, and the few
   accounts with that moment form another small bucket.

Clusters are compared in a single join whose pairs are aggregated map-side and never shuffled or stored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    log2,
    ltrim,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tallyweek.functions.counts import bit_mask
from tallyweek.functions.times import SECOND, integer_divide, tumbling_window_start
from tallyweek.operators.components import connected_components
from tallyweek.operators.skew import ROWS_PER_TASK
from tallyweek.storage.workspace import materialize

MIN_COMMON_MOMENTS = 5
MAX_BUCKET_SIZE = 32
CREWS_PER_TASK = 2_048
_FREQUENCY_BINS = 256

# Accounts with the same size and the same 128-bit core fingerprint belong to the same cluster.
_CLUSTER_KEY = ["size", "shared", "fingerprint_1", "fingerprint_2"]


def lockstep_groups(events: DataFrame, max_bucket: int = MAX_BUCKET_SIZE) -> DataFrame:
    """Return each linked email with its number of direct ``links`` and its group's smallest email and size.

    ``max_bucket`` only controls which accounts are processed in clusters. It does not affect the result.
    """
    edges = materialize(
        _build_edges(_get_shared_moments(events), max_bucket), "lockstep-ties"
    )
    # Most cluster members only have an edge to their representative, so they skip the graph and inherit its component.
    graph = edges.join(edges.select(col("b").alias("a")).distinct(), "a", "left_semi")
    linked_accounts = materialize(
        edges.groupBy(col("a").alias("email"))
        .agg(F.sum("links").alias("links"), F.min("b").alias("node"))
        .join(connected_components(graph), "node"),
        "lockstep-linked",
    )
    groups = materialize(
        linked_accounts.groupBy("component").agg(
            F.min("email").alias("group_email"), count("*").alias("group_size")
        ),
        "lockstep-groups",
    )
    return linked_accounts.join(groups, "component").select(
        "email", "group_email", "group_size", "links"
    )


def _get_shared_moments(events: DataFrame) -> DataFrame:
    """Return the shared moments of accounts that have enough to be linked. ``crowd`` counts the accounts per moment.

    ``size`` counts all of an account's moments, and ``shared`` counts those returned here.
    """
    account_moments = materialize(
        events.filter(
            (col("action") == "DELETE")
            & col("email").isNotNull()
            & col("dt").isNotNull()
        )
        .select("email", tumbling_window_start("dt", SECOND).alias("moment"))
        .distinct(),
        "lockstep-moments",
    )
    moment_counts = (
        account_moments.groupBy("moment")
        .agg(count("*").alias("crowd"))
        .filter(col("crowd") > 1)
    )
    moments = account_moments.join(
        materialize(moment_counts, "lockstep-crowds"), "moment", "left"
    )
    accounts = moments.groupBy("email").agg(
        count("*").alias("size"), count("crowd").alias("shared")
    )
    eligible_accounts = materialize(
        accounts.filter(col("shared") >= _min_required_overlap(col("size"))),
        "lockstep-accounts",
    )
    return materialize(
        moments.filter(col("crowd").isNotNull()).join(eligible_accounts, "email"),
        "lockstep-linkable",
    )


def _build_edges(moments: DataFrame, max_bucket: int) -> DataFrame:
    """Build edges ``a, b, links``: ``a`` is in the group of ``b``, and the edge represents ``links`` direct links of ``a``."""
    signatures = materialize(_build_signatures(moments), "lockstep-signatures")
    rare, frequent = _split_by_frequency(signatures, "signature", max_bucket)
    if frequent.isEmpty():
        return _symmetrize_edges(
            _verify_candidate_pairs(_generate_candidate_pairs(rare), moments)
        )

    scripted_moments = materialize(
        moments.join(frequent, "email", "left_semi"), "lockstep-scripted"
    )
    non_core_moments, core_moments = _split_by_frequency(
        scripted_moments, "moment", max_bucket
    )
    non_core_buckets = non_core_moments.withColumns(
        {"signature": xxhash64("moment"), "own": lit(True)}
    )
    buckets = rare.unionByName(non_core_buckets.select(*rare.columns))
    pairs = materialize(
        _verify_candidate_pairs(_generate_candidate_pairs(buckets), moments),
        "lockstep-pairs",
    )
    non_core_pairs = pairs.join(
        _verify_candidate_pairs(pairs, core_moments), ["a", "b"], "left_anti"
    )
    return _symmetrize_edges(non_core_pairs).unionByName(
        _build_cluster_edges(core_moments)
    )


def _build_cluster_edges(core_moments: DataFrame) -> DataFrame:
    """Build edges from each account to the representative of its cluster's group, using only core moments."""
    fingerprints = (
        bit_xor(xxhash64(lit(seed), "moment")).alias(f"fingerprint_{seed}")
        for seed in (1, 2)
    )
    members = materialize(
        core_moments.groupBy("email", "size")
        .agg(count("*").alias("shared"), *fingerprints)
        .filter(col("shared") >= _min_required_overlap(col("size"))),
        "lockstep-members",
    )
    clusters = members.groupBy(*_CLUSTER_KEY).agg(
        F.min("email").alias("email"), count("*").alias("accounts")
    )
    clusters = materialize(
        clusters.withColumn("crew", monotonically_increasing_id()), "lockstep-crews"
    )
    moments = materialize(
        core_moments.drop("shared").join(clusters.select("email", "shared"), "email"),
        "lockstep-cores",
    )
    index_side, probe_side = _assign_blocking_keys(moments, clusters)
    neighbours = materialize(
        _find_linked_clusters(index_side, probe_side)
        .selectExpr(
            "stack(2, a.crew, b.crew, b.accounts, b.crew, a.crew, a.accounts) as (crew, other, accounts)"
        )
        .groupBy("crew")
        .agg(
            F.sum("accounts").alias("neighbours"),
            F.min(least("crew", "other")).alias("label"),
        ),
        "lockstep-neighbours",
    )
    link_count = col("accounts") - 1 + coalesce("neighbours", lit(0))
    cluster_links = (
        clusters.join(
            _merge_linked_labels(index_side, probe_side, neighbours), "crew", "left"
        )
        .select(
            *_CLUSTER_KEY,
            coalesce("label", "crew").alias("crew"),
            link_count.alias("links"),
        )
        .join(clusters.select("crew", col("email").alias("b")), "crew")
    )
    linked_members = members.join(
        materialize(cluster_links.filter("links > 0"), "lockstep-linked-crews"),
        _CLUSTER_KEY,
    )
    return linked_members.select(col("email").alias("a"), "b", "links")


def _assign_blocking_keys(
    moments: DataFrame, clusters: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the index and probe sides of the cluster join, with each cluster's ``core`` and blocking key ``place``.

    A cluster is indexed by its most frequent signature (salted if skewed) and probes every block it shares a signature with.
    """
    cluster_signatures = (
        _build_signatures(moments)
        .join(clusters.select("email", "crew"), "email")
        .select("signature", "crew")
    )
    signatures = materialize(cluster_signatures, "lockstep-crew-signatures")
    signature_counts = signatures.join(
        materialize(signatures.groupBy("signature").count(), "lockstep-holders"),
        "signature",
    )
    top_signatures = signature_counts.groupBy("crew").agg(
        F.max(struct("count", "signature")).alias("home")
    )
    salt = pmod(F.hash("crew"), ceil(col("home.count") / CREWS_PER_TASK))
    index_blocks = top_signatures.select(
        "crew", xxhash64("home.signature", salt).alias("place")
    )
    index_blocks = materialize(index_blocks, "lockstep-places")
    signature_blocks = materialize(
        signatures.join(index_blocks, "crew").select("signature", "place").distinct(),
        "lockstep-hosted",
    )
    probe_blocks = (
        signatures.join(signature_blocks, "signature")
        .select("crew", "place")
        .distinct()
    )

    cores = (
        moments.groupBy("email")
        .agg(collect_list("moment").alias("core"))
        .join(clusters, "email")
    )
    cores = materialize(
        cores.select("crew", "size", "accounts", "core"), "lockstep-core-lists"
    )
    return cores.join(index_blocks, "crew"), cores.join(
        materialize(probe_blocks, "lockstep-visits"), "crew"
    )


def _find_linked_clusters(
    index_side: DataFrame, probe_side: DataFrame, extra_condition: str = "true"
) -> DataFrame:
    """Return linked cluster pairs ``a`` and ``b``. Each appears once because ``b`` is indexed in only one block."""
    # A few rows can require many comparisons, so set the partition count explicitly instead of by data size.
    num_partitions = int(
        index_side.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    a = probe_side.repartition(num_partitions, "place").alias("a")
    b = index_side.repartition(num_partitions, "place").alias("b")
    has_min_overlap = F.size(
        array_intersect("a.core", "b.core")
    ) >= _min_required_overlap(greatest("a.size", "b.size"))
    return a.join(
        b,
        expr(f"a.place = b.place and a.crew > b.crew and {extra_condition}")
        & has_min_overlap,
    )


def _merge_linked_labels(
    index_side: DataFrame, probe_side: DataFrame, labels: DataFrame
) -> DataFrame:
    """Merge labels until all linked clusters share one. Each iteration at least halves the labels left to merge."""
    while True:
        label_edges = materialize(
            _find_linked_clusters(
                index_side.join(labels, "crew"),
                probe_side.join(labels, "crew"),
                "a.label != b.label",
            )
            .selectExpr("stack(2, a.label, b.label, b.label, a.label) as (a, b)")
            .groupBy("a")
            .agg(F.min("b").alias("b")),
            "lockstep-bridges",
        )
        if label_edges.isEmpty():
            return labels
        merged = labels.join(
            connected_components(label_edges).toDF("label", "component"),
            "label",
            "left",
        )
        updated_labels = merged.select(
            "crew", "neighbours", coalesce("component", "label").alias("label")
        )
        labels = materialize(updated_labels, "lockstep-labels")


def _build_signatures(moments: DataFrame) -> DataFrame:
    """Build moment-pair signatures such that linked accounts always share one and other accounts rarely do.

    All moments are hashed into m classes. By the pigeonhole principle, two of any m + 1 common moments share
    a class, so moments only need to be paired within classes. Covering the m + 1 *rarest* common moments is
    also sufficient, so each account can drop its most frequent ones (prefix filtering).

    m doubles with account size: 1 for up to 10 moments, 2 for up to 20, and so on. A class therefore holds about
    five moments and an account has about as many signatures as moments. A pair uses the larger account's m,
    which is the smaller account's ``own`` m or twice that, so signatures are generated for both values.
    """
    base_size = 2 * MIN_COMMON_MOMENTS
    log2_classes = length(
        ltrim(F.bin(integer_divide(col("size") - 1, base_size)), lit("0"))
    )
    num_classes = col("classes")
    larger_size = greatest("size", integer_divide(num_classes * base_size, 2) + 1)
    return (
        _with_frequency_rank(moments)
        .withColumn("own", explode(lit([True, False])))
        .withColumn("classes", bit_mask(log2_classes + (~col("own")).cast("int")))
        .filter(
            col("rarity")
            <= col("shared") - _min_required_overlap(larger_size) + num_classes + 1
        )
        .groupBy(
            "email",
            "size",
            "shared",
            "own",
            "classes",
            pmod(xxhash64("moment"), num_classes),
        )
        .agg(sort_array(collect_list("moment")).alias("members"))
        .select("*", posexplode("members").alias("index", "second"))
        .withColumn("first", explode(F.slice("members", 1, col("index"))))
        .select(
            xxhash64("classes", "first", "second").alias("signature"),
            "email",
            "size",
            "shared",
            "own",
        )
    )


def _with_frequency_rank(moments: DataFrame) -> DataFrame:
    """Rank each account's moments by ascending frequency, without sorting a service account's moments in one task.

    Moments are assigned to a bounded number of bins by log frequency and hash, and only the per-bin counts
    are sorted. All moments in a bin share its lowest rank, which can only add signatures.
    """
    bin_id = floor(4 * log2("crowd")) * _FREQUENCY_BINS + pmod(
        F.hash("moment"), lit(_FREQUENCY_BINS)
    )
    binned = moments.withColumn("slot", bin_id)
    first_rank = (
        F.sum("count").over(Window.partitionBy("email").orderBy("slot"))
        - col("count")
        + 1
    )
    ranks = (
        binned.groupBy("email", "slot")
        .count()
        .select("email", "slot", first_rank.alias("rarity"))
    )
    return binned.join(ranks, ["email", "slot"])


def _split_by_frequency(
    rows: DataFrame, key: str, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key occurs at most ``limit`` times and the rest."""
    frequent_keys = materialize(
        rows.groupBy(key).count().filter(col("count") > limit),
        f"lockstep-frequent-{key}s",
    )
    return rows.join(frequent_keys, key, "left_anti"), rows.join(
        frequent_keys, key, "left_semi"
    )


def _generate_candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Return ``a, b, size_b, needed`` for account pairs within each small signature bucket, with ``a`` the larger."""
    larger = signatures.filter("own").selectExpr(
        "signature", "email as a", "size as size_a"
    )
    smaller = signatures.selectExpr(
        "signature", "email as b", "size as size_b", "shared as shared_b"
    )
    return (
        larger.join(smaller, "signature")
        .withColumn("needed", _min_required_overlap(col("size_a")))
        .filter("shared_b >= needed and (size_a > size_b or size_a = size_b and a > b)")
        .select("a", "b", "size_b", "needed")
        .distinct()
    )


def _verify_candidate_pairs(candidates: DataFrame, moments: DataFrame) -> DataFrame:
    """Keep the candidate pairs that share enough of ``moments``. Large accounts are salted to avoid skew."""

    def num_salts(size_column: str) -> Column:
        return ceil(col(size_column) / ROWS_PER_TASK)

    salt = pmod(xxhash64("moment"), num_salts("size")).alias("salt")
    return (
        candidates.withColumn(
            "salt", explode(sequence(lit(0), num_salts("size_b") - 1))
        )
        .join(moments.select(col("email").alias("b"), "moment", salt), ["b", "salt"])
        .join(moments.select(col("email").alias("a"), "moment"), ["a", "moment"])
        .groupBy(candidates.columns)
        .agg(count("*").alias("common"))
        .filter(col("common") >= col("needed"))
        .drop("common")
    )


def _symmetrize_edges(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("stack(2, a, b, b, a) as (a, b)", "1L as links")


def _min_required_overlap(size: Column) -> Column:
    """Return the minimum number of common moments needed to link an account with ``size`` moments."""
    return greatest(integer_divide(size + 1, 2), lit(MIN_COMMON_MOMENTS))
