"""Exact Jaccard self-join of documents on word n-grams, computed as a blocked sparse matrix product.

Given the document-by-shingle incidence matrix ``A``, ``A @ A.T`` holds all pairwise intersection sizes. The job
computes only the blocks that can contain a link, i.e. a pair that meets the similarity threshold:

1. Count the document frequency of each column (shingle). Drop columns that occur in a single document, as they add
   to no intersection, and prune rows with too few columns left to reach the threshold. Deduplicate linked rows that
   are identical after this step.
2. Apply prefix filtering: with columns sorted by ascending frequency, two linked rows must share one of their first
   few columns, the *prefix*. Each row is a *resident* of the block of one prefix column, its *home*, and is
   replicated as a *visitor* to other blocks with an overlapping prefix and compatible set sizes.
3. Find the *core* of each large block, the columns present in most of its rows. Rows that contain enough of the core
   are *settled*: their sizes alone guarantee a match, so they are not compared with each other.
4. Split large blocks into tiles. Each task multiplies two tiles, discards overlaps below the bound implied by the two
   set sizes, and returns link counts and a spanning forest. Individual pairs are never shuffled.
"""

import itertools
import string
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    get,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
)

from tallyweek.llm.arrays import (
    HashIndex,
    Sparse,
    run_start_mask,
    from_list_array,
    mix,
    lengths_to_segment_ids,
    unique_counts,
    to_list_array,
)
from tallyweek.llm.documents import (
    DOCUMENT_KEY,
    broadcast_if_small,
    document_key_columns,
    exclude_documents,
    wrap_documents,
)
from tallyweek.llm.tasks import (
    Columns,
    map_cogroups,
    map_groups,
    get_shuffle_partitions,
    text_chunks,
    to_utf8_bytes,
)
from tallyweek.llm.text import Texts, hash_ngrams
from tallyweek.operators.components import connected_components
from tallyweek.storage.workspace import materialize, materialize_steps

_STRIPE_BYTES = 4 << 20
# With more stripes than this, a task processes several stripes sequentially.
_MAX_TASKS = 1 << 17
TILE_ENTRIES = 1 << 19
_TILE_ROWS = 1024
_INCIDENCE_SCHEMA = (
    "document struct<id: long, tag: long, doc_id: long>, size long, digest binary, "
    "columns array<long>, prefix int, home long, home_count long"
)
# Exchanged between a stripe and a hash range: keys that occur once, and repeated keys with their counts.
_MESSAGE_SCHEMA = (
    "stripe int, range int, keys array<int>, repeated array<int>, counts array<long>"
)
_ASCII_FOLDING = np.frombuffer(
    bytes.maketrans(
        f"{string.ascii_uppercase}\t\n\v\f\r".encode(),
        f"{string.ascii_lowercase}     ".encode(),
    ),
    np.uint8,
)


def jaccard_classes(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    *,
    tile_entries: int = TILE_ENTRIES,
) -> DataFrame:
    """Cluster rows of ``doc_id, text`` and return ``doc_id, n_shingles, component_id, n_links`` for each.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's shingle set holds its distinct n-grams of
    ``words`` words, or all its words as one shingle if it has fewer. Two rows are linked if their sets have a Jaccard
    similarity of at least ``threshold``. ``component_id`` is the smallest id in the row's connected component, and
    ``n_links`` is the number of other rows directly linked to it.

    Null or blank text has an empty set and no links. Duplicate rows count as copies of each other and are all
    returned. A row with a null id is linked as usual but never supplies the component id. Other columns are ignored.
    ``tile_entries`` limits the work per task and does not affect the result.
    """
    clustered = _cluster_documents(
        documents, words, threshold, tile_entries, count_links=True
    )
    return clustered.select(
        "doc_id", "n_shingles", col("leader.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per ``jaccard_classes`` cluster, the one with the smallest id, preserving all columns."""
    linked = _cluster_documents(
        documents, words, threshold, TILE_ENTRIES, count_links=False
    ).filter("n_links > 0")
    is_leader = (col("id") == col("leader.id")) & (col("tag") == col("leader.tag"))
    key_counts = linked.groupBy(*DOCUMENT_KEY, is_leader.alias("leads")).count()
    duplicates = materialize(
        key_counts.filter("not leads or count > 1"), "near-duplicates"
    )
    if (repeated_leaders := duplicates.filter("leads")).isEmpty():
        return exclude_documents(documents, duplicates)
    unique_leaders = (
        wrap_documents(documents)
        .join(broadcast_if_small(repeated_leaders), DOCUMENT_KEY, "left_semi")
        .dropDuplicates(DOCUMENT_KEY)
    )
    return exclude_documents(documents, duplicates).union(
        unique_leaders.select("row.*")
    )


def _cluster_documents(
    documents: DataFrame,
    words: int,
    threshold: float,
    tile_entries: int,
    count_links: bool,
) -> DataFrame:
    """Return each row's id, document key, shingle count, link count and cluster ``leader``.

    If ``count_links`` is false, the clusters are the same but ``n_links`` only indicates whether a row has any links.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError("words must be positive, and threshold above 0 and at most 1")
    share = Fraction(threshold).limit_denominator(10_000)

    def build_clusters() -> DataFrame:
        rows = materialize(_build_incidence_rows(documents, words, share), "incidence")
        sets = materialize(_deduplicate_sets(rows), "sets")
        links = materialize(
            _compute_links(sets, share, tile_entries, count_links), "links"
        )
        return rows.join(_resolve_clusters(sets, links), "digest", "left").select(
            "document.*",
            col("size").alias("n_shingles"),
            coalesce("leader", "document").alias("leader"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )

    return materialize_steps(documents.sparkSession, build_clusters, "jaccard-classes")


def _build_incidence_rows(
    documents: DataFrame, words: int, share: Fraction
) -> DataFrame:
    """Return each document's set size and digest and, for match candidates, its shared shingles, rarest first.

    Documents are hash-partitioned into stripes. Each stripe pre-aggregates its shingle counts, shuffles them by hash
    range to be summed, and receives the global counts of the shingles that occur in more than one document.
    """
    document = struct(
        *document_key_columns(), col("doc_id").cast("long").alias("doc_id")
    )
    texts = documents.select(document.alias("document"), to_utf8_bytes("text"))
    total_bytes = texts.agg(F.sum(length("text") + 64)).first()[0] or 0
    num_stripes = max(
        get_shuffle_partitions(documents.sparkSession), -(-total_bytes // _STRIPE_BYTES)
    )
    stripe_id = pmod("document.tag", lit(num_stripes)).cast("int")
    num_tasks = min(num_stripes, _MAX_TASKS)
    stripes = texts.withColumn("stripe", stripe_id).repartitionById(num_tasks, "stripe")

    partial_counts = map_groups(
        stripes,
        ["stripe"],
        partial(_count_in_stripe, words, num_stripes),
        _MESSAGE_SCHEMA,
    )
    global_counts = map_groups(
        partial_counts.repartitionById(num_tasks, "range"),
        ["range"],
        _count_in_range,
        _MESSAGE_SCHEMA,
    )
    build_rows = partial(_sort_shingles_by_frequency, words, num_stripes, share)
    return map_cogroups(
        stripes,
        global_counts.repartitionById(num_tasks, "stripe"),
        ["stripe"],
        build_rows,
        _INCIDENCE_SCHEMA,
    )


def _shingle_sets(stripe: pa.Table, words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    for _, texts in text_chunks(stripe.to_batches()):
        tokens = Texts.of_bytes(texts).translated(_ASCII_FOLDING).words()
        ngrams = hash_ngrams(tokens.hashes, words)
        for offset, count in zip(tokens.offsets.tolist(), tokens.counts.tolist()):
            if count >= words:
                shingles = np.sort(ngrams[offset : offset + count - words + 1])
                yield shingles[run_start_mask(shingles)]
            else:
                yield hash_ngrams(tokens.hashes[offset : offset + count], max(count, 1))


def _counter_keys(shingles: np.ndarray, range_count: int) -> np.ndarray:
    """Pack each shingle's range id above a 32-bit key. A collision only causes an unneeded column to be kept."""
    return ((shingles >> 32) * range_count) & 0xFFFFFFFF00000000 | shingles & 0xFFFFFFFF


def _count_in_stripe(words: int, range_count: int, stripe: pa.Table) -> Columns:
    counter_keys, counts = unique_counts(
        _counter_keys(np.concatenate(list(_shingle_sets(stripe, words))), range_count)
    )
    range_ids, lengths = unique_counts(counter_keys >> 32)
    keys = counter_keys.astype(np.int32)
    is_repeated = counts > 1
    repeated_lengths = np.bincount(
        lengths_to_segment_ids(lengths)[is_repeated], minlength=len(range_ids)
    )
    return {
        "stripe": np.full(len(range_ids), stripe["stripe"][0].as_py()),
        "range": range_ids,
        "keys": to_list_array(lengths - repeated_lengths, keys[~is_repeated]),
        "repeated": to_list_array(repeated_lengths, keys[is_repeated]),
        "counts": to_list_array(repeated_lengths, counts[is_repeated]),
    }


def _count_in_range(messages: pa.Table) -> Columns:
    """Return, for each stripe, the global counts of its keys that occur in more than one document."""
    (single_lengths, keys), (repeated_lengths, repeated_keys) = from_list_array(
        messages["keys"]
    ), from_list_array(messages["repeated"])
    keys = np.concatenate([keys, repeated_keys])
    senders = np.concatenate(
        [
            lengths_to_segment_ids(single_lengths),
            lengths_to_segment_ids(repeated_lengths),
        ]
    )
    counts = np.concatenate(
        [
            np.ones(single_lengths.sum(), np.int64),
            from_list_array(messages["counts"])[1],
        ]
    )
    distinct_keys, stripe_counts = unique_counts(keys)
    shared_index = HashIndex(
        unique_counts(
            np.append(distinct_keys[stripe_counts > 1], repeated_keys).astype(np.uint64)
            << 32
        )[0]
    )
    slots = shared_index.find(keys.astype(np.uint64) << 32)
    hits = np.flatnonzero(slots >= 0)
    hits = hits[np.argsort(senders[hits], kind="stable")]
    totals = np.bincount(slots[hits], counts[hits]).astype(np.int64)
    recipients, lengths = unique_counts(senders[hits])
    return {
        "stripe": messages["stripe"].take(recipients),
        "range": messages["range"].take(recipients),
        "keys": [None] * len(recipients),
        "repeated": to_list_array(lengths, keys[hits]),
        "counts": to_list_array(lengths, totals[slots[hits]]),
    }


def _sort_shingles_by_frequency(
    words: int, range_count: int, share: Fraction, stripe: pa.Table, answers: pa.Table
) -> Columns:
    lengths, keys = from_list_array(answers["repeated"])
    counter_keys = mix(
        np.repeat(answers["range"].to_numpy(), lengths).astype(np.uint64) << 32
        | keys.view(np.uint32)
    )
    order = np.argsort(counter_keys)
    shared_index = HashIndex(counter_keys[order])
    totals = np.append(from_list_array(answers["counts"])[1][order], 1)

    rows = []
    for shingles in _shingle_sets(stripe, words):
        counts = totals[shared_index.find(mix(_counter_keys(shingles, range_count)))]
        shared = np.flatnonzero(counts > 1)
        prefix_length = (
            len(shared) + len(shingles) * share.numerator // -share.denominator + 1
        )
        # Rows of equal size that differ only in unshared shingles have the same overlap with every other row.
        digest_input = (
            shingles[shared]
            if _jaccard_margin(len(shared), 2 * len(shingles), share) >= 0
            else shingles
        )
        block_fields = (None, None, None, None)
        if len(shared) and prefix_length > 0:
            shared = shared[np.argsort(counts[shared], kind="stable")]
            # Block on the first frequent prefix shingle: near-duplicates agree on it even if their rarer ones differ.
            home = shared[
                np.argmax(2 * counts[shared] > counts[shared[prefix_length - 1]])
            ]
            block_fields = (
                shingles.view(np.int64)[shared],
                prefix_length,
                shingles.view(np.int64)[home],
                counts[home],
            )
        rows.append(
            (
                len(shingles),
                xxhash.xxh3_128_digest(digest_input, seed=len(shingles)),
                *block_fields,
            )
        )
    names = ("size", "digest", "columns", "prefix", "home", "home_count")
    return {"document": stripe["document"]} | {
        name: [row[i] for row in rows] for i, name in enumerate(names)
    }


def _deduplicate_sets(rows: DataFrame) -> DataFrame:
    """Deduplicate candidate sets by digest. ``node`` ids are stable only after the DataFrame is materialized."""
    first_aggs = [
        first(name).alias(name)
        for name in ("size", "columns", "prefix", "home", "home_count")
    ]
    summary_aggs = [F.count("*").alias("copies"), F.min("document").alias("least")]
    sets = (
        rows.filter("columns is not null")
        .groupBy("digest")
        .agg(*summary_aggs, *first_aggs)
    )
    return sets.withColumn("node", monotonically_increasing_id())


def _jaccard_margin[T](overlap: T, size_sum: T, share: Fraction) -> T:
    """Return a margin that is negative if and only if the Jaccard similarity is below the threshold ``share``."""
    return overlap * (share.numerator + share.denominator) - size_sum * share.numerator


def _compute_links(
    sets: DataFrame, share: Fraction, tile_entries: int, count_links: bool
) -> DataFrame:
    """Return ``node, root, n_links`` for each part of a block: a node's local component root and local link count."""
    weight = least(col("size") + max(tile_entries // _TILE_ROWS, 1), lit(tile_entries))
    members = materialize(_assign_blocks(sets, share), "block-members").withColumn(
        "tile_share", weight / tile_entries
    )
    guaranteed_matches = materialize(
        _find_guaranteed_matches(members, sets, share, count_links), "settled"
    )
    settled_flags = guaranteed_matches.select(
        "home", "node", lit(True).alias("settled")
    )
    members = materialize(
        members.join(settled_flags, ["home", "node"], "left").fillna(False),
        "marked-members",
    )

    group_keys = ["home", "low", "high"]
    tile_pairs = _explode_tile_pairs(members, sets).repartition(
        get_shuffle_partitions(sets.sparkSession), *group_keys
    )
    tile_links = map_groups(
        tile_pairs,
        group_keys,
        partial(_multiply_tiles, share),
        "node long, root long, n_links long",
    )
    return tile_links.union(_infer_guaranteed_links(guaranteed_matches))


def _find_guaranteed_matches(
    members: DataFrame, sets: DataFrame, share: Fraction, count_links: bool
) -> DataFrame:
    """Return ``home, node, resident, copies`` for members of large blocks that need no comparison with each other.

    Rows containing ``a`` and ``b`` of a core's ``c`` columns share at least ``a + b - c``. Each row's margin applies
    this bound to the row paired with itself, so two rows are linked if their margins sum to zero or more. Counting
    links requires all settled rows to be pairwise linked. Clustering only requires each to be linked to the row with
    the largest margin.
    """
    block_sizes = members.groupBy("home").agg(
        F.count("*").alias("rows"), F.sum("tile_share").alias("tiles")
    )
    candidates = materialize(
        members.join(
            materialize(block_sizes.filter("tiles > 1"), "large-blocks"), "home"
        ),
        "crowd",
    )
    candidates = candidates.join(sets.select("node", "copies", "columns"), "node")
    by_shingle = candidates.select(
        "home", "rows", explode("columns").alias("column")
    ).groupBy("home", "rows", "column")
    cores = (
        by_shingle.count()
        .filter("2 * count > rows")
        .groupBy("home")
        .agg(collect_list("column").alias("core"))
    )

    candidates = candidates.join(materialize(cores, "cores"), "home")
    min_overlap = 2 * F.size(array_intersect("columns", "core")).cast("long") - F.size(
        "core"
    )
    margin = _jaccard_margin(min_overlap, 2 * col("size"), share).alias("margin")
    margins = candidates.select("home", "node", "resident", "copies", margin)
    if count_links:
        return margins.filter("margin >= 0")
    margins = materialize(margins, "margins")
    max_margins = materialize(
        margins.groupBy("home").agg(F.max("margin").alias("greatest")), "centres"
    )
    return margins.join(max_margins, "home").filter("margin + greatest >= 0")


def _infer_guaranteed_links(guaranteed_matches: DataFrame) -> DataFrame:
    """Derive links among settled rows without comparing them: residents link to all, visitors only to residents."""
    totals = guaranteed_matches.groupBy("home").agg(
        F.sum("copies").alias("everyone"),
        F.sum(when(col("resident"), col("copies"))).alias("residents"),
        F.min(when(col("resident"), col("node"))).alias("root"),
    )
    n_links = when(col("resident"), col("everyone") - col("copies")).otherwise(
        col("residents")
    )
    with_totals = guaranteed_matches.join(materialize(totals, "settled-totals"), "home")
    return with_totals.select("node", "root", n_links.alias("n_links")).filter(
        "n_links > 0"
    )


def _explode_tile_pairs(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Replicate each member, with its columns, to every tile pair ``low, high`` that includes its tile.

    A block's tiles are ordered by category: settled residents, other residents, other visitors, settled visitors.
    This keeps each tile's partners in a contiguous range. A block that fits in one tile is not split.
    """
    is_resident = col("resident")
    is_settled = col("settled")
    category = (
        when(is_resident & is_settled, 0)
        .when(is_resident, 1)
        .when(~is_settled, 2)
        .otherwise(3)
    )
    tile_counts = (
        ceil(F.sum(when(category == i, col("tile_share")).otherwise(0)))
        for i in range(4)
    )
    tile_offsets = array(*itertools.accumulate(tile_counts, initial=lit(0))).cast(
        "array<int>"
    )
    tilings = members.groupBy("home").agg(
        F.count("*").alias("rows"),
        when(F.sum("tile_share") > 1, tile_offsets).alias("starts"),
    )

    def get_offset(index: Column) -> Column:
        return get("starts", index)

    tile = coalesce(
        get_offset(category)
        + pmod(F.hash("node"), get_offset(category + 1) - get_offset(category)),
        lit(0),
    )
    partner_start = coalesce(get_offset(is_settled.cast("int")), lit(0))
    partner_end = coalesce(
        get_offset(when(~is_resident, 2).when(is_settled, 3).otherwise(4)), lit(1)
    )
    partner = explode(
        when(partner_start < partner_end, sequence(partner_start, partner_end - 1))
    )
    return (
        members.join(materialize(tilings.filter("rows > 1"), "tilings"), "home")
        .join(sets.select("node", "copies", "columns"), "node")
        .select(
            "home",
            "node",
            "resident",
            "size",
            "copies",
            "columns",
            tile.alias("tile"),
            partner.alias("partner"),
        )
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
    )


def _assign_blocks(sets: DataFrame, share: Fraction) -> DataFrame:
    """Return block members as ``home, node, size, resident``. In a cross-block pair, the row with the rarer home is replicated."""
    prefix_shingle = explode(F.slice("columns", 1, "prefix"))
    prefixes = sets.select(
        "node", "size", "home", "home_count", prefix_shingle.alias("column")
    )
    target_blocks = prefixes.groupBy(
        "column", col("home_count").alias("host_count"), col("home").alias("host")
    ).agg(F.min("size").alias("smallest"), F.max("size").alias("largest"))
    is_more_frequent = expr(
        "host_count > home_count or host_count = home_count and host > home"
    )
    size = col("size")
    numerator = share.numerator
    denominator = share.denominator
    size_filter = (size * denominator >= col("smallest") * numerator) & (
        col("largest") * denominator >= size * numerator
    )
    replicas = prefixes.join(materialize(target_blocks, "hosts"), "column").filter(
        is_more_frequent & size_filter
    )
    residents = sets.select("home", "node", "size", lit(True).alias("resident"))
    return residents.union(
        replicas.select("host", "node", "size")
        .distinct()
        .withColumn("resident", lit(False))
    )


def _multiply_tiles(share: Fraction, rows: pa.Table) -> Columns:
    """Multiply the low tile's residents by the high tile's members. Pairs of visitors are compared in another block."""
    nodes, sizes, copies, tiles = (
        rows[name].to_numpy() for name in ("node", "size", "copies", "tile")
    )
    low = rows["low"][0].as_py()
    high = rows["high"][0].as_py()
    is_resident = rows["resident"].to_numpy()
    left = np.flatnonzero((tiles == low) & is_resident)
    right = np.flatnonzero(tiles == high)
    lengths, shingles = from_list_array(rows["columns"])
    shingle_index = HashIndex(unique_counts(shingles.view(np.uint64))[0])
    incidence = Sparse(
        lengths,
        shingle_index.find(shingles.view(np.uint64)),
        np.ones(len(shingles), np.int8),
        len(shingle_index),
    )

    overlaps = incidence.take(left).times(incidence.take(right).transposed())
    adjacency = _jaccard_margin(overlaps, sizes[left, None] + sizes[right], share) >= 0
    if low == high:
        adjacency &= ~is_resident[right] | (left[:, None] < right)
    n_links = np.zeros(len(nodes), np.int64)
    n_links[left] += adjacency @ copies[right]
    n_links[right] += copies[left] @ adjacency

    roots = nodes.copy()
    previous_roots = None
    sentinel = np.iinfo(np.int64).max
    while not np.array_equal(roots, previous_roots):
        previous_roots = roots.copy()
        roots[left] = np.minimum(
            roots[left],
            np.where(adjacency, roots[right], sentinel).min(axis=1, initial=sentinel),
        )
        roots[right] = np.minimum(
            roots[right],
            np.where(adjacency, roots[left, None], sentinel).min(
                axis=0, initial=sentinel
            ),
        )
    return {
        "node": nodes[n_links > 0],
        "root": roots[n_links > 0],
        "n_links": n_links[n_links > 0],
    }


def _resolve_clusters(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``digest, leader, n_links``. Each node is first contracted into its smallest root to shrink the graph."""
    stars = links.groupBy("node").agg(
        F.min("root").alias("star"), F.sum("n_links").alias("n_links")
    )
    stars = materialize(stars, "stars")
    edges = (
        links.join(stars.select("node", col("star").alias("a")), "node")
        .join(stars.select(col("node").alias("root"), col("star").alias("b")), "root")
        .filter("a != b")
    )
    components = connected_components(
        materialize(edges.select("a", "b").distinct(), "edges")
    ).toDF("star", "component")
    nodes = sets.join(stars.join(components, "star", "left"), "node", "left").select(
        "digest",
        "least",
        coalesce("component", "star", "node").alias("component"),
        (col("copies") - 1 + coalesce("n_links", lit(0))).alias("n_links"),
    )
    nodes = materialize(nodes.filter("n_links > 0"), "linked-sets")
    leaders = materialize(
        nodes.groupBy("component").agg(F.min("least").alias("leader")), "leaders"
    )
    return nodes.join(leaders, "component").select("digest", "leader", "n_links")
