"""Exact substring deduplication: use suffix arrays to remove every long byte string that repeats in a corpus.

No corpus-wide suffix array is built. Each window of ``min_bytes`` is keyed by its *anchor* (minimizer), the minimum hash
of its half-windows, so identical windows have the same anchor regardless of position. Consecutive windows with the same
anchor form a *segment*. Segments are deduplicated and sharded by anchor, and suffix sorting finds the duplicate windows
within each shard. A segment with a unique anchor needs no sorting.
"""

import itertools
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    sort_array,
    struct,
    substring,
)

from tallyweek.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)
from tallyweek.llm.documents import DOCUMENT_KEY, document_key_columns
from tallyweek.llm.induced_sort import BlockedText, sort_suffixes
from tallyweek.llm.spill import Spill
from tallyweek.llm.tasks import (
    Columns,
    map_batches,
    get_shuffle_partitions,
    text_chunks,
    to_utf8_bytes,
)
from tallyweek.llm.text import Texts
from tallyweek.storage.filesystem import Location
from tallyweek.storage.workspace import materialize, materialize_steps, new_scratch_path

_SPAN_COLUMNS = [*DOCUMENT_KEY, "start", "end"]
_SPAN_SCHEMA = "id long, tag long, start long, end long"


def remove_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = 400,
    *,
    shard_bytes: int = 2 << 20,
    memory_bytes: int = 96 << 20,
    crowded_segments: int = 100_000,
) -> DataFrame:
    """Remove repeated substrings, returning ``doc_id, n_bytes, removed, kept`` for each ``doc_id, text`` row.

    A byte of the UTF-8 text is removed if it is in a substring of ``min_bytes`` that also occurs at another position,
    in any document. All occurrences are removed, including the first. ``removed`` lists the merged spans as zero-based
    ``start, end`` offsets, and ``kept`` holds the remaining bytes, which may not be valid UTF-8.

    Null text is treated as empty. Null and duplicate ids get no special handling, so a duplicate row counts as
    another occurrence. Other columns are ignored.

    A new shard starts at the first new anchor after ``shard_bytes``. Sorting a shard uses ``memory_bytes`` regardless
    of its size and spills the rest to shared storage. To handle skew, an anchor with more than ``crowded_segments``
    distinct segments is redistributed across the cluster, with each window as its own anchor. These three settings
    do not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    spark = documents.sparkSession
    texts = documents.select("doc_id", *document_key_columns(), to_utf8_bytes("text"))

    def find_repeated_spans() -> DataFrame:
        full_texts = texts.select(*DOCUMENT_KEY, lit(0).alias("start"), "text")
        segments = _find_shared_segments(full_texts, min_bytes, (min_bytes + 1) // 2)
        distinct_segments = _deduplicate_segments(segments)
        candidates = materialize(
            _load_candidate_segments(distinct_segments, texts, crowded_segments),
            "contested",
        )

        spill_dir = Location(spark, new_scratch_path(spark, "queues")).url()
        find_repeats = partial(
            _find_repeats_by_shard,
            min_bytes,
            shard_bytes,
            partial(Spill, spill_dir, memory_bytes),
        )
        shards = candidates.filter("not crowded").repartition(
            get_shuffle_partitions(spark), "anchor"
        )
        spans = _find_duplicate_spans(segments, distinct_segments).union(
            map_batches(
                shards.sortWithinPartitions("anchor"), find_repeats, _SPAN_SCHEMA
            )
        )
        if not (skewed_segments := candidates.filter("crowded")).isEmpty():
            windows = _find_shared_segments(skewed_segments, min_bytes, min_bytes)
            spans = spans.union(
                _find_duplicate_spans(windows, _deduplicate_segments(windows))
            )
        return spans.groupBy(DOCUMENT_KEY).agg(
            sort_array(collect_set(struct("start", "end"))).alias("spans")
        )

    texts_with_spans = texts.join(
        materialize_steps(spark, find_repeated_spans, "repeated-spans"),
        DOCUMENT_KEY,
        "left",
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_batches(
        texts_with_spans.select("doc_id", "text", "spans"), _remove_spans, schema
    )


def _find_shared_segments(fragments: DataFrame, window: int, gram: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once. Each text fragment begins at byte offset ``start``."""
    schema = f"{_SPAN_SCHEMA}, anchor long, digest long, periodic boolean"
    segments = materialize(
        map_batches(fragments, partial(_extract_segments, window, gram), schema),
        "segments",
    )
    anchors = segments.groupBy("anchor").agg(
        ((count("*") > 1) | F.max("periodic")).alias("shared")
    )
    anchors = materialize(anchors.filter("shared"), "shared-anchors")
    return materialize(segments.join(anchors, "anchor", "left_semi"), "shared-segments")


def _extract_segments(
    window: int, gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk, fragments in text_chunks(batches):
        texts = Texts.of_bytes(fragments)
        if texts.lengths.max() <= window:
            continue
        size = len(texts.symbols)
        ngrams_per_window = window - gram + 1
        ngram_hashes = texts.polynomials(
            slice(0, size - gram + 1), slice(gram, size + 1)
        )
        anchors, covered = ngram_hashes, 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            anchors = np.minimum(anchors[:-step], anchors[step:])
            covered = covered + step

        is_start = run_start_mask(anchors)
        is_start[texts.offsets[:-1][texts.lengths > window]] = True
        starts = _split_long_segments(
            ngrams_per_window, np.flatnonzero(is_start), len(anchors)
        )
        periodic = np.logical_or.reduceat(
            (ngram_hashes[ngrams_per_window - 1 :] == anchors) & ~is_start, starts
        )
        text_indices = np.searchsorted(texts.offsets, starts, "right") - 1
        ends = (
            np.minimum(
                np.append(starts[1:], len(anchors)) + window,
                texts.offsets[text_indices + 1],
            )
            - 1
        )
        starts, ends, text_indices, periodic = (
            array[ends - starts >= window]
            for array in (starts, ends, text_indices, periodic)
        )

        content, shift = (
            memoryview(texts.symbols),
            (chunk["start"].to_numpy() - texts.offsets[:-1])[text_indices],
        )
        digests = [
            xxhash.xxh3_64_intdigest(content[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield {
            "id": chunk["id"].take(text_indices),
            "tag": chunk["tag"].take(text_indices),
            "start": starts + shift,
            "end": ends + shift,
            "anchor": anchors[starts].view(np.int64),
            "digest": np.array(digests, np.uint64).view(np.int64),
            "periodic": periodic,
        }


def _split_long_segments(step: int, starts: np.ndarray, end: int) -> np.ndarray:
    """Split segments every ``step`` windows, since periodic text can keep the same anchor indefinitely."""
    num_splits = -(-np.diff(starts, append=end) // step)
    return np.repeat(starts, num_splits) + step * concat_ranges(0, num_splits)


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return each distinct segment with its occurrence count and the location of one occurrence."""
    grouped = segments.groupBy("anchor", "digest", "periodic")
    return materialize(
        grouped.agg(
            count("*").alias("copies"), F.min(struct(*_SPAN_COLUMNS)).alias("place")
        ),
        "variants",
    )


def _find_duplicate_spans(
    segments: DataFrame, distinct_segments: DataFrame
) -> DataFrame:
    return segments.join(
        distinct_segments.filter("copies > 1"), ["anchor", "digest"], "left_semi"
    ).select(_SPAN_COLUMNS)


def _load_candidate_segments(
    distinct_segments: DataFrame, texts: DataFrame, crowded_segments: int
) -> DataFrame:
    """Load the bytes of all distinct segments for anchors where a unique segment may still contain a repeated window."""
    segment_count = count("*")
    anchors = distinct_segments.groupBy("anchor").agg(
        ((F.min("copies") == 1) & ((segment_count > 1) | F.max("periodic"))).alias(
            "open"
        ),
        (segment_count > crowded_segments).alias("crowded"),
    )
    anchors = materialize(anchors.filter("open"), "open-anchors")
    locations = distinct_segments.join(anchors, "anchor").select(
        "anchor", "crowded", "place.*"
    )
    content = substring(
        "text", (col("start") + 1).cast("int"), (col("end") - col("start")).cast("int")
    )
    return locations.join(texts, DOCUMENT_KEY).select(
        "anchor", "crowded", *DOCUMENT_KEY, "start", content.alias("text")
    )


def _find_repeats_by_shard(
    window: int,
    shard_bytes: int,
    new_spill: Callable[[], Spill],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for _, shard_chunks in itertools.groupby(
        _assign_shards(batches, shard_bytes), key=lambda pair: pair[0]
    ):
        with new_spill() as spill:
            yield from _find_repeats_in_shard(
                (chunk for _, chunk in shard_chunks), window, spill
            )


def _assign_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    shard_id, size, last_anchor = 0, 0, None
    for chunk, _ in text_chunks(batches):
        anchors = chunk["anchor"].to_numpy()
        split_index = (
            np.searchsorted(anchors, last_anchor, "right")
            if size >= max(shard_bytes, 1)
            else len(chunk)
        )
        if split_index:
            yield shard_id, chunk[:split_index]
            size += chunk["text"][:split_index].nbytes
        if split_index < len(chunk):
            shard_id = shard_id + 1
            size = chunk["text"][split_index:].nbytes
            yield shard_id, chunk[split_index:]
        last_anchor = anchors[-1]


def _find_repeats_in_shard(
    chunks: Iterator[pa.RecordBatch], window: int, spill: Spill
) -> Iterator[Columns]:
    """Yield repeated spans: windows whose longest common prefix (LCP) with a suffix array neighbour is >= ``window``."""
    handles, sizes = [], []

    def encode_blocks() -> Iterator[np.ndarray]:
        for chunk in chunks:
            texts = Texts.of_bytes(chunk["text"].to_pylist())
            locations = [chunk[name].to_numpy() for name in ("id", "tag", "start")]
            handles.append(spill.put(np.stack([*locations, texts.offsets[:-1]])))
            sizes.append(len(texts.symbols))
            symbols = texts.symbols.astype(np.int16) + 1
            symbols[texts.offsets[1:] - 1] = 0
            yield symbols

    text = BlockedText(spill, encode_blocks(), alphabet=257)
    bounds = lengths_to_offsets(sizes)
    repeats = text.queue(bounds)
    for positions, lcp_next, lcp_prev in sort_suffixes(text):
        repeats.push(positions[np.maximum(lcp_next, lcp_prev) >= window, None])

    for rows in repeats.drain():
        block = np.searchsorted(bounds, rows[0, 0], "right") - 1
        ids, tags, starts, offsets = spill.take(handles[block])
        positions = rows[:, 0] - bounds[block]
        is_start = run_start_mask(positions - np.arange(len(positions)))
        run_starts = positions[is_start]
        run_ends = positions[np.roll(is_start, -1)]
        text_indices = np.searchsorted(offsets, run_starts, "right") - 1
        shift = (starts - offsets)[text_indices]
        yield {
            "id": ids[text_indices],
            "tag": tags[text_indices],
            "start": run_starts + shift,
            "end": run_ends + shift + window,
        }


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk, texts in text_chunks(batches):
        removed_bounds = [
            _merge_spans(spans or []) for spans in chunk["spans"].to_pylist()
        ]
        retained_ranges = (
            itertools.batched([0, *bounds, None], 2) for bounds in removed_bounds
        )
        deduplicated_texts = [
            b"".join(text[start:end] for start, end in ranges)
            for text, ranges in zip(texts, retained_ranges)
        ]
        flat_bounds = np.fromiter(
            itertools.chain.from_iterable(removed_bounds), np.int64
        )
        removed_spans = pa.StructArray.from_arrays(
            [flat_bounds[::2], flat_bounds[1::2]], ["start", "end"]
        )
        yield {
            "doc_id": chunk["doc_id"],
            "n_bytes": list(map(len, texts)),
            "removed": to_list_array(
                [len(bounds) // 2 for bounds in removed_bounds], removed_spans
            ),
            "kept": deduplicated_texts,
        }


def _merge_spans(spans: list[dict[str, int]]) -> list[int]:
    """Merge overlapping or adjacent spans into a flat ``[start, end, ...]`` list. Input must be sorted by start."""
    bounds = []
    for span in spans:
        if bounds and span["start"] <= bounds[-1]:
            bounds[-1] = max(bounds[-1], span["end"])
        else:
            bounds += [span["start"], span["end"]]
    return bounds
