"""Exact substring deduplication using suffix arrays.

A single index over the whole corpus would need one pass per byte of the longest document and could not be
partitioned. Texts are therefore split into short fragments (:mod:`fragments`) and shuffled by anchor. All copies of
a window land in the same bounded collection, where they are adjacent in the :mod:`bwt` index. Hashes are only used
for partitioning; duplicates are detected by comparing bytes.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.arrays import (
    extend_schema,
    flatten_struct_lists,
    to_lists,
    rebatch_by_key,
)
from tillroll.llm.bwt import iter_sorted_suffixes
from tillroll.llm.documents import doc_key
from tillroll.llm.fragments import split_into_fragments, sliding_uint64
from tillroll.llm.steps import stored, materialize_and_count
from tillroll.llm.words import (
    binary_array,
    byte_lengths,
    cuts,
    factorize,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from tillroll.operators.skew import get_shuffle_partitions, ensure_parallelism
from tillroll.sources.files import as_uri
from tillroll.sources.scratch import new_scratch_path

# An anchor with more than CROWD fragments is a hot key: identical fragments are pre-aggregated before the shuffle,
# and the distinct ones are split again with a longer anchor. Anchor lengths are given as fractions of the window.
CROWD = 1024
ANCHOR_SHARES = (0.4, 0.9, 1.0)
# Fragments from multiple anchors are batched into one index, up to this size.
COLLECTION_BYTES = 1 << 17

_REMOVAL_SCHEMA = "n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeated_substrings(
    documents: DataFrame, min_length: int = 400, external: bool = True
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_length`` bytes that occurs more than once.

    Returns one row per document with ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (maximal removed ranges,
    end-exclusive) and ``kept`` (the remaining bytes, which may start or end mid-character). All occurrences are
    removed, including the first. Matches are found in the original input and never cross document boundaries, but
    may overlap or repeat within a document. With ``external``, large indexes are built on disk in the shared scratch
    directory, which must be accessible to PyArrow.

    Null text is treated as empty, and long texts are never truncated. Duplicate rows count as separate documents,
    so they match each other and are all returned. ``doc_id`` may be null. Empty input produces an empty result.
    """
    if not 2 <= min_length <= 4096:
        raise ValueError("min_length must be between 2 and 4096")
    texts = documents.select(
        doc_key().alias("id"),
        F.coalesce("text", F.lit("")).cast("binary").alias("data"),
    )
    spark = documents.sparkSession
    folder = as_uri(spark, new_scratch_path(spark, "index")) if external else None
    anchor_lengths = [math.ceil(fraction * min_length) for fraction in ANCHOR_SHARES]
    runs = stored(
        _collect_sorted_distinct(
            _find_repeated_windows(texts, min_length, anchor_lengths, folder),
            "start",
            "windows",
        )
    )
    with_runs = texts.join(runs, "id", "left").select("id.doc_id", "data", "listed")
    return with_runs.mapInArrow(
        partial(_remove_spans, window=min_length),
        extend_schema(with_runs.select("doc_id"), _REMOVAL_SCHEMA),
    )


def _find_repeated_windows(
    texts: DataFrame, window: int, anchor_lengths: list[int], folder: str | None
) -> DataFrame:
    """Return runs of repeated windows (``id``, ``start``, ``windows``) for a DataFrame of ``id`` and ``data``."""
    anchor_length, *remaining_lengths = anchor_lengths
    fragments, skewed_count = materialize_and_count(
        _candidates(texts, window, anchor_length), F.col("crowded")
    )
    # Indexing costs far more than reading, so fix the partition count to prevent size-based coalescing.
    partitioned = fragments.filter("NOT crowded").repartition(
        get_shuffle_partitions(texts.sparkSession), "anchor"
    )
    runs = partitioned.sortWithinPartitions("anchor").mapInArrow(
        partial(_find_repeats_in_batches, window=window, folder=folder),
        extend_schema(texts.select("id"), "start int, windows int"),
    )
    if not skewed_count:
        return runs

    skewed = fragments.filter("crowded")
    digest = F.unhex(F.sha2("data", 256))
    distinct_fragments = stored(skewed.groupBy("data").count().withColumn("id", digest))
    full_run_cols = (
        F.lit(0).alias("start"),
        (F.length("data") - window + 1).alias("windows"),
    )
    fragment_runs = distinct_fragments.filter("count > 1").select("id", *full_run_cols)
    if remaining_lengths:
        fragment_runs = fragment_runs.union(
            _find_repeated_windows(
                distinct_fragments.select("id", "data"),
                window,
                remaining_lengths,
                folder,
            )
        )
    skewed_runs = skewed.withColumn("piece", digest).join(
        stored(fragment_runs.toDF("piece", "offset", "windows")), "piece"
    )
    return runs.union(
        skewed_runs.select("id", F.col("start") + F.col("offset"), "windows")
    )


def _candidates(texts: DataFrame, window: int, anchor_length: int) -> DataFrame:
    """Return fragments whose anchor was selected at multiple positions. Only these can contain a repeat."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "data"):
            rows, columns = split_into_fragments(batch["data"], window, anchor_length)
            yield pa.record_batch({"id": batch["id"].take(rows), **columns})

    texts = texts.filter(F.length("data") >= window)
    schema = extend_schema(
        texts.select("id"), "start int, windows int, anchor bigint, places int"
    )
    fragment_spans = stored(ensure_parallelism(texts).mapInArrow(split_batches, schema))
    anchor_stats = fragment_spans.groupBy("anchor").agg(
        F.sum("places").alias("total"), (F.count("*") > CROWD).alias("crowded")
    )
    repeated_anchors = stored(anchor_stats.filter("total > 1").drop("total"))
    candidate_spans = stored(
        _collect_sorted_distinct(
            fragment_spans.join(repeated_anchors, "anchor"),
            "start",
            "windows",
            "anchor",
            "crowded",
        )
    )
    data = F.substring("data", F.col("start") + 1, F.col("windows") + (window - 1))
    return (
        texts.join(candidate_spans, "id")
        .select("id", "data", F.inline("listed"))
        .withColumn("data", data)
        .drop("windows")
    )


def _collect_sorted_distinct(df: DataFrame, *fields: str) -> DataFrame:
    """Collect a sorted array of distinct entries per ``id``. Its size is bounded by the text's byte length."""
    return df.groupBy("id").agg(
        F.sort_array(F.collect_set(F.struct(*fields))).alias("listed")
    )


def _find_repeats_in_batches(
    batches: Iterator[pa.RecordBatch], window: int, folder: str | None
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "anchor"):
        codes = factorize(batch["data"])
        _, first_indices, occurrences = np.unique(
            codes, return_index=True, return_counts=True
        )
        distinct = batch.take(first_indices)
        is_repeated = _mark_repeats(
            distinct["data"],
            factorize(distinct["anchor"]),
            occurrences > 1,
            window,
            folder,
        )

        run_bounds = np.flatnonzero(np.diff(is_repeated, prepend=False))
        byte_offsets = lengths_to_offsets(byte_lengths(distinct["data"]))
        run_offsets = np.searchsorted(run_bounds[0::2], byte_offsets)
        run_counts = np.diff(run_offsets)[codes]
        rows = np.repeat(np.arange(len(batch)), run_counts)
        runs = concat_ranges(run_offsets[codes], run_counts)
        starts = (batch["start"].to_numpy() - byte_offsets[codes])[rows] + run_bounds[
            2 * runs
        ]
        window_counts = run_bounds[2 * runs + 1] - run_bounds[2 * runs]
        yield pa.record_batch(
            {
                "id": batch["id"].take(rows),
                "start": starts.astype(np.int32),
                "windows": window_counts.astype(np.int32),
            }
        )


def _mark_repeats(
    fragments: pa.Array,
    group_ids: np.ndarray,
    is_duplicated: np.ndarray,
    window: int,
    folder: str | None,
) -> np.ndarray:
    """Return a mask over the bytes of distinct fragments that is true where a repeated window starts.

    Every window of a duplicated fragment is a repeat, so groups with only duplicated fragments skip indexing.
    """
    sizes = byte_lengths(fragments)
    starts = lengths_to_offsets(sizes)[:-1]
    data = b"".join(fragments.to_pylist())
    is_repeated = np.zeros(len(data), bool)
    packed = sliding_uint64(data)
    is_repeated[
        concat_ranges(starts[is_duplicated], sizes[is_duplicated] - window + 1)
    ] = True

    pending_indices = np.flatnonzero(np.isin(group_ids, group_ids[~is_duplicated]))
    group_offsets = lengths_to_offsets(
        np.unique(group_ids[pending_indices], return_counts=True)[1]
    )
    for group_slice in cuts(
        np.diff(lengths_to_offsets(sizes[pending_indices])[group_offsets]),
        COLLECTION_BYTES,
    ):
        indices = pending_indices[
            group_offsets[group_slice.start] : group_offsets[group_slice.stop]
        ]
        for positions in _find_suffix_array_repeats(
            packed, starts[indices], sizes[indices], window, folder
        ):
            is_repeated[positions] = True
    return is_repeated


def _find_suffix_array_repeats(
    packed: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    window: int,
    folder: str | None,
) -> Iterator[np.ndarray]:
    """Yield byte positions whose suffix shares its first ``window`` bytes with an adjacent suffix array entry.

    Packing up to eight bytes into each symbol reduces the number of passes by the same factor. Each fragment
    produces one string per byte offset within a symbol, so a suffix still starts at every byte.
    """
    width = max(size for size in range(1, 9) if window % size == 0)
    lengths = ((sizes[:, None] - np.arange(width)) // width).ravel()
    has_window = lengths >= window // width
    positions = concat_ranges(
        (starts[:, None] + np.arange(width)).ravel()[has_window],
        lengths[has_window],
        width,
    )
    symbols = factorize(packed[positions] << np.uint64(64 - 8 * width)) + 1
    suffixes = np.zeros(1, np.int64)
    for block in iter_sorted_suffixes(symbols, lengths[has_window], folder):
        suffixes = np.concatenate([suffixes[-1:], block.suffixes])
        match_indices = np.flatnonzero(block.common_prefixes >= window // width)
        yield positions[suffixes[np.concatenate([match_indices, match_indices + 1])]]


def _remove_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "data"):
        sizes, data = byte_lengths(batch["data"]), b"".join(batch["data"].to_pylist())
        offsets = lengths_to_offsets(sizes)
        rows, starts, window_counts = flatten_struct_lists(
            batch["listed"], "start", "windows"
        )
        starts = offsets[rows] + starts
        max_ends = np.maximum.accumulate(starts + window_counts + window - 1)
        is_span_start = (np.diff(rows, prepend=-1) > 0) | (
            starts > np.roll(max_ends, 1)
        )
        rows, starts, ends = (
            rows[is_span_start],
            starts[is_span_start],
            max_ends[np.roll(is_span_start, -1)],
        )

        removed_counts = np.bincount(rows, ends - starts, len(batch)).astype(np.int64)
        spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
        )
        remaining_bytes = b"".join(
            data[start:stop] for start, stop in zip([0, *ends], [*starts, len(data)])
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": sizes,
                "n_removed": removed_counts,
                "spans": to_lists(len(batch), rows, spans),
                "kept": binary_array(remaining_bytes, sizes - removed_counts),
            }
        )
