"""Near-duplicate detection using SimHash fingerprints and the pigeonring principle (Qin and Xiao, 2018).

Fingerprints are split into segments arranged in a ring. If two are within Hamming distance ``max_distance``, there
is a start segment from which every chain of consecutive segments stays within its proportional share of that
distance. Fingerprints are bucketed by the leading segments of a chain, the rest of the chain prunes the candidate
pairs in each bucket, and only the remaining pairs get the full Hamming check. There are no false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.arrays import iter_same_key_pairs, numbers, rebatch_by_key
from tillroll.llm.components import union_find, with_root
from tillroll.llm.documents import doc_key, packed
from tillroll.llm.steps import stored, materialize_and_count
from tillroll.llm.words import Words, map_texts, lengths_to_offsets, concat_ranges
from tillroll.operators.ordering import long_array
from tillroll.operators.skew import lookup_join

# Larger buckets are split into tiles of about this many fingerprints, and each tile pair is compared independently.
TILE_ROWS = 256

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class SegmentRing:
    """The 64 bits of a fingerprint as a ring of ``2 * max_distance + 1`` segments."""

    max_distance: int

    @property
    def size(self) -> int:
        """The number of segments, chosen so that every viable chain starts with two exactly matching segments."""
        return 2 * self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.size

    def mask(self, start: int, length: int, skipped: tuple[int, ...] = ()) -> int:
        """Return the bitmask of a chain, excluding the segments at the ``skipped`` offsets within it."""
        segments = (
            (start + offset) % self.size
            for offset in range(length)
            if offset not in skipped
        )
        return sum(
            (1 << 64 * (segment + 1) // self.size) - (1 << 64 * segment // self.size)
            for segment in segments
        )

    def keys(self, fingerprint_count: int) -> list[tuple[int, int]]:
        """Return ``(start, mask)`` pairs such that near-duplicate fingerprints match under a mask of a viable start.

        Each mask covers a chain, excluding the segments that may contain its allowed differences. Longer chains
        need more masks but give wider keys, so this uses the shortest that can distinguish this many fingerprints.
        """
        min_segments = math.log2(max(fingerprint_count, 2)) * self.size / 64
        length = next(
            (n for n in range(2, self.size) if n - self.budget(n) >= min_segments),
            self.size,
        )
        patterns = [
            skipped
            for skipped in combinations(range(length), self.budget(length))
            if all(
                budget_used < self.budget(offset + 1)
                for budget_used, offset in enumerate(skipped)
            )
        ]
        return [
            (start, self.mask(start, length, skipped))
            for start in range(self.size)
            for skipped in patterns
        ]


def assign_simhash_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return one row per document with ``doc``, ``doc_id``, ``fingerprint`` and its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``first`` is the key of the
    component's first document, and ``component_id`` is that document's ``doc_id``, the smallest in the component.

    Null, empty or blank text has fingerprint 0 and is matched normally; long texts are never truncated. Duplicate
    rows are all returned. Null ids sort last, so ``component_id`` is null only if every id in the component is null.
    Empty input produces an empty result.
    """
    if shingle_words < 1 or not 0 <= max_distance <= 8:
        raise ValueError(
            "shingle_words must be positive, and max_distance between 0 and 8"
        )
    fingerprint_fn = partial(_compute_fingerprint_column, shingle_words=shingle_words)
    fingerprints = stored(
        map_texts(
            documents.select(doc_key(), "text"), fingerprint_fn, "fingerprint bigint"
        )
    )
    distinct, count = materialize_and_count(
        fingerprints.groupBy("fingerprint").agg(F.min("doc").alias("first"))
    )
    components = stored(
        with_root(
            distinct,
            find_hamming_components(distinct, max_distance, count),
            "fingerprint",
        )
    )
    representatives = components.groupBy("root").agg(F.min("first").alias("first"))
    groups = lookup_join(
        components.drop("first"), stored(representatives), "root"
    ).drop("root")
    id_cols = {"doc_id": F.col("doc.doc_id"), "component_id": F.col("first.doc_id")}
    return lookup_join(fingerprints, groups, "fingerprint").withColumns(id_cols)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per :func:`assign_simhash_groups` group: its first document, with all columns."""
    groups = assign_simhash_groups(documents, shingle_words, max_distance)
    representatives = packed(documents).join(
        groups.filter("doc = first"), "doc", "left_semi"
    )
    return representatives.dropDuplicates(["doc"]).select("row.*")


def find_hamming_components(
    fingerprints: DataFrame, max_distance: int, count: int
) -> DataFrame:
    """Build the union-find forest for a DataFrame of about ``count`` distinct ``fingerprint`` values."""
    ring = SegmentRing(max_distance)
    cells = (
        _assign_cells(fingerprints.select("fingerprint"), ring.keys(count))
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return union_find(
        cells.mapInArrow(partial(_find_spanning_edges, ring=ring), "a bigint, b bigint")
    )


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the SimHash of each text: a bit is set if it is set in more than half of the shingles' XXH64 hashes."""
    words = Words(texts, lower_ascii=True)
    word_bytes = np.frombuffer(words.data.translate(None, words.separators), np.uint8)
    lengths = words.ends - words.starts
    normalized = np.insert(word_bytes, np.cumsum(lengths), ord(" ")).tobytes()
    offsets = lengths_to_offsets(lengths + 1)

    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = words.counts - widths + (words.counts > 0)
    shingle_starts = concat_ranges(words.firsts[:-1], shingle_counts)
    rows = words.rows[shingle_starts]
    spans = zip(
        offsets[shingle_starts].tolist(),
        (offsets[shingle_starts + widths[rows]] - 1).tolist(),
    )
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(normalized[start:end], 42) for start, end in spans),
        "<u8",
        len(shingle_starts),
    )

    bit_counts = (
        np.bincount(rows << 8 | column, minlength=len(texts) << 8).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for column in hashes.view(np.uint8).reshape(-1, 8).T
    )
    majority = 2 * np.hstack(list(bit_counts)) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _compute_fingerprint_column(
    texts: pa.Array, shingle_words: int
) -> dict[str, np.ndarray]:
    return {"fingerprint": compute_fingerprints(texts, shingle_words)}


def _assign_cells(fingerprints: DataFrame, keys: list[tuple[int, int]]) -> DataFrame:
    """Replicate each fingerprint to its comparison cells. A ``cell`` is a bucket, or a tile pair of a large one."""
    starts, masks = np.array(keys, np.uint64).view(np.int64).T
    bucketed = fingerprints.select(
        "fingerprint", F.posexplode(long_array(masks)).alias("key", "mask")
    ).select(
        "fingerprint",
        long_array(starts)[F.col("key")].cast("tinyint").alias("start"),
        F.xxhash64("key", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
            "bucket"
        ),
    )
    tile_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / TILE_ROWS).alias("tiles")
    )
    tiled = bucketed.join(
        stored(tile_counts.filter("tiles > 1")), "bucket", "left"
    ).fillna({"tiles": 1})
    tile_id = F.pmod(F.xxhash64("fingerprint"), "tiles")
    replicated = tiled.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    cell = F.xxhash64("bucket", F.least(tile_id, "other"), F.greatest(tile_id, "other"))
    # Pairs within a tile are already compared in every cell it shares with another tile.
    return replicated.filter(
        (F.col("tiles") == 1) | (tile_id != F.col("other"))
    ).select(cell.alias("cell"), *bucketed.columns[:2])


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], ring: SegmentRing
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the matching pairs within cells, with at most one edge per fingerprint per batch."""
    lengths = range(3, ring.size)
    chain_masks = [
        np.array([ring.mask(start, length) for start in range(ring.size)], np.uint64)
        for length in lengths
    ]
    for batch in rebatch_by_key(batches, "cell"):
        cells, starts, fingerprints = numbers(batch, "cell", "start", "fingerprint")
        values, nodes = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(values))
        bits = fingerprints.view(np.uint64)
        for left, offset in iter_same_key_pairs(cells):
            left = left[roots[nodes[left]] != roots[nodes[left + offset]]]
            diff_bits = bits[left] ^ bits[left + offset]
            for length, masks in zip(lengths, chain_masks):
                is_viable = np.bitwise_count(
                    diff_bits & masks[starts[left]]
                ) <= ring.budget(length)
                left = left[is_viable]
                diff_bits = diff_bits[is_viable]
            left = left[np.bitwise_count(diff_bits) <= ring.max_distance]
            roots = _union_components(roots, nodes[left], nodes[left + offset])
        non_roots = np.flatnonzero(roots != np.arange(len(values)))
        yield pa.record_batch({"a": values[non_roots], "b": values[roots[non_roots]]})


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
