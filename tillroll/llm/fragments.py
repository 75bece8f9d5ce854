"""Split texts into overlapping fragments so that identical windows always belong to fragments with the same key.

A window's *anchor* is its minimizer: the hash of the leftmost substring with the smallest hash, which depends only on
the window's content. Adjacent windows usually share an anchor, and a fragment is a run of such windows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillroll.llm.words import byte_lengths, doubling_steps, lengths_to_offsets

# Anchors are computed for this many windows at a time so that the arrays fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
_POSITION_MASK = np.uint64(0xFFFFF)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_into_fragments(
    texts: pa.Array, window: int, anchor_length: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Split binary texts of at least ``window`` bytes so that every window belongs to exactly one fragment.

    Returns each fragment's row index, along with its ``start`` offset, number of ``windows``, ``anchor`` and
    ``places``, the number of distinct anchor positions, which exceeds one only in periodic text.
    """
    offsets = lengths_to_offsets(byte_lengths(texts))
    run_starts, positions, anchors = map(
        np.concatenate,
        zip(*_iter_minimizers(b"".join(texts.to_pylist()), window, anchor_length)),
    )
    starts = np.union1d(run_starts, offsets[:-1])
    rows = np.searchsorted(offsets, starts, "right") - 1
    window_counts = (
        np.minimum(np.append(starts[1:], offsets[-1]), offsets[rows + 1] - window + 1)
        - starts
    )
    is_valid = window_counts > 0
    run_ids = np.searchsorted(run_starts, starts[is_valid], "right") - 1
    rows = rows[is_valid]
    window_counts = window_counts[is_valid]
    positions = positions[run_ids]
    anchors = anchors[run_ids]
    starts = starts[is_valid] - offsets[rows]

    # In periodic text, the same anchor recurs at a new position in every period. Merge these runs up to a length limit.
    is_new_position = _differs_from_previous(rows) | _differs_from_previous(positions)
    buckets = starts // (window - anchor_length + 1)
    boundaries = np.flatnonzero(
        _differs_from_previous(rows)
        | is_new_position
        & (_differs_from_previous(anchors) | _differs_from_previous(buckets))
    )
    return rows[boundaries], {
        "start": starts[boundaries].astype(np.int32),
        "windows": np.add.reduceat(window_counts, boundaries).astype(np.int32),
        "anchor": anchors[boundaries].view(np.int64),
        "places": np.add.reduceat(is_new_position, boundaries, dtype=np.int32),
    }


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding the end of the data."""
    return np.ndarray(len(data), "<u8", data + bytes(7), strides=(1,))


def _iter_minimizers(
    data: bytes, window: int, anchor_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each chunk, yield the window offsets where the minimizer may change, with its position and hash at each."""
    for chunk_start in range(0, len(data) - window + 1, _CHUNK_SIZE):
        hashes = _hash_substrings(
            data[chunk_start : chunk_start + _CHUNK_SIZE + window - 1], anchor_length
        )
        ranks = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        for step in doubling_steps(1, window - anchor_length + 1):
            ranks = np.minimum(ranks[:-step], ranks[step:])
        run_starts = np.flatnonzero(_differs_from_previous(ranks))
        positions = (ranks[run_starts] & _POSITION_MASK).astype(np.int64)
        yield chunk_start + run_starts, chunk_start + positions, hashes[positions]


def _hash_substrings(data: bytes, length: int) -> np.ndarray:
    width = min(length, 8)
    hashes = sliding_uint64(data)[: len(data) - width + 1] << np.uint64(64 - 8 * width)
    for step in doubling_steps(width, length):
        hashes = _mix_bits(hashes[:-step]) + hashes[step:]
    return _mix_bits(_mix_bits(hashes))


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first entry is always true."""
    return np.concatenate([[True], values[1:] != values[:-1]])
