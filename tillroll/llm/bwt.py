"""Build the suffix array, Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of many strings.

Implements the column-wise algorithm of Bauer, Cox, Rosone and Sciortino (2012). Each iteration extends every string's
current suffix by one symbol. The new suffix's position comes from that symbol's rank in the partial BWT, and its LCP
values from range minima between the symbol's occurrences. Each iteration reads the previous iteration's rows and
writes its own in a single pass, so rows can be spilled to files using only sequential I/O.
"""

import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyarrow.fs import FileSystem

from tillroll.llm.words import lengths_to_offsets

# Number of rows read per block. A buffer that fits in one block stays in memory.
BLOCK_ROWS = 1 << 18

# Each row packs three fields into one integer: the LCP with the previous row, the preceding symbol, the suffix offset.
_FIELD_BITS = 24
_FIELD_MASK = (1 << _FIELD_BITS) - 1
_MAX_STRING_LENGTH = (1 << 15) - 1


class SuffixBlock(NamedTuple):
    """A block of consecutive suffixes in sorted order. Every string also has an empty suffix; these sort first."""

    suffixes: np.ndarray
    transform: np.ndarray
    common_prefixes: np.ndarray


class _SpillBuffer:
    """A sequential write-once, read-once row buffer. Its spill file, if any, is deleted after reading."""

    def __init__(self, size: int, folder: str | None):
        self.size = size
        self._blocks = []
        self._sink = None
        if folder is not None and size > BLOCK_ROWS:
            self._system, spill_dir = FileSystem.from_uri(
                re.sub("^s3a:", "s3:", folder)
            )
            self._system.create_dir(spill_dir)
            self._path = f"{spill_dir}/{uuid.uuid4().hex}"
            self._sink = self._system.open_output_stream(self._path)

    def write(self, rows: np.ndarray) -> None:
        if self._sink is None:
            self._blocks.append(rows)
        else:
            self._sink.write(rows)

    def read(self) -> Iterator[np.ndarray]:
        if self._sink is None:
            yield from self._blocks
            return
        self._sink.close()
        with self._system.open_input_stream(self._path) as source:
            while block := source.read(8 * BLOCK_ROWS):
                yield np.frombuffer(block, np.int64).copy()
        self._system.delete_file(self._path)


def iter_sorted_suffixes(
    symbols: np.ndarray, lengths: np.ndarray, folder: str | None = None
) -> Iterator[SuffixBlock]:
    """Yield the sorted suffixes of concatenated non-empty strings of positive ``symbols``, as offsets into that array.

    The BWT uses 0 as the sentinel before the start of a string. Large buffers spill to files in ``folder``.
    """
    if (
        max(len(symbols), symbols.max()) + len(lengths) >= _FIELD_MASK
        or lengths.max() > _MAX_STRING_LENGTH
    ):
        raise ValueError("the collection is too large for one index")
    offsets = lengths_to_offsets(lengths)
    symbol_before = np.roll(symbols, 1)
    symbol_before[offsets[:-1]] = 0
    first_symbol_counts = np.zeros(symbols.max() + 1, np.int32)
    first_symbol_counts[0] = len(lengths)

    # A trailing sentinel row ensures that every new row is inserted before an existing one.
    buffer = _SpillBuffer(1, folder)
    buffer.write(np.zeros(1, np.int64))
    suffixes = offsets[1:]
    bwt_symbols = symbols[offsets[1:] - 1]
    positions = np.arange(len(lengths))
    prev_lcp = next_lcp = np.zeros(len(lengths), np.int64)
    while len(positions):
        symbol_mask = np.zeros(len(first_symbol_counts), bool)
        symbol_mask[bwt_symbols] = bwt_symbols > 0
        rows = (prev_lcp << _FIELD_BITS | bwt_symbols) << _FIELD_BITS | suffixes
        prev_buffer = buffer
        buffer = _SpillBuffer(buffer.size + len(rows), folder)
        seen_positions, seen_symbols, lcp_minima = _write_and_scan_blocks(
            _merge_new_rows(prev_buffer, rows, positions, next_lcp), buffer, symbol_mask
        )

        # Sorting by (symbol, position) makes consecutive occurrences of the same symbol adjacent.
        sorted_keys = np.concatenate(
            [
                [-1],
                np.sort(seen_symbols << _FIELD_BITS | np.arange(len(seen_symbols))),
                [1 << 62],
            ]
        )
        keys = bwt_symbols << _FIELD_BITS | np.searchsorted(seen_positions, positions)
        active_indices = np.argsort(keys)[np.count_nonzero(bwt_symbols == 0) :]
        keys = keys[active_indices]
        suffixes = suffixes[active_indices] - 1
        ranks = np.searchsorted(sorted_keys, keys)
        first_symbols = keys >> _FIELD_BITS
        np.add.at(first_symbol_counts, first_symbols, np.int32(1))
        positions = (
            np.cumsum(first_symbol_counts, dtype=np.int32)[first_symbols - 1]
            + ranks
            - np.searchsorted(sorted_keys, first_symbols << _FIELD_BITS)
        )
        prev_lcp, next_lcp = _compute_extended_lcp(
            lcp_minima,
            np.stack([sorted_keys[ranks - 1], keys]),
            np.stack([keys, sorted_keys[ranks + 1]]),
        )
        bwt_symbols = symbol_before[suffixes]

    remaining = buffer.size - 1
    for block in buffer.read():
        block, remaining = block[:remaining], remaining - len(block)
        yield SuffixBlock(
            block & _FIELD_MASK,
            block >> _FIELD_BITS & _FIELD_MASK,
            block >> 2 * _FIELD_BITS,
        )


def _merge_new_rows(
    buffer: _SpillBuffer, rows: np.ndarray, places: np.ndarray, next_lcp: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the buffer's blocks with ``rows`` inserted at ``places``, updating the LCP of each following row."""
    insert_offsets = places - np.arange(len(places))
    precedes_old_row = np.diff(insert_offsets, append=buffer.size) > 0
    for block in buffer.read():
        in_block = slice(*np.searchsorted(insert_offsets, [0, len(block)]))
        offsets = insert_offsets[in_block]
        update_mask = precedes_old_row[in_block]
        block[offsets[update_mask]] = (
            block[offsets[update_mask]] & ((1 << 2 * _FIELD_BITS) - 1)
            | next_lcp[in_block][update_mask] << 2 * _FIELD_BITS
        )
        yield np.insert(block, offsets, rows[in_block])
        insert_offsets = insert_offsets - len(block)


def _write_and_scan_blocks(
    blocks: Iterator[np.ndarray], buffer: _SpillBuffer, symbol_mask: np.ndarray
) -> list[np.ndarray]:
    """Write the blocks to ``buffer``, selecting the rows that match ``symbol_mask`` and the last row of each block.

    Returns each selected row's position, symbol and minimum LCP since the previous selected row.
    """
    block_results, rows_written = [], 0
    for block in blocks:
        buffer.write(block)
        symbols = block >> _FIELD_BITS & _FIELD_MASK
        is_selected = symbol_mask.take(symbols)
        is_selected[-1] = True
        indices = np.flatnonzero(is_selected)
        lcp_minima = (
            np.minimum.reduceat(block, np.concatenate([[0], indices[:-1] + 1]))
            >> 2 * _FIELD_BITS
        )
        block_results.append((rows_written + indices, symbols[indices], lcp_minima))
        rows_written += len(block)
    return [np.concatenate(chunks) for chunks in zip(*block_results)]


def _compute_extended_lcp(
    lcp_minima: np.ndarray, left_keys: np.ndarray, right_keys: np.ndarray
) -> np.ndarray:
    """Compute the LCP of suffix pairs after prepending their BWT symbols, using a range-minimum sparse table."""
    table = np.empty((len(lcp_minima).bit_length(), len(lcp_minima)), np.int16)
    table[0] = lcp_minima
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    lcp = np.zeros(left_keys.shape, np.int64)
    same_symbol = left_keys >> _FIELD_BITS == right_keys >> _FIELD_BITS
    start = (left_keys[same_symbol] & _FIELD_MASK) + 1
    stop = (right_keys[same_symbol] & _FIELD_MASK) + 1
    levels = np.frexp(stop - start)[1] - 1
    lcp[same_symbol] = 1 + np.minimum(
        table[levels, start], table[levels, stop - (1 << levels)]
    )
    return lcp
