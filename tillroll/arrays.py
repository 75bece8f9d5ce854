"""Executor-side helpers to convert vectors and neighbor lists between Arrow and NumPy and compute distances."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Batch = pa.Table | pa.RecordBatch
ArrowColumn = pa.Array | pa.ChunkedArray
SquaredDistanceBlocks = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, float]]

# Sorting an array of this type orders neighbors by distance, then by id.
NEIGHBOR_LIST_TYPE = "array<struct<distance: double, id: bigint>>"
# Distance matrices are computed in chunks of this many entries to fit in the CPU cache.
_MAX_CHUNK_ENTRIES = 1 << 18
# Minimum number of rows in a group to justify sorting the right side for it.
_SORTED_GROUP_ROWS = 64
# Minimum number of centres to justify a first pass in single precision.
_MANY_CENTRES_THRESHOLD = 32


def extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    """Return the schema of ``df`` with the columns declared in ``columns_ddl`` appended."""
    return StructType([*df.schema, *StructType.fromDDL(columns_ddl)])


def with_columns(batch: Batch, **columns: np.ndarray | pa.Array) -> Batch:
    """Return the Arrow table or batch with the given columns appended."""
    for name, values in columns.items():
        batch = batch.append_column(name, pa.array(values))
    return batch


def numbers(batch: Batch, *names: str) -> list[np.ndarray]:
    """Return the named scalar columns as NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def to_matrix(vectors: ArrowColumn, dtype: type = np.float64) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1).astype(dtype)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def flatten_struct_lists(lists: ArrowColumn, *fields: str) -> list[np.ndarray]:
    """Flatten lists of structs into an array of parent row indices followed by one array per requested field."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
    entries = pc.list_flatten(lists)
    values = (
        pc.struct_field(entries, name).to_numpy(zero_copy_only=False) for name in fields
    )
    return [np.repeat(np.arange(len(lists)), lengths), *values]


def to_lists(
    row_count: int, row_indices: np.ndarray, values: np.ndarray | pa.Array
) -> pa.Array:
    """Group values into one list per row. The input must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32), values
    )


def to_neighbor_lists(
    row_count: int, row_indices: np.ndarray, distances: np.ndarray, ids: np.ndarray
) -> pa.Array:
    """Build one ``NEIGHBOR_LIST_TYPE`` list per row. The input must be sorted by row index."""
    return to_lists(
        row_count,
        row_indices,
        pa.StructArray.from_arrays([distances, ids], ["distance", "id"]),
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer ``key`` so that no key spans batches. Group sizes must be bounded."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        pending = [batch[last_group_start:]]
        if last_group_start:
            yield batch[:last_group_start]
    yield from pending


def iter_key_runs(
    batch: pa.RecordBatch, key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the key value and rows of each consecutive run with the same integer ``key``."""
    keys = batch[key].to_numpy()
    return (
        (int(keys[start]), batch[start:stop])
        for start, stop in pairwise([*find_run_starts(keys), len(keys)])
    )


def iter_same_key_pairs(keys: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Yield ``(rows, offset)`` where ``keys[rows] == keys[rows + offset]``, from offset 1. Requires sorted integer keys."""
    padded = np.append(keys, ~keys[-1])
    rows = np.arange(len(keys))
    offset = 1
    while len(rows := rows[padded[rows + offset] == keys[rows]]):
        yield rows, offset
        offset += 1


def lookup_sorted_ids(
    sorted_ids: np.ndarray, lookup_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position of each lookup id in ``sorted_ids`` and a mask of the ids that were found."""
    positions = np.minimum(np.searchsorted(sorted_ids, lookup_ids), len(sorted_ids) - 1)
    return positions, sorted_ids[positions] == lookup_ids


def paired_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise Euclidean distances. Results are bitwise identical across tasks and argument order."""
    return np.sqrt(np.square(left - right).sum(axis=-1))


def squared_distances(
    left: np.ndarray, right: np.ndarray, dtype: type = np.float64
) -> Iterator[tuple[slice, np.ndarray, float]]:
    """Compute squared distances from chunks of ``left`` rows to all ``right`` rows by matrix multiplication.

    Yields the row slice, its distance matrix and a floating-point error bound. Use the matrix to prune
    candidate pairs; reported distances come from :func:`paired_distances`.
    """
    centre = right.mean(axis=0)
    left, right, error_bound = _build_distance_factors(
        left - centre, right - centre, dtype
    )
    right = np.ascontiguousarray(right.T)
    for rows in iter_row_chunks(len(left), right.shape[1]):
        yield rows, left[rows] @ right, error_bound


def iter_squared_distance_blocks(
    left: np.ndarray, right: np.ndarray, radii: np.ndarray, groups: np.ndarray
) -> SquaredDistanceBlocks:
    """Compute single-precision :func:`squared_distances` covering every pair within its ``left`` row's radius.

    Yields row indices, column indices, their distance matrix and its error bound. Each row appears at most once.
    Rows with the same value in ``groups`` should be close together. Distance along the axis from a group to ``right``
    is a lower bound on true distance, so with both sides sorted along it, each row needs at most a prefix of columns.

    Outlier rows have large radii and no common axis. They use another lower bound, the difference between two
    points' distances from the centre of ``right``, and so need only the columns farthest from that centre.
    """
    centre = right.mean(axis=0)
    left, right, error_bound = _build_distance_factors(
        left - centre, right - centre, np.float32
    )
    tolerance = (
        2
        * (len(centre) + 8)
        * np.finfo(np.float32).eps
        * np.sqrt(left[:, -2].max() + right[:, -1].max())
    )
    padded_radii = radii + tolerance

    def iter_blocks(
        rows: np.ndarray, columns: np.ndarray, widths: np.ndarray
    ) -> SquaredDistanceBlocks:
        order = np.flatnonzero(widths)
        order = order[np.argsort(-widths[order])]
        rows, widths = rows[order], widths[order]
        left_factors = left.take(rows, axis=0)
        right_factors = right.take(columns[: widths.max(initial=0)], axis=0)
        start = 0
        while start < len(rows):
            width = widths[start]
            chunk = slice(start, start + max(64, _MAX_CHUNK_ENTRIES // width))
            yield rows[chunk], columns[:width], left_factors[chunk] @ right_factors[
                :width
            ].T, error_bound
            start = chunk.stop

    radial_columns, radial_widths = _find_reachable_columns(
        -np.sqrt(right[:, -1]), padded_radii - np.sqrt(left[:, -2])
    )
    large_group_rows = np.flatnonzero(
        np.bincount(groups, radial_widths)[groups] >= _SORTED_GROUP_ROWS * len(right)
    )
    large_group_rows = large_group_rows[
        np.argsort(groups[large_group_rows], kind="stable")
    ]
    for rows in np.split(large_group_rows, find_run_starts(groups[large_group_rows]))[
        1:
    ]:
        group_vectors = left.take(rows, axis=0)[:, :-2]
        axis = -group_vectors.mean(axis=0).astype(np.float64)
        axis = (axis / (np.linalg.norm(axis) or 1.0)).astype(np.float32)
        columns, widths = _find_reachable_columns(
            right[:, :-2] @ axis / -2, group_vectors @ axis + padded_radii[rows]
        )
        use_projection = widths <= radial_widths[rows]
        radial_widths[rows[use_projection]] = 0
        yield from iter_blocks(rows[use_projection], columns, widths[use_projection])
    yield from iter_blocks(np.arange(len(left)), radial_columns, radial_widths)


def iter_pruned_distance_blocks(
    left: np.ndarray, right: np.ndarray, radii: np.ndarray, groups: np.ndarray
) -> SquaredDistanceBlocks:
    """Filter :func:`iter_squared_distance_blocks` to rows with a candidate within their radius, usually a minority."""
    for rows, columns, sq_distances, error_bound in iter_squared_distance_blocks(
        left, right, radii, groups
    ):
        in_range = sq_distances.min(axis=1) <= (
            np.square(radii[rows]) + error_bound
        ).astype(np.float32)
        if in_range.any():
            yield rows[in_range], columns, (
                sq_distances if in_range.all() else sq_distances[in_range]
            ), error_bound


def _find_reachable_columns(
    coordinates: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the columns within any row's threshold, by ascending coordinate, and the count within each threshold."""
    columns = np.flatnonzero(coordinates <= thresholds.max())
    columns = columns[np.argsort(coordinates[columns])]
    return columns, np.searchsorted(coordinates[columns], thresholds, "right")


def _build_distance_factors(
    left: np.ndarray, right: np.ndarray, dtype: type
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the squared-distance factors ``(x, |x|^2, 1)`` and ``(-2y, 1, |y|^2)`` and their product's error bound."""
    left_sq_norms, right_sq_norms = (
        np.einsum("ij,ij->i", side, side) for side in (left, right)
    )
    error_bound = float(
        2
        * (left.shape[1] + 8)
        * np.finfo(dtype).eps
        * (left_sq_norms.max() + right_sq_norms.max())
    )
    left_factors, right_factors = (
        np.empty((len(side), side.shape[1] + 2), dtype) for side in (left, right)
    )
    left_factors[:, :-2], left_factors[:, -2], left_factors[:, -1] = (
        left,
        left_sq_norms,
        1,
    )
    right_factors[:, :-2], right_factors[:, -2], right_factors[:, -1] = (
        -2 * right,
        1,
        right_sq_norms,
    )
    return left_factors, right_factors, error_bound


def iter_row_chunks(row_count: int, width: int) -> Iterator[slice]:
    """Yield row slices of a matrix with the given width, sized to fit in the CPU cache."""
    chunk_size = max(32, _MAX_CHUNK_ENTRIES // width)
    return (
        slice(start, min(start + chunk_size, row_count))
        for start in range(0, row_count, chunk_size)
    )


def find_run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal integer keys."""
    return np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))


def positions_in_runs(keys: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based position within its run of equal integer keys."""
    starts = find_run_starts(keys)
    return np.arange(len(keys)) - np.repeat(starts, np.diff(starts, append=len(keys)))


def find_nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centre. Only near ties require double precision."""
    nearest = (
        _find_unambiguous_nearest(vectors, centres)
        if len(centres) >= _MANY_CENTRES_THRESHOLD
        else np.full(len(vectors), -1)
    )
    if (unresolved := nearest < 0).any():
        blocks = squared_distances(vectors[unresolved], centres)
        nearest[unresolved] = np.concatenate(
            [sq_distances.argmin(axis=1) for _, sq_distances, _ in blocks]
        )
    return nearest


def _find_unambiguous_nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centre, or -1 if it is ambiguous within single-precision error."""
    nearest = np.empty(len(vectors), np.int64)
    with np.errstate(over="ignore", invalid="ignore"):
        for rows, sq_distances, error_bound in squared_distances(
            vectors, centres, np.float32
        ):
            min_indices = np.arange(len(sq_distances)), sq_distances.argmin(axis=1)
            minima, sq_distances[min_indices] = sq_distances[min_indices], np.inf
            unambiguous = np.isfinite(minima) & (
                sq_distances.min(axis=1) - minima
                > 2 * error_bound + np.finfo(np.float32).tiny
            )
            nearest[rows] = np.where(unambiguous, min_indices[1], -1)
    return nearest


def sum_by_group(
    groups: np.ndarray, vectors: np.ndarray, group_count: int
) -> np.ndarray:
    """Sum the vectors in each group."""
    return np.column_stack(
        [np.bincount(groups, column, group_count) for column in vectors.T]
    )
