"""k-nearest-neighbour search by Euclidean distance, with ties broken by the smaller id.

Each query first searches one block of its own cell, which gives an upper bound on its neighbours' distances. It
then probes only the cells within that bound, and the results are merged.

The approximate search uses small cells and probes only the nearest, up to a budget that grows sublinearly with
the number of points. A cell that would use up most of the budget is sampled, and the neighbour lists of the queries
that searched it are then refined iteratively (:mod:`~tillroll.clustering.refining`).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll import arrays
from tillroll.arrays import NEIGHBOR_LIST_TYPE
from tillroll.clustering.cells import (
    CellIndex,
    Cells,
    CellProbes,
    block_counts,
    choose_pivots,
)
from tillroll.clustering.centres import assign_cells, sample_points
from tillroll.clustering.refining import refine_neighbors
from tillroll.functions.vectors import fingerprint
from tillroll.operators.ordering import long_array, top_rows
from tillroll.operators.skew import ensure_parallelism
from tillroll.sources.scratch import checkpoint

# In high dimensions a neighbour is rarely directly across a cell boundary. The approximate search crosses a boundary
# only if it is within this fraction of the query's distance bound.
APPROXIMATE_REACH = 0.3
# Target cell size for the approximate search. A query stops probing once it has scanned this many points, plus
# ROWS_PER_NEIGHBOR for each requested neighbour.
CELL_ROWS = 384
ROWS_PER_NEIGHBOR = 48
# Above this many points, a query's neighbours spread over more and more cells, so budget and reach have to grow.
FIXED_BUDGET_POINTS = 32_768
MAX_REACH = 0.5
# Cells are downsampled to this many rows or half the budget, whichever is larger.
SEARCH_BUDGET_ROWS = 4_096
# An outlier's own cell gives a loose bound. If the exact search would scan more than this fraction of all points,
# the bound is first tightened against a sample of about NUM_LANDMARKS points.
REMOTE_FRACTION = 0.25
NUM_LANDMARKS = 16_384
# A task reduces its results to the top k per query whenever it has buffered this many new entries.
_MAX_BUFFERED_ENTRIES = 1 << 21
# Exact distances are computed in batches of about this many pairs to amortise the call overhead.
_PAIR_BATCH_SIZE = 2_048
# Keeps a sum of distances an upper bound despite floating-point error.
_ROUND_UP_FACTOR = 1 + 1e-9


@dataclass(frozen=True)
class Neighborhoods:
    """``points`` has the query points' columns, their ``cell`` and ``offset``, and sorted ``neighbors``."""

    points: DataFrame
    cells: Cells

    def pairs(self) -> DataFrame:
        """Return one row per point and neighbour: ``id``, 1-based ``neighbor_rank``, ``neighbor_id``, ``distance``."""
        ranked = self.points.select(
            "id", F.posexplode("neighbors").alias("place", "neighbor")
        )
        return ranked.selectExpr(
            "id",
            "place + 1 AS neighbor_rank",
            "neighbor.id AS neighbor_id",
            "neighbor.distance AS distance",
        )


def nearest_neighbors(
    points: DataFrame,
    k: int,
    among: DataFrame | None = None,
    exact: bool = True,
    near_enough: float = 0.0,
) -> Neighborhoods:
    """Find each point's ``k`` nearest other points, or its ``k`` nearest points in ``among``.

    Every point gets ``k`` neighbours, or all candidates if there are fewer. If ``exact`` is false, a few may not be
    the true nearest, but their distances are still exact. The search may stop early for a point that has found
    ``k`` neighbours closer than ``near_enough``.
    """
    candidates = points if among is None else among.select("id", "vector")
    candidate_count = candidates.count()
    if candidate_count == 0:
        default_columns = {
            "cell": F.lit(0),
            "offset": F.lit(0.0),
            "neighbors": F.array().cast(NEIGHBOR_LIST_TYPE),
        }
        return Neighborhoods(
            points.withColumns(default_columns), Cells.vacant(np.zeros((0, 0)))
        )

    # Among duplicate vectors, only the k + 1 smallest ids can appear in any neighbour list.
    fingerprinted = candidates.withColumn("_equal", fingerprint("vector"))
    eligible = top_rows(fingerprinted, ["_equal"], ["id"], k + 1, "_copy").drop(
        "_equal", "_copy"
    )
    index = CellIndex.build(
        eligible,
        choose_pivots(
            candidates,
            candidate_count,
            None if exact else math.ceil(candidate_count / CELL_ROWS),
        ),
    )
    if among is None and index.cells.sizes.sum() == candidate_count:
        queries = index.residents
        query_counts = index.cells.sizes
    else:
        queries = checkpoint(
            assign_cells(ensure_parallelism(points), index.cells.pivots)
        )
        query_counts = None

    search = _TileSearch(
        k,
        among is None,
        *(() if exact else _approximate_limits(k, candidate_count)),
        near_enough=near_enough,
    )
    if exact and REMOTE_FRACTION * candidate_count > NUM_LANDMARKS:
        sample = sample_points(
            index.residents.select("id", "vector"), candidate_count, NUM_LANDMARKS
        )
        search = replace(search, landmarks=sample if len(sample) else None)
    max_cell_rows = max(SEARCH_BUDGET_ROWS, search.budget / 2)
    oversized_cells = (
        np.flatnonzero(index.cells.sizes > max_cell_rows) if among is None else []
    )
    search_index = index.sampled(int(max_cell_rows)) if len(oversized_cells) else index
    own_cell_results = checkpoint(
        _search_own_cell(search_index.select(), queries, query_counts, search)
    )
    other_cell_results = _search_other_cells(
        search_index.select(), own_cell_results, search
    )
    merged_neighbors = F.coalesce(
        _take_k_nearest(k, F.concat("neighbors", "more")), "neighbors"
    ).alias("neighbors")
    results = own_cell_results.join(other_cell_results, "id", "left")
    if not len(oversized_cells):
        return Neighborhoods(
            results.select(*queries.columns, merged_neighbors), index.cells
        )

    searched_sampled_cell = F.arrays_overlap(
        F.array_append("visits", F.col("cell").cast("bigint")),
        long_array(oversized_cells),
    )
    results = checkpoint(
        results.select(
            *queries.columns,
            merged_neighbors,
            searched_sampled_cell.alias("_saw_sample"),
        )
    )
    to_refine, finished = (
        results.filter(F.col("_saw_sample") == flag).drop("_saw_sample")
        for flag in (True, False)
    )
    return Neighborhoods(
        finished.unionByName(refine_neighbors(to_refine, k)), index.cells
    )


def _approximate_limits(k: int, candidate_count: int) -> tuple[float, float]:
    """Return the approximate search's reach and its budget, the number of candidates to scan per query."""
    scale = max(1, candidate_count / FIXED_BUDGET_POINTS) ** (2 / 3)
    return (
        min(APPROXIMATE_REACH * scale**0.25, MAX_REACH),
        (CELL_ROWS + ROWS_PER_NEIGHBOR * k) * scale,
    )


@dataclass(frozen=True)
class _TileSearch:
    """The nearest-neighbour search that a task runs on one tile."""

    k: int
    skip_self: bool
    reach: float = 1.0
    budget: float = math.inf
    near_enough: float = 0.0
    landmarks: pa.Table | None = None

    def nearest(
        self,
        queries: pa.Table,
        query_cells: np.ndarray,
        bounds: np.ndarray,
        probes: CellProbes,
    ) -> list[np.ndarray]:
        """Return each query's k nearest within its bound, as sorted query rows, distances and neighbour ids."""
        query_ids = queries["id"].to_numpy()
        query_vectors = arrays.to_matrix(queries["vector"])
        # Only the k smallest distances are kept up to date. They tighten the bounds from one probe to the next.
        top_k_distances = np.repeat(bounds[:, None], self.k, axis=1)
        bounds = bounds.copy()
        batches = [[np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]]
        buffered_count = 0
        for query_rows, candidates in probes:
            candidate_ids = candidates["id"].to_numpy()
            candidate_vectors = arrays.to_matrix(candidates["vector"])
            candidate_pairs = self._candidates(
                query_vectors.take(query_rows, axis=0),
                candidate_vectors,
                bounds[query_rows],
                query_cells[query_rows],
            )
            for rows, columns in _batch_pairs(candidate_pairs):
                rows = query_rows[rows]
                if self.skip_self:
                    not_self = query_ids[rows] != candidate_ids[columns]
                    rows, columns = rows[not_self], columns[not_self]
                distances = arrays.paired_distances(
                    query_vectors.take(rows, axis=0),
                    candidate_vectors.take(columns, axis=0),
                )
                _tighten_bounds(top_k_distances, bounds, rows, distances)
                batches.append([rows, distances, candidate_ids[columns]])
                if (
                    buffered_count := buffered_count + len(rows)
                ) > _MAX_BUFFERED_ENTRIES:
                    batches = [_select_top_k_entries(batches, bounds, self.k)]
                    buffered_count = 0
        return _select_top_k_entries(batches, bounds, self.k)

    def _candidates(
        self,
        query_vectors: np.ndarray,
        candidate_vectors: np.ndarray,
        bounds: np.ndarray,
        query_cells: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, candidate) indices for candidates that may be among the query's k nearest within its bound.

        The pairs are grouped by query.
        """
        for (
            rows,
            columns,
            squared_distances,
            error,
        ) in arrays.iter_pruned_distance_blocks(
            query_vectors, candidate_vectors, bounds, query_cells
        ):
            squared_bounds = np.square(bounds[rows])
            within_bound = (
                squared_distances
                <= (squared_bounds + error).astype(np.float32)[:, None]
            )
            if np.count_nonzero(within_bound) > self.k * len(within_bound):
                squared_bounds = np.minimum(
                    squared_bounds,
                    _kth_smallest_upper_bound(
                        squared_distances, self.k + self.skip_self
                    )
                    + error,
                )
                within_bound = (
                    squared_distances
                    <= (squared_bounds + error).astype(np.float32)[:, None]
                )
            block_rows, block_columns = np.divmod(
                np.flatnonzero(within_bound), len(columns)
            )
            if len(block_rows):
                yield rows[block_rows], columns[block_columns]

    def at_home(
        self, queries: pa.Table, candidates: pa.Table, cells: Cells
    ) -> pa.Table:
        """Search one block of the queries' own cell, and list the cells that each query still has to probe."""
        query_count = len(queries)
        own_cell = queries["cell"][0].as_py()
        # Any cell with more than k points gives an initial upper bound on the neighbours' distances.
        max_cell_distances = (
            arrays.paired_distances(cells.pivots, cells.pivots[own_cell]) + cells.radii
        )
        bounds = (
            queries["offset"].to_numpy()
            + max_cell_distances[cells.sizes > self.k].min(initial=np.inf)
        ) * _ROUND_UP_FACTOR
        probes = iter([(np.arange(query_count), candidates)] if len(candidates) else [])
        rows, distances, ids = self.nearest(
            queries, queries["cell"].to_numpy(), bounds, probes
        )
        neighbor_counts = np.bincount(rows, minlength=query_count)
        has_k_neighbors = neighbor_counts == self.k
        bounds[has_k_neighbors] = distances[
            np.cumsum(neighbor_counts)[has_k_neighbors] - 1
        ]
        can_stop_early = has_k_neighbors & (bounds < self.near_enough)

        is_unsearched = cells.sizes > 0
        if block_counts(cells.sizes)[own_cell] == 1:
            is_unsearched[own_cell] = False
        else:
            # The block was only a sample. Queries that continue will probe the whole cell and find these again.
            rows, distances, ids = (
                values[can_stop_early[rows]] for values in (rows, distances, ids)
            )

        # A query with fewer than k neighbours always searches exactly, so that it gets a full list.
        boundary_limits = np.where(has_k_neighbors, self.reach * bounds, bounds)
        probe_lists = []
        boundary_limits[can_stop_early] = -np.inf
        budgets = np.where(
            has_k_neighbors,
            self.budget - cells.sizes[own_cell] * (not is_unsearched[own_cell]),
            np.inf,
        )
        for chunk, boundary_distances, get_pivot_distances in cells.walls(
            arrays.to_matrix(queries["vector"]), own_cell
        ):
            chunk_rows, probe_cells = np.divmod(
                np.flatnonzero(boundary_distances <= boundary_limits[chunk, None]),
                len(is_unsearched),
            )
            should_probe = is_unsearched[probe_cells] & (
                get_pivot_distances(chunk_rows, probe_cells) - cells.radii[probe_cells]
                <= bounds[chunk][chunk_rows]
            )
            chunk_rows = chunk_rows[should_probe]
            probe_cells = probe_cells[should_probe]
            if self.budget < math.inf:
                chunk_rows, probe_cells = _select_cells_within_budget(
                    chunk_rows,
                    probe_cells,
                    boundary_distances[chunk_rows, probe_cells],
                    cells.sizes,
                    budgets[chunk],
                )
            probe_lists.append(
                arrays.to_lists(len(boundary_distances), chunk_rows, probe_cells)
            )
        neighbors = arrays.to_neighbor_lists(query_count, rows, distances, ids)
        probe_lists = pa.concat_arrays(probe_lists)
        if self.landmarks is not None:
            scan_sizes = np.bincount(
                arrays.flatten_struct_lists(probe_lists)[0],
                cells.sizes[probe_lists.flatten().to_numpy()],
                query_count,
            )
            if len(
                outliers := np.flatnonzero(
                    scan_sizes > REMOTE_FRACTION * cells.sizes.sum()
                )
            ):
                bounds[outliers] = np.minimum(
                    bounds[outliers], self._landmark_bounds(queries.take(outliers))
                )
        return arrays.with_columns(
            queries, neighbors=neighbors, bound=bounds, visits=probe_lists
        )

    def _landmark_bounds(self, queries: pa.Table) -> np.ndarray:
        """Return a radius for each query that contains at least k landmarks other than the query itself."""
        query_vectors = arrays.to_matrix(queries["vector"])
        landmark_vectors = arrays.to_matrix(self.landmarks["vector"])
        squared_bounds = [
            _kth_smallest_upper_bound(
                squared_distances, self.k + self.skip_self
            ).astype(np.float64)
            + error
            for _, squared_distances, error in arrays.squared_distances(
                query_vectors, landmark_vectors, np.float32
            )
        ]
        return np.sqrt(np.concatenate(squared_bounds)) * _ROUND_UP_FACTOR

    def abroad(self, queries: pa.Table, probes: CellProbes) -> pa.Table:
        """Search a group of cells for neighbours within each query's bound, omitting queries with no matches."""
        rows, distances, ids = self.nearest(
            queries, *arrays.numbers(queries, "home", "bound"), probes
        )
        matched_rows = rows[arrays.find_run_starts(rows)]
        neighbors = arrays.to_neighbor_lists(
            len(matched_rows), np.searchsorted(matched_rows, rows), distances, ids
        )
        return pa.table({"id": queries["id"].take(matched_rows), "found": neighbors})


def _batch_pairs(
    pairs: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[np.ndarray]:
    """Combine chunks of (row, column) indices into batches of up to ``_PAIR_BATCH_SIZE``. Larger chunks stay whole."""
    chunks, buffered_count = [], 0
    for chunk in pairs:
        if chunks and buffered_count + len(chunk[0]) > _PAIR_BATCH_SIZE:
            yield np.concatenate(chunks, axis=1)
            chunks, buffered_count = [], 0
        chunks.append(chunk)
        buffered_count += len(chunk[0])
    if chunks:
        yield np.concatenate(chunks, axis=1)


def _tighten_bounds(
    top_k_distances: np.ndarray,
    bounds: np.ndarray,
    rows: np.ndarray,
    distances: np.ndarray,
) -> None:
    """Merge distances, grouped by row, into ``top_k_distances`` in place, and set each bound to the k-th smallest."""
    positions = arrays.positions_in_runs(rows)
    k = top_k_distances.shape[1]
    matched_rows = rows[positions == 0]
    merged = np.full((len(matched_rows), k + positions.max(initial=0) + 1), np.inf)
    merged[:, :k], merged[np.cumsum(positions == 0) - 1, k + positions] = (
        top_k_distances[matched_rows],
        distances,
    )
    merged.sort(axis=1)
    top_k_distances[matched_rows], bounds[matched_rows] = (
        merged[:, :k],
        merged[:, k - 1],
    )


def _select_top_k_entries(
    batches: list[list[np.ndarray]], bounds: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return each row's ``k`` nearest entries within its bound across all batches, sorted by row, distance and id."""
    rows, distances, ids = (np.concatenate(parts) for parts in zip(*batches))
    within_bound = distances <= bounds[rows]
    rows = rows[within_bound]
    distances = distances[within_bound]
    ids = ids[within_bound]
    # Sorting on one integer key is several times faster than on three keys. The rare ties are then broken by id.
    sort_keys = rows * len(rows) + np.unique(distances, return_inverse=True)[1]
    order = np.argsort(sort_keys)
    duplicate_positions = np.flatnonzero(np.diff(sort_keys[order]) == 0)
    tie_positions = np.union1d(duplicate_positions, duplicate_positions + 1)
    tied = order[tie_positions]
    order[tie_positions] = tied[np.lexsort((ids[tied], sort_keys[tied]))]
    order = order[arrays.positions_in_runs(rows[order]) < k]
    return [rows[order], distances[order], ids[order]]


def _select_cells_within_budget(
    rows: np.ndarray,
    cells: np.ndarray,
    boundary_distances: np.ndarray,
    cell_sizes: np.ndarray,
    budgets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Select each row's cells, nearest first, while the preceding cells hold fewer points than its budget."""
    ranks = np.unique(boundary_distances, return_inverse=True)[1]
    cells = np.sort((rows * len(rows) + ranks) * len(cell_sizes) + cells) % len(
        cell_sizes
    )
    prefix_sums = np.cumsum(cell_sizes[cells]) - cell_sizes[cells]
    within_budget = (
        prefix_sums - prefix_sums[np.arange(len(rows)) - arrays.positions_in_runs(rows)]
        < budgets[rows]
    )
    return rows[within_budget], cells[within_budget]


def _kth_smallest_upper_bound(matrix: np.ndarray, k: int) -> np.ndarray:
    """Return a close upper bound on each row's k-th smallest entry: the k-th smallest of its column-group minima."""
    if matrix.shape[1] < k:
        return np.full(len(matrix), np.inf)
    group_count = min(matrix.shape[1], 8 * k)
    minima = (
        matrix[:, : matrix.shape[1] // group_count * group_count]
        .reshape(len(matrix), -1, group_count)
        .min(axis=1)
    )
    return np.partition(minima, k - 1, axis=1)[:, k - 1]


def _search_own_cell(
    index: CellIndex,
    queries: DataFrame,
    query_counts: np.ndarray | None,
    search: _TileSearch,
) -> DataFrame:
    cells = index.cells

    def search_tile(tile_queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return search.at_home(tile_queries, candidates, cells)

    schema = arrays.extend_schema(
        queries, f"neighbors {NEIGHBOR_LIST_TYPE}, bound double, visits array<bigint>"
    )
    return index.first_blocks().visit(queries, search_tile, schema, query_counts)


def _search_other_cells(
    index: CellIndex, own_cell_results: DataFrame, search: _TileSearch
) -> DataFrame:
    queries = own_cell_results.selectExpr(
        "id", "vector", "cell AS home", "bound", "visits"
    )
    matches = index.tour(
        queries,
        search.abroad,
        StructType.fromDDL(f"id bigint, found {NEIGHBOR_LIST_TYPE}"),
    )
    return matches.groupBy("id").agg(
        _take_k_nearest(search.k, F.flatten(F.collect_list("found"))).alias("more")
    )


def _take_k_nearest(k: int, neighbors: Column) -> Column:
    return F.slice(F.sort_array(neighbors), 1, k)
