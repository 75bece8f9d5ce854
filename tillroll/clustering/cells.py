"""Spatial partitioning of points, and the join between query points and the points indexed in each cell.

Space is partitioned into the Voronoi cells of a bounded number of pivots, following Lu, Shen, Chen and Ooi, "Efficient
Processing of k Nearest Neighbor Joins using MapReduce" (2012). The geometry gives a lower bound on the distance from
a point to any point in another cell, so a search only probes cells that could affect the result. Nearby cells form a
cell group (*district*), and a query point is shuffled to a group once, however many of its cells it probes.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, product
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillroll import arrays
from tillroll.clustering.centres import assign_cells, sample_points, init_centres
from tillroll.operators.ordering import long_array
from tillroll.operators.skew import get_shuffle_partitions
from tillroll.sources.scratch import checkpoint

# Everything this package collects or broadcasts has one entry per cell, so this bounds its size.
MAX_CELLS = 4_096
# Approximate number of rows a search processes at a time from each side of the join, regardless of cell size.
BLOCK_ROWS = 16_384
# Maximum blocks of a cell group's indexed points held by a task, and blocks of query points per streamed batch.
CELL_GROUP_BLOCKS = 32
QUERY_BATCH_BLOCKS = 4
# Target number of query splits per CPU core, across all cells.
SPLITS_PER_CORE = 3
# Small datasets are still spread over about this many cell groups to keep the CPU cores busy.
MIN_DISTRICTS = 16
_SAMPLE_PER_CELL = 32
# A row's tile and its position in the tile are packed into one integer, which Spark sorts much faster than two.
_POSITION_BITS = 16
# Lower bounds are relaxed by this fraction of the coordinates' magnitude to allow for floating-point error.
_MARGIN = 1e-6

CellProbes = Iterator[tuple[np.ndarray, pa.Table]]
PivotDistanceFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Cells:
    """Per-cell statistics: the pivot, the minimum and maximum point distance from it, and the point count."""

    pivots: np.ndarray
    inner_radii: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray

    @classmethod
    def vacant(cls, pivots: np.ndarray) -> Self:
        """Create empty cells for the given pivots."""
        return cls(
            pivots,
            np.zeros(len(pivots)),
            np.zeros(len(pivots)),
            np.zeros(len(pivots), np.int64),
        )

    def regions(self) -> np.ndarray:
        """Return each cell's region id, merging nearby cells down to at most the cell count of an exact search."""
        max_regions = _balanced_cell_count(self.sizes.sum())
        if len(self.pivots) <= max_regions:
            return np.arange(len(self.pivots))
        return arrays.find_nearest_centres(
            self.pivots,
            init_centres(self.pivots, max_regions, refinements=5, by_mass=max_regions),
        )

    def districts(self) -> np.ndarray:
        """Return each cell's group id, bisecting groups of nearby cells until each fits in a task.

        The smallest cells are scattered among all the others, so they form a separate group.
        """
        max_rows = min(CELL_GROUP_BLOCKS * BLOCK_ROWS, self.sizes.sum() / MIN_DISTRICTS)
        size_order = np.argsort(self.sizes, kind="stable")
        pending = np.split(
            size_order, [np.searchsorted(self.sizes[size_order].cumsum(), max_rows / 2)]
        )
        group_ids = np.full(len(self.sizes), -1)
        while pending:
            members = pending.pop()
            if len(members) == 1 or self.sizes[members].sum() <= max_rows:
                group_ids[members] = group_ids.max() + 1
                continue
            labels = arrays.find_nearest_centres(
                self.pivots[members],
                init_centres(self.pivots[members], 2, refinements=5),
            )
            pending += (
                [members[labels == 0], members[labels == 1]]
                if np.ptp(labels)
                else np.array_split(members, 2)
            )
        return group_ids

    def walls(
        self, vectors: np.ndarray, home: int
    ) -> Iterator[tuple[slice, np.ndarray, PivotDistanceFn]]:
        """Yield, in chunks, lower bounds on the distance from vectors in cell ``home`` to every cell's boundary.

        A cell's boundary is the hyperplane halfway between its pivot and the home pivot. All of its points lie
        beyond that plane and within the cell's radius of its pivot. Few boundaries are close, so pivot distances
        are computed on demand by a function that takes the required rows and cells.
        """
        scales = 2 * arrays.paired_distances(self.pivots, self.pivots[home])
        scales[home] = np.inf
        margin = _MARGIN * (np.abs(vectors).max() + np.abs(self.pivots).max())
        pivots = self.pivots - self.pivots[home]
        vectors = vectors - self.pivots[home]
        pivot_sq_norms = np.square(pivots).sum(axis=1)
        vector_sq_norms = np.square(vectors).sum(axis=1)
        tolerance = (
            8
            * (pivots.shape[1] + 8)
            * np.finfo(np.float64).eps
            * (pivot_sq_norms.max() + vector_sq_norms.max())
        )
        planes = np.ascontiguousarray(
            np.vstack(
                [-2 * pivots.T / scales, (pivot_sq_norms - tolerance) / scales - margin]
            )
        )
        vectors, scales[home] = np.column_stack([vectors, np.ones(len(vectors))]), 0

        def compute_pivot_distances(
            home_sq_dists: np.ndarray,
            boundary_dists: np.ndarray,
            rows: np.ndarray,
            cells: np.ndarray,
        ) -> np.ndarray:
            sq_dists = (
                home_sq_dists[rows]
                + (boundary_dists[rows, cells] + margin) * scales[cells]
            )
            return np.sqrt(np.maximum(sq_dists - tolerance, 0)) - margin

        for chunk in arrays.iter_row_chunks(len(vectors), len(pivots)):
            boundary_dists = vectors[chunk] @ planes
            yield chunk, boundary_dists, partial(
                compute_pivot_distances, vector_sq_norms[chunk], boundary_dists
            )


@dataclass(frozen=True)
class CellIndex:
    """A spatial index. ``residents`` holds the indexed points with their ``cell`` and ``offset`` from its pivot."""

    cells: Cells
    residents: DataFrame

    @classmethod
    def build(cls, points: DataFrame, pivots: np.ndarray) -> Self:
        """Build the index by assigning each point to the cell of its nearest pivot."""
        indexed_points = checkpoint(assign_cells(points, pivots))
        cells = Cells.vacant(pivots)
        cell_stats = indexed_points.groupBy("cell").agg(
            F.min("offset"), F.max("offset"), F.count("*")
        )
        for cell, *stats in cell_stats.collect():
            cells.inner_radii[cell], cells.radii[cell], cells.sizes[cell] = stats
        return cls(cells, indexed_points)

    def select(self, *columns: str) -> Self:
        """Return the index with only ``id``, ``vector``, ``cell`` and ``columns``, so joins shuffle less data."""
        return replace(
            self, residents=self.residents.select("id", "vector", "cell", *columns)
        )

    def first_blocks(self) -> Self:
        """Return the index restricted to the first block of each cell."""
        cells = replace(self.cells, sizes=np.minimum(self.cells.sizes, BLOCK_ROWS))
        return type(self)(
            cells, self.residents.filter(block_in_cell(self.cells.sizes) == 0)
        )

    def sampled(self, max_rows: int) -> Self:
        """Return the index with cells larger than ``max_rows`` downsampled to about that many points."""
        strides = np.maximum(1, -(-self.cells.sizes // max_rows))
        sampled_points = self.residents.filter(
            F.pmod(F.xxhash64("id", "cell"), lookup_by_cell(strides)) == 0
        )
        return type(self)(
            replace(self.cells, sizes=self.cells.sizes // strides), sampled_points
        )

    def visit(
        self,
        queries: DataFrame,
        search_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
        query_counts: np.ndarray | None = None,
        blocks_per_tile: int = 1,
    ) -> DataFrame:
        """Apply ``search_fn(queries, candidates)``, pairing each query once with each indexed point in its ``cell``.

        For a large cell, both sides of the join are split, and each pair of splits is a separate tile. A task keeps a
        tile's candidates in memory and streams its queries, so more queries need no extra copies of the candidates.
        Queries are ordered by their ``home`` cell if that column is present.
        """
        if query_counts is None:
            query_counts = self._count_by_cell(queries)
        index_splits = -(-block_counts(self.cells.sizes) // blocks_per_tile)
        batch_size = min(blocks_per_tile, QUERY_BATCH_BLOCKS) * BLOCK_ROWS
        target_splits = (
            SPLITS_PER_CORE * queries.sparkSession.sparkContext.defaultParallelism
        )
        query_splits = np.maximum(
            1,
            -(
                -query_counts
                // max(batch_size, query_counts @ index_splits // target_splits)
            ),
        )
        tile_counts = np.where(query_counts > 0, query_splits * index_splits, 0)
        first_tile = lookup_by_cell(
            work_item_offsets(
                tile_counts,
                query_counts / query_splits * self.cells.sizes / index_splits,
            )
        )
        grid_width = lookup_by_cell(index_splits)
        last_tile = first_tile + lookup_by_cell(tile_counts) - 1

        row_start = first_tile + _hash_bucket_in_cell(query_splits) * grid_width
        tiled_queries = queries.withColumn(
            "tile", F.explode(F.sequence(row_start, row_start + grid_width - 1))
        )
        tiled_candidates = self.residents.filter(
            lookup_by_cell(tile_counts) > 0
        ).withColumn(
            "tile",
            F.explode(
                F.sequence(
                    first_tile + _hash_bucket_in_cell(index_splits),
                    last_tile,
                    grid_width,
                )
            ),
        )

        def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for query_batch, candidates in _iter_query_batches(batches, batch_size):
                if len(results := search_fn(query_batch, candidates)):
                    yield from results.select(schema.names).to_batches()

        home_cell = F.col("home") if "home" in queries.columns else F.lit(0)
        sort_key = F.shiftleft(F.col("tile").cast("bigint"), _POSITION_BITS)
        tiled_candidates = tiled_candidates.select(
            "tile",
            sort_key,
            F.struct(*self.residents.columns),
            _placeholder_struct(queries),
        )
        tiled_queries = tiled_queries.select(
            "tile",
            sort_key + home_cell + 1,
            _placeholder_struct(self.residents),
            F.struct(*queries.columns),
        )
        partitioned = deal_out(
            tiled_candidates.union(tiled_queries).toDF("tile", "turn", "host", "guest"),
            "tile",
            tile_counts.sum(),
        )
        return partitioned.sortWithinPartitions("turn").mapInArrow(search_tiles, schema)

    def tour(
        self,
        queries: DataFrame,
        search_fn: Callable[[pa.Table, CellProbes], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Apply ``search_fn(queries, probes)``, pairing each query once with each point in its ``visits`` cells.

        Each probe holds the row indices of a block of queries that target one cell, and a block of that cell's points.
        """
        cell_groups = self.cells.districts()
        block_rows = BLOCK_ROWS
        group_sizes = np.bincount(cell_groups, self.cells.sizes).astype(np.int64)
        grouped_points = self.residents.withColumns(
            {"stop": F.col("cell"), "cell": lookup_by_cell(cell_groups)}
        )
        group_index = type(self)(
            replace(Cells.vacant(np.zeros((len(group_sizes), 0))), sizes=group_sizes),
            grouped_points,
        )

        def explode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (_explode_by_cell_group(batch, cell_groups) for batch in batches)

        def search_tile(query_batch: pa.Table, residents: pa.Table) -> pa.Table:
            return search_fn(
                query_batch.drop_columns("visits"),
                _iter_cell_probes(query_batch["visits"], residents, block_rows),
            )

        probed_groups = F.array_distinct(
            F.transform("visits", lambda cell: long_array(cell_groups)[cell])
        )
        query_counts = group_index._count_by_cell(
            queries.select(F.explode_outer(probed_groups).alias("cell"))
        )
        group_queries = queries.filter(F.size("visits") > 0).mapInArrow(
            explode_batches, arrays.extend_schema(queries, "cell bigint")
        )
        return group_index.visit(
            group_queries, search_tile, schema, query_counts, CELL_GROUP_BLOCKS
        )

    def _count_by_cell(self, df: DataFrame) -> np.ndarray:
        counts = np.zeros_like(self.cells.sizes)
        for cell, count in df.groupBy("cell").count().dropna().collect():
            counts[cell] = count
        return counts


def _placeholder_struct(df: DataFrame) -> Column:
    """Build a struct of nulls with the schema of ``df``. Arrays are empty, as null ones convert to Arrow very slowly."""
    placeholders = (
        F.array() if isinstance(field.dataType, ArrayType) else F.lit(None)
        for field in df.schema
    )
    return F.struct(
        *(
            value.cast(field.dataType).alias(field.name)
            for value, field in zip(placeholders, df.schema)
        )
    )


def _iter_query_batches(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield about ``batch_size`` queries at a time, together with all candidates in their tile.

    Within each tile, the candidate (``host``) rows must precede the query (``guest``) rows.
    """

    def to_table(chunks: list[pa.StructArray]) -> pa.Table:
        return pa.Table.from_struct_array(pa.concat_arrays(chunks))

    for tile, runs in groupby(
        (run for batch in batches for run in arrays.iter_key_runs(batch, "tile")),
        itemgetter(0),
    ):
        candidate_chunks, query_chunks = [], []
        for _, batch in runs:
            query_start = np.searchsorted(
                batch["turn"].to_numpy(), tile << _POSITION_BITS, "right"
            )
            if query_start or not candidate_chunks:
                candidate_chunks.append(batch["host"][:query_start])
            if query_start < len(batch):
                query_chunks.append(batch["guest"][query_start:])
            if sum(map(len, query_chunks)) >= batch_size:
                yield to_table(query_chunks), to_table(candidate_chunks)
                query_chunks = []
        if query_chunks:
            yield to_table(query_chunks), to_table(candidate_chunks)


def _explode_by_cell_group(
    queries: pa.RecordBatch, cell_groups: np.ndarray
) -> pa.RecordBatch:
    """Return one row per query and cell group, with the group id as ``cell`` and ``visits`` limited to that group."""
    rows, cells = _flatten_lists(queries["visits"])
    keys = rows * len(cell_groups) + cell_groups[cells]
    order = np.argsort(keys, kind="stable")
    unique_keys, output_rows = np.unique(keys[order], return_inverse=True)
    query_rows, group_ids = np.divmod(unique_keys, len(cell_groups))
    columns = {
        name: queries[name].take(query_rows)
        for name in queries.schema.names
        if name != "visits"
    }
    columns |= {
        "visits": arrays.to_lists(len(unique_keys), output_rows, cells[order]),
        "cell": group_ids,
    }
    return pa.record_batch(columns).select([*queries.schema.names, "cell"])


def _iter_cell_probes(
    visits: arrays.ArrowColumn, residents: pa.Table, block_rows: int
) -> CellProbes:
    rows, cells = _flatten_lists(visits)
    # Cell ids fit in 16-bit integers, which NumPy sorts in linear time.
    probe_order = np.argsort(cells.astype(np.int16), kind="stable")
    point_order = np.argsort(
        residents["stop"].to_numpy().astype(np.int16), kind="stable"
    )
    point_cells, (probed_cells, starts) = residents["stop"].to_numpy()[
        point_order
    ], np.unique(cells[probe_order], return_index=True)
    for cell, query_rows in zip(
        probed_cells.astype(point_cells.dtype), np.split(rows[probe_order], starts[1:])
    ):
        candidates = residents.take(
            point_order[
                np.searchsorted(point_cells, cell) : np.searchsorted(
                    point_cells, cell, "right"
                )
            ]
        )
        for query_start, candidate_start in product(
            range(0, len(query_rows), block_rows), range(0, len(candidates), block_rows)
        ):
            yield query_rows[query_start : query_start + block_rows], candidates[
                candidate_start : candidate_start + block_rows
            ]


def _flatten_lists(lists: arrays.ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    return arrays.flatten_struct_lists(lists)[0], pc.list_flatten(lists).to_numpy()


def choose_pivots(
    points: DataFrame, total: int, count: int | None = None
) -> np.ndarray:
    """Fit pivots for ``total`` points on a bounded sample.

    The pivots depend only on the points. They affect the cost of an exact search and the result of an approximate one.
    By default their number grows with the square root of ``total``, which balances the cost of finding a point's cell
    against that of searching it. Most pivots follow the data density, which keeps cell sizes similar.
    """
    count = min(count or _balanced_cell_count(total), MAX_CELLS)
    sample = sample_points(
        points.select("id", "vector"), total, count * _SAMPLE_PER_CELL
    )
    return init_centres(
        arrays.to_matrix(sample["vector"]), count, refinements=5, by_mass=count * 2 // 3
    )


def _balanced_cell_count(total: int) -> int:
    return math.ceil(math.sqrt(total) / 4)


def lookup_by_cell(values: np.ndarray) -> Column:
    """Look up the entry of ``values`` for each row's ``cell``."""
    return long_array(values)[F.col("cell")]


def block_counts(sizes: np.ndarray) -> np.ndarray:
    """Return the number of blocks in each cell, given the cell sizes."""
    return np.maximum(1, -(-sizes // BLOCK_ROWS))


def block_in_cell(sizes: np.ndarray) -> Column:
    """Return each row's block index within its ``cell``, based on a hash of its ``id``."""
    return _hash_bucket_in_cell(block_counts(sizes))


def _hash_bucket_in_cell(bucket_counts: np.ndarray) -> Column:
    return F.pmod(F.xxhash64("id"), lookup_by_cell(bucket_counts))


def block_number(sizes: np.ndarray) -> Column:
    """Return each row's zero-based block index across all cells."""
    counts = block_counts(sizes)
    return (
        lookup_by_cell(work_item_offsets(counts, sizes / counts)) + block_in_cell(sizes)
    ).cast("int")


def work_item_offsets(counts: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the start offset of each cell's ``counts`` work items, numbering all items by descending cost."""
    order = np.argsort(-costs, kind="stable")
    offsets = np.empty_like(counts)
    offsets[order] = np.cumsum(counts[order]) - counts[order]
    return offsets


def deal_out(df: DataFrame, number: str, count: int) -> DataFrame:
    """Repartition ``count`` work items round-robin by their index in the column named by ``number``.

    Hash partitioning would cause skew with a few expensive items, and adaptive query execution would coalesce
    partitions that are small in bytes but slow to compute.
    """
    num_partitions = max(1, min(int(count), get_shuffle_partitions(df.sparkSession)))
    # A redundant cast would hide the partitioning from downstream readers of a checkpoint of the result.
    if dict(df.dtypes)[number] != "int":
        df = df.withColumn(number, F.col(number).cast("int"))
    return df.repartitionById(num_partitions, number)
