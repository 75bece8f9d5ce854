"""Contract points into *basins*: trees rooted at local density peaks.

Every edge of a point weighs at least its core distance, and an edge to a denser neighbour weighs exactly that.
Some minimum spanning tree therefore contains one such edge for every point that has one. Only neighbours in a
point's own block are considered, so each basin is computed by a single task and is never larger than a block.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll import arrays
from tillroll.clustering.anchors import Anchors, CellTree
from tillroll.clustering.cells import block_counts, block_number, deal_out
from tillroll.clustering.spanning import find_local_roots

_PASSTHROUGH_COLUMNS = ["id", "vector", "cell", "offset", "core"]
_BASIN_COLUMNS_SCHEMA = (
    f"parent bigint, basin bigint, is_copy boolean, links {arrays.NEIGHBOR_LIST_TYPE}"
)


def assign_basins(points: DataFrame, anchors: Anchors) -> DataFrame:
    """Assign each point to a basin, replacing ``neighbors`` with the following columns.

    ``parent``     the id of the denser point it attaches to, or its own id if it is the root
    ``basin``      the id of the basin's root
    ``is_copy``    whether it duplicates the vector of a smaller id in its block, which then represents it
    ``links``      its edges that may leave the basin; together they connect all basins
    """
    anchor_parents = CellTree.span(anchors.links()).parents

    def process_block(block: pa.Table) -> pa.Table:
        return _assign_block_basins(block.sort_by("id"), anchors, anchor_parents)

    with_block = points.withColumn("block", block_number(anchors.cell_sizes))
    blocks = deal_out(
        with_block, "block", block_counts(anchors.cell_sizes).sum()
    ).groupBy("block")
    return blocks.applyInArrow(
        process_block,
        arrays.extend_schema(
            points.select(*_PASSTHROUGH_COLUMNS), _BASIN_COLUMNS_SCHEMA
        ),
    )


def _assign_block_basins(
    block: pa.Table, anchors: Anchors, anchor_parents: np.ndarray
) -> pa.Table:
    ids, cores = arrays.numbers(block, "id", "core")
    vectors = arrays.to_matrix(block["vector"])
    cell = block["cell"][0].as_py()
    rows, distances, neighbor_ids = arrays.flatten_struct_lists(
        block["neighbors"], "distance", "id"
    )
    neighbor_rows, in_block = arrays.lookup_sorted_ids(ids, neighbor_ids)

    is_anchor = ids == anchors.ids[cell]
    canonical_rows = np.where(
        is_anchor, np.arange(len(ids)), _find_first_occurrences(vectors)
    )
    is_duplicate = canonical_rows != np.arange(len(ids))
    # The maximum neighbour distance sorts like the core distance, but breaks ties between cores clamped to a minimum.
    max_distances = np.zeros(len(ids))
    np.maximum.at(max_distances, rows, distances)
    parents = np.where(
        is_duplicate,
        canonical_rows,
        _find_densest_neighbors(
            max_distances[canonical_rows], rows[in_block], neighbor_rows[in_block]
        ),
    )
    basins = find_local_roots(parents)
    outgoing = np.flatnonzero(
        ~is_duplicate[rows] & ~(in_block & (basins[neighbor_rows] == basins[rows]))
    )
    outgoing = outgoing[
        _find_non_dominated_links(cores, basins, rows[outgoing], neighbor_ids[outgoing])
    ]

    # Also connect each basin to the cell's anchor by its minimum-weight edge. The anchor's own basin is already
    # connected to it, so the anchor links to its parent cell's anchor instead.
    target_cells = np.where(is_anchor, anchor_parents[cell], cell)
    weights = np.maximum(
        cores, arrays.paired_distances(vectors, anchors.vectors[target_cells])
    )
    source_rows = _argmin_by_group(basins, np.where(is_anchor, -1.0, weights))

    rows = np.append(rows[outgoing], source_rows)
    distances = np.append(distances[outgoing], weights[source_rows])
    neighbor_ids = np.append(
        neighbor_ids[outgoing], anchors.ids[target_cells[source_rows]]
    )
    order = np.argsort(rows, kind="stable")
    return arrays.with_columns(
        block.select(_PASSTHROUGH_COLUMNS),
        parent=ids[parents],
        basin=ids[basins],
        is_copy=is_duplicate,
        links=arrays.to_neighbor_lists(
            len(ids), rows[order], distances[order], neighbor_ids[order]
        ),
    )


def _find_first_occurrences(vectors: np.ndarray) -> np.ndarray:
    """Return, for each row, the index of the first row with the same vector."""
    row_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
    _, first_indices, inverse = np.unique(
        row_bytes, return_index=True, return_inverse=True
    )
    return first_indices[inverse]


def _find_densest_neighbors(
    cores: np.ndarray, rows: np.ndarray, neighbor_rows: np.ndarray
) -> np.ndarray:
    """Return the densest row among each row and its neighbours. Ties go to the earlier row to prevent cycles."""
    density_order = np.argsort(cores, kind="stable")
    ranks = np.argsort(density_order)
    best_ranks = ranks.copy()
    np.minimum.at(best_ranks, rows, ranks[neighbor_rows])
    return density_order[best_ranks]


def _find_non_dominated_links(
    cores: np.ndarray, basins: np.ndarray, rows: np.ndarray, target_ids: np.ndarray
) -> np.ndarray:
    """Return the indices of edges that could be the minimum-weight edge from their basin to their target.

    The edges must be sorted by source row. They rank by weight and then by id, so an edge is dominated by one with
    the same basin and target from any earlier row that is at least as dense.
    """
    order = np.lexsort((target_ids, basins[rows]))
    groups = np.cumsum(
        (np.diff(target_ids[order], prepend=0) != 0)
        | (np.diff(basins[rows[order]], prepend=0) != 0)
    )
    # Offset each group's ranks below the previous group's, so a single cumulative minimum handles all groups.
    offset_ranks = np.unique(cores, return_inverse=True)[1][rows[order]] - groups * len(
        cores
    )
    return order[arrays.find_run_starts(np.minimum.accumulate(offset_ranks))]


def _argmin_by_group(groups: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the lowest-cost row in each group."""
    order = np.lexsort((costs, groups))
    return order[np.unique(groups[order], return_index=True)[1]]
