"""Find *bridges*: edges between basins that are candidates for the minimum spanning tree.

The basins' neighbor links connect all basins and yield an initial spanning tree. Another edge improves that tree only
if its weight is below the maximum weight on the tree path between its endpoints. An edge's weight is at least the core
distance of each endpoint, so most points in a dense cluster can be pruned from the search.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll import arrays
from tillroll.clustering.anchors import Anchors, CellTree
from tillroll.clustering.cells import CellIndex, Cells, CellProbes, lookup_by_cell
from tillroll.clustering.spanning import (
    EDGE_COLUMNS,
    find_spanning_forest_edges,
    build_spanning_tree,
)
from tillroll.operators.skew import find_hot_keys, lookup_join
from tillroll.sources.scratch import as_parquet, checkpoint

BRIDGE_SCHEMA = "a bigint, b bigint, weight double, low_id bigint, high_id bigint"


def find_neighbor_bridges(basins: DataFrame) -> DataFrame:
    """Return the neighbor links whose endpoints are in different basins, ``a`` and ``b``."""
    links = basins.select(
        "id", "core", "basin", F.inline("links").alias("distance", "other")
    )
    neighbors = basins.selectExpr("id AS other", "core AS other_core", "basin AS b")
    return (
        lookup_join(links, neighbors, "other")
        .filter("basin != b")
        .select(
            F.col("basin").alias("a"),
            "b",
            F.greatest("distance", "core", "other_core").alias("weight"),
            F.least("id", "other").alias("low_id"),
            F.greatest("id", "other").alias("high_id"),
        )
    )


def find_exact_bridges(basins: DataFrame, cells: Cells, anchors: Anchors) -> DataFrame:
    """Return a set of bridges that contains a minimum spanning tree of the basins.

    The result includes the edges of the initial tree and all bridges that improve on it.
    """
    initial_tree = build_spanning_tree(find_neighbor_bridges(basins))
    peaks = basins.filter("id = basin").select("basin", "cell")
    chains = as_parquet(
        peaks.join(initial_tree.chains.withColumnRenamed("vertex", "basin"), "basin")
    )
    # Each anchor is the density peak of its basin, so this yields one row per cell.
    anchor_chains = chains.filter(
        F.col("basin") == lookup_by_cell(anchors.ids)
    ).selectExpr("cell", "chain AS anchor_chain")
    cell_tree = _build_bounding_tree(anchors, anchor_chains)

    # Two basins are connected at the maximum exit weight of the branches that they do not share.
    unshared_branches = F.concat(
        F.array_except("chain", "anchor_chain"), F.array_except("anchor_chain", "chain")
    )
    anchor_weight = F.coalesce(
        F.array_max(unshared_branches["exit"]), F.lit(0.0)
    ).alias("to_anchor")
    anchor_weights = chains.join(F.broadcast(anchor_chains), "cell").select(
        "basin", anchor_weight
    )
    unique_points = basins.filter("NOT is_copy").select(
        "id", "vector", "core", "basin", "cell", "offset"
    )
    queries = (
        unique_points.join(anchor_weights, "basin")
        .withColumnRenamed("cell", "home")
        .sortWithinPartitions("home")
    )

    def plan_partition_probes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for home_cell, points in arrays.iter_key_runs(batch, "home"):
                yield _plan_cell_probes(
                    points, home_cell, cells, anchors.cores, cell_tree
                )

    planned_queries = queries.mapInArrow(
        plan_partition_probes, arrays.extend_schema(queries, "visits array<bigint>")
    )
    index = CellIndex(cells, unique_points).select("core", "basin")
    search = partial(_find_cell_group_bridges, cell_tree=cell_tree)
    candidate_bridges = index.tour(
        checkpoint(planned_queries.drop("offset")),
        search,
        StructType.fromDDL(BRIDGE_SCHEMA),
    )
    return _with_endpoint_basins(initial_tree.edges, basins).unionByName(
        candidate_bridges
    )


def _with_endpoint_basins(edges: DataFrame, basins: DataFrame) -> DataFrame:
    """Add the basins of each edge's endpoints as columns ``a`` and ``b``."""
    enriched_edges = edges
    for endpoint_col, basin_col in (("low_id", "a"), ("high_id", "b")):
        enriched_edges = lookup_join(
            enriched_edges,
            basins.select("id", "basin").toDF(endpoint_col, basin_col),
            endpoint_col,
            hot=find_hot_keys(edges, endpoint_col),
        )
    return enriched_edges


def _build_bounding_tree(anchors: Anchors, anchor_chains: DataFrame) -> CellTree:
    """Build a spanning tree of the cells from the weights at which the initial tree connects their anchors.

    Two anchors are connected at the lowest weight at which both belong to the same branch.
    """
    entry_weights_by_branch = defaultdict(dict)
    for cell, chain in anchor_chains.collect():
        for step, entry_weight in zip(chain, [0.0, *(step.exit for step in chain)]):
            entry_weights_by_branch[step.tier, step.branch][cell] = entry_weight
    weights = np.full((len(anchors.ids),) * 2, np.inf)
    for members in entry_weights_by_branch.values():
        pair_indices = np.ix_(list(members), list(members))
        entry_weights = list(members.values())
        weights[pair_indices] = np.minimum(
            weights[pair_indices], np.maximum.outer(entry_weights, entry_weights)
        )
    return CellTree.span(weights)


def _plan_cell_probes(
    points: pa.RecordBatch,
    home_cell: int,
    cells: Cells,
    min_cores: np.ndarray,
    cell_tree: CellTree,
) -> pa.RecordBatch:
    """Return the points in ``home_cell`` that could improve the initial tree, with the cells that each must probe.

    The basins of two points are already connected at the maximum of their two ``to_anchor`` weights and the
    bottleneck between their cells, so only edges of lower weight matter. An edge below a point's ``to_anchor`` is
    found from that point. An edge below the bottleneck is found from whichever endpoint is farther from its own
    pivot, so central points do not have to probe a cell just because of its outliers.
    """
    columns = arrays.numbers(points, "core", "offset", "to_anchor")
    bottlenecks = cell_tree.bottlenecks(home_cell)
    probes = []
    for chunk, boundary_distances, get_pivot_distances in cells.walls(
        arrays.to_matrix(points["vector"]), home_cell
    ):
        cores, offsets, anchor_weights = (column[chunk] for column in columns)
        is_candidate = np.maximum(boundary_distances, cores[:, None]) < np.maximum(
            anchor_weights[:, None], bottlenecks
        )
        rows, cell_ids = np.divmod(np.flatnonzero(is_candidate), len(bottlenecks))
        lower_bounds = np.max(
            [boundary_distances[rows, cell_ids], cores[rows], min_cores[cell_ids]],
            axis=0,
        )
        pivot_distances = get_pivot_distances(rows, cell_ids)
        cell_lower_bounds = np.maximum(
            lower_bounds, pivot_distances - cells.radii[cell_ids]
        )
        central_lower_bounds = np.maximum(
            lower_bounds,
            pivot_distances - np.minimum(cells.radii[cell_ids], offsets[rows]),
        )
        has_more_central = cells.inner_radii[cell_ids] <= offsets[rows]
        should_probe = (cell_lower_bounds < anchor_weights[rows]) | (
            has_more_central & (central_lower_bounds < bottlenecks[cell_ids])
        )
        should_probe &= cells.sizes[cell_ids] > 0
        probes.append(
            arrays.to_lists(
                len(boundary_distances), rows[should_probe], cell_ids[should_probe]
            )
        )
    probes = pa.concat_arrays(probes)
    return arrays.with_columns(points, visits=probes).filter(
        probes.value_lengths().to_numpy() > 0
    )


def _find_cell_group_bridges(
    queries: pa.Table, probes: CellProbes, cell_tree: CellTree
) -> pa.Table:
    """Return a minimum spanning forest of the bridges found across all probed cells.

    This limits the task's output to at most one bridge per basin.
    """
    home_cells, anchor_weights = arrays.numbers(queries, "home", "to_anchor")
    bridge_tables = []
    for query_indices, candidates in probes:
        bounds = np.maximum(
            anchor_weights[query_indices],
            cell_tree.bottlenecks(candidates["stop"][0].as_py())[
                home_cells[query_indices]
            ],
        )
        filtered_queries, filtered_candidates = _filter_bridge_endpoints(
            arrays.with_columns(queries.take(query_indices), bound=bounds), candidates
        )
        if len(filtered_queries) and len(
            tile_bridges := _find_tile_bridges(filtered_queries, filtered_candidates)
        ):
            bridge_tables.append(tile_bridges)
    if not bridge_tables:
        return pa.table({})
    bridges = pa.concat_tables(bridge_tables).sort_by(
        [(name, "ascending") for name in EDGE_COLUMNS]
    )
    return bridges.take(
        find_spanning_forest_edges(*arrays.numbers(bridges, "a", "b", "weight"))
    )


def _filter_bridge_endpoints(
    queries: pa.Table, candidates: pa.Table
) -> tuple[pa.Table, pa.Table]:
    """Filter both tables to the endpoints of bridges whose weight may be below the query point's ``bound``."""
    cores, basins, bounds, home_cells = arrays.numbers(
        queries, "core", "basin", "bound", "home"
    )
    candidate_cores, candidate_basins = arrays.numbers(candidates, "core", "basin")
    vectors = arrays.to_matrix(queries["vector"])
    candidate_vectors = arrays.to_matrix(candidates["vector"])
    query_mask = np.zeros(len(queries), bool)
    candidate_mask = np.zeros(len(candidates), bool)
    for rows, columns, squared_distances, error in arrays.iter_pruned_distance_blocks(
        vectors, candidate_vectors, bounds, home_cells
    ):
        # Between two well-separated clusters most pairs are within the bound, so use a mask instead of listing them.
        is_eligible = (
            squared_distances
            <= (np.square(bounds[rows]) + error).astype(np.float32)[:, None]
        )
        is_eligible &= (
            candidate_cores[columns]
            < np.where(cores[rows] < bounds[rows], bounds[rows], -np.inf)[:, None]
        )
        is_eligible &= candidate_basins[columns] != basins[rows, None]
        query_mask[rows[is_eligible.any(axis=1)]] = candidate_mask[
            columns[is_eligible.any(axis=0)]
        ] = True
    return queries.filter(query_mask), candidates.filter(candidate_mask)


def _find_tile_bridges(queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Return a minimum spanning forest of the basins in one tile."""
    queries = queries.sort_by("id")
    candidates = candidates.sort_by([("basin", "ascending"), ("id", "ascending")])
    ids, cores, basins, bounds = arrays.numbers(queries, "id", "core", "basin", "bound")
    candidate_ids, candidate_cores = arrays.numbers(candidates, "id", "core")
    vectors = arrays.to_matrix(queries["vector"])
    candidate_vectors = arrays.to_matrix(candidates["vector"])
    candidate_basins, group_starts = np.unique(
        candidates["basin"].to_numpy(), return_index=True
    )

    # First select (query point, candidate basin) pairs from the matrix of squared weights.
    selected_pairs = []
    for chunk, squared_weights, error in arrays.squared_distances(
        vectors, candidate_vectors
    ):
        np.maximum(squared_weights, np.square(candidate_cores), out=squared_weights)
        min_squared_weights = np.maximum(
            np.minimum.reduceat(squared_weights, group_starts, axis=1),
            np.square(cores[chunk, None]),
        )
        is_eligible = (
            min_squared_weights <= np.square(bounds[chunk, None]) + error
        ) & (basins[chunk, None] != candidate_basins)
        rows, groups = np.nonzero(is_eligible)
        forest_indices = find_spanning_forest_edges(
            basins[chunk][rows],
            candidate_basins[groups],
            min_squared_weights[is_eligible],
        )
        selected_pairs.append(
            (
                rows[forest_indices] + chunk.start,
                groups[forest_indices],
                min_squared_weights[is_eligible][forest_indices],
            )
        )
    rows, groups, squared_weights = (
        np.concatenate(part) for part in zip(*selected_pairs)
    )
    forest_indices = find_spanning_forest_edges(
        basins[rows], candidate_basins[groups], squared_weights
    )

    # Then find each pair's endpoint in the candidate basin and compute the exact weight.
    bridges = []
    group_ends = np.append(group_starts[1:], len(candidate_vectors))
    for row, group in zip(rows[forest_indices], groups[forest_indices]):
        members = slice(group_starts[group], group_ends[group])
        weights = np.maximum(
            arrays.paired_distances(candidate_vectors[members], vectors[row]),
            candidate_cores[members],
        )
        endpoints = sorted((ids[row], candidate_ids[members][weights.argmin()]))
        bridges.append(
            (
                basins[row],
                candidate_basins[group],
                max(weights.min(), cores[row]),
                *endpoints,
            )
        )
    return pa.table(dict(zip(("a", "b", *EDGE_COLUMNS), zip(*bridges))))
