"""Cell *anchors* (the densest point in each cell) and spanning trees over the cells.

Anchors are actual data points, so edges between them are valid graph edges. They connect components that the
neighbour lists leave disconnected, and give an upper bound on the weight at which two cells are connected.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import arrays
from tillroll.clustering.cells import Cells


@dataclass(frozen=True)
class Anchors:
    """Per-cell anchor id, core distance and vector, plus the cell size. Empty cells have an infinite core distance."""

    ids: np.ndarray
    cores: np.ndarray
    vectors: np.ndarray
    cell_sizes: np.ndarray

    @classmethod
    def find(cls, points: DataFrame, cells: Cells) -> Self:
        """Find each cell's anchor. ``points`` must have ``cell``, ``core`` and ``neighbors`` columns."""
        max_distance = F.array_max("neighbors.distance").alias("farthest")
        densest_points = points.groupBy("cell").agg(
            F.min(F.struct("core", max_distance, "id", "vector")).alias("anchor"),
            F.count("*").alias("size"),
        )
        anchor_table = densest_points.select("cell", "size", "anchor.*").toArrow()
        ids = np.zeros_like(cells.sizes)
        sizes = np.zeros_like(cells.sizes)
        cores = np.full(len(sizes), np.inf)
        vectors = np.zeros_like(cells.pivots)
        cell_ids = anchor_table["cell"].to_numpy()
        ids[cell_ids], cores[cell_ids], sizes[cell_ids] = arrays.numbers(
            anchor_table, "id", "core", "size"
        )
        vectors[cell_ids] = arrays.to_matrix(anchor_table["vector"])
        return cls(ids, cores, vectors, sizes)

    def links(self) -> np.ndarray:
        """Return the matrix of mutual reachability distances between anchors, indexed by cell."""
        distances = np.stack(
            [arrays.paired_distances(self.vectors, vector) for vector in self.vectors]
        )
        return np.maximum(distances, np.maximum.outer(self.cores, self.cores))


@dataclass(frozen=True)
class CellTree:
    """A minimum spanning tree of the cells.

    ``order`` is the order in which Prim's algorithm adds the cells. ``parents`` and ``weights`` hold each
    cell's parent and the weight of the edge to that parent.
    """

    order: np.ndarray
    parents: np.ndarray
    weights: np.ndarray

    @classmethod
    def span(cls, weight_matrix: np.ndarray) -> Self:
        """Build the tree from a symmetric matrix of edge weights, starting from the densest cell."""
        root = int(weight_matrix.diagonal().argmin())
        order = [root]
        parents = np.full(len(weight_matrix), root)
        weights = weight_matrix[root].copy()
        unvisited = np.delete(np.arange(len(weight_matrix)), root)
        while len(unvisited):
            next_cell = unvisited[weights[unvisited].argmin()]
            order.append(next_cell)
            unvisited = unvisited[unvisited != next_cell]
            to_update = unvisited[
                weight_matrix[next_cell, unvisited] < weights[unvisited]
            ]
            parents[to_update], weights[to_update] = (
                next_cell,
                weight_matrix[next_cell, to_update],
            )
        return cls(np.array(order), parents, weights)

    def bottlenecks(self, cell: int) -> np.ndarray:
        """Return the maximum edge weight on the path from ``cell`` to each cell.

        This equals the largest weight that Prim's algorithm added between the two cells.
        """
        position = int(np.flatnonzero(self.order == cell)[0])
        ordered_weights = self.weights[self.order]
        max_weights = np.zeros(len(ordered_weights))
        max_weights[self.order[position + 1 :]] = np.maximum.accumulate(
            ordered_weights[position + 1 :]
        )
        max_weights[self.order[:position][::-1]] = np.maximum.accumulate(
            ordered_weights[position:0:-1]
        )
        return max_weights
