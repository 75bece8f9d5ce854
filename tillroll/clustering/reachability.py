"""The minimum spanning tree under mutual reachability distance, used for density clustering.

A point's *core* distance is the distance to its k-th nearest neighbour. The edge weight between two points is the
maximum of their distance and their core distances. The tree is built without materialising all edges:

1. Edges to denser neighbours group nearly all points into basins (:mod:`~tillroll.clustering.basins`).
2. Neighbour lists, plus a bounded search for the exact tree, provide candidate bridges between the basins
   (:mod:`~tillroll.clustering.bridges`).
3. The minimum-weight bridges that span the basins complete the tree (:mod:`~tillroll.clustering.spanning`).
"""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.clustering.anchors import Anchors
from tillroll.clustering.basins import assign_basins
from tillroll.clustering.bridges import (
    BRIDGE_SCHEMA,
    find_exact_bridges,
    find_neighbor_bridges,
)
from tillroll.clustering.neighbors import Neighborhoods, nearest_neighbors
from tillroll.clustering.spanning import CHAIN_TYPE, SpanningTree, build_spanning_tree
from tillroll.sources.scratch import checkpoint

MIN_SAMPLES = 30


@dataclass(frozen=True)
class ReachabilityTree:
    """``points`` maps each ``id`` to its ``core``, ``basin`` and ``parent``; ``bridges`` span the basins.

    All core distances, and therefore all edge weights, are at least ``floor``.
    """

    points: DataFrame
    bridges: SpanningTree
    floor: float = 0.0

    def edges(self) -> DataFrame:
        """Return all ``n - 1`` edges of the tree, as ``weight``, ``low_id`` and ``high_id``."""
        intra_basin_edges = self.points.filter("parent != id").selectExpr(
            "core AS weight",
            "least(id, parent) AS low_id",
            "greatest(id, parent) AS high_id",
        )
        return intra_basin_edges.unionByName(self.bridges.edges)

    def chains(self) -> DataFrame:
        """Return each ``id`` with its ``core`` and the ``chain`` of its basin. A basin is never larger than a block."""
        chains = self.bridges.chains.withColumnRenamed("vertex", "basin")
        single_basin_chain = F.array(F.struct(F.lit(0), "basin", F.lit(math.inf))).cast(
            CHAIN_TYPE
        )
        joined = self.points.join(chains, "basin", "left")
        return joined.select(
            "id",
            "core",
            "basin",
            F.coalesce("chain", single_basin_chain).alias("chain"),
        )


def core_distance(min_samples: int = MIN_SAMPLES) -> Column:
    """Return the distance to the ``min_samples``-th entry of ``neighbors``, to the last if fewer, or 0 if none."""
    neighbor_index = F.least(F.array_size("neighbors"), F.lit(min_samples)) - 1
    return F.coalesce(F.get("neighbors", neighbor_index)["distance"], F.lit(0.0))


def core_distances(points: DataFrame, min_samples: int = MIN_SAMPLES) -> DataFrame:
    """Compute the exact ``core_distance`` for each ``id``."""
    neighborhoods = nearest_neighbors(points.select("id", "vector"), min_samples)
    return neighborhoods.points.select(
        "id", core_distance(min_samples).alias("core_distance")
    )


def build_reachability_tree(
    points: DataFrame,
    min_samples: int = MIN_SAMPLES,
    exact: bool = True,
    floor: float = 0.0,
) -> ReachabilityTree:
    """Build the spanning tree of all points. If ``exact`` is false, its weight may be slightly above the minimum.

    Weights below ``floor`` are clamped to it. Cuts at or above it are unaffected, and a point that is already dense
    at that radius within its own cell skips all other cells. The larger the dataset, the more points this applies to.
    """
    neighborhoods = nearest_neighbors(
        points.select("id", "vector"), min_samples, exact=exact, near_enough=floor
    )
    return build_tree_from_neighbors(
        replace(neighborhoods, points=checkpoint(neighborhoods.points)),
        min_samples,
        exact,
        floor,
    )


def build_tree_from_neighbors(
    neighborhoods: Neighborhoods,
    min_samples: int,
    exact: bool = True,
    floor: float = 0.0,
) -> ReachabilityTree:
    """Like :func:`build_reachability_tree`, but from materialised lists of at least ``min_samples`` neighbours."""
    core = F.greatest(core_distance(min_samples), F.lit(float(floor)))
    points = neighborhoods.points.withColumns(
        {"core": core, "neighbors": F.slice("neighbors", 1, min_samples)}
    )
    if not len(neighborhoods.cells.sizes):
        empty_bridges = build_spanning_tree(
            points.sparkSession.createDataFrame([], BRIDGE_SCHEMA)
        )
        return ReachabilityTree(
            points.selectExpr("id", "core", "id AS parent", "id AS basin"),
            empty_bridges,
            floor,
        )

    anchors = Anchors.find(points, neighborhoods.cells)
    basins = checkpoint(assign_basins(points, anchors))
    bridges = (
        find_exact_bridges(basins, neighborhoods.cells, anchors)
        if exact
        else find_neighbor_bridges(basins)
    )
    return ReachabilityTree(
        basins.select("id", "core", "parent", "basin"),
        build_spanning_tree(bridges),
        floor,
    )
