"""Hierarchical density clustering (HDBSCAN), after Campello, Moulavi and Sander (2013).

The standard algorithm traverses the spanning tree edge by edge on one machine. Here each branch of the tree's
hierarchy (see :mod:`tillroll.clustering.spanning`) is split into *segments* at every level where another
branch merges into it. Within a segment only individual points are added, so Spark aggregates them to a count
and a sum. Only these aggregates are traversed: bottom-up to compute stabilities, top-down to select clusters.
Branches too small to be clusters are treated as individual points, and the number of segments per task is capped.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.clustering import condensing
from tillroll.clustering.reachability import (
    MIN_SAMPLES,
    ReachabilityTree,
    build_reachability_tree,
)
from tillroll.operators.labels import NOISE
from tillroll.operators.ordering import row_index, with_running_aggregates
from tillroll.operators.skew import find_hot_keys, lookup_join
from tillroll.sources.scratch import as_parquet, checkpoint

MIN_CLUSTER_SIZE = 50
# A branch, or the tree's top tiers combined, with more segments than this is processed in sequential chunks.
STRETCHES_PER_TASK = 500_000

_BRANCH_KEY = ("tier", "branch")


@dataclass(frozen=True)
class Clustering:
    """``labels`` maps each ``id`` to its ``core`` distance and its ``cluster``: the cluster's smallest id, or
    ``NOISE``. ``hierarchy`` has one row per non-root cluster of the tree, whether selected or not.
    """

    labels: DataFrame
    hierarchy: DataFrame


def hdbscan_cluster(
    points: DataFrame,
    min_cluster_size: int = MIN_CLUSTER_SIZE,
    min_samples: int = MIN_SAMPLES,
    exact: bool = True,
) -> Clustering:
    """Select the non-nested clusters of greatest total stability; the remaining points are noise.

    Edges of equal weight are removed together, the root is never selected, and ties favour a parent over its
    children. If ``exact`` is false, the tree is built from approximate neighbours only.
    """
    return select_clusters(
        build_reachability_tree(points, min_samples, exact), [min_cluster_size]
    )[0]


def select_clusters(
    tree: ReachabilityTree, min_cluster_sizes: Sequence[int]
) -> list[Clustering]:
    """Return one clustering per minimum cluster size, aggregating the points once for all sizes."""
    if min(min_cluster_sizes) < 2:
        raise ValueError("a cluster needs at least two points")
    # There are fewer than two branches per basin, and each starts at most two segments.
    fits_one_task = (
        tree.bridges.summit_tier == 0
        and 4 * (tree.bridges.summit_edges + 1) <= STRETCHES_PER_TASK
    )
    chains = tree.chains().withColumn("level", F.col("core"))
    events = checkpoint(
        _build_branch_events(
            chains
            if fits_one_task
            else _prune_small_branches(chains, min(min_cluster_sizes))
        )
    )
    segments = checkpoint(
        _aggregate_segments(events, max(min_cluster_sizes), tree.bridges.summit_tier)
    )
    layers = (
        [segments]
        if fits_one_task
        else _split_into_dependency_layers(segments, tree.bridges.summit_tier)
    )
    members = events.filter(F.col("id").isNotNull()).select("id", "node", "core")
    hot_nodes = find_hot_keys(members, "node")

    def build_clustering(min_cluster_size: int) -> Clustering:
        labelled_segments = _assign_labels_top_down(
            _compute_stability_bottom_up(layers, min_cluster_size)
        )
        labels = lookup_join(
            members,
            labelled_segments.select("node", "context.label"),
            "node",
            hot=hot_nodes,
        )
        hierarchy = labelled_segments.filter(F.col("born").isNotNull()).select("born.*")
        return Clustering(
            labels.select("id", "core", F.col("label").alias("cluster")), hierarchy
        )

    return [build_clustering(size) for size in min_cluster_sizes]


def cut_tree_at_radii(
    tree: ReachabilityTree,
    radii: Mapping[str, float],
    min_cluster_size: int = MIN_CLUSTER_SIZE,
) -> DataFrame:
    """Return each ``id`` with one column per named radius: its cluster when the tree is cut there, or ``NOISE``.

    Points whose core distance exceeds the radius are noise, as are components smaller than ``min_cluster_size``.
    """
    if tree.floor and min(radii.values()) < tree.floor:
        raise ValueError(f"the tree cannot be cut below its floor of {tree.floor}")
    distinct_radii = F.array(*(F.lit(float(radius)) for radius in set(radii.values())))
    core_points = (
        tree.chains()
        .withColumn("radius", F.explode(distinct_radii))
        .filter("core <= radius")
    )
    branch = _branch_at(F.col("radius"))
    basin_stats = checkpoint(
        core_points.groupBy(
            "basin",
            "radius",
            _node_key(branch.tier, branch.branch, F.col("radius")).alias("node"),
        ).agg(F.count("*").alias("size"), F.min("id").alias("first_id"))
    )
    components = basin_stats.groupBy("node").agg(
        F.sum("size").alias("total"), F.min("first_id").alias("cluster")
    )
    clustered = lookup_join(
        basin_stats, components.filter(F.col("total") >= min_cluster_size), "node"
    )
    basin_labels = clustered.groupBy("basin").agg(
        *(
            F.max(F.when(F.col("radius") == radius, F.col("cluster"))).alias(name)
            for name, radius in radii.items()
        )
    )
    label_columns = (
        F.coalesce(F.when(F.col("core") <= radius, F.col(name)), F.lit(NOISE)).alias(
            name
        )
        for name, radius in radii.items()
    )
    return tree.points.join(basin_labels, "basin", "left").select("id", *label_columns)


def _branch_at(level: Column) -> Column:
    """Return the branch of ``chain`` that contains the basin after merging all edges of weight up to ``level``."""
    return F.filter("chain", lambda branch: branch.exit > level)[0]


def _node_key(tier: Column, branch: Column, level: Column) -> Column:
    """Build the composite key of a branch at a level; null if any part is null."""
    return F.concat(
        tier.cast("string"),
        F.lit("/"),
        branch.cast("string"),
        F.lit("/"),
        level.cast("string"),
    )


def _prune_small_branches(chains: DataFrame, min_cluster_size: int) -> DataFrame:
    """Drop branches that never reach ``min_cluster_size``, deferring their points to the level where they exit.

    Branch sizes never decrease along a chain, so the dropped branches are always a prefix of it.
    """
    memberships = chains.select("core", F.inline("chain")).filter("core < exit")
    large_branches = (
        memberships.groupBy(*_BRANCH_KEY)
        .count()
        .filter(F.col("count") >= min_cluster_size)
    )
    join_key = F.concat_ws("/", *_BRANCH_KEY).alias("name")
    basin_branches = as_parquet(
        chains.filter("id = basin")
        .select("basin", F.inline("chain"))
        .select("basin", "exit", join_key)
    )
    small_branches = lookup_join(
        basin_branches.filter(F.col("exit") < math.inf),
        large_branches.select(join_key),
        "name",
        "left_anti",
    )
    entry_levels = small_branches.groupBy("basin").agg(F.max("exit").alias("entry"))
    pruned_chain = F.filter(
        "chain", lambda branch: branch.exit > F.coalesce("entry", F.lit(-math.inf))
    )
    joined = chains.join(entry_levels, "basin", "left")
    return joined.withColumns(
        {"level": F.greatest("level", "entry"), "chain": pruned_chain}
    )


def _build_branch_events(chains: DataFrame) -> DataFrame:
    """Build each branch's events by ascending ``level``, and assign each event to its segment (``node``).

    A row with an ``id`` is a point joining at its own level. The other rows start a segment: one at the
    bottom of every branch, which records its parent branch (``host``), and one wherever another branch merges in.
    """
    point_branches = chains.withColumn("step", _branch_at(F.col("level")))
    point_events = point_branches.select(
        "step.tier", "step.branch", "id", "core", "level"
    )

    basin_branches = chains.filter("id = basin").select(
        "chain", F.posexplode("chain").alias("place", "step")
    )
    boundaries = basin_branches.withColumn(
        "next", F.get("chain", F.col("place") + 1)
    ).selectExpr(
        """inline(array(
            struct(step.tier, step.branch, 0D AS level, struct(next.tier, next.branch, step.exit) AS host),
            struct(next.tier, next.branch, step.exit AS level, NULL AS host)))"""
    )
    segment_starts = boundaries.filter(F.col("tier").isNotNull()).withColumn(
        "start", F.col("level")
    )
    events = point_events.withColumn("one", F.lit(1)).unionByName(
        segment_starts, allowMissingColumns=True
    )
    running_aggregates = {"floor": ("max", "start"), "arrival": ("sum", "one")}
    ordered = with_running_aggregates(
        events, _BRANCH_KEY, ["level", F.asc_nulls_first("id")], running_aggregates
    )
    return ordered.withColumn(
        "node", _node_key(F.col("tier"), F.col("branch"), F.col("floor"))
    ).drop("one", "start")


def _aggregate_segments(
    events: DataFrame, max_cluster_size: int, summit_tier: int
) -> DataFrame:
    """Aggregate events to one row per segment, with the segment above it as ``parent``.

    Only a branch's first points can determine where it reaches the minimum cluster size, so only their levels
    are collected. Each branch is its own ``region``, except that tiers from ``summit_tier`` up share the null region.
    """
    point_level = F.when(F.col("id").isNotNull(), F.col("level"))
    is_early = F.col("arrival") <= max_cluster_size
    density = F.when(
        F.col("id").isNotNull() & ~is_early,
        1 / F.greatest("level", F.lit(condensing.MIN_LEVEL)),
    )
    segments = events.groupBy(*_BRANCH_KEY, "floor", "node").agg(
        F.count("id").alias("arrivals"),
        F.min("id").alias("first_id"),
        F.sort_array(F.collect_list(F.when(is_early, point_level))).alias(
            "early_levels"
        ),
        F.coalesce(F.sum(density), F.lit(0.0)).alias("late_density"),
        F.max("host").alias("named"),
    )
    ranked = with_running_aggregates(
        segments.withColumn("one", F.lit(1)),
        _BRANCH_KEY,
        ["floor"],
        {"place": ("sum", "one")},
        {"host": ("max", "named")},
    )
    next_segments = ranked.selectExpr(
        *_BRANCH_KEY, "place - 1 AS place", "floor AS next_floor", "node AS next_node"
    )
    parent_branch = F.col("host")
    in_top_tiers = F.col("tier") >= summit_tier
    linked = ranked.join(next_segments, [*_BRANCH_KEY, "place"], "left").withColumns(
        {
            "ceiling": F.coalesce("next_floor", parent_branch.exit),
            "parent": F.coalesce(
                "next_node",
                _node_key(parent_branch.tier, parent_branch.branch, parent_branch.exit),
            ),
            "region": F.when(~in_top_tiers, F.col("branch")),
        }
    )
    return linked.drop("branch", "host", "named", "one", "next_floor", "next_node")


def _split_into_dependency_layers(
    segments: DataFrame, summit_tier: int
) -> list[DataFrame]:
    """Split segments into layers that depend only on earlier layers. Within a layer, each region runs in one task."""
    top_segments = row_index(
        segments.filter("region IS NULL").drop("place"),
        ["tier", "floor"],
        "place",
        start=1,
    )
    layer_key = F.array(
        F.least("tier", F.lit(summit_tier)),
        F.floor((F.col("place") - 1) / STRETCHES_PER_TASK),
    )
    layered = (
        segments.filter("region IS NOT NULL")
        .unionByName(top_segments)
        .withColumn("wave", layer_key)
    )
    layer_keys = sorted(row.wave for row in layered.select("wave").distinct().collect())
    return [
        layered.filter(F.col("wave") == F.lit(layer_key)) for layer_key in layer_keys
    ]


def _compute_stability_bottom_up(
    layers: list[DataFrame], min_cluster_size: int
) -> list[DataFrame]:
    """Compute the size and stability of each segment's subtree, passing aggregates from earlier to later layers."""

    def compute_region_stability(region: pa.Table) -> pa.Table:
        return condensing.climb(region, min_cluster_size)

    scored_layers = []
    for layer in layers:
        if scored_layers:
            scored_layers[-1] = checkpoint(scored_layers[-1])
            children_by_parent = reduce(DataFrame.union, scored_layers).groupBy(
                F.col("parent").alias("node")
            )
            sums = (F.sum(f"state.{name}").alias(name) for name in condensing.SUMMED)
            child_stats = children_by_parent.agg(
                F.struct(F.min("state.first_id").alias("first_id"), *sums).alias(
                    "reported"
                )
            )
            layer = layer.join(child_stats, "node", "left")
        scored_layers.append(
            layer.groupBy("region").applyInArrow(
                compute_region_stability, condensing.CLIMBED
            )
        )
    return scored_layers


def _assign_labels_top_down(scored_layers: list[DataFrame]) -> DataFrame:
    """Assign each segment its position in the cluster tree and its label, processing layers in reverse order."""
    labelled_layers = []
    for layer in reversed(scored_layers):
        if labelled_layers:
            parent_contexts = reduce(DataFrame.union, labelled_layers).selectExpr(
                "node AS parent", "context AS inherited"
            )
            layer = lookup_join(layer, parent_contexts, "parent", "left")
        labelled_layers.append(
            checkpoint(
                layer.groupBy("region").applyInArrow(
                    condensing.descend, condensing.SETTLED
                )
            )
        )
    return reduce(DataFrame.union, labelled_layers)
