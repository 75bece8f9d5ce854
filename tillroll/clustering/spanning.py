"""Minimum spanning trees by Boruvka's algorithm, together with the resulting merge hierarchy.

In each step every vertex selects its minimum-weight edge, and each resulting component is contracted into one vertex
of the next *tier*. A vertex of any tier is a *branch*, and the weight of its selected edge is its *exit*. Each
original vertex thus has a short *chain* of increasingly large branches. Two vertices are connected by edges of
weight at most ``w`` if and only if their chains agree on the first branch whose exit is above ``w``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import arrays
from tillroll.operators.skew import find_hot_keys, lookup_join
from tillroll.sources.scratch import as_parquet, checkpoint

# Steps run as Spark joins until the contracted graph has at most this many edges; the rest run in a single task.
LOCAL_EDGES = 500_000

CHAIN_TYPE = "array<struct<tier: int, branch: bigint, exit: double>>"
# Sort key for an edge between vertices ``a`` and ``b``; the ids break ties to give a total order.
EDGE_COLUMNS = ("weight", "low_id", "high_id")


@dataclass(frozen=True)
class SpanningTree:
    """``edges`` has the ``EDGE_COLUMNS``, and ``chains`` maps each ``vertex`` to its ``chain``, by ascending exit.

    Branches at ``summit_tier`` and above are computed in a single task, from a graph of ``summit_edges`` edges.
    """

    edges: DataFrame
    chains: DataFrame
    summit_tier: int
    summit_edges: int


def build_spanning_tree(edges: DataFrame) -> SpanningTree:
    """Build the minimum spanning tree of a connected graph whose edges have ``a``, ``b`` and the ``EDGE_COLUMNS``."""
    contractions = []
    edges, edge_count = _sparsify_edges(checkpoint(_deduplicate_edges(edges)))
    while edge_count > LOCAL_EDGES:
        contractions.append(_contract_graph(edges))
        # A checkpoint would propagate a size estimate that every self-join squares, until query planning stalls.
        edges = as_parquet(_deduplicate_edges(_relabel_edges(edges, contractions[-1])))
        edge_count = edges.count()
    local_tree = checkpoint(_finish_tree_locally(edges, len(contractions)))

    chains = local_tree.select("vertex", "chain")
    for tier, contraction in reversed(list(enumerate(contractions))):
        chains = checkpoint(_extend_chains(chains, contraction, tier))
    tree_edges = [
        local_tree.select(F.inline("edges")),
        *(
            contraction.filter("vertex != root").select(*EDGE_COLUMNS)
            for contraction in contractions
        ),
    ]
    return SpanningTree(
        reduce(DataFrame.union, tree_edges), chains, len(contractions), edge_count
    )


def find_spanning_forest_edges(
    a: np.ndarray, b: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the indices of the edges in a minimum spanning forest of an in-memory graph.

    Each excluded edge closes a cycle of lighter edges, so it can also be dropped from any larger graph.
    """
    order = np.argsort(weights, kind="stable")
    vertices, endpoints = np.unique(np.stack([a[order], b[order]]), return_inverse=True)
    forest_edges = [
        min_edges[min_edges >= 0]
        for _, min_edges in _iter_boruvka_steps(endpoints, len(vertices))
    ]
    return order[np.unique(np.concatenate(forest_edges))]


def find_local_roots(parents: np.ndarray) -> np.ndarray:
    """Find each node's root in an in-memory forest by pointer jumping. A root is its own parent."""
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents


def _iter_boruvka_steps(
    endpoints: np.ndarray, vertex_count: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Run Boruvka's algorithm in memory. ``endpoints`` has two rows, and one column per edge by ascending weight.

    For each tier, yields every vertex's branch and the index of the edge that branch selects, or -1 if none.
    """
    vertices = branches = np.arange(vertex_count)
    edge_count = endpoints.shape[1]
    crossing_edges = np.flatnonzero(endpoints[0] != endpoints[1])
    while len(crossing_edges):
        min_edges = np.full(vertex_count, edge_count)
        for side in endpoints:
            np.minimum.at(min_edges, branches[side[crossing_edges]], crossing_edges)
        min_edges[min_edges == edge_count] = -1
        yield branches, min_edges[branches]

        # A branch points to its edge's other endpoint. If two point at each other, the smaller id becomes the root.
        branch_a, branch_b = branches[endpoints[:, min_edges]]
        parents = np.where(
            min_edges < 0, vertices, np.where(branch_a == vertices, branch_b, branch_a)
        )
        parents = np.where(
            parents[parents] == vertices, np.minimum(parents, vertices), parents
        )
        branches = find_local_roots(parents)[branches]
        crossing_edges = crossing_edges[
            branches[endpoints[0, crossing_edges]]
            != branches[endpoints[1, crossing_edges]]
        ]
    yield branches, np.full(vertex_count, -1)


def _sparsify_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return a small or sparse subgraph with the same minimum spanning tree, and its edge count.

    Each task reduces a hash bucket of the edges to a forest, after Lattanzi, Moseley, Suri and Vassilvitskii (2011).
    A pass needs one shuffle, whereas a Boruvka step needs many, and is repeated as long as it halves the edge count.
    """

    def reduce_to_forest(bucket: pa.Table) -> pa.Table:
        bucket = bucket.drop_columns("share").sort_by(
            [(name, "ascending") for name in EDGE_COLUMNS]
        )
        return bucket.take(
            find_spanning_forest_edges(*arrays.numbers(bucket, "a", "b", "weight"))
        )

    previous_count = math.inf
    edge_count = edges.count()
    while LOCAL_EDGES < edge_count <= previous_count / 2:
        bucketed = edges.withColumn(
            "share",
            F.pmod(F.xxhash64("a", "b"), F.lit(math.ceil(edge_count / LOCAL_EDGES))),
        )
        edges = checkpoint(
            bucketed.groupBy("share").applyInArrow(reduce_to_forest, edges.schema)
        )
        previous_count = edge_count
        edge_count = edges.count()
    return edges, edge_count


def _finish_tree_locally(edges: DataFrame, first_tier: int) -> DataFrame:
    """Compute each vertex's chain and tree edges in a single task, for a graph of at most ``LOCAL_EDGES`` edges."""

    def build_local_tree(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in EDGE_COLUMNS])
        vertices, endpoints = np.unique(
            np.stack(arrays.numbers(table, "a", "b")), return_inverse=True
        )
        # Both arrays have one row per vertex and one column per tier.
        branches, min_edges = (
            np.column_stack(parts)
            for parts in zip(*_iter_boruvka_steps(endpoints, len(vertices)))
        )
        exit_weights = np.where(
            min_edges >= 0, table["weight"].to_numpy()[min_edges], np.inf
        )

        edge_indices = np.unique(min_edges[min_edges >= 0])
        edge_indices = edge_indices[np.argsort(endpoints[0, edge_indices])]
        tree_edges = (
            table.select(EDGE_COLUMNS)
            .take(edge_indices)
            .to_struct_array()
            .combine_chunks()
        )
        return pa.table(
            {
                "vertex": vertices,
                "chain": _build_local_chains(
                    vertices[branches], exit_weights, first_tier
                ),
                "edges": arrays.to_lists(
                    len(vertices), endpoints[0, edge_indices], tree_edges
                ),
            }
        )

    schema = f"vertex bigint, chain {CHAIN_TYPE}, edges array<struct<weight double, low_id bigint, high_id bigint>>"
    return (
        edges.withColumn("summit", F.lit(True))
        .groupBy("summit")
        .applyInArrow(build_local_tree, schema)
    )


def _build_local_chains(
    branches: np.ndarray, exit_weights: np.ndarray, first_tier: int
) -> pa.Array:
    """Build one ``CHAIN_TYPE`` value per row, omitting branches that the vertex joins at or above their exit."""
    entry_weights = np.maximum.accumulate(
        np.insert(exit_weights[:, :-1], 0, -np.inf, axis=1), axis=1
    )
    rows, tiers = np.nonzero(exit_weights > entry_weights)
    fields = [
        (tiers + first_tier).astype(np.int32),
        branches[rows, tiers],
        exit_weights[rows, tiers],
    ]
    return arrays.to_lists(
        len(branches),
        rows,
        pa.StructArray.from_arrays(fields, ["tier", "branch", "exit"]),
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    edges_by_pair = edges.filter("a != b").groupBy(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return edges_by_pair.agg(F.min(F.struct(*EDGE_COLUMNS)).alias("edge")).select(
        "a", "b", "edge.*"
    )


def _contract_graph(edges: DataFrame) -> DataFrame:
    """Run one Boruvka step, returning each ``vertex`` with its selected edge and the ``root`` of its new branch."""
    both_directions = F.expr(
        "array(struct(a AS vertex, b AS root), struct(b AS vertex, a AS root))"
    )
    min_edges = (
        edges.select(F.inline(both_directions), *EDGE_COLUMNS)
        .groupBy("vertex")
        .agg(F.min(F.struct(*EDGE_COLUMNS, "root")).alias("pick"))
    )
    contraction = checkpoint(min_edges.select("vertex", "pick.*"))
    while True:
        with_grandparents = lookup_join(
            contraction,
            contraction.selectExpr("vertex AS root", "root AS next"),
            "root",
        )
        # Two vertices that selected the same edge point at each other; the smaller id becomes the root of both.
        new_root = F.when(
            F.col("next") == F.col("vertex"), F.least("vertex", "root")
        ).otherwise(F.col("next"))
        root_changed = (new_root != F.col("root")).alias("moved")
        contraction = as_parquet(
            with_grandparents.select(
                "vertex", *EDGE_COLUMNS, new_root.alias("root"), root_changed
            )
        )
        if contraction.filter("moved").isEmpty():
            return contraction


def _relabel_edges(edges: DataFrame, contraction: DataFrame) -> DataFrame:
    relabelled = edges
    for endpoint in ("a", "b"):
        roots = contraction.select(F.col("vertex").alias(endpoint), "root")
        relabelled = lookup_join(
            relabelled, roots, endpoint, hot=find_hot_keys(edges, endpoint)
        )
        relabelled = relabelled.drop(endpoint).withColumnRenamed("root", endpoint)
    return relabelled


def _extend_chains(
    parent_chains: DataFrame, contraction: DataFrame, tier: int
) -> DataFrame:
    """Build one tier's chains from those of the next tier. A root without a chain is the top-level branch."""
    joined = lookup_join(
        contraction, parent_chains.withColumnRenamed("vertex", "root"), "root", "left"
    )
    top_branch = F.array(F.struct(F.lit(tier + 1), "root", F.lit(np.inf))).cast(
        CHAIN_TYPE
    )
    ancestors = F.filter(
        F.coalesce("chain", top_branch), lambda branch: branch.exit > F.col("weight")
    )
    own_branch = F.array(F.struct(F.lit(tier), "vertex", "weight")).cast(CHAIN_TYPE)
    return joined.select("vertex", F.concat(own_branch, ancestors).alias("chain"))
