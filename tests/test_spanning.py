"""Tests that the spanning tree of a small, dense graph is built without the joins of Borůvka's algorithm."""

from itertools import combinations

from tests.support.compare import assert_rows_equal
from tests.support.tables import create_df
from tillroll.clustering import spanning
from tillroll.clustering.bridges import BRIDGE_SCHEMA


def test_sparsifying_dense_graph_preserves_spanning_tree_with_tied_weights(
    spark, monkeypatch
):
    monkeypatch.setattr(spanning, "LOCAL_EDGES", 200)
    edges = sorted(
        (float((7 * src + dst * dst) % 11), src, dst)
        for src, dst in combinations(range(40), 2)
    )
    components, expected = list(range(40)), []
    for weight, src, dst in edges:
        if components[src] != components[dst]:
            components = [
                components[src] if component == components[dst] else component
                for component in components
            ]
            expected.append((weight, src, dst))
    tree = spanning.build_spanning_tree(
        create_df(spark, BRIDGE_SCHEMA, [(*edge[1:], *edge) for edge in edges])
    )
    assert_rows_equal(tree.edges, expected)
    assert tree.summit_tier == 0 and tree.summit_edges <= 200
