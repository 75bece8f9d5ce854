"""Connected components of an edge list, computed by union-find using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.steps import stored, materialize_and_count


def union_find(edges_df: DataFrame, forest_df: DataFrame | None = None) -> DataFrame:
    """Union the endpoints ``a`` and ``b`` of every edge, optionally extending ``forest_df`` from a previous call.

    Returns ``node`` and ``root`` (the smallest node in its component) for every non-root node.
    Each iteration attaches every root to its smallest lower neighbour, compresses paths and drops edges within
    the same component, so it converges in a logarithmic number of iterations. Parent pointers are partially
    aggregated before the shuffle, and every join is a plain join between materialized tables, so adaptive query
    execution can split partitions skewed by a hot root.
    """
    if forest_df is None:
        forest_df = edges_df.select(
            F.col("a").alias("node"), F.col("b").alias("root")
        ).limit(0)
    while True:
        cross_edges_df = with_root(
            with_root(edges_df, forest_df, "a", "a"), forest_df, "b", "b"
        ).filter("a != b")
        edges_df, edge_count = materialize_and_count(cross_edges_df)
        if not edge_count:
            return forest_df
        parents_df = edges_df.groupBy(F.greatest("a", "b").alias("node")).agg(
            F.min(F.least("a", "b")).alias("root")
        )
        forest_df = _compress_paths(stored(forest_df.unionByName(parents_df)))


def with_root(
    df: DataFrame, forest_df: DataFrame, node_col: str, output_col: str = "root"
) -> DataFrame:
    """Look up the root of each node in ``node_col`` and store it in ``output_col``."""
    roots_df = forest_df.select(
        F.col("node").alias(node_col), F.col("root").alias("_root")
    )
    return (
        df.join(roots_df, node_col, "left")
        .withColumn(output_col, F.coalesce("_root", node_col))
        .drop("_root")
    )


def _compress_paths(forest_df: DataFrame) -> DataFrame:
    """Point every node at its root by pointer jumping, two hops per pass, until the second hop changes nothing."""
    while True:
        compressed_df = with_root(
            with_root(forest_df, forest_df, "root", "halfway"), forest_df, "halfway"
        )
        compressed_df, changed_count = materialize_and_count(
            compressed_df, F.col("root") != F.col("halfway")
        )
        forest_df = compressed_df.select("node", "root")
        if not changed_count:
            return forest_df
