"""Nearest-neighbour search, dimensionality reduction and clustering of the stored name vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.clustering import centres, density, pca, reachability
from tillroll.clustering.graph import N_NEIGHBORS, fuzzy_graph
from tillroll.clustering.layout import umap_reduce
from tillroll.clustering.neighbors import nearest_neighbors
from tillroll.operators.ordering import row_index
from tillroll.queries.common import (
    restore_name_id,
    load_name_points,
    create_scratch_table,
)
from tillroll.sources.scratch import checkpoint

# Distance thresholds at which the density hierarchy is cut into nested clusters.
RADII = {"cluster_tight": 0.35, "cluster_middle": 0.5, "cluster_loose": 0.8}


def name_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each name's 14 exact nearest neighbours."""
    points = load_name_points(spark, data_dir).select("id", "vector")
    return restore_name_id(nearest_neighbors(points, N_NEIGHBORS - 1).pairs())


def name_neighbors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each name's 14 approximate nearest neighbours, probing far fewer cells at a small cost in recall."""
    points = load_name_points(spark, data_dir).select("id", "vector")
    return restore_name_id(
        nearest_neighbors(points, N_NEIGHBORS - 1, exact=False).pairs()
    )


def labelled_neighbor_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weighted similarity graph of the names, down-weighting edges between categories."""
    points = load_name_points(spark, data_dir).selectExpr(
        "id", "vector", "item_type AS label"
    )
    return fuzzy_graph(nearest_neighbors(points, N_NEIGHBORS - 1).points).pairs


def principal_name_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the name vectors onto their top eight principal components; one row per name and component."""
    projected = pca.principal_components(load_name_points(spark, data_dir))
    return restore_name_id(
        projected.select("id", F.posexplode("coordinates").alias("axis", "coordinate"))
    )


def reduce_name_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an eight-dimensional UMAP embedding of the names, supervised by their known categories."""
    return create_scratch_table(spark, "layout").replace(
        restore_name_id(umap_reduce(load_name_points(spark, data_dir), "item_type"))
    )


def core_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank names by core distance (the distance to the 30th nearest neighbour), most isolated first."""
    distances = checkpoint(
        reachability.core_distances(load_name_points(spark, data_dir))
    )
    ranked = row_index(
        distances, [F.desc("core_distance"), "id"], "isolation_rank", start=1
    )
    return restore_name_id(ranked, "core_distance", "isolation_rank")


def reachability_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the mutual reachability minimum spanning tree, ranked by ascending weight."""
    edges = reachability.build_reachability_tree(
        load_name_points(spark, data_dir)
    ).edges()
    return row_index(edges, edges.columns, "edge_rank", start=1).select(
        "edge_rank", "low_id", "high_id", "weight"
    )


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each name's exact HDBSCAN cluster label, with -1 for noise."""
    labels = density.hdbscan_cluster(load_name_points(spark, data_dir)).labels
    return create_scratch_table(spark, "clusters").replace(
        restore_name_id(labels, "cluster")
    )


def density_clusters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the names with HDBSCAN using only approximate neighbours, for very large catalogues."""
    return restore_name_id(
        density.hdbscan_cluster(load_name_points(spark, data_dir), exact=False).labels,
        "cluster",
    )


def density_clusters_at_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut the density hierarchy at three distance thresholds, giving nested clusters from fine to coarse."""
    tree = reachability.build_reachability_tree(
        load_name_points(spark, data_dir), floor=min(RADII.values())
    )
    return restore_name_id(density.cut_tree_at_radii(tree, RADII))


def cluster_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full HDBSCAN hierarchy, with each cluster's stability and whether it was selected."""
    return density.hdbscan_cluster(load_name_points(spark, data_dir)).hierarchy


def centroid_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every name to one of 32 k-means clusters, with no noise points."""
    return restore_name_id(centres.kmeans(load_name_points(spark, data_dir)))
