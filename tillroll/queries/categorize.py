"""Category assignment for the stored name vectors, and metrics to evaluate it."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.clustering import categories
from tillroll.plans import categorizing, classifying
from tillroll.queries.common import (
    restore_name_id,
    load_name_points,
    create_scratch_table,
)
from tillroll.sources.inputs import read_input

SWEPT_CLUSTER_SIZES = (25, 50, 100)
SWEPT_MIN_SAMPLES = (10, 30)


def cluster_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare six clustering parameter combinations by noise and agreement with known categories."""
    return categories.parameter_sweep(
        load_name_points(spark, data_dir), SWEPT_CLUSTER_SIZES, SWEPT_MIN_SAMPLES
    )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each cluster by size, majority category, purity, lines sold and best-selling name."""
    sales = read_input(spark, data_dir, "check_lines").selectExpr("name AS item")
    return categories.cluster_profiles(
        categorizing.cluster_names(load_name_points(spark, data_dir)), sales
    )


def cluster_category_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each unlabelled name the majority category of its density cluster."""
    clustered = categorizing.cluster_names(load_name_points(spark, data_dir))
    categorized = categorizing.vote_categories(
        clustered, create_scratch_table(spark, "majorities")
    ).rows
    return restore_name_id(
        categorized,
        "cluster",
        "own_type",
        "majority_type",
        "strict_majority",
        "item_type",
    )


def review_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the names that need manual review: noise points and names whose label conflicts with their cluster."""
    clustered = categorizing.cluster_names(load_name_points(spark, data_dir))
    candidates = categorizing.write_review_candidates(
        clustered, create_scratch_table(spark, "review")
    ).rows
    return restore_name_id(candidates, "item", "item_type", "majority_type", "reason")


def category_fill_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate category imputation (reduction, clustering, majority vote) on a 20% holdout of known labels."""
    return restore_name_id(
        categorizing.evaluate_imputation(
            load_name_points(spark, data_dir), create_scratch_table(spark, "shares")
        ).rows
    )


def neighbor_category_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unlabelled name by a vote of its 15 nearest labelled neighbours."""
    return restore_name_id(categories.neighbor_vote(load_name_points(spark, data_dir)))


def propagate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate known categories through the neighbour graph until every reachable name is labelled."""
    propagated = categories.propagate_types(load_name_points(spark, data_dir))
    return restore_name_id(propagated).withColumnRenamed("step", "typed_in_round")


def train_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a category classifier, and score every name with it."""
    scored = classifying.train_and_score(
        load_name_points(spark, data_dir), create_scratch_table(spark, "classifier")
    ).rows
    return restore_name_id(scored, "role", "predicted_type", "confidence")


def suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labelled names that are closer to another category's centroid than to their own."""
    return restore_name_id(categories.suspect_labels(load_name_points(spark, data_dir)))
