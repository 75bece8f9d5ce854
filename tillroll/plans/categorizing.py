"""Jobs that assign categories to stored name vectors and evaluate the results.

Input points have an ``item`` and an ``item_type``, which is null when unknown.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.clustering.categories import reduce_and_vote
from tillroll.clustering.density import hdbscan_cluster
from tillroll.operators import labels
from tillroll.plans.outcome import JobResult, finish_job
from tillroll.sources.scratch import checkpoint
from tillroll.sources.tables import Table

# One in this many labelled names is held out for evaluation.
HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the labelled points whose type is masked during evaluation."""
    return F.col("item_type").isNotNull() & (F.col("id") % HOLDOUT_MODULUS == 0)


def cluster_names(points: DataFrame) -> DataFrame:
    """Add each point's exact HDBSCAN ``cluster`` and drop its vector."""
    return checkpoint(
        points.drop("vector").join(hdbscan_cluster(points).labels.drop("core"), "id")
    )


def vote_categories(clustered: DataFrame, majority_table: Table) -> JobResult:
    """Overwrite ``majority_table`` with each cluster's majority category and use it to impute unlabelled names.

    ``strict_majority`` also counts null labels as votes, so it is null for a mostly unlabelled cluster.
    """
    strict_majority = labels.cluster_majority(clustered, nulls_vote=True).selectExpr(
        "cluster", "majority_type AS strict_majority"
    )
    majorities = majority_table.replace(
        strict_majority.join(labels.cluster_majority(clustered), "cluster", "left")
    )
    imputed = labels.fill_from_cluster(clustered, majorities)
    return finish_job(
        "vote_categories", imputed, **labels.cleaning_metrics(imputed).first().asDict()
    )


def write_review_candidates(clustered: DataFrame, review_table: Table) -> JobResult:
    """Overwrite ``review_table`` with the names that are noise or disagree with their cluster's majority."""
    imputed = labels.fill_from_cluster(clustered, labels.cluster_majority(clustered))
    candidates = review_table.replace(
        labels.find_review_candidates(imputed).drop("own_type")
    )
    return finish_job(
        "list_for_review",
        candidates,
        **labels.cleaning_metrics(imputed).first().asDict()
    )


def evaluate_imputation(points: DataFrame, metrics_table: Table) -> JobResult:
    """Mask the holdout labels, run reduction, clustering and voting on all points, and score the predictions.

    Returns each holdout point's ``true_type`` and ``predicted_type``. ``metrics_table`` is overwritten with the
    fill rate and accuracy per category; the report contains the overall values.
    """
    masked = points.select(
        "id", "vector", F.when(~is_held_out(), F.col("item_type")).alias("item_type")
    )
    holdout = points.filter(is_held_out()).selectExpr("id", "item_type AS true_type")
    predictions = reduce_and_vote(masked).selectExpr(
        "id", "majority_type AS predicted_type"
    )
    results = checkpoint(holdout.join(predictions, "id"))
    metrics = (
        F.count("*").alias("hidden_names"),
        F.expr("avg(int(predicted_type IS NOT NULL))").alias("filled_share"),
        F.expr("avg(int(predicted_type <=> true_type))").alias("correct_share"),
    )
    metrics_table.replace(results.groupBy("true_type").agg(*metrics))
    return finish_job(
        "measure_fill",
        results,
        **results.agg(*metrics).first().asDict(),
        shares=metrics_table.path
    )
