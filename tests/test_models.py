"""Tests for the quality and reproducibility of layouts, PCA, k-means and the classifier."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.support.compare import assert_rows_equal, to_sorted_rows
from tests.support.tables import POINTS_SCHEMA, create_df, read_points
from tillroll.clustering.centres import kmeans
from tillroll.plans.categorizing import is_held_out, evaluate_imputation
from tillroll.plans.classifying import train_and_score
from tillroll.queries import categorize, geometry
from tillroll.queries.common import load_name_points
from tillroll.sources.tables import Table


def replace_held_out_labels(points):
    return points.withColumn(
        "item_type", F.when(is_held_out(), "Другое").otherwise(F.col("item_type"))
    )


def test_principal_components_match_numpy_svd(spark, small_dir):
    ids, vectors, _ = read_points(small_dir)
    centred = vectors - vectors.mean(axis=0)
    axes = [
        axis * np.sign(max(axis, key=abs)) for axis in np.linalg.svd(centred).Vh[:8]
    ]
    expected = [
        (point_id, component, float(row @ axis))
        for point_id, row in zip(ids, centred)
        for component, axis in enumerate(axes)
    ]
    assert_rows_equal(geometry.principal_name_components(spark, small_dir), expected)


def test_kmeans_with_fewer_distinct_vectors_than_clusters(spark):
    points = create_df(
        spark,
        POINTS_SCHEMA,
        [(point_id, [float(point_id % 2)]) for point_id in range(6)],
    )
    assert_rows_equal(
        kmeans(points), [(point_id, point_id % 2, 0.0) for point_id in range(6)]
    )


def test_held_out_categories_are_imputed_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = read_points(medium_dir)[2]
    rows = to_sorted_rows(categorize.category_fill_holdout(spark, medium_dir))
    assert {point_id: label for point_id, label, _ in rows} == {
        point_id: label
        for point_id, label in labels.items()
        if label and point_id % 5 == 0
    }
    assert np.mean([label == predicted for _, label, predicted in rows]) >= 0.7

    metrics_table = Table(spark, tmp_path)
    relabelled = evaluate_imputation(
        replace_held_out_labels(load_name_points(spark, medium_dir)), metrics_table
    )
    assert_rows_equal(
        relabelled.rows,
        [(point_id, "Другое", predicted) for point_id, _, predicted in rows],
    )
    fill_rate = float(np.mean([predicted is not None for _, _, predicted in rows]))
    assert_rows_equal(metrics_table.read(), [("Другое", len(rows), fill_rate, 0.0)])


def test_classifier_is_accurate_without_label_leakage(spark, medium_dir, tmp_path):
    labels = read_points(medium_dir)[2]
    rows = to_sorted_rows(categorize.train_category_classifier(spark, medium_dir))
    expected_roles = {
        point_id: "unlabelled" if label is None else "train" if point_id % 5 else "test"
        for point_id, label in labels.items()
    }
    assert {point_id: role for point_id, role, _, _ in rows} == expected_roles
    assert all(0 <= confidence <= 1 for *_, confidence in rows)
    assert (
        np.mean(
            [
                predicted == labels[point_id]
                for point_id, role, predicted, _ in rows
                if role == "test"
            ]
        )
        >= 0.85
    )

    relabelled = train_and_score(
        replace_held_out_labels(load_name_points(spark, medium_dir)),
        Table(spark, tmp_path),
    )
    assert_rows_equal(
        relabelled.rows.select("id", "role", "predicted_type"),
        [row[:3] for row in rows],
    )
    assert (
        relabelled.report["test_accuracy"] == 0
        and relabelled.report["converged_after"] > 1
    )


@pytest.mark.parametrize(("label", "confidence"), [(None, None), ("Чай", 1.0)])
def test_classifier_with_zero_or_one_training_class(spark, tmp_path, label, confidence):
    rows = [
        (1, [1.0, 0.0], "Чай", label),
        (2, [0.0, 1.0], "", None),
        (5, [1.0, 1.0], "5", "Кофе"),
    ]
    scored = train_and_score(
        create_df(spark, f"{POINTS_SCHEMA}, item string, item_type string", rows),
        Table(spark, tmp_path),
    )
    assert_rows_equal(
        scored.rows.select("predicted_type", "confidence"), [(label, confidence)] * 3
    )
