"""Tests that the reachability tree and the clusters extracted from it match their definitions."""

import numpy as np
import pytest
from tests.support.compare import assert_rows_equal
from tests.support.tables import POINTS_SCHEMA, make_blobs, create_df
from tillroll.clustering.density import cut_tree_at_radii, hdbscan_cluster
from tillroll.clustering.reachability import build_reachability_tree

SQUARE_GRID_POINTS = [
    (x + x_offset, y + y_offset)
    for x_offset in (0, 8, 16, 30)
    for y_offset in (0, 8)
    for x in range(5)
    for y in range(5)
]
POINT_DATASETS = {
    "nested_blobs": np.vstack(
        [
            make_blobs([60, 50, 40, 30, 20, 9], 2, seed=3),
            make_blobs([40], 2, spread=1.5),
        ]
    ),
    "equal_gaps": np.array(SQUARE_GRID_POINTS, float),
    "groups_of_copies": np.vstack(
        [
            make_blobs([80, 50], 6),
            np.repeat(make_blobs([1, 1, 1], 6, 5), [110, 12, 6], axis=0),
        ]
    ),
}


@pytest.mark.parametrize("count", [0, 1, 120])
def test_empty_input_or_identical_points_produce_no_clusters(spark, count):
    clustering = hdbscan_cluster(
        create_df(
            spark, POINTS_SCHEMA, [(point_id, [1.0, 2.0]) for point_id in range(count)]
        )
    )
    assert_rows_equal(
        clustering.labels, [(point_id, 0.0, -1) for point_id in range(count)]
    )
    assert clustering.hierarchy.isEmpty()
