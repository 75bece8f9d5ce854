"""Tests that a basin prunes redundant edges to the same external point and always keeps the best one."""

import numpy as np
import pyarrow as pa

from tillroll import arrays
from tillroll.clustering import basins
from tillroll.clustering.anchors import Anchors


def test_prunes_edges_dominated_by_earlier_denser_point():
    core_distances = np.array([5.0, 6.0, 3.0, 3.0, 1.0, 2.0, 4.0])
    ids = np.arange(7)
    vectors = np.arange(7.0)[:, None] / 10
    neighbors = arrays.to_neighbor_lists(
        7, np.repeat(ids, 2), np.repeat(core_distances, 2), np.tile([4, 100], 7)
    )
    columns = {
        "id": ids,
        "vector": arrays.from_matrix(vectors),
        "cell": 0 * ids,
        "offset": vectors[:, 0],
    }
    anchors = Anchors(ids[4:5], core_distances[4:5], vectors[4:5], np.array([7]))
    assignments = basins._assign_block_basins(
        pa.table({**columns, "core": core_distances, "neighbors": neighbors}),
        anchors,
        ids[:1],
    )
    row_indices, neighbor_ids = arrays.flatten_struct_lists(assignments["links"], "id")
    assert assignments["basin"].to_pylist() == [4] * 7
    assert list(row_indices[neighbor_ids == 100]) == [0, 2, 4]
