"""Tests that candidate bridge endpoints are found without materializing all point pairs."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tillroll import arrays
from tillroll.clustering import bridges


def make_basin_points(basin_id: int) -> pa.Table:
    """Generate points within each other's distance bound. Every fourth has a core distance too large to improve it."""
    vectors = np.random.default_rng(basin_id).normal(size=(1000, 4))
    constant_columns = {
        "basin": np.full(1000, basin_id),
        "home": np.full(1000, basin_id),
        "bound": np.full(1000, 50.0),
    }
    return pa.table(
        {
            "vector": arrays.from_matrix(vectors),
            "core": np.tile([1.0, 2.0, 3.0, 50.0], 250),
            **constant_columns,
        }
    )


def test_peak_memory_stays_low_when_all_pairs_are_within_bound():
    query_points = make_basin_points(1)
    indexed_points = make_basin_points(2)
    assert [
        len(side)
        for side in bridges._filter_bridge_endpoints(query_points, query_points)
    ] == [0, 0]
    tracemalloc.start()
    try:
        endpoints = bridges._filter_bridge_endpoints(query_points, indexed_points)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [side["core"].to_pylist() for side in endpoints] == [
        [1.0, 2.0, 3.0] * 250
    ] * 2
    assert peak_bytes < 4 << 20
