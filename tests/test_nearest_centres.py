"""Tests that nearest-centre search uses single precision and falls back to double precision for near ties."""

import numpy as np
import pytest
from tillroll import arrays


def make_near_tie_vectors(scale: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and centres, with the first two centres equal in single precision."""
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(50, 16))
    centres[1] = centres[0] + 1e-9 * rng.normal(size=16)
    return (
        scale * (np.repeat(centres, 20, axis=0) + 0.1 * rng.normal(size=(1000, 16))),
        scale * centres,
    )


def test_only_near_ties_use_double_precision(monkeypatch):
    row_counts_by_dtype = {}
    squared_distances = arrays.squared_distances

    def squared_distances_spy(left, right, dtype=np.float64):
        row_counts_by_dtype[dtype] = len(left)
        return squared_distances(left, right, dtype)

    monkeypatch.setattr(arrays, "squared_distances", squared_distances_spy)
    arrays.find_nearest_centres(*make_near_tie_vectors())
    assert row_counts_by_dtype[np.float64] == 40
