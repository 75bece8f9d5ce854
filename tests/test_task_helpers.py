"""Properties of the NumPy helpers that run inside tasks."""

import numpy as np
from hypothesis import settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays as numpy_arrays
from tillroll import arrays
from tillroll.clustering.centres import init_centres

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
shapes = st.tuples(st.integers(2, 25), st.integers(1, 6))
# Few distinct coordinates give many equal points and equal distances.
lattice_points = numpy_arrays(np.float64, shapes, elements=st.integers(0, 3))
scattered_points = numpy_arrays(
    np.float64, shapes, elements=st.integers(-(10**7), 10**7).map(lambda n: n / 1e4)
)


def test_seeding_does_not_prepare_the_sample_anew_for_every_centre(monkeypatch):
    prepared = []
    squared_distances = arrays.squared_distances

    def counting(left, right):
        prepared.append(len(left))
        return squared_distances(left, right)

    monkeypatch.setattr(arrays, "squared_distances", counting)
    distinct = np.random.default_rng(0).normal(size=(60, 5))
    centres = init_centres(np.repeat(distinct, 3, axis=0), 100, refinements=0)
    assert np.array_equal(centres, np.unique(distinct, axis=0))
    assert prepared == [180]
