"""Tests for cell groups (districts). A point is shuffled once per group, however many of its cells it probes."""

import numpy as np
import pytest
from tests.support.tables import make_blobs
from tillroll.clustering import cells
from tillroll.clustering.reachability import build_reachability_tree

# In a single high-dimensional cluster, every point must probe nearly all ten cells.
IDS = list(range(1500))
VECTORS = make_blobs([1500], 24)


@pytest.fixture
def shipped(monkeypatch) -> list[int]:
    """Record the number of query rows in each join with the indexed points."""
    row_counts = []
    original_visit = cells.CellIndex.visit

    def count_and_visit(index, query_df, *args):
        row_counts.append(query_df.count())
        return original_visit(index, query_df, *args)

    monkeypatch.setattr(cells, "MIN_DISTRICTS", 1, raising=False)
    monkeypatch.setattr(cells.CellIndex, "visit", count_and_visit)
    return row_counts


def test_multi_cell_groups_stay_within_row_limit():
    cell_sizes = np.append(np.random.default_rng(0).integers(0, 40_000, 499), 1_000_000)
    group_ids = cells.Cells(
        make_blobs([300, 200], 8), np.zeros(500), np.zeros(500), cell_sizes
    ).districts()
    is_multi_cell = np.bincount(group_ids) > 1
    assert (
        np.bincount(group_ids, cell_sizes)[is_multi_cell].max()
        <= cells.CELL_GROUP_BLOCKS * cells.BLOCK_ROWS
    )
