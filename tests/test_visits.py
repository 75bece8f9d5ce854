"""Tests that query rows stream through a cell without replicating its indexed points for every query block."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support.compare import assert_rows_equal
from tests.support.tables import make_blobs, create_points_df
from tillroll.clustering import cells


def test_indexed_point_replication_is_bounded_for_many_query_rows(spark, monkeypatch):
    shuffled_row_counts, deal_out = [], cells.deal_out

    def deal_out_spy(df, *args):
        shuffled_row_counts.append(df.count())
        return deal_out(df, *args)

    def count_indexed_points(queries, indexed_points):
        return pa.table(
            {"id": queries["id"], "met": np.full(len(queries), len(indexed_points))}
        )

    monkeypatch.setattr(cells, "BLOCK_ROWS", 48)
    monkeypatch.setattr(cells, "deal_out", deal_out_spy)
    index = cells.CellIndex.build(
        create_points_df(spark, range(90), make_blobs([90], 3)), np.zeros((1, 3))
    )
    point_counts = index.visit(
        spark.range(90_000).withColumn("cell", F.lit(0)),
        count_indexed_points,
        StructType.fromDDL("id long, met long"),
    )
    assert_rows_equal(
        point_counts.groupBy("id")
        .agg(F.sum("met").alias("met"))
        .groupBy("met")
        .count(),
        [(90, 90_000)],
    )
    # Each query row is shuffled to both blocks of indexed points.
    assert sum(shuffled_row_counts) <= 2 * 90_000 + 12 * 90
