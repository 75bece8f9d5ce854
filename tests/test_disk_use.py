"""Tests for shuffle file cleanup after materialization and for table compression."""

import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tillroll.sources.scratch import as_parquet, checkpoint
from tillroll.sources.tables import Table

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


@pytest.mark.parametrize("way", ["checkpoint", "parquet", "table"])
def test_materialization_removes_shuffle_files(spark, tmp_path, way):
    materialize = {
        "checkpoint": checkpoint,
        "parquet": as_parquet,
        "table": Table(spark, tmp_path).replace,
    }[way]
    existing_files = list_shuffle_files(spark)
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    shuffled_df = spark.range(1000).repartition(3)
    materialized_df = materialize(shuffled_df)
    # Poll because Spark removes shuffle files asynchronously.
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files(spark) - existing_files
    assert sorted(row.id for row in materialized_df.collect()) == list(range(1000))
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == original_setting


def test_tables_are_compressed_with_zstandard(spark, tmp_path):
    Table(spark, tmp_path).packed().replace(spark.range(1000, numPartitions=1))
    (path,) = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(path).row_group(0).column(0).compression == "ZSTD"
