"""Tests for logs, extracts and stored tables."""

import gzip
import json
from pathlib import Path

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.stops import stopped_at_commit
from tillroll.sources.scratch import checkpoint, new_scratch_path
from tillroll.sources.tables import write_parquet_stage, Table, parquet_stage


def test_table_can_be_overwritten_from_its_own_rows(spark, tmp_path):
    original = parquet_stage(spark.range(3), f"{tmp_path}/with space", "numbers")
    overwritten = parquet_stage(
        original.filter("id > 0"), f"{tmp_path}/with space", "numbers"
    )
    assert_rows_equal(overwritten, [(1,), (2,)])
    assert original.count() == 3


def test_interrupted_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path)
    with stopped_at_commit(table.path):
        table.replace(spark.range(9))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with stopped_at_commit(table.path):
        table.append(spark.range(9))
    assert_rows_equal(table.read(), [(0,), (1,)])
    assert len(table.retired_folders()) == 2


def test_partition_overwrite_preserves_other_partition_files(spark, tmp_path):
    table = write_parquet_stage(spark, tmp_path, "rest", "id % 3")
    table.replace(spark.range(6))
    initial_files = table.read_parts(["0"]).inputFiles()
    reopened = write_parquet_stage(spark, tmp_path, "rest", "id % 100")
    assert_rows_equal(
        reopened.replace_parts(spark.range(7, 8), ["1", "2"]), [(0,), (3,), (7,)]
    )
    assert reopened.parts() == ["0", "1"]
    assert reopened.read_parts(["0"]).inputFiles() == initial_files


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "x").startswith(checkpoint_dir)
    checkpointed = checkpoint(spark.range(3))
    assert list(Path(checkpoint_dir).glob("*/rdd-*")) and checkpointed.count() == 3
