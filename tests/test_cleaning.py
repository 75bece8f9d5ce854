"""End-to-end tests for category imputation: cleaning, assigning new names and running all stages."""

from dataclasses import replace

import numpy as np
import pytest
from tests.support.compare import assert_rows_equal, to_sorted_rows, run_sql
from tillroll.cli import main
from tillroll.plans import encoding
from tillroll.queries.expected import build_expected_sql
from tillroll.sources.tables import Table


def test_cli_lists_and_runs_queries(spark, small_dir, tmp_path, capsys):
    original_timezone = spark.conf.get("spark.sql.session.timeZone")
    main(["list"])
    assert "source_coverage" in capsys.readouterr().out
    main(["query", "page_metrics", small_dir, "--output", f"{tmp_path}/out"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out"),
        to_sorted_rows(run_sql(small_dir, build_expected_sql("page_metrics"))),
    )
    assert spark.conf.get("spark.sql.session.timeZone") == original_timezone
