"""Tests that streaming jobs match batch results across micro-batches, late data, interruptions and replays."""

import pytest

from tests.support.compare import assert_matches_sql
from tests.support.stops import stopped_at_commit
from tillroll.queries.expected import build_expected_sql
from tillroll.sources.inputs import read_inputs, stream_input
from tillroll.sources.tables import write_parquet_stage, Table
from tillroll.streaming import bodies, matching, pages


@pytest.fixture
def jobs(spark, awkward_dir, tmp_path):
    """Return jobs keyed by expected SQL name. Each reads one file per batch and writes its main table to ``out``."""
    output_path = str(tmp_path / "out")
    side_output_path = str(tmp_path / "side")
    page_stream, body_stream = (
        stream_input(spark, awkward_dir, name, 1)
        for name in ("receipt_pages", "fiscal_docs")
    )
    lines, updates, vectors = read_inputs(
        spark, awkward_dir, "check_lines", "type_updates", "name_vectors"
    )

    def create_monthly_table(path, column="purchase_day"):
        return write_parquet_stage.by_month(spark, path, column)

    return {
        "stream_upsert_receipts": lambda: pages.upsert_receipts(
            page_stream, Table(spark, output_path)
        ),
        "stream_page_metrics": lambda: pages.hourly_page_metrics(
            page_stream, create_monthly_table(output_path, "hour_start")
        ),
        "stream_daily_brand_receipts": lambda: pages.daily_brand_receipts(
            page_stream,
            create_monthly_table(side_output_path),
            create_monthly_table(output_path),
        ),
        "stream_new_names": lambda: bodies.enqueue_new_names(
            body_stream, vectors, Table(spark, output_path)
        ),
        "stream_categorize_lines": lambda: bodies.categorize_lines(
            body_stream, lines, updates, Table(spark, output_path)
        ),
        "stream_price_outliers": lambda: bodies.flag_price_outliers(
            body_stream, lines, Table(spark, output_path)
        ),
        "stream_match_bodies": lambda: matching.match_bodies(
            page_stream,
            body_stream,
            Table(spark, output_path),
            Table(spark, side_output_path),
        ),
    }


@pytest.mark.parametrize(
    "name",
    [
        "stream_upsert_receipts",
        "stream_page_metrics",
        "stream_daily_brand_receipts",
        "stream_new_names",
        "stream_categorize_lines",
        "stream_price_outliers",
        "stream_match_bodies",
    ],
)
def test_writes_exactly_once_when_interrupted_before_and_after_commit(
    spark, awkward_dir, tmp_path, jobs, name
):
    for after_commit in (False, True):
        with stopped_at_commit(str(tmp_path / "out"), after_commit, version=2):
            jobs[name]()
    result = jobs[name]()
    assert Table(spark, tmp_path / "out").last_commit().version == 3
    assert_matches_sql(result, awkward_dir, build_expected_sql(name))


def test_unmatched_listings_are_written_to_retry_table(
    spark, awkward_dir, tmp_path, jobs
):
    jobs["stream_match_bodies"]()
    matches_sql = build_expected_sql("stream_match_bodies")
    unmatched_sql = f"SELECT page_id, position, receipt_key FROM ({matches_sql}) WHERE body_id IS NULL"
    assert_matches_sql(
        Table(spark, tmp_path / "side").read(), awkward_dir, unmatched_sql
    )
