"""Streaming jobs, each of which processes all available data in a log and then stops."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.queries.common import create_monthly_scratch_table, create_scratch_table
from tillroll.sources.inputs import read_input, read_inputs, stream_input
from tillroll.sources.logs import append_pages
from tillroll.sources.scratch import new_scratch_path
from tillroll.streaming import bodies, matching, pages


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest gzip page files from a landing directory into the receipt table, each page exactly once."""
    landing_dir = new_scratch_path(spark, "landing")
    append_pages(read_input(spark, data_dir, "receipt_pages"), landing_dir)
    return pages.ingest_pages(
        spark, landing_dir, create_scratch_table(spark, "receipts")
    ).rows


def stream_upsert_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert receipts from the page stream, keeping one current row per receipt."""
    table = create_scratch_table(spark, "current-receipts")
    return pages.upsert_receipts(stream_input(spark, data_dir, "receipt_pages"), table)


def stream_match_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streamed listings to the receipt bodies fetched for them within one day."""
    streams = (
        stream_input(spark, data_dir, table_name)
        for table_name in ("receipt_pages", "fiscal_docs")
    )
    events_table = create_scratch_table(spark, "fetch-events")
    return matching.match_bodies(
        *streams, events_table, create_scratch_table(spark, "retries")
    )


def stream_page_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly ingestion metrics: counts of pages, receipts, and empty or final pages."""
    table = create_monthly_scratch_table(spark, "page-metrics", "hour_start")
    return pages.hourly_page_metrics(
        stream_input(spark, data_dir, "receipt_pages"), table
    )


def stream_daily_brand_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct receipts per purchase day and brand, handling duplicate and arbitrarily late listings."""
    seen_table, counts_table = (
        create_monthly_scratch_table(spark, prefix, "purchase_day")
        for prefix in ("counted", "daily-counts")
    )
    return pages.daily_brand_receipts(
        stream_input(spark, data_dir, "receipt_pages"), seen_table, counts_table
    )


def stream_new_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue each incoming product name that has no stored vector, without duplicates."""
    vectors = read_input(spark, data_dir, "name_vectors")
    queue = create_scratch_table(spark, "name-queue")
    return bodies.enqueue_new_names(
        stream_input(spark, data_dir, "fiscal_docs"), vectors, queue
    )


def stream_categorize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorise receipt lines on arrival, using manual decisions and labelled check lines."""
    lines, updates = read_inputs(spark, data_dir, "check_lines", "type_updates")
    body_stream = stream_input(spark, data_dir, "fiscal_docs")
    return bodies.categorize_lines(
        body_stream, lines, updates, create_scratch_table(spark, "categorized")
    )


def stream_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming receipt lines whose price is outside their product's outlier fences."""
    body_stream = stream_input(spark, data_dir, "fiscal_docs")
    lines = read_input(spark, data_dir, "check_lines")
    return bodies.flag_price_outliers(
        body_stream, lines, create_scratch_table(spark, "price-alerts")
    )
