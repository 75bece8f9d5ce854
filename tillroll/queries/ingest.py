"""Ingestion, parsing and validation of raw data."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import collection, inference, profiling, receipts, validation
from tillroll.operators.skew import lookup_join, ensure_parallelism
from tillroll.plans import collecting, loading
from tillroll.queries.common import (
    read_delivery_feed,
    create_scratch_table,
    read_scraped_logs,
)
from tillroll.sources import extracts, logs
from tillroll.sources.inputs import read_input, read_inputs
from tillroll.sources.scratch import new_scratch_path


def land_receipt_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each run's pages into a gzip page log until pagination ends; return one row per run."""
    responses = read_input(spark, data_dir, "receipt_pages")
    return collecting.ingest_pages(responses, new_scratch_path(spark, "page-log")).rows


def fetch_fiscal_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the bodies of listed receipts and mark missing ones as pending; return one row per listed key."""
    pages, responses = read_scraped_logs(spark, data_dir)
    page_log = new_scratch_path(spark, "page-log")
    body_log = new_scratch_path(spark, "body-log")
    logs.append_pages(pages, page_log)
    return collecting.fetch_bodies(
        responses, page_log, body_log, create_scratch_table(spark, "pending")
    ).rows


def page_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages and listings in the full page log."""
    return collection.page_metrics(read_input(spark, data_dir, "receipt_pages"))


def fiscal_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the receipt keys to fetch and how many of them have a body."""
    pages, bodies = read_scraped_logs(spark, data_dir)
    return collection.fiscal_metrics(
        collection.resolve_fiscal_keys(receipts.receipt_keys(pages), bodies)
    )


def stage_check_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delivered check header CSV files into a typed staging table, quarantining invalid records."""
    return _stage_feed(spark, data_dir, "headers", extracts.CHECK_HEADERS)


def stage_check_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delivered check line CSV files into a typed staging table, quarantining invalid records."""
    return _stage_feed(spark, data_dir, "lines", extracts.CHECK_LINES)


def read_page_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw page log lines and flatten their listings; each rejected line yields one flagged row."""
    raw_lines = read_delivery_feed(spark, data_dir, "json_drops", "pages")
    return validation.listing_rows(
        loading.load_log_lines(
            raw_lines, logs.PAGE_LOG, create_scratch_table(spark, "quarantine")
        )
    )


def read_fiscal_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw body log lines and flatten their items; each rejected line yields one flagged row."""
    raw_lines = read_delivery_feed(spark, data_dir, "json_drops", "fiscal")
    return validation.item_rows(
        loading.load_log_lines(
            raw_lines, logs.BODY_LOG, create_scratch_table(spark, "quarantine")
        )
    )


def infer_log_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field path and JSON type in both raw logs to expose rare fields and type conflicts."""
    return inference.infer_json_paths(read_input(spark, data_dir, "json_drops"))


def parse_receipt_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct purchase timestamp string as UTC; unparseable strings yield null."""
    return profiling.profile_timestamp_strings(
        *read_inputs(spark, data_dir, "receipt_pages", "check_headers")
    )


def _stage_feed(
    spark: SparkSession, data_dir: str, feed: str, layout: extracts.Layout
) -> DataFrame:
    delivery_dir = new_scratch_path(spark, "delivery")
    file_ids = extracts.write_delivery(
        ensure_parallelism(read_delivery_feed(spark, data_dir, "csv_drops", feed)),
        delivery_dir,
    )
    staged = loading.stage_delivery(
        delivery_dir,
        layout,
        create_scratch_table(spark, feed),
        create_scratch_table(spark, "quarantine"),
    )
    records = lookup_join(
        staged.rows.withColumn("file_no", extracts.file_number()), file_ids, "file_no"
    )
    return records.select("file_id", *(column.name for column in layout))
