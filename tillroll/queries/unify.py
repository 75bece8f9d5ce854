"""Queries that build, merge and publish the purchase lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.products import basket_amount, list_length
from tillroll.operators import brands, receipts
from tillroll.operators.ordering import row_index
from tillroll.operators.skew import ensure_parallelism
from tillroll.operators.unify import unify_stages
from tillroll.plans import merging, publishing, unifying
from tillroll.plans.refreshing import ScrapedLines
from tillroll.queries import common
from tillroll.queries.common import (
    read_check_tables,
    read_delivery_feed,
    create_scratch_table,
    read_scraped_logs,
)
from tillroll.session import run_concurrently
from tillroll.sources import logs
from tillroll.sources.inputs import read_input
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.tables import parquet_stage

# Log rows fetched before this cutoff form the refreshed table's initial load; the rest form its incremental load.
SECOND_LOAD_FROM = "2025-01-01 00:00:00"


def flatten_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the page log to one row per listing, keeping one row for each empty page."""
    return receipts.flatten_receipts(
        read_input(spark, data_dir, "receipt_pages"), keep_empty=True
    )


def explode_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the body log to one row per line item, keeping one row for each empty body."""
    return receipts.explode_line_items(read_input(spark, data_dir, "fiscal_docs"))


def normalize_scraped_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the gzip page and body logs into a staging table of purchase lines with brand and timestamp."""
    pages, bodies = read_scraped_logs(spark, data_dir)
    page_log = new_scratch_path(spark, "page-log")
    body_log = new_scratch_path(spark, "body-log")
    run_concurrently(
        spark,
        lambda: logs.append_pages(pages, page_log),
        lambda: logs.append_bodies(ensure_parallelism(bodies), body_log),
    )
    return unifying.stage_logs(
        page_log, body_log, create_scratch_table(spark, "scraped")
    ).rows


def normalize_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise check headers and labelled lines into a staging table of purchase lines."""
    return unifying.stage_checks(
        *read_check_tables(spark, data_dir), create_scratch_table(spark, "checks")
    ).rows


def unify_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unified, numbered table of purchase lines from the staging tables of both sources."""
    return common.load_unified_stage(spark, data_dir)


def number_check_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row numbers to the check lines, ordering by all columns for deterministic results."""
    lines = read_input(spark, data_dir, "check_lines")
    return row_index(
        lines, [F.asc_nulls_last(column) for column in lines.columns], "row_no"
    )


def brand_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the brand dimension, deduplicating the pages' brand lists to one row per brand id."""
    dimension = brands.build_brand_dimension(
        read_input(spark, data_dir, "receipt_pages")
    )
    return parquet_stage(dimension, new_scratch_path(spark, "brands"), "brands")


def brand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the effective-dated version history of each brand's name and description."""
    history = brands.build_brand_history(read_input(spark, data_dir, "receipt_pages"))
    return parquet_stage(history, new_scratch_path(spark, "brands"), "brand_history")


def merge_fiscal_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a raw delivery of bodies into the table of current bodies; return one summary row per receipt."""
    table = create_scratch_table(spark, "current-bodies")
    merging.store_current_bodies(read_input(spark, data_dir, "fiscal_docs"), table)
    raw_lines = read_delivery_feed(spark, data_dir, "json_drops", "fiscal")
    return merging.merge_body_delivery(
        raw_lines, table, create_scratch_table(spark, "quarantine")
    ).select(
        "receipt_key",
        "origin",
        list_length("line_items").alias("line_count"),
        basket_amount().alias("amount"),
    )


def merge_check_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge delivered CSV checks into the stored purchase lines, fully replacing redelivered checks."""
    table = create_scratch_table(spark, "checks")
    merging.store_checks(*read_check_tables(spark, data_dir), table)
    header_files, line_files = (
        read_delivery_feed(spark, data_dir, "csv_drops", feed)
        for feed in ("headers", "lines")
    )
    return merging.merge_check_delivery(
        header_files, line_files, table, new_scratch_path(spark, "quarantine")
    )


def refresh_scraped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the scraped purchase lines over two loads of the logs, deduplicating receipts."""
    table = ScrapedLines(spark, new_scratch_path(spark, "scraped-lines"))
    pages, bodies = read_scraped_logs(spark, data_dir)
    is_initial_load = F.col("fetched_at") < F.lit(SECOND_LOAD_FROM).cast(
        "timestamp_ntz"
    )
    table.load(pages.filter(is_initial_load), bodies.filter(is_initial_load))
    return table.load(pages.filter(~is_initial_load), bodies.filter(~is_initial_load))


def publish_lines_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the unified lines partitioned by month, overwrite the latest month, and count the published rows."""
    lines = unify_stages(*common.load_source_stages(spark, data_dir))
    path = new_scratch_path(spark, "published")
    publishing.publish_months(lines, path)
    if latest_month := publishing.get_latest_month(spark, path):
        publishing.publish_months(lines, path, only=latest_month)
    return publishing.count_published_lines(spark, path)
