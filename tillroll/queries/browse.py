"""Queries that run saved listing, search and lookup requests."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import browse
from tillroll.queries.common import read_scraped_logs
from tillroll.sources.inputs import read_input, read_inputs


def filter_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter receipts by date range, seller tax id and till owner for each listing request."""
    pages, requests = read_inputs(spark, data_dir, "receipt_pages", "browse_requests")
    return browse.run_filter_requests(browse.browsable_receipts(pages), requests)


def page_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of receipts per listing request, newest first, and whether more receipts follow."""
    pages, requests = read_inputs(spark, data_dir, "receipt_pages", "browse_requests")
    return browse.run_list_requests(browse.browsable_receipts(pages), requests)


def search_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search request, return one page of receipts whose brand or product names contain the search text."""
    receipts = browse.searchable_receipts(*read_scraped_logs(spark, data_dir))
    return browse.run_search_requests(
        receipts, read_input(spark, data_dir, "browse_requests")
    )


def lookup_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full details of every requested receipt."""
    return browse.lookup_receipts(
        *read_scraped_logs(spark, data_dir),
        read_input(spark, data_dir, "lookup_requests")
    )
