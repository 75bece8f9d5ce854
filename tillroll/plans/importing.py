"""Import raw collector logs, which have mixed timestamp formats and no entry ids or fetch times."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.products import basket_amount, list_length
from tillroll.functions.times import parse_time
from tillroll.operators.receipts import flatten_receipts, latest_bodies, latest_listings
from tillroll.session import run_concurrently
from tillroll.sources import files
from tillroll.sources.logs import scan_fiscal_documents, scan_receipt_pages
from tillroll.sources.tables import Table

# Timestamp formats that tills use in addition to ISO 8601 with seconds.
TILL_TIME_FORMATS = ("yyyy-MM-dd HH:mm", "yyyy-MM-dd", "dd.MM.yyyy HH:mm")


def import_logs(
    page_log: str,
    body_log: str,
    table: Table,
    formats: Sequence[str] = TILL_TIME_FORMATS,
) -> DataFrame:
    """Overwrite ``table`` with one row per receipt in either log, holding its latest listing and latest body.

    ``page_line`` and ``body_line`` are their zero-based source line numbers, counted across files in filename
    order. A receipt missing from one log has nulls in that log's columns. Fails if either log is missing.
    """
    spark = table.spark
    files.require_paths(spark, page_log, body_log)
    pages, bodies = run_concurrently(
        spark,
        lambda: scan_receipt_pages(spark, page_log),
        lambda: scan_fiscal_documents(spark, body_log),
    )
    created_at = parse_time("created_date", formats=formats).alias("created_at")
    listings = latest_listings(flatten_receipts(pages)).select(
        "receipt_key",
        F.col("page_id").alias("page_line"),
        "brand_id",
        created_at,
        "inn",
        "kkt_owner",
    )
    body_details = latest_bodies(bodies).select(
        "receipt_key",
        F.col("body_id").alias("body_line"),
        list_length("line_items").alias("line_count"),
        basket_amount().alias("amount"),
        "line_items",
    )
    return table.replace(listings.join(body_details, "receipt_key", "full"))
