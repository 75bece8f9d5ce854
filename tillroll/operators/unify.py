"""Combine the purchase lines from both sources into one table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.checks import normalize_checks
from tillroll.operators.ordering import add_row_index
from tillroll.operators.receipts import normalize_scraped
from tillroll.operators.relational import drop_null_rows, union_sources
from tillroll.sources.scratch import as_parquet

SCRAPED, CHECKS = "json", "csv"


def union_with_source_tag(scraped: DataFrame, checks: DataFrame) -> DataFrame:
    """Union both sources by column name, tagging each row with its ``source``."""
    return union_sources(
        scraped.select(F.lit(SCRAPED).alias("source"), "*"),
        checks.select(F.lit(CHECKS).alias("source"), "*"),
    )


def purchase_lines(
    pages: DataFrame, bodies: DataFrame, headers: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return all purchase lines without a row index. Filters and projections are pushed down to the four scans."""
    return union_with_source_tag(
        normalize_scraped(pages, bodies), normalize_checks(headers, lines)
    )


def build_unified_lines(
    pages: DataFrame, bodies: DataFrame, headers: DataFrame, lines: DataFrame
) -> DataFrame:
    """Normalize the four raw tables into two staging tables in the scratch folder, then apply :func:`unify_stages`."""
    return unify_stages(
        as_parquet(normalize_scraped(pages, bodies)),
        as_parquet(normalize_checks(headers, lines)),
    )


def unify_stages(scraped: DataFrame, checks: DataFrame) -> DataFrame:
    """Union two staging table scans, adding a zero-based ``basket_id`` in storage order without a shuffle."""
    lines = union_with_source_tag(*add_row_index([scraped, checks]))
    return lines.select(
        "basket_id", *(name for name in lines.columns if name != "basket_id")
    )


def extract_product_names(lines: DataFrame, bodies: DataFrame) -> DataFrame:
    """Return ``source``, ``name`` and ``category`` for every named check line and body item, keeping duplicates."""
    scraped = bodies.select(F.explode("line_items.name").alias("name"))
    return drop_null_rows(
        union_with_source_tag(scraped, lines.select("name", "category")), ["name"]
    )
