"""Reports on product names, spending, baskets and prices."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets, profiling, spending
from tillroll.operators.checks import normalize_checks
from tillroll.operators.receipts import build_current_scraped_lines
from tillroll.operators.unify import union_with_source_tag, extract_product_names
from tillroll.queries.common import (
    read_check_tables,
    load_lines_without_amounts,
    read_scraped_logs,
)
from tillroll.sources.inputs import read_input, read_inputs


def approx_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product name counts per shop and overall, to size the encoding and clustering jobs."""
    return profiling.approx_distinct_items(*read_check_tables(spark, data_dir))


def frequent_item_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the names that appear on at least 0.1% of all lines, to prioritise them for labelling."""
    return profiling.frequent_names(
        extract_product_names(
            *read_inputs(spark, data_dir, "check_lines", "fiscal_docs")
        )
    )


def new_names_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the names first seen in each month, to track the incremental encoding workload."""
    return profiling.new_names_by_month(load_lines_without_amounts(spark, data_dir))


def monthly_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend by month, source and category, deduplicating reruns and imputing categories by name."""
    scraped_lines = build_current_scraped_lines(*read_scraped_logs(spark, data_dir))
    return spending.monthly_category_spend(
        union_with_source_tag(
            scraped_lines, normalize_checks(*read_check_tables(spark, data_dir))
        )
    )


def brand_basket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise basket count, basket size and spend for each brand."""
    return spending.brand_basket_summary(*read_scraped_logs(spark, data_dir))


def top_items_per_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each shop's top ten products by number of checks."""
    return spending.top_items_per_shop(*read_check_tables(spark, data_dir))


def item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each product's median price month over month."""
    return spending.item_price_history(*read_check_tables(spark, data_dir))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur on at least five checks, and compute their lift."""
    return baskets.items_bought_together(read_input(spark, data_dir, "check_lines"))
