"""Data quality queries: profiling, outlier detection and audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import audits, profiling, quantiles
from tillroll.operators.relational import drop_null_rows, sentinel_to_null
from tillroll.operators.unify import union_with_source_tag
from tillroll.plans.unifying import audit_unmatched
from tillroll.queries.common import (
    load_purchase_lines,
    read_check_tables,
    load_lines_without_amounts,
    create_scratch_table,
    read_raw_tables,
    read_scraped_logs,
)
from tillroll.sources.inputs import read_input, read_inputs


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each unified column, treating the undetermined category sentinel as null."""
    # Null counting needs an id on each line, but not the consecutive ids of the stored table.
    lines = load_purchase_lines(spark, data_dir).select(
        F.monotonically_increasing_id().alias("basket_id"), "*"
    )
    return profiling.null_profile(sentinel_to_null(lines))


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quantity and price outliers among purchase lines with a product name, using exact IQR fences."""
    return quantiles.iqr_outliers(
        drop_null_rows(load_purchase_lines(spark, data_dir), ["item"])
    )


def category_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact five-number summary of price and quantity for each category."""
    lines = sentinel_to_null(
        read_input(spark, data_dir, "check_lines").withColumnRenamed(
            "category", "item_type"
        )
    )
    return quantiles.nearest_quantiles(
        lines, ["price", "item_count"], quantiles.FIVE_NUMBERS, by=["item_type"]
    )


def item_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the check lines whose price is an outlier for their product."""
    lines = read_input(spark, data_dir, "check_lines").select(
        "check_id", "name", "price"
    )
    outliers = quantiles.price_outliers(lines, quantiles.price_fences(lines))
    return outliers.select(*lines.columns, "lower_fence", "upper_fence")


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the IQR fences for price and quantity in each raw source without shuffling the rows."""
    bodies, lines = read_inputs(spark, data_dir, "fiscal_docs", "check_lines")
    scraped_items = bodies.select(
        F.inline(F.arrays_zip("line_items.price", "line_items.quantity"))
    )
    sources = scraped_items, lines.withColumnRenamed("item_count", "quantity")
    return union_with_source_tag(
        *(
            quantiles.approx_iqr_outliers(items, ["price", "quantity"])
            for items in sources
        )
    )


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's line and name counts, label coverage and overlap with the other source."""
    return profiling.source_coverage(load_lines_without_amounts(spark, data_dir))


def scrape_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each scrape run's pages and pagination gaps, and its fetched, pending and new receipts."""
    return audits.scrape_run_audit(*read_scraped_logs(spark, data_dir))


def unmatched_records_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records left unmatched when the sources are unified, and count each join outcome."""
    return audit_unmatched(
        *read_raw_tables(spark, data_dir), create_scratch_table(spark, "unmatched")
    )


def rerun_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipts whose lines are duplicated by reruns, and flag those with conflicting bodies."""
    return audits.rerun_inflation(*read_scraped_logs(spark, data_dir))


def reconcile_check_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each check's header total with the sum of its lines."""
    return audits.reconcile_check_totals(*read_check_tables(spark, data_dir))
