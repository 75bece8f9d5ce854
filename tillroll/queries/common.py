"""Input loaders and scratch table helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.encoders.trigrams import TrigramEncoder
from tillroll.functions.products import known_category
from tillroll.operators.receipts import nullify_amounts
from tillroll.operators.skew import SaltCounts, find_hot_keys
from tillroll.operators.unify import purchase_lines, extract_product_names
from tillroll.plans.unifying import stage_checks, stage_scraped, stage_unified
from tillroll.session import run_concurrently
from tillroll.sources.inputs import read_input, read_inputs
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.tables import write_parquet_stage, Table


def create_scratch_table(spark: SparkSession, prefix: str) -> Table:
    """Create an empty table in the shared scratch directory."""
    return Table(spark, new_scratch_path(spark, prefix))


def create_monthly_scratch_table(
    spark: SparkSession, prefix: str, date_column: str
) -> write_parquet_stage:
    """Create an empty table in the shared scratch directory, partitioned by month of ``date_column``."""
    return write_parquet_stage.by_month(
        spark, new_scratch_path(spark, prefix), date_column
    )


def read_scraped_logs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the listing pages and receipt bodies."""
    return read_inputs(spark, data_dir, "receipt_pages", "fiscal_docs")


def read_check_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the check headers and check lines."""
    return read_inputs(spark, data_dir, "check_headers", "check_lines")


def read_raw_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the listing pages, receipt bodies, check headers and check lines."""
    return [*read_scraped_logs(spark, data_dir), *read_check_tables(spark, data_dir)]


def read_delivery_feed(
    spark: SparkSession, data_dir: str, table_name: str, feed: str
) -> DataFrame:
    """Read one feed from ``json_drops`` or ``csv_drops``."""
    return (
        read_input(spark, data_dir, table_name)
        .filter(F.col("feed") == feed)
        .drop("feed")
    )


def load_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the purchase lines from both sources without numbering or persisting them."""
    return purchase_lines(*read_raw_tables(spark, data_dir))


def load_lines_without_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`load_purchase_lines`, but drop prices and quantities and prune them from the body scan."""
    pages, bodies, headers, lines = read_raw_tables(spark, data_dir)
    return purchase_lines(pages, nullify_amounts(bodies), headers, lines).drop(
        "item_price", "item_quantity"
    )


def find_hot_names(spark: SparkSession, data_dir: str) -> SaltCounts:
    """Find the product names that are hot keys in the purchase lines, without running a join."""
    return find_hot_keys(
        extract_product_names(
            *read_inputs(spark, data_dir, "check_lines", "fiscal_docs")
        ),
        "name",
    )


def load_source_stages(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Stage the purchase lines from scraped receipts and from checks concurrently, and return both."""
    return run_concurrently(
        spark,
        lambda: stage_scraped(
            *read_scraped_logs(spark, data_dir), create_scratch_table(spark, "scraped")
        ).rows,
        lambda: stage_checks(
            *read_check_tables(spark, data_dir), create_scratch_table(spark, "checks")
        ).rows,
    )


def load_unified_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return the unified, numbered table of all purchase lines."""
    return stage_unified(
        *load_source_stages(spark, data_dir), create_scratch_table(spark, "unified")
    ).rows


def load_trigram_encoder(spark: SparkSession, data_dir: str) -> TrigramEncoder:
    """Load the trigram encoder from the weights in ``encoder_grams``."""
    return TrigramEncoder(read_input(spark, data_dir, "encoder_grams"))


def load_name_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``name_vectors`` as points with ``id``, ``vector``, ``item`` and ``item_type`` (null if unknown)."""
    return read_input(spark, data_dir, "name_vectors").select(
        F.col("name_id").alias("id"),
        F.col("embedding").alias("vector"),
        F.col("name").alias("item"),
        known_category("category").alias("item_type"),
    )


def restore_name_id(points: DataFrame, *columns: str) -> DataFrame:
    """Rename ``id`` back to ``name_id`` and select it with ``columns`` (by default, all other columns)."""
    return points.select(
        F.col("id").alias("name_id"), *(columns or points.drop("id").columns)
    )
