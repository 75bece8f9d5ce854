"""Rule-based category assignment from existing line labels, manual decisions and the first word of each name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import labels
from tillroll.operators.relational import sentinel_to_null
from tillroll.operators.unify import extract_product_names
from tillroll.plans import merging
from tillroll.queries.common import (
    load_purchase_lines,
    restore_name_id,
    find_hot_names,
    load_name_points,
    create_scratch_table,
)
from tillroll.schemas import LINEAGE_COLUMNS
from tillroll.sources.inputs import read_input, read_inputs


def distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the purchase lines to one intact row per product name, preferring labelled rows."""
    detail_columns = (
        "source",
        "source_key",
        "timestamp",
        "brand_name",
        "item_price",
        "item_quantity",
        "item_type",
    )
    items = labels.deduplicate_items(
        sentinel_to_null(load_purchase_lines(spark, data_dir)).select(
            "item", *detail_columns
        )
    )
    return items.select(
        "item",
        "line_count",
        F.col("item_type").isNotNull().alias("labelled"),
        *detail_columns
    )


def encode_category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each stored name's category as an integer, using -1 for unlabelled names."""
    return restore_name_id(
        labels.encode_labels(
            load_name_points(spark, data_dir).select("id", "item_type")
        )
    )


def apply_type_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge manual category decisions into a stored copy of the check lines, overriding existing categories."""
    lines, updates = read_inputs(spark, data_dir, "check_lines", "type_updates")
    table = create_scratch_table(spark, "typed-lines")
    merging.store_typed_lines(lines, table)
    return merging.merge_type_updates(updates, table).rows


def fill_types_from_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categories from labelled lines with the same product name, across both sources."""
    lines = load_purchase_lines(spark, data_dir).select(
        *LINEAGE_COLUMNS, "item", "item_price", "item_quantity", "item_type"
    )
    return labels.fill_types_from_names(lines, find_hot_names(spark, data_dir))


def keep_labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table without imputation, keeping only lines with a name and a known category."""
    return create_scratch_table(spark, "cleaned").replace(
        labels.filter_labelled_lines(load_purchase_lines(spark, data_dir)).drop(
            "line_no"
        )
    )


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names that have conflicting categories across check lines."""
    return labels.find_label_conflicts(read_input(spark, data_dir, "check_lines"))


def head_word_category_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all sold product names by first word, then apply the majority category vote and review rule."""
    product_names = extract_product_names(
        *read_inputs(spark, data_dir, "check_lines", "fiscal_docs")
    )
    categorized = labels.head_word_vote(
        labels.build_item_catalog(
            product_names.selectExpr("name AS item", "category AS item_type")
        )
    )
    return categorized.selectExpr(
        "item AS name",
        "own_type",
        "head_word",
        "majority_type",
        "item_type",
        "needs_review",
    )
