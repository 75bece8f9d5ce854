"""The labelled source: check headers and check lines, joined into purchase lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import parse_time
from tillroll.operators.skew import skew_join


def join_check_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Left join headers to their lines. Checks without lines are kept; lines without a header are dropped."""
    return skew_join(headers, lines, "check_id", "left")


def normalize_checks(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Convert checks to purchase lines, with text and numbers unchanged and the check total on every line."""
    parsed_headers = headers.select(
        "check_id",
        "shop_name",
        "check_sum",
        parse_time("check_datetime").alias("timestamp"),
    )
    return join_check_lines(parsed_headers, lines).select(
        F.col("check_id").alias("source_key"),
        "timestamp",
        F.col("shop_name").alias("brand_name"),
        F.lit(None).cast("string").alias("brand_type"),
        F.col("name").alias("item"),
        F.col("price").alias("item_price"),
        F.col("item_count").alias("item_quantity"),
        F.col("category").alias("item_type"),
        F.col("check_sum").alias("total"),
    )
