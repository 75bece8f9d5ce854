"""Data profiling for purchase lines: null counts, source coverage and product name cardinality."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.products import known_category
from tillroll.functions.times import is_unparseable_time, month_start
from tillroll.operators.relational import drop_null_rows, parse_timestamps
from tillroll.operators.skew import skew_join, get_shuffle_partitions
from tillroll.operators.unify import union_with_source_tag

# 2^14 registers estimate a distinct count with a standard error of 0.8%.
SKETCH_PRECISION = 14
FREQUENT_MIN_SUPPORT = 0.001


def null_profile(df: DataFrame) -> DataFrame:
    """Return one row with ``row_count`` and each column's null count as ``<column>_nulls``."""
    null_counts = (
        F.count_if(F.col(name).isNull()).alias(f"{name}_nulls") for name in df.columns
    )
    return df.agg(F.count("*").alias("row_count"), *null_counts)


def count_unparseable_timestamps(df: DataFrame, column: str) -> int:
    """Count the rows where ``column`` holds a string that cannot be parsed as a timestamp."""
    return df.filter(is_unparseable_time(column)).count()


def profile_timestamp_strings(
    pages: DataFrame, headers: DataFrame, strict: bool = False
) -> DataFrame:
    """Return each distinct purchase timestamp string per source, with its UTC value and occurrence count.

    Unparseable strings get a null ``parsed_at``, or fail the job if ``strict``.
    """
    timestamp_strings = union_with_source_tag(
        pages.select(F.explode("receipts.created_date").alias("time_text")),
        headers.select(F.col("check_datetime").alias("time_text")),
    )
    counts = (
        drop_null_rows(timestamp_strings, ["time_text"])
        .groupBy("source", "time_text")
        .count()
    )
    parsed = parse_timestamps(counts, "time_text", "parsed_at", strict)
    return parsed.select(
        "source", "time_text", "parsed_at", F.col("count").alias("occurrences")
    )


def source_coverage(lines: DataFrame) -> DataFrame:
    """Count each source's lines, named lines, distinct names, labelled lines and names shared with other sources."""
    per_item = lines.groupBy("source", "item").agg(
        F.count("*").alias("lines"),
        F.count(known_category("item_type")).alias("labelled"),
    )
    with_source_count = per_item.withColumn(
        "sources", F.count("item").over(Window.partitionBy("item"))
    )
    return with_source_count.groupBy("source").agg(
        F.sum("lines").alias("n_lines"),
        F.sum(F.when(F.col("item").isNotNull(), F.col("lines")).otherwise(0)).alias(
            "n_named"
        ),
        F.count("item").alias("n_items"),
        F.sum("labelled").alias("n_labelled"),
        F.count_if(F.col("sources") > 1).alias("n_shared_items"),
    )


def new_names_by_month(lines: DataFrame) -> DataFrame:
    """Count active, first-seen and cumulative distinct product names per month.

    Both windows run over months, so their size is bounded by the number of months rather than the data volume.
    """
    item_months = lines.select("item", month_start("timestamp").alias("month"))
    active_items = drop_null_rows(item_months, ["item", "month"]).distinct()
    with_first_month = active_items.withColumn(
        "first_month", F.min("month").over(Window.partitionBy("item"))
    )
    monthly_counts = with_first_month.groupBy("month").agg(
        F.count("*").alias("active_names"),
        F.count_if(F.col("month") == F.col("first_month")).alias("new_names"),
    )
    return monthly_counts.withColumn(
        "names_so_far", F.sum("new_names").over(Window.orderBy("month"))
    )


def approx_distinct_items(headers: DataFrame, check_lines: DataFrame) -> DataFrame:
    """Estimate distinct product name counts per shop and across all shops, using mergeable HyperLogLog sketches."""
    shops = drop_null_rows(
        headers.select("check_id", "shop_name"), ["shop_name"]
    ).distinct()
    name_hashes = drop_null_rows(check_lines, ["name"]).select(
        "check_id", F.xxhash64("name").alias("name_hash")
    )
    shop_sketches = (
        skew_join(name_hashes, shops, "check_id")
        .groupBy("shop_name")
        .agg(F.hll_sketch_agg("name_hash", SKETCH_PRECISION).alias("sketch"))
    )
    global_sketch = shop_sketches.agg(F.hll_union_agg("sketch").alias("sketch"))
    return shop_sketches.unionByName(global_sketch, allowMissingColumns=True).select(
        F.when(F.col("shop_name").isNull(), "all").otherwise("shop").alias("scope"),
        "shop_name",
        F.hll_sketch_estimate("sketch").alias("name_estimate"),
    )


def frequent_names(
    names: DataFrame, min_support: float = FREQUENT_MIN_SUPPORT
) -> DataFrame:
    """Return every ``name`` whose share of the rows is at least ``min_support``, and none below half of that.

    A single scan builds frequent-items sketches whose error stays below a quarter of ``min_support``. They are
    merged in two stages, so no single task processes the long tail of rare names or all of the sketches.
    """
    max_items_tracked = int(12 / min_support)
    top_k = int(2 / min_support)
    num_buckets = math.isqrt(get_shuffle_partitions(names.sparkSession)) + 1
    return (
        drop_null_rows(names, ["name"])
        .withColumn("lane", F.spark_partition_id() % num_buckets)
        .groupBy("lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(name, {max_items_tracked}) AS sketch"),
            F.count("*").alias("lines"),
        )
        # Combining zero sketches fails; grouping by a constant key makes an empty input produce no group.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("lines").alias("total_lines"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (name, line_estimate)",
            "total_lines",
        )
        .filter(F.col("line_estimate") >= 0.75 * min_support * F.col("total_lines"))
    )
