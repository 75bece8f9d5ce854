"""Spending and price reports by category, brand, shop and product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.products import basket_amount, known_category, list_length
from tillroll.functions.times import month_start, parse_time
from tillroll.operators.brands import build_brand_dimension
from tillroll.operators.labels import apply_type_updates, filter_labelled_lines
from tillroll.operators.ordering import top_rows
from tillroll.operators.quantiles import nearest_quantiles
from tillroll.operators.receipts import (
    BODY_RECENCY_ORDER,
    get_latest_listings,
    latest_bodies,
)
from tillroll.operators.relational import drop_null_rows
from tillroll.operators.skew import skew_join, lookup_join
from tillroll.sources.scratch import as_parquet


def monthly_category_spend(lines: DataFrame) -> DataFrame:
    """Aggregate line counts and spend by month, source and category, imputing categories by product name.

    The lines are scanned once and pre-aggregated by name, so the category join has no hot keys.
    """
    month = month_start("timestamp").alias("month")
    item_type = known_category("item_type").alias("item_type")
    by_name = drop_null_rows(lines, ["item"]).groupBy(
        month, "source", "item", item_type
    )
    totals = as_parquet(
        by_name.agg(
            F.count("*").alias("lines"),
            F.expr("sum(item_price * item_quantity) AS amount"),
        )
    )
    votes = (
        filter_labelled_lines(totals)
        .groupBy("item", "item_type")
        .agg(F.sum("lines").alias("votes"))
    )
    modes = votes.groupBy("item").agg(
        F.min_by("item_type", F.struct(-F.col("votes"), "item_type")).alias("item_type")
    )
    return (
        apply_type_updates(totals, modes, hot={})
        .groupBy("month", "source", "item_type")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(
                F.when(F.col("type_origin") == "name", F.col("lines")).otherwise(0)
            ).alias("filled_count"),
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("spend"),
        )
    )


def brand_basket_summary(pages: DataFrame, bodies: DataFrame) -> DataFrame:
    """Aggregate basket count, basket size and spend by brand, counting each receipt once."""
    size = list_length("line_items.price").alias("size")
    amount = basket_amount().alias("amount")
    summaries = bodies.select("receipt_key", *BODY_RECENCY_ORDER, size, amount)
    baskets = get_latest_listings(pages, "brand_id").join(
        latest_bodies(summaries), "receipt_key"
    )
    totals = baskets.groupBy("brand_id").agg(
        F.count("*").alias("basket_count"),
        F.avg("size").alias("mean_size"),
        F.max("size").alias("max_size"),
        F.sum("amount").alias("spend"),
    )
    enriched = totals.join(build_brand_dimension(pages), "brand_id", "left")
    return enriched.select(
        "brand_id", "brand_name", "basket_count", "mean_size", "max_size", "spend"
    )


def top_items_per_shop(
    headers: DataFrame, lines: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each shop's ``top_n`` products by number of checks, breaking ties by ascending name."""
    shops = drop_null_rows(
        headers.select("check_id", "shop_name"), ["shop_name"]
    ).distinct()
    names = drop_null_rows(lines.select("check_id", "name"), ["name"]).distinct()
    sales = skew_join(names, shops, "check_id")
    check_counts = sales.groupBy("shop_name", "name").agg(
        F.count("*").alias("check_count")
    )
    ranked = top_rows(
        check_counts, ["shop_name"], [F.desc("check_count"), "name"], top_n, "item_rank"
    )
    return ranked.select("shop_name", "item_rank", "name", "check_count")


def item_price_history(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each product's monthly median price and its ratio to the median of the previous month with sales."""
    check_times = headers.groupBy("check_id").agg(
        F.min(parse_time("check_datetime")).alias("time")
    )
    check_months = drop_null_rows(check_times, ["time"]).select(
        "check_id", month_start("time").alias("month")
    )
    prices = (
        drop_null_rows(lines, ["name"])
        .filter(F.col("price") > 0)
        .select("check_id", "name", "price")
    )
    medians = nearest_quantiles(
        lookup_join(prices, check_months, "check_id"),
        ["price"],
        {"median_price": 0.5},
        by=["name", "month"],
    )
    window = Window.partitionBy("name").orderBy("month")
    return medians.select(
        "name",
        "month",
        F.col("value_count").alias("line_count"),
        "median_price",
        F.lag("month").over(window).alias("previous_month"),
        (F.col("median_price") / F.lag("median_price").over(window)).alias(
            "price_ratio"
        ),
    )
