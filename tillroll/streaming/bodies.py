"""Streaming jobs over receipt bodies: new item names, categorization on arrival and price alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.products import first_non_null_source
from tillroll.operators.labels import build_item_catalog, get_latest_type_updates
from tillroll.operators.quantiles import price_fences, price_outliers
from tillroll.operators.receipts import explode_line_items
from tillroll.operators.relational import drop_null_rows
from tillroll.operators.skew import lookup_join
from tillroll.plans.merging import upsert_by_key
from tillroll.sources.scratch import checkpoint
from tillroll.sources.tables import CommitMetadata, Table
from tillroll.streaming.sinks import append_stream, run_available_batches

# Outlier fences computed from fewer prices than this do not trigger alerts.
MIN_PRICES = 4


def enqueue_new_names(bodies: DataFrame, vectors: DataFrame, queue: Table) -> DataFrame:
    """Upsert each ``name`` missing from ``vectors`` into ``queue``, with its first-seen time and line count."""
    items = drop_null_rows(explode_line_items(bodies, keep_empty=False), ["item"])
    occurrences = items.selectExpr(
        "item AS name", "fetched_at AS first_seen", "1 AS line_count"
    )

    def aggregate_by_name(df: DataFrame) -> DataFrame:
        return df.groupBy("name").agg(
            F.min("first_seen").alias("first_seen"),
            F.sum("line_count").alias("line_count"),
        )

    def enqueue(batch: DataFrame, metadata: CommitMetadata) -> None:
        upsert_by_key(
            queue,
            aggregate_by_name(batch).join(vectors, "name", "left_anti"),
            "name",
            aggregate_by_name,
            metadata,
        )

    return run_available_batches(occurrences, queue, enqueue)


def categorize_lines(
    bodies: DataFrame, check_lines: DataFrame, updates: DataFrame, table: Table
) -> DataFrame:
    """Append each incoming item with its name's latest category update, falling back to its most frequent category."""
    latest_updates = get_latest_type_updates(updates).selectExpr(
        "item", "item_type AS decision"
    )
    catalog = build_item_catalog(
        check_lines.selectExpr("name AS item", "category AS item_type")
    )
    category_lookup = checkpoint(latest_updates.join(catalog, "item", "full"))
    category_sources = {"decision": F.col("decision"), "name": F.col("item_type")}
    items = explode_line_items(bodies, keep_empty=False).select(
        "body_id", "line_no", "receipt_key", "item"
    )

    def categorize(batch: DataFrame) -> DataFrame:
        return lookup_join(batch, category_lookup, "item", "left").select(
            *batch.columns,
            F.coalesce(*category_sources.values()).alias("item_type"),
            first_non_null_source(**category_sources).alias("type_origin"),
        )

    return append_stream(items, table, categorize)


def flag_price_outliers(
    bodies: DataFrame, check_lines: DataFrame, alerts: Table
) -> DataFrame:
    """Append incoming items priced outside the outlier fences computed for their name from ``check_lines``."""
    fences = checkpoint(price_fences(check_lines, MIN_PRICES))
    items = explode_line_items(bodies, keep_empty=False).selectExpr(
        "body_id", "line_no", "item AS name", "item_price AS price"
    )

    def find_outliers(batch: DataFrame) -> DataFrame:
        return price_outliers(batch, fences).selectExpr(
            "body_id",
            "line_no",
            "name AS item",
            "price AS item_price",
            "lower_fence",
            "upper_fence",
        )

    return append_stream(items, alerts, find_outliers)
