"""Ingestion from the receipt service: selecting pages to ingest and resolving receipt keys to bodies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.products import list_length
from tillroll.operators.receipts import latest_bodies
from tillroll.operators.skew import lookup_join


def select_pages_to_ingest(responses: DataFrame) -> DataFrame:
    """Select each run's consecutive pages starting at page 0, keeping the first response for each page.

    A run ends at the first page whose ``has_more`` is not true, or before the first missing page. Only
    page metadata is shuffled to determine this.
    """
    first_responses = responses.groupBy("run_id", "page_num").agg(
        F.min("page_id").alias("page_id"),
        F.min_by("has_more", "page_id").alias("has_more"),
    )
    next_page_flags = first_responses.select(
        "run_id",
        (F.col("page_num") - 1).alias("page_num"),
        F.lit(True).alias("followed"),
    )
    has_next_page = (F.col("has_more") & F.col("followed")).eqNullSafe(True)
    run_bounds = (
        first_responses.join(next_page_flags, ["run_id", "page_num"], "left")
        .groupBy("run_id")
        .agg(
            F.min("page_num").alias("first"),
            F.min(F.when(~has_next_page, F.col("page_num"))).alias("last"),
        )
        .filter(F.col("first") == 0)
    )
    selected_pages = lookup_join(first_responses, run_bounds, "run_id").filter(
        F.col("page_num") <= F.col("last")
    )
    return responses.join(selected_pages.select("page_id"), "page_id", "left_semi")


def page_count_aggregates() -> list[Column]:
    """Return the ``total_pages`` and ``total_receipts`` aggregates; a null receipts array counts as empty."""
    return [
        F.count("*").alias("total_pages"),
        F.coalesce(F.sum(list_length("receipts.brand_id")), F.lit(0)).alias(
            "total_receipts"
        ),
    ]


def is_final_page() -> Column:
    """Return a predicate that is true when a page's ``has_more`` is false or null."""
    return ~F.col("has_more").eqNullSafe(True)


def page_metrics(pages: DataFrame) -> DataFrame:
    """Return one row with ``total_pages`` and ``total_receipts``."""
    return pages.agg(*page_count_aggregates())


def summarize_runs(responses: DataFrame, ingested_pages: DataFrame) -> DataFrame:
    """Count ingested pages and receipts per run; ``finished`` is false if the run stopped at a missing page."""
    totals = ingested_pages.groupBy("run_id").agg(
        *page_count_aggregates(), F.bool_or(is_final_page()).alias("finished")
    )
    runs = responses.select("run_id").distinct().join(totals, "run_id", "left")
    return runs.fillna({"total_pages": 0, "total_receipts": 0, "finished": False})


def resolve_fiscal_keys(keys: DataFrame, bodies: DataFrame) -> DataFrame:
    """Return each distinct key with ``times_listed`` and its latest body.

    A missing body is not an error: the key's ``status`` is ``pending`` instead of ``fetched``.
    """
    key_counts = keys.groupBy("receipt_key").agg(F.count("*").alias("times_listed"))
    fetched_bodies = latest_bodies(bodies).withColumn("status", F.lit("fetched"))
    return key_counts.join(fetched_bodies, "receipt_key", "left").fillna(
        {"status": "pending"}
    )


def fiscal_metrics(resolved_keys: DataFrame) -> DataFrame:
    """Return one row with ``total_keys_processed`` and ``fiscal_records_fetched``, including duplicate keys."""
    fetched_count = F.when(F.col("status") == "fetched", F.col("times_listed"))
    return resolved_keys.agg(
        F.sum("times_listed").alias("total_keys_processed"),
        F.sum(fetched_count).alias("fiscal_records_fetched"),
    ).fillna(0)
