"""Ingest receipt service responses into the page and body logs. Both jobs are safe to rerun if interrupted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.products import list_length
from tillroll.operators import collection
from tillroll.operators.receipts import receipt_keys
from tillroll.plans.outcome import JobResult, finish_job
from tillroll.session import run_concurrently
from tillroll.sources import files, logs
from tillroll.sources.scratch import checkpoint
from tillroll.sources.tables import Table


def ingest_pages(responses: DataFrame, page_log: str) -> JobResult:
    """Append each run's pages, up to its final page, to the page log, skipping pages that are already logged.

    Returns one row per run.
    """
    spark = responses.sparkSession
    new_pages = pages = checkpoint(collection.select_pages_to_ingest(responses))
    if files.exists(spark, page_log):
        new_pages = pages.join(
            logs.scan_receipt_pages(spark, page_log),
            ["run_id", "page_num"],
            "left_anti",
        )
    logs.append_pages(new_pages, page_log)
    metrics = collection.page_metrics(pages).first().asDict()
    return finish_job(
        "land_pages",
        collection.summarize_runs(responses, pages),
        **metrics,
        path=page_log
    )


def fetch_bodies(
    responses: DataFrame, page_log: str, body_log: str, pending_table: Table
) -> JobResult:
    """Append the latest response for each listed receipt key that is missing from the body log.

    Keys without a response do not fail the job; they overwrite ``pending_table``. Returns one row per key.
    """
    spark = responses.sparkSession
    keys = receipt_keys(logs.scan_receipt_pages(spark, page_log))
    resolved = checkpoint(collection.resolve_fiscal_keys(keys, responses))
    is_fetched = F.col("status") == "fetched"
    new_bodies = resolved.filter(is_fetched).select(*responses.columns)
    if files.exists(spark, body_log):
        existing_keys = (
            logs.scan_fiscal_documents(spark, body_log).select("receipt_key").distinct()
        )
        new_bodies = new_bodies.join(existing_keys, "receipt_key", "left_anti")
    metrics, *_ = run_concurrently(
        spark,
        collection.fiscal_metrics(resolved).first,
        lambda: logs.append_bodies(new_bodies, body_log),
        lambda: pending_table.replace(
            resolved.filter(~is_fetched).select("receipt_key", "times_listed")
        ),
    )
    line_count = F.when(is_fetched, list_length("line_items")).alias("line_count")
    result = resolved.select(
        "receipt_key", "times_listed", "status", "body_id", line_count
    )
    return finish_job("fetch_bodies", result, **metrics.asDict(), path=body_log)
