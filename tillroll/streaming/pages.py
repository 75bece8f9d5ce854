"""Streaming jobs over listing pages: listing ingestion, receipt upserts and collection metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.products import list_length
from tillroll.functions.times import parse_time
from tillroll.operators.collection import is_final_page, page_count_aggregates
from tillroll.operators.ordering import last_row_per_group
from tillroll.operators.receipts import (
    LISTING_RECENCY_ORDER,
    flatten_receipts,
    keyed_listings,
)
from tillroll.operators.relational import drop_null_rows
from tillroll.plans.merging import upsert_partitions
from tillroll.plans.outcome import JobResult, finish_job
from tillroll.sources import files
from tillroll.sources.logs import PAGE_LOG
from tillroll.sources.scratch import checkpoint
from tillroll.sources.tables import CommitMetadata, write_parquet_stage, Table
from tillroll.streaming.sinks import run_available_batches, upsert_stream


def ingest_pages(
    spark: SparkSession, landing_dir: str, table: Table, files_per_batch: int = 10_000
) -> JobResult:
    """Append listings from new gzipped JSON Lines files to ``table``, processing each file exactly once.

    Reports the number of pages and receipts ingested by this run.
    """
    files.require_paths(spark, landing_dir)
    totals = {"total_pages": 0, "total_receipts": 0}

    def append_batch(pages: DataFrame, metadata: CommitMetadata) -> None:
        listings = flatten_receipts(pages).withColumn(
            "created_at", parse_time("created_date")
        )
        columns = (
            "page_id",
            "position",
            "fetched_at",
            "receipt_key",
            "brand_id",
            "created_at",
            "inn",
            "kkt_owner",
        )
        pages.persist()
        try:
            table.append(listings.select(*columns), metadata)
            for name, count in (
                pages.agg(*page_count_aggregates()).first().asDict().items()
            ):
                totals[name] += count
        finally:
            pages.unpersist()

    page_stream = PAGE_LOG.load(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch), landing_dir
    )
    return finish_job(
        "ingest_pages",
        run_available_batches(page_stream, table, append_batch),
        **totals,
    )


def upsert_receipts(pages: DataFrame, table: Table) -> DataFrame:
    """Upsert one row per ``receipt_key`` with its latest listing, first- and last-seen times and listing count.

    Late-arriving pages are counted but do not overwrite more recently fetched values.
    """
    fields = ("brand_id", "created_date", "inn", "kkt_owner")
    listings = keyed_listings(pages, *fields).select(
        "receipt_key",
        *fields,
        F.col("fetched_at").alias("first_seen"),
        F.col("fetched_at").alias("last_seen"),
        F.lit(1).alias("times_listed"),
        F.struct(*LISTING_RECENCY_ORDER).alias("recency"),
    )

    def aggregate_by_receipt(df: DataFrame) -> DataFrame:
        aggregated = df.groupBy("receipt_key").agg(
            F.max_by(F.struct(*fields), "recency").alias("latest"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("times_listed").alias("times_listed"),
            F.max("recency").alias("recency"),
        )
        return aggregated.select("*", "latest.*").select(*df.columns)

    return upsert_stream(listings, table, "receipt_key", aggregate_by_receipt).drop(
        "recency"
    )


def hourly_page_metrics(pages: DataFrame, table: write_parquet_stage) -> DataFrame:
    """Maintain counts of pages, receipts, empty pages and final pages per hourly window of ``fetched_at``.

    The streaming state is one small row per hour. Only hours updated by a micro-batch are written.
    """
    hourly = pages.groupBy(
        F.window("fetched_at", "1 hour")["start"].alias("hour_start")
    ).agg(
        *page_count_aggregates(),
        F.count_if(list_length("receipts") == 0).alias("empty_pages"),
        F.count_if(is_final_page()).alias("final_pages"),
    )

    def get_latest_metrics(df: DataFrame) -> DataFrame:
        # An hour's page count only increases, so its latest row is the one with the most pages.
        return last_row_per_group(df, ["hour_start"], ["total_pages"])

    return run_available_batches(
        hourly,
        table,
        lambda batch, metadata: upsert_partitions(
            table, batch, get_latest_metrics, metadata
        ),
        "update",
    )


def daily_brand_receipts(
    pages: DataFrame,
    dedup_table: write_parquet_stage,
    counts_table: write_parquet_stage,
) -> DataFrame:
    """Maintain exact distinct receipt counts per purchase day and brand in ``counts_table``.

    ``dedup_table`` records each counted receipt with its batch ID, so duplicates are ignored and a batch
    replayed after a failure between the two writes still counts its own receipts.
    """
    group_columns = ["purchase_day", "brand_id"]
    purchase_day = parse_time("created_date").cast("date")
    dated_listings = keyed_listings(pages, "brand_id", "created_date").withColumn(
        "purchase_day", purchase_day
    )
    listings = drop_null_rows(dated_listings, ["purchase_day"]).select(
        *group_columns, "receipt_key"
    )

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_columns).agg(
            F.sum("receipt_count").alias("receipt_count")
        )

    def count_new_receipts(batch: DataFrame, metadata: CommitMetadata) -> None:
        new_receipts = checkpoint(batch.distinct())
        batch_id = metadata.get("batch_id", -1)
        if dedup_table.exists():
            seen_receipts = dedup_table.read_parts(
                dedup_table.parts_of(new_receipts)
            ).filter(F.col("batch_id") < batch_id)
            new_receipts = checkpoint(
                new_receipts.subtract(seen_receipts.select(*new_receipts.columns))
            )
        if dedup_table.note().get("batch_id") != batch_id:
            dedup_table.append(
                new_receipts.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                metadata,
            )
        upsert_partitions(
            counts_table,
            sum_counts(new_receipts.withColumn("receipt_count", F.lit(1))),
            sum_counts,
            metadata,
        )

    return run_available_batches(listings, counts_table, count_new_receipts)
